"""Tests that the corpus pipeline applies each stage and preserves clean documents."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from notesieve.llm.corpus import PIECE_MODEL_FILE, tokenizer_path
from notesieve.sources.scratch import materialize_as_parquet
from tests.llm.corpora import replace_words, generate_text, write_corpus


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL_FILE))


def test_drops_or_redacts_bad_documents_and_preserves_clean_ones(
    spark, tmp_path, library
):
    clean_texts = {
        i: generate_text(i, 120, lang) for i, lang in enumerate(["aa", "bb"] * 10)
    }
    benchmark_text = generate_text(99, 12)
    rows = [(i, text, ["aa", "bb"][i % 2]) for i, text in clean_texts.items()]
    # The password is a fake test value.
    contaminated_text = f"{generate_text(50, 80)} {benchmark_text}"
    secret_text = f"{generate_text(51, 80)} password=made-up-value"
    bad_texts = [
        "12 34",
        clean_texts[0],
        replace_words(clean_texts[1], 60),
        contaminated_text,
        secret_text,
    ]
    corpus = write_corpus(
        tmp_path, [*rows, *enumerate(bad_texts, start=50)], [(1, benchmark_text)], []
    )
    result = {
        row.doc_id: library.decode(row.token_ids)
        for row in corpus_pipeline.run(spark, corpus.folder).collect()
    }
    assert result == clean_texts | {54: f"{generate_text(51, 80)} [REDACTED]"}


# Five texts contain no letters. Deduplication drops two empty texts, two duplicates, three copies of one text
# and a nine-word substring of a ten-word text. Five texts contain a benchmark n-gram.
@pytest.mark.parametrize(
    ("name", "n_dropped"),
    [
        ("language_id", 5),
        ("near_dedup", 8),
        ("decontamination", 5),
        ("secret_scan", 0),
        ("sentencepiece", 0),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, odd, name, n_dropped):
    docs = spark.read.parquet(f"{odd.folder}/documents.parquet")
    result = materialize_as_parquet(
        dict(corpus_pipeline.STAGES)[name](spark, docs, odd.folder), name
    )
    assert result.count() == len(odd.texts) - n_dropped
    assert name == "sentencepiece" or result.dtypes == docs.dtypes


def test_empty_corpus_produces_no_tokens(spark, empty):
    assert corpus_pipeline.run(spark, empty.folder).isEmpty()
