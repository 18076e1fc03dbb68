"""Tests that winnowing finds exactly the same n-gram matches as a brute-force comparison."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from notesieve.llm import decontamination, queries
from notesieve.llm.decontamination import drop_contaminated, find_contamination, winnow
from notesieve.operators.partitioning import salted_join
from tests.helpers import assert_rows_equal, get_physical_plan
from tests.llm.brute_force import sha256, get_ngrams
from tests.llm.corpora import create_docs_df, generate_text


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(texts, items, ngram_size=10):
    """Yield each document's ID, word count, contaminated word positions and matching benchmark item IDs."""
    item_index = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for ngram in get_ngrams(words, min(ngram_size, len(words))):
                item_index[ngram].add(item_id)
    sizes = set(map(len, item_index))
    for doc_id, text in texts:
        words = tokenize(text)
        matches = [
            (start, ngram)
            for n in sizes
            for start, ngram in enumerate(get_ngrams(words, n))
            if ngram in item_index
        ]
        hit_positions = {
            start + i for start, ngram in matches for i in range(len(ngram))
        }
        yield doc_id, len(words), hit_positions, {
            item_id for _, ngram in matches for item_id in item_index[ngram]
        } - {None}


def get_benchmark_items(corpus):
    return [(row["item_id"], row["text"]) for row in corpus.rows("benchmark")]


def test_contamination_query_matches_brute_force(spark, corpus):
    expected = [
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids)))),
            bool(hit_positions),
        )
        for doc_id, n_words, hit_positions, item_ids in brute_force_contamination(
            corpus.texts, get_benchmark_items(corpus)
        )
    ]
    result_df = queries.benchmark_contamination(spark, corpus.folder)
    assert_rows_equal(result_df, expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


@pytest.mark.parametrize("width", [1, 4, 10])
def test_matches_brute_force_with_frequent_hash_ties(spark, width, monkeypatch):
    monkeypatch.setattr(decontamination, "lookup_join", salted_join)
    rng = random.Random(width)
    texts = [
        " ".join(rng.choices("ab", (5, 1), k=rng.randint(0, 40))) for _ in range(300)
    ]
    items = [
        " ".join(rng.choices("ab", (3, 1), k=size)) for size in (7, 9, 10, 14, 25)
    ] + ["a " * 30]
    result_df = find_contamination(
        create_docs_df(spark, *texts),
        create_docs_df(spark, *items).toDF("item_id", "text"),
        width,
    )
    expected = brute_force_contamination(enumerate(texts), enumerate(items), width)
    for row, (_, _, hit_positions, item_ids) in zip(
        sorted(result_df.collect()), expected, strict=True
    ):
        assert [pos for start, end in row.hits for pos in range(start, end)] == sorted(
            hit_positions
        )
        assert row.item_ids == sorted(item_ids)


def test_fingerprint_density_is_about_one_third(spark):
    n_fingerprints = (
        create_docs_df(spark, generate_text(1, 6_000))
        .select(F.size(winnow(F.split("text", " "), 10)))
        .first()[0]
    )
    assert n_fingerprints == pytest.approx(2_000, rel=0.1)


def test_drop_contaminated_preserves_clean_rows(spark, odd):
    docs_df, benchmark_df = (
        spark.read.parquet(f"{odd.folder}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    row_results = zip(
        odd.rows("documents"),
        brute_force_contamination(odd.texts, get_benchmark_items(odd)),
    )
    assert_rows_equal(
        drop_contaminated(docs_df, benchmark_df),
        [row.values() for row, (_, _, hits, _) in row_results if not hits],
    )
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(odd.texts)
