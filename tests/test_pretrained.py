"""Test ONNX inference on executors. A model built from the vocabulary table must match the table's results."""

import json
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers, processors

from notesieve.classes import CLASSES
from notesieve.models import pretrained
from notesieve.models.pretrained import (
    TransformerModel,
    load_model_splitter,
    distribute_model,
)
from notesieve.operators.instances import ContextConfig, extract_instances
from notesieve.operators.scoring import predict
from notesieve.operators.sentences import split_sentences
from notesieve.plans import training
from notesieve.sources.e_cigarette import e_cigarette_lexicon
from tests.helpers import assert_rows_equal, create_notes_df, get_physical_plan
from tests.onnx_files import build_lookup_model, build_sentence_boundary_model

TEXTS = [
    "Uses vape today",
    "",
    "quit, QUIT and unheard-of words",
    "today " * 600 + "quit",
    "denies",
]


@pytest.fixture(scope="module")
def transformer(awkward, tmp_path_factory) -> str:
    """Export the vocabulary table as an ONNX model with lowercase labels in reverse order; return its directory."""
    model_dir = tmp_path_factory.mktemp("transformer")
    entries = list(awkward.vocabulary.values())
    ids = {entry.token: index for index, entry in enumerate(entries)}
    tokenizer = Tokenizer(models.WordPiece(ids, unk_token="[UNK]"))
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(r"[^\p{L}\p{N}]+"), "removed")
    tokenizer.post_processor = processors.BertProcessing(
        ("[SEP]", ids["[SEP]"]), ("[CLS]", ids["[CLS]"])
    )
    tokenizer.save(str(model_dir / "tokenizer.json"))
    config = {
        "id2label": {i: label.lower() for i, label in enumerate(CLASSES[::-1])},
        "pad_token_id": ids["[PAD]"],
    }
    (model_dir / "config.json").write_text(json.dumps(config))
    (model_dir / "tokenizer_config.json").write_text(
        json.dumps({"model_max_length": 512})
    )
    weights = np.array([e.weights[::-1] for e in entries])
    embeddings = np.array([e.embedding for e in entries])
    (model_dir / "model.onnx").write_bytes(build_lookup_model(weights, embeddings))
    return str(model_dir)


@pytest.mark.parametrize("batch_size", [1, 64])
def test_padding_and_batching_do_not_affect_results(
    spark, awkward, transformer, batch_size
):
    texts = TEXTS * 10
    model = TransformerModel(spark, transformer, batch_size)
    contexts_df = create_notes_df(spark, *texts)
    logits = [(i, awkward.logits(text)[::-1]) for i, text in enumerate(texts, start=1)]
    assert_rows_equal(model.score_contexts(contexts_df), logits)
    encodings = [
        (i, len(awkward.tokens(text)), awkward.encoding(text))
        for i, text in enumerate(texts, start=1)
    ]
    assert_rows_equal(model.encode(contexts_df), encodings)


def test_tokens_are_truncated_to_max_length(spark, transformer):
    tokens_df = TransformerModel(spark, transformer).tokenize(
        create_notes_df(spark, *TEXTS)
    )
    expected = [(5, False), (2, False), (8, False), (512, True), (3, False)]
    assert_rows_equal(tokens_df.select(F.size("token_ids"), "truncated"), expected)


def test_explicit_activation_overrides_model_default(spark, transformer):
    model = TransformerModel(spark, transformer, activation="none")
    assert_rows_equal(
        predict(create_notes_df(spark, "quit"), model),
        [(1, "Former-User", 0.0, 0.0, 0.0, 0.0, 2.0)],
    )
    assert predict(create_notes_df(spark), model).isEmpty()


def test_partition_count_scales_with_input_using_single_shuffle(
    spark, transformer, monkeypatch
):
    monkeypatch.setattr(pretrained, "CONTEXTS_PER_TASK", (10, 10))
    model = TransformerModel(spark, transformer)
    for n_contexts in 20, 900:
        scored_df = model.score_contexts(
            spark.range(n_contexts).withColumn("text", F.lit("quit"))
        )
        assert get_physical_plan(scored_df).count("Exchange") == 1
        assert scored_df.rdd.getNumPartitions() == n_contexts // 10


def test_tokenizer_falls_back_to_vocab_file(spark, tmp_path):
    (tmp_path / "vocab.txt").write_bytes(
        b"[PAD]\r\n[UNK]\r\n[CLS]\r\n[SEP]\r\nvap\r\n##ing\r\n,\r\n"
    )
    tokens_df = TransformerModel(spark, str(tmp_path)).tokenize(
        create_notes_df(spark, "VAPING, daily")
    )
    assert tokens_df.first().token_ids == [2, 4, 5, 6, 1, 3]


def test_finetune_job_trains_accurate_head_on_transformer(
    spark, awkward, transformer, tmp_path
):
    result = training.finetune_job(
        spark, awkward.path("train_examples"), transformer, str(tmp_path)
    ).collect()
    assert np.mean([row.label == row.prediction for row in result]) > 0.9


def test_large_model_is_distributed_to_executors_as_file(spark, transformer):
    fetch_model = distribute_model(
        spark, f"{transformer}/model.onnx", max_broadcast_bytes=0
    )

    def read_model_bytes(_):
        with open(fetch_model(), "rb") as file:
            return file.read()

    with open(f"{transformer}/model.onnx", "rb") as original:
        assert spark.sparkContext.parallelize([0], 1).map(
            read_model_bytes
        ).collect() == [original.read()]


def test_model_based_sentence_splitting(spark, tmp_path):
    (tmp_path / "model.onnx").write_bytes(build_sentence_boundary_model())
    splitter = load_model_splitter(spark, str(tmp_path / "model.onnx"))
    notes_df = create_notes_df(
        spark, " 🙂 0.5 mg.  Uses\nJuul! Ok.", None, "", " x. ", ". . a"
    ).coalesce(1)
    expected = [
        (1, 0, 1, 9, "🙂 0.5 mg."),
        (1, 1, 12, 21, "uses\njuul!"),
        (1, 2, 23, 25, "ok."),
        (4, 0, 1, 2, "x."),
        (5, 0, 0, 0, "."),
        (5, 1, 2, 2, "."),
        (5, 2, 4, 4, "a"),
    ]
    assert_rows_equal(split_sentences(notes_df, splitter), expected)
    instances_df = extract_instances(
        notes_df, e_cigarette_lexicon(), ContextConfig(0, 1, splitter)
    )
    assert_rows_equal(instances_df, [("1_1", 1, 1, 17, 20, "juul", "uses\njuul! ok.")])
