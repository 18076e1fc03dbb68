"""Tests for language identification: held-out accuracy, calibration and training data selection."""

import zlib
from collections import Counter
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from notesieve.llm import queries
from notesieve.llm.char_ngrams import count_ngrams
from notesieve.llm.ftrl import Example, Ftrl, fit_temperature, softmax
from notesieve.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.helpers import assert_rows_equal
from tests.llm.corpora import create_docs_df, generate_text, write_corpus


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


def has_letter(text):
    return any(map(str.isalpha, text or ""))


def test_predicts_known_language_or_undetermined_for_every_row(spark, corpus):
    result = queries.languages(spark, corpus.folder).collect()
    expected = [
        (doc_id, is_held_out(doc_id), has_letter(text)) for doc_id, text in corpus.texts
    ]
    assert_rows_equal(
        [(row.doc_id, row.held_out, row.lang_pred != "und") for row in result], expected
    )
    assert {row.lang_pred for row in result} <= {
        "und",
        *(row["lang"] for row in corpus.rows("documents")),
    }
    assert all(0 <= row.score <= 1 for row in result)


def test_held_out_accuracy(spark, generated):
    labels = {
        row["doc_id"]: row["lang"]
        for row in generated.rows("documents")
        if row["lang"] and row["text"]
    }
    result = queries.languages(spark, generated.folder).collect()
    held_out_rows = [row for row in result if row.held_out and row.doc_id in labels]
    accuracy = mean(row.lang_pred == labels[row.doc_id] for row in held_out_rows)
    assert accuracy > 0.97
    assert mean(row.score for row in held_out_rows) == pytest.approx(accuracy, abs=0.03)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (
            (i, generate_text(i, 30, "bb"), "bb")
            if is_held_out(i)
            else (i, generate_text(i, 30), "aa")
        )
        for i in range(30)
    ]
    result = queries.languages(spark, write_corpus(tmp_path, rows, [], []).folder)
    assert_rows_equal(result.select("lang_pred").distinct(), [("aa",)])


def test_idf_uses_all_labeled_rows_and_model_is_independent_of_partitioning(spark, odd):
    docs = spark.read.parquet(f"{odd.folder}/documents.parquet")
    model, repartitioned_model = (
        train_language_model(df, max_sample_rows=20)
        for df in (docs, docs.repartition(7))
    )
    assert (
        np.array_equal(model.weights, repartitioned_model.weights)
        and model.temperature == repartitioned_model.temperature
    )
    texts = [row["text"] for row in odd.rows("documents") if row["lang"]]
    doc_frequencies = np.bincount(
        count_ngrams(texts).features, minlength=len(model.idf)
    )
    assert np.allclose(model.idf, 1 + np.log((1 + len(texts)) / (1 + doc_frequencies)))
    rows_with_letters = [
        row.values() for row in odd.rows("documents") if has_letter(row["text"])
    ]
    assert_rows_equal(filter_by_language_score(docs, model), rows_with_letters)
    assert_rows_equal(
        filter_by_language_score(
            create_docs_df(spark, generate_text(1, 40), "漢字"), model, min_score=0.8
        ).select("doc_id"),
        [(0,)],
    )


def test_duplicates_do_not_skew_training_sample(spark):
    rows = [(generate_text(i, 30), "aa") for i in range(40)] + [
        (generate_text(i, 30, "bb"), "bb") for i in range(40)
    ]
    duplicates_df = spark.range(20_000).select(
        F.lit(generate_text(0, 3, "bb")), F.lit("bb")
    )
    docs = spark.createDataFrame(rows, "text string, lang string").union(duplicates_df)
    model = train_language_model(docs, max_sample_rows=60)
    predictions = model.predict(
        [generate_text(i, 30, "bb") for i in range(100, 120)]
    ).to_pylist()
    assert (
        sum(
            prediction["lang_pred"] == "bb" and prediction["score"] > 0.8
            for prediction in predictions
        )
        == 20
    )


def test_model_trained_without_labels_rejects_only_texts_without_letters(spark):
    docs = create_docs_df(spark, "word", "42", None)
    model = train_language_model(docs.withColumn("lang", F.lit(None)))
    assert_rows_equal(
        identify_languages(docs, model), [(i, "und", 0.0) for i in range(3)]
    )
    assert_rows_equal(filter_by_language_score(docs, model), [(0, "word")])


def test_ngrams_do_not_cross_text_boundaries():
    counts = count_ngrams(["Ab, ab!", "", "ÉÉÉ"])
    for i, normalized in enumerate([" ab ab ", " ", " ééé "]):
        expected = Counter(
            normalized[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(normalized) - n + 1)
        )
        assert sorted(
            counts.counts[counts.offsets[i] : counts.offsets[i + 1]]
        ) == sorted(expected.values())


def test_l1_penalty_zeroes_uninformative_features():
    examples = [
        Example(np.array([i % 3, 3 + i]), np.array([1, 0.1], np.float32), i % 3)
        for i in range(90)
    ]
    weights = Ftrl(l1=0.5).fit(examples, n_features=93, n_classes=3)
    assert weights[:3].argmax(axis=1).tolist() == [0, 1, 2]
    assert not weights[3:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(size=(5_000, 3)) * 2
    labels = np.array(
        [rng.choice(3, p=probabilities) for probabilities in softmax(logits)]
    )
    assert fit_temperature(logits * 4, labels) == pytest.approx(4, rel=0.1)
