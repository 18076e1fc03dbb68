"""Test that models behave consistently across data and cluster sizes and reject unsupported input."""

import time

import pytest
from pyspark import SparkContext
from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from notesieve.classes import CLASSES
from notesieve.models import vocabulary
from notesieve.models.features import fit_tfidf
from notesieve.models.trainers import (
    fit_concurrently,
    train_mlp,
    train_softmax_head,
    train_svm,
)
from notesieve.models.word_vectors import WordVectors
from notesieve.operators import usage
from notesieve.operators.scoring import predict
from notesieve.queries.study import Study
from notesieve.sources.frames import create_small_dataframe
from tests.helpers import assert_rows_equal, get_physical_plan


def test_tfidf_does_not_truncate_vocabulary(spark):
    words_df = spark.range(300).select(
        F.expr("transform(sequence(1, 1000), i -> concat(id, 'w', i))").alias("words")
    )
    assert fit_tfidf(words_df).transform(words_df).first().features.size == 300_000


def test_word_vectors_are_independent_of_core_count(spark, monkeypatch):
    text_col = F.expr(
        "array_join(transform(sequence(1, 100), i -> pmod(hash(id, i), 30)), ' ')"
    )
    texts_df = spark.range(800).select("id", text_col.alias("text"))
    vector_tables = []
    for n_cores in 2, 128:
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        vector_tables.append(WordVectors.fit(texts_df, "id", size=4).table().collect())
    assert len(vector_tables[0]) == 30
    for (word, vector), other_row in zip(*map(sorted, vector_tables)):
        assert (word, pytest.approx(vector, abs=1e-4)) == other_row
    with pytest.raises(ValueError, match="30 words exceed"):
        WordVectors.fit(texts_df, "id", max_model_bytes=1_000)


def test_large_training_set_limits_concurrent_fits_to_two(spark, monkeypatch):
    running, concurrency_samples = [], []

    def fake_fit(estimator, dataset):
        running.append(estimator)
        concurrency_samples.append(len(running))
        time.sleep(1)
        running.remove(estimator)

    for estimator_cls in LinearSVC, LogisticRegression, MultilayerPerceptronClassifier:
        monkeypatch.setattr(estimator_cls, "fit", fake_fit)
    columns = {
        "label": F.lit(CLASSES[0]),
        "features": array_to_vector(F.array(F.lit(1.0))),
    }
    examples_df = spark.range(250_000).toDF("example_id").withColumns(columns)
    fit_concurrently(
        spark,
        lambda train: train(examples_df),
        [train_svm, train_mlp, train_softmax_head],
    )
    assert (len(concurrency_samples), max(concurrency_samples)) == (7, 2)


def test_texts_without_id_are_deduplicated_and_scored_separately(spark, awkward):
    model = Study(spark, awkward.folder).model()
    texts = ["quit", "denies today", "uses"]
    contexts_df = create_small_dataframe(
        spark, [(text,) for text in texts + texts[:1] * 2], "text string"
    )
    assert sorted(model.score_contexts(contexts_df).collect()) == sorted(
        (awkward.logits(text),) for text in texts
    )
    assert_rows_equal(model.encode(contexts_df).select("n_tokens"), [(3,), (4,), (3,)])
    assert_rows_equal(
        model.tokenize(contexts_df).select(F.size("token_ids"), "n_words"),
        [(3, 1), (4, 2), (3, 1)],
    )


def test_large_vocabulary_join_salts_frequent_words(spark, awkward, monkeypatch):
    monkeypatch.setattr(vocabulary, "fits_broadcast", lambda df: False)
    scored_df = (
        Study(spark, awkward.folder)
        .model()
        .score_contexts(spark.range(6_000).withColumn("text", F.lit("quit")))
    )
    assert "_salt" in get_physical_plan(scored_df)
    assert_rows_equal(
        scored_df.groupBy("logits").count(), [(awkward.logits("quit"), 6_000)]
    )


def test_instance_scoring_uses_single_shuffle(spark, awkward):
    assert (
        get_physical_plan(Study(spark, awkward.folder).labelled_instances()).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


@pytest.mark.parametrize(
    "roll_up", [usage.note_status, usage.patient_history, usage.class_by_template]
)
def test_aggregations_reject_invalid_usage_class(spark, roll_up):
    columns = (
        "id doc_id",
        "id patient_id",
        "0 sent_num",
        "localtimestamp() note_time",
        "'' template_type",
    )
    with pytest.raises(Exception, match="not a usage class: LABEL_0"):
        roll_up(
            spark.range(1).selectExpr(*columns, "concat('LABEL_', id) AS prediction")
        ).collect()
