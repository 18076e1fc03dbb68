"""Validation checks for classifier inputs and predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notesieve.functions.expressions import evaluate_once
from notesieve.functions.scores import top_margin
from notesieve.functions.text import word_count, count_words_before
from notesieve.lexicon import Lexicon
from notesieve.models.interfaces import Classifier
from notesieve.models.vocabulary import MAX_WORDS
from notesieve.operators.instances import (
    DEFAULT_CONTEXT_CONFIG,
    ContextConfig,
    instance_id,
    extract_term_positions,
)
from notesieve.operators.scoring import classify_contexts
from notesieve.sources.scratch import materialize


def truncation_audit(
    notes: DataFrame,
    lexicon: Lexicon,
    max_words: int = MAX_WORDS,
    config: ContextConfig = DEFAULT_CONTEXT_CONFIG,
) -> DataFrame:
    """Find instances that exceed the model's word limit and flag those whose term is lost to truncation."""
    candidates = notes.select("doc_id", "text").filter(
        F.octet_length("text") > max_words
    )
    contexts = extract_term_positions(candidates, lexicon, config).withColumn(
        "n_words", evaluate_once(word_count("text"))
    )
    n_before = count_words_before(F.col("text"), F.col("term_position")).alias(
        "words_before"
    )
    truncated = (
        contexts.filter(F.col("n_words") > max_words)
        .select("doc_id", "sent_num", "n_words", n_before)
        .distinct()
    )
    return truncated.withColumn("term_lost", F.col("words_before") >= max_words)


def context_length_percentiles(
    contexts: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of context word count per template type, using mergeable sketches."""
    lengths = F.percentile_approx(
        word_count("text"), [percentile / 100 for percentile in percentiles]
    )
    stats = contexts.groupBy("template_type").agg(
        F.count("*").alias("n_instances"), lengths.alias("lengths")
    )
    rows = stats.select(
        "*",
        F.inline(F.arrays_zip(F.lit(list(percentiles)), "lengths")).alias(
            "pct", "approx_words"
        ),
    )
    return rows.select("template_type", "pct", "n_instances", "approx_words")


def get_least_confident_predictions(
    labelled: DataFrame, per_class: int = 100
) -> DataFrame:
    """Return the predictions in each class with the smallest margin between their top two logits."""
    margins = labelled.select(
        "prediction", "doc_id", "sent_num", top_margin(F.col("logits")).alias("margin")
    )
    least_confident = _top_n_per_class(
        margins, per_class, "margin", "doc_id", "sent_num"
    )
    return least_confident.select("prediction", "rank", "doc_id", "sent_num", "margin")


def stratified_sample(
    contexts: DataFrame, model: Classifier, per_class: int = 100
) -> DataFrame:
    """Classify contexts and sample ``per_class`` instances from each class for chart review.

    Instances are ordered by a hash of their ID, so the sample is deterministic. ``weight`` is the
    sampling weight: the number of instances each sampled row represents.
    """
    contexts = materialize(contexts.select("doc_id", "sent_num", "text"))
    labelled = materialize(
        classify_contexts(contexts, model).select("doc_id", "sent_num", "prediction")
    )
    weight = (F.count("*") / F.least(F.count("*"), F.lit(per_class))).alias("weight")
    sampled = _top_n_per_class(labelled, per_class, F.sha2(instance_id(), 256))
    weighted = sampled.join(labelled.groupBy("prediction").agg(weight), "prediction")
    return contexts.join(weighted, ["doc_id", "sent_num"]).select(
        instance_id(), "prediction", "text", "weight"
    )


def _top_n_per_class(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``n`` rows per class. Spark applies the limit within each task before the shuffle."""
    rank = F.row_number().over(Window.partitionBy("prediction").orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)
