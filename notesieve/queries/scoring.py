"""Queries for tokenization, scoring and validation of model outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notesieve.classes import CLASSES
from notesieve.functions.scores import SIGMOID, SOFTMAX, class_columns
from notesieve.operators import scoring, validation
from notesieve.operators.examples import get_examples_with_text
from notesieve.queries.study import Study

# Ensemble weights, keyed by stored model name.
ENSEMBLE_WEIGHTS = {"cedar": 1.0, "damson": 1.0}


def tokenize_contexts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each instance's context to token ids, truncated to the model's maximum length."""
    study = Study(spark, sf_dir)
    return study.model().tokenize(study.contexts())


def score_contexts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the classifier's raw logits for each hand-labelled context."""
    study = Study(spark, sf_dir)
    contexts = get_examples_with_text(
        study.table("train_examples").select("example_id", "text")
    )
    scored = study.model().score_contexts(contexts)
    return scored.select(
        "example_id", *class_columns(F.col("logits"), "logit", CLASSES)
    )


def sigmoid_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply sigmoid to the stored logits, ignoring each model's configured activation."""
    return scoring.override_activation(
        Study(spark, sf_dir).table("model_outputs"), SIGMOID
    ).drop("activation")


def softmax_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply softmax to the stored logits, ignoring each model's configured activation."""
    return scoring.override_activation(
        Study(spark, sf_dir).table("model_outputs"), SOFTMAX
    ).drop("activation")


def apply_activation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the stored logits to scores using each model's configured activation."""
    return scoring.apply_activation(*_load_outputs_and_configs(spark, sf_dir))


def top_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the highest-scoring label and its score for each stored output."""
    return scoring.top_label(*_load_outputs_and_configs(spark, sf_dir))


def class_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each stored output with one probability column per class."""
    return scoring.class_probabilities(*_load_outputs_and_configs(spark, sf_dir))


def ensemble_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Combine the stored outputs of two models into one prediction per example."""
    return scoring.ensemble_predictions(
        *_load_outputs_and_configs(spark, sf_dir), ENSEMBLE_WEIGHTS
    )


def truncation_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report instances that exceed the model's maximum length and those whose term is truncated."""
    study = Study(spark, sf_dir)
    return validation.truncation_audit(study.notes(), study.lexicon())


def approx_context_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate context length percentiles per template type, to help choose the model's maximum length."""
    return validation.context_length_percentiles(
        Study(spark, sf_dir).contexts("template_type")
    )


def uncertain_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 100 least confident predictions for each class."""
    return validation.get_least_confident_predictions(
        Study(spark, sf_dir).labelled_instances()
    )


def review_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a reproducible, weighted sample of predictions for chart review, stratified by class."""
    study = Study(spark, sf_dir)
    return validation.stratified_sample(study.contexts(), study.model())


def _load_outputs_and_configs(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    study = Study(spark, sf_dir)
    return study.table("model_outputs"), study.table("model_configs")
