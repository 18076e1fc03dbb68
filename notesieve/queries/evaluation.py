"""Evaluation of stored model outputs and the end-to-end funnel against ground-truth labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notesieve.operators import evaluation, funnel, metrics
from notesieve.queries.study import Study


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the confusion matrix for each model."""
    return metrics.confusion_matrix(
        _load_labelled_outputs(Study(spark, sf_dir)), ["model_id"]
    )


def compare_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for each model and feature set."""
    study = Study(spark, sf_dir)
    return evaluation.compare_models(
        _load_labelled_outputs(study), study.table("model_configs")
    )


def model_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank models and feature sets by macro F1."""
    study = Study(spark, sf_dir)
    return evaluation.leaderboard(
        _load_labelled_outputs(study), study.table("model_configs")
    )


def model_pair_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run McNemar's test for each pair of models on the examples that both scored."""
    study = Study(spark, sf_dir)
    return evaluation.mcnemar_test(
        _load_labelled_outputs(study), study.table("model_configs")
    )


def accuracy_by_template(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute accuracy by model and template type."""
    return metrics.accuracy(
        _load_labelled_outputs(Study(spark, sf_dir)), ["model_id", "template_type"]
    )


def class_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute one-vs-rest ROC AUC for each model and class."""
    return evaluation.class_auc(_load_labelled_outputs(Study(spark, sf_dir)))


def threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute precision and recall at each probability threshold."""
    return evaluation.threshold_sweep(_load_labelled_outputs(Study(spark, sf_dir)))


def bootstrap_accuracy_interval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each model's accuracy."""
    return evaluation.bootstrap_accuracy(_load_labelled_outputs(Study(spark, sf_dir)))


def probability_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each model's confidence with its accuracy to check whether summed probabilities estimate prevalence."""
    return evaluation.calibration(_load_labelled_outputs(Study(spark, sf_dir)))


def funnel_validation_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, per class, the examples dropped at each funnel step and those classified correctly."""
    study = Study(spark, sf_dir)
    return funnel.validate_funnel(
        study.table("train_examples"), study.keywords(), study.lexicon(), study.model()
    )


def _load_labelled_outputs(study: Study) -> DataFrame:
    return evaluation.join_outputs_with_labels(
        *map(study.table, ("model_outputs", "model_configs", "train_examples"))
    )
