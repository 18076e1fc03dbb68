"""Compare models by their stored outputs on hand-labelled examples."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notesieve.classes import CLASSES
from notesieve.functions.expressions import evaluate_once, safe_divide, sum_if
from notesieve.functions.scores import (
    activate,
    argmax_label,
    default_activation,
    get_label_score,
)
from notesieve.operators.examples import has_valid_label
from notesieve.operators.metrics import accuracy, class_metrics, overall_metrics
from notesieve.operators.scoring import (
    MAX_MODELS,
    get_complete_outputs,
    with_probabilities,
)
from notesieve.sources.frames import collect_bounded

# Probabilities are quantized to millionths, limiting distinct scores to about a million per model and class.
_SCORE_SCALE = 1_000_000


def join_outputs_with_labels(
    outputs: DataFrame, configs: DataFrame, examples: DataFrame
) -> DataFrame:
    """Join complete model outputs to valid labels, adding ``prediction``, ``label`` and ``template_type``."""
    labels = (
        examples.filter(has_valid_label())
        .select("example_id", "label", "template_type")
        .distinct()
    )
    prediction = argmax_label(F.col("logits"), F.col("class_labels"))
    return (
        get_complete_outputs(outputs, configs)
        .withColumn("prediction", prediction)
        .join(labels, "example_id")
    )


def compare_models(predictions: DataFrame, configs: DataFrame) -> DataFrame:
    """Compute per-class precision, recall and F1 for each model and feature set."""
    return _with_model_metadata(class_metrics(predictions, ["model_id"]), configs)


def leaderboard(predictions: DataFrame, configs: DataFrame) -> DataFrame:
    """Rank models by macro F1 rounded to nine decimal places, breaking ties by ``model_id``."""
    sort_key = F.struct(-F.round("macro_f1", 9), "model_id")
    models = _with_model_metadata(overall_metrics(predictions, ["model_id"]), configs)
    ranking = F.sort_array(
        F.collect_list(F.struct(sort_key, F.struct("*").alias("model")))
    )["model"]
    ranked = models.agg(ranking.alias("ranking")).select(
        F.posexplode("ranking").alias("place", "model")
    )
    return ranked.select("model.*", (F.col("place") + 1).alias("rank"))


def class_auc(predictions: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC for each model and class from counts per distinct score."""
    score_window = Window.partitionBy("model_id", "class_name").orderBy("score")
    negatives_below = F.sum("negatives").over(score_window) - F.col("negatives") / 2
    totals = (
        _count_by_score(predictions)
        .withColumn("wins", F.col("positives") * negatives_below)
        .groupBy("model_id", "class_name")
        .agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            F.sum("wins").alias("wins"),
        )
    )
    n_pairs = F.col("n_positive").cast("double") * F.col("n_negative")
    return totals.withColumn("auc", safe_divide("wins", n_pairs)).drop("wins")


def threshold_sweep(predictions: DataFrame, step_pct: int = 5) -> DataFrame:
    """Compute precision and recall for each model and class at thresholds ``step_pct`` percentage points apart."""
    score_bins = _count_by_score(predictions, _SCORE_SCALE // 100 * step_pct)
    meets_threshold = F.col("score") >= F.col("threshold_pct") * (_SCORE_SCALE // 100)
    counts = (
        score_bins.withColumn(
            "threshold_pct", F.explode(F.lit(list(range(step_pct, 100, step_pct))))
        )
        .groupBy("model_id", "class_name", "threshold_pct")
        .agg(
            sum_if(meets_threshold, F.col("positives") + F.col("negatives")).alias(
                "n_flagged"
            ),
            sum_if(meets_threshold, "positives").alias("n_correct"),
            F.sum("positives").alias("support"),
        )
    )
    rates = {
        "precision": safe_divide("n_correct", "n_flagged"),
        "recall": safe_divide("n_correct", "support"),
    }
    return counts.withColumns(rates).drop("support")


def calibration(predictions: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute each model's calibration curve: mean score and observed frequency per score bin.

    ``target`` is a class name, or ``predicted`` for the model's predicted class. Across a target's bins,
    ``calibration_error`` is the expected calibration error (ECE), and ``expected_to_observed`` is the ratio
    of summed scores to the true count.
    """
    activation = default_activation(
        F.col("problem_type"), F.size("class_labels"), F.col("function_to_apply")
    )
    scored = predictions.withColumn(
        "scores", evaluate_once(activate(F.col("logits"), activation))
    )
    targets = scored.withColumn("target", F.explode(F.lit([*CLASSES, "predicted"])))
    target_class = F.when(
        F.col("target") == "predicted", F.col("prediction")
    ).otherwise(F.col("target"))
    score = _to_fixed_point(
        get_label_score(F.col("scores"), F.col("class_labels"), target_class)
    )
    bin_index = (
        F.least(F.floor(F.col("score") / (_SCORE_SCALE / n_bins)), F.lit(n_bins - 1))
        .cast("int")
        .alias("bin")
    )
    bins = (
        targets.withColumn("score", score)
        .groupBy("model_id", "target", bin_index)
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("label") == target_class).alias("n_correct"),
            (F.sum("score") / _SCORE_SCALE).alias("expected"),
        )
    )
    n, observed, expected, abs_error = (
        F.sum(metric).over(Window.partitionBy("model_id", "target"))
        for metric in (
            "n",
            "n_correct",
            "expected",
            F.abs(F.col("expected") - F.col("n_correct")),
        )
    )
    metrics = {
        "mean_score": safe_divide("expected", "n"),
        "observed_share": safe_divide("n_correct", "n"),
        "calibration_error": safe_divide(abs_error, n),
        "expected_to_observed": safe_divide(expected, observed),
    }
    return bins.withColumns(metrics).drop("expected")


def bootstrap_accuracy(
    predictions: DataFrame,
    n_resamples: int = 10_000,
    confidence_level: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute each model's accuracy with a percentile bootstrap confidence interval (``ci_low``, ``ci_high``).

    When n rows are sampled with replacement, the number of correct predictions is exactly binomial. Each
    resample is therefore a single draw given the model's row count and accuracy, and the input is scanned once.
    """
    quantiles = [(1 - confidence_level) / 2, (1 + confidence_level) / 2]

    @F.arrow_udf("array<double>")
    def compute_interval(sample_sizes: pa.Array, accuracies: pa.Array) -> pa.Array:
        bounds = [
            np.quantile(
                np.random.default_rng(seed).binomial(n, p, n_resamples) / n, quantiles
            )
            for n, p in zip(sample_sizes.to_pylist(), accuracies.to_pylist())
        ]
        return pa.array(bounds, pa.list_(pa.float64()))

    bounds = compute_interval("n", "accuracy")
    return (
        accuracy(predictions, ["model_id"])
        .withColumn("bounds", bounds)
        .select(
            "model_id",
            "n",
            "accuracy",
            F.col("bounds")[0].alias("ci_low"),
            F.col("bounds")[1].alias("ci_high"),
        )
    )


def mcnemar_test(predictions: DataFrame, configs: DataFrame) -> DataFrame:
    """Run McNemar's test for each pair of models on the examples that both scored.

    Predictions are pivoted to one row per example. Each task uses matrix multiplication to reduce those
    rows to one small matrix per count, which avoids producing a row per example and model pair.
    """
    model_ids = sorted(
        row[0]
        for row in collect_bounded(configs.select("model_id"), MAX_MODELS, "models")
    )
    classes = F.lit(list(CLASSES))
    n_classes = len(CLASSES)
    entry = F.struct("model_id", F.array_position(classes, F.col("prediction")))
    examples = predictions.groupBy("example_id", "label").agg(
        F.map_from_entries(F.collect_list(entry)).alias("by_model")
    )
    prediction_vector = F.transform(
        F.lit(model_ids).cast("array<bigint>"),
        lambda model_id: F.zeroifnull(F.try_element_at("by_model", model_id)),
    )
    encoded = examples.select(
        F.array_position(classes, F.col("label")).alias("label"),
        prediction_vector.alias("answers"),
    )
    count_cols = ["n_shared", "n_agree", "only_a", "only_b"]

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def count_cooccurrences(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return (left.T.astype(float) @ right.astype(float)).astype(np.int64)

        ids = np.array(model_ids, np.int64)
        a, b = np.triu_indices(len(ids), 1)
        for batch in batches:
            y_pred = batch["answers"].flatten().to_numpy().reshape(len(batch), len(ids))
            is_scored = y_pred > 0
            is_correct = y_pred == batch["label"].to_numpy()[:, None]
            agreements = sum(
                count_cooccurrences(y_pred == c, y_pred == c)
                for c in range(1, n_classes + 1)
            )
            discordant = count_cooccurrences(is_correct, is_scored & ~is_correct)
            columns = [
                ids[a],
                ids[b],
                count_cooccurrences(is_scored, is_scored)[a, b],
                agreements[a, b],
                discordant[a, b],
                discordant[b, a],
            ]
            yield pa.record_batch(columns, names=["model_a", "model_b", *count_cols])

    partial_counts = encoded.mapInArrow(
        count_pairs,
        ", ".join(f"{name} bigint" for name in ["model_a", "model_b", *count_cols]),
    )
    totals = partial_counts.groupBy("model_a", "model_b").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    chi_square = safe_divide(
        F.pow(F.col("only_a") - F.col("only_b"), 2), F.col("only_a") + F.col("only_b")
    )
    return totals.filter(F.col("n_shared") > 0).withColumn("chi_square", chi_square)


def _with_model_metadata(metrics: DataFrame, configs: DataFrame) -> DataFrame:
    return configs.select("model_id", "model_name", "feature_set").join(
        metrics, "model_id"
    )


def _count_by_score(predictions: DataFrame, bin_width: int = 1) -> DataFrame:
    """Count positives and negatives per model, class and ``score``, floored to bins of ``bin_width`` millionths."""
    per_class = F.inline(F.arrays_zip(F.lit(list(CLASSES)), "probabilities")).alias(
        "class_name", "probability"
    )
    scores = with_probabilities(predictions).select("model_id", "label", per_class)
    scaled_score = _to_fixed_point(F.col("probability"))
    is_positive = F.col("label") == F.col("class_name")
    return scores.groupBy(
        "model_id",
        "class_name",
        (F.floor(scaled_score / bin_width) * bin_width).alias("score"),
    ).agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    )


def _to_fixed_point(probability: Column) -> Column:
    return F.rint(F.round(probability, 6) * _SCORE_SCALE).cast("int")
