"""Classification metrics. Inputs must have ``label``, ``prediction`` and the columns in ``group_cols``.

All metrics derive from (label, prediction) counts, which are partially aggregated before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notesieve.classes import CLASSES
from notesieve.functions.expressions import safe_divide, sum_if


def is_correct() -> Column:
    """Return whether the prediction equals the label."""
    return F.col("prediction") == F.col("label")


def accuracy(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``n_correct`` and ``accuracy`` for each group."""
    counts = predictions.groupBy(*group_cols).agg(
        F.count("*").alias("n"), F.count_if(is_correct()).alias("n_correct")
    )
    return counts.withColumn("accuracy", safe_divide("n_correct", "n"))


def confusion_matrix(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return every (label, prediction) pair for each group, with its count and fraction of the label total."""
    cell_key = F.concat_ws("|", "label", "prediction")
    counts = predictions.groupBy(*group_cols, cell_key.alias("cell")).count()
    groups = counts.groupBy(*group_cols).agg(
        F.map_from_entries(F.collect_list(F.struct("cell", "count"))).alias("cells")
    )
    true_labels, predicted_labels = map(list, zip(*product(CLASSES, CLASSES)))
    all_cells = F.inline(
        F.arrays_zip(F.lit(true_labels), F.lit(predicted_labels))
    ).alias("label", "prediction")
    dense_counts = groups.select("*", all_cells).withColumn(
        "n", F.zeroifnull(F.try_element_at("cells", cell_key))
    )
    label_total = F.sum("n").over(Window.partitionBy(*group_cols, "label"))
    return dense_counts.drop("cells").withColumn(
        "label_share", safe_divide("n", label_total)
    )


def class_metrics(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute per-class support, precision, recall and F1 for each group. Undefined metrics are 0."""
    cells = predictions.groupBy(*group_cols, "label", "prediction").count()
    is_actual = F.col("label") == F.col("class_name")
    is_predicted = F.col("prediction") == F.col("class_name")
    counts = (
        cells.withColumn("class_name", F.explode(F.lit(list(CLASSES))))
        .groupBy(*group_cols, "class_name")
        .agg(
            sum_if(is_actual, "count").alias("support"),
            sum_if(is_predicted, "count").alias("n_predicted"),
            sum_if(is_actual & is_predicted, "count").alias("n_correct"),
        )
    )
    return counts.withColumns(
        {
            "precision": safe_divide("n_correct", "n_predicted", 0.0),
            "recall": safe_divide("n_correct", "support", 0.0),
            "f1": safe_divide(
                2 * F.col("n_correct"), F.col("support") + F.col("n_predicted"), 0.0
            ),
        }
    )


def overall_metrics(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``accuracy``, ``macro_f1`` and ``weighted_f1`` for each group."""
    n = F.sum("support")
    return (
        class_metrics(predictions, group_cols)
        .groupBy(*group_cols)
        .agg(
            n.alias("n"),
            safe_divide(F.sum("n_correct"), n).alias("accuracy"),
            F.avg("f1").alias("macro_f1"),
            safe_divide(F.sum(F.col("f1") * F.col("support")), n).alias("weighted_f1"),
        )
    )
