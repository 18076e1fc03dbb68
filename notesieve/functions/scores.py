"""Convert logits to scores and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from notesieve.classes import class_column
from notesieve.functions.expressions import let

SIGMOID = "sigmoid"
SOFTMAX = "softmax"
NO_ACTIVATION = "none"
ACTIVATIONS = (SIGMOID, SOFTMAX, NO_ACTIVATION)

MULTI_LABEL = "multi_label_classification"
SINGLE_LABEL = "single_label_classification"


def sigmoid_scores(logits: Column) -> Column:
    """Apply the sigmoid function to the logits element-wise."""
    return F.transform(logits, lambda logit: 1.0 / (1.0 + F.exp(-logit)))


def softmax_scores(logits: Column) -> Column:
    """Apply softmax to the logits, subtracting the maximum first to avoid overflow."""

    def normalize(weights: Column) -> Column:
        total = F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight)
        return let(
            total,
            lambda denominator: F.transform(
                weights, lambda weight: weight / denominator
            ),
        )

    weights = let(
        F.array_max(logits),
        lambda max_logit: F.transform(logits, lambda logit: F.exp(logit - max_logit)),
    )
    return let(weights, normalize)


def default_activation(
    problem_type: Column, n_labels: Column, configured_activation: Column
) -> Column:
    """Infer the activation name from a model's configuration."""
    return (
        F.when((problem_type == MULTI_LABEL) | (n_labels == 1), SIGMOID)
        .when((problem_type == SINGLE_LABEL) | (n_labels > 1), SOFTMAX)
        .otherwise(F.coalesce(configured_activation, F.lit(NO_ACTIVATION)))
    )


def named_activation(name: str) -> Column:
    """Eagerly validate a user-supplied activation name and return it as a literal column."""
    if name not in ACTIVATIONS:
        raise ValueError(
            f"unknown activation {name!r}; expected one of {', '.join(ACTIVATIONS)}"
        )
    return F.lit(name)


def activate(logits: Column, activation: Column) -> Column:
    """Apply the function named in the ``activation`` column. Return null for an unknown name."""
    return (
        F.when(activation == SIGMOID, sigmoid_scores(logits))
        .when(activation == SOFTMAX, softmax_scores(logits))
        .when(activation == NO_ACTIVATION, logits)
    )


def all_finite(logits: Column) -> Column:
    """Return whether ``logits`` is non-empty and has no null, NaN or infinite values."""
    is_finite = F.forall(
        logits, lambda logit: logit.isNotNull() & (F.abs(logit) < float("inf"))
    )
    return (F.size(logits) > 0) & is_finite


def argmax_label(scores: Column, labels: Column | Sequence[str]) -> Column:
    """Return the label with the highest score, breaking ties by lowest index."""
    labels = labels if isinstance(labels, Column) else F.lit(list(labels))
    return F.get(labels, F.array_position(scores, F.array_max(scores)).cast("int") - 1)


def get_label_score(scores: Column, labels: Column, label: Column | str) -> Column:
    """Return the score for ``label``, or null if it is not in ``labels``."""
    return F.get(scores, F.array_position(labels, label).cast("int") - 1)


def top_margin(scores: Column) -> Column:
    """Return the difference between the two highest scores."""
    return F.array_max(scores) - F.get(F.sort_array(scores, asc=False), 1)


def class_columns(values: Column, prefix: str, labels: Sequence[str]) -> list[Column]:
    """Expand an array into one named column per label."""
    return [
        values[i].alias(class_column(prefix, label)) for i, label in enumerate(labels)
    ]
