"""Step 4: classify contexts and decode precomputed model logits."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notesieve.classes import CLASSES, class_column
from notesieve.functions.expressions import evaluate_once
from notesieve.functions.scores import (
    ACTIVATIONS,
    activate,
    all_finite,
    argmax_label,
    class_columns,
    default_activation,
    named_activation,
    get_label_score,
    softmax_scores,
)
from notesieve.models.interfaces import Classifier
from notesieve.operators.partitioning import lookup_join
from notesieve.sources.frames import collect_bounded

log = logging.getLogger(__name__)

# Models are registered manually, so exceeding this limit suggests the wrong input table.
MAX_MODELS = 10_000

# Mean probabilities within this tolerance are tied; they differ only due to floating-point summation order.
_TIE_TOLERANCE = 1e-12


def output_labels(model: Classifier) -> Sequence[str]:
    """Return the labels for the probability columns: the usage classes in order, or the model's custom labels."""
    return CLASSES if set(model.labels) <= set(CLASSES) else model.labels


def classify_contexts(contexts: DataFrame, model: Classifier) -> DataFrame:
    """Replace ``text`` with the model's ``logits`` and ``prediction``, breaking ties by class order."""
    labels = [label for label in output_labels(model) if label in model.labels]
    ordered_logits = F.array(
        *(F.get("logits", model.labels.index(label)) for label in labels)
    )
    return model.score_contexts(contexts).withColumn(
        "prediction", argmax_label(ordered_logits, labels)
    )


def predict(contexts: DataFrame, model: Classifier) -> DataFrame:
    """Replace ``text`` with the ``prediction`` and one ``prob_`` column per class."""
    scores = evaluate_once(activate(F.col("logits"), model.activation()))
    label_scores = {label: F.get("scores", i) for i, label in enumerate(model.labels)}
    null_score = F.lit(None).cast("double")
    probabilities = {
        class_column("prob", label): label_scores.get(label, null_score)
        for label in output_labels(model)
    }
    scored = classify_contexts(contexts, model).withColumn("scores", scores)
    return scored.withColumns(probabilities).drop("logits", "scores")


def apply_activation(
    outputs: DataFrame, configs: DataFrame, strict: bool = False
) -> DataFrame:
    """Return one ``score`` per finite logit, using each model's configured activation.

    Models with an unknown activation are logged as errors and skipped, or raise ``ValueError`` if ``strict``.
    """
    models = configs.select("model_id", _configured_activation().alias("activation"))
    is_supported = F.col("activation").isin(*ACTIVATIONS)
    for model_id, activation in collect_bounded(
        models.filter(~is_supported), MAX_MODELS, "models"
    ):
        message = f"model {model_id} has the unknown activation {activation!r}"
        if strict:
            raise ValueError(message)
        log.error(message)
    return _explode_scores(
        lookup_join(
            _filter_finite_outputs(outputs), models.filter(is_supported), "model_id"
        )
    )


def override_activation(outputs: DataFrame, activation: str) -> DataFrame:
    """Return one ``score`` per finite logit, using ``activation`` instead of the model's configured one."""
    return _explode_scores(
        _filter_finite_outputs(outputs).withColumn(
            "activation", named_activation(activation)
        )
    )


def top_label(outputs: DataFrame, configs: DataFrame) -> DataFrame:
    """Return the top-1 label and score for each output, including for multi-label models."""
    scores = F.col("scores")
    return _decode_outputs(outputs, configs).select(
        "example_id",
        "model_id",
        argmax_label(scores, F.col("class_labels")).alias("prediction"),
        F.array_max(scores).alias("score"),
    )


def class_probabilities(outputs: DataFrame, configs: DataFrame) -> DataFrame:
    """Return one ``prob_`` column per class, matched by label name; null if the model lacks that label."""
    scores = F.col("scores")
    labels = F.col("class_labels")
    columns = (
        get_label_score(scores, labels, label).alias(class_column("prob", label))
        for label in CLASSES
    )
    return _decode_outputs(outputs, configs).select("example_id", "model_id", *columns)


def get_complete_outputs(outputs: DataFrame, configs: DataFrame) -> DataFrame:
    """Return distinct outputs with one finite logit per class, joined to their model configuration."""
    models = configs.filter(F.size("class_labels") == len(CLASSES))
    return lookup_join(
        _filter_finite_outputs(outputs.filter(F.size("logits") == len(CLASSES))),
        models,
        "model_id",
    )


def with_probabilities(complete_outputs: DataFrame) -> DataFrame:
    """Add softmax ``probabilities`` to complete outputs, in class order."""
    ordered_scores = F.array(
        *(
            get_label_score(F.col("scores"), F.col("class_labels"), label)
            for label in CLASSES
        )
    )
    scored = complete_outputs.withColumn(
        "scores", evaluate_once(softmax_scores(F.col("logits")))
    )
    return scored.withColumn("probabilities", ordered_scores).drop("scores")


def ensemble_predictions(
    outputs: DataFrame, configs: DataFrame, weights: Mapping[str, float]
) -> DataFrame:
    """Compute the weighted mean of model probabilities for examples scored by every model in the ensemble.

    ``weights`` is keyed by model name. If several models share a name, the one with the lowest ID is used.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("an ensemble needs models with positive weights")
    weight_map = F.map_from_arrays(
        F.lit(list(weights)),
        F.lit([w / sum(weights.values()) for w in weights.values()]),
    )
    members = (
        configs.filter(F.col("model_name").isin(*weights))
        .groupBy("model_name")
        .agg(
            F.min("model_id").alias("model_id"),
            F.min_by("class_labels", "model_id").alias("class_labels"),
        )
        .withColumn("share", weight_map[F.col("model_name")])
    )
    scored = with_probabilities(get_complete_outputs(outputs, members))
    means = F.array(
        *(
            F.sum(F.col("probabilities")[i] * F.col("share"))
            for i in range(len(CLASSES))
        )
    )
    combined = scored.groupBy("example_id").agg(
        means.alias("means"), F.count("*").alias("n_votes")
    )
    is_max = F.transform(
        "means", lambda mean: mean >= F.array_max("means") - _TIE_TOLERANCE
    )
    return combined.filter(F.col("n_votes") == len(weights)).select(
        "example_id",
        argmax_label(is_max, CLASSES).alias("prediction"),
        *class_columns(F.col("means"), "prob", CLASSES),
    )


def _filter_finite_outputs(outputs: DataFrame) -> DataFrame:
    return (
        outputs.select("example_id", "model_id", "logits")
        .filter(all_finite(F.col("logits")))
        .distinct()
    )


def _configured_activation() -> Column:
    return default_activation(
        F.col("problem_type"), F.size("class_labels"), F.col("function_to_apply")
    )


def _explode_scores(outputs: DataFrame) -> DataFrame:
    scores = F.posexplode(activate(F.col("logits"), F.col("activation"))).alias(
        "logit_index", "score"
    )
    return outputs.select("*", scores).select(
        "example_id", "model_id", "logit_index", "activation", "score"
    )


def _decode_outputs(outputs: DataFrame, configs: DataFrame) -> DataFrame:
    """Filter to outputs with exactly one finite logit per model label and add their ``scores``."""
    models = configs.select(
        "model_id", "class_labels", _configured_activation().alias("activation")
    )
    joined = lookup_join(_filter_finite_outputs(outputs), models, "model_id")
    valid_outputs = joined.filter(F.size("logits") == F.size("class_labels"))
    return valid_outputs.withColumn(
        "scores", evaluate_once(activate(F.col("logits"), F.col("activation")))
    )
