"""Jobs that train and compare classifiers on the hand-labelled contexts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notesieve.models import experiments
from notesieve.models.finetuning import finetune_vocabulary
from notesieve.models.saved import (
    Model,
    TrainedClassifier,
    is_transformer,
    load_classifier,
    load_pretrained,
)
from notesieve.operators.examples import is_held_out, get_rejected_examples
from notesieve.operators.metrics import accuracy, overall_metrics
from notesieve.sources import schemas
from notesieve.sources.scratch import materialize
from notesieve.sources.tables import Location, publish, read_table

log = logging.getLogger(__name__)


def model_comparison_job(
    spark: SparkSession, examples: Location, encoder: str, model: Model, output: str
) -> DataFrame:
    """Train six models and compare them with the given classifier on the same held-out examples.

    Writes the ``rejected``, ``predictions`` and ``metrics`` tables under ``output`` and returns ``metrics``.
    """
    valid_df = _quarantine_invalid_examples(_read_examples(spark, examples), output)
    predictions = experiments.compare_models(
        valid_df, load_pretrained(spark, encoder), load_classifier(spark, model)
    )
    return _publish_comparison(predictions, "model", valid_df, output)


def feature_set_comparison_job(
    spark: SparkSession, examples: Location, encoder: str, output: str
) -> DataFrame:
    """Compare SVM feature sets: the embedding alone, and combined with the term, the template type, or both.

    Writes the ``rejected``, ``predictions`` and ``metrics`` tables under ``output`` and returns ``metrics``.
    """
    valid_df = _quarantine_invalid_examples(
        read_table(spark, examples, schemas.TRAIN_EXAMPLES), output
    )
    predictions = experiments.compare_feature_sets(
        valid_df, load_pretrained(spark, encoder)
    )
    return _publish_comparison(predictions, "feature_set", valid_df, output)


def cross_validation_job(
    spark: SparkSession, examples: Location, encoder: str, output: str
) -> DataFrame:
    """Cross-validate an SVM on the encoder's embeddings, with folds grouped by note.

    Writes ``predictions`` and per-fold accuracy ``metrics`` under ``output`` and returns ``predictions``.
    """
    valid_df = experiments.prepare_examples(_read_examples(spark, examples))
    encoded = experiments.encode_examples(valid_df, load_pretrained(spark, encoder))
    predictions = publish(experiments.cross_validate(encoded), f"{output}/predictions")
    for row in sorted(
        publish(accuracy(predictions, ["fold"]), f"{output}/metrics").collect()
    ):
        log.info("fold %d: accuracy %.3f on %d examples", row.fold, row.accuracy, row.n)
    return predictions


def train_classifier_job(spark: SparkSession, examples: Location, output: str) -> None:
    """Train an SVM on the TF-IDF vectors of all labelled contexts and save it for the prediction jobs."""
    valid_df = experiments.prepare_examples(_read_examples(spark, examples))
    TrainedClassifier.fit_words(valid_df).save(spark, output)


def finetune_job(
    spark: SparkSession, examples: Location, pretrained: str, output: str
) -> DataFrame:
    """Fine-tune a pretrained model on the labelled contexts and save it for the prediction jobs.

    For a vocabulary model, all weights are updated. An ONNX graph cannot be trained, so it stays frozen
    and a new classification head is fitted. Returns the saved model's held-out predictions.
    """
    valid_df = experiments.prepare_examples(_read_examples(spark, examples))
    train_df = valid_df.filter(~is_held_out()).select("example_id", "label", "text")
    if is_transformer(spark, pretrained):
        TrainedClassifier.fit_head(train_df, pretrained).save(spark, output)
    else:
        publish(
            finetune_vocabulary(
                read_table(spark, pretrained, schemas.MODEL_VOCAB), train_df
            ),
            output,
        )
    scored = experiments.classifier_predictions(
        valid_df.filter(is_held_out()), load_classifier(spark, output)
    )
    predictions = materialize(scored)
    result = accuracy(predictions, []).first()
    log.info(
        "%d of %d held-out examples are classified correctly",
        result.n_correct,
        result.n,
    )
    return predictions


def _read_examples(spark: SparkSession, examples: Location) -> DataFrame:
    return read_table(
        spark, examples, schemas.TRAIN_EXAMPLES, optional=("term", "template_type")
    )


def _quarantine_invalid_examples(df: DataFrame, output: str) -> DataFrame:
    publish(get_rejected_examples(df), f"{output}/rejected")
    return experiments.prepare_examples(df)


def _publish_comparison(
    predictions: DataFrame, group_col: str, valid_df: DataFrame, output: str
) -> DataFrame:
    published = publish(predictions, f"{output}/predictions")
    n_train = F.lit(valid_df.filter(~is_held_out()).count()).cast("long")
    metrics = overall_metrics(published, [group_col]).select(
        group_col,
        n_train.alias("n_train"),
        F.col("n").alias("n_test"),
        "accuracy",
        "macro_f1",
    )
    return publish(metrics, f"{output}/metrics")
