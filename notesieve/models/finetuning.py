"""Fine-tune the weights of a vocabulary model on labelled contexts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notesieve.classes import CLASSES
from notesieve.functions.scores import softmax_scores
from notesieve.models.vocabulary import VocabularyModel, aggregate_elementwise
from notesieve.operators.partitioning import lookup_join
from notesieve.sources.scratch import materialize


def finetune_vocabulary(
    vocabulary: DataFrame,
    examples: DataFrame,
    epochs: int = 8,
    step_size: float = 0.05,
    initial_accumulator: float = 10.0,
) -> DataFrame:
    """Return the vocabulary table with each token's ``weights`` fine-tuned on the labelled ``examples``.

    Training starts from the pretrained weights, which stay in a DataFrame throughout. Each epoch is one
    full-batch AdaGrad step on the cross-entropy loss of the distinct examples. No weight changes by more than
    ``step_size`` per epoch, and ``initial_accumulator`` damps updates to tokens that appear in few examples.
    """
    tokenized = VocabularyModel(vocabulary).tokenize(
        examples.select("example_id", "label", "text")
    )
    tokens = materialize(tokenized).select(
        "example_id", "label", F.explode("token_ids").alias("token_id")
    )
    accumulator = F.array_repeat(F.lit(float(initial_accumulator)), len(CLASSES))
    model = vocabulary.select("token_id", "weights", accumulator.alias("squares"))
    logit_gradient = _logit_gradient()
    update_columns = _adagrad_update(step_size)
    for _ in range(epochs):
        weighted_tokens = lookup_join(tokens, model.drop("squares"), "token_id")
        scored = weighted_tokens.groupBy("example_id", "label").agg(
            aggregate_elementwise("sum", "weights", len(CLASSES)).alias("logits"),
            F.collect_list("token_id").alias("token_ids"),
        )
        token_errors = scored.select(
            logit_gradient.alias("error"), "token_ids"
        ).withColumn("token_id", F.explode("token_ids"))
        gradients = token_errors.groupBy("token_id").agg(
            aggregate_elementwise("sum", "error", len(CLASSES)).alias("gradient")
        )
        model = materialize(
            model.join(gradients, "token_id", "left").select(
                "token_id", *update_columns
            )
        )
    return vocabulary.drop("weights").join(model, "token_id").select(vocabulary.columns)


def _logit_gradient() -> Column:
    """Return the loss gradient with respect to ``logits``: the softmax probabilities minus the one-hot label."""
    return F.zip_with(
        softmax_scores(F.col("logits")),
        F.lit(list(CLASSES)),
        lambda probability, class_name: probability
        - (class_name == F.col("label")).cast("double"),
    )


def _adagrad_update(step_size: float) -> list[Column]:
    """Return columns for a token's updated ``weights`` and its accumulated squared gradients, ``squares``."""
    gradient = F.coalesce("gradient", F.array_repeat(F.lit(0.0), len(CLASSES)))
    accumulator = F.zip_with("squares", gradient, lambda acc, grad: acc + grad * grad)
    steps = F.zip_with(
        gradient, accumulator, lambda grad, acc: step_size * grad / F.sqrt(acc)
    )
    return [
        F.zip_with("weights", steps, lambda weight, step: weight - step).alias(
            "weights"
        ),
        accumulator.alias("squares"),
    ]
