"""Validation and train/test splitting of hand-labelled examples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notesieve.classes import CLASSES

N_FOLDS = 5


def has_valid_label() -> Column:
    """Return whether ``label`` exactly matches a class name."""
    return F.col("label").isin(*CLASSES).eqNullSafe(True)


def get_examples_with_text(examples: DataFrame) -> DataFrame:
    """Return distinct examples with non-null text, regardless of label."""
    return examples.filter(F.col("text").isNotNull()).distinct()


def get_labelled_examples(examples: DataFrame) -> DataFrame:
    """Return distinct examples with non-null text and a valid label."""
    return get_examples_with_text(examples.filter(has_valid_label()))


def get_rejected_examples(examples: DataFrame) -> DataFrame:
    """Return examples unusable for training, with a ``reason`` of ``no_text`` or ``invalid_label``."""
    reason = F.when(F.col("text").isNull(), "no_text").when(
        ~has_valid_label(), "invalid_label"
    )
    return (
        examples.select("example_id", "label", reason.alias("reason"))
        .dropna(subset="reason")
        .distinct()
    )


def fold(n_folds: int = N_FOLDS) -> Column:
    """Assign a fold by ``doc_id`` so that a note's overlapping contexts do not leak across folds."""
    return F.pmod("doc_id", F.lit(n_folds)).cast("int")


def is_held_out() -> Column:
    """Return whether an example is in the held-out test set (fold 0)."""
    return fold() == 0
