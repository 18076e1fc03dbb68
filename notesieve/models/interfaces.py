"""Model interfaces used by the jobs.

A model returns one row per distinct row of ``contexts`` and preserves every column except ``text``. It
deduplicates as part of the one shuffle it already requires, so callers do not need to deduplicate first.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame


class Classifier(Protocol):
    """A model that outputs one logit per label for each text."""

    labels: Sequence[str]

    def activation(self) -> Column:
        """Return the name of the activation function that converts this model's logits to scores."""

    def score_contexts(self, contexts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``logits``, in the order of :attr:`labels`."""


class Encoder(Protocol):
    """A model that embeds each text as a fixed-length vector."""

    def encode(self, contexts: DataFrame) -> DataFrame:
        """Replace ``text`` with its embedding (``features``) and the number of tokens encoded (``n_tokens``)."""
