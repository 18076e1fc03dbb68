"""A lookup-table model that maps each token to class weights and an embedding.

Inference joins tokens to the table and aggregates per context, so it runs entirely in the JVM.
A small table is broadcast. A larger one uses a shuffle join, with frequent words salted to reduce skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notesieve.classes import CLASSES
from notesieve.functions.expressions import evaluate_once
from notesieve.functions.scores import SOFTMAX, named_activation
from notesieve.functions.text import words
from notesieve.operators.documents import get_passthrough_columns
from notesieve.operators.partitioning import fits_broadcast, salted_join
from notesieve.sources.frames import collect_bounded

START, END, UNKNOWN = "[CLS]", "[SEP]", "[UNK]"
MAX_TOKENS = 512
MAX_WORDS = MAX_TOKENS - 2

# Number of identical input rows in a group; each contributes one token at position 0.
_DUPLICATE_COUNT_SQL = "count_if(_place = 0)"


class VocabularyModel:
    """Tokenizer, classifier and encoder backed by a table of ``token_id``, ``token``, ``weights`` and ``embedding``.

    A text is tokenized as ``[CLS]``, its words truncated to fit ``max_tokens``, and ``[SEP]``. Its logits
    are the sum of the token weights, and its encoding is the mean of the token embeddings. ``labels`` names
    the weights by position.
    """

    def __init__(
        self,
        vocabulary: DataFrame,
        max_tokens: int = MAX_TOKENS,
        labels: Sequence[str] = CLASSES,
        activation: str = SOFTMAX,
    ):
        names = (START, END, UNKNOWN)
        special_rows = collect_bounded(
            vocabulary.filter(F.col("token").isin(*names)), len(names), "special tokens"
        )
        rows_by_token = {row.token: row for row in special_rows}
        if missing := [name for name in names if name not in rows_by_token]:
            raise ValueError(f"the vocabulary lacks {', '.join(missing)}")
        self.labels = tuple(labels)
        self._activation = named_activation(activation)
        self._vocabulary = vocabulary
        self._is_small = fits_broadcast(vocabulary)
        self._unknown = rows_by_token[UNKNOWN]
        self._max_words = max_tokens - 2
        if len(self.labels) != len(self._unknown.weights):
            raise ValueError(
                f"the vocabulary has {len(self._unknown.weights)} weights for {len(self.labels)} labels"
            )

    def activation(self) -> Column:
        """Return the name of the activation function that converts logits to scores."""
        return self._activation

    def tokenize(self, contexts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``token_ids``, ``n_words``, ``n_unknown`` and ``truncated``."""
        token_ids = F.sort_array(F.collect_set(F.struct("_place", "_value")))[
            "_value"
        ].alias("token_ids")
        tokenized = self._per_context(
            contexts, "token_id", token_ids, F.max("_n_words").alias("n_words")
        )
        n_unknown = F.size(
            F.filter("token_ids", lambda token_id: token_id == self._unknown.token_id)
        )
        return tokenized.withColumns(
            {"n_unknown": n_unknown, "truncated": F.col("n_words") > self._max_words}
        )

    def score_contexts(self, contexts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``logits`` in the order of :attr:`labels`."""
        logits = ", ".join(
            f"sum(_value[{i}]) / {_DUPLICATE_COUNT_SQL}"
            for i in range(len(self.labels))
        )
        return self._per_context(
            contexts, "weights", F.expr(f"array({logits})").alias("logits")
        )

    def encode(self, contexts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``n_tokens`` and ``features``, the mean-pooled token embeddings."""
        n_tokens = F.expr(f"int(count(*) div {_DUPLICATE_COUNT_SQL})").alias("n_tokens")
        features = aggregate_elementwise(
            "avg", "_value", len(self._unknown.embedding)
        ).alias("features")
        return self._per_context(contexts, "embedding", n_tokens, features)

    def _per_context(
        self, contexts: DataFrame, value_col: str, *aggregates: Column
    ) -> DataFrame:
        """Join tokens to the vocabulary and aggregate them for each distinct input row.

        ``aggregates`` can reference a token's position as ``_place`` and its ``value_col`` as ``_value``.
        """
        keys = get_passthrough_columns(contexts)
        word_arrays = contexts.select(
            *keys,
            F.xxhash64("text").alias("_text"),
            evaluate_once(_words()).alias("_words"),
        )
        sequence = F.concat(
            F.lit([START]), F.slice("_words", 1, self._max_words), F.lit([END])
        )
        with_counts = word_arrays.withColumn("_n_words", F.size("_words"))
        tokens = with_counts.select(
            *keys, "_text", "_n_words", F.posexplode(sequence).alias("_place", "_token")
        )
        lookup = self._vocabulary.select(
            F.col("token").alias("_token"), F.col(value_col).alias("_value")
        )
        if self._is_small:
            joined = tokens.join(F.broadcast(lookup), "_token", "left")
        else:
            joined = salted_join(tokens, lookup, "_token", "left")
        token_values = joined.withColumn(
            "_value", F.coalesce("_value", F.lit(self._unknown[value_col]))
        )
        return token_values.groupBy(*keys, "_text").agg(*aggregates).drop("_text")


def aggregate_elementwise(aggregate: str, column: str, length: int) -> Column:
    """Aggregate arrays element-wise, using a fixed-size buffer for partial aggregation before the shuffle."""
    return F.expr(
        f"array({', '.join(f'{aggregate}({column}[{i}])' for i in range(length))})"
    )


def _words() -> Column:
    return words(F.lower(F.coalesce("text", F.lit(""))))
