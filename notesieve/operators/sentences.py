"""Split notes into one row per sentence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notesieve.functions.expressions import evaluate_once
from notesieve.functions.sentences import PLAIN, Splitter, sentence_bounds
from notesieve.functions.text import delete_carriage_returns, cumulative_lengths
from notesieve.operators.documents import get_passthrough_columns, distinct_documents


def split_sentences(notes: DataFrame, splitter: Splitter = PLAIN) -> DataFrame:
    """Return one row per sentence with ``doc_id``, ``sent_num``, ``sent_begin``, ``sent_end`` and ``text``."""
    documents = distinct_documents(notes.select("doc_id", "text"))
    return clean_sentences(explode_sentences(documents, splitter, positions=True))


def clean_sentences(sentences: DataFrame, column: str = "text") -> DataFrame:
    """Remove carriage returns from sentences whose offsets have already been computed."""
    return sentences.withColumn(column, delete_carriage_returns(column))


def explode_sentences(
    documents: DataFrame,
    splitter: Splitter = PLAIN,
    positions: bool = False,
    context_offsets: Sequence[int] = (),
) -> DataFrame:
    """Explode preprocessed notes into one row per sentence, with ``sent_num`` and the sentence ``text``.

    ``positions`` adds ``sent_begin`` and ``sent_end``. ``context_offsets`` adds a ``context`` array of the
    sentences at those relative offsets, with nulls where out of bounds. Context is built by zipping shifted
    arrays, which avoids both copying the full note to each row and the shuffle of a window function.
    """
    segments = F.col("_pieces")
    array_cols = {"_own": segments}
    output_cols = [F.col("text")]
    if positions:
        array_cols["_stop"] = cumulative_lengths(segments)
        output_cols = [
            *sentence_bounds(F.col("text"), F.col("_row._stop")),
            *output_cols,
        ]
    if context_offsets:
        shifted = {
            f"_near_{i}": _shift_array(segments, offset)
            for i, offset in enumerate(context_offsets)
        }
        array_cols.update(shifted)
        output_cols.append(
            F.array([splitter.sentence_of(f"_row.{name}") for name in shifted]).alias(
                "context"
            )
        )

    passthrough_cols = get_passthrough_columns(documents)
    return (
        documents.select(
            *passthrough_cols,
            evaluate_once(splitter.cut(F.col("text"))).alias("_pieces"),
        )
        .withColumns(array_cols)
        .select(
            *passthrough_cols,
            F.posexplode(F.arrays_zip(*array_cols)).alias("sent_num", "_row"),
        )
        .withColumn("text", evaluate_once(splitter.sentence_of("_row._own")))
        .select(*passthrough_cols, "sent_num", *output_cols)
    )


def explode_notes_and_sentences(
    documents: DataFrame, splitter: Splitter = PLAIN
) -> DataFrame:
    """Return one row for each preprocessed note's full ``text`` (``part`` 0), plus one row per sentence.

    Applying the same predicate to both row types counts matching notes and instances in a single scan.
    """
    passthrough_cols = get_passthrough_columns(documents)
    segments = F.array_prepend(
        splitter.cut(F.coalesce("text", F.lit(""))), F.col("text")
    )
    exploded = documents.select(
        *passthrough_cols, F.posexplode(segments).alias("part", "_piece")
    )
    text = F.when(F.col("part") == 0, F.col("_piece")).otherwise(
        splitter.sentence_of("_piece")
    )
    return exploded.select(*passthrough_cols, "part", evaluate_once(text).alias("text"))


def _shift_array(items: Column, offset: int) -> Column:
    """Shift an array so that index ``i`` holds element ``i + offset``, without increasing its length."""
    if offset < 0:
        return F.slice(
            F.concat(F.array_repeat(F.lit(None), -offset), items), 1, F.size(items)
        )
    return F.slice(items, offset + 1, F.size(items)) if offset else items
