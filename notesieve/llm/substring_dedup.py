"""Remove duplicate passages across a corpus by counting the Rabin-Karp hashes of sliding word windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notesieve.llm.arrays import INTERVALS, covered_length
from notesieve.llm.blocks import (
    blocks,
    to_list_array,
    lengths_to_offsets,
    run_starts,
    from_utf8_buffers,
    to_utf8_buffers,
)
from notesieve.llm.rows import join_findings, select_keyed_texts
from notesieve.llm.window_counts import RepeatedWindows, WindowCounter
from notesieve.sources.scratch import materialize_as_parquet

WINDOW_WORDS = 35


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed,
    whether they are in the same text, another text or a duplicate row. Text shorter than a window is
    unchanged, and null text is treated as empty. Every row is returned regardless of its id.

    Returns ``doc_id``, the remaining ``text`` with its whitespace preserved, the original ``n_words``, the
    merged word intervals ``removed`` and their total length ``n_removed``.
    """
    texts = select_keyed_texts(docs)
    removals = WindowCounter(window).find_repeats(
        texts,
        lambda repeats: _removal_intervals(repeats, window),
        f"key long, removed {INTERVALS}",
    )
    annotated = join_findings(
        texts,
        materialize_as_parquet(removals.dropDuplicates(["key"]), "repeated-passages"),
    )
    annotated = annotated.select(
        "doc_id",
        "text",
        F.coalesce("removed", F.array().cast(INTERVALS)).alias("removed"),
    )
    deduped = annotated.mapInArrow(
        _remove_intervals,
        f"doc_id long, text string, n_words long, removed {INTERVALS}",
    )
    return deduped.withColumn("n_removed", covered_length(F.col("removed")))


def _removal_intervals(repeats: RepeatedWindows, window: int) -> pa.Table:
    """Merge each text's overlapping or adjacent repeated windows into intervals."""
    text_indices = repeats.texts
    starts = repeats.starts.astype(np.int32)
    is_start = (np.diff(text_indices, prepend=-1) != 0) | (
        np.diff(starts, prepend=0) > window
    )
    is_end = np.roll(is_start, -1)
    intervals = pa.StructArray.from_arrays(
        [starts[is_start], starts[is_end] + window], ["start", "end"]
    )
    group_starts = run_starts(text_indices[is_start])
    removed = to_list_array(intervals, np.append(group_starts, len(intervals)))
    return pa.table(
        {"key": repeats.keys[text_indices[is_start][group_starts]], "removed": removed}
    )


def _remove_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the words in each interval, including trailing whitespace up to the next word or the end of the text."""
    for block in blocks(batches):
        data, offsets = to_utf8_buffers(block["text"])
        word_starts = _word_starts(data, offsets)
        word_offsets = np.searchsorted(word_starts, offsets)

        n_intervals, intervals = (
            block["removed"].value_lengths().to_numpy(),
            block["removed"].flatten(),
        )
        row_indices = np.repeat(np.arange(len(block)), n_intervals)
        starts, ends = (
            word_starts[word_offsets[row_indices] + bounds.to_numpy()]
            for bounds in intervals.flatten()
        )
        ends = np.minimum(ends, offsets[row_indices + 1])

        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        remaining = from_utf8_buffers(
            data[keep_mask],
            offsets
            - lengths_to_offsets(ends - starts)[lengths_to_offsets(n_intervals)],
        )
        columns = [
            block["doc_id"],
            remaining.cast(pa.string()),
            np.diff(word_offsets),
            block["removed"],
        ]
        yield pa.record_batch(columns, ["doc_id", "text", "n_words", "removed"])


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each word, followed by ``len(data)`` as a sentinel."""
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.append(True, is_space)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary & np.append(~is_space, True))
