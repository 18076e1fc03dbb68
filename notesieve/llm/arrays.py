"""Column expressions for per-document arrays, all subquadratic in document length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from notesieve.functions.expressions import let

INTERVALS = "array<struct<start: int, end: int>>"


def split_words(text: Column | str) -> Column:
    """Split text on ASCII whitespace without normalizing the words."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def indices(start: Column, stop: Column) -> Column:
    """Return the integers in ``[start, stop)``, or an empty array if the range is empty."""
    return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(
        F.array().cast("array<int>")
    )


def map_sliding_windows(
    values: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each sliding window of ``width`` elements.

    Elements are accessed by index because ``slice`` inside a lambda copies the whole array.
    """

    def map_windows(array: Column) -> Column:
        starts = indices(F.lit(0), F.size(array) - (width - 1))
        return F.transform(
            starts,
            lambda start: combine(
                array[start], *(array[start + i] for i in range(1, width))
            ),
        )

    return let(values, map_windows)


def window_hashes(values: Column, width: int) -> Column:
    """Hash each sliding window of ``width`` elements by recursively combining the hashes of its two halves."""
    if width == 1:
        return F.transform(values, lambda value: F.xxhash64(value))
    shift = width // 2

    def combine_halves(halves: Column) -> Column:
        n_windows = F.greatest(F.size(halves) - shift, F.lit(0))
        left_halves = F.slice(halves, 1, n_windows)
        right_halves = F.slice(halves, 1 + shift, n_windows)
        return F.zip_with(
            left_halves, right_halves, lambda left, right: F.xxhash64(left, right)
        )

    return let(
        window_hashes(values, width - shift) if width > 2 else values, combine_halves
    )


def spaced(*words: Column) -> Column:
    """Join the words with single spaces."""
    return F.concat_ws(" ", *words)


def interval(start: Column, end: Column) -> Column:
    """Build one element of an :data:`INTERVALS` array."""
    return F.struct(start.alias("start"), end.alias("end"))


def merge_intervals(intervals: Column) -> Column:
    """Merge overlapping and adjacent intervals, returning them in sorted order."""
    covered_positions = F.flatten(
        F.transform(intervals, lambda span: indices(span["start"], span["end"]))
    )

    def to_intervals(positions: Column) -> Column:
        starts = F.filter(
            positions,
            lambda position, i: ~F.get(positions, i - 1).eqNullSafe(position - 1),
        )
        inclusive_ends = F.filter(
            positions,
            lambda position, i: ~F.get(positions, i + 1).eqNullSafe(position + 1),
        )
        return F.zip_with(
            starts, inclusive_ends, lambda first, last: interval(first, last + 1)
        )

    return let(F.sort_array(F.array_distinct(covered_positions)), to_intervals)


def array_sum(values: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each array element and return the sum as a long."""
    return F.aggregate(
        values, F.lit(0).cast("long"), lambda acc, value: acc + func(value)
    )


def covered_length(intervals: Column) -> Column:
    """Return the total length of the intervals, which must not overlap."""
    return array_sum(intervals, lambda span: span["end"] - span["start"])
