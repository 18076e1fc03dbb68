"""Word and offset helpers for lowercased text. Offsets are 0-based, inclusive and measured in code points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from notesieve.functions.expressions import let

WORD_CHARACTER = r"[\p{L}\p{N}]"
SEPARATOR = r"[^\p{L}\p{N}]"
ASCII_WHITE_SPACE = " \t\n\x0b\f\r"

# An uppercase letter cannot occur in lowercased text, so it is an unambiguous match delimiter.
MATCH_DELIMITER = "X"
DELIMITED_MATCH = f"{MATCH_DELIMITER}$0{MATCH_DELIMITER}"


def words(text: Column | str, min_length: int = 1) -> Column:
    """Extract words (maximal runs of Unicode letters and digits) in order."""
    return F.regexp_extract_all(text, F.lit(f"{WORD_CHARACTER}{{{min_length},}}"), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in the text."""
    return F.size(words(text))


def count_words_before(text: Column, position: Column) -> Column:
    """Count the words that end before ``position``."""
    prefix = F.substr(F.concat(text, F.lit(" ")), F.lit(1), position + 1)
    return F.regexp_count(prefix, F.lit(WORD_CHARACTER + SEPARATOR))


def strip_white_space(text: Column | str) -> Column:
    """Strip leading and trailing ASCII whitespace; Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(ASCII_WHITE_SPACE))


def has_content(text: Column) -> Column:
    """Return whether the text contains anything other than ASCII whitespace; false for null."""
    return text.isNotNull() & text.rlike(r"\S")


def delete_carriage_returns(text: Column | str) -> Column:
    """Remove all carriage returns from the text."""
    return F.replace(text, F.lit("\r"), F.lit(""))


def cumulative_lengths(segments: Column) -> Column:
    """Return the inclusive prefix sums of the string lengths in an array.

    The stride doubles on each pass, so the cost for a long note is O(n log n). Appending to an
    accumulator would be O(n^2).
    """

    def add_shifted(totals: Column, stride: Column) -> Column:
        return F.transform(
            totals,
            lambda total, i: total + F.coalesce(F.get(totals, i - stride), F.lit(0)),
        )

    powers_of_two = F.expr(
        f"array({', '.join(str(1 << exponent) for exponent in range(31))})"
    )
    n_passes = F.ceil(F.log2(F.size(segments) + 1)).cast("int")
    return F.aggregate(
        F.slice(powers_of_two, 1, n_passes),
        F.transform(segments, F.length),
        add_shifted,
    )


def extract_delimited_spans(text: Column) -> Column:
    """Extract the non-empty spans between delimiter pairs as an array of ``struct<start, end, text>``.

    Spark has no function that returns the offset of every match. Splitting on the delimiter yields
    alternating non-matches and matches, whose cumulative lengths give the offsets in the original text.
    """

    def to_span(part: Column, stop: Column) -> Column:
        return F.struct(
            (stop - F.length(part)).alias("start"),
            (stop - 1).alias("end"),
            part.alias("text"),
        )

    spans = let(
        F.split(text, MATCH_DELIMITER),
        lambda parts: F.zip_with(parts, cumulative_lengths(parts), to_span),
    )
    return F.filter(spans, lambda span, i: (i % 2 == 1) & (span["text"] != ""))
