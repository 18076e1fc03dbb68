"""Sentence splitters. Every operator that needs sentences takes one as a parameter."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from notesieve.functions.expressions import let
from notesieve.functions.patterns import WORD_START
from notesieve.functions.text import ASCII_WHITE_SPACE, cumulative_lengths

# Abbreviations whose periods do not end a sentence.
CLINICAL_ABBREVIATIONS = (
    "dr.",
    "pt.",
    "vs.",
    "approx.",
    "e.g.",
    "y.o.",
    "b.i.d.",
    "t.i.d.",
    "p.r.n.",
)

# Placeholder for a protected period during splitting. It cannot occur in lowercased text.
_PROTECTED_PERIOD = "P"


@dataclass(frozen=True)
class Splitter:
    """A sentence splitting strategy for lowercased text.

    ``cut`` splits a text into contiguous segments, each made of leading ``gap`` characters followed by
    one sentence. It never splits inside a word. Characters between sentences are preserved, so
    cumulative segment lengths give the character offsets.
    """

    cut: Callable[[Column], Column]
    gap: str

    def sentence_of(self, segment: Column | str) -> Column:
        """Strip the leading ``gap`` characters from a segment."""
        return F.ltrim(segment, F.lit(self.gap))

    def sentences(self, text: Column) -> Column:
        """Split text into an array of ``struct<sent_num, sent_begin, sent_end, text>``; empty for null text."""

        def build_sentences(segments: Column) -> Column:
            def build_sentence(stop: Column, i: Column) -> Column:
                sentence = self.sentence_of(segments[i])
                return F.struct(
                    i.alias("sent_num"),
                    *sentence_bounds(sentence, stop),
                    sentence.alias("text"),
                )

            return F.transform(cumulative_lengths(segments), build_sentence)

        return let(self.cut(F.coalesce(text, F.lit(""))), build_sentences)


def sentence_bounds(sentence: Column, stop: Column) -> tuple[Column, Column]:
    """Return a sentence's inclusive ``sent_begin`` and ``sent_end``, given its exclusive end offset ``stop``."""
    return (stop - F.length(sentence)).alias("sent_begin"), (stop - 1).alias("sent_end")


def plain_splitter(terminators: str = ".!?") -> Splitter:
    """Build a splitter that ends a sentence after each run of ``terminators`` and at each line feed."""
    escaped = re.escape(terminators)
    pattern = rf"\G[{escaped}\s]*+[^{escaped}\n]+[{escaped}]*"
    return Splitter(
        lambda text: F.regexp_extract_all(text, F.lit(pattern), 0),
        ASCII_WHITE_SPACE + terminators,
    )


def clinical_splitter(
    abbreviations: Sequence[str] = CLINICAL_ABBREVIATIONS,
) -> Splitter:
    """Build a variant of :func:`plain_splitter` that ignores periods in decimals and abbreviations."""
    base_splitter = plain_splitter()
    protected_pattern = _protected_period_pattern(abbreviations)

    def split_text(text: Column) -> Column:
        segments = base_splitter.cut(
            F.regexp_replace(text, protected_pattern, _PROTECTED_PERIOD)
        )
        return F.transform(
            segments,
            lambda segment: F.replace(segment, F.lit(_PROTECTED_PERIOD), F.lit(".")),
        )

    return Splitter(split_text, base_splitter.gap)


def _protected_period_pattern(abbreviations: Sequence[str]) -> str:
    """Build a regex for a protected period. Lookarounds are evaluated only after a period is matched."""
    lookarounds = [r"(?<=[0-9]\.)(?=[0-9])"]
    for abbreviation in abbreviations:
        for period in re.finditer(r"\.", abbreviation):
            prefix = abbreviation[: period.end()]
            suffix = abbreviation[period.end() :]
            lookarounds.append(
                f"(?<={WORD_START}{re.escape(prefix)})(?={re.escape(suffix)})"
            )
    return rf"\.(?:{'|'.join(lookarounds)})"


PLAIN = plain_splitter()
CLINICAL = clinical_splitter()
