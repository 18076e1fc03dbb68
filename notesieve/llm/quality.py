"""Remove low-quality lines and flag documents that lose too much text. Runs in one JVM pass with no shuffle.

Lines are delimited by line feeds and words by ASCII whitespace.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notesieve.functions.expressions import let, evaluate_once, safe_divide
from notesieve.llm.arrays import (
    covered_length,
    interval,
    merge_intervals,
    spaced,
    split_words,
    array_sum,
    window_hashes,
)
from notesieve.llm.rows import select_texts

REPEAT_WINDOW = 8

# Common site navigation labels, matched against the whole line.
NAVIGATION_LINES = (
    "back to top",
    "click here",
    "contact us",
    "continue reading",
    "learn more",
    "log in",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases that mark a short line as a legal or technical notice.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "todos los derechos reservados",
    "tous droits réservés",
    "use cookies",
    "uses cookies",
)

_SYMBOL = r"[#*$%&|<>]"
_NOISE = r"[#*$%&<>=~^!?](?<=[^!?]|[!?]{2})"
_SENTENCE_END = r"""[.!?…]["'”’»)\]]*+(?!\S)|[。！？।؟]"""
_MENU_SEPARATOR = "[|›•·]| [>»/] "

# Pack each window's start index into the low bits of its hash so windows can be sorted as plain integers.
_START_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for line-level and document-level quality checks."""

    max_noise_share: float = 0.08
    max_chars_per_menu_entry: int = 30
    max_notice_chars: int = 200
    max_lost_share: float = 0.5
    min_words: int = 20
    max_repeat_percent: int = 30


def first_failed_line_rule(
    line: Column, rules: QualityRules = QualityRules()
) -> Column:
    """Return the name of the first rule a line fails, or null if it passes all of them.

    - ``navigation``: a list of short, delimited menu entries, or a common link label.
    - ``boilerplate``: a short line containing a boilerplate phrase.
    - ``punctuation``: no sentence terminator, or a high density of symbols and repeated punctuation.

    Blank lines always pass.
    """

    def is_dense(pattern: str, min_count: int, min_ratio: float) -> Column:
        return F.regexp_count(line, F.lit(pattern)) >= F.greatest(
            F.lit(min_count), min_ratio * F.length(line)
        )

    def classify_by_phrase(lowered: Column) -> Column:
        is_link = F.btrim(lowered, F.lit(" \t\r.!…»›>")).isin(*NAVIGATION_LINES)
        is_notice = reduce(or_, map(lowered.contains, BOILERPLATE_PHRASES))
        return F.when(is_link, "navigation").when(is_notice, "boilerplate")

    failed_rule = F.coalesce(
        F.when(
            is_dense(_MENU_SEPARATOR, 2, 1 / rules.max_chars_per_menu_entry),
            "navigation",
        ),
        F.when(
            F.length(line) <= rules.max_notice_chars,
            let(F.lower(line), classify_by_phrase),
        ),
        F.when(
            ~line.rlike(_SENTENCE_END) | is_dense(_NOISE, 3, rules.max_noise_share),
            "punctuation",
        ),
    )
    return F.when(line.rlike(r"\S"), failed_rule)


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Remove lines flagged by :func:`first_failed_line_rule` and evaluate each document's quality.

    Returns ``doc_id``, the cleaned ``text``, ``n_removed_lines``, ``lost_share`` (the fraction of characters
    removed), and these metrics for the original text:

    - ``n_words`` and ``word_chars``: the word count and the total word length in code points;
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by any eight-word window that occurs more than once in the text.

    ``base_failed`` flags documents that are too short (including null or empty text) or too repetitive.
    ``kept`` is true if a document passes both checks and ``lost_share`` is at most ``max_lost_share``.
    Rows are evaluated independently, so ids may be null or non-unique and duplicate rows are preserved.
    """
    labeled_lines = F.transform(
        F.split("text", "\n"),
        lambda line: F.struct(
            line.alias("text"), first_failed_line_rule(line, rules).alias("fault")
        ),
    )
    parts = F.struct(labeled_lines.alias("lines"), split_words("text").alias("words"))
    parsed = (
        select_texts(docs)
        .select("*", evaluate_once(parts).alias("parts"))
        .select("doc_id", "text", "parts.*")
    )

    passed = F.filter("lines", lambda line: line["fault"].isNull())["text"]
    failed = F.filter("lines", lambda line: line["fault"].isNotNull())["text"]
    non_blank_lines = F.filter("lines.text", lambda line: line.rlike(r"\S"))
    metrics = F.struct(
        F.array_join(passed, "\n").alias("text"),
        F.size(failed).cast("long").alias("n_removed_lines"),
        safe_divide(
            array_sum(failed, F.length), array_sum(F.col("lines.text"), F.length), 0.0
        ).alias("lost_share"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(_SYMBOL)).cast("long").alias("n_symbols"),
        let(non_blank_lines, _count_duplicates).cast("long").alias("n_dup_lines"),
        _count_repeated_words(F.col("words")).alias("n_repeat_words"),
    )
    with_metrics = parsed.select(
        "doc_id", evaluate_once(metrics).alias("measures")
    ).select("doc_id", "measures.*")

    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | too_repetitive
    passes_checks = ~base_failed & (F.col("lost_share") <= rules.max_lost_share)
    return with_metrics.withColumns({"base_failed": base_failed, "kept": passes_checks})


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Hashing rules out most documents and windows; the remaining candidates are compared word for word.
    """

    def pack_start(window_hash: Column, start: Column) -> Column:
        return window_hash.bitwiseAND(-1 << _START_BITS).bitwiseOR(start)

    def build_window(start: Column) -> Column:
        passage = spaced(*(words[start + i] for i in range(REPEAT_WINDOW)))
        return F.struct(
            passage.alias("passage"),
            interval(start, start + REPEAT_WINDOW).alias("place"),
        )

    def count_from_hashes(hashes: Column) -> Column:
        candidates = _filter_duplicates_by_key(
            F.transform(hashes, pack_start),
            lambda packed: F.shiftright(packed, _START_BITS),
        )
        starts = F.transform(
            candidates,
            lambda packed: packed.bitwiseAND((1 << _START_BITS) - 1).cast("int"),
        )
        repeated = _filter_duplicates_by_key(
            F.transform(starts, build_window), lambda window: window["passage"]
        )
        return F.when(
            _count_duplicates(hashes) > 0,
            covered_length(merge_intervals(repeated["place"])),
        ).otherwise(0)

    return let(window_hashes(words, REPEAT_WINDOW), count_from_hashes)


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements whose ``key`` is not unique. Sorting ``values`` must make equal keys adjacent."""

    def filter_sorted(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda x, i: key(x).isin(
                key(F.get(ordered, i - 1)), key(F.get(ordered, i + 1))
            ),
        )

    return let(F.sort_array(values), filter_sorted)
