"""Find benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Only the minimum k-gram hash in each window of words is kept. Two texts that share a window share its
minimum hash, so joining on these fingerprints finds every shared window while processing a third of the
positions. Each match is then expanded to the surrounding candidate windows, which are verified word for word.
Everything runs in the JVM.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lower-cased.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notesieve.functions.expressions import let, evaluate_once
from notesieve.llm.arrays import (
    INTERVALS,
    covered_length,
    indices,
    interval,
    merge_intervals,
    map_sliding_windows,
    spaced,
    window_hashes,
)
from notesieve.llm.rows import (
    join_findings,
    select_keyed_rows,
    select_keyed_texts,
    text_or_empty,
)
from notesieve.operators.partitioning import lookup_join, split_by_key_bitmap
from notesieve.sources.scratch import materialize_as_parquet

WINDOW_WORDS = 10

# List separators individually: Java's regex engine compiles them to a bitmap, whereas it tests ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(0x80) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Report where each document contains ``window`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. An item shorter than ``window`` counts as one window, and one without
    words matches nothing. An item with a null id produces hits but is omitted from ``item_ids``; rows sharing an id
    count as one item. Every document row is returned regardless of its id; a null text has no words.

    Returns ``doc_id``, ``n_words``, the maximal word intervals ``hits``, their total length ``n_hit`` and
    the sorted ``item_ids``.
    """
    matches = _find_matching_windows(docs, benchmark, window)
    word_counts = select_keyed_texts(docs).withColumn(
        "n_words", F.regexp_count("text", F.lit(_WORD)).cast("long")
    )
    hits = F.coalesce("hits", F.array().cast(INTERVALS))
    return join_findings(word_counts.drop("text"), matches).select(
        "doc_id",
        "n_words",
        hits.alias("hits"),
        covered_length(hits).alias("n_hit"),
        F.coalesce(
            "item_ids", F.array().cast(matches.schema["item_ids"].dataType)
        ).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows for which :func:`find_contamination` reports no hits, preserving all columns."""
    matches = _find_matching_windows(docs, benchmark, window)
    candidate_rows, clean_rows = split_by_key_bitmap(
        select_keyed_rows(docs), matches, "key"
    )
    return (
        candidate_rows.join(matches, "key", "left_anti")
        .unionByName(clean_rows)
        .select("row.*")
    )


def winnow(words: Column, span: int) -> Column:
    """Select fingerprints, as ``struct<start, fingerprint>``, so that any ``span`` consecutive words contain one.

    ``start`` is the first window that the fingerprint covers. It covers at most as many windows as there are
    k-grams per window, because a new one is emitted whenever the minimum hash changes or leaves the window.
    """

    def select_fingerprints(hashes: Column, minima: Column) -> Column:
        def emit_if_new(minimum: Column, start: Column) -> Column:
            is_new = (
                (start == 0)
                | (F.get(minima, start - 1) != minimum)
                | (F.get(hashes, start - 1) == minimum)
            )
            return F.when(
                is_new, F.struct(start.alias("start"), minimum.alias("fingerprint"))
            )

        return F.array_compact(F.transform(minima, emit_if_new))

    def winnow_hashes(hashes: Column) -> Column:
        width = _grams_per_window(span)
        return let(
            map_sliding_windows(hashes, width, F.least) if width > 1 else hashes,
            lambda minima: select_fingerprints(hashes, minima),
        )

    return let(window_hashes(words, span - _grams_per_window(span) + 1), winnow_hashes)


def _grams_per_window(span: int) -> int:
    return (span + 1) // 2


def _extract_exact_words() -> Column:
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(_WORD), 0)


def _extract_approximate_words() -> Column:
    """Extract words with much cheaper case normalisation that preserves every exact match."""
    return F.regexp_extract_all(F.upper("text"), F.lit(_WORD), 0)


def _find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Return the ``hits`` and ``item_ids`` for each contaminated ``key``."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select("item_id", text_or_empty().alias("text")).select(
        "*", evaluate_once(_extract_exact_words()).alias("words")
    )
    items = items.withColumn("length", F.least(F.size("words"), F.lit(window))).filter(
        "length > 0"
    )
    texts = select_keyed_texts(docs)
    candidates = materialize_as_parquet(
        _find_candidate_windows(texts, items, window), "candidate-windows"
    )

    def extract_passages(words: Column) -> Column:
        def build_passage(bounds: Column) -> Column:
            passage_words = F.transform(
                indices(bounds["start"], bounds["end"]), lambda i: words[i]
            )
            return F.struct(
                bounds.alias("place"), F.array_join(passage_words, " ").alias("passage")
            )

        return F.transform(
            F.filter("places", lambda bounds: bounds["end"] <= F.size(words)),
            build_passage,
        )

    candidate_texts, _ = split_by_key_bitmap(texts, candidates, "key")
    passages = candidate_texts.join(candidates, "key").select(
        "key", F.inline(let(_extract_exact_words(), extract_passages))
    )
    whole_item = F.array(F.array_join("words", " "))
    item_windows = F.when(F.col("length") < window, whole_item).otherwise(
        map_sliding_windows(F.col("words"), window, spaced)
    )
    item_passages = items.select(
        "item_id", F.explode(item_windows).alias("passage")
    ).distinct()
    matches_by_key = lookup_join(passages, item_passages, "passage").groupBy("key")
    hits = merge_intervals(F.collect_set("place"))
    item_ids = F.sort_array(F.collect_set("item_id"))
    return materialize_as_parquet(
        matches_by_key.agg(hits.alias("hits"), item_ids.alias("item_ids")),
        "contamination",
    )


def _find_candidate_windows(
    texts: DataFrame, items: DataFrame, window: int
) -> DataFrame:
    """Return, per ``key``, the word intervals (``places``) that share a fingerprint with a benchmark window.

    Short items are fingerprinted on a prefix of 1, 2, 4, ... words, so that a few spans cover all item lengths.
    """
    lengths_by_span: dict[int, list[int]] = {window: [window]}
    for (length,) in (
        items.select("length").filter(F.col("length") < window).distinct().collect()
    ):
        lengths_by_span.setdefault(1 << (length.bit_length() - 1), []).append(length)

    def match_fingerprints(span: int, lengths: list[int]) -> DataFrame:
        fingerprints = F.inline(winnow(_extract_approximate_words(), span))
        item_hashes = items.filter(F.col("length").isin(lengths)).select(fingerprints)
        item_hashes = (
            (item_hashes if span == window else item_hashes.filter("start = 0"))
            .select("fingerprint")
            .distinct()
        )
        start = F.col("start")
        intervals = [
            interval(start + i, start + i + n)
            for i in range(_grams_per_window(span))
            for n in lengths
        ]
        hits = lookup_join(
            texts.select("key", fingerprints), item_hashes, "fingerprint"
        )
        return hits.select("key", F.explode(F.array(*intervals)).alias("place"))

    candidates = reduce(
        DataFrame.unionByName,
        (
            match_fingerprints(span, lengths)
            for span, lengths in lengths_by_span.items()
        ),
    )
    return candidates.groupBy("key").agg(F.collect_set("place").alias("places"))
