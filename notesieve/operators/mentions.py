"""Annotate notes with sentences and matches, and derive downstream tables from the annotations.

Mentions, contexts of any width and instances can be derived from stored annotations without rerunning
the rules or the sentence model. Mention and context rows may be filtered or corrected between steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notesieve.functions.expressions import evaluate_once
from notesieve.functions.sentences import PLAIN, Splitter
from notesieve.lexicon import Lexicon
from notesieve.operators.documents import distinct_documents
from notesieve.operators.instances import (
    DEFAULT_CONTEXT_CONFIG,
    ContextConfig,
    instance_id,
    find_matching_sentences,
)
from notesieve.operators.sentences import clean_sentences


def annotate(
    notes: DataFrame, lexicon: Lexicon, splitter: Splitter = PLAIN
) -> DataFrame:
    """Return one row per note, with ``sentences`` and ``matches`` in reading order. Either array may be empty."""
    documents = distinct_documents(notes.select("doc_id", "text")).withColumn(
        "suspect", evaluate_once(lexicon.may_match())
    )
    segmented = documents.withColumn(
        "sentences", evaluate_once(splitter.sentences(F.col("text")))
    )
    matches = F.when(
        F.col("suspect"), _sort_by_position(lexicon.find_in_sentences())
    ).otherwise(F.array())
    return segmented.select("doc_id", "sentences", matches.alias("matches"))


def match_sentences(
    notes: DataFrame, lexicon: Lexicon, splitter: Splitter = PLAIN
) -> DataFrame:
    """Extract mentions directly from notes, without splitting or shuffling notes that cannot match."""
    sentences = find_matching_sentences(
        notes.select("doc_id", "text"), lexicon, splitter, positions=True
    )
    matches = sentences.select(
        "doc_id", "sent_num", F.inline(lexicon.find(offset=F.col("sent_begin")))
    )
    return _with_term(matches).distinct()


def project_mentions(annotated: DataFrame) -> DataFrame:
    """Return one row per match. ``term`` is trimmed, but the span still includes leading and trailing spaces."""
    return _with_term(
        annotated.select("doc_id", F.inline_outer("matches")).dropna(subset="rule_id")
    )


def mention_context(
    annotated: DataFrame, config: ContextConfig = DEFAULT_CONTEXT_CONFIG
) -> DataFrame:
    """Return one row per (matching sentence, context sentence) pair."""

    def build_context(matched_sent: Column) -> Column:
        texts = F.array(
            [
                F.get("sentences", matched_sent + offset)["text"]
                for offset in config.distances
            ]
        )
        return F.struct(matched_sent.alias("matched_sent"), texts.alias("context"))

    instances = annotated.select(
        "doc_id",
        F.inline(F.transform(F.array_distinct("matches.sent_num"), build_context)),
    )
    exploded = instances.select(
        "doc_id", "matched_sent", F.posexplode("context").alias("place", "sentence")
    ).dropna()
    sent_num = (F.col("matched_sent") + F.col("place") - config.before).alias(
        "sent_num"
    )
    return clean_sentences(
        exploded.select("doc_id", "matched_sent", sent_num, "sentence"), "sentence"
    )


def dedupe_context(context: DataFrame) -> DataFrame:
    """Add ``instance_id`` to context rows and deduplicate the sentences of each instance.

    Annotations stored by multiple runs or lexicons contain duplicate sentences.
    """
    return context.select(
        instance_id("matched_sent"), "doc_id", "matched_sent", "sent_num", "sentence"
    ).distinct()


def order_context(context: DataFrame) -> DataFrame:
    """Add a 1-based ``reading_order`` to the context rows of each ``instance_id``."""
    instance_window = Window.partitionBy("instance_id").orderBy("sent_num")
    return context.withColumn("reading_order", F.row_number().over(instance_window))


def instance_text(context: DataFrame) -> DataFrame:
    """Concatenate the context sentences of each ``instance_id`` into ``text``. Each group has only a few rows."""
    sentences = F.sort_array(F.collect_list(F.struct("sent_num", "sentence")))[
        "sentence"
    ]
    return context.groupBy("instance_id").agg(
        F.array_join(sentences, " ").alias("text")
    )


def instance_spans(mentions: DataFrame) -> DataFrame:
    """Return the earliest ``(span_start, span_end)`` among each instance's mentions."""
    first_spans = mentions.groupBy("doc_id", "sent_num").agg(
        F.min(F.struct("span_start", "span_end")).alias("span")
    )
    return first_spans.select(instance_id(), "doc_id", "sent_num", "span.*")


def instance_terms(mentions: DataFrame) -> DataFrame:
    """Return the distinct terms in each instance's matching sentence, sorted and space-separated."""
    terms = F.array_join(F.sort_array(F.collect_set("term")), " ")
    return mentions.groupBy(instance_id()).agg(terms.alias("term"))


def _with_term(matches: DataFrame) -> DataFrame:
    return matches.withColumn("term", F.trim("matched_text")).drop("matched_text")


def _sort_by_position(matches: Column) -> Column:
    def with_sort_key(match: Column) -> Column:
        sort_key = [
            match[name].alias(name) for name in ("span_start", "span_end", "rule_id")
        ]
        return F.struct(*sort_key, match.alias("match"))

    return F.sort_array(F.transform(matches, with_sort_key))["match"]
