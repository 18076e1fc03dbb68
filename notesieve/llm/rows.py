"""Assign keys to corpus rows and join findings back to them without shuffling all of the text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notesieve.operators.partitioning import split_by_key_bitmap
from notesieve.sources.scratch import materialize_as_parquet


def text_or_empty(column_name: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column_name).cast("string")), F.lit(""))


def row_key() -> Column:
    """Hash id and text into a 64-bit key that distinguishes rows sharing an id and avoids skew on duplicate text."""
    return F.xxhash64("doc_id", "text")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, with the text as non-null, valid UTF-8."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the row ``key``, ``doc_id`` and ``text``, with the text as non-null, valid UTF-8."""
    return docs.select(
        row_key().alias("key"),
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
    )


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the row ``key`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(row_key().alias("key"), F.struct("*").alias("row"))


def join_findings(df: DataFrame, findings: DataFrame) -> DataFrame:
    """Left-join materialized findings (one row per ``key``). Most unmatched rows skip the shuffle."""
    candidates, unmatched = split_by_key_bitmap(df, findings, "key")
    return candidates.join(findings, "key", "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def text_digest() -> Column:
    """Return a 64-bit hash of the text for exact deduplication."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def deduplicate_texts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove exact duplicate texts. Most unique texts skip the shuffle.

    Returns each distinct ``text`` with its digest as ``key``, and a materialized table with one row per
    ``digest``. In that table, ``size`` is the row count and ``first`` holds the ``doc_id`` and ``key`` of
    the row with the smallest id (nulls last).
    """
    precedence = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", row_key().alias("key")
    )
    by_digest = docs.groupBy(text_digest().alias("digest"))
    groups = materialize_as_parquet(
        by_digest.agg(F.count("*").alias("size"), F.min(precedence).alias("first")),
        "copies",
    )
    texts = docs.select(text_digest().alias("digest"), text_or_empty().alias("text"))
    candidates, unique = split_by_key_bitmap(texts, groups.filter("size > 1"), "digest")
    return (
        candidates.dropDuplicates(["digest"]).unionByName(unique).toDF("key", "text"),
        groups,
    )
