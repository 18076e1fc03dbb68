"""Queries that run each operator on a corpus directory and return one summary row per document.

Large outputs are hashed so that results are cheap to compare across runs or implementations.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notesieve.llm import identifiers
from notesieve.llm.corpus import (
    BYTE_BPE_FILE,
    PIECE_MODEL_FILE,
    read_benchmark,
    read_corpus_table,
    tokenizer_path,
)
from notesieve.llm.decontamination import find_contamination
from notesieve.llm.html_extraction import extract_main_text
from notesieve.llm.language_id import identify_languages, train_language_model
from notesieve.llm.near_dedup import cluster_near_duplicates
from notesieve.llm.personal_data import sanitize
from notesieve.llm.piece_codec import encode_pieces, load_piece_model
from notesieve.llm.quality import clean_lines
from notesieve.llm.secret_scan import GENERIC_RULES, scan_secrets
from notesieve.llm.substring_dedup import remove_repeated_passages
from notesieve.llm.token_files import read_token_files, write_token_files
from notesieve.sources.scratch import new_scratch_path

END_OF_DOCUMENT_ID = 0


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write documents as byte-level BPE ids, then read back each document's offset, length and checksum."""

    @F.arrow_udf("long")
    def compute_checksums(token_ids: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in token_ids],
            pa.int64(),
        )

    output_dir = new_scratch_path(spark, "token-files")
    write_token_files(
        _documents(spark, sf_dir),
        output_dir,
        tokenizer_path(BYTE_BPE_FILE),
        END_OF_DOCUMENT_ID,
    )
    tokens = read_token_files(spark, output_dir)
    return tokens.select(
        "doc_id", "start", "n_tokens", compute_checksums("token_ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matching item ids."""
    return find_contamination(
        _documents(spark, sf_dir), read_benchmark(spark, sf_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words that substring deduplication removes from each document, and hash the remaining words."""
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    deduplicated = remove_repeated_passages(_documents(spark, sf_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    cleaned = clean_lines(_documents(spark, sf_dir))
    return cleaned.select(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        "n_removed_lines",
        "lost_share",
    )


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. About a third are marked ``held_out`` and excluded from training."""
    docs = _documents(spark, sf_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return counts and spans of each document's direct identifiers, plus spans of terms that would reveal one."""
    return _span_report(sanitize(_documents(spark, sf_dir)), identifiers.KINDS)


def piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    return encode_pieces(
        _documents(spark, sf_dir),
        load_piece_model(spark, tokenizer_path(PIECE_MODEL_FILE)),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(_documents(spark, sf_dir))


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's credentials, with counts for the generic kinds and spans for all kinds."""
    return _span_report(
        scan_secrets(_documents(spark, sf_dir)), [rule.kind for rule in GENERIC_RULES]
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_corpus_table(spark, sf_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def _documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_corpus_table(spark, corpus_dir, "documents")


def _span_report(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Count and hash the spans of ``base_kinds``, and format all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return findings.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
