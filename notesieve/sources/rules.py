"""Load and validate lexicon and keyword files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notesieve.functions.text import has_content, strip_white_space
from notesieve.lexicon import MAX_PATTERNS, Keywords, Lexicon
from notesieve.sources import files, schemas
from notesieve.sources.e_cigarette import e_cigarette_lexicon
from notesieve.sources.frames import collect_bounded, create_small_dataframe
from notesieve.sources.schemas import MissingColumnsError
from notesieve.sources.tables import read_table

log = logging.getLogger(__name__)

BUNDLED_LEXICON = "bundled:e-cigarette"
TEXT_SUFFIXES = (".txt", ".csv")
MAX_FILE_BYTES = 16 << 20


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a small text file into ``line_no`` (1-based) and ``line_text`` columns."""
    if files.size_in_bytes(spark, path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to be a list of rules or key terms")
    lines = files.read_text(spark, path).removeprefix("\N{BYTE ORDER MARK}").split("\n")
    return create_small_dataframe(spark, enumerate(lines, start=1), schemas.LINES)


def check_rules(lines_df: DataFrame, delimiter: str = ",") -> DataFrame:
    """Parse each non-blank line into ``pattern`` and ``category`` and add a validation ``status``.

    Lines are split on the last delimiter to preserve quantifiers such as ``{1,3}``. The status is
    ``no_comma``, ``empty_field``, ``bad_pattern``, ``matches_empty`` or ``ok``.
    """
    line = F.col("line_text")
    raw_category = F.substring_index(line, delimiter, -1)
    raw_pattern = F.left(line, F.length(line) - F.length(raw_category) - len(delimiter))
    parsed_df = lines_df.filter(has_content(line)).select(
        "line_no",
        F.when(line.contains(delimiter), strip_white_space(raw_pattern)).alias(
            "pattern"
        ),
        F.when(line.contains(delimiter), strip_white_space(raw_category)).alias(
            "category"
        ),
    )
    pattern = F.col("pattern")
    compiled = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    )
    status = (
        F.when(pattern.isNull(), "no_comma")
        .when((pattern == "") | (F.col("category") == ""), "empty_field")
        .when(compiled.isNull(), "bad_pattern")
        .when(F.rlike(F.lit(""), pattern), "matches_empty")
        .otherwise("ok")
    )
    return parsed_df.withColumn("status", status)


def load_rules(spark: SparkSession, path: str, delimiter: str = ",") -> DataFrame:
    """Load and validate a headerless rule file (``.txt`` or ``.csv``) or a Parquet table of its lines."""
    lines_df = (
        read_lines(spark, path)
        if path.endswith(TEXT_SUFFIXES)
        else read_table(spark, path, schemas.LINES)
    )
    return check_rules(lines_df, delimiter)


def compile_lexicon(rules_df: DataFrame) -> Lexicon:
    """Compile the valid rules, using line numbers as rule ids, and log each rejected line."""
    lines = collect_bounded(rules_df, MAX_PATTERNS, "lexicon lines")
    for line in lines:
        if line.status != "ok":
            log.warning("lexicon line %d is left out: %s", line.line_no, line.status)
    return Lexicon(
        (line.line_no, line.pattern, line.category)
        for line in lines
        if line.status == "ok"
    )


def read_lexicon(spark: SparkSession, location: str) -> Lexicon:
    """Load a rule file, a Parquet table of its lines or of rules, or ``bundled:e-cigarette``."""
    if location == BUNDLED_LEXICON:
        return e_cigarette_lexicon()
    if location.endswith(TEXT_SUFFIXES):
        return compile_lexicon(load_rules(spark, location))
    try:
        return Lexicon.from_frame(read_table(spark, location, schemas.LEXICON_RULES))
    except MissingColumnsError:
        if "line_text" not in read_table(spark, location).columns:
            raise
    return compile_lexicon(load_rules(spark, location))


def read_keywords(spark: SparkSession, location: str) -> Keywords:
    """Load a text file with one keyword per line, or a Parquet table with a ``keyword`` column."""
    if location.endswith(TEXT_SUFFIXES):
        return Keywords.from_frame(
            read_lines(spark, location).withColumnRenamed("line_text", "keyword")
        )
    return Keywords.from_frame(
        read_table(
            spark, location, schemas.project_schema(schemas.SEARCH_TERMS, "keyword")
        )
    )
