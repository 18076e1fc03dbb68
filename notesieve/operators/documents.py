"""Document-level operators: normalization, the funnel's keyword and regex filters, and rule matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notesieve.functions.expressions import evaluate_once
from notesieve.lexicon import Keywords, Lexicon


def prepare_documents(
    notes: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Lowercase the text and rename the id and text columns to ``doc_id`` and ``text``, keeping other columns."""
    other_cols = [name for name in notes.columns if name != text_col]
    return notes.select(
        *other_cols, evaluate_once(F.lower(text_col)).alias("text")
    ).withColumnRenamed(id_col, "doc_id")


def distinct_documents(notes: DataFrame) -> DataFrame:
    """Prepare notes and drop duplicate rows. Notes with the same text but different ids are kept."""
    return prepare_documents(notes).distinct()


def keyword_prefilter(notes: DataFrame, keywords: Keywords) -> DataFrame:
    """Step 1: return prepared notes that match any keyword. Does not deduplicate or shuffle."""
    return prepare_documents(notes).filter(keywords.hit())


def regex_filter_documents(notes: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Step 2: return prepared notes that match any rule. Does not deduplicate or shuffle."""
    return prepare_documents(notes).filter(lexicon.matches())


def prefilter_by_lexicon(notes: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return prepared notes that may match a rule. False positives are possible, false negatives are not."""
    return prepare_documents(notes).filter(lexicon.may_match())


def get_passthrough_columns(df: DataFrame) -> list[str]:
    """Return the columns other than ``text``, which operators pass through unchanged."""
    return [name for name in df.columns if name != "text"]


def match_documents(notes: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return one row per rule match in the full note text. Matches may cross sentence boundaries."""
    documents = prefilter_by_lexicon(notes.select("doc_id", "text"), lexicon)
    return documents.select("doc_id", F.inline(lexicon.find())).distinct()
