"""Change records for notes. Each edit holds the full updated text, or null if the note is deleted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return each note's latest edit by ``edited_at``, then ``edit_id``, regardless of arrival order."""
    payload_cols = [
        name for name in edits.columns if name not in ("doc_id", "edited_at", "edit_id")
    ]
    latest = edits.groupBy("doc_id").agg(
        F.max(_version_struct(*payload_cols)).alias("latest")
    )
    return latest.select("doc_id", "latest.*")


def get_unapplied_edits(edits: DataFrame, applied_edits: DataFrame) -> DataFrame:
    """Return each note's latest edit, unless ``applied_edits`` (one row per note) has that version or a newer one."""
    applied_versions = applied_edits.select(
        "doc_id", _version_struct().alias("applied")
    )
    candidates = get_latest_edits(edits).join(applied_versions, "doc_id", "left")
    return candidates.filter(
        F.col("applied").isNull() | (_version_struct() > F.col("applied"))
    ).drop("applied")


def _version_struct(*payload_cols: str) -> Column:
    return F.struct("edited_at", "edit_id", *payload_cols)
