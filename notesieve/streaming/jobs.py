"""Streaming jobs. Each maintains one output table and resumes from its checkpoint on restart."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from notesieve.lexicon import Lexicon
from notesieve.models.saved import Model, load_classifier
from notesieve.operators.documents import (
    keyword_prefilter,
    prefilter_by_lexicon,
    prepare_documents,
)
from notesieve.operators.edits import get_latest_edits
from notesieve.operators.funnel import KEYWORD, REGEX, with_filter_depth
from notesieve.operators.instances import (
    DEFAULT_CONTEXT_CONFIG,
    ContextConfig,
    extract_contexts_stateless,
    extract_instances_stateless,
)
from notesieve.operators.scoring import classify_contexts, output_labels, predict
from notesieve.operators.usage import (
    PATIENT_HISTORY,
    combine_histories,
    patient_history,
)
from notesieve.sources import schemas
from notesieve.sources.rules import read_keywords, read_lexicon
from notesieve.sources.tables import FileLocation, Location, read_texts
from notesieve.sources.versioned import DELETED, VersionedTable
from notesieve.streaming.micro_batches import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_parquet_stream,
    commit_each_batch,
    deduplicate_stream,
    deduplicate_instances,
)

LATENESS_THRESHOLD = "INTERVAL 24 HOURS"

_CANDIDATES_SCHEMA = "doc_id bigint, patient_id bigint"
_EDITED_CANDIDATES_SCHEMA = "doc_id bigint, edit_id bigint, n_matches bigint"
_DAILY_COUNTS_SCHEMA = (
    "note_day date, n_notes bigint, n_keyword bigint, n_regex bigint, n_late bigint"
)


class RunningStream(NamedTuple):
    """A started streaming query and its output table."""

    query: StreamingQuery
    table: VersionedTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate and read its output table."""
        self.query.awaitTermination()
        return self.table.read()


def stream_candidates(
    spark: SparkSession,
    notes: FileLocation,
    keywords: str,
    lexicon: str,
    output: str,
    checkpoint: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> RunningStream:
    """Apply the keyword and regex filters (steps 1 and 2) to incoming notes and append deduplicated candidates."""
    prefiltered_df = keyword_prefilter(
        _read_note_stream(spark, notes, pace, "patient_id"),
        read_keywords(spark, keywords),
    )
    candidates_df = prefiltered_df.filter(
        read_lexicon(spark, lexicon).matches()
    ).select("doc_id", "patient_id")
    table = VersionedTable(spark, output, _CANDIDATES_SCHEMA)
    return RunningStream(
        commit_each_batch(
            deduplicate_stream(candidates_df), table, table.append, checkpoint, pace
        ),
        table,
    )


def stream_predictions(
    spark: SparkSession,
    notes: FileLocation,
    lexicon: str,
    model: Model,
    output: str,
    checkpoint: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    shape: ContextConfig = DEFAULT_CONTEXT_CONFIG,
) -> RunningStream:
    """Extract and score instances (steps 3 and 4) from incoming notes, appending one prediction per instance."""
    classifier = load_classifier(spark, model)
    notes_df = _read_note_stream(spark, notes, pace)
    instances_df = deduplicate_instances(
        extract_instances_stateless(notes_df, read_lexicon(spark, lexicon), shape)
    )
    table = VersionedTable(
        spark, output, schemas.predictions(output_labels(classifier))
    )

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        table.append(predict(batch_df, classifier), tag)

    return RunningStream(
        commit_each_batch(instances_df, table, write_batch, checkpoint, pace), table
    )


def stream_daily_funnel(
    spark: SparkSession,
    notes: FileLocation,
    keywords: str,
    lexicon: str,
    output: str,
    checkpoint: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> RunningStream:
    """Maintain daily counts of all notes and those passing each filter; late arrivals count toward their event date."""
    notes_df = _read_note_stream(spark, notes, pace, "note_time", "loaded_at").filter(
        F.col("note_time").isNotNull()
    )
    funnel_df = with_filter_depth(
        notes_df, read_keywords(spark, keywords), read_lexicon(spark, lexicon)
    ).select(
        "doc_id",
        F.col("note_time").cast("date").alias("note_day"),
        "depth",
        (F.col("loaded_at") - F.col("note_time") > F.expr(LATENESS_THRESHOLD)).alias(
            "late"
        ),
    )
    table = VersionedTable(spark, output, _DAILY_COUNTS_SCHEMA)

    def sum_daily_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("note_day").agg(
            *(F.sum(name).alias(name) for name in counts_df.columns[1:])
        )

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        counts_df = batch_df.groupBy("note_day").agg(
            F.count("*").alias("n_notes"),
            F.count_if(F.col("depth") >= KEYWORD).alias("n_keyword"),
            F.count_if(F.col("depth") >= REGEX).alias("n_regex"),
            F.count_if("late").alias("n_late"),
        )
        _upsert_aggregates(table, counts_df, "note_day", sum_daily_counts, tag)

    return RunningStream(
        commit_each_batch(
            deduplicate_stream(funnel_df), table, write_batch, checkpoint, pace
        ),
        table,
    )


def stream_patient_history(
    spark: SparkSession,
    notes: FileLocation,
    lexicon: str,
    model: Model,
    output: str,
    checkpoint: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    shape: ContextConfig = DEFAULT_CONTEXT_CONFIG,
) -> RunningStream:
    """Maintain one row per patient with their latest usage status, even if notes arrive out of order."""
    classifier = load_classifier(spark, model)
    notes_df = _read_note_stream(spark, notes, pace, "patient_id", "note_time")
    contexts_df = deduplicate_instances(
        extract_contexts_stateless(
            notes_df.dropna(), read_lexicon(spark, lexicon), shape
        )
    )
    table = VersionedTable(spark, output, PATIENT_HISTORY)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        _upsert_aggregates(
            table,
            patient_history(classify_contexts(batch_df, classifier)),
            "patient_id",
            combine_histories,
            tag,
        )

    return RunningStream(
        commit_each_batch(contexts_df, table, write_batch, checkpoint, pace), table
    )


def stream_edited_candidates(
    spark: SparkSession,
    notes: Location,
    edits: FileLocation,
    lexicon: str,
    output: str,
    checkpoint: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> RunningStream:
    """Bootstrap the candidates table from the notes, then apply incoming edits as upserts and deletes.

    Streaming state holds the version and match count of each edited note, but never its text.
    """
    rules = read_lexicon(spark, lexicon)
    edits_df = prepare_documents(
        read_parquet_stream(spark, edits, schemas.NOTE_EDITS, pace)
    )
    table = VersionedTable(spark, output, _EDITED_CANDIDATES_SCHEMA)
    if not table.exists():
        notes_df = prefilter_by_lexicon(
            read_texts(spark, notes, schemas.NOTE_TEXTS), rules
        )
        match_counts_df = notes_df.groupBy("doc_id").agg(
            F.max(_match_count(rules)).alias("n_matches")
        )
        table.replace(
            match_counts_df.filter(F.col("n_matches") > 0).withColumn(
                "edit_id", F.lit(None)
            )
        )
    latest_edits_df = get_latest_edits(
        edits_df.withColumn("n_matches", _match_count(rules)).drop("text")
    )

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        table.merge(
            batch_df.withColumn(DELETED, F.col("n_matches") == 0), "doc_id", tag
        )

    return RunningStream(
        commit_each_batch(latest_edits_df, table, write_batch, checkpoint, pace), table
    )


def _read_note_stream(
    spark: SparkSession, notes: FileLocation, pace: TriggerConfig, *columns: str
) -> DataFrame:
    return read_parquet_stream(
        spark,
        notes,
        schemas.project_schema(schemas.NOTES, "doc_id", *columns, "text"),
        pace,
    )


def _match_count(lexicon: Lexicon) -> Column:
    return F.size(lexicon.matched_texts())


def _upsert_aggregates(
    table: VersionedTable,
    updates_df: DataFrame,
    key: str,
    combine: Callable[[DataFrame], DataFrame],
    tag: str,
) -> None:
    """Combine a micro-batch's aggregates (one row per key) with the existing rows and upsert only the affected keys."""
    updates_df.persist()
    try:
        existing_df = table.read().join(updates_df.select(key), key, "left_semi")
        table.merge(combine(existing_df.unionByName(updates_df)), key, tag)
    finally:
        updates_df.unpersist()
