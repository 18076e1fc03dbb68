"""Structured Streaming helpers for file ingestion, deduplication and idempotent micro-batch commits."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from notesieve.sources import files
from notesieve.sources.frames import create_small_dataframe
from notesieve.sources.parquet import ParquetTable
from notesieve.sources.tables import FileLocation
from notesieve.sources.versioned import VersionedTable


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch settings for a file stream.

    With an ``interval`` such as ``"5 minutes"``, the stream keeps polling for new files. Otherwise it
    processes the available files and stops, which suits scheduled jobs. ``spread`` first repartitions each
    micro-batch across all cores, which is only worth the shuffle if the batch has too few files to use them all.
    """

    files_per_batch: int = 1_000
    interval: str | None = None
    spread: bool = False


AVAILABLE_NOW = TriggerConfig()


def read_parquet_stream(
    spark: SparkSession, source: FileLocation, schema: str, trigger: TriggerConfig
) -> DataFrame:
    """Read Parquet files from a directory or glob as a stream.

    Files present at startup must contain all columns. A later file fails the stream if it lacks ``doc_id``.
    """
    table = ParquetTable(source) if isinstance(source, str) else source
    existing_df = create_small_dataframe(spark, [], schema)
    if files.path_exists(spark, table.path):
        existing_df = spark.read.schema(schema).parquet(table.path)
    stored_schema = table.stored_schema(existing_df)
    reader = spark.readStream.schema(stored_schema).option(
        "maxFilesPerTrigger", trigger.files_per_batch
    )
    # By default, Spark ignores files modified more than a week before the newest file it has seen.
    df = reader.option("maxFileAge", "36500d").parquet(table.path)
    df = df.withColumnsRenamed(dict(zip(stored_schema.names, existing_df.columns)))
    df = df.withColumn(
        "doc_id",
        F.coalesce("doc_id", F.raise_error(f"a row of {table.path} has no doc_id")),
    )
    return (
        df.repartition(spark.sparkContext.defaultParallelism) if trigger.spread else df
    )


def deduplicate_instances(instances_df: DataFrame) -> DataFrame:
    """Deduplicate instances, however late a duplicate arrives. State holds only the two key columns, not the text."""
    return instances_df.dropDuplicates(["doc_id", "sent_num"])


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row only in the micro-batch where it first appears, however late a duplicate arrives.

    Uses an aggregation because ``dropDuplicates`` would shuffle all copies of a row to one task without
    partial aggregation. There is no watermark to expire state, so keep the rows few and narrow.
    """
    timestamped_df = df.withColumn("_batch_time", F.current_timestamp())
    agg_df = timestamped_df.groupBy(df.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return agg_df.filter("_is_new").drop("_is_new")


def commit_each_batch(
    df: DataFrame,
    table: VersionedTable,
    commit: Callable[[DataFrame, str], None],
    checkpoint: str,
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Start a streaming query that calls ``commit(batch_df, tag)`` for each micro-batch.

    ``commit`` must read the batch once and make a single commit to ``table`` with that tag. On restart,
    Spark replays the last micro-batch, and the tag identifies whether it was already committed.
    """
    stream_id = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:8]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = f"{stream_id}_{batch_id}"
        if table.last_tag() == tag:
            # A replayed micro-batch must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            commit(batch_df, tag)

    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
    )
    if trigger.interval:
        return writer.trigger(processingTime=trigger.interval).start()
    return writer.trigger(availableNow=True).start()
