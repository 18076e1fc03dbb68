"""Shared scratch storage that lets intermediate results survive executor loss."""

from __future__ import annotations

import atexit
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from notesieve.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks share one JVM and one disk."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only local mode may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if root is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="notesieve-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        root = f"file:{temp_dir.name}"
    if checkpoint_dir is None or not files.is_within(spark, checkpoint_dir, root):
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to scratch storage, truncating its lineage."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, prefix: str, *partition_by: str) -> DataFrame:
    """Like :func:`materialize`, but use Parquet for compression, column pruning and partition pruning."""
    path = new_scratch_path(df.sparkSession, prefix)
    (df.hint("rebalance", *partition_by) if partition_by else df).write.partitionBy(
        *partition_by
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
