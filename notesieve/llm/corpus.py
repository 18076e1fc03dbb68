"""Read the tables in a corpus directory and locate the associated tokenizer files."""

from __future__ import annotations

import os
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from notesieve.sources import files

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# A file of this size often has a single row group, which only one task can read.
_SMALL_FILE_BYTES = 64 << 20


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning it if small so that expensive per-row work runs in parallel."""
    return repartition_if_small(spark.read.parquet(f"{corpus_dir}/{name}.parquet"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if it is read from a few small files; otherwise return it unchanged."""
    spark, paths = df.sparkSession, df.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    file_sizes = (files.size_in_bytes(spark, unquote(path)) for path in paths)
    return (
        df.repartition(n_cores)
        if 0 < 2 * len(paths) <= n_cores and max(file_sizes) <= _SMALL_FILE_BYTES
        else df
    )


def read_benchmark(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the evaluation items (``item_id``, ``text``) that must be excluded from the training data."""
    return spark.read.parquet(f"{corpus_dir}/benchmark.parquet")


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{filename}"
