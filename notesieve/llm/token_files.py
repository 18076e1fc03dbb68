"""Write a tokenized corpus as Parquet files optimized for selective reads.

A corpus directory has two tables. ``tokens`` contains one file per *shard* (a ``doc_id`` range), with one
row per document. Small row groups and page indexes let filters on ``doc_id`` skip almost all of the data,
and queries for lengths or offsets never read the list column. ``shards`` has one row per shard, with the
global offset of its first token.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notesieve.llm.blocks import blocks, to_list_array
from notesieve.llm.byte_bpe import TextEncoder
from notesieve.llm.rows import select_texts
from notesieve.operators.partitioning import lookup_join, task_count
from notesieve.sources import files
from notesieve.sources.frames import create_small_dataframe

_ENCODED_SCHEMA = "doc_id long, shard_offset long, n_tokens long, token_ids array<int>"
_TOKEN_SCHEMA = f"{_ENCODED_SCHEMA}, shard int"
_SHARD_SCHEMA = "shard int, shard_start long"

_MIN_SHARD_BYTES = 1 << 20


@dataclass(frozen=True)
class Layout:
    """Sharding and encoding settings for token files.

    ``shard_text_bytes`` is the target amount of input text per file. Token ids use either ``dictionary``
    encoding, which suits natural text, or ``delta`` encoding. The sorted metadata columns are always delta-encoded.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    shard_text_bytes: int = 64 << 20
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 128

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return the Spark Parquet writer options for this layout."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": "zstd",
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


def write_token_files(
    docs: DataFrame,
    corpus_dir: str,
    tokenizer_path: str,
    eos_id: int,
    layout: Layout = Layout(),
) -> None:
    """Tokenize each document, append ``eos_id`` and write the corpus in ascending ``doc_id`` order.

    Null or empty text produces only ``eos_id``. Null ids sort last, ties are broken by a hash of the text,
    and duplicate rows are preserved. ``corpus_dir`` must not already contain a corpus. ``shards`` is written
    last so that a partially written corpus cannot be read by mistake.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    tokenizer_definition = files.read_text(spark, tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = TextEncoder(tokenizer_definition)
        shard_offset = 0
        for block in blocks(batches):
            ids = encoder.encode(block["text"])
            offsets = ids.offsets.to_numpy().astype(np.int64)
            token_ids = np.insert(ids.values.to_numpy(), offsets[1:], eos_id)
            offsets += np.arange(len(offsets))
            columns = [
                block["doc_id"],
                shard_offset + offsets[:-1],
                np.diff(offsets),
                to_list_array(token_ids, offsets),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "shard_offset", "n_tokens", "token_ids"]
            )
            shard_offset += len(token_ids)

    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = task_count(spark, n_bytes, _MIN_SHARD_BYTES, layout.shard_text_bytes)
    order = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    encoded = (
        texts.repartitionByRange(n_shards, *order)
        .sortWithinPartitions(*order)
        .mapInArrow(encode, _ENCODED_SCHEMA)
    )
    encoded.withColumn("shard", F.spark_partition_id()).write.options(
        **layout.writer_options()
    ).parquet(f"{corpus_dir}/tokens")
    _write_shard_index(spark, corpus_dir)


def read_token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``."""
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{corpus_dir}/shards")
    start = F.col("shard_start") + F.col("shard_offset")
    joined = lookup_join(_read_tokens(spark, corpus_dir), shards, "shard")
    return joined.select("doc_id", start.alias("start"), "n_tokens", "token_ids")


def _read_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return spark.read.schema(_TOKEN_SCHEMA).parquet(f"{corpus_dir}/tokens")


def _write_shard_index(spark: SparkSession, corpus_dir: str) -> None:
    sizes = dict(
        sorted(
            _read_tokens(spark, corpus_dir)
            .groupBy("shard")
            .agg(F.sum("n_tokens"))
            .collect()
        )
    )
    index = create_small_dataframe(
        spark, zip(sizes, accumulate(sizes.values(), initial=0)), _SHARD_SCHEMA
    )
    index.coalesce(1).write.parquet(f"{corpus_dir}/shards")
