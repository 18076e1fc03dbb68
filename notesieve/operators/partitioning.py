"""Skew-resistant joins, row numbering and partitioning utilities."""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notesieve.sources.scratch import materialize

ROWS_PER_SALT = 1_000
MIN_ROWS_PER_SALT = 100
MAX_SALTS = 1_024
HOT_KEY_ROWS = 5_000

# Any key outside the top 200 accounts for less than 0.5% of rows and does not need salting.
MAX_HOT_KEYS = 200

MAX_BROADCAST_BYTES = 64 << 20

# Maximum number of rows (two longs each) in the bitmap filter, regardless of key count.
SIEVE_WORDS = 1 << 20

# Training parallelism for medium-sized inputs, independent of cluster size.
_TRAINING_TASKS = 8

# monotonically_increasing_id stores the row offset within a partition in its lower 33 bits.
_PARTITION_OFFSET_MASK = (1 << 33) - 1


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    key: str,
    how: str = "inner",
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Run an inner or left join, salting the hot keys in ``rows`` to distribute them across tasks.

    ``rows`` is scanned twice, once to detect hot keys, so it should be narrow or materialized.
    """
    return split_join(rows, other, key, find_hot_keys(rows, key, hot_key_rows), how)


def find_hot_keys(
    rows: DataFrame, key: str, hot_key_rows: int = HOT_KEY_ROWS
) -> dict[Hashable, int]:
    """Return the salt count for each key whose row count exceeds ``hot_key_rows`` or the per-task average.

    Salt counts scale with the key's row count and are powers of two, so many keys share the same count.
    """
    counts = (
        rows.select(key)
        .rollup(key)
        .agg(F.count("*").alias("_rows"), F.grouping(key).alias("_is_total"))
    )
    candidates = counts.filter(F.col("_rows") > min(hot_key_rows, MIN_ROWS_PER_SALT))
    top_counts = candidates.orderBy(F.desc("_is_total"), F.desc("_rows")).take(
        1 + MAX_HOT_KEYS
    )
    if not top_counts:
        return {}
    n_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_task = max(top_counts[0]["_rows"] // n_tasks, MIN_ROWS_PER_SALT)
    return {
        value: min(
            2 << (n_rows // min(rows_per_task, ROWS_PER_SALT)).bit_length(), MAX_SALTS
        )
        for value, n_rows, _ in top_counts[1:]
        if n_rows > min(rows_per_task, hot_key_rows)
    }


def split_join(
    rows: DataFrame,
    other: DataFrame,
    key: str,
    salt_counts: Mapping[Hashable, int],
    how: str = "inner",
) -> DataFrame:
    """Run a salted join with ``salt_counts`` from :func:`find_hot_keys`, which can be reused across joins."""
    if not salt_counts:
        return rows.join(other, key, how)
    cases = F.when(F.col(key).isNull(), salt_counts.get(None, 1))
    for count in sorted(set(salt_counts.values())):
        cases = cases.when(
            F.col(key).isin([value for value, n in salt_counts.items() if n == count]),
            count,
        )
    n_salts = cases.otherwise(1)
    row_salt = F.when(n_salts > 1, F.pmod(F.hash(*rows.columns), n_salts)).otherwise(0)
    exploded_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    joined = rows.withColumn("_salt", row_salt).join(
        other.withColumn("_salt", exploded_salts), [key, "_salt"], how
    )
    return joined.drop("_salt")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small, else a salted join. ``lookup`` should be cheap to scan twice."""
    if fits_broadcast(lookup, max_bytes):
        return rows.join(F.broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, how)


def fits_broadcast(table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Check whether a table fits in ``max_bytes``, using JSON size to cover variable-length strings and arrays."""
    return (
        table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    ) <= max_bytes


def split_by_key_bitmap(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches against ``keys`` on an integer ``key``.

    Uses a fixed-size bitmap filter, so ``rows`` is not shuffled. With tens of millions of keys the
    false positive rate rises, which affects performance but not correctness.
    """
    word_index = F.pmod(F.shiftright(key, 6), F.lit(SIEVE_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col(key).bitwiseAND(63).cast("int")
    )
    bitmap = F.broadcast(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    return rows.join(bitmap, is_set, "left_semi"), rows.join(
        bitmap, is_set, "left_anti"
    )


def with_row_number(
    rows: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers ordered by the unique key ``order_by``, without a single-partition sort.

    Rows are range-partitioned and sorted, then offset by the row count of the preceding partitions.
    The partitions are materialized because range boundaries are sampled and could change on recomputation.
    """
    partitioned = materialize(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_range", F.spark_partition_id())
        .withColumn(
            "_place", F.monotonically_increasing_id().bitwiseAND(_PARTITION_OFFSET_MASK)
        )
    )
    sizes = dict(partitioned.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    return partitioned.withColumn(output_col, partition_offset + F.col("_place")).drop(
        "_range", "_place"
    )


def task_count(
    spark: SparkSession, units: int, fewest_per_task: int, most_per_task: int
) -> int:
    """Return the task count: one per core, clamped to respect the per-task size limits."""
    return _clamp_task_count(
        spark.sparkContext.defaultParallelism, units, fewest_per_task, most_per_task
    )


def training_task_count(units: int, fewest_per_task: int, most_per_task: int) -> int:
    """Like :func:`task_count`, but independent of cluster size because the task count affects the trained model."""
    return _clamp_task_count(_TRAINING_TASKS, units, fewest_per_task, most_per_task)


def _clamp_task_count(
    preferred: int, units: int, fewest_per_task: int, most_per_task: int
) -> int:
    return max(
        min(preferred, math.ceil(units / fewest_per_task)),
        math.ceil(units / most_per_task),
        1,
    )


def repartition_deterministically(
    rows: DataFrame, key: str, n_partitions: int
) -> DataFrame:
    """Repartition and sort by a unique key so that training results do not depend on input order."""
    return rows.repartition(n_partitions, key).sortWithinPartitions(key)
