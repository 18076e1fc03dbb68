"""Test that skew handling distributes hot keys across partitions without changing results."""

import pytest
from pyspark.sql import functions as F

from notesieve.operators import partitioning
from notesieve.operators.partitioning import (
    find_hot_keys,
    lookup_join,
    with_row_number,
    salted_join,
    split_by_key_bitmap,
)
from tests.helpers import assert_rows_equal, get_physical_plan


def skewed_rows(spark):
    """Return a DataFrame in which a third of the rows share one key and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(60_000).withColumn("key", key.cast("string"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_reduces_skew(spark, plain_shuffles, how):
    left_df = skewed_rows(spark)
    right_df = spark.range(80_000).select(
        (F.col("id") % 50_000).cast("string").alias("key"), F.col("id").alias("n")
    )
    joined_df = salted_join(left_df, right_df, "key", how)
    assert_rows_equal(joined_df, left_df.join(right_df, "key", how))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_hot_keys_are_detected_by_row_share_and_salted_proportionally(spark):
    key = (
        F.when(F.col("id") < 2_400, -(2**63))
        .when(F.col("id") < 3_000, None)
        .otherwise(F.col("id") % 5)
    )
    df = spark.range(4_000).withColumn("key", key)
    assert find_hot_keys(df, "key") == {-(2**63): 16, None: 4}
    assert find_hot_keys(df, "id") == find_hot_keys(df.limit(0), "key") == {}


def test_lookup_is_broadcast_only_within_size_limit(spark, plain_shuffles):
    df = skewed_rows(spark)
    lookup_df = spark.range(100).select(F.col("id").cast("string").alias("key"))
    broadcast_df = lookup_join(df, lookup_df, "key")
    shuffled_df = lookup_join(df, lookup_df, "key", max_bytes=100)
    assert "Broadcast" in get_physical_plan(broadcast_df)
    assert "Broadcast" not in get_physical_plan(shuffled_df)
    assert_rows_equal(broadcast_df, shuffled_df)


def test_row_numbering_avoids_single_partition(spark, plain_shuffles):
    df = spark.range(5_000).select((F.col("id") * 7_919 % 5_000 - 100).alias("value"))
    numbered_df = with_row_number(df, ["value"], "place")
    assert_rows_equal(
        numbered_df, [(row_number - 101, row_number) for row_number in range(1, 5_001)]
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert with_row_number(df.limit(0), ["value"], "place").isEmpty()


@pytest.mark.parametrize(
    ("n_words", "most_suspects"), [(partitioning.SIEVE_WORDS, 1_010), (1, 10_000)]
)
def test_bitmap_split_preserves_rows_even_when_saturated(
    spark, monkeypatch, n_words, most_suspects
):
    monkeypatch.setattr(partitioning, "SIEVE_WORDS", n_words)
    df = spark.range(10_000).withColumn(
        "key", F.when(F.col("id") > 0, F.xxhash64("id"))
    )
    candidate_ids, unmatched_ids = (
        {row.id for row in split_df.collect()}
        for split_df in split_by_key_bitmap(df, df.filter("id <= 1000"), "key")
    )
    assert candidate_ids >= set(range(1, 1_001)) and len(candidate_ids) <= most_suspects
    assert candidate_ids ^ unmatched_ids == set(range(10_000))
