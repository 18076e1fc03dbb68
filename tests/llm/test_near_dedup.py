"""Tests that near-duplicate clusters from MinHash, LSH banding and pruning match an all-pairs comparison."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from notesieve.llm import components, near_dedup, queries
from notesieve.llm.components import connected_components
from notesieve.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from notesieve.llm.weighted_minhash import (
    WeightedMinHash,
    weighted_intersection,
    pack_vector,
)
from notesieve.operators.partitioning import split_join
from notesieve.sources.frames import create_small_dataframe
from tests.brute_force import group_by
from tests.helpers import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import create_docs_df, replace_words, generate_text


def test_query_matches_brute_force(spark, corpus):
    assert_rows_equal(
        queries.near_duplicates(spark, corpus.folder),
        brute_force.near_duplicate_classes(corpus.texts),
    )


def test_finds_all_edges_in_buckets_with_multiple_clusters(spark, monkeypatch):
    """Single-sample bands put all variants in the same buckets, whose pivots are dissimilar to most members."""
    monkeypatch.setattr(near_dedup, "TILE_WEIGHT", 10_000)
    rng = random.Random(1)
    variants = [generate_text(1, 200)]
    for generation in range(120):
        positions = rng.sample(range(200), rng.randint(1, 6))
        variants.append(
            replace_words(rng.choice(variants[-8:]), *positions, mark=f"g{generation}w")
        )
    texts = (
        variants
        + variants[:1] * 60
        + [generate_text(seed, 30) for seed in range(2, 40)]
    )
    expected = brute_force.near_duplicate_classes(list(enumerate(texts)))
    assert len({cluster_id for _, cluster_id, size in expected if size > 1}) > 5
    docs = create_docs_df(spark, *texts).repartition(11)
    assert_rows_equal(
        cluster_near_duplicates(docs, minhash=WeightedMinHash(bands=8, rows=1)),
        expected,
    )


def test_keeps_one_row_per_cluster_with_all_columns(spark, odd):
    docs = spark.read.parquet(f"{odd.folder}/documents.parquet")
    clustered_rows = zip(
        odd.rows("documents"), brute_force.near_duplicate_classes(odd.texts)
    )
    representatives = {
        tuple(row.values())
        for row, (doc_id, cluster_id, _) in clustered_rows
        if doc_id == cluster_id
    }
    assert_rows_equal(drop_near_duplicates(docs), representatives)


@pytest.mark.parametrize("scale", [1.0, 0.8, 0.3])
def test_minhash_collision_rate_approximates_weighted_jaccard(scale):
    rng = np.random.default_rng(1)
    elements = np.sort(rng.integers(1 << 48, size=700))
    weights = rng.uniform(0.5, 9, 700)
    first = (elements[:650], weights[:650])
    second = (elements[30:], weights[30:] * scale)
    similarity = brute_force.weighted_jaccard(dict(zip(*first)), dict(zip(*second)))
    minhash = WeightedMinHash(bands=500, rows=4)
    assert np.mean(
        minhash.samples(*first) == minhash.samples(*second)
    ) == pytest.approx(similarity, abs=0.03)
    intersection = weighted_intersection(pack_vector(*first), pack_vector(*second))
    assert intersection / (
        first[1].sum() + second[1].sum() - intersection
    ) == pytest.approx(similarity)


def test_connected_components_of_chain_star_and_self_loop(spark):
    edges = (
        [(i, i + 1) for i in range(40)]
        + [(1_000, leaf) for leaf in range(100, 900)]
        + [(-1, -1), (1, 0)]
    )
    result = connected_components(
        create_small_dataframe(spark, edges, "left long, right long")
    ).collect()
    members = sorted(
        sorted(row.node for row in rows)
        for rows in group_by(result, lambda row: row.component).values()
    )
    assert members == [[-1], list(range(41)), [*range(100, 900), 1_000]]


def test_high_degree_node_does_not_skew_join_partitions(
    spark, plain_shuffles, monkeypatch
):
    joined_dfs = []

    def split_join_spy(*args):
        joined_dfs.append(split_join(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(components, "split_join", split_join_spy)
    star_edges = spark.range(1, 8_000).select(
        F.col("id").alias("left"), F.lit(0).cast("long").alias("right")
    )
    assert [
        row["count"]
        for row in connected_components(star_edges)
        .groupBy("component")
        .count()
        .collect()
    ] == [8_000]
    assert (
        max(
            row["count"]
            for df in joined_dfs
            for row in df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 3_000
    )
