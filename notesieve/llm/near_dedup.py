"""Cluster near-duplicate documents using weighted MinHash over TF-IDF shingles.

1. Remove exact duplicates and compute each shingle's document frequency over the distinct texts.
2. Represent each text as the weights of its *shared* shingles plus the total weight of its *unique* ones,
   since a shingle found in no other text can only lower a similarity. Prune texts with too much unique
   weight to have a match, and hash the rest into one LSH bucket per band.
3. Verify each bucket's members against its most representative member, the *pivot*. This resolves a cluster
   of any size with one comparison per member.
4. If a bucket still spans several clusters, the members outside its largest cluster are *unmatched*. Verify
   them against all members not pruned by weight bounds or the triangle inequality. This runs in tiles of
   bounded size, each of which emits only the edges that merge two clusters.

A candidate is pruned only if it provably cannot match. Only the last step can be superlinear, and only for
unmatched members.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notesieve.functions.expressions import sum_if
from notesieve.llm.components import connected_components
from notesieve.llm.rows import (
    deduplicate_texts,
    select_keyed_rows,
    row_key,
    text_digest,
)
from notesieve.llm.weighted_minhash import (
    VectorBlock,
    WeightedMinHash,
    weighted_intersection,
    pack_vector,
)
from notesieve.llm.window_counts import RepeatedWindows, WindowCounter
from notesieve.operators.partitioning import salted_join, split_by_key_bitmap
from notesieve.sources.scratch import materialize_as_parquet

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Total text weight on each side of a tile, corresponding to at most 3 MB of vectors.
TILE_WEIGHT = 250_000

# Weights are stored as float32; rounding error must not exclude a pair exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-6

# ``reach`` is the upper bound on the total ``weight`` of any matching text.
_SKETCH_SCHEMA = "digest long, weight double, private_share double, reach double, vector binary, buckets array<long>"


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    minhash: WeightedMinHash = WeightedMinHash(),
) -> DataFrame:
    """Return each ``doc_id`` with its cluster's smallest id (``class_id``) and row count (``class_size``).

    A cluster is a connected component of pairs with weighted Jaccard similarity of at least ``threshold``.
    Shingles are lowercased word n-grams; a text shorter than ``shingle_words`` is a single shingle. A text
    without words matches only its exact duplicates, and a null text is treated as empty. Every row is
    returned, regardless of its id, and ``class_id`` is null only if all ids in the cluster are null.
    """
    return _assign_clusters(docs, threshold, shingle_words, minhash).select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    minhash: WeightedMinHash = WeightedMinHash(),
) -> DataFrame:
    """Keep exactly one row per cluster, with all columns: the one with the smallest id, breaking ties by hash."""
    assignments = _assign_clusters(docs, threshold, shingle_words, minhash)
    clustered_rows = materialize_as_parquet(
        assignments.filter("class_size > 1").select("key", "stays"), "grouped-rows"
    )
    candidates, singletons = split_by_key_bitmap(
        select_keyed_rows(docs), clustered_rows, "key"
    )
    deduplicated = candidates.dropDuplicates(["key"]).join(
        clustered_rows.filter("NOT stays"), "key", "left_anti"
    )
    return deduplicated.unionByName(singletons).select("row.*")


def inverse_document_frequency(
    n_texts: int, frequencies: np.ndarray | int
) -> np.ndarray:
    """Return the weight of one shingle occurrence: ``1 + ln(1 + ln(n / df))``.

    The second logarithm prevents large clusters from splitting. A page copied a million times with small edits
    has very common shingles, and standard IDF would weight them so low that the edits dominate the similarity.
    """
    return 1 + np.log1p(np.log(n_texts / frequencies))


def _assign_clusters(
    docs: DataFrame, threshold: float, shingle_words: int, minhash: WeightedMinHash
) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``class_id``, ``class_size`` and whether to keep it (``stays``)."""
    if not _ROUNDING_TOLERANCE < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts, duplicate_stats = deduplicate_texts(docs)
    n_texts = duplicate_stats.count()
    effective_threshold = threshold - _ROUNDING_TOLERANCE
    sketches = WindowCounter(shingle_words, as_shingles=True).find_repeats(
        texts,
        lambda repeats: _compute_sketches(
            repeats, n_texts, effective_threshold, minhash
        ),
        _SKETCH_SCHEMA,
    )
    components = _find_similar_components(
        materialize_as_parquet(sketches, "sketches"), effective_threshold
    )

    clustered_texts = duplicate_stats.join(
        components.toDF("digest", "component"), "digest", "left"
    )
    clustered_texts = clustered_texts.filter("size > 1 OR component IS NOT NULL")
    clustered_texts = materialize_as_parquet(
        clustered_texts.withColumn("component", F.coalesce("component", "digest")),
        "grouped-texts",
    )
    clusters = clustered_texts.groupBy("component").agg(
        F.sum("size").alias("size"), F.min("first").alias("first")
    )
    clusters_by_digest = salted_join(
        clustered_texts.select("digest", "component"), clusters, "component"
    )
    row_ids = materialize_as_parquet(
        docs.select(row_key().alias("key"), "doc_id", text_digest().alias("digest")),
        "row-ids",
    )
    return salted_join(row_ids, clusters_by_digest, "digest", "left").select(
        "key",
        "doc_id",
        F.coalesce("first.doc_id", "doc_id").alias("class_id"),
        F.coalesce("size", F.lit(1)).alias("class_size"),
        (F.coalesce("first.key", "key") == F.col("key")).alias("stays"),
    )


def _compute_sketches(
    repeats: RepeatedWindows, n_texts: int, threshold: float, minhash: WeightedMinHash
) -> pa.Table:
    """Compute vectors and LSH buckets for the texts in a block that have enough shared weight to match."""
    occurrence_weights = inverse_document_frequency(n_texts, repeats.counts)
    offsets = np.searchsorted(repeats.texts, np.arange(len(repeats.keys) + 1))
    shared_weight = np.bincount(repeats.texts, occurrence_weights, len(repeats.keys))
    unique_weight = (repeats.n_windows - np.diff(offsets)) * inverse_document_frequency(
        n_texts, 1
    )
    eligible = (shared_weight > 0) & (
        shared_weight >= threshold * (shared_weight + unique_weight)
    )

    vectors, buckets = [], []
    for text_idx, (start, stop) in enumerate(pairwise(offsets)):
        if eligible[text_idx]:
            shingles, shingle_indices = np.unique(
                repeats.hashes[start:stop], return_inverse=True
            )
            weights = np.bincount(shingle_indices, occurrence_weights[start:stop])
            vectors.append(pack_vector(shingles, weights))
            if unique_weight[text_idx]:
                shingles = np.append(shingles, repeats.keys[text_idx])
                weights = np.append(weights, unique_weight[text_idx])
            buckets.append(minhash.buckets(shingles, weights))

    shared_weight = shared_weight[eligible]
    unique_weight = unique_weight[eligible]
    return pa.table(
        {
            "digest": repeats.keys[eligible],
            "weight": shared_weight + unique_weight,
            "private_share": unique_weight / (shared_weight + unique_weight),
            "reach": shared_weight / threshold - unique_weight,
            "vector": pa.array(vectors, pa.binary()),
            "buckets": pa.array(buckets, pa.list_(pa.int64())),
        }
    )


def _find_similar_components(sketches: DataFrame, threshold: float) -> DataFrame:
    """Return the connected components of the graph of verified pairs that share an LSH bucket."""
    members = materialize_as_parquet(_bucket_members(sketches), "bucket-members")
    pivot_pairs = members.filter("digest != pivot").select(
        F.col("digest").alias("left"), F.col("pivot").alias("right")
    )
    similarities = _compute_similarities(pivot_pairs, sketches)
    components = connected_components(
        similarities.filter(F.col("similarity") >= threshold)
    )

    assignments = members.join(
        similarities.toDF("digest", "pivot", "closeness"), ["digest", "pivot"]
    )
    assignments = assignments.join(
        components.toDF("digest", "component"), "digest", "left"
    )
    assignments = materialize_as_parquet(
        assignments.withColumn("component", F.coalesce("component", "digest")).drop(
            "pivot"
        ),
        "placed-members",
    )
    extra_edges = materialize_as_parquet(
        _link_unmatched(
            _find_unresolved_candidates(assignments, threshold), sketches, threshold
        ),
        "late-links",
    )
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(extra_edges.union(components))
    )


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return each ``bucket``'s match candidates and its ``pivot``, the member with the lowest unique weight fraction."""
    members = sketches.select(
        "digest",
        "weight",
        "private_share",
        "reach",
        F.explode("buckets").alias("bucket"),
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.min("weight").alias("other_weight"),
        F.max("reach").alias("other_reach"),
        F.min(F.struct("private_share", "digest"))["digest"].alias("pivot"),
    )
    joined = salted_join(
        members.drop("private_share"), bucket_stats.filter("size > 1"), "bucket"
    )
    return joined.filter(_within_weight_bounds()).select(
        "bucket", "digest", "pivot", "weight", "reach"
    )


def _find_unresolved_candidates(assignments: DataFrame, threshold: float) -> DataFrame:
    """Return unmatched members and their candidates, once per ``family`` (buckets with the same largest cluster)."""
    component_sizes = assignments.groupBy("bucket", "component").count()
    largest_component = F.max(F.struct("count", "component"))["component"]
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.count("*").alias("n_classes"), largest_component.alias("family")
    )
    members = materialize_as_parquet(
        salted_join(assignments, bucket_stats.filter("n_classes > 1"), "bucket"),
        "mixed-buckets",
    )
    is_unmatched = F.col("component") != F.col("family")
    unmatched_bounds = (
        members.filter(is_unmatched)
        .groupBy("bucket")
        .agg(
            F.min("weight").alias("other_weight"),
            F.max("reach").alias("other_reach"),
            (F.min("closeness") - (1 - threshold)).alias("least_closeness"),
            (F.max("closeness") + (1 - threshold)).alias("most_closeness"),
        )
    )
    is_candidate = _within_weight_bounds() & F.col("closeness").between(
        F.col("least_closeness"), F.col("most_closeness")
    )
    candidates = salted_join(members, unmatched_bounds, "bucket").filter(
        is_unmatched | is_candidate
    )
    return materialize_as_parquet(
        candidates.select("family", "digest", "component", "weight").distinct(),
        "unsettled",
    )


def _link_unmatched(
    candidates: DataFrame, sketches: DataFrame, threshold: float
) -> DataFrame:
    """Partition each ``family`` into tiles (rows: unmatched members, columns: all members) and verify each in a task."""
    is_unmatched = F.col("component") != F.col("family")
    grid_sizes = candidates.groupBy("family").agg(
        F.ceil(sum_if(is_unmatched, "weight") / TILE_WEIGHT).alias("n_rows"),
        F.ceil(F.sum("weight") / TILE_WEIGHT).alias("n_columns"),
        (F.min("component") < F.max("component")).alias("is_mixed"),
    )
    vectors, _ = split_by_key_bitmap(
        sketches.select("digest", "vector"), candidates, "digest"
    )
    texts = salted_join(candidates, grid_sizes.filter("is_mixed"), "family").join(
        vectors, "digest"
    )

    def assign_tile_index(count_col: str) -> Column:
        return F.pmod("digest", count_col)

    def explode_tile_indices(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    probes = texts.filter(is_unmatched).select(
        "*",
        assign_tile_index("n_rows").alias("row"),
        explode_tile_indices("n_columns").alias("column"),
    )
    members = texts.select(
        "*",
        explode_tile_indices("n_rows").alias("row"),
        assign_tile_index("n_columns").alias("column"),
    )
    tiled = probes.withColumn("is_probe", F.lit(True)).union(
        members.withColumn("is_probe", F.lit(False))
    )
    tiles = tiled.groupBy("family", "row", "column")
    return tiles.applyInArrow(
        lambda tile: _merge_tile_clusters(tile, threshold), "left long, right long"
    )


def _merge_tile_clusters(tile: pa.Table, threshold: float) -> pa.Table:
    """Merge the clusters of similar texts in a tile and return an edge from each merged cluster to its new one."""
    vectors = VectorBlock(tile["vector"].to_pylist())
    weights = tile["weight"].to_numpy()
    components = tile["component"].to_numpy()
    merged = components.copy()
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        overlaps = vectors.overlaps(probe)
        is_similar = overlaps >= threshold * (weights + weights[probe] - overlaps)
        merged[np.isin(merged, merged[is_similar])] = merged[probe]
    left, right = np.unique(
        [components[components != merged], merged[components != merged]], axis=1
    )
    return pa.table({"left": left, "right": right})


def _within_weight_bounds() -> Column:
    return (F.col("other_weight") <= F.col("reach")) & (
        F.col("weight") <= F.col("other_reach")
    )


def _compute_similarities(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Compute the exact weighted Jaccard ``similarity`` of each distinct (``left``, ``right``) pair."""

    @F.arrow_udf("double")
    def overlap_udf(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        return pa.array(
            (
                weighted_intersection(left.as_py(), right.as_py())
                for left, right in zip(left_vectors, right_vectors)
            ),
            pa.float64(),
        )

    pairs = materialize_as_parquet(pairs.distinct(), "pairs")

    def select_vectors(side: str) -> DataFrame:
        vectors = sketches.select("digest", "weight", "vector").toDF(
            side, f"{side}_weight", f"{side}_vector"
        )
        return split_by_key_bitmap(vectors, pairs, side)[0]

    joined = salted_join(pairs, select_vectors("right"), "right").join(
        select_vectors("left"), "left"
    )
    joined = joined.withColumn("overlap", overlap_udf("left_vector", "right_vector"))
    similarity = F.col("overlap") / (
        F.col("left_weight") + F.col("right_weight") - F.col("overlap")
    )
    return materialize_as_parquet(
        joined.select("left", "right", similarity.alias("similarity")), "similarities"
    )
