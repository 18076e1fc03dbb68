"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notesieve.operators.partitioning import find_hot_keys, split_join
from notesieve.sources.scratch import materialize_as_parquet

# A fixed node ordering contracts a star in two steps; reseeding it periodically shortens long chains.
_STEPS_PER_ORDER = 3


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of the (``left``, ``right``) edges with its ``component``, identified by a member node.

    Each step maps every node to the lowest-ranked node of its neighbourhood under a random ordering and contracts
    the edges, so the graph shrinks geometrically. Steps are materialized, and hot keys are salted across tasks.
    """
    steps: list[tuple[DataFrame, dict]] = []
    edges = edge_list.select("left", "right")
    while not steps or not edges.isEmpty():
        hot_keys = find_hot_keys(edges.select(_explode_endpoints()), "node")
        labels = materialize_as_parquet(
            _min_rank_neighbours(edges, len(steps) // _STEPS_PER_ORDER),
            "component-moves",
        )
        edges = materialize_as_parquet(
            _contract_edges(edges, labels, hot_keys), "component-edges"
        )
        steps.append((labels, hot_keys))

    components, _ = steps.pop()
    for labels, hot_keys in reversed(steps):
        joined = split_join(
            labels, components.toDF("component", "final"), "component", hot_keys, "left"
        )
        components = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return materialize_as_parquet(components, "components")


def _explode_endpoints() -> Column:
    return F.explode(F.array("left", "right")).alias("node")


def _min_rank_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def with_rank(col_name: str) -> Column:
        return F.struct(
            F.xxhash64(col_name, F.lit(seed)).alias("rank"),
            F.col(col_name).alias("node"),
        )

    min_endpoint = F.least(with_rank("left"), with_rank("right"))
    endpoints = edges.select(_explode_endpoints(), min_endpoint.alias("first"))
    return endpoints.groupBy("node").agg(
        F.min_by("first.node", "first.rank").alias("component")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame, hot_keys: dict) -> DataFrame:
    labelled_edges = split_join(edges, labels.toDF("left", "one"), "left", hot_keys)
    labelled_edges = split_join(
        labelled_edges, labels.toDF("right", "other"), "right", hot_keys
    )
    endpoints = F.least("one", "other").alias("left"), F.greatest("one", "other").alias(
        "right"
    )
    return labelled_edges.filter("one != other").select(*endpoints).distinct()
