"""Distributed connected components by iterative contraction, for graphs too large for a single machine."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseward.llm.batches import Batches
from pulseward.operators.frames import empty
from pulseward.operators.lookups import broadcast_if_small
from pulseward.storage.folders import materialize

EDGE_SCHEMA = "a bigint, b bigint"


def star_edges(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to stars with the same connectivity, with one edge from each non-root node to its root."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    is_leaf = root != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[is_leaf], "b": nodes[root[is_leaf]]})


def _contract_to_stars(batches: Batches) -> Batches:
    for batch in batches:
        yield star_edges(batch["a"].to_numpy(), batch["b"].to_numpy())


def _select_parents(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's parent: the node with the smallest seeded hash among itself and its neighbours."""
    min_endpoint = F.least(
        *(
            F.struct(
                F.xxhash64(F.lit(seed), column).alias("turn"), F.col(column).alias("id")
            )
            for column in "ab"
        )
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("first")
    )
    return candidates.groupBy("node").agg(
        F.min_by("first.id", "first.turn").alias("root")
    )


def _relabel_nodes(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    mapping = roots.select(F.col("node").alias(column), F.col("root").alias("new_name"))
    return (
        df.join(mapping, column, "left")
        .withColumn(column, F.coalesce("new_name", column))
        .drop("new_name")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edges (`a`, `b`) with a `root` that identifies its connected component.

    Each iteration merges every node into its parent, which shrinks the graph by a constant factor on average, so
    even a long chain takes a logarithmic number of iterations. Each iteration is materialized to shared storage.
    High-degree nodes are pre-aggregated before any shuffle, and adaptive query execution splits their skewed joins.
    """
    edges = materialize(edges.filter("a != b"))
    parent_mappings = []
    while not edges.isEmpty():
        stars = edges.mapInArrow(_contract_to_stars, EDGE_SCHEMA)
        parent_mappings.append(
            parents := broadcast_if_small(
                _select_parents(stars, seed=len(parent_mappings))
            )
        )
        merged = _relabel_nodes(
            _relabel_nodes(stars, "a", parents), "b", parents
        ).filter("a != b")
        edges = materialize(
            merged.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )
    roots = (
        parent_mappings.pop()
        if parent_mappings
        else empty(edges.sparkSession, "node bigint, root bigint")
    )
    for parents in reversed(parent_mappings):
        roots = broadcast_if_small(_relabel_nodes(parents, "root", roots))
    return roots.select("node", "root")
