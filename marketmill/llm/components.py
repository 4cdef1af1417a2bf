"""Connected components: within a task on arrays, and across a corpus on DataFrames."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.llm.rows import stored
from marketmill.operators.joins import join_aggregate


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place. `roots` maps each item to its set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each distinct `node` with the smallest `label` reachable from it as `component`.

    `edges` connects nodes `a` and `b`. Edges are undirected and may contain duplicates.
    """
    nodes_with_roots = join_aggregate(
        nodes.select("node", "label"), _find_roots(edges), "node"
    ).withColumn("root", F.coalesce("root", "node"))
    min_labels = nodes_with_roots.groupBy("root").agg(F.min("label").alias("component"))
    return join_aggregate(nodes_with_roots, min_labels, "root").select(
        "node", "component"
    )


def _find_roots(raw_edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    In each iteration, a node selects its smallest neighbour as parent and links to its grandparent,
    while all other edges are redirected to their endpoints' parents. This converges to star graphs
    in a polylogarithmic number of iterations (Liu and Tarjan, 2019). Adjacency lists are never
    materialized.
    """
    high, low = F.col("high"), F.col("low")
    edges = stored(
        _canonicalize_edges(raw_edges.withColumn("has_moved", F.lit(True))), "links"
    )
    while not edges.filter("has_moved").isEmpty():
        parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
        joined = join_aggregate(
            join_aggregate(edges, parents, "high"),
            parents.toDF("low", "low_parent"),
            "low",
        )
        is_parent_edge = low == F.col("parent")
        low_parent = F.coalesce("low_parent", low)
        updated_edges = joined.select(
            F.when(is_parent_edge, high).otherwise(F.col("parent")).alias("a"),
            low_parent.alias("b"),
            (~is_parent_edge | (low_parent != low)).alias("has_moved"),
        )
        edges = stored(_canonicalize_edges(updated_edges), "links")
    return edges.select(high.alias("node"), low.alias("root"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(F.col("a") != F.col("b"))
        .groupBy(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .agg(F.max("has_moved").alias("has_moved"))
    )
