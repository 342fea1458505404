"""Local and distributed connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from rowferry.llm.corpus import stage
from rowferry.operators.joins import lookup


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map each node in `range(num_nodes)` to the smallest node in its component, given undirected edges (src, dst)."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node of a two-column edge list. A root is its component's smallest node.

    Alternates large-star and small-star steps until every component is a star (Kiveris et al., "Connected Components
    in MapReduce and Beyond", 2014). The edge count never grows, and the iteration count is logarithmic even on chains.
    Skew is limited because the edges of a high-degree node only go through a partial aggregate and a splittable join.
    """
    edges = (
        edges.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    while True:
        edges = stage(edges.distinct()).table
        symmetric_edges = edges.selectExpr(
            "stack(2, node, root, root, node) AS (node, neighbour)"
        )
        node_stats = stage(
            symmetric_edges.groupBy("node")
            .agg(F.min("neighbour").alias("lowest"), count("*").alias("degree"))
            .where("lowest < node"),
            unsettled=expr("count_if(degree > 1)"),
        )
        if not node_stats.metrics["unsettled"]:
            return edges
        # Large-star: connect each node's larger neighbours to its minimum neighbour.
        large_star_edges = lookup(
            edges, node_stats.table.select("node", "lowest"), {"node": "root"}
        )
        large_star_edges = large_star_edges.selectExpr(
            "node", "ifnull(lowest, root) AS root"
        )
        # Small-star: connect each node and its smaller neighbours to its minimum neighbour.
        min_neighbours = large_star_edges.groupBy("node").agg(
            F.min("root").alias("lowest")
        )
        neighbour_edges = (
            lookup(large_star_edges, min_neighbours, "node")
            .where("root != lowest")
            .select("root", "lowest")
        )
        edges = neighbour_edges.union(min_neighbours).toDF("node", "root")
