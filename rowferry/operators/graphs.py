"""Graph traversal over references of any depth, in O(log depth) iterations."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    call_function,
    col,
    count,
    expr,
    get,
    lit,
    pmod,
)

from rowferry.frames import union_all
from rowferry.functions.basics import Expression, as_column
from rowferry.operators.joins import lookup, without
from rowferry.sources.scratch import materialize, materialize_measuring

# Each iteration multiplies the distance covered by this factor, using (factor - 1) joins.
_STRIDE_FACTOR = 4


class NodeEncoder:
    """Encodes rows from several tables as nodes of one graph, without id collisions between tables.

    A node id is a single decimal, which fits any 64-bit id and, unlike a struct, supports hash aggregation.
    """

    def __init__(self, tables: Iterable[str]):
        self._tables = sorted(tables)

    def of(self, table: Column | str, row_id: Expression = "id") -> Column:
        """Encode a row as a node id, or null if its id is null. A string `table` is a literal table name."""
        table_index = array_position(lit(self._tables), lit(table)) - 1
        return (
            as_column(row_id).cast("decimal(19)") * len(self._tables) + table_index
        ).cast("decimal(25)")

    def row(self, node: str) -> list[Column]:
        """Decode a node id into its `table_name` and `id`."""
        table_index = pmod(col(node), lit(len(self._tables))).cast("int")
        row_id = call_function("div", col(node) - table_index, lit(len(self._tables)))
        return [
            get(lit(self._tables), table_index).alias("table_name"),
            row_id.alias("id"),
        ]


def find_reachable_nodes(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the `id` of every seed and every node reachable from a seed through `edges` (source, target)."""
    seed_edges = seeds.selectExpr("NULL AS source", "id AS target")
    return propagate_reachability(
        seed_edges.unionByName(
            edges.select("source", "target").where("source IS NOT NULL")
        )
    )


def propagate_reachability(
    edges: DataFrame, joint_edges: DataFrame | None = None
) -> DataFrame:
    """Return the `id` of every reachable node. An edge with a null source marks its target as reached.

    Targets of `joint_edges` must have no other incoming edges, and are reached only if all their sources are.

    Uses rake-and-compress contraction (Miller and Reif, 1985). In each iteration, an edge from a reached node
    marks its target, an edge from a node with no incoming edges is dropped, and an edge from a node with a single
    predecessor is rewired to start at that predecessor. A node with several predecessors keeps its edges and also
    gets one shortcut (`jump`) edge from an ancestor, which is rewired along the ancestors' own shortcuts. Edges never
    multiply, cycles need no special handling, and chains, trees and reconverging paths take O(log depth) iterations.
    """
    # An edge from an unreachable node becomes a self-loop. Joint self-loops are kept so that they block their target.
    edge_filter = "joint OR NOT source <=> target"
    rewired_source = """CASE WHEN source IS NULL OR reached THEN NULL WHEN reached IS NULL THEN target
        WHEN jump AND NOT needs_all THEN ifnull(ancestor, lowest)
        WHEN lowest = highest THEN lowest ELSE source END AS source"""
    edge_sets = (
        {"false": edges}
        if joint_edges is None
        else {"false": edges, "true": joint_edges}
    )
    input_edges = union_all(
        df.selectExpr("source", "target", f"{is_joint} AS joint")
        for is_joint, df in edge_sets.items()
    )
    state = materialize(
        input_edges.where("target IS NOT NULL")
        .where(edge_filter)
        .withColumn("jump", lit(False))
    )
    reached_dfs = [state.where("source IS NULL")]
    pending_df = state.where("source IS NOT NULL")
    while True:
        incoming_df = _aggregate_incoming_edges(union_all([*reached_dfs, pending_df]))
        fan_in_nodes = incoming_df.where(
            "NOT reached AND NOT needs_all AND lowest < highest"
        )
        shortcut_edges = fan_in_nodes.selectExpr(
            "ifnull(ancestor, lowest)", "target", "false", "true"
        )
        pending_df = pending_df.where("NOT jump").union(shortcut_edges)
        for _ in range(_STRIDE_FACTOR - 1):
            joined_df = lookup(pending_df, incoming_df, {"target": "source"})
            pending_df = joined_df.selectExpr(
                rewired_source, "target", "joint", "jump"
            ).where(edge_filter)
        rewired_df, row_count, metrics = materialize_measuring(
            pending_df, left=count("source")
        )
        reached_dfs.append(rewired_df.where("source IS NULL"))
        pending_df = rewired_df.where("source IS NOT NULL")
        if metrics["left"] in (0, row_count):
            break
    reached_ids = union_all(reached_dfs).selectExpr("target AS id").distinct()
    return (
        reached_ids
        if joint_edges is None
        else without(reached_ids, pending_df.where("joint"), {"target": "id"})
    )


def _aggregate_incoming_edges(edges: DataFrame) -> DataFrame:
    """For each potentially reachable `target`, return its reached flag and its pending and shortcut edge sources."""
    summary = edges.groupBy("target").agg(
        expr("bool_or(joint) AS needs_all"),
        expr(
            "IF(bool_or(joint), count(source) = 0, bool_or(source IS NULL)) AS reached"
        ),
        expr("bool_or(source <=> target) AS held_back"),
        expr("min(IF(jump, NULL, source)) AS lowest"),
        expr("max(IF(jump, NULL, source)) AS highest"),
        expr("min(IF(jump, source, NULL)) AS ancestor"),
    )
    return summary.where("reached OR (lowest IS NOT NULL AND NOT held_back)").drop(
        "held_back"
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return each reachable node's `id` and `distance`: the minimum edge count, starting with a null-source edge.

    Each edge is weighted by the length of the path it represents. An edge from a node with a single predecessor is
    rewired to start at that predecessor, so chains, trees and cycles take O(log depth) iterations from any entry point.
    Only a sequence of nodes that each retain several predecessors takes one iteration per hop.
    """
    edge_filter = "target IS NOT NULL AND NOT source <=> target"
    input_edges = (
        edges.where(edge_filter)
        .selectExpr("source", "target", "1L AS length")
        .distinct()
    )
    state, max_distance, metrics = materialize_measuring(
        input_edges, left=count("source")
    )
    relax_and_rewire_expr = """stack(2, NULL, known + length,
        IF(lowest = highest, lowest, source),
        CASE WHEN lowest = highest THEN step + length WHEN lowest < highest OR source IS NULL THEN length END
    ) AS (source, length)"""
    while all(metrics.values()):
        incoming_df = state.groupBy("target").agg(
            expr("min(IF(source IS NULL, length, NULL)) AS known"),
            expr("min(IF(source IS NULL, NULL, length)) AS step"),
            expr("min(source) AS lowest"),
            expr("max(source) AS highest"),
        )
        pending_df = lookup(state.where("source IS NOT NULL"), incoming_df, "target")
        pending_df = pending_df.where(
            f"length + 1 < ifnull(known, {max_distance + 1}L)"
        ).select(*state.columns)
        for _ in range(_STRIDE_FACTOR - 1):
            pending_df = lookup(
                pending_df, incoming_df, {"target": "source"}
            ).selectExpr("target", relax_and_rewire_expr)
            pending_df = pending_df.where(f"length IS NOT NULL AND {edge_filter}")
        reached_df = state.where("source IS NULL").withColumn("before", col("length"))
        merged_df = (
            union_all([reached_df, pending_df])
            .groupBy("source", "target")
            .agg(expr("min(length) AS length"), expr("min(before) AS before"))
        )
        shortened_count = expr("count_if(source IS NULL AND NOT length <=> before)")
        state, _, metrics = materialize_measuring(
            merged_df, left=count("source"), shortened=shortened_count
        )
        state = state.drop("before")
    return state.where("source IS NULL").selectExpr(
        "target AS id", "length AS distance"
    )


def trace_roots(nodes: DataFrame) -> DataFrame:
    """Return the `root_id` and `depth` of each node (id, parent_id); both are null for nodes in or below a cycle.

    Every non-null parent must exist in `nodes`. Pointer jumping multiplies the distance covered in each
    iteration, and only nodes that have not reached a root continue to the next one.
    """
    pointers = materialize(
        nodes.selectExpr(
            "id",
            "ifnull(parent_id, id) AS ancestor",
            "IF(parent_id IS NULL, 0L, 1L) AS depth",
            "parent_id IS NULL AS rooted",
        )
    )
    resolved_dfs = [pointers.where("rooted")]
    pending_df = pointers.where("NOT rooted")
    stride = 1
    while True:
        ancestors = union_all([*resolved_dfs, pending_df]).toDF(
            "id", "next_ancestor", "next_depth", "next_rooted"
        )
        for _ in range(_STRIDE_FACTOR - 1):
            pending_df = lookup(pending_df, ancestors, {"id": "ancestor"}).selectExpr(
                "id",
                "next_ancestor AS ancestor",
                "depth + next_depth AS depth",
                "next_rooted AS rooted",
            )
        updated_df, _, metrics = materialize_measuring(
            pending_df, deepest=expr("max(IF(rooted, depth, NULL))")
        )
        resolved_dfs.append(updated_df.where("rooted"))
        pending_df = updated_df.where("NOT rooted")
        stride = stride * _STRIDE_FACTOR
        # All depths less than the stride are resolved. If no node has depth stride - 1, no deeper node exists.
        if metrics["deepest"] != stride - 1:
            break
    return union_all([*resolved_dfs, pending_df]).selectExpr(
        "id",
        "IF(rooted, ancestor, NULL) AS root_id",
        "IF(rooted, depth, NULL) AS depth",
    )
