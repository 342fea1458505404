"""Load a release's records, resolving their references to the registry and to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from rowferry.operators.graphs import propagate_reachability
from rowferry.operators.joins import flag_matches, asof_join, lookup, matching
from rowferry.sources.scratch import materialize

_NAME_KEY = ["module", "key"]


def load_resolvable(
    candidates: DataFrame, registry: DataFrame, block_size: int = 1 << 16
) -> DataFrame:
    """Determine which candidates (module, seq, name, needs, ...) can be created; `seq` starts at 1 per module.

    The outcome is `exists` if the name is already registered. Otherwise it is `created` if every external id in `needs`
    is registered or was created earlier in the same module, and `skipped` if not, with the unresolved ids in
    `missing`. Skips therefore propagate transitively.

    Nothing is processed sequentially. Each dependency becomes an edge from the latest preceding candidate with that
    name, and skips propagate by graph contraction, so modules of any size are distributed across tasks and chains shrink
    by a constant factor per iteration. A redefined name is unavailable only if all its definitions so far are skipped.
    Each task sorts at most `block_size` positions of a duplicate name.
    """
    output_cols = [name for name in candidates.columns if name != "needs"]
    flagged_df = flag_matches(candidates, registry, ["module", "name"], "registered")
    exploded_df = flagged_df.selectExpr(
        *output_cols,
        "registered",
        "explode_outer(IF(registered, NULL, needs)) AS wanted",
    )
    # The many candidates without dependencies look up their own name to avoid skew on a null join key.
    join_keys = {"known": "ifnull(wanted, module || '.' || name)"}
    exploded_df = flag_matches(
        exploded_df,
        registry.selectExpr("module || '.' || name AS known"),
        join_keys,
        "resolved",
    )
    nodes = exploded_df.groupBy(*output_cols, "registered").agg(
        expr("sort_array(collect_set(IF(resolved, NULL, wanted))) AS open")
    )
    node_id = monotonically_increasing_id()
    nodes = materialize(
        nodes.withColumns({"key": expr("module || '.' || name"), "node": node_id})
    )

    dependencies, joint_edges = _build_dependency_edges(
        nodes.where("NOT registered"), block_size
    )
    unavailable_df = propagate_reachability(
        dependencies.selectExpr("offer AS source", "node AS target"), joint_edges
    )
    unresolved_df = dependencies.where("offer IS NULL").union(
        matching(dependencies, unavailable_df, {"id": "offer"})
    )
    skipped_df = unresolved_df.groupBy("node").agg(
        expr("sort_array(collect_list(key)) AS missing")
    )

    outcome = "CASE WHEN registered THEN 'exists' WHEN missing IS NULL THEN 'created' ELSE 'skipped' END AS outcome"
    return lookup(nodes, skipped_df, "node").selectExpr(
        *output_cols, outcome, "missing"
    )


def _build_dependency_edges(
    unregistered_df: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return pending dependencies (node, key) with their definition (`offer`, or null), and joint edges for duplicates.

    The first definition of a name uses its candidate's node. Each redefinition gets an extra node, the bitwise
    complement of its candidate's, which is unavailable only if both that candidate and the previous definition are.
    """
    name_stats = unregistered_df.groupBy(*_NAME_KEY).agg(
        expr("min(seq) AS first_seq"),
        expr("min_by(node, seq) AS first_node"),
        expr("count(*) > 1 AS repeated"),
    )
    dependencies = unregistered_df.selectExpr(
        "module", "seq", "node", "explode(open) AS key", "true AS is_need"
    )
    occurrences = lookup(
        dependencies.union(
            unregistered_df.selectExpr("module", "seq", "node", "key", "false")
        ),
        name_stats,
        _NAME_KEY,
    )
    occurrences = materialize(occurrences.where("is_need OR repeated"))

    definitions = occurrences.where("NOT is_need").withColumn(
        "offer", expr("IF(seq = first_seq, node, ~node)")
    )
    unique_definition = expr("IF(first_seq < seq, first_node, NULL)")
    edges = asof_join(
        occurrences.where("repeated"),
        definitions,
        _NAME_KEY,
        "seq",
        "offer",
        block_size,
    ).unionByName(
        occurrences.where("repeated IS NOT TRUE").withColumn("offer", unique_definition)
    )
    edges = materialize(edges.select("node", "key", "offer", "is_need"))
    redefinitions = edges.where("NOT is_need AND offer IS NOT NULL")
    return edges.where("is_need"), redefinitions.selectExpr(
        "explode(array(node, offer)) AS source", "~node AS target"
    )
