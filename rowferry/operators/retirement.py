"""Delete, retain or archive records that a release no longer ships."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, inline, lit, struct, when

from rowferry.frames import union_all
from rowferry.functions.basics import Expression, case_when, is_true
from rowferry.functions.collections import normalize_ids
from rowferry.operators.graphs import (
    NodeEncoder,
    find_reachable_nodes,
    shortest_paths,
    propagate_reachability,
)
from rowferry.operators.joins import (
    deduplicate_by_key,
    flag_matches,
    lookup,
    matching,
    without,
)
from rowferry.operators.registry import NAME_KEY, RECORD_KEY
from rowferry.sources.scratch import materialize

# The key that identifies a row across tables, and the join keys that match it to the parent side of a reference.
ROW_KEY = ["table_name", "id"]
_PARENT_JOIN_KEYS = {"table_name": "parent", "id": "parent_id"}


def cells(
    df: DataFrame, columns: Sequence[str], *, ignore_own_id: bool = False
) -> DataFrame:
    """Unpivot foreign key columns into edges from the row's id (`source`) to each non-null value (`target`)."""
    edges = df.select(expr("id AS source"), explode(array(*columns)).alias("target"))
    return edges.where("target != source" if ignore_own_id else "target IS NOT NULL")


class DeletionResult(NamedTuple):
    records: DataFrame
    registry: DataFrame
    decisions: DataFrame


def delete_by_external_id(
    records: DataFrame, registry: DataFrame, names: DataFrame, references: DataFrame
) -> DeletionResult:
    """Delete the `records` (model, id, ...) identified by `names` (module, name), unless they are still referenced.

    `references` has one row per foreign key value, with the referenced id as `target`. Each name gets a `blockers`
    count and an outcome: `deleted`, `blocked`, `entry_only` (an orphaned entry, which is removed) or `unknown`.
    """
    entries = deduplicate_by_key(
        matching(registry, names, NAME_KEY).select(*NAME_KEY, *RECORD_KEY, "id"),
        NAME_KEY,
        ["id"],
    ).drop("id")
    reference_counts = references.groupBy("target").agg(expr("count(*) AS blockers"))
    joined = lookup(names, entries, NAME_KEY, found="registered")
    joined = lookup(
        joined,
        records.select("model", "id"),
        {"model": "model", "id": "res_id"},
        found="stored",
    )
    joined = lookup(joined, reference_counts, {"target": "res_id"})
    outcome = case_when(
        [
            ("NOT registered", "unknown"),
            ("NOT stored", "entry_only"),
            ("blockers > 0", "blocked"),
        ],
        "deleted",
    )
    blockers = expr("IF(stored, ifnull(blockers, 0), NULL) AS blockers")
    decisions = materialize(
        joined.select(*NAME_KEY, *RECORD_KEY, outcome.alias("outcome"), blockers)
    )
    deleted = decisions.where("outcome = 'deleted'").select(*RECORD_KEY).distinct()
    return DeletionResult(
        without(records, deleted, {"model": "model", "res_id": "id"}),
        without(
            without(registry, deleted, RECORD_KEY),
            decisions.where("outcome = 'entry_only'"),
            NAME_KEY,
        ),
        decisions,
    )


class Dependency(NamedTuple):
    """A foreign key from `table` to `parent` on rows matching `where`. `column` holds an id or an array of ids."""

    table: str
    column: str
    parent: str
    where: Expression | None = None


def extract_references(
    table: DataFrame, dependencies: Sequence[Dependency]
) -> DataFrame:
    """Extract one table's foreign key references as (id, parent, parent_id) in a single scan."""
    dtypes = dict(table.dtypes)

    def build_parent_struct(dep: Dependency) -> Column:
        ids = (
            normalize_ids(dep.column)
            if dtypes[dep.column].startswith("array")
            else array(dep.column)
        )
        parent_ids = when(is_true(dep.where), ids.cast("array<bigint>"))
        return struct(lit(dep.parent).alias("parent"), parent_ids.alias("ids"))

    filtered = table.where(
        reduce(operator.or_, (is_true(dep.where) for dep in dependencies))
    )
    unpivoted = filtered.select(
        "id", inline(array(*map(build_parent_struct, dependencies)))
    )
    return unpivoted.selectExpr("id", "parent", "explode(ids) AS parent_id").where(
        "parent_id IS NOT NULL"
    )


class CascadeResult(NamedTuple):
    tables: dict[str, DataFrame]
    deleted: DataFrame


def cascade_delete(
    tables: Mapping[str, DataFrame],
    roots: Mapping[str, DataFrame],
    dependencies: Sequence[Dependency],
) -> CascadeResult:
    """Delete each table's rows whose `id` is in `roots`, and cascade to all dependent rows.

    Supports self-references, cycles between tables or rows, and chains of any depth. Deletes do not cascade
    through nonexistent rows. Returns the remaining rows of each table the cascade can reach, and the deleted rows
    as (table_name, id).

    Tables in a cycle are traversed together, after all other tables they depend on have been processed. A table
    outside any cycle needs only one join.
    """
    to_delete: dict[str, DataFrame] = {}
    for component in _find_strongly_connected_components(roots, dependencies):
        upstream_deps = [
            dep
            for dep in dependencies
            if dep.table in component and dep.parent in to_delete
        ]
        root_tables = sorted(component & roots.keys())
        seeds = [
            _tag_with_table_name(
                name, matching(tables[name], roots[name].distinct(), "id")
            )
            for name in root_tables
        ]
        if upstream_deps:
            parents = union_all(
                _tag_with_table_name(name, to_delete[name])
                for name in sorted({dep.parent for dep in upstream_deps})
            )
            seeds.append(
                matching(
                    _extract_all_references(tables, upstream_deps),
                    parents,
                    _PARENT_JOIN_KEYS,
                ).select(*ROW_KEY)
            )
        if not seeds:
            continue
        row_keys = union_all(seeds)
        if cyclic_deps := [
            dep for dep in dependencies if {dep.table, dep.parent} <= component
        ]:
            row_keys = _expand_to_dependents(
                materialize(row_keys.distinct()),
                _extract_all_references(tables, cyclic_deps),
                NodeEncoder(component),
            )
        if any(
            dep.parent in component and dep.table not in component
            for dep in dependencies
        ):
            row_keys = materialize(row_keys.distinct())
        to_delete |= {
            name: row_keys.where(col("table_name") == name)
            for name in sorted(component)
        }

    deleted = materialize(union_all(to_delete.values()).distinct())
    remaining = {
        name: without(tables[name], deleted.where(col("table_name") == name), "id")
        for name in to_delete
    }
    return CascadeResult(remaining, deleted)


def _find_strongly_connected_components(
    table_names: Iterable[str], dependencies: Sequence[Dependency]
) -> list[set[str]]:
    """Return the strongly connected components of the table graph in topological order, parents first.

    Tables share a component if and only if their ancestor sets, including themselves, are equal. Descendants have larger sets.
    """
    ancestors = {
        name: {name} for name in (*table_names, *(dep.parent for dep in dependencies))
    }
    for dep in dependencies:
        ancestors.setdefault(dep.table, {dep.table}).add(dep.parent)
    for intermediate in ancestors:
        for ancestor_set in ancestors.values():
            if intermediate in ancestor_set:
                ancestor_set |= ancestors[intermediate]
    components: dict[frozenset[str], set[str]] = {}
    for name, ancestor_set in ancestors.items():
        components.setdefault(frozenset(ancestor_set), set()).add(name)
    return [components[ancestor_set] for ancestor_set in sorted(components, key=len)]


def _expand_to_dependents(
    seeds: DataFrame, references: DataFrame, encoder: NodeEncoder
) -> DataFrame:
    """Return `seeds` and their transitive dependents through `references`. The result may contain duplicates.

    Most rows are leaves with no dependents, so they are excluded from the traversal and joined to its result.
    """
    references = materialize(references)
    parents = references.selectExpr(
        "parent AS table_name", "parent_id AS id"
    ).distinct()
    edge_cols = encoder.of(col("parent"), "parent_id").alias("source"), encoder.of(
        col("table_name")
    ).alias("target")
    start_nodes = matching(seeds, parents, ROW_KEY).select(
        encoder.of(col("table_name")).alias("id")
    )
    reachable = find_reachable_nodes(
        start_nodes, matching(references, parents, ROW_KEY).select(*edge_cols)
    ).select(*encoder.row("id"))
    return seeds.union(
        matching(references, reachable, _PARENT_JOIN_KEYS).select(*ROW_KEY)
    )


def _extract_all_references(
    tables: Mapping[str, DataFrame], dependencies: Sequence[Dependency]
) -> DataFrame:
    """Union the `extract_references` output for every table with dependencies, adding a `table_name` column."""
    by_table = {
        dep.table: [other for other in dependencies if other.table == dep.table]
        for dep in dependencies
    }
    return union_all(
        extract_references(tables[name], by_table[name]).withColumn(
            "table_name", lit(name)
        )
        for name in by_table
    )


def _tag_with_table_name(name: str, df: DataFrame) -> DataFrame:
    return df.select(lit(name).alias("table_name"), "id")


def retain_referenced(
    candidates: DataFrame,
    edges: DataFrame,
    external_refs: DataFrame,
    flag_col: str = "kept",
) -> DataFrame:
    """Flag the deletion candidates that must be retained.

    `edges` (source, target) holds references between records of the candidates' type, and `external_refs` (target)
    holds all other references. A candidate is retained if it is referenced externally, by a non-candidate, or
    transitively by another retained candidate. Candidates referenced only by each other are not retained.
    """
    candidates = materialize(candidates)
    incoming = matching(
        union_all([edges, external_refs.select("target").distinct()]),
        candidates,
        {"id": "target"},
    )
    # External references have a null source, so use their target as the join key to avoid partition skew.
    incoming = lookup(
        incoming,
        candidates.select("id"),
        {"id": "ifnull(source, target)"},
        found="from_candidate",
    )
    retained = propagate_reachability(
        incoming.selectExpr("IF(from_candidate, source, NULL) AS source", "target")
    )
    return lookup(candidates, retained, "id", found=flag_col)


def retain_across_tables(
    tables: Mapping[str, DataFrame],
    candidates: Mapping[str, DataFrame],
    dependencies: Sequence[Dependency],
) -> DataFrame:
    """Flag the deletion `candidates` that must be retained. Candidates are given per table, with a unique `id`.

    A candidate is `kept` if a non-candidate row depends on it, directly or transitively across any number of tables.
    Its `distance` is the length of the shortest reference path from a non-candidate row. Candidates referenced only
    by each other are not retained. Returns all candidates with their original columns and their `table_name`.
    """
    combined = materialize(
        union_all(
            df.withColumn("table_name", lit(name)) for name, df in candidates.items()
        )
    )
    candidate_deps = [dep for dep in dependencies if dep.parent in candidates]
    if not candidate_deps:
        return combined.withColumns(
            {"distance": lit(None).cast("bigint"), "kept": lit(False)}
        )

    # For tables without candidates the referencing row's id is irrelevant, so deduplicate their references before the join.
    source_id = when(col("table_name").isin(*candidates), col("id")).otherwise(
        col("parent_id")
    )
    references = (
        _extract_all_references(tables, candidate_deps)
        .withColumn("id", source_id)
        .distinct()
    )
    incoming = lookup(
        matching(references, combined, _PARENT_JOIN_KEYS),
        combined.select(*ROW_KEY),
        ROW_KEY,
        found="from_candidate",
    )
    encoder = NodeEncoder(candidates)
    source = when(col("from_candidate"), encoder.of(col("table_name"))).alias("source")
    paths = shortest_paths(
        incoming.select(source, encoder.of(col("parent"), "parent_id").alias("target"))
    )
    return lookup(
        combined, paths.select(*encoder.row("id"), "distance"), ROW_KEY, found="kept"
    )


def retire_structures(
    structures: DataFrame,
    rules: DataFrame,
    categories: DataFrame,
    used_rules: DataFrame,
) -> DataFrame:
    """Return (model, id, action) for the records of dropped structures that are retained to keep history readable.

    The first three DataFrames have `model`, `id` and a `listed` flag for dropped records; rules also have `parent_id`,
    `category_id` and `active`. A listed structure is `archived` with all its rules. Any other listed rule is
    archived if its id is in `used_rules` or it is already inactive. A listed category is `pinned` if any rule
    references it. All other records are omitted and left to the regular cleanup.
    """
    retired = structures.where("listed").select("model", "id")
    flagged = lookup(
        rules, retired.select("id"), {"id": "parent_id"}, found="in_retired"
    )
    flagged = flag_matches(flagged, used_rules, "id", "used")
    archived = retired.union(
        flagged.where("in_retired OR (listed AND (used OR NOT active))").select(
            "model", "id"
        )
    )
    pinned = matching(
        categories.where("listed"),
        rules.select("category_id").distinct(),
        {"category_id": "id"},
    )
    return archived.selectExpr("*", "'archived' AS action").union(
        pinned.selectExpr("model", "id", "'pinned'")
    )


def find_exclusively_linked_owners(links: DataFrame, allowed: DataFrame) -> DataFrame:
    """Return the `id` of each owner in `links` (owner_id, item_id) whose items all match an `id` in `allowed`."""
    flagged = flag_matches(links, allowed, {"id": "item_id"}, "allowed")
    owner_flags = flagged.groupBy("owner_id").agg(expr("bool_and(allowed) AS allowed"))
    return owner_flags.where("allowed").selectExpr("owner_id AS id")


def repoint(
    df: DataFrame,
    column: str,
    retired: DataFrame,
    replacement: Column,
    where: Expression | None = None,
) -> DataFrame:
    """Set `column` to `replacement` on rows that match `where` and reference an `id` in `retired`."""
    flagged = flag_matches(df, retired, {"id": column}, "_retired")
    should_update = col("_retired") & is_true(where)
    return flagged.withColumn(
        column, when(should_update, replacement).otherwise(col(column))
    ).drop("_retired")


def detach_children(
    df: DataFrame, parent_col: str, nodes: DataFrame, where: Expression | None = None
) -> DataFrame:
    """Set `parent_col` to null on the direct children of `nodes`. Deeper descendants are unchanged."""
    return repoint(df, parent_col, nodes, lit(None), where)
