"""Operators that create rows by seeding, merging, extracting and consolidating entities.

`reserved_ids` arguments are single-column DataFrames of ids. New ids are allocated above their maximum.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    ifnull,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from rowferry.frames import union_all
from rowferry.functions.basics import Expression, as_column, case_when, is_true
from rowferry.functions.ordering import sort_key
from rowferry.operators.joins import (
    deduplicate_by_key,
    insert_missing,
    lookup,
    upsert,
    without,
)
from rowferry.operators.numbering import allocate_ids, renumber
from rowferry.operators.schema import legacy_column_name, preserve_legacy_columns
from rowferry.sources.scratch import materialize

SOURCE_KEY = ["source_model", "source_field", "source_id"]


def get_or_allocate_ids(
    requested: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    reserved_ids: DataFrame,
) -> DataFrame:
    """Return each distinct `requested` key with its lowest matching `existing_id`, or a `new_id` if none matches."""
    existing_ids_df = existing.groupBy(*keys).agg(expr("min(id) AS existing_id"))
    joined_df = (
        requested.select(*keys).distinct().join(existing_ids_df, list(keys), "left")
    )
    allocated_df = allocate_ids(
        joined_df.where("existing_id IS NULL"), keys, "new_id", reserved_ids
    )
    return union_all([joined_df.where("existing_id IS NOT NULL"), allocated_df])


def merge_dimension(
    target: DataFrame,
    source: DataFrame,
    key: str,
    enabled: str,
    flag: str,
    reserved_ids: DataFrame,
) -> DataFrame:
    """Upsert `source` into `target` by a business key, adding each row's `origin_id` and `action`.

    Matched rows that are not yet `enabled` are enabled (`updated`), and `flag` is set if it is true on either side.
    Other target rows are `unchanged`. Each unmatched source row is `inserted` as enabled with a new id,
    even if its key is a duplicate.
    """
    source_flags_df = source.groupBy(key).agg(bool_or(is_true(flag)).alias("_flag"))
    should_update = isnotnull("_flag") & ~is_true(enabled)
    merged_df = lookup(target, source_flags_df, key).withColumns(
        {
            enabled: when(should_update, True).otherwise(col(enabled)),
            flag: when(should_update, is_true(flag) | col("_flag")).otherwise(
                col(flag)
            ),
            "origin_id": col("id"),
            "action": when(should_update, "updated").otherwise("unchanged"),
        }
    )
    unmatched_df = without(
        source, target.select(key).distinct(), key
    ).withColumnRenamed("id", "origin_id")
    inserted_df = allocate_ids(
        unmatched_df, ["origin_id"], "id", reserved_ids
    ).withColumns({enabled: lit(True), flag: is_true(flag), "action": lit("inserted")})
    return union_all([merged_df.drop("_flag"), inserted_df])


class ExtractionResult(NamedTuple):
    owners: DataFrame
    entities: DataFrame


def extract_entity(
    owners: DataFrame,
    keys: Sequence[str],
    foreign_key: str,
    where: Expression,
    reserved_ids: DataFrame,
) -> ExtractionResult:
    """Create one entity per owner that has a null `foreign_key` and matches `where`, without deduplicating content.

    The entities are those owners' rows with the new id in `foreign_key`. All owners are returned with their foreign
    key and a `created` flag. New ids also skip dangling foreign keys, which would otherwise reference a new entity.
    """
    unlinked_df = owners.where(isnull(foreign_key) & as_column(where))
    entities_df = allocate_ids(
        unlinked_df, keys, foreign_key, reserved_ids, owners.select(foreign_key)
    )
    linked_df = lookup(
        owners,
        entities_df.select(*keys, col(foreign_key).alias("_entity")),
        keys,
        found="created",
    )
    return ExtractionResult(
        linked_df.withColumn(foreign_key, ifnull(foreign_key, "_entity")).drop(
            "_entity"
        ),
        entities_df,
    )


class PromotionResult(NamedTuple):
    table: DataFrame
    crosswalk: DataFrame


def promote_rows(
    source: DataFrame,
    target: DataFrame | None = None,
    crosswalk: DataFrame | None = None,
) -> PromotionResult:
    """Copy `source` rows into a dedicated table with new ids. The crosswalk makes reruns idempotent."""
    renumbered_df, crosswalk = renumber(
        source, crosswalk, None if target is None else target.select("id")
    )
    promoted_df = renumbered_df.withColumn("id", col("target_id")).drop("target_id")
    return PromotionResult(insert_missing(target, promoted_df, ["id"]), crosswalk)


def merge_hierarchy(
    items: DataFrame,
    containers: DataFrame,
    parent_column: str,
    origin_labels: tuple[str, str],
    inherited: Sequence[str] = (),
) -> DataFrame:
    """Merge a container hierarchy into the items table.

    Both tables reference their container in `parent_column`, and each container has its new id in `target_id`. Each
    row records its `origin` (the item or container label from `origin_labels`), `origin_id` and legacy parent.
    Dangling parent references become null. Items get the `inherited` columns from their direct container. This takes
    one join regardless of depth. Rows merged by an earlier run are unchanged.
    """
    item_label, container_label = origin_labels
    incoming_df = containers.withColumns(
        {"id": col("target_id"), "origin": lit(container_label), "origin_id": col("id")}
    ).drop("target_id")
    if "origin" in items.columns:
        already_merged_df = items
        pending_df = without(incoming_df, items, "id")
    else:
        labelled_df = items.withColumns(
            {"origin": lit(item_label), "origin_id": col("id")}
        )
        already_merged_df = None
        pending_df = union_all([labelled_df, incoming_df])

    parents_df = containers.select(
        "id", struct("target_id", *inherited).alias("_parent")
    )
    parent_struct = col("_parent")
    is_item = col("origin") == item_label
    updates = {
        name: when(is_item, parent_struct[name]).otherwise(col(name))
        for name in inherited
    }
    joined_df = lookup(
        preserve_legacy_columns(pending_df, [parent_column]),
        parents_df,
        {"id": legacy_column_name(parent_column)},
    )
    return union_all(
        [
            already_merged_df,
            joined_df.withColumns(
                {parent_column: parent_struct["target_id"], **updates}
            ).drop("_parent"),
        ]
    )


class ConsolidationResult(NamedTuple):
    table: DataFrame
    crosswalk: DataFrame
    outcomes: DataFrame


def migrate_with_crosswalk(
    sources: DataFrame,
    is_valid: Expression,
    target_model: str,
    target: DataFrame | None = None,
    crosswalk: DataFrame | None = None,
    payloads: DataFrame | None = None,
) -> ConsolidationResult:
    """Consolidate `sources`, keyed by the `SOURCE_KEY` columns, into one table with new ids.

    A source row is `already_migrated` if its mapped row still exists, regardless of changes to its own content. Other
    rows matching `is_valid` are `created`, or `recreated` if their mapping was stale, and the rest are `failed`.
    Ids are never reused, even those of deleted rows. `outcomes` contains the key, the `outcome`, and the
    mapped id before (`previous_id`) and after (`id`) the migration.

    Pass large columns in `payloads`, with the same key. They bypass classification and id allocation, and are joined
    to the new rows once, at the end.
    """
    reserved_id_dfs = [] if target is None else [target.select("id")]
    if target is None or crosswalk is None:
        classified_df = sources.selectExpr(
            "*", "CAST(NULL AS bigint) AS id", "false AS _live"
        )
    else:
        existing_mappings_df = crosswalk.where(
            col("target_model") == target_model
        ).selectExpr(*SOURCE_KEY, "target_id AS id")
        reserved_id_dfs.append(existing_mappings_df.select("id"))
        classified_df = lookup(
            sources,
            lookup(existing_mappings_df, target.select("id"), "id", found="_live"),
            SOURCE_KEY,
        )
    outcome = case_when(
        [
            ("_live", "already_migrated"),
            (~is_true(is_valid), "failed"),
            ("id IS NULL", "created"),
        ],
        "recreated",
    )
    classified_df = classified_df.withColumns(
        {
            "outcome": outcome,
            "previous_id": col("id"),
            "id": expr("IF(_live, id, NULL)"),
        }
    )

    is_new = expr("outcome IN ('created', 'recreated')")
    allocated_df = allocate_ids(
        classified_df.where(is_new),
        ["source_field", "source_model", "source_id"],
        "id",
        *reserved_id_dfs,
    )
    new_mappings_df = allocated_df.select(
        *SOURCE_KEY, lit(target_model).alias("target_model"), expr("id AS target_id")
    )
    new_rows_df = allocated_df.select("id", *sources.columns)
    return ConsolidationResult(
        union_all(
            [
                target,
                (
                    new_rows_df
                    if payloads is None
                    else new_rows_df.join(payloads, SOURCE_KEY)
                ).drop(*SOURCE_KEY),
            ]
        ),
        upsert(crosswalk, new_mappings_df, SOURCE_KEY),
        union_all([allocated_df, classified_df.where(~is_new)]).select(
            *SOURCE_KEY, "outcome", "previous_id", "id"
        ),
    )


class LinkResult(NamedTuple):
    table: DataFrame
    dimension: DataFrame
    decisions: DataFrame


def link_or_create(
    df: DataFrame,
    foreign_key: str,
    dimension: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Expression],
    copied: Sequence[str] = (),
    constants: Mapping[str, Column] | None = None,
) -> LinkResult:
    """Link each row with no nulls in `keys` to the top-ranked matching dimension row, creating one if none exists.

    A new dimension row gets the `copied` columns of the lowest-id row that needs it, plus the `constants`. `decisions`
    contains the rows with a complete key. Their `outcome` is `linked` or `created`, with the new row in the `created`
    struct. Rows that already had a `foreign_key` are `kept`, or `mismatch` if it references no row with their key.
    """
    has_complete_key = " AND ".join(f"`{name}` IS NOT NULL" for name in keys)
    candidates_df = dimension.where(has_complete_key)
    best_match_df = candidates_df.groupBy(*keys).agg(
        min_by("id", sort_key(order_by)).alias("id")
    )
    unlinked_df = deduplicate_by_key(
        df.where(f"{has_complete_key} AND `{foreign_key}` IS NULL").select(
            *keys, "id", *copied
        ),
        keys,
        ["id"],
    )
    created_df = allocate_ids(
        without(unlinked_df, best_match_df, keys),
        keys,
        "id",
        dimension.select("id"),
        df.select(foreign_key),
    )

    # Join `df` only once: one lookup table validates existing links and resolves null ones through a null-safe match.
    lookup_df = union_all(
        [
            candidates_df.selectExpr(
                *keys, "id AS _link", "id AS _answer", "'kept' AS outcome"
            ).distinct(),
            best_match_df.selectExpr(*keys, "id AS _answer", "'linked' AS outcome"),
            created_df.selectExpr(
                *keys, "id AS _answer", "'created' AS outcome", "struct(*) AS created"
            ),
        ]
    )
    joined_df = lookup(
        df.where(has_complete_key),
        lookup_df,
        {name: name for name in keys} | {"_link": foreign_key},
        null_safe=True,
    )
    updates = {
        foreign_key: ifnull(foreign_key, "_answer"),
        "outcome": expr("ifnull(outcome, 'mismatch')"),
    }
    decisions_df = materialize(joined_df.withColumns(updates).drop("_answer"))
    return LinkResult(
        decisions_df.select(*df.columns).union(df.where(f"NOT ({has_complete_key})")),
        union_all([dimension, created_df.withColumns(dict(constants or {}))]),
        decisions_df,
    )
