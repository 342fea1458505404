"""Populate parent rows with values from their top-ranked child.

Child rows are partially aggregated in each task before the shuffle, so these operators tolerate skewed
parent keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ifnull, isnotnull, isnull, min_by, struct, when

from rowferry.functions.basics import Expression, as_column, case_when, is_true
from rowferry.functions.ordering import highest_first, sort_key
from rowferry.operators.columns import assign, column_or_default
from rowferry.operators.joins import (
    JoinKeys,
    best_row_agg,
    deduplicate_by_key,
    normalize_join_keys,
    lookup,
)


class AttributeGroup(NamedTuple):
    """Columns that must come from the same child row, with an optional filter for eligible children."""

    columns: Sequence[str]
    eligible: Expression | None = None


def promote_best_child(
    parents: DataFrame,
    children: DataFrame,
    foreign_key: str,
    groups: Sequence[AttributeGroup],
    order_by: Sequence[Expression],
    mark: str | None = None,
) -> DataFrame:
    """Copy each group's columns to the parent from the top-ranked child eligible for that group.

    Groups may come from different children. A parent with no eligible child keeps its existing values. The `mark`
    column flags parents that have at least one child.
    """
    groups_by_alias = {f"_group{index}": group for index, group in enumerate(groups)}
    best_child_df = children.groupBy(foreign_key).agg(
        *(
            best_row_agg(group.columns, order_by, group.eligible).alias(alias)
            for alias, group in groups_by_alias.items()
        )
    )
    updates = {
        name: when(isnotnull(alias), col(alias)[name]).otherwise(
            column_or_default(parents, name)
        )
        for alias, group in groups_by_alias.items()
        for name in group.columns
    }
    return (
        lookup(parents, best_child_df, {foreign_key: "id"}, found=mark)
        .withColumns(updates)
        .drop(*groups_by_alias)
    )


def carry_latest_state(
    parents: DataFrame,
    children: DataFrame,
    foreign_key: str,
    columns: Sequence[str],
    is_unmodified: Expression,
    child_id_column: str = "donor_id",
) -> DataFrame:
    """Copy `columns`, including nulls, from the highest-id child to each parent where `is_unmodified` is true.

    `child_id_column` records that child's id on the updated parents.
    """
    candidates_df = children.select(foreign_key, struct("id", *columns).alias("_child"))
    latest_df = deduplicate_by_key(
        candidates_df, [foreign_key], [highest_first("_child.id")]
    )
    child = col("_child")
    should_update = as_column(is_unmodified) & child.isNotNull()
    updates = {
        name: when(should_update, child[name]).otherwise(col(name)) for name in columns
    }
    return assign(
        lookup(parents, latest_df, {foreign_key: "id"}),
        {**updates, child_id_column: when(should_update, child["id"])},
    ).drop("_child")


def repoint_to_first_child(
    df: DataFrame,
    parent_column: str,
    children: DataFrame,
    foreign_key: str,
    order_by: Sequence[Expression],
    target: str,
    outcome_column: str = "outcome",
) -> DataFrame:
    """Set `target` to the id of the first child of the record referenced by `parent_column`.

    The outcome is `changed`, `same`, `no_child` or `no_parent`. In the last two cases `target` is unchanged.
    """
    first_child_df = children.groupBy(foreign_key).agg(
        min_by("id", sort_key(order_by)).alias("_first")
    )
    first_id = col("_first")
    current = column_or_default(df, target)
    outcome = case_when(
        [
            (isnull(parent_column), "no_parent"),
            (first_id.isNull(), "no_child"),
            (first_id == current, "same"),
        ],
        "changed",
    )
    updates = {target: ifnull(first_id, current), outcome_column: outcome}
    return assign(
        lookup(df, first_child_df, {foreign_key: parent_column}), updates
    ).drop("_first")


def last_matching_event(
    df: DataFrame,
    events: DataFrame,
    join_keys: JoinKeys,
    target: str,
    *,
    where: Expression | None = None,
    mark: str | None = None,
) -> DataFrame:
    """Fill a null `target` with the highest event id that matches on `join_keys`. Timestamps are ignored."""
    latest_df = events.groupBy(*normalize_join_keys(join_keys)).agg(
        F.max("id").alias("_latest")
    )
    current = column_or_default(df, target)
    should_fill = is_true(where) & current.isNull() & isnotnull("_latest")
    updates = {
        target: when(should_fill, col("_latest")).otherwise(current),
        mark: should_fill,
    }
    return assign(lookup(df, latest_df, join_keys), updates).drop("_latest")
