"""Expand group grants on containers into per-user permissions on individual items."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, size, when

from rowferry.functions.basics import Expression, is_true
from rowferry.functions.collections import contains_id, normalize_ids
from rowferry.operators.joins import fan_out_join
from rowferry.operators.links import LinkMode, column_to_links
from rowferry.sources.scratch import materialize

OPEN, RESTRICTED = "edit", "none"


def derive_default_access(
    containers: DataFrame, group_list_cols: Sequence[str], target_col: str
) -> DataFrame:
    """Mark containers that list any group as restricted and the rest as open. Sub-containers do not inherit access."""
    has_groups = (
        size(concat(*(normalize_ids(column) for column in group_list_cols))) > 0
    )
    return containers.withColumn(
        target_col, when(has_groups, RESTRICTED).otherwise(OPEN)
    )


class AccessGrants(NamedTuple):
    """Container grants (container_id, person_id, role) and item grants (item_id, person_id, role)."""

    containers: DataFrame
    items: DataFrame


def expand_group_access(
    grants: DataFrame, members: DataFrame, items: DataFrame, container_owner: int
) -> AccessGrants:
    """Resolve one role per person for each container and the items directly in it, excluding owners.

    `grants` has (container_id, group_id, can_edit, reaches_items), `members` has (group_id, person_id) and
    `items` has (item_id, container_id, owner_id). When several grants apply, `edit` takes precedence over `view`.

    Grants are aggregated to one row per container and person before being joined to the items, so the large join
    produces the final rows with no further shuffle.
    """
    roles = materialize(
        fan_out_join(grants, members, "group_id")
        .groupBy("container_id", "person_id")
        .agg(
            expr("bool_or(can_edit) AS edits_container"),
            expr("bool_or(IF(reaches_items, can_edit, NULL)) AS edits_items"),
        )
    )
    container_roles = roles.where(col("person_id") != container_owner)
    item_roles = fan_out_join(
        items, roles.where("edits_items IS NOT NULL"), "container_id"
    )
    return AccessGrants(
        container_roles.selectExpr(
            "container_id", "person_id", "IF(edits_container, 'edit', 'view') AS role"
        ),
        item_roles.where("NOT person_id <=> owner_id").selectExpr(
            "item_id", "person_id", "IF(edits_items, 'edit', 'view') AS role"
        ),
    )


def promote_members(
    users: DataFrame,
    groups_col: str,
    source_group: Column,
    target_group: Column,
    where: Expression | None = None,
    mark: str | None = None,
) -> DataFrame:
    """Add `target_group` to the `groups_col` array of each member of `source_group` who matches `where`."""
    with_new_group = users.withColumn(
        "_offered",
        when(contains_id(groups_col, source_group) & is_true(where), target_group),
    )
    return column_to_links(
        with_new_group, "_offered", groups_col, LinkMode.MERGE, mark
    ).drop("_offered")
