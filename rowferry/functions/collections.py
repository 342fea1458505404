"""Expressions for id array and per-tenant map columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    expr,
    ifnull,
    map_keys,
    sort_array,
    try_element_at,
)

from rowferry.functions.basics import Expression, as_column, is_true


def normalize_ids(ids: Expression) -> Column:
    """Remove duplicates and nulls from an id array. A null array becomes an empty array."""
    return array_except(
        ifnull(as_column(ids), expr("array()")), expr("array(CAST(NULL AS bigint))")
    )


def contains_id(ids: Expression, target_id: Expression) -> Column:
    """Check whether the array contains the id. Returns false if either is null."""
    return is_true(array_contains(as_column(ids), as_column(target_id)))


def format_sorted_ids(ids: Expression, separator: str = ",") -> Column:
    """Sort the ids in ascending order and join them into a delimited string."""
    return array_join(sort_array(as_column(ids)).cast("array<string>"), separator)


def get_tenant_value(tenant_map: Expression, tenant: Expression) -> Column:
    """Return the tenant's value from a per-tenant map, or null if the key is missing."""
    return try_element_at(as_column(tenant_map), as_column(tenant))


def has_tenant(tenant_map: Expression, tenant: Expression) -> Column:
    """Check whether a per-tenant map contains the tenant's key, even if its value is null."""
    return is_true(array_contains(map_keys(as_column(tenant_map)), as_column(tenant)))
