"""Populate columns from database-wide settings. Each value is a scalar subquery, evaluated once per query."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, max_by, struct, when

from rowferry.functions.basics import Expression, is_true
from rowferry.operators.columns import column_or_default
from rowferry.operators.registry import lookup_record_ids


def setting(settings: DataFrame, key: str) -> Column:
    """Return the value of the highest-id row for `key` in `settings` (id, key, value), or null if there is none.

    The key is filtered inside the aggregate so that Spark merges the subqueries for all settings into one scan.
    """
    return settings.select(max_by("value", when(col("key") == key, col("id")))).scalar()


def apply_settings(
    df: DataFrame,
    settings: DataFrame,
    columns: Mapping[str, str],
    *,
    where: Expression | None = None,
    overwrite: bool = False,
    allowed: Collection[str] | None = None,
) -> DataFrame:
    """Populate columns from settings; `columns` maps each column name to its setting key.

    Without `overwrite`, only nulls are filled, and only from non-empty settings. Settings that are missing,
    null or not in `allowed` are ignored.
    """
    updates = {}
    for name, key in columns.items():
        current = column_or_default(df, name)
        value = setting(settings, key)
        should_update = (
            value.isNotNull() if overwrite else current.isNull() & (value != "")
        )
        if allowed is not None:
            should_update &= value.isin(*allowed)
        updates[name] = when(is_true(where) & should_update, value).otherwise(current)
    return df.withColumns(updates)


def set_flags_from_links(
    df: DataFrame,
    links: DataFrame,
    registry: DataFrame,
    flags: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Set each flag to true on all rows if `links` (owner_id, item_id) directly connects its two external ids.

    New flag columns default to false, and existing true values are never reset.
    """
    external_ids = sorted(
        {external_id for edge in flags.values() for external_id in edge}
    )
    record_ids = dict(zip(external_ids, lookup_record_ids(registry, *external_ids)))
    conditions = {
        flag: (col("owner_id") == record_ids[owner])
        & (col("item_id") == record_ids[item])
        for flag, (owner, item) in flags.items()
    }
    linked = (
        links.withColumns(conditions)
        .select(struct(*(bool_or(flag).alias(flag) for flag in flags)))
        .scalar()
    )
    return df.withColumns(
        {
            flag: when(linked[flag], True).otherwise(column_or_default(df, flag, False))
            for flag in flags
        }
    )
