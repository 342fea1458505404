"""Remap foreign keys. A crosswalk is a mapping table (source_id, target_id) that is unique on `source_id`."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ifnull, isnotnull, when

from rowferry.functions.basics import Expression, as_column
from rowferry.operators.columns import assign, column_or_default
from rowferry.operators.joins import lookup, min_id_per_key
from rowferry.operators.schema import legacy_column_name, preserve_legacy_columns


def remap_foreign_key(
    df: DataFrame, column: str, crosswalk: DataFrame, *, keep_unmapped: bool = False
) -> DataFrame:
    """Replace old ids with new ids. Unmapped ids become null unless `keep_unmapped` is set.

    Old and new ids may overlap, so the old id is preserved in a legacy column and every run maps from it. Most
    foreign keys are nullable, so rows with a null key bypass the join to avoid partition skew.
    """
    old_id = col(legacy_column_name(column))
    mapping = crosswalk.selectExpr("source_id", "target_id AS _mapped")
    joined = lookup(
        preserve_legacy_columns(df, [column]),
        mapping,
        {"source_id": old_id},
        where=old_id.isNotNull(),
    )
    return joined.withColumn(
        column, ifnull("_mapped", old_id) if keep_unmapped else col("_mapped")
    ).drop("_mapped")


def remap_foreign_keys(
    tables: Mapping[str, DataFrame],
    columns: Iterable[tuple[str, str]],
    crosswalk: DataFrame,
    *,
    keep_unmapped: bool = False,
) -> dict[str, DataFrame]:
    """Remap each (table, column) that exists, and return only the affected tables."""
    changed = {}
    for table, column in columns:
        df = changed[table] if table in changed else tables.get(table)
        if df is not None and column in df.columns:
            changed[table] = remap_foreign_key(
                df, column, crosswalk, keep_unmapped=keep_unmapped
            )
    return changed


def retarget_polymorphic(
    df: DataFrame,
    old_model: str,
    new_model: str,
    crosswalk: DataFrame,
    *,
    model: str = "model",
    key: str = "res_id",
    where: Expression | None = None,
    mark: str | None = None,
) -> DataFrame:
    """Rewrite the polymorphic (model, id) reference on `old_model` rows whose id is in the crosswalk.

    Rows of other models keep their id even if it is in the crosswalk, and are not shuffled.
    """
    is_eligible = col(model) == old_model
    if where is not None:
        is_eligible &= as_column(where)
    mapping = crosswalk.selectExpr("source_id", "target_id AS _mapped")
    is_mapped = isnotnull("_mapped")
    updates = {
        model: when(is_mapped, new_model).otherwise(col(model)),
        key: ifnull("_mapped", key),
        mark: is_mapped,
    }
    return assign(
        lookup(df, mapping, {"source_id": key}, where=is_eligible), updates
    ).drop("_mapped")


def build_natural_key_crosswalk(
    old_df: DataFrame, new_df: DataFrame, key: str
) -> DataFrame:
    """Map each `old_df` id to the lowest `new_df` id with the same natural key, or null. The result includes `key`."""
    return lookup(
        old_df.selectExpr("id AS source_id", key),
        min_id_per_key(new_df, key, "target_id"),
        key,
    )


def remap_by_natural_key(
    df: DataFrame,
    column: str,
    old_df: DataFrame,
    new_df: DataFrame,
    key: str,
    target_col: str,
    *,
    mark: str | None = None,
    awaited: str | None = None,
) -> DataFrame:
    """Fill nulls in `target_col` by mapping the old id in `column` to a new id through the natural key.

    If the key is missing from `new_df`, `awaited` holds the lowest old id with that key: the row still to be migrated.
    """
    mapping = lookup(
        build_natural_key_crosswalk(old_df, new_df, key),
        min_id_per_key(old_df, key, "_eldest"),
        key,
    )
    mapping = mapping.selectExpr("source_id", "target_id AS _mapped", "_eldest")
    joined = lookup(df, mapping, {"source_id": column}, where=isnotnull(column))
    current = column_or_default(df, target_col)
    filled = ifnull(current, "_mapped")
    updates = {
        target_col: filled,
        mark: ~filled.eqNullSafe(current),
        awaited: when(filled.isNull(), col("_eldest")),
    }
    return assign(joined, updates).drop("_mapped", "_eldest")


def link_parent_by_key(
    df: DataFrame,
    key: str,
    parent_key: str,
    scope: Sequence[str],
    target_col: str = "parent_id",
) -> DataFrame:
    """Add the parent id: the lowest id in the same `scope` whose string `key` equals this row's `parent_key`.

    The result is null if the parent key is empty or unmatched, or if any scope column is null.
    """
    parents = (
        df.where(col(key) != "").groupBy(*scope, key).agg(F.min("id").alias(target_col))
    )
    return lookup(df, parents, {name: name for name in scope} | {key: parent_key})
