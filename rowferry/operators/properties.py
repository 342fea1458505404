"""Operators for property tables, which have one row per field, record and tenant, and a value column per type.

A row with a null tenant (`company_id`) is shared: it applies to every tenant without a tenant-specific row. A row
with a null record (`res_id`) is a default. For duplicate keys, the row with the highest id takes precedence.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_repeat,
    col,
    expr,
    isnotnull,
    map_concat,
    map_from_arrays,
    size,
    when,
)

from rowferry.frames import collect_bounded
from rowferry.functions.basics import Expression, is_true, is_null_or_zero
from rowferry.functions.ordering import highest_first, nulls_last
from rowferry.functions.references import formatted_id, reference_id
from rowferry.operators.joins import deduplicate_by_key, lookup, matching, upsert
from rowferry.operators.schema import tag_model_columns

FIELD_KEY = ["model", "field"]
_DEFAULTS_KEY = [*FIELD_KEY, "company_id"]

# A shared record's map has one entry per tenant and must fit in a single cell, which limits the tenant count.
MAX_TENANTS = 100_000

SLOT_BY_TYPE_SQL = """CASE
    WHEN type = 'boolean' THEN 'bool_value'
    WHEN type IN ('integer', 'many2one') THEN 'long_value'
    WHEN type IN ('float', 'monetary') THEN 'double_value'
    WHEN type = 'date' THEN 'date_value'
    WHEN type = 'datetime' THEN 'time_value'
    ELSE 'text_value' END"""


def tenant_ids(tenants: DataFrame) -> Column:
    """Collect all tenant ids into an array literal, enforcing the `MAX_TENANTS` limit."""
    ids = sorted(
        row.id for row in collect_bounded(tenants.select("id"), MAX_TENANTS, "tenants")
    )
    return expr(f"CAST(array({', '.join(map(str, ids))}) AS array<bigint>)")


def get_field_rows(
    properties: DataFrame, model: str, field: str, *, exact: bool = False
) -> DataFrame:
    """Return the rows for one field, with `record_id` parsed from `res_id` (null if it does not parse).

    With `exact`, `res_id` must contain the id in canonical form, without leading zeros.
    """
    rows = properties.where((col("model") == model) & (col("field") == field))
    return rows.withColumn(
        "record_id", (formatted_id if exact else reference_id)("res_id", model)
    )


def decode_properties(properties: DataFrame, records: DataFrame) -> DataFrame:
    """Add a `value` struct with one field per type, populating only the field for the row's type.

    References not found in `records` (model, id) under the row's `relation` are set to null; the row is retained.
    """
    referenced_id = when(expr("type = 'many2one'"), reference_id("value_reference"))
    joined = lookup(
        properties.withColumn("_referenced", referenced_id),
        records,
        {"model": "relation", "id": "_referenced"},
        found="_exists",
        where="type = 'many2one'",
    )
    value_sql = f"""struct(
        IF(type = 'boolean', value_integer != 0, NULL) AS bool_value,
        CASE WHEN type = 'integer' THEN value_integer WHEN _exists THEN _referenced END AS long_value,
        IF(type IN ('float', 'monetary'), value_float, NULL) AS double_value,
        IF(type = 'date', CAST(value_datetime AS date), NULL) AS date_value,
        IF(type = 'datetime', value_datetime, NULL) AS time_value,
        IF({SLOT_BY_TYPE_SQL} = 'text_value', value_text, NULL) AS text_value)"""
    return joined.withColumn("value", expr(value_sql)).drop("_referenced", "_exists")


def aggregate_by_tenant(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate by `keys` into `own` (a map of tenant to `value`) and `shared` (the null-tenant row, or null).

    Rows are deduplicated first, so each group has at most one row per tenant.
    """
    deduplicated = deduplicate_by_key(df, [*keys, "company_id"], [highest_first("id")])
    # Each group is now spread across partitions, so partial aggregation before this shuffle would not reduce the data.
    return (
        deduplicated.repartition(*keys)
        .groupBy(*keys)
        .agg(
            expr(
                "map_from_entries(collect_list(IF(company_id IS NULL, NULL, struct(company_id, value)))) AS own"
            ),
            expr("max(IF(company_id IS NULL, struct(value), NULL)) AS shared"),
        )
    )


def build_tenant_map(overrides: Column, shared: Column, tenants: Column) -> Column:
    """Merge the `aggregate_by_tenant` output into one map. Tenant values override the shared value, even when null.

    This replicates the shared value for every tenant, so apply it after the last shuffle.
    """
    missing_tenants = array_except(tenants, F.map_keys(overrides))
    inherited = map_from_arrays(
        missing_tenants, array_repeat(shared["value"], size(missing_tenants))
    )
    return when(shared.isNull(), overrides).otherwise(map_concat(overrides, inherited))


def properties_to_map(df: DataFrame, keys: Sequence[str], tenants: Column) -> DataFrame:
    """Aggregate by `keys` into a `by_tenant` map covering every tenant with a tenant-specific or shared value."""
    by_tenant = build_tenant_map(col("own"), col("shared"), tenants)
    return aggregate_by_tenant(df, keys).select(*keys, by_tenant.alias("by_tenant"))


def column_to_tenant_map(
    df: DataFrame, value_col: str, tenant_col: str, tenants: Column, target_col: str
) -> DataFrame:
    """Convert a numeric column to a map keyed by the row's tenant, or by all tenants for a shared row.

    The map is null if the value is null or zero, or if the tenant is unknown.
    """
    tenant_id = col(tenant_col)
    map_keys = when(tenant_id.isNull(), tenants).when(
        array_contains(tenants, tenant_id), array(tenant_id)
    )
    by_tenant = map_from_arrays(map_keys, array_repeat(value_col, size(map_keys)))
    return df.withColumn(
        target_col, when(~is_null_or_zero(value_col) & (size(map_keys) > 0), by_tenant)
    )


class DefaultsResult(NamedTuple):
    table: DataFrame
    extracted: DataFrame
    invalid: DataFrame


def extract_defaults(
    properties: DataFrame,
    records: DataFrame,
    valid: Expression,
    tenants: DataFrame,
    table: DataFrame | None = None,
) -> DefaultsResult:
    """Extract one default per field and tenant from the rows with a null `res_id`, and upsert them into `table`.

    Rows must satisfy `valid` and have a tenant that is null or an `id` in `tenants`. The rest are returned as `invalid`.
    """
    rows = lookup(
        properties.where("res_id IS NULL"),
        tenants.select("id"),
        {"id": "company_id"},
        found="_known",
    )
    is_usable = is_true(valid) & expr("_known OR company_id IS NULL")
    decoded = decode_properties(rows.where(is_usable), records).selectExpr(
        *_DEFAULTS_KEY, "id AS property_id", "value.*"
    )
    extracted = deduplicate_by_key(
        decoded, _DEFAULTS_KEY, [highest_first("property_id")]
    )
    return DefaultsResult(
        upsert_defaults(table, extracted),
        extracted,
        rows.where(~is_usable).drop("_known"),
    )


def upsert_defaults(table: DataFrame | None, extracted: DataFrame) -> DataFrame:
    """Upsert `extracted` into the defaults table, keyed by field and tenant."""
    return tag_model_columns(upsert(table, extracted, _DEFAULTS_KEY), ["model"])


def properties_to_column(
    df: DataFrame, field_rows: DataFrame, value: Column, target_col: str, id_col: str
) -> DataFrame:
    """Add each record's non-null `value` and property id from its lowest tenant id, falling back to the shared row."""
    candidates = field_rows.select(
        "record_id", "company_id", value.alias(target_col), col("id").alias(id_col)
    )
    non_null = candidates.where(isnotnull(target_col) & isnotnull("record_id"))
    deduplicated = deduplicate_by_key(
        non_null, ["record_id"], [nulls_last("company_id"), highest_first(id_col)]
    )
    return lookup(df, deduplicated.drop("company_id"), {"record_id": "id"})


def properties_to_links(
    df: DataFrame, records: DataFrame, target_model: str, targets: DataFrame
) -> DataFrame:
    """Invert a reference field into distinct target-to-record links across all tenants.

    Both sides must exist and have the expected model prefix. Returns (owner_id, item_id) with the target as the owner.
    """
    links = df.select(
        reference_id("value_reference", target_model).alias("owner_id"),
        expr("record_id AS item_id"),
    )
    return matching(
        matching(links.distinct(), targets, {"id": "owner_id"}),
        records,
        {"id": "item_id"},
    )
