"""Idempotent conversion of fields to per-tenant maps, from either a whole property table or a plain column.

The *ledger* has one row per converted field: (model, field, record_count, default_count, column_name, source).
"""

from __future__ import annotations

import json
import operator
import re
from collections.abc import Container, Mapping, Sequence
from hashlib import sha256
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    first,
    isnotnull,
    isnull,
    lit,
    struct,
    transform_values,
    when,
)

from rowferry.frames import (
    collect_bounded,
    run_concurrently,
    create_literal_df,
    union_all,
)
from rowferry.functions.basics import Expression, case_when, is_true
from rowferry.functions.references import has_malformed_id, reference_id
from rowferry.operators.columns import recode_expr, column_or_default
from rowferry.operators.joins import flag_matches, lookup, matching, without
from rowferry.operators.properties import (
    FIELD_KEY,
    SLOT_BY_TYPE_SQL,
    DefaultsResult,
    column_to_tenant_map,
    decode_properties,
    extract_defaults,
    aggregate_by_tenant,
    build_tenant_map,
    upsert_defaults,
)
from rowferry.operators.schema import (
    legacy_column_name,
    tag_model_columns,
    preserve_legacy_columns,
)
from rowferry.sources.scratch import materialize

# Each field becomes a column, so the number of fields per table is limited by how wide a schema can be.
MAX_FIELDS_PER_TABLE = 10_000

_MAP_SUFFIX = "_by_company"

# Column names that are portable across Spark, Parquet and databases, where 63 bytes is the usual identifier limit.
_PORTABLE_NAME = re.compile("[a-z0-9_]{1,63}")


class Field(NamedTuple):
    """A field and the value slots that its rows use."""

    model: str
    field: str
    slots: Sequence[str] = ()


# Table name -> map column name -> field stored in that column.
FieldPlacement = dict[str, dict[str, Field]]


class TableLayout(NamedTuple):
    """Target tables for map columns. `own` maps models to dedicated tables; all others use the `shared` table.

    `columns` lists the current columns of each target table that exists.
    """

    own: Mapping[str, str]
    shared: str
    columns: Mapping[str, Sequence[str]]

    @property
    def table(self) -> Column:
        """The target table name for a row's `model`."""
        return recode_expr("model", self.own, default=self.shared)


class PropertySummary(NamedTuple):
    """`fields` has (model, field, slots, malformed), and `defaults` are the property rows without a record."""

    fields: DataFrame
    defaults: DataFrame


def _is_malformed() -> Column:
    return is_true(has_malformed_id("res_id") | has_malformed_id("value_reference"))


def get_convertible_rows(properties: DataFrame, records: DataFrame) -> DataFrame:
    """Return the property rows eligible for conversion, each with a `record_id` found in `records` (model, id)."""
    valid_df = without(
        properties,
        properties.where(_is_malformed()).select(*FIELD_KEY).distinct(),
        FIELD_KEY,
    )
    keyed_df = valid_df.withColumn("record_id", reference_id("res_id", col("model")))
    return matching(keyed_df, records, {"model": "model", "id": "record_id"})


def summarize_properties(properties: DataFrame) -> PropertySummary:
    """Extract field metadata and default rows from a property table in a single scan."""
    default_row = when(isnull("res_id"), struct(*properties.columns)).alias(
        "default_row"
    )
    summary_df = materialize(
        properties.groupBy(*FIELD_KEY, "type", default_row).agg(
            bool_or(_is_malformed()).alias("malformed")
        )
    )
    fields = summary_df.groupBy(*FIELD_KEY).agg(
        expr(f"sort_array(collect_set({SLOT_BY_TYPE_SQL})) AS slots"),
        expr("bool_or(malformed) AS malformed"),
    )
    return PropertySummary(
        fields, summary_df.where("default_row IS NOT NULL").select("default_row.*")
    )


def get_stored_fields(ledger: DataFrame | None, layout: TableLayout) -> FieldPlacement:
    """Return the column assignments recorded in the ledger. A missing column name is derived from the field name."""
    placement: FieldPlacement = {}
    if ledger is not None:
        entries_df = ledger.select(
            layout.table, column_or_default(ledger, "column_name"), *FIELD_KEY
        )
        for table, column, *field_key in collect_bounded(
            entries_df, MAX_FIELDS_PER_TABLE * (len(layout.own) + 1), "fields"
        ):
            field = Field(*field_key)
            placement.setdefault(table, {})[
                column or _choose_column_name(field, table == layout.shared, ())
            ] = field
    return placement


def assign_field_columns(
    fields: DataFrame, layout: TableLayout, stored: FieldPlacement
) -> FieldPlacement:
    """Assign each field a unique column, in name order, provided its table exists and is under the field limit."""
    row_number = F.row_number().over(Window.partitionBy("table").orderBy(*FIELD_KEY))
    eligible_df = fields.withColumn("table", layout.table).where(
        col("table").isin(*layout.columns)
    )
    ranked_df = eligible_df.select(
        "table", row_number.alias("place"), *Field._fields
    ).where(col("place") <= MAX_FIELDS_PER_TABLE)
    used_names = {
        table: _get_used_column_names(table, layout, stored) for table in layout.columns
    }
    placement: FieldPlacement = {}
    for table, row_number, *field_attrs in sorted(ranked_df.collect()):
        if row_number + len(stored.get(table, ())) <= MAX_FIELDS_PER_TABLE:
            field = Field(*field_attrs)
            column = _choose_column_name(
                field, table == layout.shared, used_names[table]
            )
            used_names[table].add(column)
            placement.setdefault(table, {})[column] = field
    return placement


def _get_used_column_names(
    table: str, layout: TableLayout, stored: FieldPlacement
) -> set[str]:
    return {*map(str.lower, layout.columns[table]), *stored.get(table, ())}


def _choose_column_name(
    field: Field, with_model: bool, used_names: Container[str]
) -> str:
    """Derive a column name from the field name. If it is not portable or already used, sanitize it and add a hash."""
    stem = f"{field.model}_{field.field}" if with_model else field.field
    if (
        _PORTABLE_NAME.fullmatch(stem + _MAP_SUFFIX)
        and stem + _MAP_SUFFIX not in used_names
    ):
        return stem + _MAP_SUFFIX
    sanitized = re.sub("[^a-z0-9]", "_", stem.lower())[:40]
    digests = (
        sha256(json.dumps([field.model, field.field, attempt]).encode()).hexdigest()[:8]
        for attempt in count()
    )
    return next(
        name
        for digest in digests
        if (name := f"{sanitized}_{digest}{_MAP_SUFFIX}") not in used_names
    )


class ConversionResult(NamedTuple):
    """`fields` has each field's `status` and `problem`; `values` has (model, field, record_id, own, shared).

    `columns` holds the column assignments of the newly converted fields.
    """

    fields: DataFrame
    columns: FieldPlacement
    values: DataFrame
    defaults: DefaultsResult
    ledger: DataFrame


def convert_fields_once(
    properties: DataFrame,
    records: DataFrame,
    tenants: DataFrame,
    layout: TableLayout,
    ledger: DataFrame | None = None,
    defaults: DataFrame | None = None,
    valid_default: Expression = "true",
) -> ConversionResult:
    """For each field not yet in `ledger`, aggregate its values for existing records and upsert its `defaults`.

    A field's status is `earlier` if it is already in the ledger. The whole field is `failed` if its `problem` is
    `malformed_id`, `no_owner_table` or `table_full`. Failed fields do not block others and are left out of the ledger,
    so they are retried once fixed. The rest are `converted`: the ledger stores the number of records given a map, the
    number of defaults written, and the map's `column_name`, which is case-insensitively unique among fields and columns.
    """
    spark = properties.sparkSession
    summary = summarize_properties(properties)
    flagged_df = flag_matches(
        summary.fields,
        summary.fields.limit(0) if ledger is None else ledger,
        FIELD_KEY,
        "earlier",
    )
    columns = assign_field_columns(
        flagged_df.where("NOT earlier AND NOT malformed"),
        layout,
        get_stored_fields(ledger, layout),
    )
    assignments = (
        field._asdict() | {"column_name": name}
        for table in columns.values()
        for name, field in table.items()
    )
    pending_df = create_literal_df(
        spark, assignments, "model string, field string, column_name string"
    )

    problem = case_when(
        [
            ("earlier OR column_name IS NOT NULL", None),
            ("malformed", "malformed_id"),
            (layout.table.isin(*layout.columns), "table_full"),
        ],
        "no_owner_table",
    )
    status = case_when(
        [("earlier", "earlier"), ("column_name IS NULL", "failed")], "converted"
    )
    fields = lookup(flagged_df, pending_df, FIELD_KEY).select(
        *FIELD_KEY, status.alias("status"), problem.alias("problem")
    )

    def build_values() -> DataFrame:
        rows = matching(properties.where("res_id IS NOT NULL"), pending_df, FIELD_KEY)
        decoded_df = decode_properties(
            rows.withColumn("record_id", reference_id("res_id", col("model"))), records
        )
        values = aggregate_by_tenant(decoded_df, ["record_id", *FIELD_KEY])
        return materialize(
            matching(values, records, {"model": "model", "id": "record_id"})
        )

    def build_defaults() -> DefaultsResult:
        result = extract_defaults(
            matching(summary.defaults, pending_df, FIELD_KEY),
            records,
            valid_default,
            tenants,
        )
        extracted_df = materialize(result.extracted)
        return DefaultsResult(
            upsert_defaults(defaults, extracted_df), extracted_df, result.invalid
        )

    values, new_defaults = run_concurrently(
        spark, operator.call, [build_values, build_defaults]
    )
    combined_df = union_all(
        [
            pending_df,
            values.select(*FIELD_KEY, "record_id"),
            new_defaults.extracted.select(*FIELD_KEY, "property_id"),
        ]
    )
    entries = combined_df.groupBy(*FIELD_KEY).agg(
        expr("count(record_id) AS record_count"),
        expr("count(property_id) AS default_count"),
    )
    ledger = _append_to_ledger(
        ledger,
        lookup(entries, pending_df, FIELD_KEY).withColumn("source", lit("properties")),
    )
    return ConversionResult(fields, columns, values, new_defaults, ledger)


class ColumnConversionResult(NamedTuple):
    owners: DataFrame
    column: str
    ledger: DataFrame


def convert_column_once(
    owners: DataFrame,
    field: Field,
    tenant_col: str,
    tenants: Column,
    layout: TableLayout,
    ledger: DataFrame | None = None,
) -> ColumnConversionResult:
    """Convert a numeric column in a model's dedicated table to a map `column` using `column_to_tenant_map`.

    The original value moves to a legacy column, which the ledger records as the field's source. This is a no-op if
    the field is already in the ledger, so later edits to the map are preserved.
    """
    table = layout.own[field.model]
    stored = get_stored_fields(ledger, layout)
    legacy_col = legacy_column_name(field.field)
    if existing_cols := [
        name
        for name, stored_field in stored.get(table, {}).items()
        if stored_field == field
    ]:
        return ColumnConversionResult(owners, existing_cols[0], ledger)
    column = _choose_column_name(
        field, False, _get_used_column_names(table, layout, stored)
    )
    owners = column_to_tenant_map(
        preserve_legacy_columns(owners, [field.field], move=True),
        legacy_col,
        tenant_col,
        tenants,
        column,
    )
    entry = owners.agg(
        lit(field.model).alias("model"),
        lit(field.field).alias("field"),
        F.count(column).alias("record_count"),
        expr("0L AS default_count"),
        lit(column).alias("column_name"),
        lit(legacy_col).alias("source"),
    )
    return ColumnConversionResult(owners, column, _append_to_ledger(ledger, entry))


def _append_to_ledger(ledger: DataFrame | None, entries: DataFrame) -> DataFrame:
    return tag_model_columns(union_all([ledger, entries]), ["model"])


def attach_maps(
    owners: DataFrame, values: DataFrame, columns: Mapping[str, Field], tenants: Column
) -> DataFrame:
    """Add one typed map column per field to `owners` in a single join. Owners without values get null.

    Values are narrowed to their type before the pivot and expanded per tenant after the join, so shuffles carry
    only one copy of a shared value. A field with mixed types keeps a struct of the slots in use.
    """

    def build_pivot_agg(field: Field) -> Column:
        def select_slots(value: Column) -> Column:
            slots = [value[slot].alias(slot) for slot in field.slots]
            return slots[0] if len(slots) == 1 else struct(*slots)

        tenant_values = transform_values("own", lambda _, value: select_slots(value))
        shared_value = when(
            isnotnull("shared"),
            struct(select_slots(col("shared.value")).alias("value")),
        )
        is_field = (col("model") == field.model) & (col("field") == field.field)
        return first(
            when(
                is_field,
                struct(tenant_values.alias("own"), shared_value.alias("shared")),
            ),
            ignorenulls=True,
        )

    aliases = {name: f"_cell{index}" for index, name in enumerate(columns)}
    filtered_df = values.where(
        col("model").isin(sorted({field.model for field in columns.values()}))
    )
    pivoted_df = filtered_df.groupBy(expr("record_id AS id")).agg(
        *(
            build_pivot_agg(field).alias(aliases[name])
            for name, field in columns.items()
        )
    )
    map_cols = {
        name: build_tenant_map(col(alias).own, col(alias).shared, tenants)
        for name, alias in aliases.items()
    }
    return (
        owners.join(pivoted_df, "id", "left")
        .withColumns(map_cols)
        .drop(*aliases.values())
    )
