"""Convert the long-format property table into a company-to-value map per record and field, plus a defaults table."""

from __future__ import annotations

import operator
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    lit,
    map_keys,
    struct,
)

from rowferry.frames import run_concurrently, create_literal_df, union_all
from rowferry.jobs.framework import job
from rowferry.jobs.tables import model_renames, get_record_keys, with_model_names
from rowferry.operators.fields import (
    TableLayout,
    FieldPlacement,
    attach_maps,
    convert_fields_once,
    get_stored_fields,
)
from rowferry.operators.findings import as_findings
from rowferry.operators.joins import lookup
from rowferry.operators.properties import (
    FIELD_KEY,
    extract_defaults,
    build_tenant_map,
    tenant_ids,
)
from rowferry.sources.snapshot import Outcome, Snapshot

LEDGER = "property_ledger"
DEFAULTS = "property_defaults"

# Tables other than `setup_records` that have company-dependent fields.
OWNER_TABLES = ("partners", "hr_contracts")

# Selection defaults must use a value that the new version still supports.
VALID_DEFAULT = "type != 'selection' OR value_text IS NULL OR value_text IN ('good', 'normal', 'bad')"


def get_map_layout(db: Snapshot) -> TableLayout:
    """Return the layout of the tables that store each model's map columns, keyed by current model name."""
    renames = model_renames(db)
    existing_tables = [
        table for table in (*OWNER_TABLES, "setup_records") if table in db
    ]
    table_by_model = {renames.get(table, table): table for table in OWNER_TABLES}
    return TableLayout(
        table_by_model,
        "setup_records",
        {table: db[table].columns for table in existing_tables},
    )


def get_map_columns(db: Snapshot) -> FieldPlacement:
    """Return the map columns of converted fields for each owner table, excluding dropped columns."""
    return {
        table: {
            name: field
            for name, field in columns.items()
            if not db.lacking([f"{table}.{name}"])
        }
        for table, columns in get_stored_fields(
            db.get(LEDGER), get_map_layout(db)
        ).items()
    }


def get_stored_map_keys(db: Snapshot) -> DataFrame:
    """Return the company ids in each stored map as (model, field, record_id, tenants)."""
    key_dfs = [
        create_literal_df(
            db.spark,
            [],
            "record_id bigint, model string, field string, tenants array<bigint>",
        )
    ]
    for table, columns in get_map_columns(db).items():
        field_structs = [
            struct(
                lit(field.model).alias("model"),
                lit(field.field).alias("field"),
                map_keys(name).alias("tenants"),
            )
            for name, field in columns.items()
        ]
        if field_structs:
            key_dfs.append(
                db[table].select(expr("id AS record_id"), inline(array(*field_structs)))
            )
    return union_all(key_dfs).where("tenants IS NOT NULL")


def _report_invalid_defaults(invalid_df: DataFrame) -> DataFrame:
    return as_findings(
        invalid_df, "property_values", "invalid_default", "model || '.' || field"
    )


def _convert_properties(
    db: Snapshot, properties: DataFrame
) -> tuple[Outcome, DataFrame]:
    """Convert `properties` and return the job result along with the status of each field."""
    record_keys = with_model_names(db, get_record_keys(db.origin, OWNER_TABLES))
    companies = db["companies"]
    stored_state = db.get(LEDGER), db.get(DEFAULTS)
    convert = partial(
        convert_fields_once,
        properties,
        record_keys,
        companies,
        get_map_layout(db),
        *stored_state,
        VALID_DEFAULT,
    )
    conversion, company_ids = run_concurrently(
        db.spark, operator.call, [convert, partial(tenant_ids, companies)]
    )
    fields, new_columns, values, defaults, ledger = conversion
    tables = {
        table: attach_maps(db[table], values, columns, company_ids)
        for table, columns in new_columns.items()
    }
    tables |= {LEDGER: ledger, DEFAULTS: defaults.table}

    failed_fields = fields.where("status = 'failed'")
    detail = "model || '.' || field || ': ' || problem"
    findings = as_findings(
        failed_fields, "property_values", "field_not_converted", detail, key="NULL"
    )
    map_entries = explode(
        build_tenant_map(col("own"), col("shared"), company_ids)
    ).alias("company_id", "value")
    report = values.select(*FIELD_KEY, "record_id", map_entries).select(
        *FIELD_KEY, "record_id", "company_id", "value.*"
    )
    return (
        Outcome(
            report, tables, findings.union(_report_invalid_defaults(defaults.invalid))
        ),
        fields,
    )


@job("property_values", "companies", "setup_records")
def convert_company_properties(
    db: Snapshot, models: Collection[str] | None = None
) -> Outcome:
    """Add a map column to the owner tables for each company-dependent field, optionally filtered to `models`.

    Maps, defaults and one `property_ledger` row per field are committed together. Fields already in the ledger are
    skipped, so reruns preserve later edits. The ledger records each field's column name: `<field>_by_company`, prefixed
    with the model in `setup_records`, and tagged if the name conflicts or is not portable. Fields that have a malformed
    id or cannot be stored are reported and omitted from the ledger without blocking the other fields.
    """
    properties = (
        db["property_values"]
        if models is None
        else db["property_values"].where(col("model").isin(*models))
    )
    return _convert_properties(db, properties)[0]


@job("property_values", "companies", "setup_records")
def resume_property_conversion(db: Snapshot) -> Outcome:
    """Resume an interrupted conversion and report whether each field was converted `earlier`, now or not at all."""
    result, fields = _convert_properties(db, db["property_values"])
    updated_db = db.after(result)
    entry_counts = (
        get_stored_map_keys(updated_db)
        .groupBy(*FIELD_KEY)
        .agg(expr("sum(size(tenants)) AS entries"))
    )
    report = lookup(
        lookup(fields, updated_db[LEDGER], FIELD_KEY), entry_counts, FIELD_KEY
    ).selectExpr(
        *FIELD_KEY,
        "status",
        "record_count",
        "default_count",
        "IF(status = 'failed', NULL, ifnull(entries, 0)) AS entry_count",
    )
    return Outcome(report, result.tables, result.findings)


@job("property_values", "companies", "setup_records")
def extract_property_defaults(db: Snapshot) -> Outcome:
    """Upsert property rows that have no record into `property_defaults`, and report the invalid ones.

    A default is invalid if its company is unknown or its selection value does not exist in the new version.
    """
    defaults, extracted_df, invalid_df = extract_defaults(
        db["property_values"],
        get_record_keys(db, ["partners"]),
        VALID_DEFAULT,
        db["companies"],
        db.get(DEFAULTS),
    )
    return Outcome(
        extracted_df, {DEFAULTS: defaults}, _report_invalid_defaults(invalid_df)
    )
