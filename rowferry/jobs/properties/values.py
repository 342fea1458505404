"""Convert individual fields to or from company-dependent storage, and look up their values by company."""

from __future__ import annotations

from pyspark.sql.functions import col

from rowferry.functions.basics import case_when
from rowferry.functions.collections import has_tenant, get_tenant_value
from rowferry.functions.references import reference_id
from rowferry.jobs.framework import job
from rowferry.jobs.properties.conversion import LEDGER, get_map_layout
from rowferry.jobs.tables import model_renames
from rowferry.operators.columns import split_references
from rowferry.operators.fields import Field, convert_column_once
from rowferry.operators.findings import as_findings
from rowferry.operators.joins import lookup
from rowferry.operators.properties import (
    aggregate_by_tenant,
    properties_to_column,
    get_field_rows,
    tenant_ids,
)
from rowferry.sources.snapshot import Outcome, Snapshot


@job("partners", "companies")
def spread_ledger_numbers(db: Snapshot) -> Outcome:
    """Make the partner ledger number company-dependent, copying it to every company for shared partners.

    The field is recorded in `property_ledger` like any other converted field, so reruns preserve later edits.
    """
    field = Field(model_renames(db).get("partners", "partners"), "ledger_number")
    partners, map_column, ledger = convert_column_once(
        db["partners"],
        field,
        "company_id",
        tenant_ids(db["companies"]),
        get_map_layout(db),
        db.get(LEDGER),
    )
    report = partners.selectExpr(
        "id AS partner_id", f"explode({map_column}) AS (company_id, ledger_number)"
    )
    return Outcome(report, {"partners": partners, LEDGER: ledger})


@job("property_values", "hr_contracts", preview=True)
def collapse_property_to_column(db: Snapshot) -> Outcome:
    """Set a scalar `project_id` on each contract from the project property with the lowest company id.

    Contract references must exactly match the application's format, so `hr_contracts,007` does not match contract 7.
    """
    project_properties = get_field_rows(
        db["property_values"], "hr_contracts", "project", exact=True
    )
    contracts = properties_to_column(
        db["hr_contracts"].drop("project_id"),
        project_properties,
        reference_id("value_reference"),
        "project_id",
        "property_id",
    )
    return Outcome(
        contracts.select("id", "project_id", "property_id"),
        {"hr_contracts": contracts.drop("property_id")},
    )


@job("payslip_lines", "property_values", preview=True)
def lookup_company_values(db: Snapshot) -> Outcome:
    """Look up the employee's credit limit for each payslip line's company, distinguishing null from missing values."""
    properties = get_field_rows(
        db["property_values"], "partners", "credit_limit", exact=True
    ).where("record_id IS NOT NULL")
    credit_limits = aggregate_by_tenant(
        properties.withColumnRenamed("value_float", "value"), ["record_id"]
    )
    has_company_value = has_tenant("own", "company_id")
    has_shared_value = "company_id IS NOT NULL AND shared IS NOT NULL"
    value = case_when(
        [
            (has_company_value, get_tenant_value("own", "company_id")),
            (has_shared_value, col("shared.value")),
        ]
    )
    value_source = case_when(
        [(has_company_value, "company"), (has_shared_value, "shared")], "absent"
    )
    lines = lookup(db["payslip_lines"], credit_limits, {"record_id": "employee_id"})
    return Outcome(
        lines.select("id", value.alias("credit_limit"), value_source.alias("found_in"))
    )


@job("property_values", preview=True)
def parse_references(db: Snapshot) -> Outcome:
    """Parse every `model,id` reference and report malformed ones, which would cause their field's conversion to fail."""
    references = db["property_values"].unpivot(
        "id", ["res_id", "value_reference"], "column_name", "reference"
    )
    report = split_references(
        references.where("reference IS NOT NULL"), "reference"
    ).drop("reference")
    malformed_df = report.where("status = 'malformed'")
    return Outcome(
        report,
        findings=as_findings(
            malformed_df, "property_values", "malformed_reference", "column_name"
        ),
    )
