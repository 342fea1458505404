"""Reconciliation audits that compare a snapshot's actual data with its expected data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from rowferry.functions.basics import case_when
from rowferry.functions.collections import format_sorted_ids
from rowferry.functions.references import reference_id
from rowferry.jobs.framework import job
from rowferry.jobs.properties.conversion import get_stored_map_keys
from rowferry.jobs.tables import get_setup_records
from rowferry.operators import audits
from rowferry.operators.links import explode_links
from rowferry.operators.remapping import build_natural_key_crosswalk
from rowferry.sources.snapshot import Outcome, Snapshot

# Contract columns copied to payslip lines, with the comparison tolerance for amounts.
RECORDED_CONTRACT_VALUES = {"employee_id": None, "company_id": None, "wage": 0.01}


@job("payslip_lines", "setup_records", preview=True)
def audit_remapped_links(db: Snapshot) -> Outcome:
    """Check that the lines of each legacy deduction type reference the input type with the same code."""
    crosswalk = build_natural_key_crosswalk(
        get_setup_records(db, "deduction_type"),
        get_setup_records(db, "input_type"),
        "code",
    )
    report = audits.audit_remap(
        db["payslip_lines"], "deduction_type_id", "input_type_id", crosswalk
    )
    return Outcome(report.withColumnRenamed("row_count", "line_count"))


@job("app_modules", "external_ids", "setup_records", preview=True)
def audit_removed_records(db: Snapshot) -> Outcome:
    """Check that no registry entry or record remains for each module's obsolete names."""
    modules = db["app_modules"].where("obsolete IS NOT NULL")
    obsolete_names = modules.selectExpr(
        "name AS module", "explode_outer(array_distinct(obsolete)) AS name"
    )
    return Outcome(
        audits.audit_removed(obsolete_names, db["external_ids"], db["setup_records"])
    )


@job("property_values", "partners", preview=True)
def audit_map_coverage(db: Snapshot, map_keys: DataFrame | None = None) -> Outcome:
    """Count the company-specific partner values that are missing from the converted maps.

    This detects writes to the legacy table after a conversion. Uses the maps stored on the partners unless
    `map_keys` (field, record_id, tenants) is provided.
    """
    properties = db["property_values"].where("model = 'partners'")
    if map_keys is None:
        map_keys = get_stored_map_keys(db).where("model = 'partners'")
    property_rows = properties.withColumn(
        "record_id", reference_id("res_id", "partners")
    )
    report = audits.audit_map_coverage(property_rows, db["partners"], map_keys)
    return Outcome(report.withColumnRenamed("records_affected", "partners_affected"))


@job("partners", "hr_contracts", preview=True)
def audit_link_sets(db: Snapshot) -> Outcome:
    """Compare each partner's companies with those of their contracts, and list missing or extra links."""
    expected = (
        db["hr_contracts"]
        .selectExpr("employee_id AS owner_id", "company_id AS item_id")
        .dropna()
    )
    mismatches = audits.audit_links(
        expected, explode_links(db["partners"], "company_ids")
    )
    id_list_columns = [
        format_sorted_ids(name).alias(f"{name}_ids")
        for name in ("expected", "actual", "lost", "extra")
    ]
    return Outcome(mismatches.select(expr("owner_id AS partner_id"), *id_list_columns))


@job("payslip_lines", "hr_contracts", preview=True)
def audit_expected_values(db: Snapshot) -> Outcome:
    """Compare contracts with the values copied to their payslip lines, returning one row per mismatch."""

    def get_mismatched_value(*column_names: str, prefix: str = "") -> Column:
        return case_when(
            (col("column_name") == name, col(prefix + name)) for name in column_names
        )

    lines = db["payslip_lines"].where("contract_id IS NOT NULL")
    report = audits.audit_expected(
        lines, "contract_id", db["hr_contracts"], RECORDED_CONTRACT_VALUES
    ).select(
        expr("id AS line_id"),
        "column_name",
        "contract_id",
        get_mismatched_value("employee_id", "company_id").alias("expected_id"),
        get_mismatched_value("employee_id", "company_id", prefix="actual.").alias(
            "actual_id"
        ),
        get_mismatched_value("wage").alias("expected_wage"),
        get_mismatched_value("wage", prefix="actual.").alias("actual_wage"),
    )
    return Outcome(report)
