"""Jobs that migrate partner flags, company links, pickup radii and text extraction states."""

from __future__ import annotations

from pyspark.sql.functions import col, isnotnull, isnull, when

from rowferry.jobs.framework import job
from rowferry.jobs.tables import settings, get_setup_records
from rowferry.operators.backfill import convert_units
from rowferry.operators.children import carry_latest_state
from rowferry.operators.columns import (
    clear_flag_without_evidence,
    invert_flag,
    merge_flags,
    column_or_default,
)
from rowferry.operators.findings import as_findings
from rowferry.operators.links import collapse_if_single
from rowferry.operators.settings import setting
from rowferry.sources.snapshot import Outcome, Snapshot

NOT_SUBMITTED = "no_extract_requested"
EXTRACTION_STATE = ["extract_state", "extract_status", "extract_uuid"]


@job("partners", preview=True)
def migrate_partner_flags(db: Snapshot) -> Outcome:
    """Invert, merge and clear partner flags, and report partners with conflicting disability flags."""
    partners = invert_flag(db["partners"], "hide_description", "show_description")
    partners = merge_flags(
        partners, "disability_exempt", "disabled", mark="flags_differed"
    )
    partners = clear_flag_without_evidence(partners, "bank_connected", "bank_token")
    return Outcome(
        partners.select(
            "id", "show_description", "disabled", "flags_differed", "bank_connected"
        ),
        tables={"partners": partners.drop("flags_differed")},
        findings=as_findings(
            partners.where("flags_differed"), "partners", "flags_differ"
        ),
    )


@job("partners", preview=True)
def collapse_single_company(db: Snapshot) -> Outcome:
    """Set `sole_company_id` for single-company partners. Multi-company ones become unrestricted and are reported."""
    partners = collapse_if_single(
        db["partners"], "company_ids", "sole_company_id", count="link_count"
    )
    ambiguous = partners.where("link_count > 1")
    return Outcome(
        partners.select("id", "sole_company_id", "link_count"),
        tables={"partners": partners.drop("link_count")},
        findings=as_findings(
            ambiguous, "partners", "several_companies", "link_count || ' companies'"
        ),
        totals=ambiguous.selectExpr("count(*) AS several_companies"),
    )


@job("partners", "setup_records", preview=True)
def convert_pickup_radius(db: Snapshot) -> Outcome:
    """Convert every pickup radius to the single unit that the new version allows: miles or kilometres."""
    units = get_setup_records(db, "unit").where("factor > 0")
    target_unit = when(setting(settings(db), "units.imperial") == "1", "mi").otherwise(
        "km"
    )
    partners = convert_units(
        db["partners"],
        "pickup_radius",
        "radius_unit_id",
        units,
        target_unit,
        "m",
        mark="converted",
    )
    return Outcome(
        partners.select("id", "pickup_radius", "radius_unit_id", "converted"),
        tables={"partners": partners.drop("converted")},
    )


@job("partners", "doc_files", preview=True)
def carry_extraction_state(db: Snapshot) -> Outcome:
    """Copy the latest submitted document's extraction state to unsubmitted partners, to avoid duplicate requests."""
    submitted_files = db["doc_files"].where(col("extract_state") != NOT_SUBMITTED)
    is_unsubmitted = (col("extract_state") == NOT_SUBMITTED) & isnull("extract_uuid")
    partners = carry_latest_state(
        db["partners"], submitted_files, "partner_id", EXTRACTION_STATE, is_unsubmitted
    )
    is_processed = when(
        isnotnull("donor_id"), col("extract_state") == "waiting_extraction"
    )
    partners = partners.withColumn(
        "state_processed",
        is_processed.otherwise(column_or_default(partners, "state_processed")),
    )
    return Outcome(
        partners.select("id", *EXTRACTION_STATE, "donor_id", "state_processed"),
        tables={"partners": partners.drop("donor_id")},
    )
