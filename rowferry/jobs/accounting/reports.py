"""Financial and tax reports."""

from __future__ import annotations

from pyspark.sql.functions import to_json

from rowferry.frames import union_all
from rowferry.functions.translations import get_translated_text, to_translation_map
from rowferry.jobs.framework import job
from rowferry.jobs.registry.release import get_obsolete_names
from rowferry.jobs.tables import replace_setup_records, get_setup_records
from rowferry.operators.backfill import JoinStep, assign_by_attribute
from rowferry.operators.columns import rewrite_prefix
from rowferry.operators.entities import get_or_allocate_ids
from rowferry.operators.findings import as_findings
from rowferry.operators.joins import matching
from rowferry.operators.registry import NAME_KEY, patch_by_external_id
from rowferry.operators.retirement import detach_children
from rowferry.sources.snapshot import Outcome, Snapshot


@job("setup_records", "external_ids", "app_modules", preview=True, once=True)
def migrate_report_lines(db: Snapshot) -> Outcome:
    """Migrate report lines to the new release: update codes, detach obsolete parents and rename date filters.

    User-edited codes are preserved. Children are detached so that deleting their parent does not cascade to them.
    """
    registry = db["external_ids"]
    modules = db["app_modules"]
    patches = modules.selectExpr("name AS module", "inline(patches)").withColumnRenamed(
        "code", "value"
    )
    obsolete = matching(
        registry.where("model = 'report_line'"), get_obsolete_names(modules), NAME_KEY
    )
    lines = patch_by_external_id(
        get_setup_records(db, "report_line"),
        registry,
        "report_line",
        "code",
        patches,
        mark="patched",
    )
    lines = detach_children(lines, "parent_id", obsolete.selectExpr("res_id AS id"))
    lines = rewrite_prefix(lines, "body", "last_", "previous_")
    return Outcome(
        lines.selectExpr("id", "code", "patched", "parent_id", "body AS date_filter"),
        tables={
            "setup_records": replace_setup_records(
                db, "report_line", lines.drop("patched")
            )
        },
    )


@job("payslip_lines", "companies", "setup_records", preview=True)
def assign_tax_reports(db: Snapshot) -> Outcome:
    """Assign each tax closing the tax report for its company's country, and report ambiguous matches."""
    reports = get_setup_records(db, "tax_report")
    variants = matching(reports.where("enabled"), reports, {"id": "parent_id"})
    lines = assign_by_attribute(
        db["payslip_lines"],
        JoinStep("company_id", db["companies"]),
        variants,
        "country",
        "report_id",
        where="closing_date IS NOT NULL",
        count="candidate_count",
    )
    ambiguous = lines.where("closing_date IS NOT NULL AND candidate_count > 1")
    return Outcome(
        lines.select("id", "report_id", "candidate_count"),
        tables={"payslip_lines": lines.drop("candidate_count")},
        findings=as_findings(
            ambiguous,
            "payslip_lines",
            "tax_report_ambiguous",
            "candidate_count || ' reports'",
        ),
    )


@job("setup_records")
def seed_tax_tags(db: Snapshot) -> Outcome:
    """Insert any missing `+code` and `-code` tax tags required by each country's report lines."""
    setup_records = db["setup_records"]
    lines_with_code = get_setup_records(db, "report_line").where(
        "country IS NOT NULL AND code IS NOT NULL"
    )
    required_tags = lines_with_code.selectExpr(
        "country", "explode(array('+' || code, '-' || code)) AS name"
    )
    existing_tags = get_setup_records(db, "tax_tag").select(
        "id", "country", get_translated_text("name", any_language=False).alias("name")
    )
    tags = get_or_allocate_ids(
        required_tags, existing_tags, ["country", "name"], setup_records.select("id")
    )
    missing_tags = tags.where("new_id IS NOT NULL").withColumn(
        "name", to_json(to_translation_map("name"))
    )
    new_records = missing_tags.selectExpr(
        "new_id AS id", "'tax_tag' AS model", "name", "country", "true AS active"
    )
    return Outcome(
        tags.selectExpr(
            "country", "name", "existing_id", "new_id IS NOT NULL AS inserted", "new_id"
        ),
        tables={"setup_records": union_all([setup_records, new_records])},
    )
