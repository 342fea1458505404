"""Pre-upgrade checks that validate the snapshot, estimate the workload and list records that need manual review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from rowferry.frames import union_all
from rowferry.jobs.documents.folders import find_orphaned_files
from rowferry.jobs.documents.requests import migrate_sign_requests
from rowferry.jobs.framework import job
from rowferry.jobs.registry.release import get_installed_modules
from rowferry.jobs.organization.partners import (
    collapse_single_company,
    migrate_partner_flags,
)
from rowferry.jobs.payroll.contracts import match_job_codes
from rowferry.operators import findings
from rowferry.operators.checks import Check, summarize_checks, run_checks
from rowferry.operators.joins import lookup
from rowferry.sources.scratch import materialize
from rowferry.sources.snapshot import Outcome, Snapshot

# A sketch keeps 2**15 hashes: exact up to that many distinct values, with about 0.6% standard error beyond.
SKETCH_BITS = 15


def _flag_known_modules(db: Snapshot) -> DataFrame:
    return lookup(
        db["external_ids"],
        db["app_modules"].select("name"),
        {"name": "module"},
        found="module_known",
    )


SNAPSHOT_CHECKS = (
    Check(
        "G1",
        "app_modules",
        "state IN ('installed', 'uninstalled', 'uninstallable')",
        "state IS NOT NULL",
        ["base"],
    ),
    Check(
        "G2",
        _flag_known_modules,
        "module_known",
        modules=["base"],
        needs=["external_ids.module"],
    ),
    Check(
        "G3",
        "messages",
        "model IS NOT NULL",
        modules=["base"],
        needs=["messages.model"],
    ),
    Check(
        "D1",
        "doc_files",
        "owner_id IS NOT NULL",
        modules=["documents"],
        needs=["doc_files.owner_id"],
    ),
    Check(
        "D2",
        "doc_files",
        "name IS NOT NULL",
        "type = 'folder'",
        ["documents"],
        ["doc_files.name", "doc_files.type"],
    ),
    Check(
        "P1",
        "payslip_lines",
        "slip_id IS NOT NULL",
        modules=["payroll"],
        needs=["payslip_lines.slip_id"],
    ),
    Check(
        "P2",
        "payslip_lines",
        "currency IS NOT NULL",
        modules=["payroll"],
        needs=["payslip_lines.currency"],
    ),
    Check(
        "F1",
        "doc_files",
        "owner_id IS NOT NULL",
        modules=["fleet"],
        needs=["doc_files.owner_id"],
    ),
    # Canary check: it declares no module, so it is expected to fail as long as the guards work.
    Check("X1", "payslip_lines", "slip_id IS NOT NULL"),
)


@job("app_modules", preview=True)
def check_snapshot(db: Snapshot, checks: Sequence[Check] = SNAPSHOT_CHECKS) -> Outcome:
    """Run guarded checks on a snapshot and report `PASS`, `FAIL` or `SKIP` for each, along with the totals."""
    installed_modules = get_installed_modules(
        db["app_modules"], (module for check in checks for module in check.modules)
    )
    results = run_checks(db, checks, installed_modules)
    return Outcome(results, totals=summarize_checks(results).drop("verdict"))


@job("property_values", preview=True)
def estimate_conversion_size(db: Snapshot) -> Outcome:
    """Estimate the number of distinct records and map keys per property field in a single pass.

    Theta sketches keep the smallest hashes, so the estimates are unaffected by row order or duplicates.
    """

    def estimate_distinct_count(*columns: str) -> Column:
        return theta_sketch_estimate(theta_sketch_agg(xxhash64(*columns), SKETCH_BITS))

    report = (
        db["property_values"]
        .where("res_id IS NOT NULL")
        .groupBy("model", "field")
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(company_id IS NULL) AS shared_rows"),
            estimate_distinct_count("res_id").alias("approx_records"),
            estimate_distinct_count("res_id", "company_id").alias("approx_keys"),
        )
    )
    return Outcome(report)


@job("doc_files", "folders", "partners", "hr_contracts", "setup_records", preview=True)
def summarize_findings(db: Snapshot, listed: int = 20) -> Outcome:
    """Count records needing manual review per reason and list those to review first. All findings are stored."""
    jobs = (
        migrate_sign_requests,
        migrate_partner_flags,
        collapse_single_company,
        match_job_codes,
    )
    all_findings = materialize(
        union_all(
            [
                find_orphaned_files(db),
                *(migration_job.transform(db).findings for migration_job in jobs),
            ]
        )
    )
    return Outcome(
        findings.summarize_findings(all_findings, listed), findings=all_findings
    )
