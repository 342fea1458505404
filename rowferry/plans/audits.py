"""Audit a written target against its source.

Each audit reads the target tables back from storage. Its report and findings are written to the target, and its
totals and overall `verdict` are recorded in the ledger.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rowferry.jobs.audits import handover, upgraded, values
from rowferry.jobs.certificates import migration
from rowferry.jobs.documents import access, folders
from rowferry.jobs.framework import Source, as_snapshot, open_target
from rowferry.jobs.properties import conversion
from rowferry.plans.areas import retire_removed_modules
from rowferry.plans.database import upgrade_database
from rowferry.plans.verification import exclude_deleted_rows
from rowferry.session import measured_broadcasts
from rowferry.sources.scratch import scratch_space
from rowferry.sources.snapshot import Outcome, Snapshot, SnapshotError


class Audit(NamedTuple):
    """A source-to-target comparison and the target tables it requires.

    Unless `sees_deleted_rows` is set, rows that jobs intentionally deleted are first excluded from the source.
    """

    compare: Callable[[Snapshot], Outcome]
    needs: tuple[str, ...]
    sees_deleted_rows: bool = False


AUDITS = {
    "references": Audit(
        upgraded.audit_edges,
        (
            *upgraded.EDGES,
            "partners",
            "hr_contracts",
            "setup_records",
            folders.CROSSWALK,
            migration.CERTIFICATES,
        ),
    ),
    "access": Audit(
        upgraded.audit_access, ("doc_files", folders.CROSSWALK, access.ACCESS)
    ),
    "certificates": Audit(
        upgraded.audit_certificates,
        ("doc_files", migration.CERTIFICATES, migration.KEYS, migration.CROSSWALK),
    ),
    "modules": Audit(
        handover.audit_handover,
        ("app_modules", "external_ids", "setup_records"),
        sees_deleted_rows=True,
    ),
    "values": Audit(
        values.audit_values,
        (
            "setup_records",
            "payslip_lines",
            "external_ids",
            *conversion.OWNER_TABLES,
            conversion.LEDGER,
        ),
        sees_deleted_rows=True,
    ),
}


def audit_target(
    spark: SparkSession, source: Source, target: str, subject: str
) -> DataFrame:
    """Audit the `references`, `access`, `certificates`, `modules` or `values` of `target`, and return the report."""
    audit = AUDITS[subject]
    job_name = f"audit_target_{subject}"
    store = open_target(spark, source, target, job_name)
    source_db = as_snapshot(spark, source)
    target_db = store.tables().deciding_on(
        source_db if audit.sees_deleted_rows else exclude_deleted_rows(source_db, store)
    )
    if missing := target_db.lacking(audit.needs):
        raise SnapshotError(f"{target} lacks {', '.join(missing)}")
    with scratch_space(spark), measured_broadcasts(spark):
        store.commit(job_name, audit.compare(target_db))
    return store.report(job_name)


def audit_upgraded_snapshot(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upgrade `source` into `target` if not already done, then audit referential integrity under the new schema.

    The report distinguishes references broken by the upgrade from pre-existing orphans.
    """
    target_path = open_target(
        spark, source, target, "audit_upgraded_snapshot"
    ).location.path
    upgrade_database(spark, source, target_path)
    return audit_target(spark, source, target_path, "references")


def audit_module_handover(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Run `retire_removed_modules` into `target` if not already done, then audit every transferred module."""
    target_path = open_target(
        spark, source, target, "audit_module_handover"
    ).location.path
    retire_removed_modules(spark, source, target_path)
    return audit_target(spark, source, target_path, "modules")
