"""Upgrade an entire database to the new version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rowferry.jobs.certificates.links import relink_certificates
from rowferry.jobs.certificates.migration import migrate_certificates
from rowferry.jobs.documents.access import (
    migrate_document_access,
    promote_document_admins,
)
from rowferry.jobs.documents.folders import migrate_documents, remap_folder_references
from rowferry.jobs.documents.links import dedupe_tag_names
from rowferry.jobs.framework import Source, open_target
from rowferry.jobs.messaging.revisions import link_revision_parents
from rowferry.jobs.payroll.contracts import migrate_states_and_periods
from rowferry.jobs.payroll.employees import move_contract_fields_to_employees
from rowferry.jobs.payroll.payslips import link_pension_accounts
from rowferry.jobs.payroll.structures import keep_used_payroll_records
from rowferry.jobs.properties.conversion import convert_company_properties
from rowferry.jobs.registry.modules import apply_module_map
from rowferry.plans.runner import Plan, Relay, run_plan
from rowferry.sources.catalog import CATALOG, TableSpec
from rowferry.sources.files import read_snapshot
from rowferry.sources.snapshot import Snapshot

RESTRUCTURE_JOBS = Relay(
    [
        apply_module_map,
        migrate_documents,
        remap_folder_references,
        dedupe_tag_names,
        migrate_states_and_periods,
        link_revision_parents,
    ]
)
BACKFILL_JOBS = Relay(
    [
        promote_document_admins,
        migrate_document_access,
        migrate_certificates,
        relink_certificates,
        move_contract_fields_to_employees,
    ]
)

# `pre` restructures tables, `post` backfills the new structures, and `end` requires all areas to be migrated. Each
# stage writes each of its tables once.
UPGRADE_PLAN: Plan = {
    "pre": [RESTRUCTURE_JOBS],
    "post": [(BACKFILL_JOBS, link_pension_accounts)],
    "end": [Relay([convert_company_properties, keep_used_payroll_records])],
}


def upgrade_database(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    catalog: Sequence[TableSpec] = CATALOG,
) -> DataFrame:
    """Upgrade the snapshot at `source` into a complete new snapshot at `target`, and return the ledger.

    Each job bases its decisions on the original source values. Changes from all jobs accumulate in the target, along
    with the new tables, the crosswalks and a single `findings` table. Rerunning resumes an interrupted upgrade and
    is a no-op for a completed one.
    """
    snapshot = (
        source
        if isinstance(source, Snapshot)
        else read_snapshot(spark, source, catalog=catalog)
    )
    store = open_target(spark, source, target, "upgrade_database")
    run_plan(UPGRADE_PLAN, snapshot, store, decide_on_source=True, keep_reports=False)
    store.complete(snapshot)
    return (
        store.ledger()
        .where("stage IS NOT NULL")
        .select("job", "seq", "stage", "result_rows")
    )
