"""Checking a written upgrade against its source."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowferry.frames import union_all
from rowferry.jobs.certificates.links import relink_certificates
from rowferry.jobs.documents.folders import CROSSWALK, migrate_documents
from rowferry.jobs.documents.links import dedupe_tag_names
from rowferry.jobs.framework import Source, as_snapshot, open_target
from rowferry.jobs.messaging.threads import remove_retired_posts
from rowferry.jobs.payroll.contracts import STATE_MAPPING, migrate_states_and_periods
from rowferry.jobs.registry.purge import purge_dropped_records
from rowferry.jobs.registry.records import cascade_delete_folders
from rowferry.jobs.tables import get_setup_records
from rowferry.operators.checks import Check, summarize_checks, run_checks
from rowferry.operators.joins import lookup, matching, without
from rowferry.operators.names import comparable_name, flag_duplicates
from rowferry.operators.retirement import ROW_KEY
from rowferry.plans.runner import Plan, run_plan
from rowferry.session import measured_broadcasts
from rowferry.sources.snapshot import Outcome, Snapshot
from rowferry.sources.target import Target

VERIFICATION_JOB_NAME = "verify_target"

# The jobs whose reports list (table_name, id), and which of those rows they deleted.
DELETING_JOBS = {
    cascade_delete_folders: "true",
    remove_retired_posts: "true",
    purge_dropped_records: "NOT kept",
}

# The jobs whose results the checks below look at.
VERIFIED_JOBS: Plan = {
    "pre": [(migrate_documents, dedupe_tag_names, migrate_states_and_periods)],
    "post": [relink_certificates],
}


def _folders(db: Snapshot) -> DataFrame:
    documents = (
        db["doc_files"]
        .where("origin = 'folder' AND type = 'folder'")
        .groupBy("origin_id")
        .count()
    )
    return lookup(db.origin["folders"], documents, {"origin_id": "id"})


def _files(db: Snapshot) -> DataFrame:
    old = db.origin["doc_files"].selectExpr(
        "id", "certificate_id AS old_certificate_id"
    )
    return old.join(db["doc_files"], "id", "left")


def _tags(db: Snapshot) -> DataFrame:
    named = (
        get_setup_records(db, "tag")
        .select(comparable_name("name").alias("texts"))
        .where("size(texts) > 0")
    )
    return flag_duplicates(named, "texts", "shared")


def _contracts(db: Snapshot) -> DataFrame:
    return lookup(
        db.origin["hr_contracts"].select("id"),
        db["hr_contracts"],
        "id",
        found="carried",
    )


UPGRADE_CHECKS = (
    Check("DOC1", _folders, "count = 1", needs=["doc_files.origin_id"]),
    Check(
        "DOC2", _files, "folder_id IS NOT NULL", needs=["doc_files.legacy_folder_id"]
    ),
    Check("TAG1", _tags, "NOT shared", needs=["setup_records.name"]),
    Check(
        "CRT1",
        _files,
        "certificate_id IS NOT NULL",
        "old_certificate_id IS NOT NULL",
        needs=["doc_files.legacy_certificate_id"],
    ),
    Check(
        "STA1",
        _contracts,
        f"carried AND (state IS NULL OR state NOT IN {tuple(STATE_MAPPING)})",
        needs=["hr_contracts.state"],
    ),
    Check(
        "STA2",
        _contracts,
        "date_to >= date_from",
        needs=["hr_contracts.date_from", "hr_contracts.date_to"],
    ),
    Check("FLT1", "vehicles", "company_id IS NOT NULL"),
)


def exclude_deleted_rows(source: Snapshot, target: Target) -> Snapshot:
    """The source without the rows that a job in the target reports as deleted on purpose."""
    deleting = {
        step.__name__: rows
        for step, rows in DELETING_JOBS.items()
        if target.last(step.__name__)
    }
    if not deleting:
        return source
    deleted = union_all(
        target.report(name).where(rows).select(*ROW_KEY)
        for name, rows in deleting.items()
    )
    if CROSSWALK in (written := target.over(source)):
        # The id of a file that was deleted early may have gone to a folder since.
        documents = without(
            deleted.where("table_name = 'doc_files'"), written["doc_files"], "id"
        )
        folders = matching(written[CROSSWALK], documents, {"id": "target_id"})
        deleted = deleted.union(folders.selectExpr("'folders'", "source_id"))

    def remaining(name: str) -> DataFrame:
        return without(source[name], deleted.where(col("table_name") == name), "id")

    return source.replacing(
        {
            name: partial(remaining, name)
            for name in source
            if not source.lacking([f"{name}.id"])
        }
    )


def verify_target(
    spark: SparkSession,
    source: Source,
    target: str,
    checks: Sequence[Check] = UPGRADE_CHECKS,
) -> DataFrame:
    """Check the tables written to `target` against `source`: `PASS`, `FAIL` or `SKIP` per check.

    The subjects come from the source, so a row that no job reports as deleted fails its check if it is lost. The
    results are stored in the target, and their totals and overall verdict in its ledger.
    """
    store = open_target(spark, source, target, VERIFICATION_JOB_NAME)
    expected = exclude_deleted_rows(as_snapshot(spark, source), store)
    with measured_broadcasts(spark):
        results = run_checks(store.tables().deciding_on(expected), checks)
    store.commit(
        VERIFICATION_JOB_NAME, Outcome(results, totals=summarize_checks(results))
    )
    return store.report(VERIFICATION_JOB_NAME)


def verify_upgrade(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rehearse the checked jobs into `target`, unless it has them already, and verify what was written."""
    snapshot = as_snapshot(spark, source)
    store = open_target(spark, source, target, "verify_upgrade")
    run_plan(VERIFIED_JOBS, snapshot, store, decide_on_source=True)
    return verify_target(spark, snapshot, store.location.path)
