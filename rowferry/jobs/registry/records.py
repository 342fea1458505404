"""Create and delete the records that a release identifies by external id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col, expr, lit, regexp_extract_all

from rowferry.frames import union_all
from rowferry.jobs.framework import job
from rowferry.jobs.registry.release import get_module_names, get_obsolete_names
from rowferry.jobs.tables import RETIRED_RECORDS
from rowferry.operators.findings import as_findings
from rowferry.operators.joins import deduplicate_by_key, matching, without
from rowferry.operators.loading import load_resolvable
from rowferry.operators.registry import NAME_KEY, register
from rowferry.operators.retirement import (
    Dependency,
    cascade_delete,
    cells,
    delete_by_external_id,
)
from rowferry.sources.snapshot import Outcome, Snapshot

# Matches a `ref(...)` call in a shipped record's expression and captures the referenced external id.
REF_CALL = r"""(?<!\w)ref\(\s*['"]([\w.]+)['"]\s*\)"""

# For each table, the foreign key columns that block deletion of a configuration record.
RESTRICTING_COLUMNS = {
    "payslip_lines": [
        "salary_rule_id",
        "category_id",
        "input_type_id",
        "deduction_type_id",
        "analytic_account_id",
    ],
    "hr_contracts": ["structure_type_id", "job_code_id"],
    "setup_records": ["parent_id", "category_id"],
}

FOLDER_DEPENDENCIES = (
    Dependency("folders", "parent_folder_id", "folders"),
    Dependency("doc_files", "folder_id", "folders"),
    *(
        Dependency(table, "res_id", parent, f"{model_column} = '{parent}'")
        for table, model_column in (
            ("messages", "model"),
            ("attachments", "res_model"),
            ("external_ids", "model"),
        )
        for parent in ("folders", "doc_files")
    ),
)


@job("app_modules", "external_ids", once=True)
def load_missing_records(db: Snapshot) -> Outcome:
    """Register shipped records that are missing from the database, provided all their references resolve.

    Updates never create install-only records, but other modules depend on them. Each new external id is
    registered once and pinned; its `res_id` stays null until the application stores the record's values.
    """
    load_results = load_resolvable(
        _get_shipped_records(db["app_modules"]), db["external_ids"]
    )
    created_df = deduplicate_by_key(
        load_results.where("outcome = 'created'"), NAME_KEY, ["seq"]
    )
    new_entries = created_df.selectExpr(
        *NAME_KEY, "ifnull(model, '') AS model", "CAST(NULL AS bigint) AS res_id"
    )
    skipped_df = load_results.where("outcome = 'skipped'")
    return Outcome(
        load_results.selectExpr(
            "module", "seq", "name", "outcome", "array_join(missing, ', ') AS missing"
        ),
        tables={"external_ids": register(db["external_ids"], new_entries)},
        findings=as_findings(
            skipped_df,
            "app_modules",
            "record_not_loaded",
            "module || '.' || name",
            key="NULL",
        ),
    )


def _get_shipped_records(modules: DataFrame) -> DataFrame:
    """Return each named record with its position in the module and the qualified external ids it depends on (`needs`)."""
    shipped_records = modules.selectExpr(
        "name AS module", "posexplode(records) AS (place, record)"
    )
    expression_refs = regexp_extract_all(
        expr("ifnull(record.expression, '')"), lit(REF_CALL)
    )
    named_records = shipped_records.where("record.name IS NOT NULL").withColumn(
        "refs", array_append(expression_refs, col("record.ref"))
    )
    return named_records.selectExpr(
        "module",
        "place + 1 AS seq",
        "record.name",
        "record.model",
        "transform(filter(refs, id -> id != ''), id -> IF(contains(id, '.'), id, module || '.' || id)) AS needs",
    )


@job("app_modules", "external_ids", "setup_records")
def delete_obsolete_records(db: Snapshot) -> Outcome:
    """Delete configuration records that the release declares obsolete, unless they are still referenced.

    Records that an earlier job retired to preserve history are skipped.
    """
    obsolete_names = get_obsolete_names(db["app_modules"])
    if RETIRED_RECORDS in db:
        retired_df = matching(db["setup_records"], db[RETIRED_RECORDS], "id")
        obsolete_names = without(
            obsolete_names,
            matching(
                db["external_ids"], retired_df, {"model": "model", "id": "res_id"}
            ),
            NAME_KEY,
        )
    references = union_all(
        cells(db[table], columns, ignore_own_id=table == "setup_records")
        for table, columns in RESTRICTING_COLUMNS.items()
        if table in db
    )
    records, registry, delete_results = delete_by_external_id(
        db["setup_records"], db["external_ids"], obsolete_names, references
    )
    blocked_df = delete_results.where("outcome = 'blocked'")
    return Outcome(
        delete_results.select(*NAME_KEY, "res_id", "outcome", "blockers"),
        tables={"setup_records": records, "external_ids": registry},
        findings=as_findings(
            blocked_df,
            "setup_records",
            "obsolete_but_in_use",
            "module || '.' || name",
            key="res_id",
        ),
    )


@job("app_modules", "external_ids", "folders", "doc_files", "messages", "attachments")
def cascade_delete_folders(db: Snapshot) -> Outcome:
    """Delete removed modules' folders, cascading to subfolders, files, messages, attachments and registry entries."""
    removed_modules = get_module_names(db["app_modules"], "fate = 'removed'")
    folder_entries = matching(
        db["external_ids"].where("model = 'folders'"), removed_modules, "module"
    )
    roots = {
        "folders": folder_entries.selectExpr("res_id AS id"),
        "external_ids": folder_entries.select("id"),
    }
    updated_tables, deleted_df = cascade_delete(db, roots, FOLDER_DEPENDENCIES)
    return Outcome(deleted_df, updated_tables)
