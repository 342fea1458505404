"""Final upgrade step: purge records that the release no longer ships from all tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, ifnull, lit

from rowferry.frames import union_all
from rowferry.jobs.accounting.accounts import PLAN_COLUMNS
from rowferry.jobs.framework import job
from rowferry.jobs.messaging.threads import find_orphaned_messages
from rowferry.jobs.registry.release import find_dropped_entries
from rowferry.jobs.tables import TABLE_MODELS, has_merged_folders
from rowferry.operators.findings import as_findings
from rowferry.operators.joins import lookup, matching, without
from rowferry.operators.links import remove_links
from rowferry.operators.registry import get_referenced_records, pin_entries
from rowferry.operators.retirement import ROW_KEY, Dependency, retain_across_tables
from rowferry.sources.scratch import materialize
from rowferry.sources.snapshot import Outcome, Snapshot

RECORD_TABLES = ("setup_records", *TABLE_MODELS)

# For each parent table, the foreign key columns in any of `REFERRING_TABLES` that block deletion of its rows.
REFERRING_TABLES = (*RECORD_TABLES, "payslip_lines", "companies")
REFERRING_COLUMNS = {
    "setup_records": (
        *(
            "parent_id",
            "category_id",
            "salary_rule_id",
            "input_type_id",
            "deduction_type_id",
            "analytic_account_id",
        ),
        *(
            "report_id",
            "structure_type_id",
            "job_code_id",
            "main_tag_id",
            "addenda_view_id",
            "radius_unit_id",
        ),
        *("template_id", *PLAN_COLUMNS.values()),
    ),
    "partners": ("owner_id", "create_uid", "partner_id", "employee_id"),
    "folders": ("folder_id", "parent_folder_id", "account_folder_id"),
    "hr_contracts": ("contract_id",),
}
OTHER_REFERENCES = (
    Dependency("attachments", "res_id", "doc_files", "res_model = 'doc_files'"),
    # An access rule with no groups would apply to all users.
    Dependency("setup_records", "link_ids", "setup_records", "model = 'access_rule'"),
)

# Links do not block deletion. They are removed with the record, from both the id arrays and the derived link tables.
ID_LISTS = (
    Dependency("setup_records", "link_ids", "setup_records", "model != 'sla_policy'"),
    Dependency("setup_records", "link_ids", "partners", "model = 'sla_policy'"),
    Dependency("partners", "group_ids", "setup_records"),
    Dependency("folders", "write_group_ids", "setup_records"),
    Dependency("folders", "read_group_ids", "setup_records"),
    Dependency("doc_files", "tag_ids", "setup_records"),
    Dependency("doc_files", "policy_ids", "setup_records"),
)
LINK_TABLES = {
    "document_access": {"document_id": "doc_files", "partner_id": "partners"},
    "folder_read_groups": {"folder_id": "folders", "group_id": "setup_records"},
    "pension_accounts": {"employee_id": "partners"},
    "policy_partners": {"policy_id": "setup_records", "partner_id": "partners"},
}

# Records of these models that are retained only for historical payslips must not be used by new payslips.
ARCHIVABLE_MODELS = ("salary_rule", "input_type")

_RECORD_JOIN_KEYS = {"model": "model", "id": "res_id"}


@job("external_ids", "app_modules", *RECORD_TABLES)
def purge_dropped_records(db: Snapshot) -> Outcome:
    """Delete records that the release no longer ships from all tables, unless they are still referenced.

    A record is retained if a remaining row references it, directly or transitively across tables; the report's
    `distance` is the shortest path length. Retained records are pinned and reported, so a rerun is a no-op. All
    registry entries and links of a deleted record are removed, and its orphaned messages are reported.
    """
    dropped_entries = materialize(
        find_dropped_entries(db["external_ids"], db["app_modules"])
    )
    candidates = {
        name: matching(
            _get_table_keys(db, name),
            get_referenced_records(dropped_entries),
            ["model", "id"],
        )
        for name in RECORD_TABLES
    }
    retention_results = materialize(
        retain_across_tables(db, candidates, _get_dependencies(db))
    )
    retained_df = retention_results.where("kept")
    deleted_df = retention_results.where("NOT kept")

    tables = _delete_records_and_links(
        db,
        {name: deleted_df.where(col("table_name") == name) for name in RECORD_TABLES},
    )
    archived_df = retained_df.where(col("model").isin(*ARCHIVABLE_MODELS)).selectExpr(
        "id", "false AS _active"
    )
    setup_records = lookup(tables["setup_records"], archived_df, "id").withColumn(
        "active", ifnull("_active", "active")
    )
    registry = pin_entries(
        without(db["external_ids"], deleted_df, _RECORD_JOIN_KEYS),
        matching(dropped_entries, retained_df, _RECORD_JOIN_KEYS),
        ["id"],
    )
    findings = [
        as_findings(
            retained_df,
            col("table_name"),
            "dropped_but_in_use",
            "'distance ' || distance",
        ),
        find_orphaned_messages(db.get("messages"), deleted_df),
    ]
    tables |= {"setup_records": setup_records.drop("_active"), "external_ids": registry}
    return Outcome(
        retention_results.select(*ROW_KEY, "kept", "distance"),
        tables,
        union_all(findings),
    )


def _get_table_keys(db: Snapshot, table: str) -> DataFrame:
    if table in TABLE_MODELS:
        return db[table].select("id", lit(table).alias("model"))
    return db[table].select("id", "model").where(~col("model").isin(*TABLE_MODELS))


def _get_dependencies(db: Snapshot) -> list[Dependency]:
    """Return the snapshot's foreign keys. After the folder merge, other tables reference `doc_files`, not `folders`."""
    parent_overrides = {"folders": "doc_files"} if has_merged_folders(db) else {}
    foreign_keys = [
        Dependency(
            table,
            column,
            parent if table == "folders" else parent_overrides.get(parent, parent),
        )
        for table in REFERRING_TABLES
        for parent, columns in REFERRING_COLUMNS.items()
        for column in columns
    ]
    return [
        dep
        for dep in (*foreign_keys, *OTHER_REFERENCES)
        if not db.lacking([f"{dep.table}.{dep.column}"])
    ]


def _delete_records_and_links(
    db: Snapshot, deleted_by_table: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return the tables after removing the rows whose `id` is in `deleted_by_table` and all links to them."""
    tables = {name: db[name] for name in RECORD_TABLES}
    for table, array_column, parent, condition in ID_LISTS:
        referencing_df = db[table] if condition is None else db[table].where(condition)
        tables[table] = remove_links(
            tables[table], array_column, deleted_by_table[parent], referencing_df
        )
    tables = {
        name: without(df, deleted_by_table[name], "id") for name, df in tables.items()
    }
    for name in LINK_TABLES.keys() & db.keys():
        for column, parent in LINK_TABLES[name].items():
            tables[name] = without(
                tables.get(name, db[name]), deleted_by_table[parent], {"id": column}
            )
    return tables
