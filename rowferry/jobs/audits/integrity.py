"""Referential integrity and constraint audits for snapshot files, which enforce neither on their own."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, col, lit

from rowferry.frames import run_concurrently, union_all
from rowferry.jobs.framework import job
from rowferry.jobs.tables import (
    TABLE_MODELS,
    has_merged_folders,
    get_record_keys,
    get_setup_records,
    with_model_names,
)
from rowferry.operators import audits
from rowferry.operators.audits import Constraint, ForeignKey
from rowferry.operators.graphs import trace_roots
from rowferry.operators.joins import lookup
from rowferry.sources.snapshot import Outcome, Snapshot

# Foreign key columns (ids or id arrays) per table, mapped to the model that each references.
FOREIGN_KEYS = {
    "folders": {"parent_folder_id": "folders"},
    "doc_files": {"folder_id": "folders", "owner_id": "partners", "tag_ids": "tag"},
    "hr_contracts": {"employee_id": "partners"},
    "payslip_lines": {"contract_id": "hr_contracts", "salary_rule_id": "salary_rule"},
    "messages": {"author_id": "partners", "attachment_ids": "attachments"},
}

# After the upgrade a document's folder is another document.
UPGRADED_FOREIGN_KEYS = FOREIGN_KEYS | {
    "doc_files": FOREIGN_KEYS["doc_files"] | {"folder_id": "doc_files"}
}

# Hierarchical tables, mapped to their parent id column.
HIERARCHIES = {"folders": "parent_folder_id", "setup_records": "parent_id"}

DOCUMENT_TYPES = ("binary", "url", "folder")
CONTRACT_STATES = ("draft", "open", "close", "confirmed", "done", "canceled")


@job(*FOREIGN_KEYS, "partners", "setup_records", "attachments", preview=True)
def audit_references(
    db: Snapshot, foreign_keys: Mapping[str, Mapping[str, str]] | None = None
) -> Outcome:
    """Count dangling references per foreign key. Defaults to the foreign keys of the snapshot's schema."""
    constraints = []
    for table, keys in (
        foreign_keys
        or (UPGRADED_FOREIGN_KEYS if has_merged_folders(db) else FOREIGN_KEYS)
    ).items():
        df = (
            db[table].select("id", *keys).distinct()
            if table == "messages"
            else db[table]
        )
        for column, model in keys.items():
            ids = array_distinct(column) if column.endswith("_ids") else array(column)
            constraints.append(ForeignKey(f"{table}.{column}", df, ids, model))
    models = sorted({constraint.model for constraint in constraints})
    records = get_record_keys(db, [model for model in models if model in db]).where(
        col("model").isin(models)
    )
    return Outcome(audits.audit_foreign_keys(constraints, records))


@job(
    "external_ids",
    "messages",
    "attachments",
    "setup_records",
    *TABLE_MODELS,
    preview=True,
)
def audit_polymorphic_references(db: Snapshot) -> Outcome:
    """Count dangling (model, id) references per referencing table and model."""
    referencing_tables = {
        "external_ids": db["external_ids"],
        "messages": db["messages"].select("id", "model", "res_id").distinct(),
        "attachments": db["attachments"].withColumnRenamed("res_model", "model"),
    }
    references = union_all(
        df.selectExpr(f"'{table}' AS table_name", "model", "res_id AS id")
        for table, df in referencing_tables.items()
    )
    records = with_model_names(db, get_record_keys(db))
    counts = audits.audit_references(
        references.where("model IS NOT NULL"), records, ["table_name", "model"]
    )
    return Outcome(counts.drop("missing_ids"))


@job(
    "messages",
    "setup_records",
    "doc_files",
    "payslip_lines",
    "hr_contracts",
    preview=True,
)
def audit_constraints(db: Snapshot) -> Outcome:
    """Find the values that would violate the new version's constraints."""
    constraints = [
        Constraint("unique_message_id", db["messages"], "id", unique=True),
        Constraint(
            "unique_input_code",
            get_setup_records(db, "input_type").where("active"),
            "code",
            unique=True,
        ),
        Constraint("required_owner", db["doc_files"], "owner_id", required=True),
        Constraint(
            "required_company", db["payslip_lines"], "company_id", required=True
        ),
        Constraint("allowed_type", db["doc_files"], "type", allowed=DOCUMENT_TYPES),
        Constraint(
            "allowed_state", db["hr_contracts"], "state", allowed=CONTRACT_STATES
        ),
    ]
    return Outcome(audits.audit_constraints(constraints))


@job("doc_files", "attachments", preview=True)
def audit_payloads(db: Snapshot) -> Outcome:
    """Check that each binary document has exactly one non-empty attachment that matches its checksum."""
    attachments = db["attachments"].where(
        "res_model = 'doc_files' AND res_field = 'datas'"
    )
    return Outcome(
        audits.audit_payloads(db["doc_files"].where("type = 'binary'"), attachments)
    )


@job(*HIERARCHIES, preview=True)
def audit_hierarchies(db: Snapshot) -> Outcome:
    """List the folders and configuration records whose parent chain never reaches a root because of a cycle.

    The upgrade tolerates cycles, but the application cannot display a cyclic hierarchy.
    """

    def find_rootless_nodes(table: str) -> DataFrame:
        df = db[table].selectExpr("id", f"{HIERARCHIES[table]} AS parent_id")
        nodes = lookup(df, df.select("id"), {"id": "parent_id"}, found="known")
        node_roots = trace_roots(
            nodes.selectExpr("id", "IF(known, parent_id, NULL) AS parent_id")
        )
        return node_roots.where("root_id IS NULL").select(
            lit(table).alias("table_name"), "id"
        )

    return Outcome(
        union_all(run_concurrently(db.spark, find_rootless_nodes, list(HIERARCHIES)))
    )
