"""Convert folders to documents and remap all folder references."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from rowferry.frames import create_literal_df, union_all
from rowferry.functions.tokens import generate_secret
from rowferry.functions.translations import get_translated_text
from rowferry.jobs.framework import job
from rowferry.jobs.tables import SYSTEM_USER_ID
from rowferry.operators.access import RESTRICTED, derive_default_access
from rowferry.operators.columns import fill_defaults, fill_tokens, recode_values
from rowferry.operators.entities import merge_hierarchy
from rowferry.operators.findings import as_findings
from rowferry.operators.joins import lookup, matching, without
from rowferry.operators.numbering import renumber
from rowferry.operators.remapping import remap_foreign_keys, retarget_polymorphic
from rowferry.operators.schema import add_columns, legacy_column_name, old_value
from rowferry.sources.scratch import materialize
from rowferry.sources.snapshot import Outcome, Snapshot

CROSSWALK = "folder_crosswalk"
FILE_OWNER = f"coalesce(owner_id, create_uid, {SYSTEM_USER_ID})"

# Folder references: (table, column) foreign keys, and tables with a polymorphic (model, res_id) pair.
PLAIN_REFERENCES = (("companies", "account_folder_id"),)
POLYMORPHIC_REFERENCES = ("external_ids", "messages")


def get_folder_name() -> Column:
    """Resolve a legacy folder's translated name to a single string for use as the document name."""
    return get_translated_text("name", default="Unnamed Folder")


def folder_crosswalk(db: Snapshot) -> DataFrame:
    """Return the crosswalk from legacy folder ids to document ids, building it if none is stored yet."""
    if CROSSWALK in db:
        return db[CROSSWALK]
    return renumber(
        db["folders"].select("id"), None, db["doc_files"].select("id")
    ).crosswalk


def get_legacy_files(db: Snapshot) -> DataFrame:
    """Return the files with their original `folder_id`, whether or not the folders have been merged in."""
    documents = db["doc_files"]
    if "origin" not in documents.columns:
        return documents
    return documents.where("origin = 'file'").withColumn(
        "folder_id", col(legacy_column_name("folder_id"))
    )


def find_orphaned_files(db: Snapshot) -> DataFrame:
    orphans = without(get_legacy_files(db), db["folders"], {"id": "folder_id"})
    return as_findings(orphans, "doc_files", "missing_folder", "'folder ' || folder_id")


@job("doc_files", "folders")
def migrate_documents(db: Snapshot, secret: str | None = None) -> Outcome:
    """Merge the folder tree into the document table and fill what the new version requires.

    Every document gets an owner, its folder's company, an internal access level and a token; none is reachable
    by link. Tokens derive from `secret`, which is random and forgotten unless given.
    """
    folders = derive_default_access(
        db["folders"], ["write_group_ids", "read_group_ids"], "access_internal"
    ).select(
        "id",
        expr("parent_folder_id AS folder_id"),
        get_folder_name().alias("name"),
        expr("'folder' AS type"),
        "company_id",
        "access_internal",
        "active",
        "create_date",
    )
    folders, crosswalk = renumber(
        folders, db.get(CROSSWALK), db["doc_files"].select("id")
    )
    merged = merge_hierarchy(
        db["doc_files"],
        folders,
        "folder_id",
        ("file", "folder"),
        inherited=["company_id", "access_internal"],
    )
    restricted = [lit(RESTRICTED)]
    documents = fill_defaults(
        merged,
        {
            "owner_id": [FILE_OWNER],
            "access_internal": restricted,
            "access_via_link": restricted,
        },
    )
    documents = recode_values(documents, "type", {"empty": "binary"})
    documents = fill_tokens(
        documents, "access_token", "id", secret or generate_secret(), "doc_files"
    )
    report = documents.selectExpr(
        "origin",
        "origin_id",
        "id",
        f"IF(folder_id IS NULL, NULL, {legacy_column_name('folder_id')}) AS old_parent_id",
        "folder_id",
        "name",
        "type",
        "owner_id",
        "company_id",
        "access_internal",
        "access_token AS token",
    )
    return Outcome(
        report, {"doc_files": documents, CROSSWALK: crosswalk}, find_orphaned_files(db)
    )


def _get_polymorphic_tables(db: Snapshot) -> dict[str, DataFrame]:
    """Return the tables that can reference a folder by (model, res_id), with the old folder id in a legacy column."""
    legacy_columns = {
        legacy_column_name("folder_id"): expr("IF(model = 'folders', res_id, NULL)")
    }
    table_names = [
        name
        for name in POLYMORPHIC_REFERENCES
        if not db.lacking([f"{name}.model", f"{name}.res_id"])
    ]
    return {name: add_columns(db[name], legacy_columns) for name in table_names}


def _get_legacy_references(db: Snapshot) -> DataFrame:
    """Return the distinct folder references as (table_name, row_id, old_id)."""
    sources = [
        (name, table, "folder_id")
        for name, table in _get_polymorphic_tables(db).items()
    ]
    sources += [
        (name, db[name], column)
        for name, column in PLAIN_REFERENCES
        if not db.lacking([f"{name}.{column}"])
    ]
    references = [
        table.select(
            lit(name).alias("table_name"),
            expr("id AS row_id"),
            old_value(table, column).alias("old_id"),
        )
        for name, table, column in sources
    ]
    if not references:
        return create_literal_df(
            db.spark, [], "table_name string, row_id bigint, old_id bigint"
        )
    return union_all(references).where("old_id IS NOT NULL").distinct()


@job("folders", "doc_files")
def remap_folder_references(db: Snapshot) -> Outcome:
    """Remap foreign keys and polymorphic references from legacy folders to the documents that replace them.

    References to missing folders are left unchanged and reported. So are references to deleted files whose
    id is reassigned to a folder, since they would incorrectly resolve to that folder.
    """
    crosswalk = folder_crosswalk(db)
    tables = remap_foreign_keys(db, PLAIN_REFERENCES, crosswalk, keep_unmapped=True)
    for name, table in _get_polymorphic_tables(db).items():
        tables[name] = retarget_polymorphic(table, "folders", "doc_files", crosswalk)
    if CROSSWALK not in db:
        tables[CROSSWALK] = crosswalk

    references = materialize(_get_legacy_references(db.origin))
    report = lookup(
        references, crosswalk, {"source_id": "old_id"}, found="mapped"
    ).selectExpr(
        "table_name",
        "row_id",
        "old_id",
        "mapped",
        "IF(mapped, 'doc_files', 'folders') AS new_model",
        "ifnull(target_id, old_id) AS new_id",
    )
    unmapped = report.where("NOT mapped")
    findings = as_findings(
        unmapped,
        col("table_name"),
        "unknown_folder",
        "'folder ' || old_id",
        key="row_id",
    )
    return Outcome(
        report,
        tables,
        union_all([findings, *_find_colliding_references(db.origin, crosswalk)]),
    )


def _find_colliding_references(
    db: Snapshot, crosswalk: DataFrame
) -> Iterator[DataFrame]:
    for name, table in _get_polymorphic_tables(db).items():
        file_refs = table.where(
            f"model = 'doc_files' AND {legacy_column_name('folder_id')} IS NULL"
        ).select("id", "res_id")
        collisions = matching(file_refs, crosswalk, {"target_id": "res_id"}).distinct()
        yield as_findings(
            collisions, name, "id_taken_by_new_record", "'doc_files ' || res_id"
        )
