"""Migrate tags and other many-to-many relationships of documents and folders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, size, when

from rowferry.frames import create_literal_df, union_all
from rowferry.functions.collections import normalize_ids, format_sorted_ids
from rowferry.functions.ordering import archived_last
from rowferry.jobs.framework import job
from rowferry.jobs.tables import get_setup_records
from rowferry.operators import links
from rowferry.operators.backfill import backfill_from_parent
from rowferry.operators.findings import as_findings
from rowferry.operators.names import dedupe_names
from rowferry.sources.scratch import materialize
from rowferry.sources.snapshot import Outcome, Snapshot


@job("setup_records", once=True)
def dedupe_tag_names(db: Snapshot) -> Outcome:
    """Number duplicate tag names in every language, since names must be unique once facets are removed.

    Tags whose new name still collides with another tag's are reported.
    """
    tags = materialize(dedupe_names(get_setup_records(db, "tag"), "name"))
    renamed = tags.where("copy_no > 1").selectExpr(
        "id", "to_json(map_from_entries(texts)) AS name"
    )
    setup_records = backfill_from_parent(
        db["setup_records"], renamed, "id", {"name": "name"}, overwrite=True
    )
    return Outcome(
        tags.selectExpr("id", "inline(texts) AS (lang, name)", "copy_no", "collides"),
        tables={"setup_records": setup_records},
        findings=as_findings(
            tags.where("collides"), "setup_records", "tag_name_collides"
        ),
    )


@job("doc_files", "setup_records", preview=True)
def collapse_to_preferred_tag(db: Snapshot) -> Outcome:
    """Backfill each file's missing main tag with its first tag, preferring unarchived tags, and report the selection."""
    files = db["doc_files"]
    tagged = links.collapse_to_preferred(
        files,
        links.explode_links(files, "tag_ids"),
        get_setup_records(db, "tag"),
        [archived_last(), "id"],
        "main_tag_id",
        "candidates",
    )
    candidate_ids = when(size("candidates") > 1, format_sorted_ids("candidates")).alias(
        "candidate_ids"
    )
    return Outcome(
        tagged.select("id", "main_tag_id", candidate_ids),
        {"doc_files": tagged.drop("candidates")},
    )


@job("doc_files", preview=True)
def column_to_links(db: Snapshot, mode: str = "merge") -> Outcome:
    """Add each file's main tag to its tags, either always (`merge`) or only if it has no tags (`if_none`).

    The table is updated using `mode`. The report shows the resulting links for both modes for comparison.
    """
    results = {
        link_mode.value: links.column_to_links(
            db["doc_files"], "main_tag_id", "tag_ids", link_mode, "gained"
        )
        for link_mode in links.LinkMode
    }
    final_links = union_all(
        files.select(
            lit(name).alias("mode"),
            "id",
            explode(normalize_ids("tag_ids")).alias("tag_id"),
            "gained",
            "main_tag_id",
        )
        for name, files in results.items()
    )
    report = final_links.selectExpr(
        "mode", "id AS file_id", "tag_id", "gained AND tag_id = main_tag_id AS added"
    )
    return Outcome(report, {"doc_files": results[mode].drop("gained")})


@job()
def merge_link_tables(db: Snapshot) -> Outcome:
    """Merge each folder's write groups into `folder_read_groups`, so that write access implies read access."""

    def get_group_links(column: str) -> DataFrame:
        if db.lacking([f"folders.{column}"]):
            return create_literal_df(db.spark, [], "folder_id bigint, group_id bigint")
        return links.explode_links(db["folders"], column).toDF("folder_id", "group_id")

    read_groups = (
        db["folder_read_groups"]
        if "folder_read_groups" in db
        else get_group_links("read_group_ids")
    )
    merged = materialize(
        links.copy_pairs(get_group_links("write_group_ids"), read_groups)
    )
    return Outcome(
        merged,
        tables={"folder_read_groups": merged.drop("added")},
        totals=merged.selectExpr("count_if(added) AS added"),
    )
