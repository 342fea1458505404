"""Jobs over the whole message log. The log is exported in overlapping batches, so it may contain duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, size

from rowferry.functions.collections import normalize_ids, format_sorted_ids
from rowferry.jobs.framework import job
from rowferry.operators.children import last_matching_event
from rowferry.operators.findings import as_findings
from rowferry.operators.joins import matching
from rowferry.operators.links import (
    fan_out_content,
    explode_links,
    fill_from_linked_min,
)
from rowferry.operators.remapping import retarget_polymorphic
from rowferry.operators.retirement import Dependency, cascade_delete
from rowferry.sources.scratch import materialize
from rowferry.sources.snapshot import Outcome, Snapshot

NETWORKS = ("facebook", "instagram", "linkedin", "twitter")

# Circular dependency: deletes cascade from a file to its messages, and from a file's last reply to the file.
FILE_DEPENDENCIES = (
    Dependency("messages", "res_id", "doc_files", "model = 'doc_files'"),
    Dependency("doc_files", "last_reply_id", "messages"),
    Dependency("attachments", "res_id", "doc_files", "res_model = 'doc_files'"),
    Dependency("external_ids", "res_id", "doc_files", "model = 'doc_files'"),
)


def find_orphaned_messages(
    messages: DataFrame | None, deleted: DataFrame
) -> DataFrame | None:
    """Return a finding for each message that references one of the `deleted` records (model, id)."""
    if messages is None:
        return None
    orphaned = matching(
        messages.select("id", "model", "res_id"),
        deleted,
        {"model": "model", "id": "res_id"},
    )
    return as_findings(
        orphaned.distinct(), "messages", "record_deleted", "model || ' ' || res_id"
    )


@job("messages", "hr_contracts", preview=True)
def retarget_tax_activities(db: Snapshot) -> Outcome:
    """Reassign tax activities from a contract to its employee, as the new version expects."""
    employees = db["hr_contracts"].selectExpr(
        "id AS source_id", "employee_id AS target_id"
    )
    messages = retarget_polymorphic(
        db["messages"],
        "hr_contracts",
        "partners",
        employees,
        where="kind = 'tax_activity'",
        mark="moved",
    )
    return Outcome(
        messages.select("id", "model", "res_id", "moved").distinct(),
        {"messages": messages.drop("moved")},
    )


@job("messages", "attachments", preview=True)
def fill_company_from_attachments(db: Snapshot) -> Outcome:
    """Backfill a message's null `company_id` with the minimum `company_id` of its attachments."""
    attachment_links = explode_links(
        db["messages"].where("company_id IS NULL"), "attachment_ids"
    )

    def backfill_company(messages: DataFrame) -> DataFrame:
        return fill_from_linked_min(
            messages,
            attachment_links,
            db["attachments"],
            "company_id",
            "company_id",
            mark="filled",
        )

    deduplicated = db["messages"].select("id", "company_id").dropDuplicates(["id"])
    return Outcome(
        backfill_company(deduplicated),
        {"messages": backfill_company(db["messages"]).drop("filled")},
    )


@job("doc_files", "messages", preview=True)
def last_customer_message(db: Snapshot) -> Outcome:
    """Set each chat's `last_reply_id` to its partner's latest message, which starts the reply window."""
    files = last_matching_event(
        db["doc_files"],
        db["messages"].where("model = 'doc_files'"),
        {"res_id": "id", "author_id": "partner_id"},
        "last_reply_id",
        where="channel = 'chat'",
        mark="filled",
    )
    return Outcome(
        files.select("id", "last_reply_id", "filled"),
        {"doc_files": files.drop("filled")},
    )


@job("messages")
def fan_out_social_posts(db: Snapshot) -> Outcome:
    """Fan out each shared post to one copy per network, in `social_posts` and `social_post_images`.

    A rerun inserts new posts and images, and preserves per-network edits to existing messages.
    """
    raw_posts = db["messages"].where("kind = 'post'")
    posts = raw_posts.select(
        expr("id AS post_id"),
        expr("body AS message"),
        normalize_ids("attachment_ids").alias("images"),
    )
    posts = materialize(posts.dropDuplicates(["post_id"]))
    network_posts, network_images = fan_out_content(
        posts.drop("images"),
        posts.selectExpr("post_id", "explode(images) AS attachment_id"),
        "post_id",
        "network",
        NETWORKS,
        db.get("social_posts"),
        db.get("social_post_images"),
    )
    report = posts.select(
        "post_id",
        explode(lit(list(NETWORKS))).alias("network"),
        "message",
        size("images").cast("bigint").alias("image_count"),
        format_sorted_ids("images").alias("image_ids"),
    )
    return Outcome(
        report, {"social_posts": network_posts, "social_post_images": network_images}
    )


@job("messages", "doc_files")
def remove_retired_posts(
    db: Snapshot,
    kind: str = "post",
    dependencies: Sequence[Sequence[str]] = FILE_DEPENDENCIES,
) -> Outcome:
    """Delete messages of a retired `kind` and the files they reference, cascading to all dependent rows.

    Each entry in `dependencies` is (table, column, parent table) with an optional condition; entries for missing
    tables are skipped. The report lists every deleted row once. Run this instead of `fan_out_social_posts` when
    posts should be discarded rather than migrated.
    """
    retired_messages = db["messages"].where(col("kind") == kind)
    roots = {
        "messages": retired_messages.select("id"),
        "doc_files": retired_messages.where("model = 'doc_files'").selectExpr(
            "res_id AS id"
        ),
    }
    declared_deps = [Dependency(*spec) for spec in dependencies]
    applicable_deps = [
        dep for dep in declared_deps if not db.lacking([dep.table, dep.parent])
    ]
    remaining_tables, deleted_rows = cascade_delete(db, roots, applicable_deps)
    return Outcome(deleted_rows, remaining_tables)
