"""Jobs for revision histories, in which each message references its parent by UUID."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowferry.jobs.framework import job
from rowferry.operators.graphs import trace_roots
from rowferry.operators.joins import lookup
from rowferry.operators.remapping import link_parent_by_key
from rowferry.operators.schema import legacy_column_name, rename_columns
from rowferry.sources.scratch import materialize
from rowferry.sources.snapshot import Outcome, Snapshot

IS_REVISION = "kind = 'revision'"
COLUMN_RENAMES = {
    "uuid": "revision_uuid",
    "parent_uuid": legacy_column_name("parent_uuid"),
}


def _get_distinct_revisions(messages: DataFrame) -> DataFrame:
    revisions = rename_columns(messages, COLUMN_RENAMES).where(IS_REVISION)
    return revisions.select(
        "id", "model", "res_id", *COLUMN_RENAMES.values()
    ).distinct()


def _with_parent_ids(revisions: DataFrame) -> DataFrame:
    """Add `parent_id` to each revision. UUIDs are scoped to their record (`model`, `res_id`)."""
    return link_parent_by_key(
        revisions, *COLUMN_RENAMES.values(), ["model", "res_id"]
    ).drop("model", "res_id")


@job("messages", preview=True)
def link_revision_parents(db: Snapshot) -> Outcome:
    """Resolve each revision's parent UUID to the parent's id."""
    # Materialize the small revision subset: it is self-joined, and both the report and the table reuse the result.
    linked = materialize(
        _with_parent_ids(materialize(_get_distinct_revisions(db.origin["messages"])))
    )
    messages = rename_columns(db["messages"], COLUMN_RENAMES).drop("parent_id")
    return Outcome(
        linked,
        {
            "messages": lookup(
                messages, linked.select("id", "parent_id"), "id", where=IS_REVISION
            )
        },
    )


@job("messages", preview=True)
def trace_revision_chains(db: Snapshot) -> Outcome:
    """Find each revision's root and depth. Cyclic chains (`looped`) have no root and cannot be replayed."""
    lineage = trace_roots(
        _with_parent_ids(materialize(_get_distinct_revisions(db["messages"])))
    )
    return Outcome(
        lineage.selectExpr("id", "root_id", "depth", "root_id IS NULL AS looped")
    )
