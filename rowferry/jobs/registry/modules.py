"""Migrate modules that the release renames, merges, removes or requires."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rowferry.functions.basics import case_when
from rowferry.jobs.framework import job
from rowferry.jobs.registry.release import get_module_names
from rowferry.jobs.tables import replace_setup_records, get_setup_records
from rowferry.operators.findings import as_findings
from rowferry.operators.joins import lookup, matching, without
from rowferry.operators.links import explode_links
from rowferry.operators.registry import (
    merge_namespaces,
    patch_by_external_id,
    pin_entries,
    reconcile_with_manifest,
)
from rowferry.operators.retirement import find_exclusively_linked_owners
from rowferry.sources.scratch import materialize
from rowferry.sources.snapshot import Outcome, Snapshot

# A successor may itself be renamed, merged or removed. That change is followed only if it comes later in this order.
HANDOVER_ORDER = ("renamed", "merged", "removed")


def resolve_module_mappings(modules: DataFrame) -> DataFrame:
    """Return (module, new_module) for each module whose entries move to another module."""
    superseded_modules = modules.where("successor IS NOT NULL")
    mappings = superseded_modules.selectExpr("name AS module", "name AS new_module")
    for change_type in HANDOVER_ORDER:
        successors = superseded_modules.where(col("fate") == change_type).select(
            "name", "successor"
        )
        mappings = lookup(mappings, successors, {"name": "new_module"}).selectExpr(
            "module", "ifnull(successor, new_module) AS new_module"
        )
    return mappings.where("new_module != module")


def _report_name_conflicts(merged_df: DataFrame) -> DataFrame:
    detail = "module || '.' || name || ' belongs to entry ' || winner_id"
    return as_findings(
        merged_df.where("winner_id IS NOT NULL"), "external_ids", "name_clash", detail
    )


@job("external_ids", "app_modules", once=True)
def apply_module_map(db: Snapshot) -> Outcome:
    """Move the registry entries of renamed, merged and removed modules to their successors.

    Record ids are preserved, so the successor's data updates the records instead of creating duplicates. Mappings
    are resolved on the module list first, so the registry is joined only once. On a name conflict, the
    lower-priority entry is dropped and reported.
    """
    registry = db["external_ids"]
    modules = db["app_modules"]
    mappings = resolve_module_mappings(modules)
    merged_df = materialize(merge_namespaces(registry, mappings))
    outcome = case_when(
        [("winner_id IS NOT NULL", "clash"), ("module != old_module", "moved")], "kept"
    )
    return Outcome(
        merged_df.select(
            "id",
            "old_module",
            "module",
            "name",
            "model",
            "res_id",
            outcome.alias("outcome"),
            "winner_id",
        ),
        tables={
            "external_ids": merged_df.where("winner_id IS NULL").select(
                *registry.columns
            ),
            "app_modules": without(modules, mappings, {"module": "name"}),
        },
        findings=_report_name_conflicts(merged_df),
    )


@job("app_modules", "external_ids")
def reconcile_module_list(db: Snapshot) -> Outcome:
    """Reconcile the database's module list with the release manifest.

    Reverts renames whose target is not in the release, disables modules without code so they are not installed as
    dependencies, and queues required modules. Reverting a rename also moves the module's registry entries.
    """
    registry = db["external_ids"]
    modules = db["app_modules"]
    inventory = modules.where("state IS NOT NULL").select(
        "name", "state", "author", "former_name"
    )
    manifest = modules.selectExpr(
        "name", "installable", "required", "release_author AS author"
    )
    reconciled_df = materialize(reconcile_with_manifest(inventory, manifest))

    reverted_renames = reconciled_df.where("restored").selectExpr(
        "name AS module", "new_name AS new_module"
    )
    moved_counts = matching(
        registry.groupBy("module").count(), reverted_renames, "module"
    )
    report = lookup(reconciled_df, moved_counts, {"module": "name"}).selectExpr(
        *reconciled_df.columns, "ifnull(count, 0) AS moved_entries"
    )

    # A restored module reuses the release's row for its former name.
    updated_modules = lookup(
        without(modules, reverted_renames, {"module": "name"}),
        reconciled_df.drop("name"),
        {"new_name": "name"},
    )
    updated_modules = updated_modules.withColumns(
        {
            "state": col("new_state"),
            "author": expr("IF(restored, release_author, author)"),
        }
    )
    merged_df = merge_namespaces(registry, reverted_renames)
    return Outcome(
        report,
        tables={
            "app_modules": updated_modules.select(*modules.columns),
            "external_ids": merged_df.where("winner_id IS NULL").select(
                *registry.columns
            ),
        },
        findings=_report_name_conflicts(merged_df),
    )


@job("app_modules", "external_ids", "setup_records", preview=True)
def release_removed_module_records(db: Snapshot) -> Outcome:
    """Archive the scheduled actions of removed modules, and unpin access rules linked only to their groups.

    Run this before merging the modules. Otherwise, their actions would call code that no longer exists, and
    pinned rules would block the deletion of their groups.
    """
    removed_modules = get_module_names(db["app_modules"], "fate = 'removed'")
    entries = matching(db["external_ids"], removed_modules, "module")
    groups = entries.where("model = 'access_group'").selectExpr("res_id AS id")
    orphaned_rules = find_exclusively_linked_owners(
        explode_links(get_setup_records(db, "access_rule"), "link_ids"), groups
    )

    records = get_setup_records(db, "cron", "access_rule").select(
        "model", "id", "active"
    )
    candidates = lookup(
        entries.where("model IN ('cron', 'access_rule')"),
        records,
        {"model": "model", "id": "res_id"},
    )
    candidates = lookup(candidates, orphaned_rules, {"id": "res_id"}, found="orphaned")
    should_archive = "model = 'cron' AND active"
    should_unpin = "model = 'access_rule' AND noupdate AND orphaned"
    action = case_when(
        [(should_archive, "archived"), (should_unpin, "released")], "none"
    )
    report = candidates.withColumn("action", action).selectExpr(
        "id",
        "model",
        "res_id",
        "action",
        "IF(action = 'released', false, noupdate) AS noupdate",
        "IF(action = 'archived', false, active) AS active",
    )

    archive_patches = removed_modules.selectExpr(
        "module", "true AS expected", "false AS value"
    )
    cron_records = patch_by_external_id(
        get_setup_records(db, "cron"),
        db["external_ids"],
        "cron",
        "active",
        archive_patches,
    )
    tables = {
        "setup_records": replace_setup_records(db, "cron", cron_records),
        "external_ids": pin_entries(
            db["external_ids"],
            report.where("action = 'released'"),
            ["id"],
            pinned=False,
        ),
    }
    return Outcome(report, tables)
