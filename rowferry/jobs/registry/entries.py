"""Rename, move and remove registry entries without modifying the records they reference."""

from __future__ import annotations

from pyspark.sql.functions import col

from rowferry.jobs.framework import job
from rowferry.jobs.registry.release import (
    get_module_names,
    get_obsolete_names,
    get_shipped_names,
)
from rowferry.operators import registry as entries
from rowferry.operators.audits import diff_snapshots
from rowferry.operators.columns import recode_values
from rowferry.operators.findings import as_findings
from rowferry.operators.joins import deduplicate_by_key, matching, without
from rowferry.operators.registry import NAME_KEY
from rowferry.sources.scratch import materialize
from rowferry.sources.snapshot import Outcome, Snapshot

ENTRY_REPORT_COLUMNS = ["id", "module", "name", "model", "res_id", "outcome"]

RETIRED_MODELS = ("facet", "share_links", "workflow_rules")

# Payroll history may still reference these models, so `keep_used_payroll_records` handles them instead.
CLEANUP_EXEMPT_MODELS = ("salary_rule", "rule_category", "input_type")


@job("external_ids", "app_modules", once=True)
def rename_external_ids(db: Snapshot) -> Outcome:
    """Rename external ids to match the release, so that it updates the existing records.

    If the new name already exists, the old entry is dropped and reported.
    """
    registry = db["external_ids"]
    exploded_df = db["app_modules"].selectExpr(
        "name AS module", "posexplode(renames) AS (place, wish)"
    )
    renames = exploded_df.selectExpr(
        "module", "wish.old_name AS name", "wish.new_module", "wish.new_name", "place"
    )
    renamed_entries = entries.rename_external_ids(
        registry, deduplicate_by_key(renames.dropna(), NAME_KEY, ["place"])
    )
    rename_results = materialize(
        recode_values(renamed_entries, "outcome", {"blocked": "dropped"})
    )
    dropped_entries = rename_results.where("outcome = 'dropped'")
    return Outcome(
        rename_results.select(*ENTRY_REPORT_COLUMNS),
        tables={
            "external_ids": rename_results.where("outcome != 'dropped'").select(
                *registry.columns
            )
        },
        findings=as_findings(
            dropped_entries, "external_ids", "new_name_taken", "module || '.' || name"
        ),
    )


@job("external_ids", preview=True)
def move_external_ids(
    db: Snapshot,
    old_module: str = "geo_services",
    new_module: str = "geo",
    model: str = "cities",
) -> Outcome:
    """Move a model's entries to another module, skipping names that already exist in the target module."""
    move_results = entries.move_external_ids(
        db["external_ids"], old_module, new_module, model
    )
    report = recode_values(move_results, "outcome", {"renamed": "moved"}).select(
        *ENTRY_REPORT_COLUMNS
    )
    return Outcome(report, {"external_ids": move_results.drop("outcome")})


@job("external_ids", "app_modules", preview=True)
def unregister_retired_records(db: Snapshot) -> Outcome:
    """Remove the entries for retired models and obsolete tags, so that cleanup does not delete their records."""
    obsolete_names = get_obsolete_names(db["app_modules"])
    remaining_entries = entries.unregister(
        db["external_ids"], obsolete_names, RETIRED_MODELS, where="model = 'tag'"
    )
    return Outcome(
        remaining_entries.select("id", *NAME_KEY, "model", "res_id", "noupdate"),
        {"external_ids": remaining_entries},
    )


@job("external_ids", "app_modules")
def clean_up_registry(db: Snapshot) -> Outcome:
    """Remove and report unpinned entries that their installable module no longer ships."""
    registry = db["external_ids"]
    modules = db.origin["app_modules"]
    unpinned_df = registry.where("noupdate IS NOT TRUE").where(
        ~col("model").isin(*CLEANUP_EXEMPT_MODELS)
    )
    stale_df = without(
        matching(unpinned_df, get_module_names(modules, "installable"), "module"),
        get_shipped_names(modules),
        NAME_KEY,
    )
    return Outcome(
        stale_df.select("id", *NAME_KEY, "model", "res_id"),
        {"external_ids": without(registry, stale_df, "id")},
    )


@job("external_ids", "app_modules", preview=True)
def diff_registry_with_release(db: Snapshot) -> Outcome:
    """Report the external ids that the release adds to or removes from installed modules."""
    installed_modules = db["app_modules"].where("state = 'installed'")
    current_entries = matching(
        db["external_ids"], installed_modules, {"name": "module"}
    )
    return Outcome(
        diff_snapshots(current_entries, get_shipped_names(installed_modules), NAME_KEY)
    )
