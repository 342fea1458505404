"""Audit the modules that an upgrade has renamed, merged or removed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, ifnull, isnotnull

from rowferry.frames import union_all
from rowferry.functions.basics import case_when
from rowferry.jobs.registry.modules import HANDOVER_ORDER, resolve_module_mappings
from rowferry.jobs.registry.release import get_module_names
from rowferry.jobs.tables import get_setup_records, with_model_names
from rowferry.operators.checks import summarize_checks
from rowferry.operators.findings import as_findings
from rowferry.operators.joins import flag_matches, lookup, matching, without
from rowferry.operators.registry import NAME_KEY, RECORD_KEY, get_referenced_records
from rowferry.operators.schema import legacy_column_name
from rowferry.sources.scratch import materialize
from rowferry.sources.snapshot import Outcome, Snapshot

ENTRY_OUTCOMES = ("carried", "replaced", "gone", "left_behind")


def audit_handover(new: Snapshot) -> Outcome:
    """Report the successor (`heir`) and registry entry outcomes for each installed module that was renamed or merged.

    An entry is `carried` if the successor has the same name for the same record, `replaced` if that name references a
    different record, and otherwise `gone`. Entries still under the original module are `left_behind`. A module has
    `passed` if no entry is `replaced` or `left_behind`, and its successor is not itself remapped and is installed,
    even if only under its former name.
    """
    old = new.origin
    modules = old["app_modules"]
    mapped_modules = modules.where(
        isnotnull("successor") & col("fate").isin(*HANDOVER_ORDER)
    )
    module_mappings = lookup(
        get_module_names(mapped_modules, "state = 'installed'"),
        resolve_module_mappings(modules),
        "module",
    )
    installed = modules.where("state = 'installed'").selectExpr(
        "explode(array(name, IF(fate = 'renamed', successor, NULL))) AS heir"
    )
    successors = module_mappings.selectExpr(
        "module", "ifnull(new_module, module) AS heir"
    )
    successors = materialize(
        flag_matches(
            successors,
            without(installed, mapped_modules, {"name": "heir"}),
            "heir",
            "heir_installed",
        )
    )

    entries = materialize(
        _classify_entries(
            old["external_ids"],
            _restore_source_references(new),
            successors.select("module", "heir"),
        )
    )
    counts = entries.groupBy("module").agg(
        *(count_if(col("fate") == outcome).alias(outcome) for outcome in ENTRY_OUTCOMES)
    )
    report = (
        lookup(successors, counts, "module")
        .fillna(0)
        .selectExpr(
            "module",
            "heir",
            *ENTRY_OUTCOMES,
            "heir_installed",
            "heir_installed AND replaced = 0 AND left_behind = 0 AS passed",
        )
    )

    removed_module_entries = matching(
        old["external_ids"], get_module_names(modules, "fate = 'removed'"), "module"
    )
    active_cron_jobs = matching(
        get_setup_records(new, "cron").where("active"),
        get_referenced_records(removed_module_entries),
        ["model", "id"],
    )
    invalid_entries = entries.where("fate IN ('replaced', 'left_behind')")
    findings = [
        as_findings(
            invalid_entries,
            "external_ids",
            expr("'entry_' || fate"),
            "module || '.' || name",
        ),
        as_findings(
            matching(new["app_modules"], mapped_modules, "name"),
            "app_modules",
            "module_still_listed",
            "name",
            "NULL",
        ),
        as_findings(
            successors.where("NOT heir_installed"),
            "app_modules",
            "heir_not_installed",
            "module",
            "NULL",
        ),
        as_findings(active_cron_jobs, "setup_records", "removed_action_still_active"),
    ]
    totals = summarize_checks(report.selectExpr("IF(passed, 'PASS', 'FAIL') AS result"))
    return Outcome(report, findings=union_all(findings), totals=totals)


def _classify_entries(
    source_registry: DataFrame, target_registry: DataFrame, successors: DataFrame
) -> DataFrame:
    """Return (id, module, name, fate) for the source and leftover target entries of the modules in `successors`."""
    entries = lookup(source_registry, successors, "module").where("heir IS NOT NULL")
    name_join_keys = {"module": "heir", "name": "name"}
    record_join_keys = name_join_keys | {name: name for name in RECORD_KEY}
    entries = lookup(
        entries,
        target_registry.select(*NAME_KEY, *RECORD_KEY).distinct(),
        record_join_keys,
        found="same",
        null_safe=True,
    )
    outcome = case_when([("same", "carried"), ("named", "replaced")], "gone")
    classified = flag_matches(entries, target_registry, name_join_keys, "named").select(
        "id", *NAME_KEY, outcome.alias("fate")
    )
    return classified.union(
        matching(target_registry, successors, "module").selectExpr(
            "id", *NAME_KEY, "'left_behind'"
        )
    )


def _restore_source_references(new: Snapshot) -> DataFrame:
    """Return the registry with source record keys, reverting model renames and the folder-to-document conversion."""
    registry = with_model_names(new, new["external_ids"], old=True)
    legacy_folder_column = legacy_column_name("folder_id")
    if legacy_folder_column not in registry.columns:
        return registry
    return registry.withColumns(
        {
            "model": expr(f"IF({legacy_folder_column} IS NULL, model, 'folders')"),
            "res_id": ifnull(legacy_folder_column, "res_id"),
        }
    )
