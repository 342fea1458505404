"""Upgrade plans for areas with interdependent jobs. Each plan is chained in memory and committed as a unit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rowferry.frames import union_all
from rowferry.functions.basics import case_when
from rowferry.jobs.accounting.accounts import (
    assign_deferred_accounts,
    route_analytic_accounts,
)
from rowferry.jobs.accounting.charts import load_chart_accounts, quarantine_chart_ids
from rowferry.jobs.accounting.reports import (
    assign_tax_reports,
    migrate_report_lines,
    seed_tax_tags,
)
from rowferry.jobs.framework import job
from rowferry.jobs.messaging.threads import retarget_tax_activities
from rowferry.jobs.payroll.contracts import rescale_contract_amounts
from rowferry.jobs.payroll.employees import (
    move_contract_fields_to_employees,
    split_tax_treatment,
)
from rowferry.jobs.payroll.structures import (
    HISTORY_MODELS,
    keep_used_payroll_records,
    retire_pay_structures,
)
from rowferry.jobs.registry.entries import (
    clean_up_registry,
    rename_external_ids,
    unregister_retired_records,
)
from rowferry.jobs.registry.modules import (
    apply_module_map,
    release_removed_module_records,
)
from rowferry.jobs.registry.release import get_module_names, get_shipped_names
from rowferry.jobs.tables import (
    RETIRED_RECORDS,
    replace_setup_records,
    get_setup_records,
)
from rowferry.operators.findings import as_findings
from rowferry.operators.joins import flag_matches, lookup, matching, without
from rowferry.operators.links import explode_links, remove_links
from rowferry.operators.registry import NAME_KEY, get_referenced_records
from rowferry.plans.runner import apply_jobs
from rowferry.sources.scratch import materialize
from rowferry.sources.snapshot import Outcome, Snapshot

# Models whose records run automatically or grant permissions, so they must be deleted along with their module.
BEHAVIOR_MODELS = ("cron", "access_rule", "access_group")

# Order matters: IDs are freed before they are assigned to accounts, tags are seeded from the pre-migration report
# line codes, and lines get their default account before accounts are routed.
ACCOUNTING_JOBS = (
    quarantine_chart_ids,
    load_chart_accounts,
    seed_tax_tags,
    migrate_report_lines,
    assign_tax_reports,
    retarget_tax_activities,
    assign_deferred_accounts,
    route_analytic_accounts,
)


@job("external_ids", "app_modules", once=True)
def upgrade_registry(db: Snapshot) -> Outcome:
    """Run the full registry upgrade and report which step, if any, removed each entry.

    The cleanup uses the stored module list, because an entry can end up in a module whose records were reassigned.
    """
    updated_db, (_, rename_result, mapping_result, cleanup_result) = apply_jobs(
        db.deciding_on(db),
        unregister_retired_records,
        rename_external_ids,
        apply_module_map,
        clean_up_registry,
    )
    registry = updated_db["external_ids"]
    entry_outcomes = union_all(
        [
            registry.selectExpr("id", "'stays' AS fate", "module", "name"),
            rename_result.report.where("outcome = 'dropped'").selectExpr(
                "id", "outcome AS fate"
            ),
            mapping_result.report.where("outcome = 'clash'").selectExpr(
                "id", "outcome AS fate"
            ),
            cleanup_result.report.selectExpr("id", "'cleaned' AS fate"),
        ]
    )
    report = (
        db["external_ids"]
        .select("id")
        .join(entry_outcomes, "id", "left")
        .fillna({"fate": "unregistered"})
    )
    return Outcome(
        report,
        {"external_ids": registry},
        rename_result.findings.union(mapping_result.findings),
    )


@job(
    "setup_records",
    "external_ids",
    "app_modules",
    "hr_contracts",
    "payslip_lines",
    "partners",
    once=True,
)
def upgrade_payroll(db: Snapshot) -> Outcome:
    """Run the payroll upgrade jobs in dependency order and report the outcome for each configuration record.

    Tax fields are derived before contract types change, and the retirement step pins records before the cleanup
    selects deletion candidates. Payslip history is read but never modified.
    """
    updated_db, (*_, retirement_result, retention_result) = apply_jobs(
        db,
        rescale_contract_amounts,
        move_contract_fields_to_employees,
        split_tax_treatment,
        retire_pay_structures,
        keep_used_payroll_records,
    )
    retired_ids = retirement_result.report.where("action != 'repointed'").select("id")
    records = lookup(
        get_setup_records(db, "pay_structure", *HISTORY_MODELS).select("id", "model"),
        retired_ids,
        "id",
        found="retired",
    )
    records = lookup(records, retention_result.report.select("id", "kept"), "id")
    records = lookup(
        records, updated_db["setup_records"].select("id", "parent_id", "active"), "id"
    )
    outcome = case_when(
        [("retired", "retired"), ("kept", "kept"), (~col("kept"), "deleted")],
        "unchanged",
    )
    changed_tables = (
        "partners",
        "hr_contracts",
        "setup_records",
        "external_ids",
        RETIRED_RECORDS,
    )
    return Outcome(
        records.select("id", "model", outcome.alias("fate"), "parent_id", "active"),
        tables={name: updated_db[name] for name in changed_tables},
    )


@job(
    *dict.fromkeys(table for step in ACCOUNTING_JOBS for table in step.needs), once=True
)
def upgrade_accounting(db: Snapshot) -> Outcome:
    """Run the accounting upgrade jobs in dependency order and report the outcome for each account in the new charts.

    The source provides the new charts in `chart_templates` and the companies' existing `accounts`, if any.
    """
    updated_db, results = apply_jobs(db, *ACCOUNTING_JOBS)
    return Outcome(
        results[ACCOUNTING_JOBS.index(load_chart_accounts)].report,
        tables={name: updated_db[name] for result in results for name in result.tables},
        findings=union_all(result.findings for result in results),
    )


@job("app_modules", "external_ids", "setup_records", "partners", once=True)
def retire_removed_modules(db: Snapshot) -> Outcome:
    """Reassign the records of removed modules, then delete their scheduled actions, access rules and groups.

    A record is `kept` if it is pinned or its new module still provides it. A group referenced by a remaining rule is
    `blocked` and reported, because deleting it would change the rule's meaning. Deleted groups are removed from
    their members' group lists and from the links of the groups that implied them.
    """
    updated_db, (_, mapping_result) = apply_jobs(
        db, release_removed_module_records, apply_module_map
    )
    removed_module_entries = matching(
        db["external_ids"],
        get_module_names(db["app_modules"], "fate = 'removed'"),
        "module",
    )
    records = matching(
        get_setup_records(updated_db, *BEHAVIOR_MODELS),
        get_referenced_records(removed_module_entries),
        ["model", "id"],
    )
    removable_keys = _find_removable_records(
        updated_db["external_ids"], removed_module_entries, db["app_modules"]
    )
    records = materialize(
        lookup(
            records.select("id", "model", "active"),
            removable_keys,
            ["model", "id"],
            found="due",
        )
    )

    remaining_rule_links = explode_links(
        without(get_setup_records(db, "access_rule"), records.where("due"), "id"),
        "link_ids",
    )
    member_counts = (
        explode_links(db["partners"], "group_ids").groupBy("item_id").count()
    )
    enriched_records = lookup(
        flag_matches(records, remaining_rule_links, {"item_id": "id"}, "needed"),
        member_counts,
        {"item_id": "id"},
    )
    outcome = case_when(
        [("NOT due", "kept"), ("model = 'access_group' AND needed", "blocked")],
        "deleted",
    )
    report = materialize(
        enriched_records.withColumn("outcome", outcome).selectExpr(
            "id",
            "model",
            "outcome",
            "IF(outcome = 'deleted', NULL, active) AS active",
            "IF(outcome = 'deleted' AND model = 'access_group', ifnull(count, 0), 0) AS members_lost",
        )
    )

    deleted_records = report.where("outcome = 'deleted'")
    deleted_groups = deleted_records.where("model = 'access_group'")
    updated_db = updated_db.replacing(
        {"setup_records": without(updated_db["setup_records"], deleted_records, "id")}
    )
    remaining_groups = remove_links(
        get_setup_records(updated_db, "access_group"), "link_ids", deleted_groups
    )
    tables = {
        "setup_records": replace_setup_records(
            updated_db, "access_group", remaining_groups
        ),
        "external_ids": without(
            updated_db["external_ids"],
            deleted_records,
            {"model": "model", "id": "res_id"},
        ),
        "partners": remove_links(db["partners"], "group_ids", deleted_groups),
        "app_modules": updated_db["app_modules"],
    }
    blocked_findings = as_findings(
        report.where("outcome = 'blocked'"), "setup_records", "group_still_in_a_rule"
    )
    return Outcome(report, tables, blocked_findings.union(mapping_result.findings))


def _find_removable_records(
    registry: DataFrame, removed_module_entries: DataFrame, modules: DataFrame
) -> DataFrame:
    """Return the (model, id) keys whose entries all came from removed modules and are neither pinned nor shipped."""
    entries = registry.where(col("model").isin(*BEHAVIOR_MODELS))
    entries = lookup(
        entries, removed_module_entries.select("id"), "id", found="orphaned"
    )
    entries = lookup(entries, get_shipped_names(modules), NAME_KEY, found="shipped")
    is_stale = expr(
        "bool_and(orphaned AND noupdate IS NOT TRUE AND NOT shipped) AS stale"
    )
    return (
        entries.groupBy("model", expr("res_id AS id"))
        .agg(is_stale)
        .where("stale")
        .drop("stale")
    )
