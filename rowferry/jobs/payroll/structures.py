"""Jobs for payroll configuration that the release drops but historical payslips still reference."""

from __future__ import annotations

from pyspark.sql.functions import col, expr, lit, when

from rowferry.jobs.framework import job
from rowferry.jobs.messaging.threads import find_orphaned_messages
from rowferry.jobs.registry.release import find_dropped_entries, get_obsolete_names
from rowferry.jobs.tables import RETIRED_RECORDS, get_setup_records
from rowferry.operators.joins import lookup, matching, upsert, without
from rowferry.operators.registry import (
    NAME_KEY,
    RECORD_KEY,
    get_referenced_records,
    pin_entries,
    lookup_record_ids,
)
from rowferry.operators.retirement import (
    cells,
    repoint,
    retain_referenced,
    retire_structures,
)
from rowferry.sources.scratch import materialize
from rowferry.sources.snapshot import Outcome, Snapshot

REPLACEMENT_TYPE = "payroll.type_regular"
STRUCTURE_MODELS = ("structure_type", "pay_structure", "salary_rule", "rule_category")

# Models referenced by payslip lines, and the corresponding foreign key columns.
HISTORY_MODELS = ("salary_rule", "rule_category", "input_type")
HISTORY_COLUMNS = ["salary_rule_id", "category_id", "input_type_id"]


@job("setup_records", "external_ids", "app_modules", "hr_contracts", "payslip_lines")
def retire_pay_structures(db: Snapshot) -> Outcome:
    """Archive dropped pay structures and all their rules, and remap their contracts to the replacement type.

    Archived records are also pinned and upserted into `retired_records`. This excludes them from both cleanup and
    obsolete record deletion, so historical payslips stay readable.
    """
    registry = db["external_ids"]
    contracts = db["hr_contracts"]
    obsolete_entries = matching(
        registry.where(col("model").isin(*STRUCTURE_MODELS)),
        get_obsolete_names(db["app_modules"]),
        NAME_KEY,
    )
    payroll_records = get_setup_records(db, *STRUCTURE_MODELS).select(
        "model", "id", "parent_id", "category_id", "active"
    )
    records = materialize(
        lookup(
            payroll_records,
            get_referenced_records(obsolete_entries),
            ["model", "id"],
            found="listed",
        )
    )
    structure_types, structures, rules, categories = (
        records.where(col("model") == model) for model in STRUCTURE_MODELS
    )
    used_rules = db["payslip_lines"].selectExpr("salary_rule_id AS id")
    retired = materialize(retire_structures(structures, rules, categories, used_rules))
    retired_types = structure_types.where("listed")
    replacement_id = lookup_record_ids(registry, REPLACEMENT_TYPE)[0]

    is_structure = col("model") == "pay_structure"
    affected_contracts = matching(contracts, retired_types, {"id": "structure_type_id"})
    report = retired.withColumn(
        "new_type_id", when(is_structure, replacement_id)
    ).union(
        affected_contracts.select(
            lit("hr_contracts"), "id", lit("repointed"), replacement_id
        )
    )
    is_archived = col("action") == "archived"
    setup_records = lookup(
        db["setup_records"], retired.drop("model"), "id"
    ).withColumns(
        {
            "active": when(is_archived, False).otherwise(col("active")),
            "parent_id": when(is_archived & is_structure, replacement_id).otherwise(
                col("parent_id")
            ),
        }
    )
    tables = {
        "setup_records": setup_records.drop("action"),
        "hr_contracts": repoint(
            contracts, "structure_type_id", retired_types, replacement_id
        ),
        "external_ids": pin_entries(
            registry, retired.withColumnRenamed("id", "res_id"), RECORD_KEY
        ),
        RETIRED_RECORDS: upsert(db.get(RETIRED_RECORDS), retired.drop("model"), ["id"]),
    }
    return Outcome(report, tables)


@job("setup_records", "external_ids", "app_modules", "payslip_lines")
def keep_used_payroll_records(db: Snapshot) -> Outcome:
    """Delete the rules, categories and input types that the release drops, unless they are still referenced.

    A record is retained if payslips or remaining configuration reference it, directly or transitively. It is pinned
    and, unless it is a category, archived, so that new payslips do not use it. References from messages do not
    prevent deletion; orphaned messages are reported.
    """
    source_db = db.origin
    payroll_entries = source_db["external_ids"].where(
        col("model").isin(*HISTORY_MODELS)
    )
    dropped_entries = materialize(
        find_dropped_entries(payroll_entries, source_db["app_modules"])
    )
    records = get_setup_records(source_db, *HISTORY_MODELS).select(
        "id", "model", "active"
    )
    candidates = matching(
        records, get_referenced_records(dropped_entries), ["model", "id"]
    )
    references = cells(source_db["setup_records"], ["parent_id", "category_id"])
    flagged_candidates = retain_referenced(
        candidates, references, cells(source_db["payslip_lines"], HISTORY_COLUMNS)
    )
    report = materialize(
        flagged_candidates.selectExpr(
            "id",
            "model",
            "kept",
            "IF(kept AND model != 'rule_category', false, active) AS active",
        )
    )

    retention_flags = report.selectExpr("id", "kept", "active AS kept_active")
    setup_records = lookup(db["setup_records"], retention_flags, "id").where(
        "kept IS NOT FALSE"
    )
    setup_records = setup_records.withColumn(
        "active", expr("IF(kept, kept_active, active)")
    )
    join_keys = {"model": "model", "id": "res_id"}
    registry = without(db["external_ids"], report.where("NOT kept"), join_keys)
    registry = pin_entries(
        registry, matching(dropped_entries, report.where("kept"), join_keys), ["id"]
    )
    tables = {
        "setup_records": setup_records.drop("kept", "kept_active"),
        "external_ids": registry,
    }
    messages = (
        db["messages"].where(col("model").isin(*HISTORY_MODELS))
        if "messages" in db
        else None
    )
    return Outcome(
        report, tables, find_orphaned_messages(messages, report.where("NOT kept"))
    )
