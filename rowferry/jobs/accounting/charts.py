"""Migrate charts of accounts whose new version reuses a legacy account group's external id for an account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, regexp_extract, to_json

from rowferry.frames import create_literal_df, union_all
from rowferry.functions.basics import case_when
from rowferry.functions.references import ID_PATTERN
from rowferry.functions.translations import to_translation_map
from rowferry.jobs.framework import job
from rowferry.operators.columns import recode_values
from rowferry.operators.findings import as_findings
from rowferry.operators.joins import (
    deduplicate_by_key,
    fan_out_join,
    flag_matches,
    lookup,
    matching,
)
from rowferry.operators.numbering import allocate_ids
from rowferry.operators.registry import quarantine_external_ids, register
from rowferry.operators.schema import LEGACY_PREFIX
from rowferry.sources import catalog
from rowferry.sources.scratch import materialize
from rowferry.sources.snapshot import Outcome, Snapshot

# Used as both the table name and the model name.
ACCOUNTS = "accounts"
GROUP_MODEL = "account_groups"

# Chart records are registered under this module as `<company id>_<template id>`.
CHART_MODULE = "ledger"
GROUP_NAME = f"({ID_PATTERN})_(grp[0-9]+)"
QUARANTINED_NAME = rf"\A{LEGACY_PREFIX}{GROUP_NAME}\z"

QUARANTINED_COMPANIES = "quarantined_companies"


@job("external_ids")
def quarantine_chart_ids(db: Snapshot) -> Outcome:
    """Prefix the account group external ids that the new charts reuse for accounts.

    Also writes the affected companies, including those from earlier runs, to `quarantined_companies`. If the prefixed
    name already exists, the entry is left unchanged and reported.
    """
    is_chart_entry = col("module") == CHART_MODULE
    entries = db["external_ids"].where(is_chart_entry)
    renamed = materialize(
        quarantine_external_ids(
            entries, CHART_MODULE, GROUP_MODEL, GROUP_NAME, LEGACY_PREFIX
        )
    )

    groups = renamed.where(col("model") == GROUP_MODEL)
    affected_groups = groups.where(
        col("name").rlike(QUARANTINED_NAME) | (col("outcome") == "blocked")
    )
    report = recode_values(
        affected_groups, "outcome", {"renamed": "quarantined", "kept": "earlier"}
    ).select(
        "id",
        "name",
        "outcome",
        regexp_extract("name", QUARANTINED_NAME, 1)
        .try_cast("bigint")
        .alias("company_id"),
    )
    tables = {
        "external_ids": db["external_ids"]
        .where(~is_chart_entry)
        .unionByName(renamed.drop("outcome")),
        QUARANTINED_COMPANIES: report.select("company_id").dropna().distinct(),
    }
    blocked = report.where("outcome = 'blocked'")
    return Outcome(
        report, tables, as_findings(blocked, "external_ids", "chart_id_blocked", "name")
    )


@job("external_ids", "companies", "setup_records", "chart_templates")
def load_chart_accounts(db: Snapshot) -> Outcome:
    """Load the accounts required by the new chart for each company with quarantined chart ids.

    Conflicting ids are quarantined first, unless an earlier job did so. An account whose external id is still `taken`
    is skipped. Otherwise the id is `linked` to the company's lowest-id account with the template's code, which keeps
    its name, or an account is `created` in `accounts` with all translations of the template's name. In both cases the
    external id is registered and pinned.
    """
    quarantine_result = _ensure_chart_ids_quarantined(db)
    db = db.after(quarantine_result)
    expected = materialize(get_expected_accounts(db))
    registry = db["external_ids"]
    used_ids = [
        db[name].select("id") for name in ("setup_records", ACCOUNTS) if name in db
    ]
    used_ids.append(registry.where(col("model") == ACCOUNTS).select("res_id"))
    created = allocate_ids(
        expected.where("outcome = 'created'"),
        ["company_id", "template_id"],
        "new_id",
        *used_ids,
    )
    resolved = union_all([expected.where("outcome != 'created'").drop("name"), created])

    name = to_json(to_translation_map("name")).alias("name")
    new_accounts = created.select(expr("new_id AS id"), "company_id", "code", name)
    new_entries = resolved.where("outcome != 'taken'").selectExpr(
        f"'{CHART_MODULE}' AS module",
        "entry AS name",
        f"'{ACCOUNTS}' AS model",
        "ifnull(linked_id, new_id) AS res_id",
    )
    tables = {
        ACCOUNTS: union_all([db.get(ACCOUNTS), new_accounts]),
        "external_ids": register(registry, new_entries),
    }
    report = resolved.select(
        "company_id", "template_id", "outcome", "code", "linked_id", "new_id", "name"
    )
    return Outcome(
        report, {**quarantine_result.tables, **tables}, quarantine_result.findings
    )


def get_expected_accounts(db: Snapshot) -> DataFrame:
    """Return the `entry` name, `outcome` and `linked_id` for each quarantined company and template in its chart."""
    db = db.after(_ensure_chart_ids_quarantined(db))
    charts = db["companies"].selectExpr("id AS company_id", "chart_template")
    valid_templates = db["chart_templates"].dropna(subset=["template_id", "code"])
    templates = deduplicate_by_key(
        valid_templates, ["chart_template", "template_id"], ["code", "name"]
    )
    expected = fan_out_join(
        matching(charts, db[QUARANTINED_COMPANIES], "company_id"),
        templates,
        "chart_template",
    )
    expected = expected.withColumn("entry", expr("company_id || '_' || template_id"))

    entries = db["external_ids"].where(col("module") == CHART_MODULE)
    min_account_ids = (
        get_existing_accounts(db)
        .groupBy("company_id", "code")
        .agg(expr("min(id) AS linked_id"))
    )
    joined = lookup(
        flag_matches(expected, entries, {"name": "entry"}, "taken"),
        min_account_ids,
        ["company_id", "code"],
    )
    outcome = case_when(
        [("taken", "taken"), ("linked_id IS NULL", "created")], "linked"
    )
    return joined.withColumns(
        {"outcome": outcome, "linked_id": expr("IF(taken, NULL, linked_id)")}
    ).drop("taken")


def get_existing_accounts(db: Snapshot) -> DataFrame:
    """Return the accounts table, or an empty DataFrame if the snapshot has none."""
    return (
        db[ACCOUNTS]
        if ACCOUNTS in db
        else create_literal_df(db.spark, [], catalog.ACCOUNTS.columns)
    )


def _ensure_chart_ids_quarantined(db: Snapshot) -> Outcome:
    return (
        Outcome() if QUARANTINED_COMPANIES in db else quarantine_chart_ids.transform(db)
    )
