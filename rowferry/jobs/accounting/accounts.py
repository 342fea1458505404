"""Route payslip line accounts by analytic plan and backfill default accounts."""

from __future__ import annotations

from pyspark.sql.functions import col, concat, expr, isnotnull, isnull

from rowferry.functions.basics import is_null_or_zero
from rowferry.jobs.accounting.charts import CHART_MODULE
from rowferry.jobs.framework import job
from rowferry.jobs.tables import get_setup_records
from rowferry.operators.backfill import route_by_dimension
from rowferry.operators.columns import recode_expr
from rowferry.operators.findings import as_findings
from rowferry.operators.joins import lookup, matching
from rowferry.operators.registry import assign_by_external_id
from rowferry.operators.schema import legacy_column_name, preserve_legacy_columns
from rowferry.sources.scratch import materialize
from rowferry.sources.snapshot import Outcome, Snapshot

ACCOUNT_MODEL = "analytic_account"

# Maps root plan codes to payslip line columns, for plans that have one.
PLAN_COLUMNS = {
    "project": "project_account_id",
    "department": "department_account_id",
    "site": "site_account_id",
}

# The template id of the deferred account in each chart that has one.
DEFERRED_ACCOUNTS = {"chart_a": "deferred_a", "chart_b": "deferred_b"}


@job("payslip_lines", "setup_records", preview=True)
def route_analytic_accounts(db: Snapshot) -> Outcome:
    """Move each line's analytic account to its root plan's column, and report referenced plans with no column."""
    legacy_col = legacy_column_name("analytic_account_id")
    plans = get_setup_records(db, "analytic_plan").selectExpr(
        "id AS category_id", "code AS plan"
    )
    accounts = (
        get_setup_records(db, ACCOUNT_MODEL)
        .select("id", "category_id")
        .join(plans, "category_id")
    )
    lines = preserve_legacy_columns(db["payslip_lines"], ["analytic_account_id"])
    lines = route_by_dimension(lines, legacy_col, accounts, "plan", PLAN_COLUMNS)

    unmapped_accounts = accounts.where(
        isnull("plan") | ~col("plan").isin(*PLAN_COLUMNS)
    )
    unmapped_plans = (
        matching(
            unmapped_accounts, lines.select(legacy_col).distinct(), {legacy_col: "id"}
        )
        .drop("id")
        .distinct()
    )
    return Outcome(
        lines.selectExpr(
            "id",
            f"{legacy_col} AS legacy_account_id",
            *PLAN_COLUMNS.values(),
            "outcome",
        ),
        tables={"payslip_lines": lines.drop("outcome")},
        findings=as_findings(
            unmapped_plans,
            "setup_records",
            "plan_without_column",
            "plan",
            key="category_id",
        ),
    )


@job("payslip_lines", "companies", "external_ids", preview=True)
def assign_deferred_accounts(db: Snapshot) -> Outcome:
    """Backfill missing account references with the deferred account from the company's chart.

    The default is resolved once per company and materialized, which avoids shuffling the lines or joining them
    to the registry.
    """
    external_name = concat(
        expr("id || '_'"),
        recode_expr("chart_template", DEFERRED_ACCOUNTS, default=None),
    )
    defaults = assign_by_external_id(
        db["companies"],
        "deferred_account_id",
        db["external_ids"],
        CHART_MODULE,
        external_name,
        ACCOUNT_MODEL,
    )
    lines = lookup(
        db["payslip_lines"],
        materialize(defaults.select("id", "deferred_account_id")),
        {"id": "company_id"},
    )
    lines = lines.withColumn(
        "assigned",
        is_null_or_zero("analytic_account_id") & isnotnull("deferred_account_id"),
    )
    lines = lines.withColumn(
        "analytic_account_id",
        expr("IF(assigned, deferred_account_id, analytic_account_id)"),
    )
    report = lines.select("id", "analytic_account_id", "assigned")
    return Outcome(
        report, {"payslip_lines": lines.drop("assigned", "deferred_account_id")}
    )
