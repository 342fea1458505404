"""Jobs that backfill the payslip line columns required by the new version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from rowferry.functions.basics import case_when
from rowferry.functions.ordering import archived_last, latest_first
from rowferry.jobs.framework import job
from rowferry.jobs.tables import MAIN_COMPANY_ID
from rowferry.operators.backfill import (
    JoinStep,
    backfill_from_parent,
    backfill_in_scope,
)
from rowferry.operators.entities import link_or_create
from rowferry.operators.findings import as_findings
from rowferry.sources.snapshot import Outcome, Snapshot


@job("payslip_lines", "hr_contracts", preview=True)
def backfill_line_company(db: Snapshot) -> Outcome:
    """Backfill a line's null `company_id` from its contract, falling back to the main company."""
    lines = backfill_from_parent(
        db["payslip_lines"].withColumn("had_company", isnotnull("company_id")),
        db["hr_contracts"],
        "contract_id",
        {"company_id": "company_id"},
        fallback=MAIN_COMPANY_ID,
        mark="inherited",
        sparse=True,
    )
    filled_from = case_when(
        [("had_company", "own"), ("inherited", "contract")], "default"
    ).alias("filled_from")
    return Outcome(
        lines.select("id", "company_id", filled_from),
        tables={"payslip_lines": lines.drop("had_company", "inherited")},
    )


@job("payslip_lines", "partners", "companies", preview=True)
def backfill_closed_tax_numbers(db: Snapshot, country: str = "LU") -> Outcome:
    """Backfill the employee's tax number on closed payslips in `country`, since these are never recomputed."""
    lines = backfill_in_scope(
        db["payslip_lines"],
        db["partners"],
        "employee_id",
        {"tax_number": "tax_number"},
        [JoinStep("company_id", db["companies"].where(col("country") == country))],
        where="slip_state IN ('done', 'paid')",
        mark="filled",
    )
    return Outcome(
        lines.select("id", "tax_number", "filled"),
        {"payslip_lines": lines.drop("filled")},
    )


def pension_accounts(db: Snapshot) -> DataFrame:
    """Return the `pension_accounts` table, or explode `partners.pension_accounts` if the table does not exist."""
    if "pension_accounts" in db:
        return db["pension_accounts"]
    accounts = db["partners"].selectExpr(
        "id AS employee_id", "inline(pension_accounts)"
    )
    return accounts.where("id IS NOT NULL").select(
        "id", "employee_id", "fund_id", "active", "date_from"
    )


@job(
    "payslip_lines.fund_id",
    "payslip_lines.pension_account_id",
    "partners.pension_accounts",
)
def link_pension_accounts(db: Snapshot) -> Outcome:
    """Link each pension payment to the employee's highest-priority account for that fund.

    If no account exists, a placeholder is inserted into `pension_accounts`, marked inactive so that future payments
    do not use it. Existing links to an account of another fund or employee are preserved and reported.
    """
    lines, accounts, payments = link_or_create(
        db["payslip_lines"],
        "pension_account_id",
        pension_accounts(db),
        ["employee_id", "fund_id"],
        [archived_last(), latest_first("date_from"), "id"],
        copied=["date_from"],
        constants={"active": lit(False)},
    )
    report = payments.selectExpr(
        "id",
        "outcome",
        "IF(outcome = 'created', NULL, pension_account_id) AS account_id",
        "created.id AS placeholder_id",
        "created.date_from AS placeholder_from",
    )
    mismatches = payments.where("outcome = 'mismatch'")
    return Outcome(
        report,
        tables={"payslip_lines": lines, "pension_accounts": accounts.distinct()},
        findings=as_findings(
            mismatches,
            "payslip_lines",
            "pension_account_mismatch",
            "'account ' || pension_account_id",
        ),
    )
