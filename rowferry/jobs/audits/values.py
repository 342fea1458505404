"""Audit the data values produced by the full upgrade.

Each rule derives its expected items from the source and checks them against the output tables, so that no job validates
its own result. A rule returns (table_name, id, subjects, broken), where `subjects` is the number of items checked for
the row and `broken` is an array with the details of each violation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_union, col, collect_set, expr, lit, when

from rowferry.frames import run_concurrently, union_all
from rowferry.jobs.accounting.charts import (
    ACCOUNTS,
    CHART_MODULE,
    get_expected_accounts,
    get_existing_accounts,
)
from rowferry.jobs.audits.upgraded import add_check_results
from rowferry.jobs.payroll.structures import retire_pay_structures
from rowferry.jobs.properties.conversion import (
    LEDGER,
    OWNER_TABLES,
    get_stored_map_keys,
)
from rowferry.jobs.registry.models import RENAMED_MODELS, find_model_references
from rowferry.jobs.tables import (
    model_renames,
    get_record_keys,
    get_setup_records,
    with_model_names,
)
from rowferry.operators.checks import summarize_checks
from rowferry.operators.fields import get_convertible_rows
from rowferry.operators.findings import as_findings
from rowferry.operators.joins import flag_matches, lookup, matching
from rowferry.operators.properties import FIELD_KEY, tenant_ids
from rowferry.sources.scratch import materialize
from rowferry.sources.snapshot import Outcome, Snapshot


def audit_values(new: Snapshot) -> Outcome:
    """Count `checked` and `failed` items per rule. Report each failure and each remaining old model name as a finding.

    `retired`: each record due for archiving exists and is archived, and salary rules remain in their structure.
    `history`: each payslip line with a valid salary rule still references that rule, and the rule still exists.
    `property`: each company that had a value for a record has a key in the map, unless the record was deleted.
    `ledger`: each field with such values is marked as converted exactly once, under its model's final name.
    `chart`: the external id of each account to be linked or created resolves to an account with the template's code.
    """
    expected_keys = materialize(_get_expected_map_keys(new.origin))
    rules = {
        "retired": lambda: _check_retired_records(new),
        "history": lambda: _check_payslip_history(new),
        "property": lambda: _check_company_keys(new, expected_keys),
        "ledger": lambda: _check_ledger_entries(new, expected_keys),
        "chart": lambda: (
            _check_chart_accounts(new) if "chart_templates" in new.origin else None
        ),
    }

    def run_rule(code: str) -> DataFrame | None:
        """Run a rule, keeping individual failures and aggregating the passing rows into a single count."""
        if (rows := rules[code]()) is None:
            return None
        failing = expr(
            "IF(size(broken) > 0, struct(table_name, id, broken), NULL) AS failing"
        )
        return materialize(
            rows.groupBy(lit(code).alias("code"), failing).agg(
                F.sum("subjects").alias("subjects")
            )
        )

    results = union_all(run_concurrently(new.spark, run_rule, list(rules)))
    counts = results.groupBy("code").agg(
        expr("sum(subjects) AS checked"),
        expr("sum(IF(failing IS NULL, 0, size(failing.broken))) AS failed"),
    )
    report = add_check_results(counts, rules, "failed")
    failures = results.selectExpr(
        "code", "failing.table_name", "failing.id", "explode(failing.broken) AS detail"
    )
    renames = model_renames(new) or RENAMED_MODELS
    stale_references = find_model_references(new, renames.keys() - renames.values())
    findings = [
        as_findings(failures, col("table_name"), expr("code || '_failed'"), "detail"),
        as_findings(
            stale_references,
            col("table_name"),
            "old_model_name",
            "column_name || ' ' || model",
        ),
    ]
    return Outcome(
        report, findings=union_all(findings), totals=summarize_checks(report)
    )


def _evaluate_row_rule(
    df: DataFrame, table: str, condition: str, detail: str, key: str = "id"
) -> DataFrame:
    """Check each row against the SQL `condition`, counting one item per row."""
    violations = f"IF({condition}, array(), array({detail})) AS broken"
    return df.selectExpr(
        f"'{table}' AS table_name", f"bigint({key}) AS id", "1 AS subjects", violations
    )


def _check_retired_records(new: Snapshot) -> DataFrame:
    # Exclude modules that are being replaced or have no code: the records they list depend on job order.
    source = new.origin.replacing(
        {"app_modules": new.origin["app_modules"].where("installable AND fate IS NULL")}
    )
    archived = retire_pay_structures.transform(source).report.where(
        "action = 'archived'"
    )
    expected = matching(source["setup_records"], archived, "id").select(
        "id", "model", "parent_id"
    )
    actual = new["setup_records"].selectExpr(
        "id", "active", "parent_id AS new_parent_id"
    )
    condition = "NOT active AND (model != 'salary_rule' OR new_parent_id <=> parent_id)"
    return _evaluate_row_rule(
        lookup(expected, actual, "id"), "setup_records", condition, "model"
    )


def _check_payslip_history(new: Snapshot) -> DataFrame:
    old = new.origin
    join_keys = {"id": "salary_rule_id"}
    rules = lookup(
        get_setup_records(old, "salary_rule").select("id"),
        new["setup_records"].select("id"),
        "id",
        found="live",
    )
    lines = lookup(
        old["payslip_lines"].select("id", "salary_rule_id"), rules, join_keys
    ).where("live IS NOT NULL")
    lines = lookup(
        lines,
        new["payslip_lines"].selectExpr("id", "salary_rule_id AS new_rule_id"),
        "id",
    )
    return _evaluate_row_rule(
        lines,
        "payslip_lines",
        "live AND new_rule_id = salary_rule_id",
        "'rule ' || salary_rule_id",
    )


def _get_expected_map_keys(old: Snapshot) -> DataFrame:
    """Return the company ids expected as map keys (`wanted`) per record and field, omitting empty maps."""
    rows = get_convertible_rows(
        old["property_values"], get_record_keys(old, OWNER_TABLES)
    )
    shared_ids = when(
        expr("bool_or(company_id IS NULL)"), tenant_ids(old["companies"])
    ).otherwise(array())
    keys = rows.groupBy("record_id", *FIELD_KEY).agg(
        array_union(collect_set("company_id"), shared_ids).alias("wanted")
    )
    return keys.where("size(wanted) > 0")


def _check_company_keys(new: Snapshot, expected_keys: DataFrame) -> DataFrame:
    records = with_model_names(new, get_record_keys(new, OWNER_TABLES), old=True)
    joined = lookup(
        expected_keys,
        with_model_names(new, get_stored_map_keys(new), old=True),
        ["record_id", *FIELD_KEY],
    )
    joined = lookup(
        joined, records, {"model": "model", "id": "record_id"}, found="live"
    )
    missing_keys = "IF(live, array_except(wanted, ifnull(tenants, array())), array())"
    return joined.select(
        when(col("model").isin(*OWNER_TABLES), col("model"))
        .otherwise("setup_records")
        .alias("table_name"),
        expr("record_id AS id"),
        expr("size(wanted) AS subjects"),
        expr(
            f"transform({missing_keys}, company -> field || ' of company ' || company) AS broken"
        ),
    )


def _check_ledger_entries(new: Snapshot, expected_keys: DataFrame) -> DataFrame:
    fields = lookup(
        with_model_names(new, expected_keys.select(*FIELD_KEY).distinct()),
        new[LEDGER].groupBy(*FIELD_KEY).count(),
        FIELD_KEY,
    )
    return _evaluate_row_rule(
        fields, LEDGER, "count = 1", "model || '.' || field", key="NULL"
    )


def _check_chart_accounts(new: Snapshot) -> DataFrame:
    entries = new["external_ids"].where(
        (col("module") == CHART_MODULE) & (col("model") == ACCOUNTS)
    )
    accounts = get_existing_accounts(new).selectExpr("id AS res_id", "code").distinct()
    actual = entries.select(expr("name AS entry"), "res_id").join(accounts, "res_id")
    expected = get_expected_accounts(new.origin).where("outcome != 'taken'")
    return _evaluate_row_rule(
        flag_matches(expected, actual, ["entry", "code"], "named"),
        "companies",
        "named",
        "entry",
        key="company_id",
    )
