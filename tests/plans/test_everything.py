from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from rowferry.frames import union_all
from rowferry.jobs.audits.areas import AREA_CHECKS
from rowferry.jobs.audits.integrity import audit_constraints
from rowferry.jobs.audits.values import audit_values
from rowferry.jobs.framework import load_expected_sql
from rowferry.jobs.payroll.contracts import migrate_states_and_periods
from rowferry.jobs.payroll.structures import retire_pay_structures
from rowferry.operators.checks import run_checks
from rowferry.plans.audits import audit_target
from rowferry.plans.dry_run import preview_changes
from rowferry.plans.everything import (
    FULL_PLAN,
    PAYSLIP_COLUMN_JOBS,
    upgrade_everything,
    verify_every_area,
)
from rowferry.plans.runner import apply_jobs, flatten_plan
from rowferry.plans.verification import verify_target
from rowferry.sources.files import open_snapshot, read_snapshot
from rowferry.sources.target import Target
from tests.helpers import make_snapshot, load_into_duckdb, rows, read_target


@pytest.fixture(scope="module")
def source(spark, tables):
    templates = make_snapshot(
        chart_templates=[
            (f"grp{number}", "chart_a", f"{number}00", "Stock") for number in range(9)
        ]
    )
    return open_snapshot(spark, tables).replacing(
        {"chart_templates": templates["chart_templates"]}
    )


@pytest.fixture(scope="module")
def upgraded(spark, source, tmp_path_factory):
    """Return the target of a full upgrade resumed after failing between two non-idempotent jobs' ledger entries."""
    target_dir = str(tmp_path_factory.mktemp("everything"))
    original_record = Target.record

    def record_or_fail(self, entry):
        if entry.job == "apply_module_map":
            raise OSError("planted failure")
        original_record(self, entry)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="planted failure"
    ):
        patch.setattr(Target, "record", record_or_fail)
        upgrade_everything(spark, source, target_dir)
    upgrade_everything(spark, source, target_dir)
    return target_dir


def test_every_job_runs_once_and_has_its_own_ledger_row(spark, source, upgraded):
    ledger_df = upgrade_everything(spark, source, upgraded)
    planned_jobs = [job.__name__ for _, jobs in flatten_plan(FULL_PLAN) for job in jobs]
    assert rows(ledger_df, "seq", "job") == list(enumerate(planned_jobs, 1))
    assert ledger_df.where("result_rows IS NULL").isEmpty()


def test_limits_large_table_writes_and_stored_reports(upgraded):
    expected_writes = {"messages": 2, "external_ids": 5, "payslip_lines": 2}
    assert {
        name: len(list(Path(upgraded, name).iterdir())) for name in expected_writes
    } == expected_writes
    stored_reports = {
        path.name
        for path in Path(upgraded, "_reports").iterdir()
        if "_target" not in path.name
    }
    assert stored_reports == {"cascade_delete_folders", "purge_dropped_records"}


def test_full_upgrade_preserves_payslip_history_and_fixes_constraint_violations(
    spark, source, upgraded
):
    before = source
    after = read_snapshot(spark, upgraded)
    history_columns = ["id", "salary_rule_id", "amount"]
    assert rows(after["payslip_lines"], *history_columns) == rows(
        before["payslip_lines"], *history_columns
    )
    fixed_violations = {("required_owner",), ("required_company",), ("allowed_type",)}
    assert fixed_violations <= set(rows(audit_constraints(spark, before), "rule"))
    assert not fixed_violations & set(rows(audit_constraints(spark, after), "rule"))


def test_all_area_checks_pass_after_full_upgrade(spark, source, upgraded):
    assert dict(rows(verify_every_area(spark, source, upgraded), "code", "result")) == {
        check.code: "PASS" for check in AREA_CHECKS
    }


def test_each_area_check_fails_before_upgrade_or_on_injected_defect(source, upgraded):
    after = read_target(upgraded)
    edits = {
        "external_ids": {"name": "'same'"},
        "document_access": {"partner_id": "-1"},
        "partners": {"show_description": "true"},
        "policy_partners": {"policy_id": "-1"},
        "hr_contracts": {"duration_days": "0"},
        "payslip_lines": {"site_account_id": "-1"},
        "messages": {
            "model": "IF(id % 2 = 0, 'folders', 'agreements')",
            "parent_id": "id",
        },
        "social_posts": {"post_id": "-1"},
    }
    corrupted = {
        name: after[name].withColumns(
            {col: expr(edits[name][col]) for col in edits[name]}
        )
        for name in edits
    }
    results_df = union_all(
        run_checks(snapshot, AREA_CHECKS)
        for snapshot in (source, after.replacing(corrupted))
    )
    assert set(rows(results_df.where("failed > 0"), "code")) == {
        (check.code,) for check in AREA_CHECKS
    }


def test_retired_records_are_archived_or_pinned(tables, upgraded):
    retired = (
        load_into_duckdb(tables)
        .sql(load_expected_sql(retire_pay_structures))
        .filter("action <> 'repointed'")
    )
    active_by_id = dict(rows(read_target(upgraded)["setup_records"], "id", "active"))
    assert len(retired) > 90
    assert all(
        active_by_id[key] is False or action == "pinned"
        for _, key, action, _ in retired.fetchall()
    )


def test_no_table_contains_old_model_names(upgraded):
    # Exclude findings, which holds table names rather than model names, and model_renames, which logs the old names.
    tables = {
        name: df
        for name, df in read_target(upgraded).items()
        if name not in ("findings", "model_renames")
    }
    json_df = union_all(
        df.selectExpr(f"'{name}' name", "to_json(struct(*)) row")
        for name, df in tables.items()
    )
    assert (
        rows(
            json_df.where(F.col("row").rlike('"(partners|hr_contracts)[",]'))
            .select("name")
            .distinct()
        )
        == []
    )


def test_audits_ignore_intentionally_deleted_rows(spark, source, upgraded):
    assert set(rows(audit_target(spark, source, upgraded, "values"), "result")) == {
        ("PASS",)
    }
    assert (
        Target(spark, upgraded)
        .findings()
        .where("job = 'audit_target_values'")
        .isEmpty()
    )
    results = dict(rows(verify_target(spark, source, upgraded), "code", "result"))
    assert results["DOC1"] == results["STA1"] == "PASS"


def test_each_value_audit_rule_fails_on_injected_defect(source, upgraded):
    after = read_target(upgraded)
    ledger_df = after["property_ledger"]
    corrupted = {
        "setup_records": after["setup_records"].withColumn("parent_id", lit(-1)),
        "payslip_lines": after["payslip_lines"].withColumn(
            "salary_rule_id", expr("salary_rule_id + id % 2")
        ),
        "partners": after["partners"].drop("credit_limit_by_company"),
        "property_ledger": ledger_df.union(ledger_df.where("field = 'project'")),
        "accounts": after["accounts"].where("code != '300'"),
        "doc_files": after["doc_files"].withColumn(
            "reference_doc", expr("IF(id = 1, 'hr_contracts,5', NULL)")
        ),
    }
    result = audit_values(after.replacing(corrupted).deciding_on(source))
    assert all(
        0 < failed < checked
        for checked, failed in rows(result.report, "checked", "failed")
    )
    counts_by_reason = dict(rows(result.findings.groupBy("reason").count()))
    assert counts_by_reason == dict(
        rows(result.report, "code || '_failed'", "failed")
    ) | {"old_model_name": 1}
    assert result.totals.first().verdict == "FAIL"


def test_dry_run_counts_changed_cells(spark):
    source = make_snapshot(
        payslip_lines=[{"id": 1}, {"id": 2, "company_id": 5}],
        hr_contracts=[{"id": 1, "state": "cancel"}, {"id": 2, "state": "open"}],
    )
    assert rows(preview_changes(spark, source)) == [
        ("payslip_lines", "values_changed", "company_id", 1)
    ]
    change_counts = dict(
        rows(
            preview_changes(spark, source, [migrate_states_and_periods]),
            "column_name",
            "row_count",
        )
    )
    assert (change_counts["state"], change_counts["legacy_state"]) == (1, 2)


def test_dry_run_matches_cell_by_cell_comparison(spark, damaged_tables):
    source = open_snapshot(spark, damaged_tables)
    before = {row.id: row.asDict() for row in source["payslip_lines"].collect()}
    after = apply_jobs(source, *PAYSLIP_COLUMN_JOBS)[0]["payslip_lines"].collect()
    # Compare values by repr so that NaN equals NaN.
    change_counts = Counter(
        name
        for row in after
        for name in row.asDict()
        if repr(row[name]) != repr(before[row.id].get(name))
    )
    assert (
        dict(rows(preview_changes(spark, source), "column_name", "row_count"))
        == change_counts
    )
