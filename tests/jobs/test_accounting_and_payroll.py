import json
from datetime import date

from rowferry.jobs.accounting.accounts import route_analytic_accounts
from rowferry.jobs.accounting.charts import load_chart_accounts
from rowferry.jobs.accounting.reports import assign_tax_reports
from rowferry.jobs.payroll.contracts import migrate_states_and_periods
from rowferry.jobs.payroll.deductions import (
    merge_deduction_types,
    remap_deductions_by_code,
)
from rowferry.jobs.payroll.employees import split_tax_treatment
from rowferry.plans.areas import upgrade_accounting
from rowferry.sources.target import Target
from tests.helpers import make_snapshot, rows, read_target


def test_freed_external_ids_link_or_create_accounts_with_all_translations(
    spark, target
):
    names = ["1_grp1", "1_grp2", "legacy_1_grp3", "1_grp3", "2_grp1", "9_grp1"]
    external_ids = [
        (record_id, "ledger", name, "account_groups", record_id, None)
        for record_id, name in enumerate(names, 1)
    ]
    translations = {"en_US": "Stock", "fr_FR": "Stocks"}
    source = make_snapshot(
        companies=[
            {"id": key, "chart_template": "generic" if key == 2 else "chart_a"}
            for key in (1, 2, 3)
        ],
        external_ids=external_ids,
        setup_records=[{"id": 12, "model": "tag"}],
        accounts=[
            (11, 1, "100", "Own"),
            (10, 1, "100", "Lower"),
            (9, 2, "200", "Foreign"),
        ],
        chart_templates=[
            (f"grp{number}", "chart_a", f"{number}00", json.dumps(translations))
            for number in (1, 2, 3, 4)
        ],
    )
    assert rows(upgrade_accounting(spark, source, target).drop("code", "name")) == [
        (1, "grp1", "linked", 10, None),
        (1, "grp2", "created", None, 13),
        (1, "grp3", "taken", None, None),
        (1, "grp4", "created", None, 14),
    ]
    new_account = read_target(target)["accounts"].where("id = 13").first()
    registry_df = read_target(target)["external_ids"]
    assert (new_account.company_id, new_account.code, json.loads(new_account.name)) == (
        1,
        "200",
        translations,
    )
    account_mappings = rows(registry_df.where("model = 'accounts'"), "name", "res_id")
    assert account_mappings == [("1_grp1", 10), ("1_grp2", 13), ("1_grp4", 14)]
    assert rows(registry_df.where("id < 3"), "name", "res_id") == [
        ("legacy_1_grp1", 1),
        ("legacy_1_grp2", 2),
    ]
    assert rows(Target(spark, target).findings(), "reason", "detail") == [
        ("chart_id_blocked", "1_grp3")
    ]
    assert {"setup_records", "payslip_lines", "messages"} < read_target(target).keys()
    assert set(rows(load_chart_accounts(spark, source, target), "outcome")) == {
        ("taken",)
    }


def test_closing_with_ambiguous_tax_report_is_reported(spark, target):
    reports = [
        {
            "id": key,
            "model": "tax_report",
            "parent_id": 1,
            "enabled": True,
            "country": "BE",
        }
        for key in (1, 2)
    ]
    lines = [
        {"id": 1, "company_id": 1, "closing_date": date(2024, 1, 31)},
        {"id": 2, "company_id": 1},
    ]
    source = make_snapshot(
        companies=[{"id": 1, "country": "BE"}],
        setup_records=reports,
        payslip_lines=lines,
    )
    assign_tax_reports(spark, source, target)
    assert rows(Target(spark, target).findings(), "record_id", "reason") == [
        (1, "tax_report_ambiguous")
    ]


def test_unmapped_analytic_plans_are_reported_only_when_referenced(spark, target):
    plans = [
        {"id": plan_id, "model": "analytic_plan", "code": code}
        for plan_id, code in enumerate(["site", "a", "b"])
    ]
    accounts = [
        {"id": 10 + plan_id, "model": "analytic_account", "category_id": plan_id}
        for plan_id in range(3)
    ]
    lines = [
        {"id": line_id, "analytic_account_id": account_id}
        for line_id, account_id in enumerate([10, 11, 11])
    ]
    route_analytic_accounts(
        spark,
        make_snapshot(setup_records=plans + accounts, payslip_lines=lines),
        target,
    )
    assert rows(Target(spark, target).findings(), "record_id", "detail") == [(1, "a")]


def test_unmatched_line_is_linked_after_its_type_is_inserted(spark, target):
    source = make_snapshot(
        setup_records=[
            {
                "id": 1,
                "model": "deduction_type",
                "code": "X",
                "name": '{"fr_FR": "b", "vi": "a"}',
            }
        ],
        payslip_lines=[{"id": 1, "deduction_type_id": 1}],
    )
    assert rows(remap_deductions_by_code(spark, source, target)) == [
        (1, "new_type", None, 1)
    ]
    merge_deduction_types(spark, source, target)
    assert rows(remap_deductions_by_code(spark, source, target)) == [
        (1, "matched", 2, None)
    ]
    assert rows(
        read_target(target)["setup_records"].where("id = 2"), "model", "name", "active"
    ) == [("input_type", "a", True)]


def test_jobs_handle_renamed_contracts_table_and_missing_optional_columns(
    spark, target
):
    source = make_snapshot(
        partners=[{"id": 1}],
        hr_contracts=[{"id": 1, "employee_id": 1, "structure_type_id": 5, "wage": 7.0}],
        setup_records=[{"id": 5, "model": "structure_type", "code": "A"}],
    )
    source = source.replacing(
        {"hr_contracts": source["hr_contracts"].drop("tax_option", "work_country")}
    )
    migrate_states_and_periods(spark, source, target)
    assert list(read_target(target)) == ["agreements"]
    assert rows(read_target(target)["agreements"], "wage") == [(7.0,)]
    assert rows(split_tax_treatment(spark, source, target)) == [
        (1, "A", None, None, None)
    ]
