"""Test the tables that jobs write by reading them back and comparing them with hand-written expected values."""

import math
from datetime import date

import pytest

from rowferry.jobs.accounting.reports import seed_tax_tags
from rowferry.jobs.documents.access import migrate_document_access
from rowferry.jobs.documents.links import dedupe_tag_names
from rowferry.jobs.organization.templates import (
    extract_feedback_templates,
    promote_addenda_views,
    resolve_translations,
)
from rowferry.jobs.payroll.employees import move_contract_fields_to_employees
from rowferry.jobs.payroll.payslips import link_pension_accounts
from rowferry.jobs.payroll.structures import keep_used_payroll_records
from rowferry.jobs.properties.policies import migrate_service_policies
from rowferry.jobs.properties.values import spread_ledger_numbers
from rowferry.jobs.registry.models import rename_model_references
from rowferry.sources.target import Target
from tests.helpers import (
    collect_ordered_by_id,
    make_snapshot,
    rows,
    stored_plans,
    read_target,
)


def test_links_pension_accounts_and_creates_placeholders(spark, target):
    accounts = [(10, 1, False, date(2024, 1, 1)), (11, 1, True, date(2020, 1, 1))]
    lines = [
        (1, 1, None, None),
        (2, 2, None, date(2023, 5, 1)),
        (3, 2, None, date(2021, 1, 1)),
        (4, 2, 10, None),
    ]
    columns = ["id", "fund_id", "pension_account_id", "date_from"]
    source = make_snapshot(
        partners=[{"id": 1, "pension_accounts": accounts}],
        payslip_lines=[
            *({"employee_id": 1} | dict(zip(columns, line)) for line in lines),
            {"id": 5},
        ],
    )
    link_pension_accounts(spark, source, target)
    assert collect_ordered_by_id(
        read_target(target)["payslip_lines"], "pension_account_id"
    ) == [11, 12, 12, 10, None]
    written_accounts = rows(
        read_target(target)["pension_accounts"].where("employee_id = 1"),
        "id",
        "fund_id",
        "active",
        "date_from",
    )
    assert written_accounts == [*accounts, (12, 2, False, date(2023, 5, 1))]
    assert rows(Target(spark, target).findings(), "record_id", "detail") == [
        (4, "account 10")
    ]


def test_extracts_feedback_templates_and_links_owners(spark, target):
    department = {"model": "department", "company_id": 1}
    source = make_snapshot(
        companies=[
            {"id": 1, "name": "One", "feedback": '{"fr_FR": "salut"}'},
            {"id": 2, "feedback": "{}"},
        ],
        setup_records=[
            department | {"id": 5, "name": "Own", "enabled": True, "body": "ours"},
            department | {"id": 6},
        ],
    )
    extract_feedback_templates(spark, source, target)
    assert collect_ordered_by_id(read_target(target)["companies"], "template_id") == [
        7,
        None,
    ]
    assert rows(
        read_target(target)["setup_records"],
        "id",
        "model",
        "name",
        "body",
        "category_id",
    ) == [
        (5, "department", "Own", "ours", 8),
        (6, "department", None, None, 7),
        (7, "feedback_template", "One", '{"fr_FR": "salut"}', None),
        (8, "feedback_template", "Own", "ours", None),
    ]


def test_promotes_addenda_views_and_links_partners(spark, target):
    source = make_snapshot(
        setup_records=[
            {
                "id": 4,
                "model": "view",
                "enabled": True,
                "name": '{"de_DE": "Zusatz"}',
                "body": '{"de_DE": "<a/>"}',
            },
            {"id": 1, "model": "view", "name": "ordinary"},
        ],
        partners=[
            {"id": partner_id, "addenda_view_id": view_id}
            for partner_id, view_id in enumerate([4, 1, None])
        ],
    )
    promote_addenda_views(spark, source, target)
    assert rows(read_target(target)["addenda"], "id", "name", "arch") == [
        (1, "Addenda", "<a/>")
    ]
    assert rows(read_target(target)["addenda_crosswalk"]) == [(4, 1)]
    assert collect_ordered_by_id(read_target(target)["partners"], "addenda_id") == [
        1,
        None,
        None,
    ]


def test_renames_model_references_in_all_four_tables(spark, target):
    references = {
        "model": "partners",
        "relation": "hr_contracts",
        "res_id": "partners,x",
        "value_reference": "partners",
    }
    source = make_snapshot(
        external_ids=[(1, "partners", "partners", "partners", 1, None)],
        messages=[
            {"id": 1, "model": "hr_contracts", "body": "partners,1"},
            {"id": 2, "model": "Partners"},
        ],
        attachments=[
            {"id": 1, "res_model": "partners"},
            {"id": 2, "res_model": "partners_bank"},
        ],
        property_values=[{"id": 1} | references],
    )
    rename_model_references(spark, source, target)
    target_tables = read_target(target)
    assert rows(target_tables["external_ids"]) == [
        (1, "partners", "partners", "contacts", 1, None)
    ]
    assert rows(target_tables["messages"], "id", "model", "body") == [
        (1, "agreements", "partners,1"),
        (2, "Partners", None),
    ]
    assert collect_ordered_by_id(target_tables["attachments"], "res_model") == [
        "contacts",
        "partners_bank",
    ]
    assert rows(target_tables["property_values"], *references) == [
        ("contacts", "agreements", "contacts,x", "partners")
    ]


def test_converts_ledger_numbers_to_per_company_maps(spark, target):
    partner_rows = [(1, None, 7), (2, 2, 8), (3, 1, 0), (4, 404, 9)]
    partners = [
        dict(zip(["id", "company_id", "ledger_number"], row)) for row in partner_rows
    ]
    spread_ledger_numbers(
        spark,
        make_snapshot(companies=[{"id": 1}, {"id": 2}], partners=partners),
        target,
    )
    partners_df = read_target(target)["partners"]
    assert collect_ordered_by_id(partners_df, "ledger_number_by_company") == [
        {1: 7, 2: 7},
        {2: 8},
        None,
        None,
    ]
    assert (
        collect_ordered_by_id(partners_df, "legacy_ledger_number") == [7, 8, 0, 9]
        and "ledger_number" not in partners_df.columns
    )


def test_seeds_missing_tax_tags(spark, target):
    records = [
        {"model": "report_line", "code": "A1"},
        {"model": "tax_tag", "name": "+A1", "active": False},
    ]
    source = make_snapshot(
        setup_records=[
            {"id": record_id, "country": "KE"} | record
            for record_id, record in enumerate(records, 1)
        ]
    )
    seed_tax_tags(spark, source, target)
    tags_df = read_target(target)["setup_records"].where(
        "model = 'tax_tag' AND country = 'KE'"
    )
    assert rows(tags_df, "id", "name", "active") == [
        (2, "+A1", False),
        (3, '{"en_US":"-A1"}', True),
    ]


def test_links_policies_to_partners_and_reports_dropped_default(spark, target):
    assignments = [
        ("partners,1", "sla_policy,5"),
        ("partners,1", "sla_policy,5"),
        ("partners,404", "sla_policy,5"),
    ]
    source = make_snapshot(
        partners=[{"id": 1}, {"id": 2}],
        setup_records=[{"id": 5, "model": "sla_policy", "link_ids": [2, 2, None]}],
        property_values=[
            {
                "id": property_id,
                "model": "partners",
                "field": "sla_policy",
                "res_id": res_id,
                "value_reference": policy,
            }
            for property_id, (res_id, policy) in enumerate(
                [*assignments, (None, "sla_policy,5")]
            )
        ],
    )
    migrate_service_policies(spark, source, target)
    assert rows(read_target(target)["policy_partners"]) == [(5, 1), (5, 2)]
    assert rows(Target(spark, target).findings(), "record_id", "reason") == [
        (3, "default_policy_dropped")
    ]


def test_translation_json_with_trailing_content_is_treated_as_plain_text(spark, target):
    # The JSON in these synthetic names is intentionally malformed.
    names = [
        "a",
        '{"en_US":"a"},"x":null',
        '{"en_US":"a"}}] tail',
        '{"en_US":"a"},{"end":""}]',
        '{"en_US":"a"},{}',
    ]
    source = make_snapshot(
        setup_records=[
            {"id": tag_id, "model": "tag", "name": name}
            for tag_id, name in enumerate(names)
        ]
    )
    assert (
        collect_ordered_by_id(resolve_translations(spark, source), "name_text") == names
    )
    dedupe_tag_names(spark, source, target)
    assert collect_ordered_by_id(read_target(target)["setup_records"], "name") == names


def test_valid_rate_takes_precedence_over_nan(spark, target):
    contracts = [
        {"id": contract_id, "employee_id": 1, "voluntary_rate": rate}
        for contract_id, rate in enumerate([math.nan, 0.2])
    ]
    move_contract_fields_to_employees(
        spark, make_snapshot(partners=[{"id": 1}], hr_contracts=contracts), target
    )
    assert collect_ordered_by_id(read_target(target)["partners"], "voluntary_rate") == [
        0.2
    ]


@pytest.mark.parametrize(
    ("job", "step"),
    [
        (migrate_document_access, "SortMergeJoin [container_id"),
        (link_pension_accounts, "SortMergeJoin [coalesce(employee_id"),
        (keep_used_payroll_records, "Generate explode(array(parent_id"),
        (keep_used_payroll_records, "payslip_lines.parquet"),
    ],
)
def test_most_expensive_job_step_runs_once(spark, small_tables, job, step):
    with stored_plans() as plans:
        job(spark, small_tables)
    assert sum(plan.count(step) for plan in plans) == 1
