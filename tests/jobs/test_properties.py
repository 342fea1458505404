import re

import pytest
from pyspark.sql.functions import expr, lit

from rowferry.jobs.audits.comparisons import audit_map_coverage
from rowferry.jobs.audits.readiness import estimate_conversion_size
from rowferry.jobs.properties.conversion import (
    DEFAULTS,
    LEDGER,
    convert_company_properties,
    extract_property_defaults,
    resume_property_conversion,
)
from rowferry.jobs.properties.values import (
    collapse_property_to_column,
    lookup_company_values,
    spread_ledger_numbers,
)
from rowferry.jobs.registry.models import rename_stored_models
from rowferry.operators import fields, properties
from rowferry.sources.snapshot import Outcome, Snapshot
from rowferry.sources.target import Target
from tests.helpers import (
    collect_ordered_by_id,
    make_snapshot,
    frame,
    rows,
    stored_plans,
    read_target,
)


def make_property_snapshot(*values):
    """Build a two-company snapshot with integer properties from (model, field, res_id, company_id) tuples."""
    return make_snapshot(
        companies=[{"id": 1}, {"id": 2}],
        partners=[{"id": 1}, {"id": 2}],
        hr_contracts=[{"id": 1}],
        setup_records=[{"id": 1, "model": "salary_rule"}],
        property_values=[
            {"id": property_id, "type": "integer", "value_integer": property_id}
            | dict(zip(["model", "field", "res_id", "company_id"], row))
            for property_id, row in enumerate(values, 1)
        ],
    )


def test_resumed_conversion_preserves_edits_between_runs(spark, target):
    source = make_property_snapshot(
        ("hr_contracts", "bonus", "hr_contracts,1", None),
        ("partners", "days", "partners,1", 2),
        ("partners", "days", None, None),
        ("partners", "broken", "partners,x", 1),
        ("salary_rule", "days", "salary_rule,1", 1),
    )
    convert_company_properties(spark, source, target, models=["hr_contracts"])
    edited_df = read_target(target)["hr_contracts"].withColumn(
        "bonus_by_company", expr("map(2L, 99L)")
    )
    Target(spark, target).commit("edit", Outcome(tables={"hr_contracts": edited_df}))

    assert rows(resume_property_conversion(spark, source, target)) == [
        ("hr_contracts", "bonus", "earlier", 1, 0, 1),
        ("partners", "broken", "failed", None, None, None),
        ("partners", "days", "converted", 1, 1, 1),
        ("salary_rule", "days", "converted", 1, 0, 1),
    ]
    target_tables = read_target(target)
    assert collect_ordered_by_id(target_tables["hr_contracts"], "bonus_by_company") == [
        {2: 99}
    ]
    assert collect_ordered_by_id(target_tables["partners"], "days_by_company") == [
        {2: 2},
        None,
    ]
    assert collect_ordered_by_id(
        target_tables["setup_records"], "salary_rule_days_by_company"
    ) == [{1: 5}]
    assert rows(
        target_tables["property_defaults"], "field", "company_id", "long_value"
    ) == [("days", None, 3)]


def test_ledger_counts_only_written_defaults(spark, target):
    source = make_property_snapshot(
        *(("partners", "days", None, company_id) for company_id in (None, None, 1, 404))
    )
    assert rows(resume_property_conversion(spark, source, target), "default_count") == [
        (2,)
    ]
    assert rows(
        read_target(target)["property_defaults"], "company_id", "long_value"
    ) == [(None, 2), (1, 3)]
    assert rows(Target(spark, target).findings(), "record_id", "reason") == [
        (4, "invalid_default")
    ]


def test_defaults_are_not_subject_to_tenant_limit(spark):
    max_company_id = properties.MAX_TENANTS + 5
    source = make_property_snapshot(
        ("partners", "days", None, max_company_id)
    ).replacing({"companies": spark.range(max_company_id + 1)})
    assert rows(extract_property_defaults(spark, source), "company_id") == [
        (max_company_id,)
    ]


def read_property_maps(target, table):
    """Return the property maps of the first record in `table`, keyed by their (model, field) in the ledger."""
    tables = read_target(target)
    columns = {
        (model, field): name
        for model, field, name in rows(tables[LEDGER], "model", "field", "column_name")
    }
    return {
        field: collect_ordered_by_id(tables[table], name)[0]
        for field, name in columns.items()
        if name in tables[table].columns
    }


def test_fields_with_colliding_column_names_preserve_all_values(spark, target):
    names = [
        "Limit",
        "limit",
        "LIMIT",
        "a.b",
        "a`b",
        "a b",
        "größe",
        "x" * 200,
        "x" * 201,
        "",
        "taken",
    ]
    source = make_property_snapshot(
        ("salary_rule", "x", "salary_rule,1", 1),
        ("salary", "rule_x", "salary,2", 1),
        *(("partners", name, "partners,1", 1) for name in names),
    )
    setup_df = frame("id bigint, model string", (1, "salary_rule"), (2, "salary"))
    partners_df = source["partners"].withColumn("Taken_By_Company", lit("mine"))
    convert_company_properties(
        spark,
        source.replacing({"setup_records": setup_df, "partners": partners_df}),
        target,
    )

    assert read_property_maps(target, "partners") == {
        ("partners", name): {1: value} for value, name in enumerate(names, 3)
    }
    assert collect_ordered_by_id(
        read_target(target)["partners"], "Taken_By_Company"
    ) == ["mine", "mine"]
    assert [
        list(filter(None, row[2:]))
        for row in rows(read_target(target)["setup_records"])
    ] == [[{1: 1}], [{1: 2}]]
    assert all(
        re.fullmatch("[a-z0-9_]{1,63}", name)
        for (name,) in rows(read_target(target)[LEDGER], "column_name")
    )


def test_later_run_does_not_reuse_column_of_converted_field(spark, target):
    values = [
        ("salary", "rule_x", "salary,1", 1),
        ("salary_rule", "x", "salary_rule,1", 2),
    ]
    convert_company_properties(
        spark, make_property_snapshot(*values), target, models=["salary"]
    )
    assert rows(
        resume_property_conversion(spark, make_property_snapshot(*values), target),
        "status",
        "entry_count",
    ) == [
        ("converted", 1),
        ("earlier", 0),
    ]
    assert read_property_maps(target, "setup_records") == {
        ("salary", "rule_x"): None,
        ("salary_rule", "x"): {2: 2},
    }


def test_plain_column_is_converted_once_and_ledger_records_each_source(spark, target):
    source = make_property_snapshot(("partners", "days", "partners,1", 1))
    source = source.replacing(
        {"partners": source["partners"].withColumn("ledger_number", expr("id - 1"))}
    )
    assert rows(spread_ledger_numbers(spark, source, target)) == [(2, 1, 1), (2, 2, 1)]
    convert_company_properties(spark, source, target)
    edited_df = read_target(target)["partners"].withColumn(
        "ledger_number_by_company", expr("map(2L, id * 7)")
    )
    Target(spark, target).commit("edit", Outcome(tables={"partners": edited_df}))
    assert rows(spread_ledger_numbers(spark, source, target)) == [(1, 2, 7), (2, 2, 14)]
    assert rows(read_target(target)[LEDGER], "field", "source", "record_count") == [
        ("days", "properties", 1),
        ("ledger_number", "legacy_ledger_number", 1),
    ]


def test_resume_supports_ledger_without_column_names(spark):
    source = make_property_snapshot(
        ("partners", "days", "partners,1", 1), ("partners", "hours", "partners,1", 1)
    )
    ledger_df = frame(
        "model string, field string, record_count bigint, default_count bigint",
        ("partners", "days", 2, 0),
    )
    partners_df = source["partners"].withColumn("days_by_company", expr("map(1L, 5L)"))
    report_df = resume_property_conversion(
        spark, source.replacing({LEDGER: ledger_df, "partners": partners_df})
    )
    assert rows(report_df, "field", "status", "entry_count") == [
        ("days", "earlier", 2),
        ("hours", "converted", 1),
    ]


def test_failed_field_is_isolated_and_retried_on_next_run(spark, target, monkeypatch):
    partner_values = [("partners", name, "partners,1", 1) for name in "ab"] + [
        ("partners", "A bad one", "partners,x", 1)
    ]
    source = make_property_snapshot(
        *partner_values,
        ("hr_contracts", "c", "hr_contracts,1", 1),
        ("salary_rule", "d", None, 1),
    )
    incomplete_source = Snapshot(
        spark, {name: source[name] for name in source if name != "hr_contracts"}
    )
    with monkeypatch.context() as patch:
        patch.setattr(fields, "MAX_FIELDS_PER_TABLE", 1)
        assert rows(
            convert_company_properties(spark, incomplete_source, target), "field"
        ) == [("a",)]
    assert rows(read_target(target)[LEDGER], "field") == [("a",), ("d",)]
    assert rows(Target(spark, target).findings(), "detail") == [
        ("hr_contracts.c: no_owner_table",),
        ("partners.A bad one: malformed_id",),
        ("partners.b: table_full",),
    ]
    assert rows(convert_company_properties(spark, source, target), "field") == [
        ("b",),
        ("c",),
    ]


def test_model_rename_propagates_to_ledger_defaults_and_later_conversions(
    spark, target
):
    source = make_property_snapshot(
        ("partners", "days", "partners,1", 1),
        ("partners", "days", None, 1),
        ("hr_contracts", "c", "hr_contracts,1", 2),
    )
    convert_company_properties(spark, source, target, models=["partners"])
    assert {LEDGER, DEFAULTS} < {
        name
        for (name,) in rows(rename_stored_models(spark, source, target), "table_name")
    }
    assert rows(
        resume_property_conversion(spark, source, target),
        "model",
        "status",
        "entry_count",
    ) == [
        ("agreements", "converted", 1),
        ("contacts", "earlier", 1),
    ]
    assert read_property_maps(target, "hr_contracts") == {("agreements", "c"): {2: 3}}
    assert rows(read_target(target)[DEFAULTS], "model") == [("contacts",)]


def test_conversion_scans_three_times_and_expands_shared_values_after_last_shuffle(
    spark, small_tables
):
    with stored_plans() as plans:
        convert_company_properties(spark, small_tables)
    assert sum(plan.count("property_values.parquet") for plan in plans) == 3
    assert any("array_repeat" in plan for plan in plans)
    assert not any("array_repeat" in plan.partition("Exchange")[2] for plan in plans)


def test_record_reference_requires_exact_id_string(spark):
    limit_property = {"model": "partners", "field": "credit_limit", "company_id": 1}
    project_property = {
        "model": "hr_contracts",
        "field": "project",
        "value_reference": "projects,9",
    }
    source = make_snapshot(
        property_values=[
            limit_property | {"id": 1, "res_id": "partners,-5", "value_float": 50.0},
            limit_property | {"id": 2, "res_id": "partners,007", "value_float": 70.0},
            project_property | {"id": 3, "res_id": "hr_contracts,007"},
            project_property | {"id": 4, "res_id": "hr_contracts,8"},
        ],
        payslip_lines=[
            {"id": 1, "employee_id": -5, "company_id": 1},
            {"id": 2, "employee_id": 7, "company_id": 1},
        ],
        hr_contracts=[{"id": 7}, {"id": 8}],
    )
    assert rows(lookup_company_values(spark, source)) == [
        (1, 50.0, "company"),
        (2, None, "absent"),
    ]
    assert rows(collapse_property_to_column(spark, source)) == [
        (7, None, None),
        (8, 9, 4),
    ]


def test_coverage_audit_detects_values_written_after_conversion(spark, target):
    initial_value = ("partners", "days", "partners,1", 1)
    late_value = ("partners", "days", "partners,2", 1)
    convert_company_properties(spark, make_property_snapshot(initial_value), target)
    assert rows(
        audit_map_coverage(spark, make_property_snapshot(initial_value), target)
    ) == [("days", 1, 0, 0)]
    assert rows(
        audit_map_coverage(
            spark, make_property_snapshot(initial_value, late_value), target
        )
    ) == [("days", 2, 1, 1)]


@pytest.mark.parametrize("records", [30, 150_000])
def test_size_estimates_are_within_tolerance_and_ignore_duplicates(spark, records):
    properties_df = spark.range(2 * records).selectExpr(
        "'m' AS model",
        "'f' AS field",
        "'m,' || (id div 2) AS res_id",
        "IF(id % 2 = 0, 1L, NULL) AS company_id",
    )

    def estimate(df):
        return estimate_conversion_size(
            spark, Snapshot(spark, {"property_values": df})
        ).first()

    baseline = estimate(properties_df)
    with_duplicates = estimate(properties_df.union(properties_df).repartition(3))
    assert (baseline.row_count, baseline.shared_rows) == (2 * records, records)
    assert (
        baseline[-2:]
        == with_duplicates[-2:]
        == pytest.approx((records, 2 * records), rel=0.03)
    )
