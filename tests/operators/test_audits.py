"""Verify that each audit detects an injected defect."""

import hashlib

from pyspark.sql.functions import array

from rowferry.operators import audits
from rowferry.operators.audits import Constraint, ForeignKey
from rowferry.operators.checks import (
    Check,
    summarize_checks,
    evaluate_expectations,
    record_expectations,
    run_checks,
)
from rowferry.operators.findings import as_findings, summarize_findings
from rowferry.sources.snapshot import Snapshot
from tests.helpers import collect_ordered_by_id, frame, ids, physical_plan, rows

LINKS_SCHEMA = "owner_id bigint, item_id bigint"


def test_counts_dangling_references_per_foreign_key():
    df = frame(
        "link bigint, unused bigint", (1, None), (2, None), (2, None), (None, None)
    )
    foreign_keys = [ForeignKey(column, df, array(column), "t") for column in df.columns]
    records_df = frame("model string, id bigint", ("t", 1), ("other", 2))
    assert rows(audits.audit_foreign_keys(foreign_keys, records_df)) == [
        ("link", 3, 2, 1),
        ("unused", 0, 0, 0),
    ]


def test_detects_wrong_and_missing_remapped_links():
    lines_df = frame(
        "old bigint, new bigint",
        (1, 10),
        (2, 20),
        (2, 10),
        (2, None),
        (3, 10),
        (None, 10),
    )
    report_df = audits.audit_remap(
        lines_df,
        "old",
        "new",
        frame("source_id bigint, target_id bigint", (1, 10), (2, 20)),
    )
    assert rows(
        report_df, "old", "source_exists", "correct", "unlinked", "wrong", "passed"
    ) == [
        (1, True, 1, 0, 0, True),
        (2, True, 1, 1, 1, False),
        (3, False, 0, 0, 1, False),
    ]


def test_detects_missing_duplicate_and_altered_payloads():
    checksum = hashlib.sha1(b"ab").hexdigest()
    attachment_rows = [
        (1, b"ab", checksum),
        (2, b"ab", checksum),
        (2, b"ab", checksum),
        (3, b"", None),
        (4, b"a", checksum),
        (5, b"ab", None),
    ]
    attachments_df = frame(
        "res_id bigint, db_datas binary, checksum string", *attachment_rows
    )
    report_df = audits.audit_payloads(ids(1, 2, 3, 4, 5, 6), attachments_df)
    assert collect_ordered_by_id(report_df, "status") == [
        "ok",
        "several",
        "empty",
        "altered",
        "altered",
        "missing",
    ]


def test_removal_audit_fails_on_remaining_records_or_empty_expectations():
    name_schema = "module string, name string"
    names_df = frame(
        name_schema, ("clean", "a"), ("left", "a"), ("left", "b"), ("empty", None)
    )
    registry_df = frame(
        f"{name_schema}, model string, res_id bigint",
        ("left", "a", "t", 1),
        ("left", "b", "t", 2),
    )
    report_df = audits.audit_removed(
        names_df, registry_df, frame("model string, id bigint", ("t", 1))
    )
    assert rows(report_df) == [
        ("clean", 1, 0, 0, "PASS"),
        ("empty", 0, 0, 0, "FAIL"),
        ("left", 2, 2, 1, "FAIL"),
    ]


def test_detects_values_missing_from_maps():
    key_schema = "field string, record_id bigint"
    values_df = frame(
        f"{key_schema}, company_id bigint",
        ("f", 1, 1),
        ("f", 1, 2),
        ("f", 1, 2),
        ("f", 2, 1),
        ("f", 3, None),
    )
    map_keys_df = frame(f"{key_schema}, tenants array<bigint>", ("f", 1, [1]))
    assert rows(audits.audit_map_coverage(values_df, ids(1, 2, 3), map_keys_df)) == [
        ("f", 4, 3, 2)
    ]
    assert rows(audits.audit_map_coverage(values_df, ids(1), map_keys_df)) == [
        ("f", 3, 2, 1)
    ]


def test_detects_missing_and_extra_links():
    before_df = frame(LINKS_SCHEMA, (1, 1), (1, 1), (2, 1), (2, 2))
    after_df = frame(LINKS_SCHEMA, (1, 1), (2, 2), (3, 3))
    assert rows(audits.audit_links(before_df, after_df)) == [
        (2, [1, 2], [2], [1], []),
        (3, [], [3], [], [3]),
    ]
    assert rows(audits.diff_snapshots(before_df, after_df, before_df.columns)) == [
        (2, 1, "only_before"),
        (3, 3, "only_after"),
    ]


def test_detects_constraint_violations():
    df = frame("code string", ("a",), ("a",), ("b",), (None,), (None,))
    constraints = [
        Constraint("unique", df, "code", unique=True),
        Constraint("required", df, "code", required=True),
        Constraint("allowed", df, "code", allowed=["a"]),
        Constraint("holds", df, "code", allowed=["a", "b"]),
    ]
    assert rows(audits.audit_constraints(constraints)) == [
        ("allowed", "b", 1),
        ("required", "", 2),
        ("unique", "a", 2),
    ]


def test_detects_values_outside_tolerance():
    schema = "id bigint, name string, amount double"
    expected_df = frame(schema, (1, None, 1.0), (2, "a", 1.0), (3, "a", 1.0))
    actual_df = frame(schema, (1, None, 1.005), (2, None, 1.5))
    report_df = audits.audit_expected(
        expected_df, "id", actual_df, {"name": None, "amount": 0.01}
    )
    assert rows(report_df, "id", "column_name") == [
        (2, "amount"),
        (2, "name"),
        (3, "row"),
    ]


def test_count_changes_ignores_duplicates_and_type_widening():
    before_df = frame(
        "id int, a int, b string", (1, 1, "x"), (1, 1, "x"), (2, 2, None), (3, 3, "x")
    )
    after_df = frame(
        "id int, a bigint, b string, c int",
        *[(1, 1, "y", None)] * 2,
        (2, 2, "", 5),
        (4, 4, "x", 5),
    )
    assert rows(audits.count_changes(before_df, after_df, "id")) == [
        ("rows_added", None, 1),
        ("rows_removed", None, 1),
        ("values_changed", "b", 2),
        ("values_changed", "c", 1),
    ]


def test_checks_never_pass_vacuously_and_errors_are_isolated(spark):
    module_guard = {"modules": ["on"]}
    checks = [
        Check("holds", "t", "id IS NULL OR id > 0", **module_guard),
        Check("null_rule", "t", "id > 0", **module_guard),
        Check("no_rows", "t", "true", "id > 9", **module_guard),
        Check("bad_column", "t", "missing > 0", **module_guard),
        Check(
            "raises_in_a_task", "t", "raise_error('planted') IS NULL", **module_guard
        ),
        Check("no_module", "t", "true"),
        Check("module_off", "t", "true", modules=["on", "off"]),
        Check("no_table", "absent", "true", **module_guard),
        Check("no_column", "t", "missing > 0", needs=["t.missing"], **module_guard),
    ]
    results_df = run_checks(
        Snapshot(spark, {"t": ids(1, None).repartition(2)}), checks, ["on"]
    )
    assert [row[1:] for row in results_df.collect()] == [
        ("PASS", 2, 0),
        ("FAIL", 2, 1),
        ("FAIL", 0, 0),
        *[("FAIL", None, None)] * 3,
        *[("SKIP", None, None)] * 3,
    ]
    assert rows(summarize_checks(results_df)) == [(1, 5, 3, "FAIL")]


def test_findings_summary_truncates_id_list_but_keeps_exact_count(spark):
    findings_df = as_findings(spark.range(8, 50_000), "t", "common").union(
        as_findings(ids(3), "t", "rare")
    )
    assert rows(summarize_findings(findings_df, listed=4)) == [
        ("common", "t", 49_992, "8, 9, 10, 11"),
        ("rare", "t", 1, "3"),
    ]


def test_detects_link_remapped_to_deleted_target():
    links_df = frame("old bigint, new bigint", (1, 11), (2, 12))
    crosswalk_df = links_df.toDF("source_id", "target_id")
    assert rows(
        audits.audit_remap(links_df, "old", "new", crosswalk_df, ids(11)),
        "old",
        "wrong",
    ) == [(1, 0), (2, 1)]


def test_checks_validate_snapshot_against_recorded_expectations():
    before_df = frame(
        "subject_id int, value double", (1, 1.5), (2, 2.5), (3, None), (4, 4.5)
    )
    expectations_df = record_expectations(
        {
            "price": before_df,
            "first": before_df.where("subject_id = 1"),
            "none": before_df.limit(0),
        }
    )
    after_df = frame(
        "subject_id bigint, actual double", (1, 1.5), (2, 2.501), (3, 3.5), (5, 5.5)
    )
    snapshot = Snapshot(
        after_df.sparkSession, {"t": after_df, "expectations": expectations_df}
    )
    exact_match = "string(actual) = expected"
    checks = [
        Check("changed", "t", exact_match, modules=["on"], expects="price"),
        Check(
            "close",
            "t",
            "abs(actual - double(expected)) < 0.01",
            "subject_id < 4",
            ["on"],
            expects="price",
        ),
        Check("same", "t", exact_match, modules=["on"], expects="first"),
        Check("no key", "t", exact_match, modules=["on"], expects="none"),
        Check("no module", "t", exact_match, modules=["off"], expects="first"),
        Check("no table", "absent", exact_match, modules=["on"], expects="first"),
    ]
    assert rows(run_checks(snapshot, checks, ["on"])) == [
        ("changed", "FAIL", 3, 2),
        ("close", "PASS", 2, 0),
        *((code, "SKIP", None, None) for code in ("no key", "no module", "no table")),
        ("same", "PASS", 1, 0),
    ]
    results_df = evaluate_expectations(snapshot, checks, ["on"])
    assert rows(results_df.where("code = 'changed'").drop("code")) == [
        (1, "1.5", "1.5", "PASS"),
        (2, "2.5", "2.501", "FAIL"),
        (3, None, None, "SKIP"),
        (4, "4.5", None, "FAIL"),
        (5, None, None, "SKIP"),
    ]
    assert set(rows(results_df.where("code LIKE 'no %'"), "actual", "result")) == {
        (None, "SKIP")
    }
    assert rows(
        run_checks(Snapshot(after_df.sparkSession, {"t": after_df}), checks[:1]),
        "result",
    ) == [("SKIP",)]


def test_audit_links_collects_lists_only_for_mismatched_owners(spark):
    skewed_links_df = spark.range(1_000_000).selectExpr(
        "1L AS owner_id", "id AS item_id"
    )
    report_df = audits.audit_links(
        skewed_links_df.union(frame("owner_id bigint, item_id bigint", (2, 7))),
        skewed_links_df,
    )
    assert [tuple(row) for row in report_df.collect()] == [(2, [7], [], [7], [])]
    plan = physical_plan(report_df).partition("== Initial Plan ==")[0]
    assert plan.rindex("collect_list") < plan.index("LeftSemi")
