"""All certificates and keys in this module are synthetic test data."""

import shutil

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from rowferry.cli import EXIT_BAD_SNAPSHOT, EXIT_CHECKS_FAILED, main
from rowferry.jobs.audits.integrity import (
    audit_polymorphic_references,
    audit_references,
)
from rowferry.jobs.registry.models import rename_model_references
from rowferry.operators.joins import lookup
from rowferry.plans.audits import AUDITS, audit_target
from rowferry.plans.database import upgrade_database
from rowferry.sources.files import write_snapshot
from rowferry.sources.snapshot import Outcome
from rowferry.sources.target import Target
from tests.helpers import make_snapshot, frame, rows, read_target

SIGNING_CERTIFICATE_REF = {"res_model": "edi_certificates", "res_id": 4}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Write a snapshot where folder 1 migrates to document 3, colliding with message 2's deleted file id."""
    line = {"contract_id": 1, "salary_rule_id": 7, "employee_id": 2, "fund_id": 1}
    messages = [
        (1, "folders", 1),
        (2, "doc_files", 3),
        (2, "doc_files", 3),
        (3, "partners", 2),
        (4, "tableless", 1),
    ]
    tables = make_snapshot(
        companies=[
            {"id": 1, "account_folder_id": 1},
            {"id": 2, "account_folder_id": 404},
        ],
        partners=[
            {"id": 1},
            *({"id": key, "share": False, "group_ids": [key]} for key in (2, 3)),
        ],
        folders=[{"id": 1, "write_group_ids": [2], "read_group_ids": [3]}],
        doc_files=[
            {"id": 1, "folder_id": 1, "certificate_id": 4},
            {"id": 2, "folder_id": 404, "owner_id": 404},
        ],
        attachments=[
            SIGNING_CERTIFICATE_REF
            | {
                "id": 1,
                "res_field": "sign_cert",
                "db_datas": b"CERT:0123456789abcdef;",
            },
            SIGNING_CERTIFICATE_REF
            | {"id": 2, "res_field": "sign_key", "db_datas": b"KEY:0123456789abcdef:;"},
        ],
        setup_records=[{"id": 7, "model": "salary_rule"}],
        hr_contracts=[{"id": 1}],
        payslip_lines=[
            line | {"id": 1},
            line | {"id": 2, "contract_id": 404, "pension_account_id": 404},
        ],
        messages=[
            dict(zip(["id", "model", "res_id"], message))
            for message in [*messages, (5, "partners", None)]
        ],
        external_ids=[
            (1, "m", "folder", "folders", 1, None),
            (2, "m", "contract", "hr_contracts", 1, None),
        ],
    )
    return write_snapshot(
        spark, tables, str(tmp_path_factory.mktemp("source"))
    ).location.path


@pytest.fixture(scope="module")
def original(spark, source, tmp_path_factory):
    target_dir = str(tmp_path_factory.mktemp("upgraded"))
    upgrade_database(spark, source, target_dir)
    return target_dir


@pytest.fixture
def upgraded(original, target):
    return shutil.copytree(original, target)


def edit(spark, target_dir, **tables):
    Target(spark, target_dir).commit("edit", Outcome(tables=tables))


def findings(spark, target_dir, job_name, *columns):
    return rows(
        Target(spark, target_dir).findings().where(col("job") == job_name), *columns
    )


def test_valid_upgrade_reports_only_preexisting_orphans(spark, source, upgraded):
    assert rows(audit_target(spark, source, upgraded, "references")) == [
        ("company.folder", 2, 1, 0, "PASS"),
        ("document.certificate", 1, 0, 0, "PASS"),
        ("document.folder", 1, 0, 0, "PASS"),
        ("document.owner", 3, 1, 0, "PASS"),
        ("line.contract", 2, 1, 0, "PASS"),
        ("line.pension", 2, 1, 0, "PASS"),
        ("line.rule", 2, 0, 0, "PASS"),
        ("message.record", 4, 2, 0, "PASS"),
        ("registry.record", 2, 0, 0, "PASS"),
    ]
    id_collision = ("messages", 2, "id_taken_by_new_record")
    assert findings(
        spark, upgraded, "audit_target_references", "table_name", "record_id", "reason"
    ) == [id_collision]
    assert id_collision in findings(
        spark, upgraded, "remap_folder_references", "table_name", "record_id", "reason"
    )


def test_missing_record_and_wrong_id_fail_even_if_id_is_absent_from_source(
    spark, source, upgraded
):
    tables = read_target(upgraded)
    lines_df = tables["payslip_lines"].withColumn("contract_id", lit(404))
    edit(
        spark,
        upgraded,
        payslip_lines=lines_df,
        certificates=tables["certificates"].limit(0),
    )
    assert main(["audit", source, upgraded, "references"]) == EXIT_CHECKS_FAILED
    report_df = Target(spark, upgraded).report("audit_target_references")
    assert rows(report_df.where("result = 'FAIL'"), "edge", "inherited", "broken") == [
        ("document.certificate", 0, 1),
        ("line.contract", 1, 1),
    ]


def test_valid_references_skip_row_level_comparison_with_source(
    spark, source, upgraded, monkeypatch
):
    lines_df = read_target(upgraded)["payslip_lines"]
    copies_df = lines_df.where("id = 1").withColumn(
        "id", explode(sequence(lit(1001), lit(2000)))
    )
    edit(spark, upgraded, payslip_lines=lines_df.union(copies_df))
    compared_row_counts = []

    def lookup_spy(df, other, on, **options):
        if "row_id" in on:
            compared_row_counts.append(df.count())
        return lookup(df, other, on, **options)

    monkeypatch.setattr("rowferry.jobs.audits.upgraded.lookup", lookup_spy)
    assert ("line.contract", 1002, 1, 0, "PASS") in rows(
        audit_target(spark, source, upgraded, "references")
    )
    assert 0 < sum(compared_row_counts) < 20


def test_audits_resolve_merged_folders_and_renamed_models(spark, source, upgraded):
    rename_model_references(spark, source, upgraded)
    assert main(["audit", source, upgraded, "references"]) == 0
    foreign_key_df = audit_references(spark, upgraded).where(
        "edge = 'doc_files.folder_id'"
    )
    assert rows(foreign_key_df, "checked", "orphans") == [(1, 0)]
    renamed_df = audit_polymorphic_references(spark, upgraded).where(
        "model IN ('agreements', 'contacts')"
    )
    # Message 5 has a model but a null res_id, so it was already an orphan before the rename.
    assert rows(renamed_df, "model", "checked", "orphans") == [
        ("agreements", 1, 0),
        ("contacts", 2, 1),
    ]


def test_access_audit_detects_missing_extra_and_changed_grants(spark, source, upgraded):
    assert main(["audit", source, upgraded, "access"]) == 0
    grants = [
        (1, 2, "edit"),
        (1, 2, "edit"),
        (1, 3, "edit"),
        (2, 9, "view"),
        (3, 2, "edit"),
        (404, 2, "view"),
    ]
    edit(
        spark,
        upgraded,
        document_access=frame(
            "document_id bigint, partner_id bigint, role string", *grants
        ),
    )
    assert rows(audit_target(spark, source, upgraded, "access")) == [
        ("file", 1, 2, 2, 0, 0, 1, False),
        ("file", 2, 0, 1, 0, 1, 0, False),
        ("folder", 1, 2, 1, 1, 0, 0, False),
    ]
    assert findings(
        spark, upgraded, "audit_target_access", "table_name", "record_id", "detail"
    ) == [
        ("doc_files", 1, "partner 3: demanded view, stored edit"),
        ("doc_files", 2, "partner 9: demanded nothing, stored view"),
        ("document_access", None, "partner 2: demanded nothing, stored view"),
        ("folders", 1, "partner 3: demanded view, stored nothing"),
    ]
    assert Target(spark, upgraded).entries[-1].totals["verdict"] == "FAIL"


def test_certificate_audit_fails_on_empty_key_and_deleted_certificate(
    spark, source, upgraded
):
    def get_failure_counts():
        report_df = audit_target(spark, source, upgraded, "certificates")
        return dict(rows(report_df.where("result = 'FAIL'"), "code", "failed"))

    assert get_failure_counts() == {}
    tables = read_target(upgraded)
    edit(
        spark,
        upgraded,
        certificate_keys=tables["certificate_keys"].withColumn("content", lit(b"")),
    )
    assert get_failure_counts() == {"live_target": 1, "key_linked": 1}
    edit(spark, upgraded, certificates=tables["certificates"].limit(0))
    assert get_failure_counts() == {
        "live_target": 2,
        "key_linked": 1,
        "source_mapped": 1,
        "document_link": 1,
    }
    finding_rows = findings(
        spark,
        upgraded,
        "audit_target_certificates",
        "table_name",
        "record_id",
        "reason",
        "detail",
    )
    assert (
        finding_rows[0] == ("doc_files", 1, "document_link_failed", None)
        and len(finding_rows) == 4
    )


@pytest.mark.parametrize("subject", AUDITS)
def test_rejects_target_missing_audited_tables(source, target, subject):
    assert main(["audit", source, target, subject]) == EXIT_BAD_SNAPSHOT
