"""The certificates in this module are synthetic test data."""

from decimal import Decimal
from hashlib import sha1

import pytest
from pyspark.sql.functions import lit

from rowferry.cli import EXIT_CHECKS_FAILED, main
from rowferry.jobs.audits.expectations import RECORDED_CHECKS, record_old_values
from rowferry.jobs.certificates.links import relink_certificates
from rowferry.jobs.documents.folders import migrate_documents
from rowferry.jobs.properties.conversion import convert_company_properties
from rowferry.operators.checks import run_checks
from rowferry.plans.expectations import CONFIRMATION_JOB_NAME, confirm_expectations
from rowferry.plans.runner import run_plan
from rowferry.sources.snapshot import Outcome, SnapshotError
from rowferry.sources.target import Target
from tests.helpers import make_snapshot, rows, read_target

CERTIFICATE = b"CERT:0123456789abcdef;"


def make_source_snapshot():
    carrier = {
        "model": "partners",
        "field": "carrier_account",
        "type": "char",
        "res_id": "partners,1",
    }
    certificate_ref = {"res_model": "edi_certificates", "res_field": "sign_cert"}
    return make_snapshot(
        app_modules=[
            {"name": name, "state": "installed"}
            for name in ("base", "documents", "payroll")
        ],
        companies=[{"id": key} for key in (2, 3, 10)],
        partners=[{"id": 1}, {"id": 2}],
        property_values=[
            carrier | {"id": 1, "value_text": "all"},
            carrier | {"id": 2, "company_id": 3},
        ],
        folders=[{"id": 1, "name": '{"fr_FR": "Devis"}'}],
        doc_files=[
            {"id": 1, "folder_id": 1, "certificate_id": 4},
            {"id": 2, "folder_id": 404},
        ],
        attachments=[certificate_ref | {"id": 1, "res_id": 4, "db_datas": CERTIFICATE}],
        payslip_lines=[
            {"id": 1, "slip_id": 1, "amount": Decimal("-0.50")},
            {"id": 2, "slip_id": 2},
        ],
    )


def test_recorded_expectations_verify_upgrade_without_source_and_detect_later_changes(
    spark, target
):
    source = make_source_snapshot()
    store = Target(spark, target)
    steps = [
        (record_old_values, migrate_documents, convert_company_properties),
        relink_certificates,
    ]
    run_plan({"pre": steps}, source, store)
    store.complete(source)
    expected = {
        "carrier": "2=all,10=all",
        "file_certificate": sha1(CERTIFICATE).hexdigest(),
    }
    expected |= {"file_folder": "Devis", "slip_total": "-0.50"}
    assert rows(confirm_expectations(spark, target)) == [
        row
        for code, text in expected.items()
        for row in ((code, 1, text, text, "PASS"), (code, 2, None, None, "SKIP"))
    ]
    expected_totals = {"passed": 4, "failed": 0, "skipped": 4, "verdict": "PASS"}
    assert Target(spark, target).last(CONFIRMATION_JOB_NAME).totals == expected_totals

    tables = read_target(target)
    edits = {
        "app_modules": tables["app_modules"].where("name != 'documents'"),
        "partners": tables["partners"].where("id != 1"),
        "payslip_lines": tables["payslip_lines"].withColumn(
            "amount", lit(Decimal("1.00"))
        ),
    }
    Target(spark, target).commit("edit", Outcome(tables=edits))
    assert main(["confirm", target]) == EXIT_CHECKS_FAILED
    assert rows(
        Target(spark, target).report(CONFIRMATION_JOB_NAME).where("subject_id = 1"),
        "code",
        "actual",
        "result",
    ) == [
        ("carrier", None, "FAIL"),
        ("file_certificate", None, "SKIP"),
        ("file_folder", None, "SKIP"),
        ("slip_total", "1.00", "FAIL"),
    ]
    assert rows(
        run_checks(read_target(target), RECORDED_CHECKS), "code", "failed"
    ) == list(zip(expected, (1, 0, 0, 1)))


def test_rejects_target_without_recorded_expectations(spark, target):
    with pytest.raises(SnapshotError, match="expectations"):
        confirm_expectations(spark, target)
