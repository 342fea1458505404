from pathlib import Path

import pytest

from rowferry.cli import EXIT_CHECKS_FAILED, main
from rowferry.jobs.certificates.migration import get_crosswalk_mappings
from rowferry.jobs.documents.folders import migrate_documents, remap_folder_references
from rowferry.jobs.documents.links import column_to_links, dedupe_tag_names
from rowferry.jobs.framework import load_expected_sql
from rowferry.jobs.messaging.revisions import link_revision_parents
from rowferry.jobs.payroll.contracts import migrate_states_and_periods
from rowferry.jobs.registry.records import cascade_delete_folders
from rowferry.plans.audits import audit_upgraded_snapshot
from rowferry.plans.database import UPGRADE_PLAN, upgrade_database
from rowferry.plans.directory import get_all_jobs
from rowferry.plans.runner import run_plan, flatten_plan
from rowferry.plans.verification import (
    VERIFICATION_JOB_NAME,
    verify_target,
    verify_upgrade,
)
from rowferry.sources.files import open_snapshot, read_snapshot
from rowferry.sources.snapshot import Outcome, Snapshot
from rowferry.sources.target import Target
from tests.helpers import (
    to_multiset,
    make_snapshot,
    load_into_duckdb,
    rows,
    stored_plans,
    read_target,
)


def files(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@pytest.fixture(scope="module")
def upgraded(spark, small_tables, tmp_path_factory):
    """Return the target of an upgrade resumed after failing between writing a job's data and its ledger entry."""
    target_dir = str(tmp_path_factory.mktemp("upgrade"))
    original_record = Target.record

    def record_or_fail(self, entry):
        if entry.job == "link_revision_parents":
            raise OSError("planted failure")
        original_record(self, entry)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="planted failure"
    ):
        patch.setattr(Target, "record", record_or_fail)
        upgrade_database(spark, small_tables, target_dir)
    files_before = files(target_dir)
    upgrade_database(spark, small_tables, target_dir)
    assert files_before.items() <= files(target_dir).items()
    return target_dir


def test_ledger_records_each_job_once_and_rerun_is_idempotent(
    spark, small_tables, upgraded
):
    files_before = files(upgraded)
    connection = load_into_duckdb(small_tables)
    steps = [(stage, job) for stage, jobs in flatten_plan(UPGRADE_PLAN) for job in jobs]
    documents_sql = "SELECT id FROM doc_files UNION ALL SELECT id FROM folders"
    expected = [
        (
            job.__name__,
            seq,
            stage,
            len(
                connection.sql(
                    documents_sql
                    if job is migrate_documents
                    else load_expected_sql(job)
                )
            ),
        )
        for seq, (stage, job) in enumerate(steps, 1)
    ]
    assert to_multiset(
        upgrade_database(spark, small_tables, upgraded).collect()
    ) == to_multiset(expected)
    assert files(upgraded) == files_before


def test_target_is_complete_snapshot_with_changes_from_all_jobs(
    spark, small_tables, upgraded
):
    before = open_snapshot(spark, small_tables)
    after = read_snapshot(spark, upgraded)
    assert to_multiset(after["attachments"].collect()) == to_multiset(
        before["attachments"].collect()
    )
    assert after["messages"].count() == before["messages"].count()
    assert {"legacy_folder_id", "parent_id"} <= set(after["messages"].columns)
    assert {"date_from", "legacy_voluntary_rate", "project_by_company"} <= set(
        after["hr_contracts"].columns
    )
    assert {"voluntary_rate", "credit_limit_by_company"} <= set(
        after["partners"].columns
    )
    assert after["findings"].select("job").distinct().count() > 3


@pytest.mark.parametrize(
    ("table", "column", "parent"),
    [
        ("doc_files", "folder_id", "doc_files"),
        ("doc_files", "certificate_id", "certificates"),
        ("document_access", "document_id", "doc_files"),
        ("folder_crosswalk", "target_id", "doc_files"),
        (
            "messages",
            "IF(model = 'doc_files' AND legacy_folder_id IS NOT NULL, res_id, NULL)",
            "doc_files",
        ),
    ],
)
def test_new_ids_preserve_referential_integrity(upgraded, table, column, parent):
    after = read_target(upgraded)
    referenced_ids = set(rows(after[table], column)) - {(None,)}
    assert referenced_ids and referenced_ids <= set(rows(after[parent], "id"))


def test_writes_messages_once_and_counts_reports_without_storing_them(spark, target):
    source = make_snapshot(
        folders=[{"id": 1}], messages=[{"id": 1, "model": "folders", "res_id": 1}]
    )
    run_plan(
        {"pre": UPGRADE_PLAN["pre"]},
        source,
        Target(spark, target),
        decide_on_source=True,
        keep_reports=False,
    )
    assert (
        len(list(Path(target, "messages").iterdir())) == 1
        and not Path(target, "_reports").exists()
    )
    assert rows(
        read_target(target)["messages"], "model", "legacy_folder_id", "parent_id"
    ) == [("doc_files", 1, None)]
    assert Target(spark, target).last("remap_folder_references").result_rows == 1


@pytest.mark.parametrize(
    ("job", "scans"), [(link_revision_parents, 3), (remap_folder_references, 4)]
)
def test_job_outputs_avoid_redundant_message_scans(
    spark, small_tables, target, job, scans
):
    with stored_plans() as plans:
        job(spark, small_tables, target)
    assert sum(plan.count("messages.parquet") for plan in plans) == scans


def test_uncommitted_output_is_hidden_and_resume_preserves_ids_and_tokens(
    spark, target, monkeypatch
):
    source = make_snapshot(
        folders=[{"id": 1}],
        messages=[{"id": 1, "kind": "revision"}],
        hr_contracts=[{"id": 1}],
    )
    plan = {
        "pre": [migrate_documents, link_revision_parents, migrate_states_and_periods]
    }
    original_record = Target.record

    def record_or_fail(self, entry):
        if entry.job == "link_revision_parents":
            raise OSError("planted failure")
        original_record(self, entry)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="planted failure"
    ):
        patch.setattr(Target, "record", record_or_fail)
        run_plan(plan, source, Target(spark, target))
    documents = rows(read_target(target)["doc_files"], "id", "access_token")
    assert Path(target, "messages").exists() and "messages" not in read_target(target)
    for _ in range(2):
        run_plan(plan, source, Target(spark, target))
        assert rows(Target(spark, target).ledger(), "seq", "result_rows") == [
            (1, 1),
            (2, 1),
            (3, 1),
        ]
        assert rows(read_target(target)["doc_files"], "id", "access_token") == documents
        assert read_target(target)["messages"].count() == 1


def test_stores_keys_for_paired_partners_and_reports_unpaired_partners(
    small_tables, upgraded
):
    pairings = (
        load_into_duckdb(small_tables)
        .sql(load_expected_sql(get_all_jobs()["pair_certificate_keys"]))
        .order("partner_id")
    )
    after = read_target(upgraded)
    certificates_df = after["certificates"].selectExpr(
        "id AS target_id", "private_key_id AS id"
    )
    mapped_df = (
        get_crosswalk_mappings(after, "certificates")
        .where("source_model = 'partners'")
        .join(certificates_df, "target_id")
    )
    linked_rows = rows(
        mapped_df.join(after["certificate_keys"], "id"), "source_id", "fingerprint"
    )
    assert (
        linked_rows
        and linked_rows
        == pairings.filter("linked").select("partner_id, fingerprint").fetchall()
    )
    unlinked_df = after["findings"].where(
        "reason = 'key_unlinked' AND table_name = 'partners'"
    )
    assert (
        rows(unlinked_df, "record_id")
        == pairings.filter("NOT linked").select("partner_id").fetchall()
    )


def test_audit_matches_expected_sql_and_upgrade_reports_broken_references(
    spark, damaged_tables, target
):
    expected = (
        load_into_duckdb(damaged_tables)
        .sql(load_expected_sql(audit_upgraded_snapshot))
        .fetchall()
    )
    assert to_multiset(
        audit_upgraded_snapshot(spark, damaged_tables, target).collect()
    ) == to_multiset(expected)
    findings_df = Target(spark, target).findings()
    broken_df, reported_df = (
        findings_df.where(findings_df.reason == reason)
        for reason in ("broken_reference", "record_deleted")
    )
    assert (
        rows(broken_df, "table_name", "record_id")
        == rows(reported_df, "table_name", "record_id")
        != []
    )


def test_skips_job_with_missing_input_tables(spark, target):
    source = Snapshot(spark, {"setup_records": make_snapshot()["setup_records"]})
    run_plan(
        {"pre": [migrate_documents, dedupe_tag_names]}, source, Target(spark, target)
    )
    assert rows(
        Target(spark, target).ledger(), "seq", "result_rows", "totals['skipped_for']"
    ) == [
        (1, None, "doc_files, folders"),
        (2, 0, None),
    ]


def test_jobs_with_conflicting_writes_are_not_committed(spark, target):
    with pytest.raises(ValueError, match="same table"):
        run_plan(
            {"pre": [(migrate_documents, column_to_links)]},
            make_snapshot(),
            Target(spark, target),
        )
    assert not read_target(target)


def test_verification_counts_unresolved_violations(spark, damaged_tables, target):
    connection = load_into_duckdb(damaged_tables)
    for job_name in (
        "dedupe_tag_names",
        "relink_certificates",
        "migrate_states_and_periods",
    ):
        connection.sql(load_expected_sql(get_all_jobs()[job_name])).create(job_name)
    expected = connection.sql("""
        SELECT code, if(bool_or(broken), 'FAIL', 'PASS'), count(*), count_if(broken)
        FROM (
            SELECT 'DOC1' AS code, false AS broken FROM folders
            UNION ALL SELECT 'DOC2', folder_id NOT IN (SELECT id FROM folders) FROM doc_files
            UNION ALL SELECT 'TAG1', bool_or(collides) FROM dedupe_tag_names GROUP BY id
            UNION ALL SELECT 'CRT1', outcome = 'unmapped' FROM relink_certificates WHERE outcome <> 'none'
            UNION ALL SELECT 'STA1', false FROM hr_contracts
            UNION ALL SELECT 'STA2', date_to < date_from FROM migrate_states_and_periods
        )
        GROUP BY code
        """).fetchall()
    results_df = verify_upgrade(spark, damaged_tables, target)
    assert to_multiset(results_df.collect()) == to_multiset(
        [*expected, ("FLT1", "SKIP", None, None)]
    )
    assert main(["verify", damaged_tables, target]) == EXIT_CHECKS_FAILED


def test_verification_passes_valid_upgrade_and_detects_missing_rows(spark, target):
    # Synthetic test certificate.
    certificate = {
        "res_model": "edi_certificates",
        "res_field": "sign_cert",
        "db_datas": b"CERT:0123456789abcdef;",
    }
    source = make_snapshot(
        app_modules=[{"name": "gone", "fate": "removed"}],
        external_ids=[(1, "gone", "folder", "folders", 2, None)],
        folders=[{"id": 1}, {"id": 2}],
        doc_files=[
            {"id": 1, "folder_id": 1, "certificate_id": 4},
            {"id": 2, "folder_id": 2},
        ],
        attachments=[{"id": 1, "res_id": 4, **certificate}],
        setup_records=[{"id": key, "model": "tag", "name": "x"} for key in (1, 2)],
        hr_contracts=[{"id": 1, "state": "cancel"}],
    )
    cascade_delete_folders(spark, source, target)
    verify_upgrade(spark, source, target)
    assert Target(spark, target).last(VERIFICATION_JOB_NAME).totals == {
        "passed": 6,
        "failed": 0,
        "skipped": 1,
        "verdict": "PASS",
    }

    empty_tables = {name: df.limit(0) for name, df in read_target(target).items()}
    Target(spark, target).commit("loss", Outcome(tables=empty_tables))
    assert to_multiset(rows(verify_target(spark, source, target), "result")) == {
        ("FAIL",): 6,
        ("SKIP",): 1,
    }
