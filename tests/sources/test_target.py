from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from rowferry.frames import run_concurrently
from rowferry.jobs.framework import open_target
from rowferry.operators.findings import as_findings
from rowferry.sources.files import open_snapshot
from rowferry.sources.merging import Merge
from rowferry.sources.scratch import materialize, scratch_space, get_shared_folder
from rowferry.sources.snapshot import Outcome, Snapshot, SnapshotError
from rowferry.sources.storage import Location
from rowferry.sources.target import Entry, Target
from tests.helpers import frame, ids, rows, read_target


def test_output_without_a_ledger_entry_is_invisible(spark, target):
    store = Target(spark, target)
    store.commit("first", Outcome(tables={"t": ids(1)}))
    store.write("stopped", Outcome(tables={"t": ids(2)}))
    assert rows(read_target(target)["t"]) == [(1,)]
    Target(spark, target).commit("stopped", Outcome(tables={"t": ids(3)}))
    assert rows(read_target(target)["t"]) == [(3,)]


def test_commit_is_atomic_when_one_write_fails(spark, target):
    failing_df = spark.range(1).selectExpr("CAST(raise_error('planted') AS int) AS id")
    with pytest.raises(PySparkException, match="planted"):
        Target(spark, target).commit(
            "job", Outcome(tables={"good": ids(1), "bad": failing_df})
        )
    assert not read_target(target)


def test_group_commit_recovers_from_crash_between_ledger_entries(
    spark, target, monkeypatch
):
    store = Target(spark, target)
    original_publish = Location.publish_text
    entries = [store.write(name, Outcome(tables={name: ids(1)})) for name in "abc"]

    def failing_publish(file, text):
        if not file.path.endswith("1.json"):
            raise OSError("planted failure")
        original_publish(file, text)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="planted failure"
    ):
        patch.setattr(Location, "publish_text", failing_publish)
        store.record_together(entries)
    assert sorted(read_target(target)) == ["a", "b", "c"]
    Target(spark, target).commit("d", Outcome())
    assert rows(spark.read.json(f"{target}/_ledger/*.json"), "seq", "job") == list(
        enumerate("abcd", 1)
    )


def test_concurrent_writer_is_rejected(spark, target):
    first_writer = Target(spark, target)
    second_writer = Target(spark, target)
    first_writer.commit("one", Outcome())
    with pytest.raises(FileExistsError):
        second_writer.commit("other", Outcome())
    assert rows(Target(spark, target).ledger(), "job") == [("one",)]


def test_target_opens_as_snapshot_only_after_completion(spark, target):
    store = Target(spark, target)
    store.commit("job", Outcome(tables={"new": ids(2)}, renamed={"old": "new"}))
    with pytest.raises(SnapshotError, match="not been completed"):
        open_snapshot(spark, target)
    store.complete(Snapshot(spark, {"old": ids(1), "untouched": ids(7)}))
    snapshot = open_snapshot(spark, target)
    assert sorted(snapshot) == ["findings", "new", "untouched"]
    assert rows(snapshot["old"]) == [(2,)]


def test_rerun_does_not_drop_or_duplicate_findings(spark, target):
    for flagged_df in (ids(1, 2), ids(2)):
        Target(spark, target).commit(
            "job", Outcome(findings=as_findings(flagged_df, "t", "odd"))
        )
    assert rows(Target(spark, target).findings(), "record_id") == [(1,), (2,)]


def test_opening_target_reads_few_ledger_entries_regardless_of_batch_count(
    spark, target, monkeypatch
):
    store = Target(spark, target)
    store.commit("job", Outcome(tables={"t": ids(1)}))
    for batch_id in range(1000):
        store.record(Entry(f"stream{batch_id % 2}", batch=batch_id))
    files_read = []
    original_read_text = Location.read_text
    monkeypatch.setattr(
        Location,
        "read_text",
        lambda file: files_read.append(file) or original_read_text(file),
    )
    reopened = Target(spark, target)
    assert len(files_read) == 3
    assert rows(reopened.ledger(), "seq", "job") == [
        (1, "job"),
        (1000, "stream0"),
        (1001, "stream1"),
    ]
    assert rows(reopened.tables()["t"]) == [(1,)]


@pytest.mark.parametrize("merge", [None, Merge(["key"], "version", ["seen"])])
def test_compacts_small_parts_without_rewriting_large_part(spark, target, merge):
    store = Target(spark, target)
    schema = "key int, version int, seen bigint"
    store.commit_batch(
        "stream", 0, {"t": frame(schema, *((key, 0, 1) for key in range(100)))}, merge
    )
    base_part = store.last("stream").outputs["t"].folder
    for batch_id in range(1, 21):
        store.commit_batch(
            "stream",
            batch_id,
            {"t": frame(schema, (batch_id % 2 or None, batch_id, 1))},
            merge,
        )
        assert (
            len(parts := store.last("stream").outputs["t"].parts) <= 8
            and base_part in parts
        )
    result_df = read_target(target)["t"]
    assert rows(result_df, "count(*)", "sum(seen)") == [(101 if merge else 120, 120)]
    assert rows(result_df.where("version > 18"), "key", "seen") == (
        [(None, 10), (1, 11)] if merge else [(None, 1), (1, 1)]
    )


def test_target_must_be_outside_source(spark, tmp_path):
    for overlapping_path in (f"{tmp_path}/old", f"file://{tmp_path}/old/new"):
        with pytest.raises(ValueError, match="outside the source"):
            open_target(spark, f"{tmp_path}/old/", overlapping_path, "job")
    assert (
        open_target(spark, f"{tmp_path}/old", f"{tmp_path}/older", "job").entries == []
    )


def test_intermediate_tables_are_written_to_shared_folder(spark):
    shared_folder = Location(spark, get_shared_folder(spark))
    assert shared_folder.contains(Location(spark, materialize(ids(1)).inputFiles()[0]))


def test_scratch_space_removes_only_its_own_tables(spark):
    outer_df = materialize(ids(1))
    with scratch_space(spark):
        scratch_files = [
            Location(spark, df.inputFiles()[0])
            for df in run_concurrently(spark, materialize, [ids(2), ids(3)])
        ]
        assert all(file.exists() for file in scratch_files)
    assert not any(file.exists() for file in scratch_files)
    assert rows(outer_df) == [(1,)]


def test_a_cluster_never_falls_back_to_a_local_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert get_shared_folder(cluster_session) == "hdfs:///shared"
