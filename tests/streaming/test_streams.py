import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime
from itertools import count
from pathlib import Path
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from rowferry.sources.catalog import MESSAGES, PROPERTY_VALUES
from rowferry.sources.target import Target
from rowferry.streaming.batches import Inbox
from rowferry.streaming.messages import (
    QUARANTINE_TABLE,
    stream_last_customer_message,
    stream_message_catch_up,
)
from rowferry.streaming.properties import stream_property_upserts
from tests.helpers import make_snapshot, frame, rows, read_target


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return Inbox(str(tmp_path / "inbox"), files_per_batch=1)


def append_input_file(inbox, spec, *records):
    frame(spec.columns, *records).coalesce(1).write.parquet(inbox.folder, mode="append")


def crash_in_first_batch(monkeypatch, run_stream, *, after_recording):
    """Inject a failure into the first batch of `run_stream`, just before or after its ledger entry is written."""
    original_record = Target.record

    def failing_record(self, entry):
        if after_recording:
            original_record(self, entry)
        raise OSError("planted failure")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="planted failure"
    ):
        patch.setattr(Target, "record", failing_record)
        run_stream()


@pytest.mark.parametrize("after_recording", [False, True])
def test_migrates_messages_exactly_once_despite_duplicates_and_crash(
    spark, inbox, target, monkeypatch, after_recording
):
    source = make_snapshot(hr_contracts=[{"id": 1, "employee_id": 9}])
    activity = {
        "id": 1,
        "kind": "tax_activity",
        "model": "hr_contracts",
        "res_id": 1,
        "sent_at": datetime(2024, 1, 1),
    }

    def run_stream():
        return stream_message_catch_up(spark, source, inbox, target)

    append_input_file(
        inbox, MESSAGES, activity, activity, activity | {"id": 2, "res_id": 404}
    )
    crash_in_first_batch(monkeypatch, run_stream, after_recording=after_recording)
    append_input_file(
        inbox,
        MESSAGES,
        activity,
        activity | {"id": 3, "model": "other", "sent_at": datetime(1999, 1, 1)},
        {"id": 4},
    )
    assert rows(run_stream(), "id", "model", "res_id", "outcome") == [
        (1, "partners", 9, "moved"),
        (2, "hr_contracts", 404, "quarantined"),
        (3, "other", 1, "copied"),
        (4, None, None, "quarantined"),
    ]
    assert rows(read_target(target)[QUARANTINE_TABLE], "id") == [(2,), (4,)]


def test_late_arriving_lower_id_does_not_overwrite_last_customer_message(
    spark, inbox, target
):
    source = make_snapshot(doc_files=[{"id": 1, "channel": "chat", "partner_id": 5}])
    reply = {"model": "doc_files", "res_id": 1, "author_id": 5}
    assert rows(stream_last_customer_message(spark, source, inbox, target)) == []
    append_input_file(inbox, MESSAGES, reply | {"id": 7})
    stream_last_customer_message(spark, source, inbox, target)
    append_input_file(
        inbox,
        MESSAGES,
        reply | {"id": 6, "sent_at": datetime(2030, 1, 1)},
        reply | {"id": 8, "author_id": 6},
    )
    assert rows(stream_last_customer_message(spark, source, inbox, target)) == [
        (1, 7, None)
    ]


def test_replayed_batch_is_not_counted_twice(spark, inbox, target, monkeypatch):
    append_input_file(inbox, PROPERTY_VALUES, {"id": 2, "value_text": "old"}, {"id": 3})
    crash_in_first_batch(
        monkeypatch,
        lambda: stream_property_upserts(spark, inbox, target),
        after_recording=True,
    )
    append_input_file(inbox, PROPERTY_VALUES, {"id": 1, "value_text": "older"})
    result_df = stream_property_upserts(spark, inbox, target)
    assert rows(result_df, "property_id", "value_text", "versions") == [(3, None, 3)]


def test_small_batches_do_not_rewrite_the_table(spark, inbox, target):
    append_input_file(
        inbox, PROPERTY_VALUES, *({"id": key, "company_id": key} for key in range(20))
    )
    stream_property_upserts(spark, inbox, target)
    for key in range(3):
        append_input_file(inbox, PROPERTY_VALUES, {"id": 100 + key, "company_id": key})
    assert rows(
        stream_property_upserts(spark, inbox, target), "sum(versions)", "count(*)"
    ) == [(23, 20)]
    assert spark.read.parquet(f"{target}/current_properties/*").count() == 20 + 3


def test_readers_see_a_small_batch_while_the_stream_runs(spark, inbox, target):
    def read_table_after_batch(batch_id):
        deadline = time.monotonic() + 120
        while not any(
            entry.batch == batch_id for entry in Target(spark, target).entries
        ):
            assert time.monotonic() < deadline
            time.sleep(0.1)
        return read_target(target)["current_properties"]

    append_input_file(
        inbox, PROPERTY_VALUES, *({"id": key, "company_id": key} for key in range(20))
    )
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            stream_property_upserts,
            spark,
            replace(inbox, poll_every="1 second"),
            target,
        )
        try:
            assert read_table_after_batch(0).count() == 20
            append_input_file(
                inbox,
                PROPERTY_VALUES,
                {"id": 100, "company_id": 0},
                {"id": 101, "company_id": None},
            )
            current_df = read_table_after_batch(1)
            assert current_df.count() == 21 and not stream_future.done()
            assert rows(
                current_df.where("property_id > 19"), "company_id", "versions"
            ) == [(None, 1), (0, 2)]
        finally:
            for query in spark.streams.active:
                query.stop()


def test_concurrently_started_streams_all_use_rocksdb_state_store(
    spark, inbox, target, monkeypatch
):
    source = make_snapshot(hr_contracts=[])
    original_start = DataStreamWriter.start
    call_counter = count()
    second_entered = Event()
    first_started = Event()
    append_input_file(inbox, MESSAGES, {"id": 1}, {"id": 1})

    def overlapping_start(writer):
        """Force a race between the two streams, unless their starts are serialized.

        The second stream enters before the first starts, then starts after the first has restored the session config.
        """
        if next(call_counter) == 0:
            second_entered.wait(3)
        else:
            second_entered.set()
            first_started.wait(60)
            time.sleep(0.5)
        query = original_start(writer)
        first_started.set()
        return query

    def run_stream(name):
        return rows(
            stream_message_catch_up(spark, source, inbox, f"{target}/{name}"), "id"
        )

    monkeypatch.setattr(DataStreamWriter, "start", overlapping_start)
    with ThreadPoolExecutor() as pool:
        assert list(pool.map(run_stream, "ab")) == [[(1,)], [(1,)]]
    first_offset_logs = Path(target).glob("*/_streams/*/offsets/0")
    assert [
        "RocksDBStateStoreProvider" in log.read_text() for log in first_offset_logs
    ] == [True, True]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
