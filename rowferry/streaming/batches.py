"""Stream files from an input folder to a target, committing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from rowferry.sources.catalog import TableSpec
from rowferry.sources.merging import Merge
from rowferry.sources.scratch import scratch_space
from rowferry.sources.target import Target

# Late data must not be dropped, so state is never evicted and has to be stored on disk.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_STREAM_START_LOCK = Lock()


@dataclass(frozen=True)
class Inbox:
    """A streaming source that reads new files from a folder.

    By default, the stream processes the available files and stops; rerun it to resume from its checkpoint. If
    `poll_every` is set to a trigger interval such as "1 minute", it runs until it is stopped.
    """

    folder: str
    format: str = "parquet"
    files_per_batch: int = 1000
    poll_every: str | None = None

    def stream(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        reader = spark.readStream.schema(spec.schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.format(self.format).load(self.folder)


def commit_batches(
    stream_df: DataFrame,
    inbox: Inbox,
    target: Target,
    stream_name: str,
    transform_batch: Callable[[DataFrame], Mapping[str, DataFrame]],
    merge: Merge | None = None,
) -> None:
    """Transform each micro-batch into rows per table and append them to `target`, or upsert them if `merge` is given.

    Spark replays any batch whose completion was not checkpointed. The ledger tracks the last committed batch ID,
    so replays are idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_commit = target.last(stream_name)
        if last_commit and batch_id <= last_commit.batch:
            # Consume the replayed batch so that stateful operators still update their state.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_space(target.spark):
            target.commit_batch(stream_name, batch_id, transform_batch(batch_df), merge)

    trigger = (
        {"processingTime": inbox.poll_every}
        if inbox.poll_every
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{target.location.path}/_streams/{stream_name}"
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        query = writer.foreachBatch(process_batch).trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily default the session to the RocksDB state store. A query keeps the config it starts with.

    A lock serializes query startup, so one stream cannot unset the config just before another reads it.
    """
    with _STREAM_START_LOCK:
        missing_conf = {
            key: value
            for key, value in _ROCKSDB_STATE_STORE_CONF.items()
            if spark.conf.get(key, None) is None
        }
        try:
            for key, value in missing_conf.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key in missing_conf:
                spark.conf.unset(key)
