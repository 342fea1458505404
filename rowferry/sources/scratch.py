"""Materialize intermediate tables in the cluster's shared storage.

Results that are reused, or fed into the next iteration of a loop, are written as Parquet under
`spark.checkpoint.dir`. Unlike cached blocks, they survive executor loss and give Spark accurate size
statistics for planning the next join.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from rowferry.sources.storage import Location, MaterializedTable, store

# Up to this many scans, recomputing a table is cheaper than materializing it.
MAX_UNMATERIALIZED_SCANS = 4

_current_scratch_space: ContextVar[str | None] = ContextVar(
    "scratch_space", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local sessions fall back to a temporary folder."""
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowferry-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/rowferry/{purpose}-{uuid.uuid4().hex}"


class _ScratchFolder(Location):
    """A randomly named temporary folder. These are the only folders the library ever deletes."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, make_unique_path(spark, "scratch"))

    def remove(self) -> None:
        self._system.delete(self._handle, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._handle)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized inside this context on exit. Others are kept until the application ends."""
    folder = _ScratchFolder(spark)
    token = _current_scratch_space.set(folder.path)
    try:
        yield
    finally:
        _current_scratch_space.reset(token)
        folder.remove()


def materialize_measuring(df: DataFrame, **metrics: Column) -> MaterializedTable:
    """Materialize `df`, collecting its row count and aggregate `metrics` in the same pass."""
    scratch_path = _current_scratch_space.get()
    if scratch_path:
        return store(df, f"{scratch_path}/{uuid.uuid4().hex}", metrics)
    folder = _ScratchFolder(df.sparkSession)
    materialized = store(df, folder.path, metrics)
    folder.remove_at_exit()
    return materialized


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage and read it back to truncate its lineage."""
    return materialize_measuring(df).table


def truncate_long_lineage(df: DataFrame) -> DataFrame:
    """Materialize `df` if its plan has more than `MAX_UNMATERIALIZED_SCANS` scans; otherwise return it unchanged."""
    scan_count = df._jdf.queryExecution().analyzed().collectLeaves().size()
    return df if scan_count <= MAX_UNMATERIALIZED_SCANS else materialize(df)
