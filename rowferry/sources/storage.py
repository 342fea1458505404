"""File and table I/O for any file system that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr


class Location:
    """A path on a Hadoop-compatible file system, for listings and small metadata files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def names(self) -> list[str]:
        """Return the sorted file and subfolder names, or an empty list if this folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._handle)
        )

    def contains(self, other: Location) -> bool:
        """Return whether `other` is this folder or one of its descendants."""
        return other._qualified().startswith(self._qualified())

    def read_text(self) -> str:
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically by renaming a temporary file. An existing file is never overwritten."""
        temp_file = Location(self._spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_file._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_file._handle, self._handle):
            raise FileExistsError(self.path)

    def _qualified(self) -> str:
        return self._system.makeQualified(self._handle).toString() + "/"


class MaterializedTable(NamedTuple):
    """A table read back from storage, with the row count and metrics collected during the write."""

    table: DataFrame
    rows: int
    metrics: dict[str, object]


def store(
    df: DataFrame, path: str, metrics: Mapping[str, Column] | None = None
) -> MaterializedTable:
    """Write `df` as Parquet to a path that must not exist, computing aggregate `metrics` in the same pass."""
    observation = Observation()
    aggregates = [aggregate.alias(name) for name, aggregate in (metrics or {}).items()]
    df.observe(observation, expr("count(*) AS _rows"), *aggregates).write.parquet(
        path, mode="errorifexists"
    )
    observed_metrics = dict(observation.get)
    row_count = observed_metrics.pop("_rows")
    return MaterializedTable(
        df.sparkSession.read.schema(df.schema).parquet(path),
        row_count,
        observed_metrics,
    )
