"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowferry.sources import scratch, storage, target
from rowferry.sources.catalog import CATALOG, CERTIFICATE_FILES, DATABASE_TABLES
from rowferry.sources.snapshot import Snapshot
from rowferry.sources.target import Target


def frame(schema: str, *rows: Sequence | Mapping) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return SparkSession.active().createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def ids(*values: int | None) -> DataFrame:
    return frame("id bigint", *((value,) for value in values))


def make_snapshot(**tables: Sequence[Sequence | Mapping]) -> Snapshot:
    """Build a snapshot from the given rows, leaving all other required tables empty."""
    specs = [spec for spec in CATALOG if spec.name in tables or not spec.optional]
    readers = {
        spec.name: partial(frame, spec.columns, *tables.get(spec.name, ()))
        for spec in specs
    }
    return Snapshot(SparkSession.active(), readers)


def read_target(target_path: str) -> Snapshot:
    """Reload the target's tables from storage."""
    return Target(SparkSession.active(), target_path).tables()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all columns, or the given SQL expressions, as tuples sorted ascending with nulls first."""
    records = map(tuple, (df.selectExpr(*columns) if columns else df).collect())
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def collect_ordered_by_id(df: DataFrame, column: str) -> list:
    """Collect the values of one column, ordered by `id`."""
    return [value for _, value in rows(df, "id", column)]


def to_multiset(records: Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset, treating NaNs as equal and rounding floats to nine decimal places."""

    def normalize(value: object) -> object:
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else round(value, 9)
        if isinstance(value, dict):
            return repr(sorted(value.items()))
        return repr(value) if isinstance(value, list) else value

    return Counter(tuple(map(normalize, row)) for row in records)


def load_into_duckdb(snapshot_dir: str) -> duckdb.DuckDBPyConnection:
    """Load a snapshot's required tables into an in-memory DuckDB database and return the connection."""
    connection = duckdb.connect()
    for spec in (
        CERTIFICATE_FILES,
        *(spec for spec in DATABASE_TABLES if not spec.optional),
    ):
        connection.execute(
            f"CREATE TABLE {spec.name} AS FROM '{snapshot_dir}/{spec.name}.parquet'"
        )
    return connection


@contextmanager
def configured(settings: Mapping[str, str]) -> Iterator[None]:
    conf = SparkSession.active().conf
    previous = {key: conf.get(key) for key in settings}
    for key, value in settings.items():
        conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            conf.set(key, value)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After `collect`, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stored_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every table written inside the block, with auto broadcast joins disabled."""
    plans = []

    def store_spy(df: DataFrame, *args: object) -> storage.MaterializedTable:
        plans.append(physical_plan(df))
        return storage.store(df, *args)

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with configured(
        settings | {"spark.sql.debug.maxToStringFields": "1000"}
    ), pytest.MonkeyPatch.context() as patch:
        for module in (scratch, target):
            patch.setattr(module, "store", store_spy)
        yield plans
