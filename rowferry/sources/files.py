"""Read, write, validate and import file-based snapshots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from rowferry.frames import create_literal_df, union_all
from rowferry.sources.catalog import CATALOG, DATABASE_TABLES, TableSpec
from rowferry.sources.file_store import load_attachment_contents
from rowferry.sources.formats import read_table
from rowferry.sources.scratch import make_unique_path
from rowferry.sources.snapshot import Outcome, Snapshot, SnapshotError
from rowferry.sources.storage import Location
from rowferry.sources.target import COMPLETION_JOB_NAME, LEDGER_DIR, Target


def open_snapshot(
    spark: SparkSession,
    folder: str,
    format: str = "parquet",
    catalog: Sequence[TableSpec] = CATALOG,
) -> Snapshot:
    """Open a snapshot folder lazily, reading and validating each table on first access.

    The folder is either an export, with a file or folder `<table>.<format>` or `<table>` per declared table,
    or a completed target. An incomplete target raises `SnapshotError`.
    """
    location = Location(spark, folder)
    file_names = set(location.names())
    if not file_names:
        raise SnapshotError(f"no snapshot at {folder}")
    if LEDGER_DIR in file_names:
        target = Target(spark, folder)
        if target.last(COMPLETION_JOB_NAME) is None:
            raise SnapshotError(f"the migration into {folder} has not been completed")
        return target.tables()
    loaders = {
        spec.name: partial(read_table, spark, f"{location.path}/{name}", spec, format)
        for spec in catalog
        for name in (spec.name, f"{spec.name}.{format}")
        if name in file_names
    }
    return Snapshot(spark, loaders)


def read_snapshot(
    spark: SparkSession,
    folder: str,
    format: str = "parquet",
    catalog: Sequence[TableSpec] = CATALOG,
) -> Snapshot:
    """Open a snapshot and validate every table eagerly. Only optional tables and columns may be missing."""
    snapshot = open_snapshot(spark, folder, format, catalog)
    missing = snapshot.lacking(spec.name for spec in catalog if not spec.optional)
    if missing:
        raise SnapshotError(f"{folder} lacks required tables: {', '.join(missing)}")
    snapshot.prefetch(snapshot)
    return snapshot


def write_snapshot(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> Target:
    """Atomically write `tables` as a complete snapshot."""
    target = Target(spark, folder)
    renamed = tables.renamed if isinstance(tables, Snapshot) else {}
    target.commit(COMPLETION_JOB_NAME, Outcome(tables=tables, renamed=renamed))
    return target


def describe_snapshot(
    spark: SparkSession,
    folder: str,
    format: str = "parquet",
    catalog: Sequence[TableSpec] = DATABASE_TABLES,
) -> DataFrame:
    """Validate an export and summarize its tables.

    Returns one row per declared table with its status (`read` or `absent`), row count, distinct key count and
    missing optional columns. A key count below the row count indicates duplicate rows in the export.
    """
    snapshot = read_snapshot(spark, folder, format, catalog)

    def summarize_table(spec: TableSpec) -> DataFrame:
        df = snapshot[spec.name]
        absent_columns = sorted(set(spec.optional_columns) - set(df.columns))
        return df.agg(
            lit(spec.name).alias("table_name"),
            lit("read").alias("status"),
            count("*").alias("row_count"),
            count_distinct(spec.key).alias("key_count"),
            lit(",".join(absent_columns)).alias("absent_columns"),
        )

    summary_dfs = [summarize_table(spec) for spec in catalog if spec.name in snapshot]
    absent_tables = [
        {"table_name": spec.name, "status": "absent"}
        for spec in catalog
        if spec.name not in snapshot
    ]
    return union_all(
        [
            *summary_dfs,
            create_literal_df(spark, absent_tables, "table_name string, status string"),
        ]
    )


def import_snapshot(
    spark: SparkSession,
    export: str,
    folder: str | None = None,
    format: str = "parquet",
    file_store: str | None = None,
) -> DataFrame:
    """Convert an export in any format to a typed Parquet snapshot and reconcile it against the export.

    Returns each written table's `row_count` and an `intact` flag, which is true if its row count and sum of row
    hashes match the export. If `file_store` is given, attachment contents are loaded from it.
    """
    source = read_snapshot(spark, export, format)
    if file_store:
        source = source.replacing(
            {"attachments": load_attachment_contents(source["attachments"], file_store)}
        )
    written_tables = write_snapshot(
        spark, source, folder or make_unique_path(spark, "import_snapshot")
    ).tables()

    def reconcile_table(name: str) -> DataFrame:
        row_hash_sql = "CAST(xxhash64(*) AS decimal(20))"
        written_hashes_df = written_tables[name].selectExpr(
            "1 AS side", f"{row_hash_sql} AS digest"
        )
        return written_hashes_df.union(
            source[name].selectExpr("-1", f"-{row_hash_sql}")
        ).selectExpr(
            f"'{name}' AS table_name",
            "count_if(side > 0) AS row_count",
            "(sum(side) = 0 AND sum(digest) = 0) IS NOT FALSE AS intact",
        )

    return union_all(map(reconcile_table, source))
