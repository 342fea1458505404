"""Read a table and enforce its declared schema. Types are never inferred from values."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    from_json,
    json_object_keys,
    lit,
    timestamp_add,
    to_binary,
    unix_micros,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StructType

from rowferry.sources.catalog import TableSpec
from rowferry.sources.snapshot import SnapshotError

# RFC 4180 as exported by databases: an unquoted empty field is null and a quoted one is an empty string.
# Multiline fields make files unsplittable, so export large tables as multiple files.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "nullValue": "\0",
    "mode": "FAILFAST",
}

_WIDER_TYPES = {
    "tinyint": {"smallint", "int", "bigint"},
    "smallint": {"int", "bigint"},
    "int": {"bigint"},
    "float": {"double"},
}


def read_table(
    spark: SparkSession, path: str, spec: TableSpec, format: str = "parquet"
) -> DataFrame:
    """Read a table in any format that Spark supports. Missing optional columns are not added."""
    if format == "json":
        return _read_json_lines(spark, path, spec)
    if format == "csv":
        return conform(
            spark.read.options(**CSV_OPTIONS).csv(path), spec, parse_text=True
        )
    return conform(spark.read.format(format).load(path), spec)


def conform(df: DataFrame, spec: TableSpec, parse_text: bool = False) -> DataFrame:
    """Validate `df` against `spec` and losslessly cast its columns to the declared types.

    Undeclared columns pass through. With `parse_text`, string columns are parsed into their declared type: arrays,
    maps and structs from JSON, and binary from base64.
    """
    _require_columns(spec, df.columns)
    actual_types = {field.name: field.dataType.simpleString() for field in df.schema}
    conversions = {}
    for field in spec.schema:
        declared_type = field.dataType.simpleString()
        actual_type = actual_types.get(field.name, declared_type)
        if actual_type == declared_type:
            continue
        column = col(field.name)
        if declared_type in _WIDER_TYPES.get(actual_type, ()):
            conversions[field.name] = column.cast(field.dataType)
        elif (actual_type, declared_type) == ("timestamp", "timestamp_ntz"):
            conversions[field.name] = _utc_wall_clock(column)
        elif actual_type == "string" and parse_text:
            conversions[field.name] = _parse(column, field.dataType)
        else:
            raise SnapshotError(
                f"column {spec.name}.{field.name} is {actual_type}, but is declared as {declared_type}"
            )
    return df.withColumns(conversions) if conversions else df


def _require_columns(spec: TableSpec, columns: Collection[str]) -> None:
    missing = [
        name
        for name in spec.schema.names
        if name not in columns and name not in spec.optional_columns
    ]
    if missing:
        raise SnapshotError(
            f"table {spec.name} lacks required columns: {', '.join(missing)}"
        )


def _read_json_lines(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read JSON Lines. There is no header, so a column is present if any record has its key, even with a null value."""
    keys_df = spark.read.text(path).select(
        explode(json_object_keys("value")).alias("key")
    )
    present_columns = {
        row.key
        for row in keys_df.where(col("key").isin(spec.schema.names))
        .distinct()
        .collect()
    }
    if not present_columns and keys_df.isEmpty():
        present_columns = set(spec.schema.names)
    _require_columns(spec, present_columns)
    schema = StructType(
        [field for field in spec.schema if field.name in present_columns]
    )
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def _utc_wall_clock(timestamp: Column) -> Column:
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), expr("TIMESTAMP_NTZ'1970-01-01'")
    )


def _parse(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return from_json(text, data_type, {"mode": "FAILFAST"})
    if isinstance(data_type, BinaryType):
        return to_binary(text, lit("base64"))
    return text.cast(data_type)
