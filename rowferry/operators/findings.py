"""Findings: records that a migration cannot resolve and that need manual review.

A finding identifies a record and a reason. It never contains payloads, passwords or setting values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    lit,
    pmod,
    row_number,
    sort_array,
    xxhash64,
)

from rowferry.functions.basics import Expression, as_column

FINDING_COLUMNS = "table_name string, record_id bigint, reason string, detail string"

_SUMMARY_SALTS = 256


def as_findings(
    df: DataFrame,
    table: Column | str,
    reason: Column | str,
    detail: Expression = "NULL",
    key: Expression = "id",
) -> DataFrame:
    """Return one finding per row. A string passed as `table` or `reason` is treated as a literal."""
    return df.select(
        lit(table).alias("table_name"),
        as_column(key).cast("bigint").alias("record_id"),
        lit(reason).alias("reason"),
        as_column(detail).cast("string").alias("detail"),
    )


def summarize_findings(findings: DataFrame, listed: int = 20) -> DataFrame:
    """Return the exact `record_count` and the `listed` lowest ids (`first_ids`) for each reason and table.

    Findings may be heavily skewed toward one reason, so the lowest ids are first selected within salted partitions.
    """
    group_cols = ["reason", "table_name"]
    salted_window = Window.partitionBy(
        *group_cols, pmod(xxhash64("record_id"), lit(_SUMMARY_SALTS))
    ).orderBy("record_id")
    top_n_df = findings.withColumn("place", row_number().over(salted_window)).where(
        col("place") <= listed
    )
    lowest_ids = F.slice(sort_array(collect_list("record_id")), 1, listed).cast(
        "array<string>"
    )
    examples_df = top_n_df.groupBy(*group_cols).agg(
        array_join(lowest_ids, ", ").alias("first_ids")
    )
    return (
        findings.groupBy(*group_cols)
        .agg(count("*").alias("record_count"))
        .join(examples_df, group_cols)
    )
