"""Generate row numbers and new ids without a database sequence or a single-partition window."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    monotonically_increasing_id,
    shiftright,
)

from rowferry.frames import run_concurrently, union_all
from rowferry.operators.joins import lookup, without
from rowferry.sources.scratch import materialize_measuring

# monotonically_increasing_id() stores the position within the partition in this many low bits.
_POSITION_BITS = 33


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add consecutive row numbers starting at 1, sorted by `order_by`, which must uniquely identify a row.

    Rows are range-sorted and materialized so the numbers stay stable across later reads. Only partition sizes
    are collected to the driver, to close the gaps between partitions.
    """
    indexed_df = df.orderBy(*order_by).withColumn(
        output_col, monotonically_increasing_id()
    )
    materialized_df, row_count, metrics = materialize_measuring(
        indexed_df, last_slot=F.max(output_col)
    )
    position = col(output_col)
    if row_count and metrics["last_slot"] >= row_count:
        partition_id = shiftright(output_col, _POSITION_BITS).cast("int")
        partition_sizes = dict(materialized_df.groupBy(partition_id).count().collect())
        offsets, rows_before = [], 0
        for index in range(max(partition_sizes) + 1):
            offsets.append(f"{(index << _POSITION_BITS) - rows_before}L")
            rows_before += partition_sizes.get(index, 0)
        position = position - get(expr(f"array({', '.join(offsets)})"), partition_id)
    return materialized_df.withColumn(output_col, position + 1)


def get_max_id(*id_dfs: DataFrame | None) -> int:
    """Return the maximum value across single-column DataFrames, floored at 0. `None` inputs are ignored."""
    dfs = [df.toDF("id") for df in id_dfs if df is not None]
    return union_all(dfs).selectExpr("greatest(max(id), 0)").first()[0] if dfs else 0


def allocate_ids(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    *existing_ids: DataFrame | None,
) -> DataFrame:
    """Assign each row a new id in `order_by` order, starting above the maximum id in `existing_ids`."""
    tasks = [
        lambda: number_rows(df, order_by, output_col),
        lambda: get_max_id(*existing_ids),
    ]
    numbered_df, max_id = run_concurrently(df.sparkSession, operator.call, tasks)
    return numbered_df.withColumn(output_col, col(output_col) + max_id)


class RenumberResult(NamedTuple):
    rows: DataFrame
    crosswalk: DataFrame


def renumber(
    df: DataFrame, crosswalk: DataFrame | None, *existing_ids: DataFrame | None
) -> RenumberResult:
    """Map each row's `id` to a `target_id` using `crosswalk` (source_id, target_id), allocating one if unmapped.

    New ids are greater than `existing_ids` and all previously allocated ids, and are appended to the crosswalk.
    """
    mapped_df = None
    if crosswalk is not None:
        mapped_df = lookup(df, crosswalk, {"source_id": "id"}).where(
            "target_id IS NOT NULL"
        )
        df = without(df, crosswalk, {"source_id": "id"})
        existing_ids = (*existing_ids, crosswalk.select("target_id"))
    allocated_df = allocate_ids(df, ["id"], "target_id", *existing_ids)
    new_mappings = allocated_df.selectExpr("id AS source_id", "target_id")
    return RenumberResult(
        union_all([mapped_df, allocated_df]), union_all([crosswalk, new_mappings])
    )
