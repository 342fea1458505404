"""Small helpers for building DataFrames and running their actions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar, copy_context
from functools import reduce
from threading import Semaphore
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import from_json, inline, lit

Item = TypeVar("Item")
Result = TypeVar("Result")

# Bounds driver memory: the driver holds the query plan and broadcast tables of every running action.
MAX_CONCURRENT_ACTIONS = 4

_active_semaphore: ContextVar[Semaphore | None] = ContextVar("held_turns", default=None)


def union_all(dfs: Iterable[DataFrame | None]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and skipping `None` entries."""
    non_null_dfs = [df for df in dfs if df is not None]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), non_null_dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows without starting Python workers."""
    parsed = from_json(
        lit(json.dumps(list(rows))), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect metadata needed to build a plan, such as a field list. Raises if there are more than `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"found more than {limit} {description}")
    return rows


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, inheriting the caller's job group and tags.

    Nested calls share one semaphore: a parent action releases its permit while waiting for its children.
    """
    if len(items) < 2:
        return [action(item) for item in items]
    parent_semaphore = _active_semaphore.get()
    semaphore = parent_semaphore or Semaphore(MAX_CONCURRENT_ACTIONS)

    def run_with_permit(wrapped_action: Callable[[Item], Result], item: Item) -> Result:
        _active_semaphore.set(semaphore)
        with semaphore:
            return wrapped_action(item)

    if parent_semaphore:
        parent_semaphore.release()
    try:
        with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
            # Wrap each action separately because threads must not share one set of local properties.
            tasks = [(inheritable_thread_target(spark)(action), item) for item in items]
            futures = [
                pool.submit(copy_context().run, run_with_permit, *task)
                for task in tasks
            ]
            return [future.result() for future in futures]
    finally:
        if parent_semaphore:
            parent_semaphore.acquire()
