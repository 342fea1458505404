"""Streaming upserts into a keyed target table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from rowferry.frames import create_literal_df
from rowferry.sources.merging import Merge
from rowferry.sources.target import Target
from rowferry.streaming.batches import Inbox, commit_batches


def upsert_stream(
    stream_df: DataFrame,
    inbox: Inbox,
    target: Target,
    table: str,
    transform_batch: Callable[[DataFrame], DataFrame],
    merge: Merge,
) -> DataFrame:
    """Upsert each micro-batch of `stream_df` into `table`, and return the table as read back from the target.

    `transform_batch` converts a batch to the table's schema. Each batch is stored as a set of changes and merged on
    read, so the table is up to date as soon as the batch is committed, without being rewritten.
    """
    commit_batches(
        stream_df,
        inbox,
        target,
        table,
        lambda batch_df: {table: transform_batch(batch_df)},
        merge,
    )
    written_tables = target.tables()
    return (
        written_tables[table]
        if table in written_tables
        else transform_batch(
            create_literal_df(target.spark, [], stream_df.schema.toDDL())
        )
    )
