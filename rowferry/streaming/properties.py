"""Stream property table changes so that a trial migration can be updated incrementally without a full rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowferry.sources.catalog import PROPERTY_VALUES
from rowferry.sources.merging import Merge
from rowferry.sources.target import Target
from rowferry.streaming.batches import Inbox
from rowferry.streaming.upserts import upsert_stream

KEY = ["model", "field", "res_id", "company_id"]
PROPERTY_VALUE_COLUMNS = [
    "value_integer",
    "value_float",
    "value_datetime",
    "value_text",
    "value_reference",
]


def _to_version_records(batch: DataFrame) -> DataFrame:
    return batch.selectExpr(
        *KEY, "id AS property_id", *PROPERTY_VALUE_COLUMNS, "1L AS versions"
    )


def stream_property_upserts(
    spark: SparkSession, inbox: Inbox, target: str
) -> DataFrame:
    """Upsert into `current_properties`, keeping the row with the highest ID and a `versions` count for each key."""
    stream_df = inbox.stream(spark, PROPERTY_VALUES)
    merge = Merge(KEY, "property_id", summed=["versions"])
    return upsert_stream(
        stream_df,
        inbox,
        Target(spark, target),
        "current_properties",
        _to_version_records,
        merge,
    )
