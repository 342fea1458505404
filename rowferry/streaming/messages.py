"""Streaming jobs for the message log, whose records can be late, out of order or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from rowferry.frames import create_literal_df, union_all
from rowferry.functions.basics import case_when
from rowferry.jobs.framework import Source, as_snapshot, open_target
from rowferry.operators.joins import lookup, matching
from rowferry.sources.catalog import MESSAGES
from rowferry.sources.merging import Merge
from rowferry.sources.scratch import materialize
from rowferry.streaming.batches import Inbox, commit_batches
from rowferry.streaming.upserts import upsert_stream

MIGRATED_TABLE = "caught_up_messages"
QUARANTINE_TABLE = "quarantined_messages"
LAST_REPLIES_TABLE = "last_replies"


def stream_message_catch_up(
    spark: SparkSession, source: Source, inbox: Inbox, target: str
) -> DataFrame:
    """Migrate incoming messages exactly once while the legacy system is still writing them.

    Tax activities are reassigned from their contract to its employee. Messages with no record reference, or whose
    contract is missing from `source`, go to a quarantine table. Returns the union of both tables after the run.
    """
    contracts_df = as_snapshot(spark, source)["hr_contracts"].select(
        "id", "employee_id"
    )
    sink = open_target(spark, source, target, MIGRATED_TABLE)
    outcome = case_when(
        [
            (
                "model IS NULL OR res_id IS NULL OR (model = 'hr_contracts' AND NOT known)",
                "quarantined",
            ),
            ("kind = 'tax_activity' AND employee_id IS NOT NULL", "moved"),
        ],
        "copied",
    )
    reference_updates = {
        "model": expr("IF(outcome = 'moved', 'partners', model)"),
        "res_id": expr("IF(outcome = 'moved', employee_id, res_id)"),
    }

    def migrate_batch(batch_df: DataFrame) -> dict[str, DataFrame]:
        # Materialize the batch so stateful deduplication runs only once. Read it back in the caller's session, because
        # a stateful stream's session disables adaptive execution and would send a skewed contract key to a single task.
        input_df = spark.read.schema(batch_df.schema).parquet(
            *materialize(batch_df).inputFiles()
        )
        joined_df = lookup(
            input_df,
            contracts_df,
            {"id": "res_id"},
            found="known",
            where="model = 'hr_contracts'",
        )
        messages_df = (
            joined_df.withColumn("outcome", outcome)
            .withColumns(reference_updates)
            .drop("employee_id", "known")
        )
        is_quarantined = col("outcome") == "quarantined"
        return {
            MIGRATED_TABLE: messages_df.where(~is_quarantined),
            QUARANTINE_TABLE: messages_df.where(is_quarantined),
        }

    commit_batches(
        inbox.stream(spark, MESSAGES).dropDuplicates(["id"]),
        inbox,
        sink,
        MIGRATED_TABLE,
        migrate_batch,
    )
    empty_df = create_literal_df(
        spark,
        [],
        "id bigint, model string, res_id bigint, sent_at timestamp_ntz, outcome string",
    )
    written_tables = sink.tables()
    return union_all(
        [
            empty_df,
            written_tables.get(MIGRATED_TABLE),
            written_tables.get(QUARANTINE_TABLE),
        ]
    ).select(*empty_df.columns)


def stream_last_customer_message(
    spark: SparkSession, source: Source, inbox: Inbox, target: str
) -> DataFrame:
    """Upsert the latest customer message (highest ID) for each chat in `source` into `last_replies`."""
    chats_df = as_snapshot(spark, source)["doc_files"].where("channel = 'chat'")

    def get_latest_replies(batch_df: DataFrame) -> DataFrame:
        """Return each chat's latest customer message, pre-aggregating by chat and author to avoid join skew."""
        messages_df = batch_df.selectExpr(
            "res_id AS file_id", "author_id", "id AS last_reply_id", "sent_at"
        )
        latest_by_author_df = Merge(["file_id", "author_id"], "last_reply_id").reduce(
            messages_df
        )
        return matching(
            latest_by_author_df, chats_df, {"id": "file_id", "partner_id": "author_id"}
        ).drop("author_id")

    stream_df = (
        inbox.stream(spark, MESSAGES)
        .where("model = 'doc_files'")
        .select("id", "res_id", "author_id", "sent_at")
    )
    sink = open_target(spark, source, target, LAST_REPLIES_TABLE)
    return upsert_stream(
        stream_df,
        inbox,
        sink,
        LAST_REPLIES_TABLE,
        get_latest_replies,
        Merge(["file_id"], "last_reply_id"),
    )
