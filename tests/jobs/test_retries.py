"""Test retries of tasks that fail after processing their rows, simulating a lost executor."""

import pytest
from pyspark import TaskContext

from rowferry.jobs.documents.folders import migrate_documents
from rowferry.sources.storage import store
from rowferry.sources.target import Target
from tests.helpers import configured, rows, read_target


def store_at_the_second_attempt(df, *arguments):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("planted failure")

    return store(df.mapInArrow(fail_first_attempt, df.schema.toNullable()), *arguments)


def test_ids_tokens_and_counts_are_stable_across_retries(spark, small_tables, target):
    expected = rows(
        migrate_documents(spark, small_tables, secret="made up"),
        "id",
        "origin_id",
        "token",
    )
    with pytest.MonkeyPatch.context() as patch, configured(
        {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        for module in ("scratch", "target"):
            patch.setattr(
                f"rowferry.sources.{module}.store", store_at_the_second_attempt
            )
        migrate_documents(spark, small_tables, target, secret="made up")
    assert (
        rows(read_target(target)["doc_files"], "id", "origin_id", "access_token")
        == expected
    )
    assert Target(spark, target).last("migrate_documents").result_rows == len(expected)
