from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext

from rowferry.llm import exchange
from rowferry.llm.exchange import Spans, assign_buckets, iter_bucket_slices, find_spans

RECORDS, RUN_SIZE = 9000, 100


def make_task_id_matcher():
    """Build a matcher that emits one record per document and reports the reduce task's attempt ID as its span start."""

    def make_spans(doc_ids, start):
        return Spans(
            doc_ids,
            np.zeros_like(doc_ids),
            np.full_like(doc_ids, start),
            np.full_like(doc_ids, start + 1),
        )

    class TaskIdMatcher:
        run_size = RUN_SIZE

        def records(self, batches):
            return (batch["doc"].to_numpy() for batch in batches)

        def routes(self, records):
            return (records << 32) // RECORDS

        def deal(self, run, num_buckets):
            run = np.sort(run)
            slices = iter_bucket_slices(assign_buckets(self.routes(run), num_buckets))
            return {
                bucket: [run[rows].tobytes()] for bucket, rows in slices
            }, make_spans(run[:0], 0)

        def reopen(self, block):
            return np.frombuffer(block[0], np.int64)

        def settle(self, blocks):
            return make_spans(
                np.concatenate(list(map(self.reopen, blocks))),
                TaskContext.get().taskAttemptId(),
            )

    return TaskIdMatcher()


@pytest.mark.parametrize("parcels_per_run", [512, 16], ids=["one level", "two levels"])
def test_buckets_per_reduce_task_are_bounded_with_few_partitions(
    spark, monkeypatch, parcels_per_run
):
    monkeypatch.setattr(exchange, "_MAX_PARCELS_PER_RUN", parcels_per_run)
    docs_df = spark.range(RECORDS, numPartitions=4).selectExpr(
        "id AS doc", "0L AS variant"
    )
    span_rows = (
        find_spans(docs_df, make_task_id_matcher(), RECORDS)
        .selectExpr("doc", "explode(spans) AS span")
        .collect()
    )
    assert sorted(row.doc for row in span_rows) == list(range(RECORDS))
    assert (
        max(Counter(row.span for row in span_rows).values())
        <= exchange._MAX_BUCKETS_PER_TASK * RUN_SIZE
    )
