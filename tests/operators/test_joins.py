import pytest
from pyspark.sql.functions import expr, spark_partition_id

from rowferry.functions.ordering import archived_last, highest_first, latest_first
from rowferry.operators.joins import (
    deduplicate_by_key,
    fan_out_join,
    insert_missing,
    asof_join,
    lookup,
    matching,
    upsert,
    without,
)
from tests.helpers import configured, frame, physical_plan, rows

# Lower the thresholds so that a few megabytes trigger the same join behavior as terabytes do with the defaults.
LARGE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    df = spark.range(90_000, numPartitions=8)
    return df.selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )


@pytest.mark.parametrize("where", [None, "id > 0"])
def test_lookup_distinguishes_matched_null_value_from_no_match(where):
    left = frame("id bigint, key string", (1, "a"), (2, "b"), (3, None))
    right = frame("key string, value int", ("a", None), (None, 9))
    assert rows(lookup(left, right, "key", found="found", where=where)) == [
        (1, "a", None, True),
        (2, "b", None, False),
        (3, None, None, False),
    ]


def test_lookup_passes_through_rows_not_matching_condition():
    left = frame(
        "id bigint, key int, due boolean", (1, 7, True), (2, 7, False), (3, 7, None)
    )
    joined = lookup(left, frame("key int, value int", (7, 9)), "key", where="due")
    assert rows(joined, "id", "value") == [(1, 9), (2, None), (3, None)]


@pytest.mark.parametrize(
    ("join", "expected"), [(lookup, 90_000), (matching, 60_000), (without, 30_000)]
)
def test_skew_join_optimization_applies_when_joining_aggregate(
    spark, skewed, join, expected
):
    key_counts = spark.range(90_000).groupBy(expr("id div 2 AS key")).count()
    with configured(LARGE_JOIN_CONF):
        joined = join(skewed, key_counts, "key")
        assert len(joined.collect()) == expected
        assert "skew=true" in physical_plan(joined)


def test_deduplicate_by_key_reduces_groups_before_shuffle(skewed):
    deduplicated = deduplicate_by_key(skewed, ["key"], [highest_first("id")])
    pre_shuffle_plan = physical_plan(deduplicated).split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan and "Partial" in pre_shuffle_plan
    assert rows(deduplicated.where("key = 0"), "id") == [(89_997,)]


def test_deduplicate_by_key_respects_null_ordering():
    df = frame(
        "key int, id bigint, active boolean, day string",
        (1, 1, True, "2024-01-01"),
        (1, 2, None, None),
        (2, 3, False, "2024-01-01"),
        (2, 4, True, None),
        (2, 5, True, "1960-01-01"),
        (None, 6, True, None),
    )
    deduplicated = deduplicate_by_key(
        df, ["key"], [archived_last(), latest_first("date(day)"), "id"]
    )
    assert rows(deduplicated, "key", "id") == [(None, 6), (1, 2), (2, 5)]


def test_insert_missing_and_upsert_use_null_safe_key_matching():
    existing = frame("key int, value string", (1, "old"), (None, "old"))
    incoming = frame("key int, value string", (2, "new"), (None, "new"))
    assert rows(insert_missing(existing, incoming, ["key"])) == [
        (None, "old"),
        (1, "old"),
        (2, "new"),
    ]
    assert rows(upsert(existing, incoming, ["key"])) == [
        (None, "new"),
        (1, "old"),
        (2, "new"),
    ]
    assert rows(upsert(None, incoming, ["key"])) == rows(incoming)


def test_fan_out_join_matches_inner_join_and_balances_skew_on_both_sides(spark):
    left = spark.range(1200).selectExpr(
        "id AS a", "IF(id < 1020, IF(id < 1000, 1, 2), id) AS key"
    )
    right = spark.range(1100).selectExpr(
        "id AS b", "IF(id < 1020, IF(id < 1000, 2, 1), id) AS key"
    )
    joined = fan_out_join(left, right, "key", rows_per_tile=400)
    assert rows(joined, "key", "a", "b") == rows(
        left.join(right, "key"), "key", "a", "b"
    )
    partition_sizes = [
        size for _, size in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_asof_join_selects_latest_strictly_earlier_event_across_blocks(block_size):
    events = [
        (key, ts, f"{key}{ts}") for key in "ab" for ts in (3, 4, 20, 50 + ord(key) % 2)
    ]
    queries = [(key, ts) for key in "abc" for ts in range(0, 70, 2)]
    join_inputs = frame("key string, at int", *queries), frame(
        "key string, at int, value string", *events
    )
    prior_values = [
        [
            value
            for event_key, event_ts, value in events
            if event_key == key and event_ts < ts
        ]
        for key, ts in queries
    ]
    expected = [
        (*row, values[-1] if values else None)
        for row, values in zip(queries, prior_values)
    ]
    assert rows(asof_join(*join_inputs, ["key"], "at", "value", block_size)) == expected
