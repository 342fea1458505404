"""What Spark's driver holds during an upgrade is bounded: running actions, their plans and their broadcasts."""

import time

import pytest

from rowferry import frames
from rowferry.jobs.framework import job
from rowferry.operators.checks import Check
from rowferry.operators.joins import lookup
from rowferry.plans.audits import AUDITS, Audit, audit_target
from rowferry.plans.runner import Relay, run_plan
from rowferry.plans.verification import verify_target
from rowferry.sources.scratch import materialize
from rowferry.sources.snapshot import Outcome, Snapshot
from rowferry.sources.target import Target
from tests.helpers import configured, physical_plan, rows, stored_plans, read_target

THRESHOLDS = (
    "spark.sql.autoBroadcastJoinThreshold",
    "spark.sql.adaptive.autoBroadcastJoinThreshold",
)


@pytest.fixture(scope="module")
def compressed(spark):
    """A million rows whose files lie below the default broadcast threshold, although the rows take 16 MB."""
    return materialize(spark.range(1_000_000))


def is_broadcast(table, other):
    """Whether a join of the two tables has run as a broadcast."""
    counted = table.join(other, "id").groupBy().count()
    counted.collect()
    return "BroadcastHashJoin" in physical_plan(counted)


def test_nested_actions_share_one_limit(spark):
    running, seen = set(), []

    def leaf(key):
        running.add(key)
        time.sleep(0.05)
        seen.append(len(running))
        running.remove(key)
        return key

    def branch(number):
        return frames.run_concurrently(
            spark, leaf, range(10 * number, 10 * number + 10)
        )

    assert sum(frames.run_concurrently(spark, branch, range(10)), []) == list(
        range(100)
    )
    assert 1 < max(seen) <= frames.MAX_CONCURRENT_ACTIONS


def test_plans_do_not_multiply_along_a_relay(spark, target):
    def adding(column):
        def add(db):
            values = db["values"].selectExpr("id", f"id AS {column}")
            return Outcome(
                tables={
                    "lines": lookup(
                        db["lines"], values, "id", where=f"hash(id, '{column}') != 0"
                    )
                }
            )

        add.__name__ = f"add_{column}"
        return job("lines", "values")(add)

    source = Snapshot(
        spark, {name: materialize(spark.range(2)) for name in ("lines", "values")}
    )
    with stored_plans() as plans:
        run_plan({"pre": [Relay(map(adding, "abcdef"))]}, source, Target(spark, target))
    assert rows(read_target(target)["lines"]) == [(0,) * 7, (1,) * 7]
    assert max(plan.count("FileScan") for plan in plans) <= 7


def test_jobs_broadcast_by_measured_size_and_leave_the_settings_as_they_were(
    spark, target, compressed
):
    seen = []
    before = [spark.conf.get(key, None) for key in THRESHOLDS]

    @job()
    def joining(db):
        seen.extend(
            is_broadcast(compressed, other)
            for other in (compressed, compressed.where("id < 9"))
        )
        raise OSError("planted failure")

    with pytest.raises(OSError, match="planted failure"):
        run_plan({"pre": [joining]}, Snapshot(spark, {}), Target(spark, target))
    assert seen == [False, True]
    assert [spark.conf.get(key, None) for key in THRESHOLDS] == before

    with configured({THRESHOLDS[0]: "-1"}), pytest.raises(
        OSError, match="planted failure"
    ):
        run_plan({"pre": [joining]}, Snapshot(spark, {}), Target(spark, target))
    assert seen[2:] == [False, False]


def test_a_verification_broadcasts_no_table_that_is_small_only_on_disk(
    spark, target, compressed
):
    def subjects(db):
        return spark.range(1).selectExpr(
            f"{is_broadcast(compressed, compressed)} AS collected"
        )

    results = verify_target(
        spark, Snapshot(spark, {}), target, [Check("join", subjects, "NOT collected")]
    )
    assert rows(results) == [("join", "PASS", 1, 0)]


def test_an_audit_broadcasts_no_table_that_is_small_only_on_disk(
    spark, target, compressed, monkeypatch
):
    def compare(db):
        return Outcome(
            spark.range(1).selectExpr(
                f"{is_broadcast(compressed, compressed)} AS collected"
            )
        )

    monkeypatch.setitem(AUDITS, "join", Audit(compare, ()))
    assert rows(audit_target(spark, Snapshot(spark, {}), target, "join")) == [(False,)]
