"""Validate an upgrade against recorded expectations when the source database is no longer available."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rowferry.jobs.audits.expectations import RECORDED_CHECKS
from rowferry.jobs.registry.release import get_installed_modules
from rowferry.operators.checks import (
    EXPECTATIONS,
    Check,
    summarize_checks,
    evaluate_expectations,
)
from rowferry.sources.scratch import materialize, scratch_space
from rowferry.sources.snapshot import Outcome, SnapshotError
from rowferry.sources.target import Target

CONFIRMATION_JOB_NAME = "confirm_expectations"


def confirm_expectations(
    spark: SparkSession, target: str, checks: Sequence[Check] = RECORDED_CHECKS
) -> DataFrame:
    """Validate `target` against the expectations stored there by `record_old_values`, without reading the source.

    Returns (code, subject_id, expected, actual, result), with `SKIP` where nothing was recorded or the target lacks the
    check's module. The results are written to the target, and their totals and overall verdict to its ledger.
    """
    store = Target(spark, target)
    target_db = store.tables()
    if missing := target_db.lacking([EXPECTATIONS, "app_modules"]):
        raise SnapshotError(f"{target} lacks {', '.join(missing)}")
    installed_modules = get_installed_modules(
        target_db["app_modules"],
        (module for check in checks for module in check.modules),
    )
    with scratch_space(spark):
        results_df = materialize(
            evaluate_expectations(target_db, checks, installed_modules)
        )
        store.commit(
            CONFIRMATION_JOB_NAME,
            Outcome(results_df, totals=summarize_checks(results_df)),
        )
    return store.report(CONFIRMATION_JOB_NAME)
