"""Data quality checks with preconditions. No check can pass on missing modules, missing columns or empty input.

A check can also validate a snapshot against *expectations*: values recorded before a migration, indexed by key and
subject id. They verify that nothing changed without requiring access to the old tables.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from rowferry.frames import run_concurrently, create_literal_df, union_all
from rowferry.functions.basics import case_when
from rowferry.sources.snapshot import Snapshot

log = logging.getLogger(__name__)

# Name of the snapshot table that stores (key, subject_id, expected).
EXPECTATIONS = "expectations"


class Check(NamedTuple):
    """A SQL `rule` that every row of `subjects` (a table name or a function of the snapshot) must satisfy.

    `among` filters the subjects. `modules` must be installed and `needs` (`table` or `table.column`) must exist.

    If `expects` is set, the check runs on the expectations recorded under that key instead. Each has its `expected`
    string and is left joined to `subjects` on `subject_id`, so the subject columns are null if the row was deleted.
    """

    code: str
    subjects: str | Callable[[Snapshot], DataFrame]
    rule: str
    among: str = "true"
    modules: Sequence[str] = ()
    needs: Sequence[str] = ()
    expects: str | None = None


class _CheckResult(NamedTuple):
    code: str
    result: str
    checked: int | None = None
    failed: int | None = None


def run_checks(
    snapshot: Snapshot,
    checks: Sequence[Check],
    installed_modules: Collection[str] | None = None,
) -> DataFrame:
    """Run the checks and return one row for each: `code`, `result`, and the `checked` and `failed` row counts.

    The result is `SKIP` if a check's dependencies are missing or its `expects` key has no expectations. It is `PASS`
    only if at least one row was checked and none violated the rule; a null rule result is a violation. A check that
    raises is `FAIL` and does not stop the others. If `installed_modules` is given, a check that declares no modules
    fails, because there is no way to tell whether it applies.

    Checks on the same subjects share one scan, and different subjects are scanned concurrently.
    """
    results, check_groups = [], {}
    for check in checks:
        if module_result := _get_result_from_modules(check, installed_modules):
            results.append(_CheckResult(check.code, module_result))
        else:
            check_groups.setdefault((check.subjects, check.expects), []).append(check)
    for group_results in run_concurrently(
        snapshot.spark,
        lambda group: _run_with_error_isolation(snapshot, group),
        list(check_groups.values()),
    ):
        results += group_results
    results_by_code = {result.code: result._asdict() for result in results}
    schema = "code string, result string, checked bigint, failed bigint"
    return create_literal_df(
        snapshot.spark, (results_by_code[check.code] for check in checks), schema
    )


def record_expectations(values_by_key: Mapping[str, DataFrame]) -> DataFrame:
    """Build the expectations table from one (subject_id, value) row per key and subject. Nulls are dropped."""
    columns = expr("bigint(subject_id) AS subject_id"), expr(
        "string(value) AS expected"
    )
    return union_all(
        df.select(lit(key).alias("key"), *columns) for key, df in values_by_key.items()
    ).dropna()


def evaluate_expectations(
    snapshot: Snapshot,
    checks: Sequence[Check],
    installed_modules: Collection[str] | None = None,
) -> DataFrame:
    """Evaluate checks with an `expects` key per subject, returning (code, subject_id, expected, actual, result).

    Their `subjects` must have an `actual` column. A subject is `SKIP`, with a null `actual`, if it has no expectation
    or the check's dependencies are missing. A deleted subject with an expectation also has a null `actual`, and fails.
    """

    def evaluate_check(check: Check) -> DataFrame:
        expected_df = _get_expectations(snapshot, check.expects)
        module_result = _get_result_from_modules(check, installed_modules)
        if _has_missing_tables(snapshot, check):
            subjects_df = expected_df.withColumn("actual", lit(None))
            result = lit(module_result or "SKIP")
        else:
            subjects_df = expected_df.join(
                _resolve_subjects(snapshot, check), "subject_id", "full"
            ).where(check.among)
            outcomes = [("expected IS NULL", "SKIP"), (check.rule, "PASS")]
            result = (
                lit(module_result) if module_result else case_when(outcomes, "FAIL")
            )
        actual = when(result != "SKIP", col("actual").cast("string")).alias("actual")
        return subjects_df.select(
            lit(check.code).alias("code"),
            "subject_id",
            "expected",
            actual,
            result.alias("result"),
        )

    return union_all(map(evaluate_check, checks))


def summarize_checks(results: DataFrame) -> DataFrame:
    """Return one row of `passed`, `failed` and `skipped` counts. `verdict` is `PASS` if some passed and none failed."""
    return results.selectExpr(
        "count_if(result = 'PASS') AS passed",
        "count_if(result = 'FAIL') AS failed",
        "count_if(result = 'SKIP') AS skipped",
    ).selectExpr("*", "IF(failed = 0 AND passed > 0, 'PASS', 'FAIL') AS verdict")


def _run_with_error_isolation(
    snapshot: Snapshot, checks: Sequence[Check]
) -> list[_CheckResult]:
    """Run checks in a single scan. If that raises, retry them individually to isolate the error."""
    try:
        return _scan(snapshot, checks)
    except Exception as error:
        if len(checks) > 1:
            return [
                result
                for check in checks
                for result in _run_with_error_isolation(snapshot, [check])
            ]
        log.error(
            "check %s raised %s",
            checks[0].code,
            type(error).__name__,
            exc_info=log.isEnabledFor(logging.DEBUG),
        )
        return [_CheckResult(checks[0].code, "FAIL")]


def _scan(snapshot: Snapshot, checks: Sequence[Check]) -> list[_CheckResult]:
    key, runnable_checks = checks[0].expects, [
        check for check in checks if not _has_missing_tables(snapshot, check)
    ]
    if key is not None and _get_expectations(snapshot, key).isEmpty():
        runnable_checks = []
    results = [
        _CheckResult(check.code, "SKIP")
        for check in checks
        if check not in runnable_checks
    ]
    if runnable_checks:
        subjects_df = _resolve_subjects(snapshot, runnable_checks[0])
        if key is not None:
            subjects_df = _get_expectations(snapshot, key).join(
                subjects_df, "subject_id", "left"
            )
        count_exprs = [
            f"array(count_if({c.among}), count_if(({c.among}) AND ({c.rule}) IS NOT TRUE))"
            for c in runnable_checks
        ]
        for check, (checked, failed) in zip(
            runnable_checks, subjects_df.selectExpr(*count_exprs).first()
        ):
            results.append(
                _CheckResult(
                    check.code,
                    "PASS" if checked and not failed else "FAIL",
                    checked,
                    failed,
                )
            )
    return results


def _get_result_from_modules(
    check: Check, installed_modules: Collection[str] | None
) -> str | None:
    """Return the result if the module requirements alone determine it, otherwise None."""
    if installed_modules is None:
        return None
    if not check.modules:
        return "FAIL"
    return None if set(check.modules) <= set(installed_modules) else "SKIP"


def _has_missing_tables(snapshot: Snapshot, check: Check) -> bool:
    subject_tables = [check.subjects] if isinstance(check.subjects, str) else []
    return bool(snapshot.lacking([*subject_tables, *check.needs]))


def _resolve_subjects(snapshot: Snapshot, check: Check) -> DataFrame:
    return (
        snapshot[check.subjects]
        if isinstance(check.subjects, str)
        else check.subjects(snapshot)
    )


def _get_expectations(snapshot: Snapshot, key: str) -> DataFrame:
    if EXPECTATIONS not in snapshot:
        return create_literal_df(
            snapshot.spark, [], "subject_id bigint, expected string"
        )
    return snapshot[EXPECTATIONS].where(col("key") == key).drop("key")
