"""What makes a transformation a job.

A job is written as a function from a `Snapshot` to an `Outcome`. The `job` decorator turns it into an entry
point `(spark, source, target=None, **options)` that reads the source folder, commits the outcome to the target
folder and returns the job's report. The undecorated function stays available as `.transform`, for chaining
jobs without writing in between.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import replace
from functools import update_wrapper
from pathlib import Path
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from rowferry.sources.files import open_snapshot
from rowferry.sources.scratch import make_unique_path, scratch_space
from rowferry.sources.snapshot import Outcome, Snapshot, SnapshotError
from rowferry.sources.storage import Location
from rowferry.sources.target import Target

# A snapshot, or the folder that holds one.
Source = Snapshot | str


class Job(Protocol):
    __name__: str
    needs: tuple[str, ...]
    once: bool
    transform: Callable[..., Outcome]

    def __call__(
        self, spark: SparkSession, source: Source, target: str | None = None, **options
    ) -> DataFrame: ...


def job(
    *needs: str, preview: bool = False, once: bool = False
) -> Callable[[Callable[..., Outcome]], Job]:
    """Declare a job and the tables or `table.column`s that it `needs`.

    A job sees the source as changed by the jobs already finished in its target. Without a target it writes to a
    new folder under `spark.checkpoint.dir`. A `preview` job only reads or edits columns in place, so its report
    shows its whole effect: without a target it stores nothing but its findings and totals. A job that would
    change its own output again is marked `once`, and is not repeated in the same target.
    """

    def decorate(transform: Callable[..., Outcome]) -> Job:
        name = transform.__name__

        def run(
            spark: SparkSession, source: Source, target: str | None = None, **options
        ) -> DataFrame:
            snapshot = as_snapshot(spark, source)
            if preview and target is None:
                outcome = evaluate_job(run, snapshot, **options)
                if outcome.findings is not None or outcome.totals is not None:
                    notes = Outcome(findings=outcome.findings, totals=outcome.totals)
                    open_target(spark, source, None, name).commit(name, notes)
                return outcome.report
            store = open_target(spark, source, target, name)
            if not (once and store.last(name)):
                db = store.over(snapshot)
                with scratch_space(spark):
                    store.commit(
                        name,
                        with_current_table_names(evaluate_job(run, db, **options), db),
                    )
            return store.report(name)

        run.__signature__ = inspect.signature(run)
        run.needs, run.once, run.transform = needs, once, transform
        return update_wrapper(
            run,
            transform,
            assigned=("__module__", "__name__", "__qualname__", "__doc__"),
        )

    return decorate


def as_snapshot(spark: SparkSession, source: Source) -> Snapshot:
    return source if isinstance(source, Snapshot) else open_snapshot(spark, source)


def open_target(
    spark: SparkSession, source: Source, folder: str | None, purpose: str
) -> Target:
    """The target at `folder`, or a new one in the shared folder. The source is never written to."""
    target = Target(spark, folder or make_unique_path(spark, purpose))
    if (
        folder
        and not isinstance(source, Snapshot)
        and Location(spark, source).contains(target.location)
    ):
        raise ValueError(f"the target {folder} must lie outside the source {source}")
    return target


def evaluate_job(step: Job, db: Snapshot, **options) -> Outcome:
    """A job's outcome on `db`, after checking its needs."""
    db.prefetch(need.partition(".")[0] for need in step.needs)
    missing = db.lacking(step.needs)
    if missing:
        raise SnapshotError(f"{step.__name__} needs {', '.join(missing)}")
    return step.transform(db, **options)


def with_current_table_names(outcome: Outcome, db: Snapshot) -> Outcome:
    """The outcome with its tables under the names that they have once it is applied to `db`."""
    after = db.after(outcome)
    return replace(
        outcome,
        tables={
            after.current_name(name): table for name, table in outcome.tables.items()
        },
    )


def load_expected_sql(query: Callable[..., DataFrame]) -> str | None:
    """The DuckDB statement kept beside a job, which states its report independently; None if there is none."""
    path = Path(inspect.getfile(inspect.unwrap(query))).with_name(
        f"{query.__name__}.sql"
    )
    return path.read_text() if path.exists() else None
