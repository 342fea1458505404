"""Run multiple jobs, either committed individually to limit rework after an interruption or chained into one write."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from rowferry.frames import run_concurrently, create_literal_df
from rowferry.jobs.framework import Job, evaluate_job, with_current_table_names
from rowferry.session import measured_broadcasts
from rowferry.sources.scratch import scratch_space, truncate_long_lineage
from rowferry.sources.snapshot import Outcome, Snapshot
from rowferry.sources.target import Entry, Target

log = logging.getLogger(__name__)


class Relay(tuple[Job, ...]):
    """Jobs that pass their output tables downstream, so a table modified by several is written to the target once.

    Each job still gets its own ledger entry, report and findings. A table is recorded under the last job to modify it.
    A job may read its input several times, so query plans could grow exponentially along the chain. A table with a
    long lineage is therefore materialized in scratch space when a downstream job reads it.
    """


# Members of a plain tuple run concurrently and do not see each other's changes.
Step = Job | Relay | tuple[Job | Relay, ...]

# Maps each stage name to its steps. Both stages and steps run in order.
Plan = Mapping[str, Sequence[Step]]


def flatten_plan(plan: Plan) -> list[tuple[str, tuple[Job, ...]]]:
    """Return one (stage, jobs committed together) pair per step, in execution order."""
    return [
        (stage, sum(_to_job_chains(step), ()))
        for stage, steps in plan.items()
        for step in steps
    ]


def run_plan(
    plan: Plan,
    source: Snapshot,
    target: Target,
    *,
    decide_on_source: bool = False,
    keep_reports: bool | Collection[Job] = True,
) -> None:
    """Run the jobs not yet in the target's ledger and record them in plan order, with one commit per step.

    Each step operates on the previous step's output. With `decide_on_source`, jobs still base their decisions on the
    original source values. A job with missing input tables or columns is skipped and noted in the ledger.
    `keep_reports` is a boolean or a collection of jobs whose reports to store. Report row counts are always recorded.
    """

    def write(job: Job, result: Outcome) -> Entry:
        keep_report = (
            keep_reports if isinstance(keep_reports, bool) else job in keep_reports
        )
        return target.write(job.__name__, result, keep_report=keep_report)

    for stage, step in (
        (stage, step) for stage, steps in plan.items() for step in steps
    ):
        db = target.over(source.deciding_on(source) if decide_on_source else source)
        pending_chains = [
            [job for job in chain if not target.last(job.__name__)]
            for chain in _to_job_chains(step)
        ]
        with scratch_space(db.spark), measured_broadcasts(db.spark):
            entries_per_chain = run_concurrently(
                db.spark,
                partial(_write_relay, db, write),
                [jobs for jobs in pending_chains if jobs],
            )
        entries = [
            replace(entry, stage=stage)
            for chain_entries in entries_per_chain
            for entry in chain_entries
        ]
        written_tables = [name for entry in entries for name in entry.tables]
        if len(set(written_tables)) < len(written_tables):
            raise ValueError(
                f"jobs that run side by side write the same table: {[entry.job for entry in entries]}"
            )
        target.record_together(entries)


def _to_job_chains(step: Step) -> list[Relay]:
    members = step if type(step) is tuple else (step,)
    return [
        member if isinstance(member, Relay) else Relay([member]) for member in members
    ]


def _write_relay(
    db: Snapshot, write: Callable[[Job, Outcome], Entry], jobs: Sequence[Job]
) -> list[Entry]:
    results, tables_by_job = {}, {}

    def load_upstream_table(job: Job, name: str) -> DataFrame:
        tables_by_job[job][name] = truncate_long_lineage(tables_by_job[job][name])
        return tables_by_job[job][name]

    for job in jobs:
        results[job] = _evaluate_job(job, db)
        tables_by_job[job] = dict(results[job].tables)
        db = db.replacing(
            {
                name: partial(load_upstream_table, job, name)
                for name in tables_by_job[job]
            },
            results[job].renamed,
        )
    last_writers = {
        db.current_name(table): job
        for job, result in results.items()
        for table in result.tables
    }

    def write_job_outputs(job: Job) -> Entry:
        final_tables = {
            name: df
            for name, df in tables_by_job[job].items()
            if last_writers[db.current_name(name)] is job
        }
        return write(job, replace(results[job], tables=final_tables))

    return run_concurrently(db.spark, write_job_outputs, jobs)


def _evaluate_job(job: Job, db: Snapshot) -> Outcome:
    missing = ", ".join(db.lacking(job.needs))
    if missing:
        log.warning("%s is skipped: the snapshot has no %s", job.__name__, missing)
        return Outcome(
            totals=create_literal_df(
                db.spark, [{"skipped_for": missing}], "skipped_for string"
            )
        )
    return with_current_table_names(evaluate_job(job, db), db)


def apply_jobs(db: Snapshot, *jobs: Job) -> tuple[Snapshot, list[Outcome]]:
    """Apply each job to the previous job's output, and return the final snapshot and all job results."""
    results = []
    for job in jobs:
        results.append(evaluate_job(job, db))
        db = db.after(results[-1])
    return db, results
