"""Preview the changes jobs would make without writing a target."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rowferry.frames import union_all
from rowferry.jobs.framework import Job, Source, as_snapshot
from rowferry.operators.audits import count_changes
from rowferry.plans.everything import PAYSLIP_COLUMN_JOBS
from rowferry.plans.runner import apply_jobs


def preview_changes(
    spark: SparkSession, source: Source, jobs: Sequence[Job] = PAYSLIP_COLUMN_JOBS
) -> DataFrame:
    """Count the rows and cells that `jobs` would add, remove or change in each existing table."""
    source_db = as_snapshot(spark, source)
    upgraded_db, results = apply_jobs(source_db, *jobs)
    output_tables = {
        upgraded_db.current_name(name) for result in results for name in result.tables
    }
    changed_tables = [
        name for name in source_db if upgraded_db.current_name(name) in output_tables
    ]
    if not changed_tables:
        raise ValueError("these jobs change no existing table")
    return union_all(
        count_changes(
            source_db[name], upgraded_db[name], source_db[name].columns[0]
        ).select(lit(name).alias("table_name"), "*")
        for name in changed_tables
    )
