"""Tests for the invariants that every job must satisfy."""

import pytest

from rowferry.jobs.framework import evaluate_job
from rowferry.plans.directory import get_all_jobs
from rowferry.sources.catalog import DATABASE_TABLES
from rowferry.sources.files import read_snapshot
from rowferry.sources.target import Target
from tests.helpers import to_multiset, configured, make_snapshot, physical_plan

JOBS = get_all_jobs()
DECLARED_TABLES = {spec.name for spec in DATABASE_TABLES}

# Jobs that are allowed to insert or delete rows in a declared table.
ROW_COUNT_CHANGING_JOBS = {
    "apply_module_map",
    "cascade_delete_folders",
    "clean_up_registry",
    "delete_obsolete_records",
    "extract_feedback_templates",
    "keep_used_payroll_records",
    "load_chart_accounts",
    "load_missing_records",
    "merge_deduction_types",
    "migrate_documents",
    "purge_dropped_records",
    "reconcile_module_list",
    "remove_retired_posts",
    "rename_external_ids",
    "retire_removed_modules",
    "seed_tax_tags",
    "unregister_retired_records",
    "upgrade_accounting",
    "upgrade_payroll",
    "upgrade_registry",
}


@pytest.fixture(scope="module")
def source(spark, damaged_tables):
    snapshot = read_snapshot(spark, damaged_tables)
    template_exprs = [
        "'grp' || id AS template_id",
        "'chart_a' AS chart_template",
        "code",
        "name",
    ]
    return snapshot.replacing(
        {"chart_templates": snapshot["setup_records"].selectExpr(*template_exprs)}
    )


@pytest.fixture(scope="module")
def targets(tmp_path_factory):
    return tmp_path_factory.mktemp("targets")


@pytest.fixture(scope="module")
def two_runs(spark, source, pool, targets):
    """Run each job twice and collect the rows of its target tables after each run."""

    def run_job(name):
        JOBS[name](spark, source, str(targets / name))
        return {
            table: df.collect()
            for table, df in Target(spark, str(targets / name)).tables().items()
        }

    return {
        name: pool.submit(lambda name: (run_job(name), run_job(name)), name)
        for name in JOBS
    }


@pytest.fixture(scope="module")
def on_empty_tables(spark, pool, tmp_path_factory):
    empty_snapshot = make_snapshot(chart_templates=[], certificate_files=[])
    targets = tmp_path_factory.mktemp("empty")

    def run_job(name):
        return JOBS[name](spark, empty_snapshot, str(targets / name)).collect()

    return {name: pool.submit(run_job, name) for name in JOBS}


@pytest.mark.parametrize("name", JOBS)
def test_job_is_idempotent(name, two_runs):
    first_run, second_run = two_runs[name].result()
    assert first_run.keys() == second_run.keys()
    for table in first_run:
        assert to_multiset(first_run[table]) == to_multiset(second_run[table]), table


def test_run_once_jobs_are_recorded_once_and_do_not_duplicate_rows_when_forced(
    spark, source, two_runs, targets, pool
):
    def check_forced_rerun(name):
        two_runs[name].result()
        target = Target(spark, str(targets / name))
        assert len(target.entries) == 1, name
        snapshot = target.over(source)
        for table, rerun_df in evaluate_job(JOBS[name], snapshot).tables.items():
            if table in DECLARED_TABLES:
                old_counts, new_counts = (
                    to_multiset(df.select(rerun_df.columns[0]).collect())
                    for df in (snapshot[table], rerun_df)
                )
                assert all(
                    count <= max(old_counts[key], 1)
                    for key, count in new_counts.items()
                ), (name, table)

    assert list(
        pool.map(check_forced_rerun, [name for name, job in JOBS.items() if job.once])
    )


@pytest.mark.parametrize("name", JOBS)
def test_rows_are_not_unexpectedly_dropped_or_duplicated(name, two_runs, source):
    output_tables, _ = two_runs[name].result()
    for table in DECLARED_TABLES & output_tables.keys():
        key_column = source[table].columns[0]
        key_counts = to_multiset((row[key_column],) for row in output_tables[table])
        if name not in ROW_COUNT_CHANGING_JOBS:
            assert key_counts == to_multiset(
                source[table].select(key_column).collect()
            ), table
        elif table != "messages":
            assert max(key_counts.values()) == 1, table


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(name, on_empty_tables):
    reports_per_declaration = name in ("audit_references", "check_snapshot")
    assert bool(on_empty_tables[name].result()) == reports_per_declaration


def test_plans_have_no_cross_joins_or_row_at_a_time_python_udfs(source, pool):
    def get_physical_plans(job):
        result = evaluate_job(job, source)
        return "\n".join(map(physical_plan, [result.report, *result.tables.values()]))

    for name, plan_text in zip(JOBS, pool.map(get_physical_plans, JOBS.values())):
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        ):
            assert operator not in plan_text, name


def test_file_scan_uses_predicate_pushdown_and_column_pruning(spark, source):
    with configured({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(JOBS["last_customer_message"](spark, source))
    assert "EqualTo(model,doc_files)" in plan
    assert (
        "ReadSchema: struct<id:bigint,model:string,res_id:bigint,author_id:bigint>"
        in plan
    )
