"""Compare each job's report with its reference DuckDB query, on both clean and corrupted tables."""

import pytest

from rowferry.jobs.framework import load_expected_sql
from rowferry.plans.audits import audit_module_handover
from rowferry.plans.certificates import upgrade_certificates
from rowferry.plans.directory import get_all_jobs
from rowferry.sources.files import describe_snapshot, import_snapshot
from tests.helpers import to_multiset, load_into_duckdb

ENTRY_POINTS = (
    *get_all_jobs().values(),
    describe_snapshot,
    import_snapshot,
    upgrade_certificates,
    audit_module_handover,
)
QUERIES = {query.__name__: query for query in ENTRY_POINTS if load_expected_sql(query)}


@pytest.fixture(scope="module", params=["tables", "damaged_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def reports(spark, folder, pool):
    def collect_report(query):
        report_df = query(spark, folder)
        return report_df.columns, report_df.collect()

    return {name: pool.submit(collect_report, query) for name, query in QUERIES.items()}


@pytest.fixture(scope="module")
def connection(folder):
    return load_into_duckdb(folder)


@pytest.mark.parametrize("name", QUERIES)
def test_report_matches_reference_sql(name, reports, connection):
    expected = connection.sql(load_expected_sql(QUERIES[name]))
    columns, actual_rows = reports[name].result()
    assert columns == expected.columns
    assert actual_rows
    assert to_multiset(actual_rows) == to_multiset(expected.fetchall())
