"""Compare chained jobs with the same chain in DuckDB, where each step's SQL runs on the previous step's output."""

import pytest

from rowferry.jobs.framework import load_expected_sql
from rowferry.plans.areas import (
    retire_removed_modules,
    upgrade_payroll,
    upgrade_registry,
)
from rowferry.plans.directory import get_all_jobs
from rowferry.sources.files import open_snapshot
from rowferry.sources.target import Target
from tests.helpers import (
    to_multiset,
    collect_ordered_by_id,
    make_snapshot,
    load_into_duckdb,
    rows,
    read_target,
)

REGISTRY_STEPS = {
    "unregister_retired_records": """
        DELETE FROM external_ids WHERE id NOT IN (SELECT id FROM unregister_retired_records)""",
    "rename_external_ids": """
        DELETE FROM external_ids WHERE id IN (SELECT id FROM rename_external_ids WHERE outcome = 'dropped');
        UPDATE external_ids e SET module = r.module, name = r.name FROM rename_external_ids r WHERE r.id = e.id""",
    "apply_module_map": """
        DELETE FROM external_ids WHERE id IN (SELECT id FROM apply_module_map WHERE outcome = 'clash');
        UPDATE external_ids e SET module = r.module FROM apply_module_map r WHERE r.id = e.id""",
    "clean_up_registry": "DELETE FROM external_ids WHERE id IN (SELECT id FROM clean_up_registry)",
}
REGISTRY_OUTCOMES_SQL = """
    SELECT id,
        CASE WHEN r.outcome IS NULL THEN 'unregistered' WHEN r.outcome = 'dropped' THEN 'dropped'
            WHEN m.outcome = 'clash' THEN 'clash' WHEN e.name IS NULL THEN 'cleaned' ELSE 'stays' END,
        e.module, e.name
    FROM original
    LEFT JOIN rename_external_ids r USING (id)
    LEFT JOIN apply_module_map m USING (id)
    LEFT JOIN external_ids e USING (id)"""

PAYROLL_STEPS = {
    "retire_pay_structures": """
        UPDATE external_ids e SET noupdate = true FROM retire_pay_structures r
        WHERE r.model = e.model AND r.id = e.res_id AND action <> 'repointed';
        UPDATE setup_records s SET active = false, parent_id = if(r.model = 'pay_structure', new_type_id, parent_id)
        FROM retire_pay_structures r WHERE r.id = s.id AND action = 'archived'""",
    "keep_used_payroll_records": """
        UPDATE setup_records s SET active = k.active FROM keep_used_payroll_records k WHERE k.id = s.id;
        DELETE FROM setup_records WHERE id IN (SELECT id FROM keep_used_payroll_records WHERE NOT kept)""",
}
PAYROLL_OUTCOMES_SQL = """
    SELECT id, original.model,
        CASE WHEN id IN (SELECT id FROM retire_pay_structures WHERE action <> 'repointed') THEN 'retired'
            WHEN kept THEN 'kept' WHEN NOT kept THEN 'deleted' ELSE 'unchanged' END,
        s.parent_id, s.active
    FROM original LEFT JOIN keep_used_payroll_records USING (id) LEFT JOIN setup_records s USING (id)
    WHERE original.model IN ('pay_structure', 'salary_rule', 'rule_category', 'input_type')"""


@pytest.fixture(params=["tables", "damaged_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def replay_in_duckdb(source_dir, table_name, steps):
    """Compute and apply each job's report in DuckDB and return the connection, with the input table as `original`."""
    connection = load_into_duckdb(source_dir)
    connection.table(table_name).create("original")
    for job_name, update_sql in steps.items():
        connection.sql(load_expected_sql(get_all_jobs()[job_name])).create(job_name)
        connection.execute(update_sql)
    return connection


def test_registry_upgrade_matches_duckdb(spark, folder, target):
    expected = replay_in_duckdb(folder, "external_ids", REGISTRY_STEPS)
    assert to_multiset(
        upgrade_registry(spark, folder, target).collect()
    ) == to_multiset(expected.sql(REGISTRY_OUTCOMES_SQL).fetchall())
    assert to_multiset(read_target(target)["external_ids"].collect()) == to_multiset(
        expected.table("external_ids").fetchall()
    )


def test_cleans_up_entry_whose_successor_module_no_longer_exists(spark):
    source = make_snapshot(
        app_modules=[
            {"name": "a", "fate": "removed", "successor": "b"},
            {"name": "b", "fate": "renamed", "successor": "c", "installable": True},
        ],
        external_ids=[(1, "a", "x", "view", 1, None)],
    )
    assert rows(upgrade_registry(spark, source)) == [(1, "cleaned", None, None)]


def test_payroll_upgrade_preserves_records_referenced_by_payslips(
    spark, folder, target
):
    expected = replay_in_duckdb(folder, "setup_records", PAYROLL_STEPS)
    assert to_multiset(upgrade_payroll(spark, folder, target).collect()) == to_multiset(
        expected.sql(PAYROLL_OUTCOMES_SQL).fetchall()
    )
    before = open_snapshot(spark, folder)
    after = read_target(target)
    assert to_multiset(after["setup_records"].collect()) == to_multiset(
        expected.table("setup_records").fetchall()
    )
    assert sorted(after) == [
        "external_ids",
        "hr_contracts",
        "partners",
        "retired_records",
        "setup_records",
    ]

    used_ids = set(
        rows(
            before["payslip_lines"],
            "explode(array(salary_rule_id, category_id, input_type_id))",
        )
    )
    assert used_ids & set(rows(before["setup_records"], "id")) == used_ids & set(
        rows(after["setup_records"], "id")
    )


def test_retiring_modules_deletes_obsolete_actions_rules_and_groups(spark, target):
    records = [
        (1, "cron", None),
        (2, "cron", None),
        (3, "access_group", None),
        (4, "access_group", [3, 9]),
        (5, "access_rule", [3]),
        (6, "access_rule", [4, 9]),
    ]
    successor = {"name": "new", "records": [{"name": "2"}]}
    source = make_snapshot(
        app_modules=[{"name": "old", "fate": "removed", "successor": "new"}, successor],
        setup_records=[
            {"id": key, "model": model, "link_ids": links, "active": True}
            for key, model, links in records
        ],
        external_ids=[
            (key, "old", str(key), model, key, model == "access_rule")
            for key, model, _ in records
        ],
        partners=[
            {"id": 1, "group_ids": [3, 3, 4]},
            {"id": 2, "group_ids": [9, 9]},
            {"id": 3},
        ],
    )
    assert rows(
        retire_removed_modules(spark, source, target),
        "id",
        "outcome",
        "active",
        "members_lost",
    ) == [
        (1, "deleted", None, 0),
        (2, "kept", False, 0),
        (3, "deleted", None, 1),
        (4, "blocked", True, 0),
        (5, "deleted", None, 0),
        (6, "kept", True, 0),
    ]
    after = read_target(target)
    assert rows(after["setup_records"], "id", "link_ids") == [
        (2, None),
        (4, [9]),
        (6, [4, 9]),
    ]
    assert rows(after["external_ids"], "module", "res_id") == [
        ("new", 2),
        ("new", 4),
        ("new", 6),
    ]
    assert collect_ordered_by_id(after["partners"], "group_ids") == [[4], [9, 9], None]
    assert rows(after["app_modules"], "name") == [("new",)]
    assert rows(Target(spark, target).findings(), "record_id", "reason") == [
        (4, "group_still_in_a_rule")
    ]
