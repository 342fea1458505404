from rowferry.plans.audits import audit_module_handover, audit_target
from rowferry.sources.snapshot import Outcome
from rowferry.sources.target import Target
from tests.helpers import make_snapshot, rows

MODULES = [
    ("old", "installed", "renamed", "new"),
    ("part", "installed", "merged", "new"),
    ("dead", "installed", "removed", "base"),
    ("unused", "uninstalled", "merged", "base"),
    ("base", "installed", None, None),
]
ENTRIES = [
    (1, "old", "view", "view", None, None),
    (2, "part", "tag", "tag", 7, None),
    (3, "dead", "job", "cron", 1, None),
    (4, "dead", "pinned_job", "cron", 2, True),
]


def make_handover_snapshot(extra_modules=(), extra_entries=()):
    return make_snapshot(
        app_modules=[
            dict(zip(["name", "state", "fate", "successor"], row))
            for row in [*MODULES, *extra_modules]
        ],
        external_ids=[*ENTRIES, *extra_entries],
        setup_records=[{"id": key, "model": "cron", "active": True} for key in (1, 2)],
    )


def outcome(spark, target):
    store = Target(spark, target)
    findings_df = store.findings().where("job = 'audit_target_modules'")
    return store.entries[-1].totals["verdict"], rows(
        findings_df, "reason", "coalesce(detail, string(record_id))"
    )


def test_audit_passes_valid_handover_and_fails_reverted_handover(spark, target):
    source = make_handover_snapshot()
    assert rows(audit_module_handover(spark, source, target)) == [
        ("dead", "base", 1, 0, 1, 0, True, True),
        ("old", "new", 1, 0, 0, 0, True, True),
        ("part", "new", 1, 0, 0, 0, True, True),
    ]
    assert outcome(spark, target) == ("PASS", [])

    revert_filters = {
        "app_modules": "name = 'unused'",
        "external_ids": "id = 2",
        "setup_records": "id = 2",
    }
    reverted_tables = {
        name: source[name].where(condition)
        for name, condition in revert_filters.items()
    }
    Target(spark, target).commit("edit", Outcome(tables=reverted_tables))
    assert rows(audit_target(spark, source, target, "modules").where("NOT passed")) == [
        ("part", "new", 0, 0, 1, 1, True, False)
    ]
    assert outcome(spark, target) == (
        "FAIL",
        [
            ("entry_left_behind", "part.tag"),
            ("module_still_listed", "unused"),
            ("removed_action_still_active", "2"),
        ],
    )


def test_audit_fails_on_replaced_entry_and_uninstalled_successor(spark, target):
    source = make_handover_snapshot(
        [("stray", "installed", "merged", "nowhere")],
        [(0, "new", "tag", "tag", 8, None)],
    )
    failed_df = audit_module_handover(spark, source, target).where("NOT passed")
    assert rows(failed_df, "module", "replaced", "heir_installed") == [
        ("part", 1, True),
        ("stray", 0, False),
    ]
    assert outcome(spark, target) == (
        "FAIL",
        [("entry_replaced", "part.tag"), ("heir_not_installed", "stray")],
    )


def test_audit_fails_with_no_modules_to_check(spark, target):
    assert audit_module_handover(spark, make_snapshot(), target).isEmpty()
    assert outcome(spark, target) == ("FAIL", [])
