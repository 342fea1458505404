from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from rowferry.operators import backfill, settings
from rowferry.operators.backfill import JoinStep
from tests.helpers import collect_ordered_by_id, frame, ids, rows

CHILDREN_SCHEMA = "id bigint, parent bigint, value int"


@pytest.fixture
def parents():
    return frame("id bigint, value int", (1, 10), (2, None))


@pytest.mark.parametrize(
    ("options", "values", "changed"),
    [
        ({}, [10, 5, None, None, 10], [1]),
        ({"fallback": 1}, [10, 5, 1, 1, 10], [1]),
        ({"fallback": 1, "sparse": True}, [10, 5, 1, 1, 10], [1]),
        ({"overwrite": True}, [10, 10, None, None, 10], [1, 2]),
        ({"where": "id > 1", "fallback": 1}, [None, 5, 1, 1, 10], []),
    ],
)
def test_backfill_from_parent(parents, options, values, changed):
    children_df = frame(
        CHILDREN_SCHEMA,
        (1, 1, None),
        (2, 1, 5),
        (3, 2, None),
        (4, None, None),
        (5, 1, 10),
    )
    filled_df = backfill.backfill_from_parent(
        children_df, parents, "parent", {"value": "value"}, mark="changed", **options
    )
    assert collect_ordered_by_id(filled_df, "value") == values
    assert collect_ordered_by_id(filled_df.where("changed"), "id") == changed


def test_backfill_in_scope_follows_multi_table_join_path(parents):
    lines_df = frame(
        f"{CHILDREN_SCHEMA}, company bigint",
        (1, 1, None, 1),
        (2, 1, None, 2),
        (3, 1, None, None),
    )
    join_path = [
        JoinStep("company", frame("id bigint, address bigint", (1, 7), (2, 8))),
        JoinStep("address", ids(7)),
    ]
    filled_df = backfill.backfill_in_scope(
        lines_df, parents, "parent", {"value": "value"}, join_path
    )
    assert collect_ordered_by_id(filled_df, "value") == [10, None, None]


def test_match_catalog_trims_only_spaces_from_input_codes():
    input_rows = [
        (1, " A ", None),
        (2, "A\t", None),
        (3, "a", None),
        (4, "0", None),
        (5, None, None),
        (6, "A", 99),
    ]
    catalog_df = frame("id bigint, code string", (8, "A"), (7, "A"))
    df = frame("id int, text string, link bigint", *input_rows)
    matched_df = backfill.match_catalog(df, "text", catalog_df, "link", ["", "0"])
    assert collect_ordered_by_id(matched_df, "link") == [7, None, None, None, None, 99]
    assert collect_ordered_by_id(matched_df, "outcome") == [
        "matched",
        "unresolved",
        "unresolved",
        "blank",
        "blank",
        "kept",
    ]


def test_counts_multiple_candidates_without_join_fanout():
    lines_df = frame(
        "id bigint, company bigint, link bigint",
        (1, 1, None),
        (2, 2, None),
        (3, 1, 5),
        (4, 9, None),
    )
    companies_df = frame("id bigint, country string", (1, "LU"), (2, None))
    candidates_df = frame("id bigint, country string", (8, "LU"), (7, "LU"), (6, None))
    assigned_df = backfill.assign_by_attribute(
        lines_df,
        JoinStep("company", companies_df),
        candidates_df,
        "country",
        "link",
        count="n",
    )
    assert rows(assigned_df, "id", "link", "n") == [
        (1, 7, 2),
        (2, None, 0),
        (3, 5, None),
        (4, None, 0),
    ]


def test_routing_fills_nulls_and_allows_shared_target_column():
    lines_df = frame(
        "id int, account bigint, x bigint",
        (1, 1, None),
        (2, 2, None),
        (3, 1, 9),
        (4, 3, None),
        (5, 0, None),
    )
    accounts_df = frame("id bigint, plan string", (1, "a"), (2, "b"), (3, "c"))
    routed_df = backfill.route_by_dimension(
        lines_df, "account", accounts_df, "plan", {"a": "x", "b": "x"}
    )
    assert collect_ordered_by_id(routed_df, "x") == [1, 2, 9, None, None]
    assert collect_ordered_by_id(routed_df, "outcome") == [
        "routed",
        "routed",
        "routed",
        "no_column",
        "unknown",
    ]


@pytest.mark.parametrize(
    ("wanted", "expected"),
    [
        ("km", [2, 16, 30, 3, 1, 1, 0, 5]),
        ("mi", [1, 10, 19, 2, 1, 1, 1, 5]),
        ("missing", [1500, 10, 30, 2500, 100, None, 0, 5]),
    ],
)
def test_convert_units_rounds_half_up_and_is_idempotent(wanted, expected):
    factors = [
        (1, "km", Decimal("0.001")),
        (2, "m", Decimal(1)),
        (3, "mi", Decimal("0.000621371192")),
    ]
    units_df = frame("id bigint, code string, factor decimal(16,12)", *factors)
    distances = [
        (1500, 2),
        (10, 3),
        (30, 1),
        (2500, None),
        (100, 2),
        (None, 2),
        (0, 1),
        (5, 99),
    ]
    df = frame(
        "id int, value int, unit bigint",
        *((row_id, *row) for row_id, row in enumerate(distances)),
    )
    for _ in range(2):
        df = backfill.convert_units(df, "value", "unit", units_df, lit(wanted), "m")
        assert collect_ordered_by_id(df, "value") == expected


@pytest.mark.parametrize(
    ("key", "options", "expected"),
    [
        ("set", {}, ["new", "own"]),
        ("set", {"overwrite": True}, ["new", "new"]),
        ("set", {"overwrite": True, "allowed": ["other"]}, [None, "own"]),
        ("set", {"where": "id = 2"}, [None, "own"]),
        ("empty", {}, [None, "own"]),
        ("cleared", {"overwrite": True}, [None, "own"]),
        ("missing", {"overwrite": True}, [None, "own"]),
    ],
)
def test_apply_settings_uses_latest_value(key, options, expected):
    setting_rows = [
        (1, "set", "old"),
        (2, "set", "new"),
        (3, "empty", ""),
        (4, "cleared", "old"),
        (5, "cleared", None),
    ]
    settings_df = frame("id bigint, key string, value string", *setting_rows)
    df = frame("id int, text string", (1, None), (2, "own"))
    assert (
        collect_ordered_by_id(
            settings.apply_settings(df, settings_df, {"text": key}, **options), "text"
        )
        == expected
    )


def test_sets_flags_only_for_direct_links():
    registry_df = frame(
        "module string, name string, res_id bigint",
        ("m", "a", 1),
        ("m", "b", 2),
        ("m", "c", 3),
    )
    links_df = frame("owner_id bigint, item_id bigint", (1, 2), (2, 3))
    flags = {
        "direct": ("m.a", "m.b"),
        "indirect": ("m.a", "m.c"),
        "unknown": ("m.a", "m.x"),
    }
    assert rows(
        settings.set_flags_from_links(ids(1), links_df, registry_df, flags)
    ) == [(1, True, False, False)]
