from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from rowferry.operators import columns, schema
from rowferry.operators.columns import CopyPolicy, Route
from rowferry.sources.scratch import materialize
from rowferry.sources.snapshot import Snapshot
from tests.helpers import collect_ordered_by_id, frame, ids, rows

FLAGS_SCHEMA = "id int, a boolean, b boolean"


def test_recoding_does_not_chain_mappings():
    states = frame("id int, state string", (1, "a"), (2, "b"), (3, "A"), (4, None))
    assert collect_ordered_by_id(
        columns.recode_values(states, "state", {"a": "b", "b": "c"}), "state"
    ) == ["b", "c", "A", None]
    assert collect_ordered_by_id(
        columns.recode_values(states, "state", {"a": "b"}, default="z"), "state"
    ) == ["b", "z", "z", "z"]
    assert collect_ordered_by_id(
        columns.rewrite_prefix(states, "state", "a", "xy"), "state"
    ) == ["xy", "b", "A", None]


def test_fill_period_derives_missing_end_from_anchor_not_start():
    periods = frame(
        "id int, starts date, ends date, created timestamp_ntz",
        (1, None, None, datetime(2024, 2, 29, 23)),
        (2, date(2030, 1, 1), None, datetime(2020, 5, 1)),
        (3, None, None, None),
    )
    filled = columns.fill_period(
        periods, "starts", "ends", "created", 12, (date(2001, 1, 1), date(2002, 2, 2))
    )
    assert rows(filled, "id", "starts", "ends") == [
        (1, date(2024, 2, 29), date(2025, 2, 28)),
        (2, date(2030, 1, 1), date(2021, 5, 1)),
        (3, date(2001, 1, 1), date(2002, 2, 2)),
    ]


@pytest.mark.parametrize(
    ("policy", "column", "expected"),
    [
        (CopyPolicy.AS_NEW_COLUMN, "fresh", [5, 5, 5, 0, None]),
        (CopyPolicy.AS_NEW_COLUMN, "new", [None, 0, 7, None, 7]),
        (CopyPolicy.IF_TARGET_NULL, "new", [5, 0, 7, 0, 7]),
        (CopyPolicy.IF_SOURCE_SET, "new", [5, 5, 5, 0, 7]),
        (CopyPolicy.IF_TARGET_ZERO, "new", [5, 5, 7, None, 7]),
    ],
)
def test_copy_column_is_idempotent(policy, column, expected):
    amounts = frame(
        "id int, old int, new int",
        (1, 5, None),
        (2, 5, 0),
        (3, 5, 7),
        (4, 0, None),
        (5, None, 7),
    )
    for _ in range(2):
        amounts = columns.copy_column(amounts, "old", column, policy)
        assert collect_ordered_by_id(amounts, column) == expected


def test_enum_to_flags_never_clears_existing_flag():
    df = frame(
        "id int, kind string, stored boolean",
        (1, "x", None),
        (2, "y", True),
        (3, None, None),
    )
    flagged = columns.enum_to_flags(df, "kind", {"stored": ["x"], "fresh": ["x", "y"]})
    assert rows(flagged, "id", "stored", "fresh") == [
        (1, True, True),
        (2, True, True),
        (3, None, False),
    ]


def test_flag_operators_handle_nulls():
    df = frame(
        FLAGS_SCHEMA,
        (1, True, False),
        (2, False, True),
        (3, None, None),
        (4, False, None),
    )
    assert collect_ordered_by_id(columns.invert_flag(df, "a", "c"), "c") == [
        False,
        True,
        True,
        True,
    ]
    assert collect_ordered_by_id(
        columns.flag_to_enum(df, "a", "c", "on", "off"), "c"
    ) == ["on", "off", "off", "off"]
    assert (
        collect_ordered_by_id(columns.flag_to_enum(df, "a", "c", "on", where="b"), "c")
        == [None] * 4
    )
    merged = columns.merge_flags(df, "a", "b", mark="differed")
    assert rows(merged, "id", "b", "differed") == [
        (1, True, True),
        (2, True, True),
        (3, None, False),
        (4, None, False),
    ]
    assert collect_ordered_by_id(
        columns.merge_flags(df, "a", "absent"), "absent"
    ) == collect_ordered_by_id(df, "a")


def test_whitespace_counts_as_flag_evidence_but_empty_string_does_not():
    df = frame(
        "id int, flag boolean, token string",
        (1, True, ""),
        (2, None, None),
        (3, True, " "),
        (4, None, "t"),
    )
    assert collect_ordered_by_id(
        columns.clear_flag_without_evidence(df, "flag", "token"), "flag"
    ) == [False, False, True, None]


def test_rescale_preserves_decimal_precision():
    rates = frame(
        "id int, rate decimal(9,4)",
        (1, Decimal(1)),
        (2, Decimal(250)),
        (3, Decimal("1.0001")),
        (4, None),
    )
    scaled = columns.rescale(rates, "rate", "rate", 100, "rate > 1", "decimal(11,6)")
    assert collect_ordered_by_id(scaled, "rate") == [
        1,
        Decimal("2.5"),
        Decimal("0.010001"),
        None,
    ]


def test_split_by_category_routes_values_to_matching_column():
    df = frame(
        "id int, kind string, value int",
        (1, "week", 8),
        (2, "day", 9),
        (3, "day", 20),
        (4, "week", None),
    )
    result = columns.split_by_category(
        df, "value", "kind", {"w": Route("week", default=12), "d": Route("day", [20])}
    )
    assert rows(result, "id", "w", "d") == [
        (1, 8, None),
        (2, 12, None),
        (3, 12, 20),
        (4, 12, None),
    ]


def test_only_null_references_and_tokens_are_filled():
    df = frame(
        "id bigint, text string, other bigint",
        (1, None, 5),
        (2, "", 5),
        (3, None, None),
    )
    assert collect_ordered_by_id(
        columns.fill_references(df, "text", "things", "other"), "text"
    ) == ["things,5", "", None]
    assert collect_ordered_by_id(
        columns.fill_tokens(df, "text", "id", "made up", "things"), "length(text)"
    ) == [32, 0, 32]


def test_preserve_legacy_columns_does_not_overwrite_existing_copy():
    first = schema.preserve_legacy_columns(
        frame("state string", ("old",)), ["state", "absent"]
    )
    second = schema.preserve_legacy_columns(
        first.withColumn("state", lit("new")), ["state"]
    )
    assert rows(second, "state", "legacy_state") == [("new", "old")]
    assert schema.preserve_legacy_columns(ids(1), ["id"], move=True).columns == [
        "legacy_id"
    ]


def test_add_columns_preserves_existing_columns():
    assert rows(schema.add_columns(ids(None), {"id": lit(1), "zone": lit("UTC")})) == [
        (None, "UTC")
    ]


def test_renames_apply_simultaneously_and_skip_missing_names(spark):
    before = Snapshot(spark, {"old": frame(FLAGS_SCHEMA)})
    column_renames = {"old": {"a": "b", "b": "a", "c": "d"}, "absent": {}}
    after = schema.rename_schema(before, {"old": "new", "absent": "x"}, column_renames)
    assert list(after) == ["new"]
    assert after["new"].columns == after["old"].columns == ["id", "b", "a"]
    with pytest.raises(ValueError, match="existing columns: b"):
        schema.rename_columns(before["old"], {"a": "b"})


def test_model_rename_updates_only_tagged_columns_after_materialization(spark):
    df = frame(
        "id int, kind string, link string, items array<struct<kind string, note string>>, note string",
        (1, "old", "old,1", [("old", "old"), None], "old"),
        (2, "new", "older,1", None, "old,1"),
        (3, "Old", "old", [], None),
    )
    materialized = materialize(
        schema.tag_model_columns(df, ["kind", "items.kind", "absent"], ["link"])
    )
    after = schema.rename_schema(
        Snapshot(spark, {"t": materialized, "u": df}),
        {},
        {},
        {"old": "new", "new": "newer"},
    )
    assert rows(after["t"]) == [
        (1, "new", "new,1", [("new", "old"), None], "old"),
        (2, "newer", "older,1", None, "old,1"),
        (3, "Old", "old", [], None),
    ]
    assert rows(after["u"]) == rows(df)
    assert rows(schema.mentions_of(after["t"], ["old", "new"], "id")) == [
        (1, column, "new") for column in ("items.kind", "kind", "link")
    ]
