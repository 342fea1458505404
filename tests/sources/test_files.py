from datetime import datetime

import pytest

from rowferry.sources.catalog import PARTNERS, TableSpec
from rowferry.sources.file_store import load_attachment_contents
from rowferry.sources.files import (
    describe_snapshot,
    open_snapshot,
    read_snapshot,
    write_snapshot,
)
from rowferry.sources.formats import conform, read_table
from rowferry.sources.snapshot import SnapshotError
from tests.helpers import (
    to_multiset,
    collect_ordered_by_id,
    configured,
    frame,
    ids,
    rows,
)

THINGS = TableSpec(
    "things", "id bigint, name string, note string", optional_columns=("note",)
)
EXTRAS = TableSpec("extras", "id bigint", optional=True)


def test_allows_missing_optional_tables_and_columns(spark, tmp_path):
    frame("id int, name string, other int", (1, "a", 5), (1, "a", 5)).write.parquet(
        f"{tmp_path}/things"
    )
    assert rows(describe_snapshot(spark, str(tmp_path), catalog=[THINGS, EXTRAS])) == [
        ("extras", "absent", None, None, None),
        ("things", "read", 2, 1, "note"),
    ]
    things_df = read_snapshot(spark, str(tmp_path), catalog=[THINGS])["things"]
    assert things_df.dtypes == [("id", "bigint"), ("name", "string"), ("other", "int")]


@pytest.mark.parametrize(
    ("name", "schema", "message"),
    [
        ("others", "id bigint", "lacks required tables: things"),
        ("things", "id bigint", "lacks required columns: name"),
        (
            "things",
            "id string, name string",
            "things.id is string, but is declared as bigint",
        ),
    ],
)
def test_missing_required_table_or_schema_mismatch_raises_clear_error(
    spark, tmp_path, name, schema, message
):
    frame(schema).write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(SnapshotError, match=message):
        read_snapshot(spark, str(tmp_path), catalog=[THINGS])


@pytest.mark.parametrize("format", ["orc", "json"])
def test_orc_and_json_round_trip_preserves_values(
    spark, small_tables, tmp_path, format
):
    partners_df = open_snapshot(spark, small_tables)["partners"]
    partners_df.write.save(
        f"{tmp_path}/partners.{format}", format, ignoreNullFields="false"
    )
    assert to_multiset(
        read_snapshot(spark, str(tmp_path), format, [PARTNERS])["partners"].collect()
    ) == to_multiset(partners_df.collect())


def test_csv_distinguishes_null_from_empty_string_and_does_not_infer_schema(
    spark, tmp_path
):
    spec = TableSpec(
        "t",
        "id bigint, code string, ids array<bigint>, content binary, at timestamp_ntz, flag boolean",
    )
    lines = [
        "id,code,ids,content,at,flag",
        '1,007,"[1,null]",YWJj,2024-01-02 03:04:05.000006,t',
        '2,"",,,,',
        "3,,,,,",
        '4," a ""b""\nc",,,,f',
    ]
    (tmp_path / "t.csv").write_text("\n".join(lines))
    assert rows(read_table(spark, f"{tmp_path}/t.csv", spec, "csv")) == [
        (1, "007", [1, None], b"abc", datetime(2024, 1, 2, 3, 4, 5, 6), True),
        (2, "", None, None, None, None),
        (3, None, None, None, None, None),
        (4, ' a "b"\nc', None, None, None, False),
    ]


def test_timestamps_are_read_as_utc_regardless_of_session_time_zone(spark):
    with configured({"spark.sql.session.timeZone": "Europe/Brussels"}):
        timestamps_df = spark.sql("SELECT TIMESTAMP'2024-10-27 01:30:00Z' AS at")
        assert rows(conform(timestamps_df, TableSpec("t", "at timestamp_ntz"))) == [
            (datetime(2024, 10, 27, 1, 30),)
        ]


def test_snapshot_write_read_round_trip(spark, target):
    write_snapshot(spark, {"some": ids(1, 2), "none": ids()}, target)
    assert {name: rows(df) for name, df in open_snapshot(spark, target).items()} == {
        "some": [(1,), (2,)],
        "none": [],
    }


def test_file_store_fills_only_missing_attachment_contents(tmp_path):
    for subdir in ("ab", "copy/ab"):
        (tmp_path / subdir).mkdir(parents=True)
        (tmp_path / subdir / "ab12").write_bytes(b"stored")
    attachment_rows = [
        (1, "ab12", None),
        (2, "ab12", b"own"),
        (3, "lost", None),
        (4, None, None),
    ]
    attachments_df = frame(
        "id bigint, checksum string, db_datas binary", *attachment_rows
    )
    assert collect_ordered_by_id(
        load_attachment_contents(attachments_df, str(tmp_path)), "db_datas"
    ) == [b"stored", b"own", None, None]
