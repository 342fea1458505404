import pytest

from rowferry.operators.numbering import allocate_ids, number_rows, renumber
from tests.helpers import collect_ordered_by_id, configured, ids, rows


@pytest.mark.parametrize("merge_partitions", ["true", "false"])
def test_row_numbers_are_consecutive_and_ordered_regardless_of_partitioning(
    spark, merge_partitions
):
    df = spark.range(3000, numPartitions=5).selectExpr(
        "IF(id % 3 = 0, 'hot', md5(string(id))) AS name", "id"
    )
    with configured(
        {"spark.sql.adaptive.coalescePartitions.enabled": merge_partitions}
    ):
        numbered = number_rows(df, ["name", "id"], "n")
    assert [n for _, _, n in rows(numbered)] == list(range(1, 3001))


def test_number_rows_handles_fewer_rows_than_partitions():
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert rows(number_rows(ids(9, -4), ["id"], "n")) == [(-4, 1), (9, 2)]
        assert rows(number_rows(ids(), ["id"], "n")) == []


def test_allocate_ids_starts_above_max_existing_id():
    allocated = allocate_ids(ids(5, 2), ["id"], "new", ids(7, None), None, ids(2**40))
    assert collect_ordered_by_id(allocated, "new") == [2**40 + 1, 2**40 + 2]
    assert rows(allocate_ids(ids(5), ["id"], "new", ids())) == [(5, 1)]


def test_renumber_preserves_existing_mappings_and_never_reuses_ids():
    first = renumber(ids(1, 2), None, ids(10))
    second = renumber(ids(0, 1), first.crosswalk, ids(10))
    assert rows(second.rows) == [(0, 13), (1, 11)]
    assert rows(second.crosswalk) == [(0, 13), (1, 11), (2, 12)]
