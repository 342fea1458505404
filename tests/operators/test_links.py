import pytest

from rowferry.functions.ordering import archived_last
from rowferry.operators import links
from rowferry.operators.links import LinkMode
from rowferry.operators.names import dedupe_names
from tests.helpers import collect_ordered_by_id, configured, frame, rows

LINKS_SCHEMA = "owner_id bigint, item_id bigint"
OWNERS_SCHEMA = "id bigint, main bigint, items array<bigint>"


def test_copy_pairs_returns_set_union():
    source = frame(LINKS_SCHEMA, (1, 1), (1, 2), (1, 2))
    target = frame(LINKS_SCHEMA, (1, 1), (2, 2))
    assert rows(links.copy_pairs(source, target)) == [
        (1, 1, False),
        (1, 2, True),
        (2, 2, False),
    ]
    assert rows(links.copy_pairs(source, None)) == [(1, 1, True), (1, 2, True)]
    assert rows(links.copy_pairs(None, target)) == [(1, 1, False), (2, 2, False)]


@pytest.mark.parametrize(
    ("mode", "with_other_link"), [(LinkMode.MERGE, [8, 7]), (LinkMode.IF_NONE, [8])]
)
def test_column_to_links_is_idempotent(mode, with_other_link):
    owners = frame(
        OWNERS_SCHEMA, (1, 7, [None]), (2, 7, [8]), (3, 7, [7]), (4, None, None)
    )
    for _ in range(2):
        owners = links.column_to_links(owners, "main", "items", mode)
        assert collect_ordered_by_id(owners, "items") == [
            [7],
            with_other_link,
            [7],
            None,
        ]


def test_links_collapse_to_scalar_column():
    owners = frame(
        OWNERS_SCHEMA,
        (1, None, None),
        (2, None, [7, 7, None]),
        (3, None, [9, 8, 7, 404]),
        (4, 1, [8]),
    )
    items = frame(
        "id bigint, active boolean, size bigint",
        (7, False, None),
        (8, True, 30),
        (9, True, 20),
    )
    pairs = links.explode_links(owners, "items")
    order_by = [archived_last(), "id"]
    assert collect_ordered_by_id(
        links.collapse_if_single(owners, "items", "sole"), "sole"
    ) == [None, 7, None, 8]
    assert collect_ordered_by_id(
        links.collapse_if_single(owners, "items", "main"), "main"
    ) == [None, None, None, 1]
    assert collect_ordered_by_id(
        links.collapse_to_preferred(owners, pairs, items, order_by, "main"), "main"
    ) == [None, 7, 8, 1]
    assert collect_ordered_by_id(
        links.fill_from_linked_min(owners, pairs, items, "size", "main"), "main"
    ) == [None, None, 20, 1]


def test_unmatched_link_sources_are_sorted_numerically_across_chunks():
    sources = [-5, 9, 10, 2**20, 2**20 + 1, 2**45]
    source_links = frame(
        f"{LINKS_SCHEMA}, source bigint",
        (2, 2, 1),
        *((1, 1, source) for source in reversed(sources)),
    )
    unmatched = links.find_unmatched_links(
        source_links, frame(LINKS_SCHEMA, (2, 2), (2, 2)), "source"
    )
    assert rows(unmatched.links) == [(1, 1, source) for source in sources]
    assert rows(unmatched.pairs) == [(1, 1, 6, ",".join(map(str, sources)))]


def test_fan_out_content_preserves_edits_and_merges_links_on_rerun():
    edited = frame("post bigint, text string, channel string", (1, "edited", "a"))
    existing_links = frame("post bigint, image bigint, channel string", (1, 5, "a"))
    shared = frame("post bigint, text string", (1, "shared"))
    images = frame("post bigint, image bigint", (1, 5))
    result = links.fan_out_content(
        shared, images, "post", "channel", ["a", "b"], edited, existing_links
    )
    assert rows(result.contents) == [(1, "edited", "a"), (1, "shared", "b")]
    assert rows(result.links) == [(1, 5, "a"), (1, 5, "b")]


def test_dedupe_names_compares_translation_maps_and_adds_suffixes_in_one_pass():
    names = [
        "x",
        '{"en_US":"\\u0078"}',
        "x (2)",
        '{"a": "1", "b": "2"}',
        '{ "b":"2","a":"1" }',
        "X",
        "{}",
        None,
    ]
    result = dedupe_names(frame("id bigint, name string", *enumerate(names)), "name")
    assert rows(result, "id", "map_from_entries(texts)", "copy_no", "collides") == [
        (0, {"en_US": "x"}, 1, False),
        (1, {"en_US": "x (2)"}, 2, True),
        (2, {"en_US": "x (2)"}, 1, True),
        (3, {"a": "1", "b": "2"}, 1, False),
        (4, {"a": "1 (2)", "b": "2 (2)"}, 2, False),
        (5, {"en_US": "X"}, 1, False),
    ]


def test_dedupe_names_numbers_duplicates_consecutively_across_partitions(spark):
    tags = spark.range(3000).selectExpr(
        "id", "IF(id % 2 = 0, 'common', string(id)) AS name"
    )
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert collect_ordered_by_id(
            dedupe_names(tags, "name").where("id % 2 = 0"), "copy_no"
        ) == list(range(1, 1501))
