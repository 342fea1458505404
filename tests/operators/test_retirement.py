import random

from hypothesis import given
from hypothesis import strategies as st

from rowferry.operators import retirement
from rowferry.operators.retirement import Dependency
from rowferry.sources.catalog import EXTERNAL_IDS
from tests.helpers import collect_ordered_by_id, frame, ids, rows

# Tables a, b and c form a cycle; `leaf` only references it and `top` is only referenced by it. All use the same ids.
CYCLIC_DEPENDENCIES = [
    Dependency("a", "x", "b"),
    Dependency("b", "x", "c"),
    Dependency("c", "x", "a"),
    Dependency("b", "y", "b"),
]
CYCLIC_DEPENDENCIES += [
    Dependency("leaf", "x", "a"),
    Dependency("leaf", "y", "c"),
    Dependency("a", "y", "top", "id % 3 = 0"),
]
TABLE_NAMES = ("a", "b", "c", "leaf", "top")


def generate_random_tables(rng):
    """Return random tables and their (child row, parent row) references, some of which are dangling."""
    rows_by_table = {
        name: [(key, rng.randrange(45), rng.randrange(120)) for key in range(40)]
        for name in TABLE_NAMES
    }
    references = [
        (
            (dependency.table, row[0]),
            (dependency.parent, row[" xy".index(dependency.column)]),
        )
        for dependency in CYCLIC_DEPENDENCIES
        for row in rows_by_table[dependency.table]
        if not dependency.where or row[0] % 3 == 0
    ]
    return {
        name: frame("id bigint, x bigint, y bigint", *rows_by_table[name])
        for name in TABLE_NAMES
    }, references


def test_delete_by_external_id_removes_aliases_and_retains_referenced_records():
    ids_by_name = {"free": 1, "alias": 1, "used": 2, "dangling": 404, "unlisted": 3}
    entries = [
        (row_id, "m", name, "t", ids_by_name[name], None)
        for row_id, name in enumerate(ids_by_name)
    ]
    names = frame(
        "module string, name string",
        *(("m", name) for name in ("free", "used", "dangling", "missing")),
    )
    records = frame(
        "model string, id bigint, parent bigint",
        ("t", 1, 1),
        ("t", 2, None),
        ("t", 3, 2),
    )
    references = retirement.cells(records, ["parent"], ignore_own_id=True)
    result = retirement.delete_by_external_id(
        records, frame(EXTERNAL_IDS.columns, *entries), names, references
    )
    assert rows(result.decisions, "name", "outcome", "blockers") == [
        ("dangling", "entry_only", None),
        ("free", "deleted", 0),
        ("missing", "unknown", None),
        ("used", "blocked", 1),
    ]
    assert collect_ordered_by_id(result.records, "id") == [2, 3]
    assert collect_ordered_by_id(result.registry, "name") == ["used", "unlisted"]


def test_cascade_delete_propagates_through_cycles_and_across_tables():
    tables = {
        "boxes": frame(
            "id bigint, parent bigint", (1, None), (2, 1), (3, 2), (4, 5), (5, 4)
        ),
        "items": frame("id bigint, box bigint", (1, 3), (2, 1)),
        "notes": frame(
            "id bigint, kind string, about bigint",
            (1, "item", 1),
            (1, "item", 1),
            (2, "other", 1),
        ),
    }
    dependencies = [
        Dependency("notes", "about", "items", "kind = 'item'"),
        Dependency("items", "box", "boxes"),
        Dependency("boxes", "parent", "boxes"),
    ]
    remaining, deleted = retirement.cascade_delete(
        tables, {"boxes": ids(2, 2, 4, 404)}, dependencies
    )
    assert rows(deleted) == [
        ("boxes", 2),
        ("boxes", 3),
        ("boxes", 4),
        ("boxes", 5),
        ("items", 1),
        ("notes", 1),
    ]
    assert {
        name: collect_ordered_by_id(df, "id") for name, df in remaining.items()
    } == {"boxes": [1], "items": [2], "notes": [2]}


@given(st.integers())
def test_cascade_delete_with_cyclic_dependencies_matches_reference_traversal(seed):
    tables, references = generate_random_tables(random.Random(seed))
    expected, size = {("top", 1), ("top", 2), ("c", 3)}, 0
    while size < (size := len(expected)):
        expected |= {row for row, parent in references if parent in expected}
    remaining, deleted = retirement.cascade_delete(
        tables, {"top": ids(1, 2), "c": ids(3, 44)}, CYCLIC_DEPENDENCIES
    )
    assert rows(deleted) == sorted(expected)
    assert collect_ordered_by_id(remaining["b"], "id") == [
        key for key in range(40) if ("b", key) not in expected
    ]


def test_cascade_delete_follows_long_chain_between_two_tables(spark):
    tables = {
        "files": spark.range(1000).selectExpr("id", "id - 1 AS reply"),
        "notes": spark.range(1000),
    }
    dependencies = [
        Dependency("files", "reply", "notes"),
        Dependency("notes", "id", "files", "id != 900"),
    ]
    deleted = retirement.cascade_delete(
        tables, {"files": ids(100)}, dependencies
    ).deleted
    assert rows(deleted.groupBy("table_name").count()) == [
        ("files", 801),
        ("notes", 800),
    ]


@given(st.integers())
def test_retain_across_tables_matches_reference_bfs(seed):
    rng = random.Random(seed)
    tables, references = generate_random_tables(rng)
    candidate_ids = {name: rng.sample(range(40), 37) for name in ("a", "b", "c", "top")}
    candidates = {(name, key) for name, keys in candidate_ids.items() for key in keys}
    references = [
        (row, parent) for row, parent in references if row[0] != "leaf" or row[1] < 3
    ]
    distances, frontier, depth = {}, {row for row, _ in references} - candidates, 0
    while (
        frontier := {parent for row, parent in references if row in frontier}
        & candidates - distances.keys()
    ):
        distances |= dict.fromkeys(frontier, depth := depth + 1)
    tables["leaf"] = tables["leaf"].where("id < 3")
    decisions = retirement.retain_across_tables(
        tables,
        {name: ids(*keys) for name, keys in candidate_ids.items()},
        CYCLIC_DEPENDENCIES,
    )
    expected = [
        (*row, row in distances, distances.get(row)) for row in sorted(candidates)
    ]
    assert rows(decisions, "table_name", "id", "kept", "distance") == expected


def test_retain_referenced_keeps_transitive_references_but_not_unreachable_cycles():
    edges = frame(
        "source bigint, target bigint", (1, 2), (2, 3), (4, 5), (5, 4), (6, 6), (99, 7)
    )
    decisions = retirement.retain_referenced(
        ids(1, 2, 3, 4, 5, 6, 7), edges, ids(1, 1).toDF("target")
    )
    assert collect_ordered_by_id(decisions.where("kept"), "id") == [1, 2, 3, 7]


def test_retire_structures_cascades_to_all_child_rules():
    base_schema = "model string, id bigint, listed boolean"
    rules = frame(
        f"{base_schema}, parent_id bigint, category_id bigint, active boolean",
        ("rule", 10, False, 1, 20, True),
        ("rule", 11, True, 2, None, True),
        ("rule", 12, True, 2, None, False),
        ("rule", 13, True, 2, None, None),
    )
    structures = frame(base_schema, ("structure", 1, True), ("structure", 2, False))
    categories = frame(base_schema, ("category", 20, True), ("category", 21, True))
    retired = retirement.retire_structures(structures, rules, categories, ids(11, 11))
    assert dict(rows(retired, "id", "action")) == dict.fromkeys(
        [1, 10, 11, 12], "archived"
    ) | {20: "pinned"}


def test_exclusive_owners_have_no_links_outside_item_set():
    links = frame("owner_id bigint, item_id bigint", (1, 7), (1, 8), (2, 7), (2, 9))
    assert rows(
        retirement.find_exclusively_linked_owners(links, ids(7, 7, 8, None))
    ) == [(1,)]


def test_detach_children_affects_only_direct_children():
    tree = frame("id bigint, parent bigint", (1, None), (2, 1), (3, 2))
    assert collect_ordered_by_id(
        retirement.detach_children(tree, "parent", ids(1, 1)), "parent"
    ) == [None, None, 2]
