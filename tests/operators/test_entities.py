from pyspark.sql.functions import col, isnotnull, lit

from rowferry.operators import entities, payloads
from rowferry.operators.payloads import Candidate
from tests.helpers import collect_ordered_by_id, frame, ids, rows


def test_ids_are_allocated_only_for_missing_keys():
    required_keys = frame("name string", ("b",), ("a",), ("b",), ("c",))
    result = entities.get_or_allocate_ids(
        required_keys,
        frame("id bigint, name string", (4, "a"), (3, "a")),
        ["name"],
        ids(9),
    )
    assert rows(result) == [("a", 3, None), ("b", None, 10), ("c", None, 11)]


def test_merge_dimension_upserts_by_code():
    schema = "id bigint, code string, flag boolean"
    target = frame(
        f"{schema}, enabled boolean",
        (1, "a", None, None),
        (2, "a", None, True),
        (3, None, None, False),
    )
    source = frame(
        schema,
        (4, "a", False),
        (5, "a", True),
        (6, "b", None),
        (7, "b", True),
        (8, None, None),
    )
    merged = entities.merge_dimension(
        target, source, "code", "enabled", "flag", ids(20)
    )
    assert rows(merged, "origin_id", "id", "action", "enabled", "flag") == [
        (1, 1, "updated", True, True),
        (2, 2, "unchanged", True, None),
        (3, 3, "unchanged", False, None),
        (6, 21, "inserted", True, False),
        (7, 22, "inserted", True, True),
        (8, 23, "inserted", True, False),
    ]


def test_extract_entity_allocates_one_id_per_owner_above_dangling_references():
    owners = frame(
        "id bigint, text string, link bigint",
        (1, "x", None),
        (2, "x", None),
        (3, "y", 11),
        (4, None, None),
    )
    first = entities.extract_entity(owners, ["id"], "link", "text IS NOT NULL", ids(10))
    assert collect_ordered_by_id(first.owners, "link") == [12, 13, 11, None]
    second = entities.extract_entity(
        first.owners.drop("created"), ["id"], "link", "text IS NOT NULL", ids(13)
    )
    assert rows(second.entities) == []


def test_promoted_rows_are_copied_once():
    first = entities.promote_rows(frame("id bigint, text string", (50, "a")))
    second = entities.promote_rows(
        frame("id bigint, text string", (50, "changed"), (40, "b")), *first
    )
    assert rows(second.table) == [(1, "a"), (2, "b")]


def test_merge_hierarchy_is_idempotent_with_cycles_and_orphans():
    items = frame("id bigint, parent bigint", (1, 2), (2, 404))
    boxes = [(1, 2, 7, 11), (2, 1, 8, 12), (3, None, 9, 13)]
    hierarchy = frame("id bigint, parent bigint, tenant int, target_id bigint", *boxes)
    for _ in range(2):
        items = entities.merge_hierarchy(
            items, hierarchy, "parent", ("item", "box"), ["tenant"]
        )
        assert rows(items, "id", "origin", "origin_id", "parent", "tenant") == [
            (1, "item", 1, 12, 8),
            (2, "item", 2, None, None),
            (11, "box", 1, 12, 7),
            (12, "box", 2, 11, 8),
            (13, "box", 3, None, 9),
        ]


def test_migrate_with_crosswalk_skips_valid_mappings_and_replaces_stale_ones():
    def run_migration(contents, *previous_state):
        schema = (
            "source_model string, source_field string, source_id bigint, content string"
        )
        sources = frame(
            schema,
            *(
                ("m", "f", source_id, content)
                for source_id, content in enumerate(contents, 1)
            ),
        )
        return entities.migrate_with_crosswalk(
            sources, "content != ''", "t", *previous_state
        )

    first = run_migration(["a", "b"])
    second = run_migration(
        [None, "b", "c", ""], first.table.where("id = 1"), first.crosswalk
    )
    assert rows(second.outcomes, "source_id", "outcome", "previous_id", "id") == [
        (1, "already_migrated", 1, 1),
        (2, "recreated", 2, 3),
        (3, "created", None, 4),
        (4, "failed", None, None),
    ]
    assert rows(second.table) == [(1, "a"), (3, "b"), (4, "c")]
    assert rows(second.crosswalk, "source_id", "target_id") == [(1, 1), (2, 3), (3, 4)]


def test_link_or_create_populates_placeholder_from_lowest_id_row():
    df = frame(
        "id bigint, fund bigint, link bigint, day string",
        (1, 1, None, "march"),
        (2, 1, None, "january"),
        (3, 2, None, None),
        (4, 2, 6, None),
        (5, 1, 6, None),
        (6, None, None, None),
    )
    accounts = frame(
        "id bigint, fund bigint, day string", (6, 2, None), (5, 2, None), (5, 2, None)
    )
    result = entities.link_or_create(
        df, "link", accounts, ["fund"], ["id"], ["day"], {"active": lit(False)}
    )
    assert collect_ordered_by_id(result.table, "link") == [7, 7, 5, 6, 6, None]
    assert collect_ordered_by_id(result.decisions, "outcome") == [
        "created",
        "created",
        "linked",
        "kept",
        "mismatch",
    ]
    assert rows(result.dimension.where("id > 6")) == [(7, 1, "march", False)]


def test_resolve_payload_reads_column_or_falls_back_to_latest_attachment():
    attachments = frame(
        "id bigint, res_model string, res_field string, res_id bigint, db_datas binary",
        (1, "m", "far", 1, b"old"),
        (2, "m", "far", 1, b"YWJj"),
        (3, "other", "far", 2, b"no"),
        (4, "m", "near", 2, b"no"),
    )
    owners = frame("id bigint, near binary", (1, b"YWJj"), (2, None))
    resolved = payloads.resolve_payload(owners, ["near", "far"], attachments, "m")
    assert rows(resolved) == [(1, b"abc", b"YWJj"), (2, None, None)]


def test_match_by_fingerprint_selects_first_usable_match():
    owners = frame(
        "id int, own string, a string, a_opens boolean, b string",
        (1, "x", "x", True, "x"),
        (2, "x", "y", True, "x"),
        (3, "x", "x", False, None),
        (4, None, "y", True, "x"),
    )
    candidates = [
        Candidate("a", col("a_opens"), col("a")),
        Candidate("b", isnotnull("b"), col("b")),
    ]
    matched = payloads.match_by_fingerprint(owners, col("own"), candidates)
    assert rows(matched, "id", "origin", "linked") == [
        (1, "a", True),
        (2, "b", True),
        (3, None, False),
        (4, "a", False),
    ]
