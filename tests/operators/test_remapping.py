from rowferry.operators import remapping
from tests.helpers import collect_ordered_by_id, frame, rows

CROSSWALK_SCHEMA = "source_id bigint, target_id bigint"


def test_remap_foreign_keys_is_idempotent_with_overlapping_id_ranges():
    crosswalk = frame(CROSSWALK_SCHEMA, (1, 2), (2, 3), (900001, 1))
    tables = {
        "t": frame(
            "id int, link bigint", (1, 1), (2, 2), (3, 900001), (4, 3), (5, None)
        )
    }
    for _ in range(2):
        tables = remapping.remap_foreign_keys(
            tables, [("t", "link"), ("t", "absent"), ("absent", "link")], crosswalk
        )
        assert collect_ordered_by_id(tables["t"], "link") == [2, 3, 1, None, None]
    with_unmapped = remapping.remap_foreign_key(
        tables["t"], "link", crosswalk, keep_unmapped=True
    )
    assert collect_ordered_by_id(with_unmapped, "link") == [2, 3, 1, 3, None]


def test_retarget_polymorphic_updates_model_and_id_together():
    df = frame(
        "id int, model string, res_id bigint",
        (1, "old", 1),
        (2, "other", 1),
        (3, "old", 2),
        (4, None, 1),
    )
    retargeted = remapping.retarget_polymorphic(
        df, "old", "new", frame(CROSSWALK_SCHEMA, (1, 50), (2, None))
    )
    assert rows(retargeted) == [
        (1, "new", 50),
        (2, "other", 1),
        (3, "old", 2),
        (4, None, 1),
    ]


def test_remap_by_natural_key_selects_lowest_new_id():
    old = frame("id bigint, code string", (1, "a"), (2, "b"), (3, "b"), (4, None))
    new = frame("id bigint, code string", (12, "a"), (11, "a"), (13, None))
    lines = frame(
        "id int, old bigint, new bigint",
        (1, 1, None),
        (2, 3, None),
        (3, 4, None),
        (4, 3, 99),
    )
    mapped = remapping.remap_by_natural_key(
        lines, "old", old, new, "code", "new", awaited="awaited"
    )
    assert rows(mapped, "id", "new", "awaited") == [
        (1, 11, None),
        (2, None, 2),
        (3, None, None),
        (4, 99, None),
    ]


def test_link_parent_by_key_matches_only_within_same_record():
    revisions = frame(
        "id bigint, record bigint, uuid string, parent string",
        (1, 1, "a", "START"),
        (2, 1, "b", "a"),
        (3, 1, "a", "b"),
        (4, 2, "", "a"),
        (5, 2, "c", ""),
        (6, None, "d", "d"),
        (7, 3, "e", "e"),
    )
    linked = remapping.link_parent_by_key(revisions, "uuid", "parent", ["record"])
    assert collect_ordered_by_id(linked, "parent_id") == [
        None,
        1,
        2,
        None,
        None,
        None,
        7,
    ]
