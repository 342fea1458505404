from rowferry.functions.ordering import archived_last, true_first
from rowferry.operators import children
from rowferry.operators.children import AttributeGroup
from tests.helpers import collect_ordered_by_id, frame, ids, rows


def test_selects_best_child_per_attribute_group():
    contracts_df = frame(
        "id bigint, parent bigint, open boolean, flag boolean, amount int, rate int",
        (1, 1, False, True, 9, 5),
        (2, 1, True, False, None, None),
        (3, 2, None, None, 9, 0),
    )
    groups = [
        AttributeGroup(["flag", "amount"], "flag IS NOT NULL"),
        AttributeGroup(["rate"], "rate > 0"),
    ]
    order_by = [true_first("open"), "id"]
    promoted_df = children.promote_best_child(
        ids(1, 2, 3), contracts_df, "parent", groups, order_by, "has_child"
    )
    assert rows(promoted_df, "id", "flag", "amount", "rate", "has_child") == [
        (1, False, None, 5, True),
        (2, None, None, None, True),
        (3, None, None, None, False),
    ]


def test_propagates_latest_child_state_including_nulls():
    schema = "id bigint, state string, note string"
    parents_df = frame(schema, (1, "new", "own"), (2, "done", "own"), (3, "new", "own"))
    files_df = frame(
        f"{schema}, parent bigint",
        (7, "done", "x", 1),
        (8, "sent", None, 1),
        (9, "sent", "y", 2),
    )
    updated_df = children.carry_latest_state(
        parents_df, files_df, "parent", ["state", "note"], "state = 'new'"
    )
    assert rows(updated_df) == [
        (1, "sent", None, 8),
        (2, "done", "own", None),
        (3, "new", "own", None),
    ]


def test_repoints_references_to_first_active_child():
    variants_df = frame(
        "id bigint, parent bigint, active boolean",
        (1, 1, False),
        (2, 1, True),
        (3, 1, True),
    )
    df = frame(
        "id int, parent bigint, link bigint",
        (1, 1, None),
        (2, 1, 2),
        (3, 2, 9),
        (4, None, 9),
    )
    repointed_df = children.repoint_to_first_child(
        df, "parent", variants_df, "parent", [archived_last(), "id"], "link"
    )
    assert collect_ordered_by_id(repointed_df, "link") == [2, 2, 9, 9]
    assert collect_ordered_by_id(repointed_df, "outcome") == [
        "changed",
        "same",
        "no_child",
        "no_parent",
    ]


def test_last_matching_event_fills_nulls_with_max_matching_id():
    chats_df = frame(
        "id bigint, partner bigint, latest bigint",
        (1, 5, None),
        (2, None, None),
        (3, 5, 1),
    )
    event_rows = [(10, 1, 5), (11, 1, 5), (12, 1, 6), (13, 2, None), (14, 3, 5)]
    events_df = frame("id bigint, chat bigint, author bigint", *event_rows)
    filled_df = children.last_matching_event(
        chats_df, events_df, {"chat": "id", "author": "partner"}, "latest"
    )
    assert collect_ordered_by_id(filled_df, "latest") == [11, None, 1]
