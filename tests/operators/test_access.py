from pyspark.sql.functions import lit

from rowferry.operators.access import (
    derive_default_access,
    expand_group_access,
    promote_members,
)
from tests.helpers import collect_ordered_by_id, frame, rows


def test_any_listed_group_restricts_default_container_access():
    containers_df = frame(
        "id int, a array<bigint>, b array<bigint>",
        (1, None, []),
        (2, [None], None),
        (3, None, [5]),
    )
    assert collect_ordered_by_id(
        derive_default_access(containers_df, ["a", "b"], "level"), "level"
    ) == ["edit", "edit", "none"]


def test_edit_grant_for_own_items_does_not_override_view_grant():
    writers, readers = 1, 2
    grants_df = frame(
        "container_id bigint, group_id bigint, can_edit boolean, reaches_items boolean",
        (1, writers, True, False),
        (1, readers, False, True),
        (2, writers, True, True),
        (2, readers, False, True),
    )
    members_df = frame(
        "group_id bigint, person_id bigint",
        (writers, 5),
        (readers, 5),
        (writers, 6),
        (readers, 1),
    )
    items_df = frame(
        "item_id bigint, container_id bigint, owner_id bigint",
        (10, 1, 1),
        (20, 2, 6),
        (30, 3, 1),
    )
    access = expand_group_access(grants_df, members_df, items_df, container_owner=1)
    assert rows(access.containers) == [
        (1, 5, "edit"),
        (1, 6, "edit"),
        (2, 5, "edit"),
        (2, 6, "edit"),
    ]
    assert rows(access.items) == [(10, 5, "view"), (20, 1, "view"), (20, 5, "edit")]


def test_promote_members_is_idempotent():
    users_df = frame(
        "id int, groups array<bigint>", (1, [7]), (2, [7, 8]), (3, [7]), (4, None)
    )
    for _ in range(2):
        users_df = promote_members(
            users_df, "groups", lit(7), lit(8).cast("bigint"), where="id != 3"
        )
        assert collect_ordered_by_id(users_df, "groups") == [[7, 8], [7, 8], [7], None]
