from rowferry.operators import registry
from rowferry.sources.catalog import EXTERNAL_IDS
from tests.helpers import collect_ordered_by_id, frame, rows


def entries(*names):
    """Build external ID rows from `module.name[.model]` strings; row n has id n and references record n."""
    parsed_names = [(*name.split("."), "thing")[:3] for name in names]
    return frame(
        EXTERNAL_IDS.columns,
        *(
            (row_id, *parts, row_id, None)
            for row_id, parts in enumerate(parsed_names, 1)
        ),
    )


def test_rename_external_ids_does_not_chain_or_create_duplicates():
    renames = frame(
        "module string, name string, new_module string, new_name string",
        ("m", "a", "m", "b"),
        ("m", "b", "m", "free"),
        ("m", "c", "n", "x"),
        ("m", "d", "n", "x"),
        ("m", "e", "m", "e"),
        ("m", "unknown", "m", "y"),
    )
    renamed = registry.rename_external_ids(
        entries("m.a", "m.b", "m.c", "m.d", "m.e"), renames
    )
    assert collect_ordered_by_id(renamed, "module || '.' || name") == [
        "m.a",
        "m.free",
        "n.x",
        "m.d",
        "m.e",
    ]
    assert collect_ordered_by_id(renamed, "outcome") == [
        "blocked",
        "renamed",
        "renamed",
        "blocked",
        "kept",
    ]


def test_move_external_ids_is_blocked_by_name_conflict_in_any_model():
    moved = registry.move_external_ids(
        entries("m.a", "m.b", "m.c.other", "n.b.other"), "m", "n", "thing"
    )
    assert collect_ordered_by_id(moved, "outcome") == [
        "renamed",
        "blocked",
        "kept",
        "kept",
    ]


def test_quarantine_requires_full_regex_match():
    external_ids = entries("m.g1", "m.g1x", "m.g2", "m.old_g2.other", "n.g3")
    result = registry.quarantine_external_ids(
        external_ids, "m", "thing", "g[0-9]", "old_"
    )
    assert collect_ordered_by_id(result, "name") == [
        "old_g1",
        "g1x",
        "g2",
        "old_g2",
        "g3",
    ]


def test_merge_namespaces_prefers_existing_target_entry_on_conflict():
    mapping = frame("module string, new_module string", ("a", "z"), ("b", "z"))
    merged = registry.merge_namespaces(
        entries("a.x", "z.x", "b.y", "a.y", "c.y"), mapping
    )
    assert collect_ordered_by_id(merged, "module") == ["z", "z", "z", "z", "c"]
    assert collect_ordered_by_id(merged, "winner_id") == [2, None, None, 3, None]


def test_reconcile_restores_former_name_to_one_module_with_same_author():
    inventory = frame(
        "name string, state string, author string, former_name string",
        ("a", "uninstalled", "us", "old"),
        ("b", "uninstalled", "us", "old"),
        ("c", "installed", "them", "other"),
    )
    manifest_rows = [("old", True, True, "us"), ("other", True, False, "us")]
    manifest = frame(
        "name string, installable boolean, required boolean, author string",
        *manifest_rows,
    )
    assert rows(registry.reconcile_with_manifest(inventory, manifest)) == [
        ("a", "old", True, "to install"),
        ("b", "b", False, "uninstallable"),
        ("c", "c", False, "installed"),
    ]


def test_unregister_removes_entries_by_model_and_by_name():
    names = frame("module string, name string", ("m", "a"), ("m", "b"), ("n", "d"))
    external_ids = entries("m.a.tag", "m.b", "m.c.facet", "m.d.tag")
    assert collect_ordered_by_id(
        registry.unregister(external_ids, names, ["facet"], "model = 'tag'"), "name"
    ) == ["b", "d"]
    assert collect_ordered_by_id(registry.unregister(external_ids, names), "name") == [
        "c",
        "d",
    ]


def test_assign_by_external_id_fills_null_or_zero_foreign_keys():
    df = frame(
        "id int, wanted string, link bigint",
        (1, "a", None),
        (2, "a", 0),
        (3, "a", 9),
        (4, "b", 0),
    )
    assigned = registry.assign_by_external_id(
        df, "link", entries("m.a", "m.b.other"), "m", "wanted", "thing"
    )
    assert collect_ordered_by_id(assigned, "link") == [1, 1, 9, 0]


def test_patches_preserve_edited_values_and_do_not_chain():
    external_ids = entries("m.a", "m.b", "m.c")
    patches = frame(
        "module string, name string, expected string, value string",
        ("m", "a", "old", "new"),
        ("m", "a", "new", "chained"),
        ("m", "b", "old", "new"),
        *(("m", "c", None, value) for value in ("z", "y", None)),
    )
    df = frame("id bigint, code string", (1, "old"), (2, " old"), (3, None))
    assert collect_ordered_by_id(
        registry.patch_by_external_id(df, external_ids, "thing", "code", patches),
        "code",
    ) == ["new", " old", "y"]
    trimmed = registry.patch_by_external_id(
        df, external_ids, "thing", "code", patches, compared="trim(code)"
    )
    assert collect_ordered_by_id(trimmed, "code") == ["new", "new", "y"]
