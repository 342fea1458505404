"""Operators for the external id registry: (id, module, name, model, res_id, noupdate).

Each entry maps the external id `module.name` to a record (model, res_id). An entry is pinned if `noupdate` is true,
which protects its record from being updated or cleaned up by a release.
"""

from __future__ import annotations

import operator
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    ifnull,
    isnotnull,
    lit,
    min_by,
    nullif,
    when,
)

from rowferry.frames import union_all
from rowferry.functions.basics import (
    Expression,
    as_column,
    case_when,
    is_true,
    is_null_or_zero,
)
from rowferry.functions.ordering import sort_key
from rowferry.operators.columns import assign, column_or_default
from rowferry.operators.joins import flag_matches, lookup, matching, without
from rowferry.operators.numbering import allocate_ids

NAME_KEY = ["module", "name"]
RECORD_KEY = ["model", "res_id"]


def lookup_record_ids(registry: DataFrame, *external_ids: str) -> list[Column]:
    """Resolve each external id (`module.name`) to its record id, or null, using a single scalar subquery."""
    name_keys = [external_id.split(".", 1) for external_id in external_ids]
    conditions = [
        (col("module") == module) & (col("name") == name) for module, name in name_keys
    ]
    ids = array(*(F.min(when(condition, col("res_id"))) for condition in conditions))
    subquery = registry.where(reduce(operator.or_, conditions)).select(ids).scalar()
    return [subquery[index] for index in range(len(conditions))]


def get_referenced_records(entries: DataFrame) -> DataFrame:
    """Return the distinct records (model, id) referenced by `entries`."""
    return (
        entries.where("res_id IS NOT NULL")
        .selectExpr("model", "res_id AS id")
        .distinct()
    )


def register(registry: DataFrame, entries: DataFrame) -> DataFrame:
    """Append `entries` (module, name, model, res_id) as pinned entries. Their external ids must be new and unique."""
    new_entries = allocate_ids(
        entries.select(*NAME_KEY, *RECORD_KEY), NAME_KEY, "id", registry.select("id")
    )
    return union_all([registry, new_entries.withColumn("noupdate", lit(True))])


def pin_entries(
    registry: DataFrame, selected: DataFrame, on: Sequence[str], pinned: bool = True
) -> DataFrame:
    """Pin or unpin the entries that match `selected` on the join keys `on`."""
    flagged = flag_matches(registry, selected, on, "_chosen")
    return flagged.withColumn(
        "noupdate", when(col("_chosen"), pinned).otherwise(col("noupdate"))
    ).drop("_chosen")


def assign_by_external_id(
    df: DataFrame,
    target_col: str,
    registry: DataFrame,
    module: str,
    name: Expression,
    model: str,
    mark: str | None = None,
) -> DataFrame:
    """Fill a null or zero foreign key with the id of the `model` record registered in `module` under the row's `name`."""
    entries = registry.where((col("module") == module) & (col("model") == model))
    ids_by_name = entries.groupBy("name").agg(expr("min(res_id) AS _named"))
    current = column_or_default(df, target_col)
    should_fill = is_null_or_zero(current) & isnotnull("_named")
    updates = {
        target_col: when(should_fill, col("_named")).otherwise(current),
        mark: should_fill,
    }
    return assign(lookup(df, ids_by_name, {"name": name}), updates).drop("_named")


def patch_by_external_id(
    df: DataFrame,
    registry: DataFrame,
    model: str,
    column: str,
    patches: DataFrame,
    *,
    join_key: Expression = "id",
    compared: Expression | None = None,
    mark: str | None = None,
) -> DataFrame:
    """Update `column` on the records identified by `patches` (module, name, expected, value).

    If `patches` has no `name` column, each patch applies to all records in its module.

    A patch with an `expected` value applies only if the column (or `compared`) still equals it, which preserves
    user edits. Patches are not chained; if several apply, the lowest value is used. Pass a foreign key as
    `join_key` to patch the rows that reference the identified record instead.
    """
    on = [name for name in NAME_KEY if name in patches.columns]
    matched = registry.where(col("model") == model).join(
        patches.where("value IS NOT NULL").distinct(), on
    )
    record_patches = matched.groupBy("res_id", "expected").agg(
        expr("min(value) AS value")
    )
    unconditional = record_patches.where("expected IS NULL").selectExpr(
        "res_id", "value AS _always"
    )
    conditional = record_patches.withColumnRenamed("value", "_guarded")
    joined = lookup(df, unconditional, {"res_id": join_key})
    joined = lookup(
        joined,
        conditional,
        {"res_id": join_key, "expected": column if compared is None else compared},
    )
    patched = expr("least(_always, _guarded)")
    return assign(
        joined, {column: ifnull(patched, column), mark: patched.isNotNull()}
    ).drop("_always", "_guarded")


def rename_external_ids(registry: DataFrame, renames: DataFrame) -> DataFrame:
    """Apply `renames` (module, name, new_module, new_name) simultaneously. Expects at most one rename per entry.

    Adds an `outcome` of `kept`, `renamed` or `blocked`. An entry is blocked and left unchanged if the new name
    belongs to an existing entry (even one that is also being renamed) or is requested by an entry with a lower id.
    The caller decides whether to drop blocked entries.
    """
    requests = registry.join(renames, NAME_KEY).where(
        "new_module != module OR new_name != name"
    )
    return _resolve_rename_requests(
        registry, requests.select("id", "new_module", "new_name")
    )


def move_external_ids(
    registry: DataFrame, source_module: str, target_module: str, model: str
) -> DataFrame:
    """Move one model's entries to another module. See `rename_external_ids` for the outcomes."""
    to_move = registry.where((col("module") == source_module) & (col("model") == model))
    requests = to_move.select(
        "id", lit(target_module).alias("new_module"), expr("name AS new_name")
    )
    return _resolve_rename_requests(
        registry, requests, registry.where(col("module") == target_module)
    )


def quarantine_external_ids(
    registry: DataFrame, module: str, model: str, pattern: str, prefix: str
) -> DataFrame:
    """Prefix names that fully match `pattern` so they can be reused. See `rename_external_ids` for the outcomes."""
    module_entries = registry.where(col("module") == module)
    matched = module_entries.where(
        (col("model") == model) & col("name").rlike(rf"\A(?:{pattern})\z")
    )
    requests = matched.select(
        "id",
        expr("module AS new_module"),
        concat(lit(prefix), "name").alias("new_name"),
    )
    return _resolve_rename_requests(registry, requests, module_entries)


def _resolve_rename_requests(
    registry: DataFrame, requests: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Apply `requests` (id, new_module, new_name), resolving conflicts with each other and with names in `existing`."""
    new_key = ["new_module", "new_name"]
    first_requests = requests.groupBy(*new_key).agg(expr("min(id) AS _claimant"))
    available = without(
        first_requests,
        registry if existing is None else existing,
        dict(zip(NAME_KEY, new_key)),
    )
    decisions = lookup(requests, available, new_key).selectExpr(
        "id", *new_key, "id <=> _claimant AS _granted"
    )
    updates = {
        "module": expr("IF(_granted, new_module, module)"),
        "name": expr("IF(_granted, new_name, name)"),
        "outcome": case_when(
            [("_granted", "renamed"), ("NOT _granted", "blocked")], "kept"
        ),
    }
    return (
        lookup(registry, decisions, "id")
        .withColumns(updates)
        .drop(*new_key, "_granted")
    )


def merge_namespaces(registry: DataFrame, mapping: DataFrame) -> DataFrame:
    """Move the entries of each `module` in `mapping` to its `new_module`, preserving their record references.

    Adds `old_module` and `winner_id`, the id of the entry that supersedes this one in a name conflict, if any.
    Entries that did not move take precedence, with ties broken by lowest id.
    """
    moved = lookup(registry, mapping.select("module", "new_module"), "module")
    moved = moved.withColumns(
        {"module": ifnull("new_module", "module"), "old_module": col("module")}
    )
    rank = sort_key(["module != old_module", "id"])
    name_groups = moved.groupBy(*NAME_KEY).agg(
        min_by("id", rank).alias("winner_id"), expr("count(*) AS holders")
    )
    resolved = lookup(
        moved.drop("new_module"),
        name_groups.where("holders > 1").drop("holders"),
        NAME_KEY,
    )
    return resolved.withColumn("winner_id", nullif("winner_id", "id"))


def reconcile_with_manifest(inventory: DataFrame, manifest: DataFrame) -> DataFrame:
    """Reconcile a database's module inventory with a release manifest.

    `inventory` has (name, state, author, former_name) and `manifest` has (name, installable, required, author).
    A non-installable module reverts to its former name if that name is installable, unused and has the same
    author. Required modules are then queued, and uninstalled modules without code become `uninstallable`. Returns
    (name, new_name, restored, new_state).
    """
    manifest_flags = manifest.select("name", "installable", "required")
    not_installable = without(inventory, manifest.where("installable"), "name")
    available = without(manifest.where("installable"), inventory, "name")
    restorable = matching(
        not_installable, available, {"name": "former_name", "author": "author"}
    )
    restored = restorable.groupBy("former_name").agg(expr("min(name) AS name"))
    modules = lookup(
        inventory.select("name", "state"), restored, "name", found="restored"
    )
    modules = modules.withColumn("new_name", ifnull("former_name", "name"))
    new_state = case_when(
        [
            ("required AND state IN ('uninstalled', 'uninstallable')", "to install"),
            ("state = 'uninstalled' AND installable IS NOT TRUE", "uninstallable"),
        ],
        col("state"),
    )
    return lookup(modules, manifest_flags, {"name": "new_name"}).select(
        "name", "new_name", "restored", new_state.alias("new_state")
    )


def unregister(
    registry: DataFrame,
    external_ids: DataFrame,
    models: Collection[str] = (),
    where: Expression | None = None,
) -> DataFrame:
    """Remove all entries for `models`, plus those in `external_ids` (module, name) matching `where`. Records are kept."""
    remaining = registry.where(~is_true(col("model").isin(*models)))
    name = col("name") if where is None else when(as_column(where), col("name"))
    return without(remaining, external_ids, {"module": "module", "name": name})
