"""Data quality audits: referential integrity, constraint and reconciliation checks that return DataFrames."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rowferry.frames import create_literal_df, union_all
from rowferry.functions.basics import Expression, as_column, case_when, is_true
from rowferry.functions.collections import contains_id
from rowferry.operators.columns import column_or_default
from rowferry.operators.joins import flag_matches, lookup, matching
from rowferry.operators.registry import NAME_KEY, RECORD_KEY


def audit_references(
    references: DataFrame, records: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count `references` (model, id) per `group_cols`, along with the orphans that have no match in `records`.

    Returns the counts `checked`, `orphans` and `missing_ids` (distinct). References are aggregated by value before
    the join, so even a heavily skewed key costs only one lookup.
    """
    reference_counts = references.groupBy(
        *dict.fromkeys([*group_cols, "model", "id"])
    ).count()
    return (
        lookup(reference_counts, records, ["model", "id"], found="resolves")
        .groupBy(*group_cols)
        .agg(
            expr("sum(count) AS checked"),
            expr("sum(IF(resolves, 0, count)) AS orphans"),
            expr("count_if(NOT resolves) AS missing_ids"),
        )
    )


class ForeignKey(NamedTuple):
    """A foreign key definition: every id in the `ids` array of `rows` must reference a record of `model`."""

    name: str
    rows: DataFrame
    ids: Column
    model: str


def audit_foreign_keys(
    foreign_keys: Sequence[ForeignKey], records: DataFrame
) -> DataFrame:
    """Run `audit_references` per foreign key (`edge`), reporting zeros for keys without references.

    A DataFrame shared by several foreign keys is scanned only once.
    """
    keys_by_df: dict[int, list[ForeignKey]] = {}
    for fk in foreign_keys:
        keys_by_df.setdefault(id(fk.rows), []).append(fk)

    def to_struct(fk: ForeignKey) -> Column:
        return struct(
            lit(fk.name).alias("edge"),
            lit(fk.model).alias("model"),
            fk.ids.alias("ids"),
        )

    id_lists = union_all(
        group[0].rows.select(inline(array(*map(to_struct, group))))
        for group in keys_by_df.values()
    )
    references = id_lists.selectExpr("edge", "model", "explode(ids) AS id").where(
        "id IS NOT NULL"
    )
    names = create_literal_df(
        records.sparkSession, ({"edge": fk.name} for fk in foreign_keys), "edge string"
    )
    return names.join(
        audit_references(references, records, ["edge"]), "edge", "left"
    ).fillna(0)


def audit_remap(
    df: DataFrame,
    old_id_col: str,
    new_id_col: str,
    crosswalk: DataFrame,
    targets: DataFrame | None = None,
) -> DataFrame:
    """Check, for each old id, that its rows have the new id specified by `crosswalk`.

    The crosswalk lists every existing source id, with a null target if it is unmapped. Rows are counted as `correct`,
    `unlinked` (null) or `wrong`, and `passed` is true only if all rows for the old id are correct. If `targets` is
    given, a mapping to an `id` missing from it is treated as unmapped.
    """
    if targets is not None:
        flagged = lookup(
            crosswalk, targets.select("id"), {"id": "target_id"}, found="_live"
        )
        crosswalk = flagged.selectExpr(
            "source_id", "IF(_live, target_id, NULL) AS target_id"
        )
    pair_counts = (
        df.where(isnotnull(old_id_col))
        .groupBy(old_id_col, col(new_id_col).alias("actual_id"))
        .count()
    )
    mapping = crosswalk.selectExpr("source_id", "target_id AS expected_id")
    return (
        lookup(pair_counts, mapping, {"source_id": old_id_col}, found="source_exists")
        .groupBy(old_id_col, "source_exists", "expected_id")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(IF(actual_id = expected_id, count, 0)) AS correct"),
            expr("sum(IF(actual_id IS NULL, count, 0)) AS unlinked"),
        )
        .selectExpr(
            "*",
            "row_count - correct - unlinked AS wrong",
            "correct = row_count AS passed",
        )
    )


def audit_payloads(owners: DataFrame, attachments: DataFrame) -> DataFrame:
    """Check that each owner has exactly one non-empty attachment whose SHA-1 matches its recorded `checksum`.

    The `status` is `missing`, `several`, `empty`, `altered` or `ok`. Payloads are hashed during the scan, so
    only digests are shuffled.
    """
    digests = attachments.selectExpr(
        "res_id AS id", "checksum", "sha1(db_datas) AS sha1", "length(db_datas) AS size"
    )
    stats = digests.groupBy("id").agg(
        expr("count(*) AS count"), expr("min(struct(size, sha1, checksum)) AS file")
    )
    status = case_when(
        [
            ("count IS NULL", "missing"),
            ("count > 1", "several"),
            ("ifnull(file.size, 0) = 0", "empty"),
            ("file.checksum = file.sha1", "ok"),
        ],
        "altered",
    )
    has_single_payload = "count = 1 AND file.size > 0"
    return (
        owners.select("id")
        .join(stats, "id", "left")
        .select(
            "id",
            expr("ifnull(count, 0) AS attachment_count"),
            status.alias("status"),
            expr(f"IF({has_single_payload}, file.sha1, NULL) AS actual_sha1"),
            expr(
                f"IF({has_single_payload}, CAST(file.size AS bigint), NULL) AS actual_size"
            ),
        )
    )


def audit_removed(
    names: DataFrame, registry: DataFrame, records: DataFrame
) -> DataFrame:
    """Count, per module, the `names` (module, name) still in the registry and how many of those still have a record.

    A null name represents a module with no expected removals. Such a module fails, so the audit cannot pass vacuously.
    """
    entries = flag_matches(
        registry.select(*NAME_KEY, *RECORD_KEY),
        records,
        {"model": "model", "id": "res_id"},
        "stored",
    )
    remaining = entries.groupBy(*NAME_KEY).agg(expr("bool_or(stored) AS stored"))
    return (
        names.join(remaining, NAME_KEY, "left")
        .groupBy("module")
        .agg(
            expr("count(name) AS expected"),
            expr("count(stored) AS entries_left"),
            expr("count_if(stored) AS records_left"),
        )
        .selectExpr(
            "*", "IF(expected > 0 AND entries_left = 0, 'PASS', 'FAIL') AS result"
        )
    )


def audit_map_coverage(
    df: DataFrame, records: DataFrame, map_keys: DataFrame
) -> DataFrame:
    """Count, per field, the rows of `df` (field, record_id, company_id) that have no entry in their record's map.

    Only rows that reference existing `records` are counted. `map_keys` has (field, record_id, tenants), so an entry
    with a null value still counts as present. Returns `checked`, `missing` and `records_affected`.
    """
    join_keys = ["field", "record_id"]
    row_counts = (
        df.where("company_id IS NOT NULL").groupBy(*join_keys, "company_id").count()
    )
    row_counts = matching(row_counts, records, {"id": "record_id"})
    missing_count = when(contains_id("tenants", "company_id"), 0).otherwise(
        col("count")
    )
    coverage = lookup(
        row_counts, map_keys.select(*join_keys, "tenants"), join_keys
    ).withColumn("lost", missing_count)
    return coverage.groupBy("field").agg(
        expr("sum(count) AS checked"),
        expr("sum(lost) AS missing"),
        expr("count(DISTINCT IF(lost > 0, record_id, NULL)) AS records_affected"),
    )


def _flag_snapshot_presence(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct rows of both snapshots with `in_before` and `in_after` flags, using a single shuffle."""
    tagged = before.selectExpr("*", "true AS _before").unionByName(
        after.selectExpr("*", "false AS _before")
    )
    return tagged.groupBy(*before.columns).agg(
        expr("bool_or(_before) AS in_before"), expr("bool_or(NOT _before) AS in_after")
    )


def diff_snapshots(
    before: DataFrame, after: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the keys present in only one snapshot, with `side` set to `only_before` or `only_after`."""
    unmatched = _flag_snapshot_presence(
        before.select(*key_cols), after.select(*key_cols)
    ).where("in_before != in_after")
    return unmatched.select(
        *key_cols, expr("IF(in_before, 'only_before', 'only_after') AS side")
    )


def audit_links(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Find the owners whose expected and actual sets of links (owner_id, item_id) differ.

    Returns sorted arrays of the `expected`, `actual`, `lost` and `extra` items. Links are compared individually to
    distribute the work across tasks, and arrays are collected only for mismatched owners. If such an owner's items
    would not fit in a single row, use `diff_snapshots` on the pairs instead.
    """
    conditions = {
        "expected": "in_before",
        "actual": "in_after",
        "lost": "NOT in_after",
        "extra": "NOT in_before",
    }
    agg_exprs = [
        expr(f"sort_array(collect_list(IF({cond}, item_id, NULL))) AS {name}")
        for name, cond in conditions.items()
    ]
    links = _flag_snapshot_presence(expected, actual)
    mismatched_owners = (
        links.where("in_before != in_after").select("owner_id").distinct()
    )
    return (
        matching(links, mismatched_owners, "owner_id")
        .groupBy("owner_id")
        .agg(*agg_exprs)
    )


class Constraint(NamedTuple):
    """A constraint on a column of `rows`: uniqueness (`unique`), not null (`required`) or a set of `allowed` values."""

    rule: str
    rows: DataFrame
    column: Expression
    unique: bool = False
    required: bool = False
    allowed: Collection[object] | None = None


def audit_constraints(constraints: Sequence[Constraint]) -> DataFrame:
    """Return the `row_count` for each rule and violating `value`. Values are cast to strings, with null as ''."""

    def find_violations(constraint: Constraint) -> DataFrame:
        value = col("value")
        is_violation = value.isNull() & lit(constraint.required)
        if constraint.allowed is not None:
            is_violation |= ~value.isin(*constraint.allowed)
        if constraint.unique:
            is_violation |= expr("value IS NOT NULL AND count > 1")
        value_counts = constraint.rows.groupBy(
            as_column(constraint.column).alias("value")
        ).count()
        return value_counts.where(is_violation).select(
            lit(constraint.rule).alias("rule"),
            expr("ifnull(CAST(value AS string), '') AS value"),
            expr("count AS row_count"),
        )

    return union_all(map(find_violations, constraints))


def audit_expected(
    expected: DataFrame,
    join_key: str,
    actual: DataFrame,
    tolerances: Mapping[str, float | None],
) -> DataFrame:
    """Compare each `expected` row with the `actual` row whose id is in `join_key`, returning one row per mismatch.

    `tolerances` maps each column to compare to an exclusive bound on the absolute difference, or to None for an exact
    match. Comparisons are null-safe. Adds the mismatched `column_name` (`row` if the record is missing) and the
    record's values as `actual`.
    """
    actual_values = col("actual")

    def name_if_mismatched(name: str, tolerance: float | None) -> Column:
        is_match = col(name).eqNullSafe(actual_values[name])
        if tolerance is not None:
            is_match |= is_true(F.abs(col(name) - actual_values[name]) < tolerance)
        return when(~is_match, name)

    mismatched_cols = array(*(name_if_mismatched(*item) for item in tolerances.items()))
    names = when(actual_values.isNull(), expr("array('row')")).otherwise(
        mismatched_cols
    )
    joined = lookup(
        expected,
        actual.select("id", struct(*tolerances).alias("actual")),
        {"id": join_key},
    )
    return joined.withColumn("column_name", explode(names)).where(
        "column_name IS NOT NULL"
    )


def count_changes(before: DataFrame, after: DataFrame, key_col: str) -> DataFrame:
    """Count the changes between two versions of a table as (change, column_name, row_count), omitting zero counts.

    The change types are `rows_removed`, `rows_added` and, per column, `values_changed`. Every non-null value in a new
    column counts as changed. Values are compared by a 64-bit hash of their string form, so payloads are not shuffled.
    Duplicate rows are counted once.
    """
    columns = [name for name in after.columns if name != key_col]

    def hash_columns(df: DataFrame, alias: str) -> DataFrame:
        strings = (
            column_or_default(df, column)
            .cast(after.schema[column].dataType)
            .cast("string")
            for column in columns
        )
        return df.select(
            key_col, array(*map(xxhash64, strings)).alias(alias)
        ).distinct()

    conditions = {
        ("rows_removed", None): "new IS NULL",
        ("rows_added", None): "old IS NULL",
    }
    conditions |= {
        ("values_changed", name): f"old[{i}] != new[{i}]"
        for i, name in enumerate(columns)
    }
    counts = [
        struct(
            lit(change).alias("change"),
            lit(name).alias("column_name"),
            expr(f"count_if({cond}) AS row_count"),
        )
        for (change, name), cond in conditions.items()
    ]
    joined = hash_columns(before, "old").join(
        hash_columns(after, "new"), key_col, "full"
    )
    return (
        joined.agg(array(*counts).alias("counts"))
        .select(inline("counts"))
        .where("row_count > 0")
    )


def compare_roles(
    expected: DataFrame, actual: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Compare the expected role (`demanded`) with the distinct actual roles (`stored`) for each key.

    The `difference` is `lost`, `extra`, `changed` or null. Both inputs are unioned and aggregated together, which
    avoids a join and ignores duplicate rows.
    """
    expected_roles = expected.selectExpr(*key_cols, "role AS demanded")
    actual_roles = actual.selectExpr(*key_cols, "ifnull(role, 'none') AS stored")
    difference = case_when(
        [
            ("size(stored) = 0", "lost"),
            ("demanded IS NULL", "extra"),
            ("stored != array(demanded)", "changed"),
        ]
    )
    return (
        union_all([expected_roles, actual_roles])
        .groupBy(*key_cols)
        .agg(
            F.max("demanded").alias("demanded"),
            sort_array(collect_set("stored")).alias("stored"),
        )
        .withColumn("difference", difference)
    )
