"""Filling a row's empty columns from the records that it points at."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    ifnull,
    isnotnull,
    lit,
    struct,
    trim,
    when,
)

from rowferry.functions.basics import Expression, case_when, is_true
from rowferry.operators.columns import assign, column_or_default
from rowferry.operators.joins import lookup, min_id_per_key, matching
from rowferry.sources.scratch import materialize


def backfill_from_parent(
    df: DataFrame,
    parent: DataFrame,
    via: str,
    columns: Mapping[str, str],
    *,
    where: Expression | None = None,
    overwrite: bool = False,
    fallback: object = None,
    mark: str | None = None,
    sparse: bool = False,
) -> DataFrame:
    """Copy non-null values from the `parent` row whose id is in `via` into null columns.

    `columns` maps each column to the parent's. With `overwrite`, stored values give way too. What is still
    null afterwards takes `fallback`. `mark` flags the rows that a parent's value changed. Where few
    rows are due and linked, `sparse` keeps the others out of the shuffle, at the price of a second scan.
    """
    offers = {name: f"_offer{place}" for place, name in enumerate(columns)}
    donors = parent.selectExpr(
        "id", *(f"`{columns[name]}` AS {offer}" for name, offer in offers.items())
    )
    eligible = is_true(where)
    any_due = lit(False)
    changed = lit(False)
    values = {}
    for name, offer in offers.items():
        current = column_or_default(df, name)
        offered = col(offer)
        due = eligible if overwrite else eligible & current.isNull()
        takes = due & offered.isNotNull() & ~offered.eqNullSafe(current)
        values[name] = coalesce(when(takes, offered), current, when(eligible, fallback))
        any_due |= due
        changed |= takes
    joined = lookup(
        df, donors, {"id": via}, where=any_due & isnotnull(via) if sparse else None
    )
    return assign(joined, {**values, mark: changed}).drop(*offers.values())


class JoinStep(NamedTuple):
    """One step of a path: the column `via` holds the id of a row of `table`."""

    via: str
    table: DataFrame


def backfill_in_scope(
    df: DataFrame,
    parent: DataFrame,
    via: str,
    columns: Mapping[str, str],
    path: Sequence[JoinStep],
    *,
    where: Expression | None = None,
    mark: str | None = None,
) -> DataFrame:
    """Backfill only rows from which `path` leads all the way through its tables, which may be filtered.

    The path is reduced from its far end to a set of ids, so `df` is joined to it once however long it is.
    """
    scope = path[-1].table
    for near, far in zip(reversed(path[:-1]), reversed(path[1:])):
        scope = matching(near.table, scope, {"id": far.via})
    scoped = lookup(df, scope.select("id"), {"id": path[0].via}, found="_in_scope")
    eligible = col("_in_scope") & is_true(where)
    return backfill_from_parent(
        scoped, parent, via, columns, where=eligible, mark=mark, sparse=True
    ).drop("_in_scope")


def match_catalog(
    df: DataFrame,
    text: str,
    catalog: DataFrame,
    target: str,
    blanks: Collection[str] = ("",),
    outcome: str = "outcome",
) -> DataFrame:
    """Fill a null link with the lowest `catalog` id whose `code` is the typed text, trimmed of spaces.

    The outcome is `kept`, `matched`, `blank` (null, or one of `blanks`) or `unresolved`.
    """
    typed = trim(text)
    current = column_or_default(df, target)
    match = col("_match")
    result = case_when(
        [
            (current.isNotNull(), "kept"),
            (match.isNotNull(), "matched"),
            (~typed.isin(*blanks), "unresolved"),
        ],
        "blank",
    )
    joined = lookup(df, min_id_per_key(catalog, "code", "_match"), {"code": typed})
    return assign(joined, {target: ifnull(current, match), outcome: result}).drop(
        "_match"
    )


def assign_by_attribute(
    df: DataFrame,
    through: JoinStep,
    candidates: DataFrame,
    attribute: str,
    target: str,
    *,
    where: Expression | None = None,
    count: str | None = None,
) -> DataFrame:
    """Fill a null link with the lowest candidate that shares `attribute` with the record reached `through`.

    On the rows that were due, `count` holds the number of candidates, which shows an ambiguous choice.
    """
    choices = candidates.groupBy(attribute).agg(
        expr("min(id) AS _choice"), expr("count(*) AS _choices")
    )
    # Once stored, the choices have a known size, and `df` is not shuffled if they are few.
    per_record = materialize(
        lookup(through.table.select("id", attribute), choices, attribute).drop(
            attribute
        )
    )
    current = column_or_default(df, target)
    due = is_true(where) & current.isNull()
    values = {
        target: when(due, col("_choice")).otherwise(current),
        count: when(due, expr("ifnull(_choices, 0)")),
    }
    return assign(lookup(df, per_record, {"id": through.via}), values).drop(
        "_choice", "_choices"
    )


def route_by_dimension(
    df: DataFrame,
    value: str,
    dimension: DataFrame,
    group: str,
    columns: Mapping[object, str],
    outcome: str = "outcome",
) -> DataFrame:
    """Put the id in `value` into the column that `columns` assigns to its dimension row's `group`.

    Only null cells are filled. The outcome is `routed`, `no_column`, `unknown` (no such row) or `none`.
    """
    key, kind = col(value), col("_group")
    joined = lookup(
        df,
        dimension.selectExpr("id", f"`{group}` AS _group"),
        {"id": value},
        found="_known",
    )
    routed = {}
    for wanted, column in columns.items():
        routed[column] = ifnull(
            routed.get(column, column_or_default(df, column)), when(kind == wanted, key)
        )
    result = case_when(
        [
            (key.isNull(), "none"),
            ("NOT _known", "unknown"),
            (kind.isin(*columns), "routed"),
        ],
        "no_column",
    )
    return assign(joined, {**routed, outcome: result}).drop("_group", "_known")


def convert_units(
    df: DataFrame,
    value: str,
    unit: str,
    units: DataFrame,
    target: Column,
    missing_unit: str,
    mark: str | None = None,
) -> DataFrame:
    """Express whole amounts in the unit with the code `target`, rounded half up and at least 1.

    `units` has `id`, `code` and a positive decimal `factor` per base unit; a code stands for its lowest id. A null
    unit is read as the code `missing_unit`, and a null amount gives 1. Rows that already are in the target unit,
    or in an unknown one, stay.
    """

    def coded(code: Column | str) -> Column:
        return units.select(
            F.min(when(col("code") == code, struct("id", "factor")))
        ).scalar()

    # The null unit gets a row of its own. Once stored, the rates have a known size and `df` need not be shuffled.
    ids = when(
        col("id") == coded(missing_unit)["id"], expr("array(id, NULL)")
    ).otherwise(array("id"))
    rates = materialize(
        units.select(
            explode(ids).alias("id"),
            expr("factor AS _from"),
            coded(target).alias("_to"),
        )
    )
    converts = expr(f"_to IS NOT NULL AND NOT `{unit}` <=> _to.id")
    # Integral division of (2 * amount + divisor) by (2 * divisor) rounds half up with no loss of precision.
    amount = expr(f"greatest(1, (2 * _to.factor * `{value}` + _from) div (2 * _from))")
    values = {
        value: when(converts, amount).otherwise(col(value)),
        unit: when(converts, col("_to.id")).otherwise(col(unit)),
        mark: converts,
    }
    return assign(lookup(df, rates, {"id": unit}, null_safe=True), values).drop(
        "_from", "_to"
    )
