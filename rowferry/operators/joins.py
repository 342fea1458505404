"""Skew-tolerant joins and aggregations that all other operators build on."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    ifnull,
    isnotnull,
    last,
    lit,
    min_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from rowferry.frames import union_all
from rowferry.functions.basics import Expression, as_column, is_true
from rowferry.functions.ordering import sort_key
from rowferry.sources.scratch import materialize_measuring

# Join keys: column names shared by both sides, or a mapping from right-side columns to left-side expressions.
JoinKeys = str | Sequence[str] | Mapping[str, Expression]

_TILES_PER_TASK = 16


def normalize_join_keys(on: JoinKeys) -> dict[str, Expression]:
    if isinstance(on, Mapping):
        return dict(on)
    return {name: name for name in ([on] if isinstance(on, str) else on)}


def lookup(
    df: DataFrame,
    source: DataFrame,
    on: JoinKeys,
    *,
    found: str | None = None,
    where: Expression | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Left join the non-key columns of `source` onto `df`. Join keys must be unique in `source`.

    `found` names a flag column that distinguishes a match with null values from no match. With `where`, only rows
    that satisfy it are joined and the rest bypass the shuffle, at the cost of reading `df` twice.
    """
    right, condition, keys = _prepare_join(source, on, null_safe, marker=bool(found))
    if where is None:
        joined_df = df.join(right, condition, "left")
    else:
        joined_df = union_all(
            [df.where(where).join(right, condition, "left"), df.where(~is_true(where))]
        )
    if found:
        joined_df = joined_df.withColumn(found, expr("_found IS NOT NULL"))
    return joined_df.drop("_found", *keys)


def flag_matches(
    df: DataFrame, keys: DataFrame, on: JoinKeys, flag_col: str
) -> DataFrame:
    """Add a flag column indicating whether the row's key is in `keys`, which may contain duplicates."""
    return lookup(
        df, keys.select(*normalize_join_keys(on)).distinct(), on, found=flag_col
    )


def matching(
    df: DataFrame, keys: DataFrame, on: JoinKeys, *, null_safe: bool = False
) -> DataFrame:
    """Return rows whose key is in `keys` (left semi join). Deduplicate `keys` first if it may be skewed."""
    right, condition, _ = _prepare_join(keys, on, null_safe, keys_only=True)
    return df.join(right, condition, "left_semi")


def without(
    df: DataFrame, keys: DataFrame, on: JoinKeys, *, null_safe: bool = False
) -> DataFrame:
    """Return rows whose key is not in `keys` (left anti join). Deduplicate `keys` first if it may be skewed."""
    right, condition, _ = _prepare_join(keys, on, null_safe, keys_only=True)
    return df.join(right, condition, "left_anti")


def _prepare_join(
    right_df: DataFrame,
    on: JoinKeys,
    null_safe: bool = False,
    keys_only: bool = False,
    marker: bool = False,
) -> tuple[DataFrame, Column, list[str]]:
    """Return the right side with aliased join keys, the join condition, and the key aliases."""
    join_keys = normalize_join_keys(on)
    aliases = {
        name: f"_key{index}"
        for index, name in enumerate(_order_id_keys_first(right_df, list(join_keys)))
    }
    # AQE splits a skewed key only if both sides come directly from a shuffle. An aggregate already partitioned
    # by the key would skip that shuffle, so the key is wrapped in an equivalent expression to force one.
    columns = [
        f"IF(`{name}` IS NOT NULL, `{name}`, NULL) AS {alias}"
        for name, alias in aliases.items()
    ]
    if not keys_only:
        columns += [f"`{name}`" for name in right_df.columns if name not in join_keys]
    if marker:
        columns.append("true AS _found")
    key_pairs = [
        (as_column(join_keys[name]), expr(alias)) for name, alias in aliases.items()
    ]
    conditions = [
        left.eqNullSafe(right) if null_safe else left == right
        for left, right in key_pairs
    ]
    return (
        right_df.selectExpr(*columns),
        reduce(operator.and_, conditions),
        list(aliases.values()),
    )


def _order_id_keys_first(df: DataFrame, keys: Sequence[str]) -> Sequence[str]:
    """Put bigint keys first. Spark sorts faster on a high-cardinality leading key: an id rather than a model name."""
    if len(keys) < 2:
        return keys
    types = dict(df.dtypes)
    return sorted(keys, key=lambda name: types[name] != "bigint")


def best_row_agg(
    columns: Sequence[str],
    order_by: Sequence[Expression],
    eligible: Expression | None = None,
) -> Column:
    """Build an aggregate that returns a struct of `columns` from the eligible row with the smallest `order_by`."""
    rank = sort_key(order_by)
    return min_by(
        struct(*columns), rank if eligible is None else when(as_column(eligible), rank)
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Expression]
) -> DataFrame:
    """Keep the row with the smallest `order_by` for each key, including null keys.

    Spark plans a rank = 1 filter as a window group limit both before and after the shuffle. Each task emits one
    row per key, so even for a skewed key the window holds at most one row per task.
    """
    rank = row_number().over(
        Window.partitionBy(*_order_id_keys_first(df, keys)).orderBy(
            *map(as_column, order_by)
        )
    )
    return df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def min_id_per_key(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Return the minimum id per non-null `key` as `output_col`, so duplicate keys cannot fan out a join."""
    return df.where(isnotnull(key)).groupBy(key).agg(F.min("id").alias(output_col))


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    block_size: int = 1 << 16,
) -> DataFrame:
    """As-of join: add the last non-null `value_col` among events with the same `keys` and a lower `position_col`.

    Positions are non-negative integers, unique among a key's events. Each key is sorted in blocks of `block_size`
    positions, with one value carried forward from earlier blocks, so no task processes an entire skewed key.
    """
    tagged_dfs = [
        df.withColumn("_event", lit(False)),
        events.selectExpr(*keys, position_col, value_col, "true AS _event"),
    ]
    combined_df = union_all(tagged_dfs).withColumn(
        "_block", expr(f"{position_col} div {block_size}")
    )
    block_keys = [*keys, "_block"]

    def previous_non_null(column: str, window: WindowSpec) -> Column:
        return last(column, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    block_ends = combined_df.groupBy(*block_keys).agg(
        expr(f"max_by({value_col}, IF(_event, {position_col}, NULL)) AS _end")
    )
    carryover_df = block_ends.select(
        *block_keys,
        previous_non_null("_end", Window.partitionBy(*keys).orderBy("_block")).alias(
            "_carried"
        ),
    )
    filled_df = combined_df.withColumn(
        value_col,
        previous_non_null(
            value_col, Window.partitionBy(*block_keys).orderBy(position_col, "_event")
        ),
    )
    joined_df = lookup(filled_df.where("NOT _event"), carryover_df, block_keys)
    return joined_df.select(*df.columns, ifnull(value_col, "_carried").alias(value_col))


def insert_missing(
    target_df: DataFrame | None, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append the `source_df` rows whose key is not in `target_df`. A `None` target is treated as empty."""
    return (
        source_df
        if target_df is None
        else union_all([target_df, without(source_df, target_df, keys, null_safe=True)])
    )


def upsert(
    target_df: DataFrame | None, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `source_df` into `target_df`, replacing rows with the same key. A `None` target is treated as empty."""
    return (
        source_df
        if target_df is None
        else union_all([without(target_df, source_df, keys, null_safe=True), source_df])
    )


def fan_out_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_tile: int = 1_000_000
) -> DataFrame:
    """Run a many-to-many inner join that balances tasks by output size rather than input size.

    AQE only sees input sizes, so a key with a small input and a huge output ends up in a single task. This join
    computes the output size first and splits such keys into tiles of about `rows_per_tile` output rows:
    the larger side is salted across the tiles and the smaller side is replicated to each.
    """
    tagged_keys = union_all(
        [left.selectExpr(key, "true AS _left"), right.selectExpr(key, "false AS _left")]
    ).dropna()
    key_counts = tagged_keys.groupBy(key).agg(
        expr("count_if(_left) AS lefts"), expr("count_if(NOT _left) AS rights")
    )
    matched_counts, _, metrics = materialize_measuring(
        key_counts.where("lefts > 0 AND rights > 0"),
        output=expr("ifnull(sum(lefts * rights), 0)"),
    )
    if metrics["output"] <= rows_per_tile:
        return left.join(right, key)

    skewed_keys = matched_counts.where(f"lefts * rights > {rows_per_tile}").selectExpr(
        key,
        f"least(ceil(lefts * rights / {rows_per_tile}), greatest(lefts, rights)) AS _tiles",
        "lefts >= rights AS _salt_left",
    )
    # An explicit partition count prevents AQE from coalescing the small input partitions again.
    shuffle_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        shuffle_partitions, metrics["output"] // (rows_per_tile * _TILES_PER_TASK)
    )

    def assign_tiles(df: DataFrame, salt_condition: str) -> DataFrame:
        salted_tile = array(pmod(xxhash64(*df.columns), "_tiles"))
        tiles = when(expr(salt_condition), salted_tile).otherwise(
            expr("sequence(0L, ifnull(_tiles, 1) - 1)")
        )
        exploded_df = lookup(
            matching(df, matched_counts, key), skewed_keys, key
        ).select(*df.columns, explode(tiles).alias("_tile"))
        return exploded_df.repartition(num_partitions, key, "_tile")

    return (
        assign_tiles(left, "_salt_left")
        .join(assign_tiles(right, "NOT _salt_left"), [key, "_tile"])
        .drop("_tile")
    )
