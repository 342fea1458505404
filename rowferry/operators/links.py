"""Many-to-many links, stored as a link table (owner_id, item_id) or as an id array on the owner."""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_min,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    ifnull,
    lit,
    shiftright,
    size,
    when,
)

from rowferry.frames import union_all
from rowferry.functions.basics import Expression
from rowferry.functions.collections import contains_id, normalize_ids, format_sorted_ids
from rowferry.functions.ordering import sort_key
from rowferry.operators.backfill import backfill_from_parent
from rowferry.operators.columns import assign, fill_defaults
from rowferry.operators.joins import insert_missing, lookup, matching, without
from rowferry.operators.schema import add_columns

# Ids that differ only in this many low bits form a chunk, which is aggregated by a single task.
_LIST_CHUNK_BITS = 14


def explode_links(owners: DataFrame, ids_col: Expression, key: str = "id") -> DataFrame:
    """Explode an id array into a link table (owner_id, item_id)."""
    return owners.select(
        col(key).alias("owner_id"), explode(normalize_ids(ids_col)).alias("item_id")
    )


def remove_links(
    owners: DataFrame,
    ids_col: str,
    items: DataFrame,
    owner_subset: DataFrame | None = None,
) -> DataFrame:
    """Remove every `id` in `items` from the id arrays of all owners, or only those in `owner_subset` if given.

    Arrays that contain none of these ids are left unchanged.
    """
    links_to_remove = matching(
        explode_links(owners if owner_subset is None else owner_subset, ids_col),
        items,
        {"id": "item_id"},
    )
    removals_df = links_to_remove.groupBy("owner_id").agg(
        collect_list("item_id").alias("_lost")
    )
    remaining_ids = ifnull(array_except(ids_col, "_lost"), ids_col)
    return (
        lookup(owners, removals_df, {"owner_id": "id"})
        .withColumn(ids_col, remaining_ids)
        .drop("_lost")
    )


def copy_pairs(source_df: DataFrame | None, target_df: DataFrame | None) -> DataFrame:
    """Return the distinct union of two link tables, flagging source-only rows as `added`.

    Either table may be `None`, which is treated as empty.
    """
    inputs = {False: target_df, True: source_df}
    combined_df = union_all(
        df.withColumn("added", lit(added))
        for added, df in inputs.items()
        if df is not None
    )
    return combined_df.groupBy(*combined_df.columns[:-1]).agg(
        expr("bool_and(added) AS added")
    )


class LinkMode(Enum):
    """When to add an owner's foreign key as a link: whenever it is missing, or only if the owner has no links."""

    MERGE = "merge"
    IF_NONE = "if_none"


def column_to_links(
    df: DataFrame, column: str, ids_col: str, mode: LinkMode, mark: str | None = None
) -> DataFrame:
    """Append a non-null foreign key to the row's id array. `mark` names a flag column for the updated rows."""
    linked_ids = normalize_ids(ids_col)
    foreign_key = col(column)
    is_missing = (
        ~contains_id(ids_col, foreign_key)
        if mode is LinkMode.MERGE
        else size(linked_ids) == 0
    )
    should_append = foreign_key.isNotNull() & is_missing
    updated_ids = when(should_append, array_append(linked_ids, foreign_key)).otherwise(
        col(ids_col)
    )
    return assign(df, {ids_col: updated_ids, mark: should_append})


def collapse_if_single(
    df: DataFrame, ids_col: str, target_col: str, count: str | None = None
) -> DataFrame:
    """Add `target_col` with the linked id if there is exactly one, else null. An existing column is not overwritten."""
    linked_ids = normalize_ids(ids_col)
    link_count = size(linked_ids)
    return assign(
        add_columns(df, {target_col: when(link_count == 1, array_min(ids_col))}),
        {count: link_count.cast("bigint")},
    )


def collapse_to_preferred(
    df: DataFrame,
    links: DataFrame,
    items: DataFrame,
    order_by: Sequence[Expression],
    target_col: str,
    candidates_col: str | None = None,
) -> DataFrame:
    """Fill nulls in `target_col` with the linked item ranked first by `order_by`. Links to missing items are ignored.

    `candidates_col` names an array column of all linked items; request it only if an owner's links fit in one row.
    """
    ranked_df = items.select(
        col("id").alias("item_id"), sort_key(order_by).alias("_rank")
    )
    candidate_aggs = (
        [collect_set("item_id").alias(candidates_col)] if candidates_col else []
    )
    preferred_df = (
        links.join(ranked_df, "item_id")
        .groupBy("owner_id")
        .agg(expr("min_by(item_id, _rank) AS _best"), *candidate_aggs)
    )
    return fill_defaults(
        lookup(df, preferred_df, {"owner_id": "id"}), {target_col: ["_best"]}
    ).drop("_best")


def fill_from_linked_min(
    df: DataFrame,
    links: DataFrame,
    items: DataFrame,
    value_col: str,
    target_col: str,
    mark: str | None = None,
) -> DataFrame:
    """Fill nulls in `target_col` with the minimum non-null `value_col` among the row's linked items."""
    item_values = items.selectExpr("id AS item_id", f"`{value_col}` AS value").where(
        "value IS NOT NULL"
    )
    min_values = (
        links.join(item_values, "item_id")
        .groupBy(expr("owner_id AS id"))
        .agg(expr("min(value) AS value"))
    )
    return backfill_from_parent(df, min_values, "id", {target_col: "value"}, mark=mark)


class UnmatchedLinks(NamedTuple):
    links: DataFrame
    pairs: DataFrame


def find_unmatched_links(
    links: DataFrame, known_pairs: DataFrame, source_col: str
) -> UnmatchedLinks:
    """Return the `links` whose pair is not in `known_pairs`, and each such pair's source `count` and ascending `ids`.

    `known_pairs` must be unique by pair, and `links` by pair and `source_col`. Sources may be heavily skewed toward
    one pair, so each id range is sorted and formatted as a string separately, and only those partial results
    are merged.
    """
    pair_cols = known_pairs.columns
    chunks = links.groupBy(
        *pair_cols, shiftright(source_col, _LIST_CHUNK_BITS).alias("chunk")
    ).agg(
        expr("count(*) AS count"),
        format_sorted_ids(collect_list(source_col)).alias("ids"),
    )
    unmatched_pairs = (
        without(chunks, known_pairs, pair_cols)
        .groupBy(*pair_cols)
        .agg(
            expr("sum(count) AS count"),
            expr(
                "array_join(sort_array(collect_list(struct(chunk, ids))).ids, ',') AS ids"
            ),
        )
    )
    return UnmatchedLinks(without(links, known_pairs, pair_cols), unmatched_pairs)


class FanOutResult(NamedTuple):
    contents: DataFrame
    links: DataFrame


def fan_out_content(
    contents: DataFrame,
    links: DataFrame,
    key: str,
    channel_col: str,
    channels: Sequence[str],
    existing_contents: DataFrame | None = None,
    existing_links: DataFrame | None = None,
) -> FanOutResult:
    """Copy shared content and its links to each of `channels`, storing the channel name in `channel_col`.

    A channel's existing content is preserved, as it may have been edited. Links are always merged.
    """
    exploded_channel = explode(lit(list(channels)))
    return FanOutResult(
        insert_missing(
            existing_contents,
            contents.withColumn(channel_col, exploded_channel),
            [key, channel_col],
        ),
        insert_missing(
            existing_links,
            links.withColumn(channel_col, exploded_channel),
            [*links.columns, channel_col],
        ),
    )
