"""Deduplication of translated names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, map_entries, sort_array

from rowferry.functions.basics import Expression
from rowferry.functions.translations import to_translation_map
from rowferry.operators.joins import lookup
from rowferry.operators.numbering import number_rows


def comparable_name(name: Expression) -> Column:
    """Convert a translated name to sorted (key, value) entries so that whole maps can be compared for equality."""
    return sort_array(map_entries(to_translation_map(name)))


def flag_duplicates(df: DataFrame, column: str, flag_col: str) -> DataFrame:
    """Flag rows whose value in `column` occurs more than once."""
    duplicates_df = df.groupBy(column).count().where("count > 1").select(column)
    return lookup(df, duplicates_df, column, found=flag_col)


def dedupe_names(df: DataFrame, name_col: str) -> DataFrame:
    """Number rows with the same translated name by id, appending ` (n)` to every translation from the second row on.

    Returns `id`, the new `texts` as (key, value) entries, `copy_no`, and a `collides` flag for names that are
    still not unique, as with `x`, `x` and `x (2)`. Rows without translations are dropped.

    Names may be heavily skewed, so instead of using a window per name, all rows are numbered in one
    range-partitioned sort and each name's first position is subtracted.
    """
    names_df = df.select("id", comparable_name(name_col).alias("texts")).where(
        "size(texts) > 0"
    )
    indexed_df = number_rows(names_df, ["texts", "id"], "position")
    offsets_df = indexed_df.groupBy("texts").agg(expr("min(position) AS start"))
    numbered_df = lookup(indexed_df, offsets_df, "texts").selectExpr(
        "id", "texts", "position - start + 1 AS copy_no"
    )
    suffixed_texts = "transform(texts, text -> struct(text.key AS key, text.value || ' (' || copy_no || ')' AS value))"
    renamed_df = numbered_df.withColumn(
        "texts", expr(f"IF(copy_no = 1, texts, {suffixed_texts})")
    )
    return flag_duplicates(renamed_df, "texts", "collides")
