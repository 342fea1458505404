"""Line-level deduplication across documents, for boilerplate such as menus, footers and licence notices."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)

from rowferry.llm.corpus import WHITESPACE, Corpus, get_unused_column_name, stage
from rowferry.operators.joins import lookup


def remove_common_lines(
    docs: DataFrame,
    *,
    min_documents: int = 2,
    min_length: int = 10,
    keep_first: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop lines whose key occurs in at least `min_documents` documents and has at least `min_length` code points.

    Adds `kept_text`, `n_lines` and `n_dropped`. Texts are split on line feeds, and a line's key is the line with
    ASCII whitespace trimmed and A-Z lowercased. With `keep_first`, the document with the smallest id containing a key
    keeps all its occurrences. Lines are counted by a 128-bit hash, so individual lines are never shuffled as text.

    A null or empty text counts as one empty line and gives an empty `kept_text`. Rows with the same id count as one
    document.
    """
    corpus = Corpus(docs, id_col, text_col)
    lines = split(corpus.text, "\n")
    line_hashes_df = stage(
        corpus.select(posexplode(lines).alias("position", "line"))
        .withColumn("line", btrim("line", lit(WHITESPACE)))
        .where(length("line") >= min_length)
        .withColumn("key", _ascii_lower(col("line")))
        .selectExpr(
            "doc",
            "variant",
            "position",
            "xxhash64(key) AS high",
            "xxhash64(1, key) AS low",
        )
    ).table
    common_hashes_df = (
        line_hashes_df.groupBy("high", "low")
        .agg(count_distinct("doc").alias("holders"), F.min("doc").alias("first_holder"))
        .where(col("holders") >= min_documents)
    )
    dropped_lines_df = (
        lookup(line_hashes_df, common_hashes_df, ["high", "low"])
        .where("doc != first_holder" if keep_first else "first_holder IS NOT NULL")
        .groupBy("doc", "variant")
        .agg(collect_set("position").alias("positions"))
    )

    joined_df, positions_col = corpus.attach(dropped_lines_df, "positions")
    lines_col = get_unused_column_name(joined_df, "_lines")
    dropped_positions = coalesce(positions_col, array())
    kept_lines = transform(
        array_except(sequence(lit(0), size(lines_col) - 1), dropped_positions),
        lambda i: get(lines_col, i),
    )
    output_columns = {
        "kept_text": when(isnull(positions_col), corpus.text).otherwise(
            array_join(kept_lines, "\n")
        ),
        "n_lines": size(lines_col).cast("bigint"),
        "n_dropped": size(dropped_positions).cast("bigint"),
    }
    return (
        joined_df.withColumn(lines_col, lines)
        .withColumns(output_columns)
        .drop(lines_col, positions_col)
    )


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. `lower` is much faster than `translate`, but is equivalent only for ASCII text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)
