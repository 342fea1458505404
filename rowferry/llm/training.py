"""Sample labelled training texts for a classifier. This sampling is the only limit on model size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    length,
    lit,
    log2,
    shiftrightunsigned,
    xxhash64,
)

from rowferry.llm.corpus import stage
from rowferry.operators.joins import lookup

# Hash buckets grow geometrically, which keeps their number small but gives fine granularity at any corpus size.
_TURNS_PER_OCTAVE = 64


def sample_texts(
    labelled_df: DataFrame, max_bytes: int, label_fraction: Column | None = None
) -> DataFrame:
    """Materialize a sample of distinct (label, text) rows with at most `max_bytes` of text.

    The budget is split across labels by `label_fraction`, or evenly by default. Whole texts are selected in hash
    order until the label's budget is reached. Texts that are empty or individually exceed that budget are skipped.
    Only the selected texts are shuffled.
    """
    hashed = labelled_df.select(
        "label", xxhash64("text").alias("hash"), length("text").alias("size"), "text"
    )
    bucket = floor(log2(shiftrightunsigned("hash", 1) + 1.0) * _TURNS_PER_OCTAVE)
    sizes = stage(hashed.drop("text").where("size > 0").distinct()).table
    if label_fraction is None:
        label_fraction = lit(1 / max(sizes.select("label").distinct().count(), 1))
    budget = label_fraction * max_bytes
    fits_budget = col("size").between(1, budget)
    bucket_sizes = (
        sizes.where(fits_budget)
        .groupBy("label", bucket.alias("turn"))
        .agg(F.sum("size").alias("size"))
    )
    cumulative = bucket_sizes.withColumn(
        "so_far", F.sum("size").over(Window.partitionBy("label").orderBy("turn"))
    )
    cutoffs = stage(
        cumulative.where(col("so_far") <= budget)
        .groupBy("label")
        .agg(F.max("turn").alias("last_turn"))
    ).table
    sampled = lookup(hashed.where(fits_budget), cutoffs, "label").where(
        bucket <= col("last_turn")
    )
    return stage(sampled.select("label", "text").distinct()).table
