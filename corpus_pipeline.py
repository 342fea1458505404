"""Build a training data mix from raw documents in five stages.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing `labels` and `benchmark`. All but the
last preserve the input columns. Every stage follows the `rowferry.llm` conventions for nulls, duplicate rows, column
name collisions and empty tables.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from rowferry.jobs.framework import open_target
from rowferry.llm.decontamination import find_benchmark_leaks
from rowferry.llm.lines import remove_common_lines
from rowferry.llm.mixing import mix_sources
from rowferry.llm.queries import (
    TOXICITY_THRESHOLD,
    read_table,
    build_training_recipe,
    with_toxicity,
)
from rowferry.llm.simhash import drop_near_duplicates
from rowferry.session import build_session
from rowferry.sources.scratch import scratch_space
from rowferry.sources.snapshot import Outcome


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic. Texts with no words are kept, as are all rows if no label matches."""
    labels = read_table(spark, sf_dir, "labels")
    return _apply_preserving_columns(
        docs,
        lambda docs: with_toxicity(docs, labels).where(
            col("toxicity") < TOXICITY_THRESHOLD
        ),
    )


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines seen in an earlier document and update `n_chars` on affected rows only. No rows are dropped."""

    def deduplicate_lines(docs: DataFrame) -> DataFrame:
        cleaned = {"text": col("kept_text"), "n_chars": length("kept_text")}
        updates = {
            name: when(col("n_dropped") > 0, cleaned[name]).otherwise(col(name))
            for name in cleaned
        }
        return remove_common_lines(docs).withColumns(
            {name: updates[name] for name in cleaned if name in docs.columns}
        )

    return _apply_preserving_columns(docs, deduplicate_lines)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id in each SimHash cluster. Texts with no words form one cluster."""
    return _apply_preserving_columns(
        docs, lambda docs: drop_near_duplicates(docs, shingle_words=4, max_distance=4)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from a benchmark item. Null and empty texts are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _apply_preserving_columns(
        docs,
        lambda docs: find_benchmark_leaks(docs, benchmark).where("NOT contaminated"),
    )


def draw_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the training recipe, returning one row per sample. Blank texts are dropped.

    Adds `epoch`, `n_tokens` and `n_taken`, overwriting any existing columns with those names.
    """
    return mix_sources(docs, build_training_recipe())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", draw_mix),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the training mix.

    Each stage's output is committed to `target` (by default a new directory under `spark.checkpoint.dir`) and read back
    by the next stage. Rerunning with the same target resumes after the last completed stage.
    """
    store = open_target(spark, sf_dir, target, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not store.last(name):
            with scratch_space(spark):
                store.commit(name, Outcome(tables={name: stage(spark, docs, sf_dir)}))
        docs = store.tables()[name]
    return docs


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform`, temporarily renaming passthrough columns so its output cannot overwrite them."""
    aliases = [
        name if name in ("doc_id", "text", "n_chars") else f"_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and draw a training mix from it."
    )
    parser.add_argument(
        "source", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "target",
        help="the folder for each stage's result; run again to go on after a stop",
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.source, arguments.target).groupBy("lang").sum(
        "n_taken"
    ).show()
