"""Utilities for selecting document ids and text, and joining results back to the source rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, xxhash64

from rowferry.sources.scratch import materialize_measuring
from rowferry.sources.storage import MaterializedTable

Model = TypeVar("Model")

MAX_LONG = 2**63 - 1

# Word delimiters, matching those used by `bytes.split`.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return col("`" + name.replace("`", "``") + "`")


def as_text_column(name: str) -> Column:
    return coalesce(column(name).cast("string"), lit(""))


def as_binary_column(name: str) -> Column:
    return as_text_column(name).cast("binary")


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct_col: Column, fields: Iterable[str]
) -> DataFrame:
    """Add the given `fields` of `struct_col` as top-level columns."""
    temp_col = get_unused_column_name(df, "_result")
    return (
        df.withColumn(temp_col, struct_col)
        .withColumns({field: col(temp_col)[field] for field in fields})
        .drop(temp_col)
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def stage(df: DataFrame, **metrics: Column) -> MaterializedTable:
    """Materialize `df` to shared storage and clean up its upstream shuffle files.

    The files are no longer needed, and without cleanup a job accumulates the disk usage of all its phases.
    """
    with _enable_shuffle_cleanup(df.sparkSession):
        return materialize_measuring(df, **metrics)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    Only the caller that enabled the setting disables it, so concurrent callers never leave it enabled.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


class BroadcastModel(Generic[Model]):
    """A broadcast model of bounded size. Unlike a plain broadcast, it uses cloudpickle to ship class definitions."""

    def __init__(self, spark: SparkSession, model: Model):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(model))

    @cached_property
    def value(self) -> Model:
        return cloudpickle.loads(self._pickled.value)

    def destroy(self) -> None:
        self._pickled.destroy()


class Corpus:
    """Documents with a composite key (`doc`, `variant`) for joining narrow result tables back to the source rows.

    `doc` is the document id. `variant` distinguishes different texts with the same id. When ids are unique it is
    zero, which adds no shuffle cost and keeps the text out of the join key.
    """

    def __init__(self, docs: DataFrame, id_col: str, text_col: str):
        self.docs = docs
        self.doc = coalesce(column(id_col).cast("bigint"), lit(MAX_LONG))
        self.text = as_text_column(text_col)

    @cached_property
    def has_unique_ids(self) -> bool:
        return (
            self.docs.groupBy(self.doc.alias("doc"))
            .count()
            .where("count > 1")
            .isEmpty()
        )

    @property
    def variant(self) -> Column:
        return lit(0).cast("bigint") if self.has_unique_ids else xxhash64(self.text)

    def select(self, *columns: Column) -> DataFrame:
        """Select the key columns followed by `columns`."""
        return self.docs.select(
            self.doc.alias("doc"), self.variant.alias("variant"), *columns
        )

    def texts(self) -> DataFrame:
        """Select the key columns and `text` as UTF-8 bytes."""
        return self.select(self.text.cast("binary").alias("text"))

    def attach(
        self, results: DataFrame, value_col: str | Column
    ) -> tuple[DataFrame, str]:
        """Left join `value_col` from `results` to the documents. `results` must have at most one row per key.

        Returns the joined DataFrame and the name of the added column.
        """
        doc_col, variant_col, result_col = (
            get_unused_column_name(self.docs, name)
            for name in ("_doc", "_variant", "_attached")
        )
        # This no-op expression forces a separate shuffle for the join, so adaptive execution can split skewed ids.
        join_key = expr("IF(doc IS NOT NULL, doc, NULL)")
        right = results.select(join_key, "variant", value_col).toDF(
            doc_col, variant_col, result_col
        )
        join_condition = (self.doc == col(doc_col)) & (self.variant == col(variant_col))
        return (
            self.docs.join(right, join_condition, "left").drop(doc_col, variant_col),
            result_col,
        )
