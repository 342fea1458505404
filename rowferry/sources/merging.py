"""Merge-on-read for keyed tables stored as a base plus incremental changes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct

from rowferry.operators.joins import matching, without


@dataclass(frozen=True)
class Merge:
    """A merge rule that keeps the row with the highest `version` per `key` and sums the `summed` columns.

    The merge is associative and commutative, so batch boundaries and arrival order do not affect the result.
    """

    key: Sequence[str]
    version: str
    summed: Sequence[str] = ()

    def reduce(self, df: DataFrame) -> DataFrame:
        """Aggregate `df` to one row per key, treating null as a valid key value."""
        value_columns = [
            name for name in df.columns if name not in (*self.key, *self.summed)
        ]
        latest_record = max_by(struct(*value_columns), self.version).alias("_winner")
        reduced_df = df.groupBy(*self.key).agg(
            latest_record, *(F.sum(name).alias(name) for name in self.summed)
        )
        return reduced_df.select(*self.key, "_winner.*", *self.summed).select(
            *df.columns
        )

    def apply(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Upsert `changes_df` into `base_df`, whose keys must be unique. Unchanged rows skip the aggregation."""
        changed_keys_df = changes_df.select(*self.key)
        matched_df = matching(base_df, changed_keys_df, self.key, null_safe=True)
        return without(base_df, changed_keys_df, self.key, null_safe=True).union(
            self.reduce(matched_df.union(changes_df))
        )
