"""Sort keys for selecting the top-ranked row per group. The smallest key ranks first.

Expressing a ranking as ascending keys lets it run as an aggregate, with partial aggregation before the
shuffle, instead of as a window function over entire groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import bitwise_not, struct, unix_date

from rowferry.functions.basics import Expression, as_column, is_true


def sort_key(order_by: Sequence[Expression]) -> Column:
    """Combine ascending sort keys into one comparable struct. Nulls sort first."""
    return struct(*(as_column(key).alias(f"_{i}") for i, key in enumerate(order_by)))


def true_first(condition: Expression) -> Column:
    """Return a key that sorts rows matching the condition first."""
    return ~is_true(condition)


def archived_last(active: Expression = "active") -> Column:
    """Return a key that sorts rows with a null flag first, then active rows, then archived rows."""
    return ~as_column(active)


def nulls_last(value: Expression) -> Column:
    """Return a key that sorts values in ascending order, nulls last."""
    column = as_column(value)
    return sort_key([column.isNull(), column])


def latest_first(date: Expression) -> Column:
    """Return a key that sorts dates in descending order, nulls last."""
    return nulls_last(-unix_date(as_column(date)))


def highest_first(number: Expression) -> Column:
    """Return a key that sorts integers in descending order. Unlike negation, bitwise NOT cannot overflow."""
    return bitwise_not(as_column(number))
