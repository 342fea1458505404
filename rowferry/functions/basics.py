"""Null handling and other building blocks shared by all expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit, octet_length, transform

# A Column, or a string holding a column name or a SQL expression.
Expression = Column | str


def as_column(expression: Expression) -> Column:
    return expr(expression) if isinstance(expression, str) else expression


def is_true(condition: Expression | None) -> Column:
    """Evaluate a condition, treating null as false. Passing `None` matches every row."""
    return lit(True) if condition is None else as_column(condition).eqNullSafe(True)


def is_empty(value: Expression) -> Column:
    """Check whether a string or binary value is null or zero-length. Whitespace is not considered empty."""
    return ~is_true(octet_length(as_column(value)) > 0)


def is_null_or_zero(number: Expression) -> Column:
    """Check whether a number is null or zero. Legacy tables use both to represent a missing value."""
    return ~is_true(as_column(number) != 0)


def case_when(
    cases: Iterable[tuple[Expression, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs. Values are literals or Columns."""
    case_expr = None
    for condition, value in cases:
        case_expr = (F if case_expr is None else case_expr).when(
            as_column(condition), value
        )
    return lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row no matter how often `func` references it."""
    return transform(array(value), lambda x: func(x))[0]
