"""Expressions for times of day stored as decimal hours, where 13.5 is 13:30."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, greatest, lit, pmod, when

from rowferry.functions.basics import Expression, as_column


class ShiftEnd(NamedTuple):
    hour: Column
    days: Column


def finite(number: Expression) -> Column:
    """Return the number, or null if it is NaN or infinite."""
    column = as_column(number)
    return when(F.abs(column) < float("inf"), column)


def hours_or_zero(hours: Expression) -> Column:
    return coalesce(finite(hours), lit(0.0))


def compute_clock_shift_end(start: Expression, duration: Expression) -> ShiftEnd:
    """Compute a shift's end hour and the number of days it spans, treating every hour as a working hour.

    A shift whose end hour is earlier than its start hour crosses midnight, so it spans at least two days.
    """
    start_hour = hours_or_zero(start)
    end_offset = start_hour + hours_or_zero(duration)
    end_hour = F.abs(pmod(end_offset, lit(24.0)))
    return ShiftEnd(
        end_hour,
        greatest(ceil(end_offset / 24), when(end_hour < start_hour, 2).otherwise(1)),
    )
