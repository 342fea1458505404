"""Schedule working hours against a calendar, in wall-clock time or in a time zone.

Times are microseconds since the start of the planning day. A *reading* is local time and an *instant* is UTC.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lead, when

from rowferry.frames import union_all
from rowferry.functions.clock import compute_clock_shift_end, finite, hours_or_zero

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


class Clock(NamedTuple):
    """SQL expressions for each row's planning `day` and time zone `tz`. Without a zone, local time equals UTC.

    The methods build SQL that converts between local time and UTC, independent of the session time zone.
    """

    day: str
    tz: str | None = None

    def reading(self, utc_time: str) -> str:
        return self._shifted("from_utc_timestamp", utc_time)

    def first_instant(self, local_time: str) -> str:
        """Convert the first occurrence of a local time to UTC. Times in a DST gap use the pre-transition offset."""
        return self._shifted("to_utc_timestamp", local_time)

    def instant(self, local_time: str) -> str:
        """Convert a local time to UTC. Ambiguous and nonexistent times use the standard offset."""
        if self.tz is None:
            return local_time
        next_day = f"{local_time} + {DAY}"
        candidate_utc = f"{local_time} - ({self.reading(next_day)} - ({next_day}))"
        return f"IF({self.reading(candidate_utc)} = {local_time}, {candidate_utc}, {self.first_instant(local_time)})"

    def _shifted(self, conversion: str, time: str) -> str:
        if self.tz is None:
            return time
        day_start = f"unix_date({self.day}) * {DAY}"
        return f"(unix_micros({conversion}(timestamp_micros({day_start} + {time}), {self.tz})) - {day_start})"


def build_working_intervals(
    attendances: DataFrame, leaves: DataFrame, clock: Clock, horizon_days: int
) -> DataFrame:
    """Build each calendar's working time from its planning day on, as disjoint half-open intervals split by local date.

    `attendances` has (calendar_id, weekday, hour_from, hour_to) with Monday as 0, and `leaves` has
    (calendar_id, starts, ends). Both use local time, include the columns `clock` references, and may contain overlaps.
    Incomplete and reversed ranges are ignored. Returns (calendar_id, opens, closes, date_no) with UTC bounds, so an
    interval that spans a DST transition has its true elapsed duration.
    """
    horizon = horizon_days * DAY

    def to_clamped_micros(seconds: str) -> str:
        return f"CAST(least(greatest({seconds}, 0), {horizon // SECOND}) * {SECOND} AS bigint)"

    def add_utc_bounds(
        spans: DataFrame, start_seconds: str, end_seconds: str
    ) -> DataFrame:
        local_df = spans.selectExpr(
            "*",
            f"{to_clamped_micros(start_seconds)} AS _from",
            f"{to_clamped_micros(end_seconds)} AS _to",
        )
        utc_df = local_df.selectExpr(
            "*",
            f"{clock.instant('_from')} AS opens",
            f"{clock.instant('_to')} AS closes",
        )
        # A span that starts in a DST gap can end before it starts once converted to UTC.
        return utc_df.withColumn("closes", greatest("opens", "closes"))

    day_offsets = f"explode(sequence(pmod(weekday - weekday({clock.day}), 7) - 7, {horizon_days} + 6, 7)) AS _day"
    weekly_df = attendances.where(
        expr("weekday BETWEEN 0 AND 6") & (finite("hour_from") < finite("hour_to"))
    )
    work_df = add_utc_bounds(
        weekly_df.selectExpr("*", day_offsets),
        *(f"_day * 86400D + round(hour_{bound} * 3600)" for bound in ("from", "to")),
    )
    since_day_start = f"- CAST({clock.day} AS timestamp_ntz) AS decimal(24, 6)"
    leave_df = add_utc_bounds(
        leaves.where("starts < ends"),
        f"CAST(starts {since_day_start})",
        f"CAST(ends {since_day_start})",
    )

    # A sweep line over all boundaries counts active attendances and leaves. Midnight boundaries only split intervals.
    midnights_df = work_df.selectExpr(
        "*", f"explode(sequence((_from div {DAY}) * {DAY}, _to, {DAY})) AS _midnight"
    )
    event_dfs = [
        work_df.selectExpr(
            "*", "stack(2, opens, 1, 0, closes, -1, 0) AS (_at, at_work, on_leave)"
        ),
        leave_df.selectExpr(
            "*", "stack(2, opens, 0, 1, closes, 0, -1) AS (_at, at_work, on_leave)"
        ),
        midnights_df.selectExpr(
            "*",
            f"{clock.first_instant('_midnight')} AS _at",
            "0 AS at_work",
            "0 AS on_leave",
        ),
    ]
    boundary_exprs = [
        "calendar_id",
        "_at AS opens",
        f"{clock.reading('_at')} div {DAY} AS date_no",
        "at_work",
        "on_leave",
    ]
    running_window = Window.partitionBy("calendar_id").orderBy("opens")
    is_working = (F.sum("at_work").over(running_window) > 0) & (
        F.sum("on_leave").over(running_window) == 0
    )
    intervals_df = union_all(
        event_df.selectExpr(*boundary_exprs) for event_df in event_dfs
    ).withColumns({"closes": lead("opens").over(running_window), "working": is_working})
    return intervals_df.where("working AND opens < closes").select(
        "calendar_id", "opens", "closes", "date_no"
    )


def plan_working_hours(
    shifts: DataFrame,
    calendar: str,
    start: str,
    duration: str,
    intervals: DataFrame,
    clock: Clock,
    horizon_days: int,
) -> DataFrame:
    """Compute shift ends, adding `planned`, `end_time` (local hour), `duration_days` (dates worked) and `ends_at`.

    A shift begins at the local hour `start` of its planning day and lasts `duration` elapsed working hours; `ends_at`
    is in UTC. If a shift does not fit in the calendar before the horizon, it falls back to wall-clock time, with
    `planned` false and `ends_at` null.

    Each interval stores the cumulative working time, so a shift of any length needs only two lookups: the
    cumulative total at its start, and the interval containing that total plus its duration.
    """
    window_sql = "OVER (PARTITION BY calendar_id ORDER BY opens)"
    # These UTC bounds cover the planning day in every time zone.
    earliest, latest = (0, DAY) if clock.tz is None else (-DAY, 2 * DAY)
    timeline_df = intervals.selectExpr(
        "*",
        f"lag(closes, 1, {earliest}L) {window_sql} AS idle_since",
        f"sum(closes - opens) {window_sql} - (closes - opens) AS worked",
        "dense_rank() OVER (PARTITION BY calendar_id ORDER BY date_no) AS day_no",
    )
    interval_struct = "struct(opens, worked, day_no)"
    start_lookup_df = timeline_df.where(f"idle_since < {latest}").selectExpr(
        "calendar_id",
        "idle_since AS low",
        f"least(closes, {latest}) AS high",
        f"{interval_struct} AS _first",
    )
    end_lookup_df = timeline_df.selectExpr(
        "calendar_id",
        "worked AS low",
        "worked + closes - opens AS high",
        f"{interval_struct} AS _last",
    )

    is_plannable = (
        f"_hour >= 0 AND _hour < 24 AND _hours BETWEEN 0 AND {horizon_days * 24}"
    )
    start_minutes = "floor(_hour) * 60 + least(59, bround((_hour - floor(_hour)) * 60))"
    normalized_df = shifts.withColumns(
        {"_hour": hours_or_zero(start), "_hours": hours_or_zero(duration)}
    ).selectExpr(
        "*",
        f"IF({is_plannable}, CAST({start_minutes} AS bigint) * {MINUTE}, NULL) AS _begins",
        f"IF({is_plannable}, CAST(round(_hours * 3600) AS bigint) * {SECOND}, NULL) AS _length",
    )
    normalized_df = normalized_df.withColumn("_begins", expr(clock.instant("_begins")))
    with_start_df = _join_containing_span(
        normalized_df, calendar, "_begins", start_lookup_df
    ).withColumn(
        "_total", expr("_first.worked + greatest(_begins - _first.opens, 0) + _length")
    )
    # A shift ends in the interval containing its last microsecond. A zero-length shift ends where work would begin.
    with_end_df = _join_containing_span(
        with_start_df, calendar, "_total - least(_length, 1)", end_lookup_df
    ).withColumn("_ends", expr("_last.opens + _total - _last.worked"))
    with_end_df = with_end_df.withColumn("_reads", expr(clock.reading("_ends")))

    is_planned = expr(f"(_reads < {horizon_days * DAY}) IS TRUE")
    ends_at = expr(
        f"timestampadd(MICROSECOND, _ends, CAST({clock.day} AS timestamp_ntz))"
    )
    end_hour = f"IF(_length = 0 AND _hour < 1, 0, _reads div {HOUR} % 24) + (_reads div {MINUTE} % 60) / 60"
    dates_worked = expr("_last.day_no - _first.day_no + 1L")
    wall_clock_end = compute_clock_shift_end("_hour", "_hours")
    return with_end_df.select(
        *shifts.columns,
        is_planned.alias("planned"),
        when(is_planned, expr(end_hour))
        .otherwise(wall_clock_end.hour)
        .alias("end_time"),
        when(is_planned, dates_worked)
        .otherwise(wall_clock_end.days)
        .alias("duration_days"),
        when(is_planned, ends_at).alias("ends_at"),
    )


def _join_containing_span(
    df: DataFrame, calendar: str, point: str, spans: DataFrame
) -> DataFrame:
    """Left join the one span (calendar_id, low, high, ...) with low <= point < high, via an hour-bucket equi-join."""
    renamed_df = spans.withColumnsRenamed(
        {"calendar_id": "_calendar", "low": "_low", "high": "_high"}
    )
    bucketed_df = renamed_df.selectExpr(
        "*", f"explode(sequence(_low div {HOUR}, (_high - 1) div {HOUR})) AS _bucket"
    )
    join_condition = f"`{calendar}` = _calendar AND ({point}) div {HOUR} = _bucket AND {point} >= _low AND {point} < _high"
    return df.join(bucketed_df, expr(join_condition), "left").drop(
        "_calendar", "_low", "_high", "_bucket"
    )
