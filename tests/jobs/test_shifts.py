"""Test shift planning against a brute-force reference that models the calendar second by second."""

import math
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

import numpy as np
import pytest

from rowferry.jobs.payroll.contracts import (
    DST_TRANSITION_DATES,
    COUNTRY_TIMEZONES,
    plan_shift_ends,
    plan_shifts_across_zones,
)
from rowferry.sources.files import open_snapshot
from tests.helpers import to_multiset, configured, make_snapshot, rows

MONDAY = datetime(2024, 10, 21)
DAY = 86_400
HORIZON = 84 * DAY

OFFICE_HOURS = [
    {"weekday": weekday, "hour_from": hour_from, "hour_to": hour_from + 4}
    for weekday in range(5)
    for hour_from in (8.0, 13.0)
]
ROUND_THE_CLOCK_HOURS = [
    {"weekday": weekday, "hour_from": 0.0, "hour_to": 24.0} for weekday in range(7)
]


def complete(elements):
    return [
        element
        for element in elements or []
        if element is not None and None not in tuple(element)
    ]


def working_seconds(company):
    working_mask = np.zeros(HORIZON, bool)
    for weekday, *hours in complete(company.attendances):
        if all(map(math.isfinite, hours)):
            for day in (day for day in range(-7, 91) if day % 7 == weekday):
                working_mask[
                    slice(*(max(0, day * DAY + round(hour * 3600)) for hour in hours))
                ] = True
    for leave in complete(company.leaves):
        working_mask[
            slice(*(max(0, int((bound - MONDAY).total_seconds())) for bound in leave))
        ] = False
    return np.flatnonzero(working_mask)


def walk(seconds, start, hours):
    start, hours = (
        value if value is not None and math.isfinite(value) else 0.0
        for value in (start, hours)
    )
    if hours >= 0 and 0 <= start < 24:
        start_second = int(start) * 3600 + min(59, round(start % 1 * 60)) * 60
        duration = round(hours * 3600)
        shift_seconds = seconds[np.searchsorted(seconds, start_second) :][
            : max(duration, 1)
        ]
        if (
            len(shift_seconds) == max(duration, 1)
            and (end_second := int(shift_seconds[-1]) + bool(duration)) < HORIZON
        ):
            hour = 0 if not duration and start < 1 else end_second // 3600 % 24
            return (
                True,
                hour + end_second // 60 % 60 / 60,
                1 + int(np.count_nonzero(np.diff(shift_seconds // DAY))),
            )
    end_hour = (start + hours) % 24
    return (
        False,
        end_hour,
        max(math.ceil((start + hours) / 24), 2 if end_hour < start else 1),
    )


@pytest.mark.parametrize("folder", ["tables", "damaged_tables"])
def test_shift_ends_match_reference(spark, request, folder):
    source = open_snapshot(spark, request.getfixturevalue(folder))
    contracts = source["hr_contracts"].collect()
    expected = []
    companies = {company.id: company for company in source["companies"].collect()}
    for company_id in {contract.company_id for contract in contracts}:
        seconds = (
            working_seconds(companies[company_id])
            if company_id in companies
            else np.array([], int)
        )
        expected += [
            (c.id, *walk(seconds, c.shift_start, c.shift_hours))
            for c in contracts
            if c.company_id == company_id
        ]
    assert to_multiset(plan_shift_ends(spark, source).collect()) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("calendar", "expected"),
    [
        (
            {"attendances": OFFICE_HOURS},
            {
                (8, 8): (True, 17, 1),
                (13, 8): (True, 12, 2),
                (9, 24): (True, 9, 4),
                (8, 4): (True, 12, 1),
                (12, 0): (True, 13, 1),
                (0.5, 0): (True, 0, 1),
                (8.375, 1): (True, 9 + 22 / 60, 1),
                (8, 1e6): (False, 0, 41667),
            },
        ),
        (
            {"attendances": ROUND_THE_CLOCK_HOURS},
            {
                (16, 8): (True, 0, 1),
                (0, 2015): (True, 23, 84),
                (0, 2016): (False, 0, 84),
            },
        ),
        (
            {
                "attendances": ROUND_THE_CLOCK_HOURS,
                "leaves": [
                    {
                        "starts": datetime.min,
                        "ends": datetime(2024, 10, 22, 1, 0, 59, 1),
                    }
                ],
            },
            {(8, 1): (True, 2, 1), (24, 1): (False, 1, 2)},
        ),
    ],
)
def test_shift_ends_at_interval_day_and_horizon_boundaries(spark, calendar, expected):
    contracts = [
        {"id": contract_id, "company_id": 1, "shift_start": start, "shift_hours": hours}
        for contract_id, (start, hours) in enumerate(expected)
    ]
    report_df = plan_shift_ends(
        spark, make_snapshot(companies=[{"id": 1, **calendar}], hr_contracts=contracts)
    )
    assert [row[1:] for row in rows(report_df)] == list(expected.values())


class ZonedCalendar:
    """Time-zone-aware reference calendar holding a company's working time as epoch seconds, from a given day."""

    def __init__(self, company, day, zone):
        self.zone = ZoneInfo(zone)
        self.midnight = datetime.combine(day, time())
        start_epoch = self.instant(0)
        working_mask = np.zeros(self.instant(HORIZON) - start_epoch, bool)

        def to_slice(*bounds):
            return slice(
                *(
                    self.instant(min(max(bound, 0), HORIZON)) - start_epoch
                    for bound in bounds
                )
            )

        for weekday, hour_from, hour_to in complete(company and company.attendances):
            for day_offset in range(-7, 91):
                if (
                    day.weekday() + day_offset
                ) % 7 == weekday and -math.inf < hour_from < hour_to < math.inf:
                    working_mask[
                        to_slice(
                            day_offset * DAY + round(hour_from * 3600),
                            day_offset * DAY + round(hour_to * 3600),
                        )
                    ] = True
        for leave_start, leave_end in complete(company and company.leaves):
            if leave_start < leave_end:
                working_mask[
                    to_slice(
                        *(
                            int((bound - self.midnight).total_seconds())
                            for bound in (leave_start, leave_end)
                        )
                    )
                ] = False
        self.seconds = np.flatnonzero(working_mask) + start_epoch
        self.dates = [
            (self.midnight + timedelta(day_offset))
            .replace(tzinfo=self.zone)
            .timestamp()
            for day_offset in range(86)
        ]

    def instant(self, local_seconds):
        """Convert to epoch seconds. Ambiguous or nonexistent local times use the later instant (standard offset)."""
        local_time = self.midnight + timedelta(seconds=local_seconds)
        return int(
            max(
                local_time.replace(tzinfo=self.zone, fold=fold).timestamp()
                for fold in (0, 1)
            )
        )

    def walk(self, start, hours):
        start, hours = (
            value if value is not None and math.isfinite(value) else 0.0
            for value in (start, hours)
        )
        if hours >= 0 and 0 <= start < 24:
            start_epoch = self.instant(
                int(start) * 3600 + min(59, round(start % 1 * 60)) * 60
            )
            duration = round(hours * 3600)
            shift_seconds = self.seconds[np.searchsorted(self.seconds, start_epoch) :][
                : max(duration, 1)
            ]
            if (
                len(shift_seconds) == max(duration, 1)
                and (end_epoch := int(shift_seconds[-1]) + bool(duration))
                < self.dates[84]
            ):
                local_end = datetime.fromtimestamp(end_epoch, self.zone)
                hour = 0 if not duration and start < 1 else local_end.hour
                day_count = int(
                    np.count_nonzero(
                        np.diff(
                            np.searchsorted(shift_seconds, np.array(self.dates, int))
                        )
                    )
                )
                return (
                    True,
                    hour + local_end.minute / 60,
                    day_count,
                    local_end.astimezone(UTC).replace(tzinfo=None),
                )
        return *walk(np.array([], int), start, hours), None


def compute_expected_zoned_shifts(source, days, zones):
    contracts = source["hr_contracts"].collect()
    companies = {row.id: row for row in source["companies"].collect()}
    for company_id in {contract.company_id for contract in contracts}:
        zone = (
            zones.get(companies[company_id].country, "UTC")
            if company_id in companies
            else "UTC"
        )
        company_contracts = [
            contract for contract in contracts if contract.company_id == company_id
        ]
        for day in map(date.fromisoformat, days):
            calendar = ZonedCalendar(companies.get(company_id), day, zone)
            yield from (
                (c.id, day, zone, *calendar.walk(c.shift_start, c.shift_hours))
                for c in company_contracts
            )


@pytest.mark.parametrize("folder", ["tables", "damaged_tables"])
def test_zoned_shift_ends_match_reference(spark, request, folder):
    source = open_snapshot(spark, request.getfixturevalue(folder))
    expected = compute_expected_zoned_shifts(
        source, DST_TRANSITION_DATES, COUNTRY_TIMEZONES
    )
    assert to_multiset(
        plan_shifts_across_zones(spark, source).collect()
    ) == to_multiset(expected)


def test_handles_dst_transitions_regardless_of_session_timezone(spark):
    # Cover a typical overnight DST transition, a 30-minute one, and one that skips and repeats midnight.
    zones = {
        "BE": "Europe/Brussels",
        "LH": "Australia/Lord_Howe",
        "CU": "America/Havana",
    }
    days = [
        "2024-03-09",
        "2024-03-30",
        "2024-03-31",
        "2024-04-07",
        "2024-10-06",
        "2024-10-27",
        "2024-11-02",
    ]
    hours = [(0.5, 1.0), (1.75, 2.25), (2.5, 3.0), (3.25, 4.0), (23.5, 24.25)]
    night_hours = [
        {"weekday": day, "hour_from": hour_from, "hour_to": hour_to}
        for day in (5, 6)
        for hour_from, hour_to in hours
    ]
    dst_times = datetime(2024, 3, 31, 2, 30), datetime(2024, 10, 27, 2, 30)
    leaves = [
        {"starts": leave_start, "ends": leave_start + timedelta(minutes=45)}
        for leave_start in dst_times
    ]
    calendars = [
        {"attendances": ROUND_THE_CLOCK_HOURS},
        {"attendances": night_hours},
        {"attendances": ROUND_THE_CLOCK_HOURS, "leaves": leaves},
    ]
    companies = [
        {"country": country, **calendar} for country in zones for calendar in calendars
    ]
    shifts = [
        (start, duration)
        for start in (0, 0.5, 1.75, 2.5, 3, 23)
        for duration in (0, 0.5, 1, 2.25, 24, 49)
    ]
    contracts = [
        (company_id, *shift)
        for company_id in range(len(companies) + 1)
        for shift in shifts
    ]
    columns = "id", "company_id", "shift_start", "shift_hours"
    source = make_snapshot(
        companies=[
            {"id": company_id, **company}
            for company_id, company in enumerate(companies)
        ],
        hr_contracts=[
            dict(zip(columns, (contract_id, *row)))
            for contract_id, row in enumerate(contracts)
        ],
    )
    with configured({"spark.sql.session.timeZone": "America/New_York"}):
        actual = plan_shifts_across_zones(
            spark, source, days=days, zones=zones
        ).collect()
    assert to_multiset(actual) == to_multiset(
        compute_expected_zoned_shifts(source, days, zones)
    )
    full_day_shifts = {
        str(row.plan_day): row[4:6]
        for row in actual
        if row.id == contracts.index((0, 0, 24))
    }
    assert (full_day_shifts["2024-03-31"], full_day_shifts["2024-10-27"]) == (
        (1, 2),
        (23, 1),
    )
