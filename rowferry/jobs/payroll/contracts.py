"""Jobs that migrate the schema, amounts and shifts of employment contracts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, struct

from rowferry.jobs.framework import job
from rowferry.jobs.tables import get_setup_records
from rowferry.operators.backfill import match_catalog
from rowferry.operators.calendars import (
    Clock,
    plan_working_hours,
    build_working_intervals,
)
from rowferry.operators.columns import (
    CopyPolicy,
    copy_column,
    fill_period,
    recode_values,
    recode_expr,
    rescale,
)
from rowferry.operators.findings import as_findings
from rowferry.operators.joins import lookup
from rowferry.operators.schema import (
    add_columns,
    legacy_column_name,
    rename_schema,
    preserve_legacy_columns,
)
from rowferry.sources.snapshot import Outcome, Snapshot

TABLE_RENAMES = {"hr_contracts": "agreements"}
COLUMN_RENAMES = {
    "date_start": "date_from",
    "date_end": "date_to",
    "work_country": "country",
}
STATE_MAPPING = {"confirm": "confirmed", "cancel": "canceled", "validate": "done"}

# Default period for contracts that have neither dates nor a creation timestamp.
FALLBACK_PERIOD = (date(2024, 1, 1), date(2024, 12, 31))

WORKING_DAYS_PER_MONTH = 25

# Time zone used for shift planning, by company country.
COUNTRY_TIMEZONES = {
    "BE": "Europe/Brussels",
    "LU": "Europe/Brussels",
    "DE": "Europe/Brussels",
    "AU": "Australia/Sydney",
    "MX": "America/Mexico_City",
    "KE": "Africa/Nairobi",
    "IN": "Asia/Kolkata",
}

# Shifts starting on these dates cross the start and end of European daylight saving time (DST).
DST_TRANSITION_DATES = ("2024-03-30", "2024-10-27")


@job("hr_contracts")
def migrate_states_and_periods(db: Snapshot) -> Outcome:
    """Migrate contracts to the `agreements` table, mapping state values and backfilling missing period dates."""
    renamed = rename_schema(db, TABLE_RENAMES, {"hr_contracts": COLUMN_RENAMES})
    agreements = recode_values(
        preserve_legacy_columns(renamed["agreements"], ["state"]),
        "state",
        STATE_MAPPING,
    )
    agreements = fill_period(
        agreements, "date_from", "date_to", "create_date", 12, FALLBACK_PERIOD
    )
    agreements = add_columns(
        agreements, {"budget_type": lit("expense"), "sequence": lit(10)}
    )
    return Outcome(
        agreements.select(
            "id",
            legacy_column_name("state"),
            "state",
            "date_from",
            "date_to",
            "budget_type",
            "sequence",
        ),
        tables={"agreements": agreements},
        renamed=TABLE_RENAMES,
    )


@job("hr_contracts", preview=True)
def rescale_contract_amounts(db: Snapshot) -> Outcome:
    """Convert percentages to fractions and monthly travel expenses to daily amounts, without rounding.

    A `casual_loading` above 1 is treated as a percentage. It is read from its legacy column to keep the job
    idempotent: otherwise a rerun would divide a loading of 250 a second time.
    """
    legacy_col = legacy_column_name("casual_loading")
    contracts = preserve_legacy_columns(db["hr_contracts"], ["casual_loading"])
    contracts = rescale(
        contracts,
        legacy_col,
        "casual_loading",
        100,
        f"{legacy_col} > 1",
        "decimal(11,6)",
    )
    needs_daily_amount = "travel_monthly != 0 AND ifnull(travel_daily, 0) = 0"
    contracts = rescale(
        contracts,
        "travel_monthly",
        "travel_daily",
        WORKING_DAYS_PER_MONTH,
        needs_daily_amount,
        "decimal(16,4)",
    )
    return Outcome(
        contracts.select("id", "casual_loading", "travel_daily"),
        {"hr_contracts": contracts},
    )


@job("hr_contracts", preview=True)
def copy_amounts_by_policy(db: Snapshot, policy: str = "if_target_zero") -> Outcome:
    """Copy the legacy `car_package` into the new `car_benefit` according to `policy`.

    The report shows the resulting benefit under each of the four policies for comparison.
    """
    comparison = db["hr_contracts"]
    for copy_policy in CopyPolicy:
        if copy_policy is not CopyPolicy.AS_NEW_COLUMN:
            comparison = comparison.withColumn(copy_policy.value, col("car_benefit"))
        comparison = copy_column(
            comparison, "car_package", copy_policy.value, copy_policy
        )
    contracts = copy_column(
        db["hr_contracts"], "car_package", "car_benefit", CopyPolicy(policy)
    )
    return Outcome(
        comparison.select("id", *(copy_policy.value for copy_policy in CopyPolicy)),
        {"hr_contracts": contracts},
    )


@job("hr_contracts", "setup_records", preview=True)
def match_job_codes(db: Snapshot) -> Outcome:
    """Resolve free-text job codes to catalog entries, and report unmatched codes."""
    contracts = match_catalog(
        db["hr_contracts"],
        "job_code",
        get_setup_records(db, "job_code"),
        "job_code_id",
        blanks=("", "0"),
    )
    return Outcome(
        contracts.select("id", "job_code", "job_code_id", "outcome"),
        tables={"hr_contracts": contracts.drop("outcome")},
        findings=as_findings(
            contracts.where("outcome = 'unresolved'"),
            "hr_contracts",
            "unknown_job_code",
            "job_code",
        ),
    )


@job("hr_contracts", "companies", preview=True)
def plan_shift_ends(
    db: Snapshot, day: str = "2024-10-21", horizon_days: int = 84
) -> Outcome:
    """Derive the new version's `end_time` and `duration_days` from each shift's start and duration.

    Shifts are planned from `day`, the upgrade date, using their company's calendar.
    """
    clock = Clock(f"DATE'{date.fromisoformat(day)}'")
    calendars = db["companies"].withColumnRenamed("id", "calendar_id")
    shifts = db["hr_contracts"].drop("end_time", "duration_days")
    contracts = _plan_contract_hours(
        shifts, "company_id", calendars, clock, horizon_days
    )
    return Outcome(
        contracts.select("id", "planned", "end_time", "duration_days"),
        tables={"hr_contracts": contracts.drop("planned", "ends_at")},
    )


@job("hr_contracts", "companies", preview=True)
def plan_shifts_across_zones(
    db: Snapshot,
    days: Sequence[str] = DST_TRANSITION_DATES,
    zones: Mapping[str, str] = COUNTRY_TIMEZONES,
    default_zone: str = "UTC",
    horizon_days: int = 84,
) -> Outcome:
    """Plan every shift from each of `days` in its company's time zone, and write the result to `planned_shifts`.

    `zones` maps countries to time zones. Working time is elapsed time, so a shift that crosses a DST transition ends
    an hour earlier or later in local time. Ambiguous or nonexistent local times use the zone's standard offset.
    """
    plan_day = explode(
        lit(sorted(set(map(date.fromisoformat, days)))).cast("array<date>")
    ).alias("plan_day")
    calendar_id = struct("company_id", "plan_day")
    zone = recode_expr("country", zones, default=default_zone).alias("zone")
    companies = db["companies"].select(
        expr("id AS company_id"), zone, "attendances", "leaves"
    )
    calendars = companies.select("*", plan_day).withColumn("calendar_id", calendar_id)
    contracts = db["hr_contracts"].select(
        "id", "company_id", "shift_start", "shift_hours"
    )
    contracts_with_zone = lookup(
        contracts, companies.select("company_id", "zone"), "company_id"
    ).fillna({"zone": default_zone})
    shifts = contracts_with_zone.select("*", plan_day).withColumn(
        "calendar_id", calendar_id
    )
    report = _plan_contract_hours(
        shifts, "calendar_id", calendars, Clock("plan_day", "zone"), horizon_days
    ).select(
        "id", "plan_day", "zone", "planned", "end_time", "duration_days", "ends_at"
    )
    return Outcome(report, {"planned_shifts": report})


def _plan_contract_hours(
    contracts: DataFrame,
    calendar_col: str,
    calendars: DataFrame,
    clock: Clock,
    horizon_days: int,
) -> DataFrame:
    attendances, leaves = (
        calendars.selectExpr("*", f"inline({name})")
        for name in ("attendances", "leaves")
    )
    intervals = build_working_intervals(attendances, leaves, clock, horizon_days)
    return plan_working_hours(
        contracts,
        calendar_col,
        "shift_start",
        "shift_hours",
        intervals,
        clock,
        horizon_days,
    )
