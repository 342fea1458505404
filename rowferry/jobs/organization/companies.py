"""Jobs that migrate company options and settings."""

from __future__ import annotations

from rowferry.jobs.framework import job
from rowferry.jobs.tables import settings, get_setup_records
from rowferry.operators.columns import (
    Route,
    enum_to_flags,
    flag_to_enum,
    split_by_category,
)
from rowferry.operators.links import explode_links
from rowferry.operators.settings import apply_settings, set_flags_from_links
from rowferry.sources.snapshot import Outcome, Snapshot

# Maps each new flag to the legacy inter-company rules that enable it.
GENERATED_DOCUMENTS = {
    "generate_sales": ("sale", "sale_purchase"),
    "generate_purchases": ("purchase", "sale_purchase"),
    "generate_bills": ("invoice_and_refund",),
}

# Number of periods shown in the production schedule. The yearly view is new, so no legacy value maps to it.
DISPLAYED_PERIODS = {
    "display_year": Route(default=3),
    "display_month": Route("month", default=12),
    "display_week": Route("week", default=12),
    "display_day": Route("day", default=30),
}

# Feature flags that were previously enabled by making the base user group imply another group.
GROUP_SWITCHES = {
    "show_rates": ("base.group_user", "payroll.group_rates"),
    "show_leaderboard": ("base.group_user", "payroll.group_leaderboard"),
}

PHONE_MODES = ("demo", "prod")
SYNC_SETTINGS = {"sync_url": "sync.url", "sync_account": "sync.account"}


@job("companies", preview=True)
def migrate_company_switches(db: Snapshot) -> Outcome:
    """Convert legacy company options: an enum to flags, flags to enums, and one value to a column per period."""
    companies = enum_to_flags(db["companies"], "rule_type", GENERATED_DOCUMENTS)
    companies = flag_to_enum(
        companies,
        "auto_validation",
        "document_state",
        "posted",
        "draft",
        where="generate_sales OR generate_purchases",
    )
    companies = flag_to_enum(
        companies, "allow_self_unassign", "unavailability", "unassign", "switch"
    )
    companies = split_by_category(
        companies, "period_to_display", "manufacturing_period", DISPLAYED_PERIODS
    )
    report = companies.select(
        "id",
        *GENERATED_DOCUMENTS,
        "document_state",
        "unavailability",
        *DISPLAYED_PERIODS,
    )
    return Outcome(report, {"companies": companies})


@job("companies", "setup_records", "external_ids", preview=True)
def apply_global_settings(db: Snapshot) -> Outcome:
    """Copy global settings and group-based feature flags into columns on every company.

    The payroll sync settings apply only to companies that use that integration.
    """
    global_settings = settings(db)
    companies = apply_settings(
        db["companies"],
        global_settings,
        {"phone_server": "phone.server"},
        overwrite=True,
    )
    companies = apply_settings(
        companies,
        global_settings,
        {"phone_mode": "phone.mode"},
        overwrite=True,
        allowed=PHONE_MODES,
    )
    companies = apply_settings(
        companies,
        global_settings,
        SYNC_SETTINGS,
        where="sync_enabled OR sync_ref IS NOT NULL",
    )
    implied_groups = explode_links(get_setup_records(db, "access_group"), "link_ids")
    companies = set_flags_from_links(
        companies, implied_groups, db["external_ids"], GROUP_SWITCHES
    )
    report = companies.select(
        "id", "phone_server", "phone_mode", "sync_url", "sync_account", *GROUP_SWITCHES
    )
    return Outcome(report, {"companies": companies})
