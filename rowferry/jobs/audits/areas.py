"""Post-upgrade data quality checks for each functional area, independent of job order.

The checks read only the upgraded tables. They validate the invariants that the new version relies on rather than
job reports, so they also detect when one job has undone another's changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowferry.functions.translations import get_translated_text
from rowferry.jobs.accounting.accounts import PLAN_COLUMNS
from rowferry.jobs.documents.access import ACCESS
from rowferry.jobs.documents.folders import CROSSWALK
from rowferry.jobs.messaging.threads import NETWORKS
from rowferry.jobs.properties.policies import LINKS as POLICY_LINKS
from rowferry.jobs.registry.entries import RETIRED_MODELS
from rowferry.jobs.tables import get_setup_records, with_model_names
from rowferry.operators.checks import Check
from rowferry.operators.joins import flag_matches, lookup
from rowferry.operators.registry import NAME_KEY
from rowferry.sources.snapshot import Snapshot

_INVERTED_FLAG = "show_description = (hide_description IS NOT TRUE)"
_PENSION_PAYMENT = "fund_id IS NOT NULL AND employee_id IS NOT NULL"


def _count_registry_names(db: Snapshot) -> DataFrame:
    return db["external_ids"].groupBy(*NAME_KEY).count()


def _get_access_rows(db: Snapshot) -> DataFrame:
    access_rows = flag_matches(
        db[ACCESS], db["doc_files"], {"id": "document_id"}, "has_document"
    )
    return flag_matches(
        access_rows,
        db["partners"].where("NOT share"),
        {"id": "partner_id"},
        "is_internal",
    )


def _count_policy_links(db: Snapshot) -> DataFrame:
    links = flag_matches(
        db[POLICY_LINKS],
        get_setup_records(db, "sla_policy"),
        {"id": "policy_id"},
        "has_policy",
    )
    return links.groupBy("policy_id", "partner_id", "has_policy").count()


def _get_thread_messages(db: Snapshot) -> DataFrame:
    messages = with_model_names(
        db, db["messages"].select("kind", "model", "res_id"), old=True
    )
    employee_contracts = (
        db["hr_contracts"]
        .where("employee_id IS NOT NULL")
        .selectExpr("'hr_contracts' AS model", "id")
    )
    movable_records = employee_contracts.union(
        db[CROSSWALK].selectExpr("'folders'", "source_id")
    )
    return lookup(
        messages, movable_records, {"model": "model", "id": "res_id"}, found="movable"
    )


def _get_revisions_with_parents(db: Snapshot) -> DataFrame:
    revisions = db["messages"].where("kind = 'revision'")
    parents = revisions.selectExpr("id", "revision_uuid AS parent_uuid").distinct()
    return lookup(
        revisions.where("parent_id IS NOT NULL"), parents, {"id": "parent_id"}
    )


def _get_posts_with_copies(db: Snapshot) -> DataFrame:
    copy_counts = db["social_posts"].groupBy("post_id").count()
    return lookup(db["messages"].where("kind = 'post'"), copy_counts, {"post_id": "id"})


def _get_required_tax_tags(db: Snapshot) -> DataFrame:
    report_lines = get_setup_records(db, "report_line").dropna(
        subset=["country", "code"]
    )
    required_tags = report_lines.selectExpr(
        "country", "explode(array('+' || code, '-' || code)) AS name"
    )
    tags = get_setup_records(db, "tax_tag").select(
        "country", get_translated_text("name", any_language=False).alias("name")
    )
    return flag_matches(required_tags, tags, ["country", "name"], "seeded")


def _build_table_check(
    table: str,
    code: str,
    rule: str,
    row_filter: str = "true",
    column: str | None = None,
) -> Check:
    """Build a row-level check for one table. It is skipped until the upgrade has added `column`, if given."""
    return Check(
        code, table, rule, row_filter, needs=[f"{table}.{column}"] if column else []
    )


AREA_CHECKS = (
    Check(
        "registry.unique_names",
        _count_registry_names,
        "count = 1",
        needs=["external_ids"],
    ),
    _build_table_check(
        "external_ids",
        "registry.retired_models",
        f"model NOT IN {RETIRED_MODELS}",
        "res_id IS NOT NULL",
    ),
    _build_table_check(
        "app_modules",
        "modules.required",
        "state NOT LIKE 'uninstall%'",
        "required AND state IS NOT NULL",
    ),
    _build_table_check(
        "doc_files",
        "documents.required_values",
        "owner_id IS NOT NULL AND access_token IS NOT NULL",
    ),
    _build_table_check("doc_files", "documents.types", "type IS DISTINCT FROM 'empty'"),
    _build_table_check(
        "doc_files",
        "documents.main_tag",
        "array_contains(tag_ids, main_tag_id)",
        "main_tag_id IS NOT NULL",
    ),
    Check(
        "documents.access",
        _get_access_rows,
        "has_document AND is_internal",
        needs=[ACCESS],
    ),
    _build_table_check(
        "doc_files",
        "signing.states",
        "sign_state != 'refused'",
        "sign_state IS NOT NULL",
    ),
    _build_table_check(
        "doc_files",
        "signing.references",
        "isnotnull(reference_doc) OR isnull(contract_id)",
        "isnotnull(sign_state)",
    ),
    _build_table_check(
        "partners", "partners.description", _INVERTED_FLAG, column="show_description"
    ),
    _build_table_check(
        "partners", "partners.disability", "disabled", "disability_exempt"
    ),
    _build_table_check(
        "partners", "partners.bank_token", "bank_token != ''", "bank_connected"
    ),
    Check(
        "policies.links",
        _count_policy_links,
        "has_policy AND count = 1",
        needs=[POLICY_LINKS],
    ),
    _build_table_check(
        "hr_contracts", "contracts.travel", "travel_daily != 0", "travel_monthly != 0"
    ),
    _build_table_check(
        "hr_contracts", "contracts.car_benefit", "car_benefit != 0", "car_package != 0"
    ),
    _build_table_check(
        "hr_contracts",
        "contracts.shifts",
        "end_time >= 0 AND end_time < 24 AND duration_days > 0",
        column="end_time",
    ),
    _build_table_check("payslip_lines", "payslips.company", "company_id IS NOT NULL"),
    _build_table_check(
        "payslip_lines",
        "payslips.pensions",
        "pension_account_id IS NOT NULL",
        _PENSION_PAYMENT,
    ),
    _build_table_check(
        "payslip_lines",
        "payslips.analytic_plans",
        f"array_compact(array({', '.join(PLAN_COLUMNS.values())})) = array(legacy_analytic_account_id)",
        f"coalesce({', '.join(PLAN_COLUMNS.values())}) IS NOT NULL",
        column="legacy_analytic_account_id",
    ),
    _build_table_check(
        "setup_records",
        "reports.date_filters",
        "startswith(body, 'last_') IS NOT TRUE",
        "model = 'report_line'",
    ),
    Check(
        "reports.tax_tags", _get_required_tax_tags, "seeded", needs=["setup_records"]
    ),
    Check(
        "messages.folders",
        _get_thread_messages,
        "NOT (movable AND model = 'folders')",
        needs=[CROSSWALK],
    ),
    Check(
        "messages.tax_activities",
        _get_thread_messages,
        "NOT movable",
        "kind = 'tax_activity'",
        needs=[CROSSWALK],
    ),
    Check(
        "messages.revisions",
        _get_revisions_with_parents,
        "parent_uuid = legacy_parent_uuid",
        needs=["messages.parent_id"],
    ),
    Check(
        "messages.posts",
        _get_posts_with_copies,
        f"count = {len(NETWORKS)}",
        needs=["social_posts"],
    ),
)
