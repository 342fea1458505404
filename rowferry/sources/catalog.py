"""Table schemas of the business database before the upgrade."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableSpec:
    """A table schema as DDL, primary key first. Optional tables and columns exist only if their module is installed.

    `model_names` lists the columns that store a model name, and `references` lists those that store `model,id`.
    """

    name: str
    columns: str
    optional: bool = False
    optional_columns: tuple[str, ...] = ()
    model_names: tuple[str, ...] = ()
    references: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def key(self) -> str:
        return self.schema.names[0]


COMPANIES = TableSpec(
    "companies",
    """id bigint, name string, country string, chart_template string, rule_type string,
    auto_validation boolean, allow_self_unassign boolean, manufacturing_period string, period_to_display int,
    sync_enabled boolean, sync_ref string, sync_url string, sync_account string, phone_server string,
    phone_mode string, account_folder_id bigint, feedback string, template_id bigint,
    attendances array<struct<weekday int, hour_from double, hour_to double>>,
    leaves array<struct<starts timestamp_ntz, ends timestamp_ntz>>""",
)
APP_MODULES = TableSpec(
    "app_modules",
    """name string, state string, author string, former_name string, fate string, successor string,
    installable boolean, release_author string, required boolean,
    records array<struct<name string, model string, ref string, expression string>>, obsolete array<string>,
    renames array<struct<old_name string, new_module string, new_name string>>,
    patches array<struct<name string, expected string, code string>>""",
    model_names=("records.model",),
)
EXTERNAL_IDS = TableSpec(
    "external_ids",
    "id bigint, module string, name string, model string, res_id bigint, noupdate boolean",
    model_names=("model",),
)
SETUP_RECORDS = TableSpec(
    "setup_records",
    """id bigint, model string, code string, name string, parent_id bigint, category_id bigint,
    company_id bigint, country string, active boolean, enabled boolean, open_ended boolean,
    factor decimal(16,12), body string, link_ids array<bigint>""",
    model_names=("model",),
)
PARTNERS = TableSpec(
    "partners",
    """id bigint, company_id bigint, name string, active boolean, ledger_number bigint, login string,
    share boolean, group_ids array<bigint>, company_ids array<bigint>, addenda_view_id bigint,
    tax_number string, disabled boolean, disability_exempt boolean, hide_description boolean,
    bank_connected boolean, bank_token string, pickup_radius int, radius_unit_id bigint, extract_state string,
    extract_status string, extract_uuid string, sign_cert binary, sign_key binary, key_password string,
    pension_accounts array<struct<id bigint, fund_id bigint, active boolean, date_from date>>,
    fax string, barcode string""",
    optional_columns=("fax", "barcode"),
)
PROPERTY_VALUES = TableSpec(
    "property_values",
    """id bigint, model string, field string, type string, relation string, res_id string, company_id bigint,
    value_integer int, value_float double, value_datetime timestamp_ntz, value_text string,
    value_reference string, write_date timestamp_ntz""",
    model_names=("model", "relation"),
    references=("res_id", "value_reference"),
)
FOLDERS = TableSpec(
    "folders",
    """id bigint, parent_folder_id bigint, name string, company_id bigint, active boolean,
    write_group_ids array<bigint>, read_group_ids array<bigint>, user_specific boolean,
    user_specific_write boolean, create_date timestamp_ntz""",
)
DOC_FILES = TableSpec(
    "doc_files",
    """id bigint, folder_id bigint, name string, type string, active boolean, owner_id bigint,
    create_uid bigint, create_date timestamp_ntz, access_token string, partner_id bigint, contract_id bigint,
    certificate_id bigint, tag_ids array<bigint>, main_tag_id bigint, policy_ids array<bigint>,
    channel string, last_reply_id bigint, extract_state string, extract_status string, extract_uuid string,
    sign_state string, sign_ignored boolean, reference_doc string""",
    references=("reference_doc",),
)
ATTACHMENTS = TableSpec(
    "attachments",
    """id bigint, res_model string, res_field string, res_id bigint, company_id bigint, name string,
    db_datas binary, file_size bigint, checksum string, create_date timestamp_ntz""",
    model_names=("res_model",),
)
HR_CONTRACTS = TableSpec(
    "hr_contracts",
    """id bigint, employee_id bigint, company_id bigint, structure_type_id bigint, state string,
    active boolean, date_start date, date_end date, create_date timestamp_ntz, wage double,
    withholding_variation boolean, variation_amount decimal(14,2), employment_basis string,
    voluntary_rate double, tax_option string, casual_loading decimal(9,4), travel_monthly decimal(14,2),
    travel_daily decimal(14,2), car_package decimal(14,2), car_benefit decimal(14,2), job_code string,
    job_code_id bigint, shift_start double, shift_hours double, work_country string""",
    optional_columns=("tax_option", "work_country"),
)
PAYSLIP_LINES = TableSpec(
    "payslip_lines",
    """id bigint, slip_id bigint, slip_state string, date_from date, contract_id bigint, employee_id bigint,
    company_id bigint, wage double, tax_number string, salary_rule_id bigint, category_id bigint,
    amount decimal(14,2), deduction_type_id bigint, input_type_id bigint, analytic_account_id bigint,
    fund_id bigint, pension_account_id bigint, closing_date date, report_id bigint""",
)
MESSAGES = TableSpec(
    "messages",
    """id bigint, model string, res_id bigint, kind string, author_id bigint, company_id bigint,
    sent_at timestamp_ntz, body string, attachment_ids array<bigint>, uuid string, parent_uuid string""",
    model_names=("model",),
)
VEHICLES = TableSpec(
    "vehicles", "id bigint, company_id bigint, name string", optional=True
)

DATABASE_TABLES = (
    COMPANIES,
    APP_MODULES,
    EXTERNAL_IDS,
    SETUP_RECORDS,
    PARTNERS,
    PROPERTY_VALUES,
    FOLDERS,
    DOC_FILES,
    ATTACHMENTS,
    HR_CONTRACTS,
    PAYSLIP_LINES,
    MESSAGES,
    VEHICLES,
)

# The accounts required by each chart of accounts. Shipped with the release, not exported from the database.
CHART_TEMPLATES = TableSpec(
    "chart_templates",
    "template_id string, chart_template string, code string, name string",
    optional=True,
)

# Each company's accounts. A shared account has one row per company.
ACCOUNTS = TableSpec(
    "accounts", "id bigint, company_id bigint, code string, name string", optional=True
)

# Signing certificates as X.509 files or PKCS#12 bundles, uploaded alongside the database.
CERTIFICATE_FILES = TableSpec(
    "certificate_files",
    "id bigint, company_id bigint, name string, content binary, password string",
    optional=True,
)

CATALOG = (*DATABASE_TABLES, CHART_TEMPLATES, ACCOUNTS, CERTIFICATE_FILES)
