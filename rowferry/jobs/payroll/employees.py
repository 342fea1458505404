"""Jobs that move tax attributes from contracts to employees, where the new version stores them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, when

from rowferry.functions.basics import Expression
from rowferry.functions.ordering import latest_first, true_first
from rowferry.jobs.framework import job
from rowferry.jobs.payroll.contracts import COLUMN_RENAMES
from rowferry.jobs.tables import get_setup_records
from rowferry.operators.children import AttributeGroup, promote_best_child
from rowferry.operators.columns import Route, fill_defaults, split_by_category
from rowferry.operators.joins import lookup
from rowferry.operators.schema import add_columns, old_value, preserve_legacy_columns
from rowferry.sources.snapshot import Outcome, Snapshot

MOVED_FIELDS = [
    "withholding_variation",
    "variation_amount",
    "employment_basis",
    "voluntary_rate",
]
ATTRIBUTE_GROUPS = (
    AttributeGroup(
        ["withholding_variation", "variation_amount"],
        "withholding_variation IS NOT NULL",
    ),
    AttributeGroup(["employment_basis"], "employment_basis IS NOT NULL"),
    AttributeGroup(
        ["voluntary_rate"], "voluntary_rate > 0 AND NOT isnan(voluntary_rate)"
    ),
)

# Maps each option column to its tax category and allowed values.
TAX_OPTIONS = {
    "option_actor": Route("A", allowed=("D", "P")),
    "option_voluntary": Route("V", allowed=("C", "O")),
    "option_seniors": Route("S", allowed=("S", "M", "I")),
}


def _get_contract_priority_order(contracts: DataFrame) -> list[Expression]:
    """Return sort keys that rank open contracts first, then by latest start date, then by lowest id."""
    start_col = (
        "date_start"
        if "date_start" in contracts.columns
        else COLUMN_RENAMES["date_start"]
    )
    return [true_first("state = 'open'"), latest_first(start_col), "id"]


@job("hr_contracts", "partners")
def move_contract_fields_to_employees(db: Snapshot) -> Outcome:
    """Move tax attributes to employees, taking each from the highest-priority contract that has a value.

    The original values are preserved in legacy columns on the contracts.
    """
    contracts = db.origin["hr_contracts"]
    field_exprs = {name: old_value(contracts, name) for name in MOVED_FIELDS}
    has_variation = field_exprs["withholding_variation"]
    field_exprs["withholding_variation"] = when(has_variation, "salaries").when(
        ~has_variation, "none"
    )
    contracts = contracts.withColumns(field_exprs)
    partners = promote_best_child(
        db["partners"],
        contracts,
        "employee_id",
        ATTRIBUTE_GROUPS,
        _get_contract_priority_order(contracts),
        mark="employed",
    )
    partners = fill_defaults(partners, {"withholding_variation": [lit("none")]})
    return Outcome(
        partners.where("employed").selectExpr("id AS employee_id", *MOVED_FIELDS),
        tables={
            "partners": partners.drop("employed"),
            "hr_contracts": preserve_legacy_columns(
                db["hr_contracts"], MOVED_FIELDS, move=True
            ),
        },
    )


@job("hr_contracts", "setup_records", "partners", preview=True)
def split_tax_treatment(db: Snapshot) -> Outcome:
    """Set each employee's tax category, and split the contract's `tax_option` into one column per category.

    The category is the code of the contract's structure type, so this must run before types are retired. If
    contracts have no tax option, only the category is set.
    """
    structure_types = get_setup_records(db, "structure_type").selectExpr(
        "id", "code AS tax_category", "code AS option_category"
    )
    contracts = add_columns(
        db["hr_contracts"], {"tax_option": lit(None).cast("string")}
    )
    contracts = lookup(
        contracts, structure_types, {"id": "structure_type_id"}, found="has_type"
    )
    attribute_groups = [
        AttributeGroup(["tax_category"], "structure_type_id IS NOT NULL"),
        AttributeGroup(
            ["tax_option", "option_category"], "tax_option IS NOT NULL AND has_type"
        ),
    ]
    partners = promote_best_child(
        db["partners"],
        contracts,
        "employee_id",
        attribute_groups,
        _get_contract_priority_order(contracts),
        mark="employed",
    )
    partners = split_by_category(partners, "tax_option", "option_category", TAX_OPTIONS)
    report = partners.where("employed").selectExpr(
        "id AS employee_id", "tax_category AS category", *TAX_OPTIONS
    )
    return Outcome(
        report, {"partners": partners.drop("employed", "tax_option", "option_category")}
    )
