"""Jobs that merge deduction types into input types."""

from __future__ import annotations

from pyspark.sql.functions import expr

from rowferry.functions.basics import case_when
from rowferry.functions.translations import get_translated_text
from rowferry.jobs.framework import job
from rowferry.jobs.tables import replace_setup_records, get_setup_records
from rowferry.operators.entities import merge_dimension
from rowferry.operators.remapping import remap_by_natural_key
from rowferry.sources.snapshot import Outcome, Snapshot


@job("setup_records", once=True)
def merge_deduction_types(db: Snapshot) -> Outcome:
    """Upsert legacy deduction types into the input types by code, enabling each for deductions."""
    deduction_types = get_setup_records(db, "deduction_type").select(
        "id",
        "code",
        get_translated_text("name").alias("name"),
        "country",
        "open_ended",
        expr("true AS active"),
    )
    merged = merge_dimension(
        get_setup_records(db, "input_type"),
        deduction_types,
        "code",
        "enabled",
        "open_ended",
        db["setup_records"].select("id"),
    )
    return Outcome(
        merged.select("origin_id", "id", "code", "action", "enabled", "open_ended"),
        tables={
            "setup_records": replace_setup_records(
                db, "input_type", merged.drop("origin_id", "action")
            )
        },
    )


@job("payslip_lines", "setup_records", preview=True)
def remap_deductions_by_code(db: Snapshot) -> Outcome:
    """Remap deduction lines to the input type with the same code as their legacy deduction type.

    Before `merge_deduction_types` has run, lines whose input type does not exist yet are reported as `new_type`.
    After it has run, those lines are linked too.
    """
    lines = remap_by_natural_key(
        db["payslip_lines"],
        "deduction_type_id",
        get_setup_records(db, "deduction_type"),
        get_setup_records(db, "input_type"),
        "code",
        "input_type_id",
        mark="matched",
        awaited="new_type_origin_id",
    )
    outcome = case_when(
        [
            ("matched", "matched"),
            ("input_type_id IS NOT NULL", "kept"),
            ("deduction_type_id IS NULL", "none"),
            ("new_type_origin_id IS NOT NULL", "new_type"),
        ],
        "unresolved",
    )
    report = lines.select(
        "id", outcome.alias("outcome"), "input_type_id", "new_type_origin_id"
    )
    return Outcome(
        report, {"payslip_lines": lines.drop("matched", "new_type_origin_id")}
    )
