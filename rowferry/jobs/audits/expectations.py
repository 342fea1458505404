"""Capture a baseline of user-visible values before the upgrade and validate the upgraded database against it.

Each expected value is read from the source tables, and each actual value by following references in the target tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    concat_ws,
    expr,
    lit,
    map_entries,
    map_filter,
    sha1,
    transform,
    transform_values,
)
from pyspark.sql.types import StringType, StructType

from rowferry.functions.payloads import null_if_empty
from rowferry.jobs.certificates.migration import CERTIFICATES, SIGNING_MODEL
from rowferry.jobs.documents.folders import get_folder_name
from rowferry.jobs.framework import job
from rowferry.jobs.properties.conversion import get_map_columns
from rowferry.operators.checks import EXPECTATIONS, Check, record_expectations
from rowferry.operators.fields import get_convertible_rows
from rowferry.operators.joins import lookup
from rowferry.operators.payloads import get_latest_attachments
from rowferry.operators.properties import (
    SLOT_BY_TYPE_SQL,
    aggregate_by_tenant,
    get_field_rows,
    build_tenant_map,
    tenant_ids,
)
from rowferry.sources.scratch import materialize
from rowferry.sources.snapshot import Outcome, Snapshot

CARRIER_FIELD = "carrier_account"


@job(
    "doc_files",
    "folders",
    "attachments",
    "partners",
    "property_values",
    "companies",
    "payslip_lines",
    once=True,
)
def record_old_values(db: Snapshot) -> Outcome:
    """Write the pre-upgrade baseline to the `expectations` table and report the row count per key.

    The baseline covers each file's folder name and certificate SHA-1, each partner's carrier accounts by company, and
    each payslip's total. Null values are not recorded.
    """
    files = db["doc_files"].selectExpr(
        "id AS subject_id", "folder_id", "certificate_id"
    )
    signing_attachments = db["attachments"].where(col("res_model") == SIGNING_MODEL)
    latest_certificates = get_latest_attachments(
        signing_attachments, ["sign_cert"], ["db_datas"]
    )
    hashes = latest_certificates.select(
        "res_id", sha1(null_if_empty("sign_cert.db_datas")).alias("value")
    )
    values_by_key = {
        "file_folder": lookup(
            files,
            db["folders"].select("id", get_folder_name().alias("value")),
            {"id": "folder_id"},
        ),
        "file_certificate": lookup(
            files.where("certificate_id IS NOT NULL"),
            hashes,
            {"res_id": "certificate_id"},
        ),
        "carrier": _get_source_carriers(db),
        "slip_total": _sum_payslip_amounts(db).withColumnRenamed("actual", "value"),
    }
    baseline = materialize(record_expectations(values_by_key))
    return Outcome(
        baseline.groupBy("key").agg(expr("count(*) AS recorded")),
        {EXPECTATIONS: baseline},
    )


def _get_source_carriers(db: Snapshot) -> DataFrame:
    partners = db["partners"].selectExpr("'partners' AS model", "id")
    carrier_rows = get_convertible_rows(
        get_field_rows(db["property_values"], "partners", CARRIER_FIELD), partners
    )
    text_values = carrier_rows.withColumn(
        "value", expr(f"IF({SLOT_BY_TYPE_SQL} = 'text_value', value_text, NULL)")
    )
    company_map = build_tenant_map(
        col("own"), col("shared"), tenant_ids(db["companies"])
    )
    return (
        aggregate_by_tenant(text_values, ["record_id"])
        .select("record_id", _format_company_values(company_map))
        .toDF("subject_id", "value")
    )


def _get_target_carriers(db: Snapshot) -> DataFrame:
    partners = db["partners"]
    map_columns = get_map_columns(db).get("partners", {})
    company_map = lit(None).cast("map<bigint,string>")
    for name in (
        name for name, field in map_columns.items() if field.field == CARRIER_FIELD
    ):
        value_type = partners.schema[name].dataType.valueType
        if value_type == StringType():
            company_map = col(name)
        elif isinstance(value_type, StructType) and "text_value" in value_type.names:
            company_map = transform_values(name, lambda _, slots: slots["text_value"])
    return partners.select("id", _format_company_values(company_map)).toDF(
        "subject_id", "actual"
    )


def _format_company_values(company_map: Column) -> Column:
    """Format non-null map values as comma-separated `<company id>=<text>` pairs sorted by id, or null if none."""
    entries = array_sort(
        map_entries(map_filter(company_map, lambda _, text: text.isNotNull()))
    )
    pairs = transform(
        entries, lambda entry: concat_ws("=", entry["key"], entry["value"])
    )
    return null_if_empty(array_join(pairs, ","))


def _sum_payslip_amounts(db: Snapshot) -> DataFrame:
    return (
        db["payslip_lines"]
        .groupBy(expr("slip_id AS subject_id"))
        .agg(expr("string(sum(amount)) AS actual"))
    )


def _join_target_files(
    db: Snapshot, join_key: str, lookup_df: DataFrame, where: str | None = None
) -> DataFrame:
    files = (
        db["doc_files"]
        .where("origin = 'file'")
        .selectExpr("origin_id AS subject_id", join_key)
    )
    return lookup(files, lookup_df, {"id": join_key}, where=where).drop(join_key)


def _get_target_folder_names(db: Snapshot) -> DataFrame:
    return _join_target_files(
        db, "folder_id", db["doc_files"].selectExpr("id", "name AS actual")
    )


def _get_target_certificates(db: Snapshot) -> DataFrame:
    hashes = db[CERTIFICATES].select(
        "id", sha1(null_if_empty("content")).alias("actual")
    )
    return _join_target_files(
        db, "certificate_id", hashes, "certificate_id IS NOT NULL"
    )


def _build_unchanged_check(
    key: str,
    get_actual: Callable[[Snapshot], DataFrame],
    module: str,
    *required_inputs: str,
) -> Check:
    return Check(
        key,
        get_actual,
        "actual = expected",
        modules=[module],
        needs=required_inputs,
        expects=key,
    )


RECORDED_CHECKS = (
    _build_unchanged_check(
        "file_folder", _get_target_folder_names, "documents", "doc_files.origin_id"
    ),
    _build_unchanged_check(
        "file_certificate",
        _get_target_certificates,
        "documents",
        "doc_files.origin_id",
        CERTIFICATES,
    ),
    _build_unchanged_check("carrier", _get_target_carriers, "base", "partners"),
    _build_unchanged_check(
        "slip_total", _sum_payslip_amounts, "payroll", "payslip_lines.amount"
    ),
)
