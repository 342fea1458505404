"""Migrate uploaded certificate files and extract the metadata that the new version derives from their content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    encode,
    ifnull,
    isnull,
    lit,
    posexplode,
    sha1,
    when,
)

from rowferry.functions.basics import case_when, is_empty
from rowferry.functions.signing import extract_private_key
from rowferry.jobs.certificates import migration
from rowferry.jobs.certificates.migration import (
    CERTIFICATES,
    CROSSWALK,
    SOURCE_KEY_COLUMNS,
)
from rowferry.jobs.framework import job
from rowferry.operators.bundles import decrypt_bundles
from rowferry.operators.certificates import (
    PEM_PLAIN_KEY,
    bundled_keys,
    detect_certificate_format,
    hex_to_decimal,
    from_pem,
    is_complete_der,
    read_certificates,
    to_pem,
)
from rowferry.operators.entities import SOURCE_KEY
from rowferry.operators.findings import as_findings
from rowferry.operators.joins import lookup
from rowferry.sources.scratch import materialize
from rowferry.sources.snapshot import Outcome, Snapshot

UPLOADS = "certificate_files"

# Schema of the fields extracted from an X.509 file.
DETAILS = {
    "serial_number": "string",
    "common_name": "string",
    "date_start": "timestamp_ntz",
    "date_end": "timestamp_ntz",
    "pem": "string",
    "key_pem": "string",
}


@job(UPLOADS)
def migrate_certificate_files(
    db: Snapshot, valid: str = "status IN ('loaded', 'locked')"
) -> Outcome:
    """Add the uploaded X.509 files and PKCS#12 bundles to `certificates`, with a crosswalk.

    A file is migrated if its `add_certificate_details` output meets the SQL condition `valid`. Other files, including
    truncated ones, are reported. A bundle that fails to decrypt is reported but stored, so its password can be fixed.
    """
    files = db[UPLOADS].selectExpr(
        f"'{UPLOADS}' AS source_model",
        "'content' AS source_field",
        "id AS source_id",
        "*",
    )
    validated = add_certificate_details(files).selectExpr(
        *SOURCE_KEY,
        f"ifnull(nullif(name, ''), '{UPLOADS} ' || id) AS name",
        "true AS active",
        "company_id",
        "IF(status = 'locked' OR content_format = 'pkcs12', password, NULL) AS password",
        f"IF({valid}, IF(status = 'locked', 'pkcs12', content_format), NULL) AS file_format",
        "status",
    )
    validated = materialize(validated)
    rows = validated.drop("status")
    table, crosswalk, outcomes = migration.consolidate(
        db, CERTIFICATES, rows, "file_format IS NOT NULL", files
    )
    results = outcomes.join(
        validated.select("source_id", "file_format", "status"), "source_id"
    )
    reason = case_when(
        [
            ("outcome = 'failed'", "certificate_invalid"),
            ("status = 'locked'", "bundle_not_opened"),
        ]
    )
    return Outcome(
        results.selectExpr(
            "source_id AS file_id", "outcome", "file_format", "id AS certificate_id"
        ),
        tables={CERTIFICATES: table, CROSSWALK: crosswalk},
        findings=as_findings(
            results.where(reason.isNotNull()), UPLOADS, reason, key="source_id"
        ),
        totals=migration.count_outcomes(outcomes),
    )


@job(*migration.migrate_certificates.needs)
def derive_certificate_details(db: Snapshot) -> Outcome:
    """Extract each certificate's format, serial number, subject, validity period and embedded keys.

    The report has one row per uploaded file and one per legacy certificate with a marker (format `toy`, null details).
    Rows with status `loaded` are written to `certificate_details` with their content, PEM text and migrated id, if any,
    and their keys are written to `bundled_keys`. All other rows are reported as findings.
    """
    legacy_sources = migration.get_signing_sources(db, {}).where(
        "cert_status = 'created'"
    )
    details = legacy_sources.select(
        *SOURCE_KEY_COLUMNS,
        F.expr("'loaded' AS status"),
        F.expr("'toy' AS content_format"),
        *(lit(None).cast(data_type).alias(name) for name, data_type in DETAILS.items()),
        F.expr("sign_cert AS content"),
    )
    if UPLOADS in db:
        uploads = add_certificate_details(db[UPLOADS]).selectExpr(
            f"'{UPLOADS}' AS source_model", "id AS source_id", "*"
        )
        details = details.union(uploads.select(*details.columns))
    details = materialize(details)

    loaded = details.where("status = 'loaded'").drop("status")
    if CROSSWALK in db:
        mappings = migration.get_crosswalk_mappings(db, CERTIFICATES).withColumnRenamed(
            "target_id", "certificate_id"
        )
        loaded = lookup(loaded, mappings, SOURCE_KEY_COLUMNS)
    key_texts = when(isnull("key_pem"), bundled_keys("content")).otherwise(
        array("key_pem")
    )
    keys = details.where("status = 'loaded'").select(
        *SOURCE_KEY_COLUMNS, posexplode(key_texts).alias("position", "text")
    )
    is_encrypted = ifnull(
        extract_private_key("content").lock != "", col("text").contains("ENCRYPTED")
    )
    keys = (
        keys.withColumn("content", encode("text", "ISO-8859-1"))
        .withColumn("locked", is_encrypted)
        .drop("text")
    )
    tables = {"certificate_details": loaded.drop("key_pem"), "bundled_keys": keys}

    hashes = [sha1("pem").alias("pem_sha1"), sha1("key_pem").alias("key_sha1")]
    failed = details.where("status != 'loaded'")
    return Outcome(
        details.select(
            *SOURCE_KEY_COLUMNS, "status", "content_format", *DETAILS, *hashes
        ).drop("pem", "key_pem"),
        tables={
            name: migration.with_current_source_models(db, table)
            for name, table in tables.items()
        },
        findings=as_findings(
            failed, UPLOADS, F.expr("'certificate_' || status"), key="source_id"
        ),
    )


def add_certificate_details(files: DataFrame) -> DataFrame:
    """Add `status`, `content_format` and the `DETAILS` columns to `files` (content, password, ...).

    The certificate is the entire file (`der`), its first block (`pem`), or the entry matching the bundle's key
    (`pkcs12`). The status is `loaded` for a complete certificate, even if expired; otherwise it is `empty`, `locked` or
    `invalid`, with null details. The serial number is decimal, and `key_pem` holds any embedded key, unencrypted.
    """
    with_format = files.withColumn(
        "content_format", detect_certificate_format("content")
    )
    bundle = when(
        F.expr("content_format = 'pkcs12'") & is_complete_der("content"), col("content")
    )
    decrypted = decrypt_bundles(with_format, bundle, "password").withColumns(
        {
            "_certificate": F.expr(
                "IF(bundle_key IS NULL, content, bundle_certificate)"
            ),
            "_key": ifnull("bundle_key", from_pem("content", PEM_PLAIN_KEY)),
        }
    )
    is_loaded = F.expr("valid_from IS NOT NULL AND valid_until IS NOT NULL")
    status = case_when(
        [
            (is_empty("content"), "empty"),
            ("bundle_locked", "locked"),
            (is_loaded, "loaded"),
        ],
        "invalid",
    )
    detail_exprs = {
        "content_format": col("content_format"),
        "serial_number": hex_to_decimal("serial_number"),
        "common_name": col("subject"),
        "date_start": col("valid_from"),
        "date_end": col("valid_until"),
        "pem": to_pem("der", "CERTIFICATE"),
        "key_pem": when(is_complete_der("_key"), to_pem("_key", "PRIVATE KEY")),
    }
    detail_columns = (
        when(is_loaded, expr).alias(name) for name, expr in detail_exprs.items()
    )
    return read_certificates(decrypted, "_certificate").select(
        *files.columns, status.alias("status"), *detail_columns
    )
