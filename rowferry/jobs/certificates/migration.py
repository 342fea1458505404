"""Certificates and keys move from inline columns and attachments into two common tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    ifnull,
    lit,
    octet_length,
    sha1,
    when,
)

from rowferry.frames import union_all
from rowferry.functions.basics import case_when, is_empty
from rowferry.functions.payloads import null_if_empty
from rowferry.functions.signing import (
    extract_certificate_fingerprint,
    extract_private_key,
)
from rowferry.jobs.framework import job
from rowferry.jobs.tables import with_model_names
from rowferry.operators.entities import (
    SOURCE_KEY,
    ConsolidationResult,
    migrate_with_crosswalk,
)
from rowferry.operators.findings import as_findings
from rowferry.operators.joins import lookup
from rowferry.operators.payloads import (
    Candidate,
    get_latest_attachments,
    match_by_fingerprint,
    resolve_payload,
)
from rowferry.operators.schema import tag_model_columns
from rowferry.sources.scratch import materialize
from rowferry.sources.snapshot import Outcome, Snapshot

CERTIFICATES = "certificates"
KEYS = "certificate_keys"
CROSSWALK = "certificate_crosswalk"

FIELDS = ["sign_cert", "sign_key"]
SOURCE_KEY_COLUMNS = ["source_model", "source_id"]

# The old model that signed documents point at. Its records are known only through their attachments.
SIGNING_MODEL = "edi_certificates"

# Per source table, the further columns that its certificates take along.
PASSTHROUGH_COLUMNS = {"partners": ("tax_number",), "attachments": ("create_date",)}


@job("partners.sign_cert", "partners.sign_key", "attachments")
def migrate_certificates(
    db: Snapshot, carried: Mapping[str, Sequence[str]] = PASSTHROUGH_COLUMNS
) -> Outcome:
    """Consolidate all signing files into `certificates` and `certificate_keys`, with a crosswalk.

    Each certificate is linked to the key that `choose_keys` finds for it, and takes along the `carried` columns of
    its source. A source with a key file gets exactly one key: that file, or the key inside the certificate where that
    wins. Empty and invalid sources and unlinked keys are reported and stop nothing. A second run creates nothing.
    """
    sources = materialize(get_signing_sources(db, carried))
    keys = _consolidate_keys(db, sources)
    extras = list(dict.fromkeys(name for names in carried.values() for name in names))
    with_keys = db.replacing({KEYS: keys.table, CROSSWALK: keys.crosswalk})
    certificates = _consolidate_certificates(with_keys, sources, extras)

    numbered = lookup(
        sources,
        certificates.outcomes.selectExpr(*SOURCE_KEY_COLUMNS, "id AS certificate_id"),
        SOURCE_KEY_COLUMNS,
    )
    report = lookup(
        numbered,
        keys.outcomes.selectExpr(*SOURCE_KEY_COLUMNS, "id AS key_id"),
        SOURCE_KEY_COLUMNS,
    ).select(
        *SOURCE_KEY_COLUMNS,
        "name",
        "active",
        "cert_status",
        "cert_sha1",
        "key_sha1",
        "certificate_id",
        "key_id",
    )
    failed = numbered.where("certificate_id IS NULL")
    unlinked = sources.where("key_sha1 IS NOT NULL AND NOT linked")
    findings = [
        as_findings(
            failed,
            col("source_model"),
            expr("'certificate_' || cert_status"),
            key="source_id",
        ),
        as_findings(
            unlinked, col("source_model"), "key_unlinked", "origin", key="source_id"
        ),
    ]
    return Outcome(
        report,
        tables={
            CERTIFICATES: certificates.table,
            KEYS: keys.table,
            CROSSWALK: certificates.crosswalk,
        },
        findings=union_all(findings),
        totals=count_outcomes(
            certificates.outcomes.union(keys.outcomes.where("outcome != 'failed'"))
        ),
    )


@job("attachments")
def resume_certificate_migration(db: Snapshot, model: str = SIGNING_MODEL) -> Outcome:
    """Migrate one model's certificates, going on from the crosswalk if there is one.

    Live mappings are skipped without regard to their old bytes, stale ones are replaced, and the rest is created.
    The report gives each source's id before (`first_id`) and after this run (`final_id`).
    """
    attachments = db["attachments"].where(
        (col("res_model") == model) & (col("res_field") == "sign_cert")
    )
    extras = PASSTHROUGH_COLUMNS["attachments"]
    sources = materialize(
        _prepare_sources(_get_attachment_sources(attachments, extras))
    )
    table, crosswalk, outcomes = _consolidate_certificates(db, sources, extras)
    hashed = lookup(
        outcomes, table.selectExpr("id", "sha1(content) AS cert_sha1"), "id"
    )
    return Outcome(
        hashed.selectExpr(
            "source_id",
            "outcome",
            "cert_sha1",
            "previous_id AS first_id",
            "id AS final_id",
        ),
        tables={CERTIFICATES: table, CROSSWALK: crosswalk},
        findings=as_findings(
            outcomes.where("outcome = 'failed'"),
            model,
            "certificate_not_migrated",
            key="source_id",
        ),
    )


def get_signing_sources(
    db: Snapshot, carried: Mapping[str, Sequence[str]]
) -> DataFrame:
    """One row per old record with signing files: its decoded certificate, the status of that, and its chosen key."""
    attached = _get_attachment_sources(
        db["attachments"].where("res_model != 'partners'"),
        carried.get("attachments", ()),
    )
    chosen = select_matching_keys(
        _prepare_sources(
            union_all([_get_inline_sources(db, carried.get("partners", ())), attached])
        )
    )
    is_embedded = expr("origin = 'embedded' AND sign_key IS NOT NULL")
    key = when(
        is_embedded, extract_private_key("sign_cert").marker.cast("binary")
    ).otherwise(col("sign_key"))
    return chosen.withColumn("sign_key", key).withColumn("key_sha1", sha1("sign_key"))


def select_matching_keys(files: DataFrame) -> DataFrame:
    """Choose for the bytes in `sign_cert` the key that opens and fits them: that in `sign_key`, else an embedded one.

    Adds the winner's `origin` and `key_fingerprint`, whether it is `linked`, and whether it `keeps_password`. If
    neither serves, the key file is `kept` with its password, so that the password can be corrected later.
    """
    keys = {
        "file": extract_private_key("sign_key"),
        "embedded": extract_private_key("sign_cert"),
    }
    candidates = [
        Candidate(origin, key.opens_with("key_password"), key.fingerprint)
        for origin, key in keys.items()
    ]
    paired = match_by_fingerprint(
        files, extract_certificate_fingerprint("sign_cert"), candidates
    )
    lock = case_when(
        [(col("origin") == origin, key.lock) for origin, key in keys.items()],
        col("key_password"),
    )
    chosen = paired.withColumns(
        {"origin": expr("ifnull(origin, 'kept')"), "keeps_password": ~is_empty(lock)}
    )
    return chosen.withColumnRenamed("fingerprint", "key_fingerprint")


def get_crosswalk_mappings(db: Snapshot, table: str) -> DataFrame:
    """Each old record's certificate or chosen key, as (source_model, source_id, target_id)."""
    return (
        load_crosswalk(db)
        .where(col("target_model") == table)
        .select(*SOURCE_KEY_COLUMNS, "target_id")
    )


def load_crosswalk(db: Snapshot) -> DataFrame | None:
    """The crosswalk, if there is one, with its source models under the names by which the jobs know them."""
    return (
        with_model_names(db, db[CROSSWALK], "source_model", old=True)
        if CROSSWALK in db
        else None
    )


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    return outcomes.selectExpr(
        "count_if(outcome IN ('created', 'recreated')) AS created",
        "count_if(outcome = 'already_migrated') AS already_migrated",
        "count_if(outcome = 'failed') AS failed",
    )


def _get_inline_sources(db: Snapshot, extras: Sequence[str]) -> DataFrame:
    holders = db["partners"].where("sign_cert IS NOT NULL OR sign_key IS NOT NULL")
    owner = ["'partners' AS source_model", "id AS source_id"]
    decoded = resolve_payload(holders, FIELDS, db["attachments"], "partners")
    return decoded.selectExpr(
        *owner, "name", "active", "company_id", *FIELDS, "key_password", *extras
    )


def _get_attachment_sources(attachments: DataFrame, extras: Sequence[str]) -> DataFrame:
    return get_latest_attachments(
        attachments, FIELDS, ["name", "company_id", "db_datas", *extras]
    ).select(
        expr("res_model AS source_model"),
        expr("res_id AS source_id"),
        "sign_cert.name",
        expr("sign_key.name AS key_name"),
        expr("true AS active"),
        expr(
            "IF(sign_cert IS NULL, sign_key.company_id, sign_cert.company_id) AS company_id"
        ),
        *(null_if_empty(f"{field}.db_datas").alias(field) for field in FIELDS),
        expr("CAST(NULL AS string) AS key_password"),
        *(f"sign_cert.{name}" for name in extras),
    )


def _prepare_sources(sources: DataFrame) -> DataFrame:
    """Sources with their defaults and what derives from their bytes."""
    name = ifnull(null_if_empty("name"), expr("source_model || ' ' || source_id"))
    status = case_when(
        [("sign_cert IS NULL", "empty"), ("cert_fingerprint IS NULL", "invalid")],
        "created",
    )
    derived = {
        "name": name,
        "key_name": ifnull(null_if_empty("key_name"), concat(name, lit(".key"))),
        "active": expr("active IS NOT FALSE"),
        "cert_status": status,
        "cert_sha1": expr("IF(cert_fingerprint IS NULL, NULL, sha1(sign_cert))"),
    }
    return sources.withColumn(
        "cert_fingerprint", extract_certificate_fingerprint("sign_cert")
    ).withColumns(derived)


def _consolidate_keys(db: Snapshot, sources: DataFrame) -> ConsolidationResult:
    """Even a key that does not open is stored. Only one that opens gets a `fingerprint`."""
    key = extract_private_key("content")
    described = [
        "key_name AS name",
        "company_id",
        "key_password",
        "IF(keeps_password, key_password, NULL) AS password",
    ]
    rows = sources.selectExpr(
        *SOURCE_KEY_COLUMNS,
        "'sign_key' AS source_field",
        *described,
        "sign_key AS content",
    )
    fingerprint = when(key.opens_with("key_password"), key.fingerprint)
    rows = rows.withColumns(
        {"fingerprint": fingerprint, "file_size": octet_length("content")}
    ).drop("key_password")
    return consolidate(db, KEYS, rows, "file_size IS NOT NULL")


def _consolidate_certificates(
    db: Snapshot, sources: DataFrame, extras: Sequence[str]
) -> ConsolidationResult:
    """A certificate is linked to the key of its source that has its fingerprint, whichever run stored that."""
    described = [
        "name",
        "active",
        "company_id",
        *extras,
        "cert_fingerprint AS fingerprint",
    ]
    rows = sources.selectExpr(
        *SOURCE_KEY_COLUMNS,
        "'sign_cert' AS source_field",
        *described,
        "sign_cert AS content",
    )
    linked = rows.drop("content").withColumn("private_key_id", lit(None).cast("bigint"))
    if KEYS in db:
        keys = get_crosswalk_mappings(db, KEYS).join(
            db[KEYS].selectExpr("id AS target_id", "fingerprint"), "target_id"
        )
        fitting = keys.groupBy(*SOURCE_KEY_COLUMNS, "fingerprint").agg(
            F.min("target_id").alias("private_key_id")
        )
        linked = lookup(
            rows.drop("content"), fitting, [*SOURCE_KEY_COLUMNS, "fingerprint"]
        )
    return consolidate(db, CERTIFICATES, linked, "fingerprint IS NOT NULL", rows)


def consolidate(
    db: Snapshot,
    table: str,
    rows: DataFrame,
    valid: str,
    files: DataFrame | None = None,
) -> ConsolidationResult:
    """Add the `valid` rows to the certificate or key table. Their `content`, or that in `files`, is moved only once."""
    payloads = (rows if files is None else files).select(*SOURCE_KEY, "content")
    result = migrate_with_crosswalk(
        rows.drop("content"), valid, table, db.get(table), load_crosswalk(db), payloads
    )
    return result._replace(crosswalk=with_current_source_models(db, result.crosswalk))


def with_current_source_models(db: Snapshot, rows: DataFrame) -> DataFrame:
    """`rows` as they are stored: with each `source_model` under its present name, and marked for later renames."""
    return tag_model_columns(
        with_model_names(db, rows, "source_model"), ["source_model"]
    )
