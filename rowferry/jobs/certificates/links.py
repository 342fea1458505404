"""Link certificates to their signed documents, owners and private keys."""

from __future__ import annotations

from pyspark.sql.functions import col, expr

from rowferry.functions.basics import case_when
from rowferry.functions.payloads import decode_payload
from rowferry.jobs.certificates import migration
from rowferry.jobs.certificates.migration import (
    CERTIFICATES,
    CROSSWALK,
    FIELDS,
    KEYS,
    SIGNING_MODEL,
    get_crosswalk_mappings,
)
from rowferry.jobs.documents.folders import get_legacy_files
from rowferry.jobs.framework import job
from rowferry.operators.backfill import backfill_from_parent
from rowferry.operators.findings import as_findings
from rowferry.operators.joins import lookup, matching
from rowferry.operators.remapping import remap_foreign_key
from rowferry.operators.schema import old_value
from rowferry.sources.scratch import materialize
from rowferry.sources.snapshot import Outcome, Snapshot


@job("doc_files.certificate_id", "attachments")
def relink_certificates(db: Snapshot) -> Outcome:
    """Remap signed documents to the migrated certificates, migrating the certificates first if needed.

    The old foreign key is preserved in a legacy column. Documents whose certificate was not migrated are unlinked and
    reported.
    """
    migrated_tables = (
        {}
        if CROSSWALK in db
        else migration.resume_certificate_migration.transform(db).tables
    )
    db = db.replacing(migrated_tables)
    mappings = get_crosswalk_mappings(db, CERTIFICATES).where(
        col("source_model") == SIGNING_MODEL
    )
    hashes = db[CERTIFICATES].selectExpr(
        "id AS target_id", "sha1(content) AS cert_sha1"
    )
    valid_mappings = materialize(mappings.join(hashes, "target_id"))

    old_links = get_legacy_files(db).select(
        "id", old_value(db["doc_files"], "certificate_id").alias("legacy_id")
    )
    outcome = case_when(
        [("legacy_id IS NULL", "none"), ("target_id IS NULL", "unmapped")], "relinked"
    )
    report = lookup(
        old_links,
        valid_mappings,
        {"source_id": "legacy_id"},
        where="legacy_id IS NOT NULL",
    ).select(
        "id",
        "legacy_id",
        outcome.alias("outcome"),
        expr("target_id AS certificate_id"),
        "cert_sha1",
    )
    unmapped = report.where("outcome = 'unmapped'")
    return Outcome(
        report,
        tables={
            **migrated_tables,
            "doc_files": remap_foreign_key(
                db["doc_files"], "certificate_id", valid_mappings
            ),
        },
        findings=as_findings(
            unmapped, "doc_files", "certificate_unmapped", "'certificate ' || legacy_id"
        ),
    )


@job(*migration.migrate_certificates.needs)
def link_partner_certificates(db: Snapshot) -> Outcome:
    """Link each partner to its certificate and selected key, migrating them first if needed."""
    migrated_tables = (
        {} if KEYS in db else migration.migrate_certificates.transform(db).tables
    )
    db = db.replacing(migrated_tables)
    partners = db["partners"]
    for column, table in (("certificate_id", CERTIFICATES), ("key_id", KEYS)):
        mappings = (
            get_crosswalk_mappings(db, table)
            .where("source_model = 'partners'")
            .withColumnRenamed("source_id", "id")
        )
        valid_mappings = matching(mappings, db[table], {"id": "target_id"})
        partners = backfill_from_parent(
            partners, valid_mappings, "id", {column: "target_id"}
        )
    linked_partners = partners.where("certificate_id IS NOT NULL OR key_id IS NOT NULL")
    report = linked_partners.selectExpr("id AS partner_id", "certificate_id", "key_id")
    return Outcome(report, {**migrated_tables, "partners": partners})


@job("partners.sign_cert", "partners.sign_key", preview=True)
def pair_certificate_keys(db: Snapshot) -> Outcome:
    """Preview which private key `migrate_certificates` stores and links for each partner's certificate.

    The separate key file takes precedence over a key embedded in the certificate. If neither matches, the key file is
    `kept`, so that its password can be corrected later. Unlinked keys are reported without passwords or key content.
    """
    partners = db["partners"].where("sign_key IS NOT NULL")
    files = partners.withColumns(
        {field: decode_payload(field) for field in FIELDS}
    ).where("sign_key IS NOT NULL")
    report = migration.select_matching_keys(files).selectExpr(
        "id AS partner_id",
        "origin",
        "linked",
        "key_fingerprint AS fingerprint",
        "keeps_password",
    )
    unlinked = report.where("NOT linked")
    return Outcome(
        report,
        findings=as_findings(
            unlinked, "partners", "key_unlinked", "origin", key="partner_id"
        ),
    )
