"""Tests for the certificate jobs. All certificates, keys and passwords are synthetic test data."""

import base64
import hashlib
import re
import textwrap
from datetime import datetime, timedelta

import pytest
from py4j.protocol import Py4JJavaError

from rowferry.jobs.certificates import details, links, migration
from rowferry.jobs.certificates.migration import CERTIFICATES, KEYS
from rowferry.jobs.framework import load_expected_sql
from rowferry.plans.certificates import upgrade_certificates
from rowferry.sources.files import open_snapshot
from rowferry.sources.snapshot import Outcome
from rowferry.sources.target import Target
from tests.helpers import (
    to_multiset,
    collect_ordered_by_id,
    make_snapshot,
    load_into_duckdb,
    frame,
    rows,
    stored_plans,
    read_target,
)
from tests.operators.test_certificates import encode_pem, certificate

FINGERPRINT = "0123456789abcdef"
CERTIFICATE = f"CERT:{FINGERPRINT};".encode()
ENCRYPTED_KEY = f"KEY:{FINGERPRINT}:sesame;".encode()
MISMATCHED_KEY = b"KEY:ffffffffffffffff:;"


@pytest.fixture
def source():
    return make_snapshot(
        partners=[
            {
                "id": 1,
                "sign_cert": base64.b64encode(CERTIFICATE),
                "sign_key": ENCRYPTED_KEY,
                "key_password": "sesame",
            },
            {
                "id": 2,
                "sign_cert": CERTIFICATE + ENCRYPTED_KEY,
                "sign_key": ENCRYPTED_KEY,
                "key_password": "forgotten",
            },
            {"id": 3, "sign_cert": b"no certificate!"},
            {"id": 4, "sign_key": ENCRYPTED_KEY},
        ],
        attachments=[
            {
                "id": 1,
                "res_model": "edi_certificates",
                "res_field": "sign_cert",
                "res_id": 3,
                "db_datas": CERTIFICATE,
            }
        ],
        doc_files=[{"id": 1, "certificate_id": 3}, {"id": 2, "certificate_id": 1}],
    )


def test_only_decryptable_keys_are_linked_and_rerun_needs_no_source_payloads(
    spark, source, target
):
    migration.migrate_certificates(spark, source, target)
    assert rows(read_target(target)["certificates"], "name", "private_key_id") == [
        ("edi_certificates 3", None),
        ("partners 1", 1),
        ("partners 2", None),
    ]
    findings = rows(Target(spark, target).findings(), "record_id", "reason")
    assert findings == [
        (2, "key_unlinked"),
        (3, "certificate_invalid"),
        (4, "certificate_empty"),
        (4, "key_unlinked"),
    ]

    empty_payloads_df = source["attachments"].selectExpr(
        "* EXCEPT (db_datas)", "X'' AS db_datas"
    )
    migration.migrate_certificates(
        spark, source.replacing({"attachments": empty_payloads_df}), target
    )
    assert [entry.totals for entry in Target(spark, target).entries] == [
        {"created": 6, "already_migrated": 0, "failed": 2},
        {"created": 0, "already_migrated": 6, "failed": 2},
    ]


def test_documents_and_partners_are_linked_via_stored_crosswalk(spark, source, target):
    migration.migrate_certificates(spark, source, target)
    assert collect_ordered_by_id(
        links.relink_certificates(spark, source, target), "certificate_id"
    ) == [1, None]
    assert rows(links.link_partner_certificates(spark, source, target)) == [
        (1, 2, 1),
        (2, 3, 2),
        (4, None, 3),
    ]


def test_deleted_certificate_is_recreated_with_new_id(spark, source, target):
    def resume_migration():
        return rows(
            migration.resume_certificate_migration(spark, source, target),
            "outcome",
            "first_id",
            "final_id",
        )

    assert resume_migration() == [("created", None, 1)]
    Target(spark, target).commit(
        "deletion",
        Outcome(tables={"certificates": read_target(target)["certificates"].limit(0)}),
    )
    assert resume_migration() == [("recreated", 1, 2)]
    assert resume_migration() == [("already_migrated", 2, 2)]


def test_findings_do_not_leak_passwords_or_payloads(spark, source, target):
    links.pair_certificate_keys(spark, source, target)
    findings_df = Target(spark, target).findings()
    assert rows(findings_df, "record_id") == [(2,), (4,)]
    assert not any(
        secret in str(findings_df.collect())
        for secret in ("sesame", "forgotten", FINGERPRINT)
    )


def test_concurrent_writes_do_not_corrupt_in_memory_rows(spark, target):
    partners = [
        {
            "id": partner_id,
            "sign_cert": b"CERT:%016x;" % partner_id,
            "sign_key": b"KEY:%016x:;" % partner_id,
        }
        for partner_id in range(3000)
    ]
    assert (
        links.pair_certificate_keys(spark, make_snapshot(partners=partners), target)
        .where("linked")
        .count()
        == 3000
    )
    assert Target(spark, target).findings().isEmpty()


def test_marker_files_yield_bundled_keys_but_no_certificate_details(
    spark, source, target
):
    report_df = details.derive_certificate_details(spark, source, target)
    assert [row[1:] for row in rows(report_df)] == [
        (source_id, "loaded", "toy", *[None] * 6) for source_id in (3, 1, 2)
    ]
    assert rows(read_target(target)["bundled_keys"]) == [
        ("partners", 2, 0, ENCRYPTED_KEY, True)
    ]


def test_partners_are_linked_to_certificates_and_keys_with_matching_content(
    spark, damaged_tables, target
):
    partner_links = rows(links.link_partner_certificates(spark, damaged_tables, target))
    cert_hashes, key_hashes = (
        dict(rows(read_target(target)[name], "id", "sha1(content)"))
        for name in (CERTIFICATES, KEYS)
    )
    reference_report = load_into_duckdb(damaged_tables).sql(
        load_expected_sql(migration.migrate_certificates)
    )
    partners = reference_report.filter(
        "source_model = 'partners' AND coalesce(certificate_id, key_id) IS NOT NULL"
    )
    expected = (
        partners.order("source_id").select("source_id, cert_sha1, key_sha1").fetchall()
    )
    assert [
        (partner_id, cert_hashes.get(cert_id), key_hashes.get(key_id))
        for partner_id, cert_id, key_id in partner_links
    ] == expected


def pem_hash(label, content):
    lines = textwrap.fill(base64.b64encode(content).decode(), 64)
    return hashlib.sha1(
        f"-----BEGIN {label}-----\n{lines}\n-----END {label}-----\n".encode()
    ).hexdigest()


def read_with_java(java, content, password):
    """Parse a certificate file with the Java security APIs and return its status and details."""

    def decode_pem_block(label):
        match = re.search(
            rf"-----BEGIN {label}-----([^-]*)-----END {label}-----".encode(), content
        )
        return match and base64.b64decode(match[1])

    def load_pkcs12(candidate_password):
        keystore = java.security.KeyStore.getInstance("PKCS12")
        password_chars = java.io.CharArrayWriter()
        password_chars.write(candidate_password)
        keystore.load(
            java.io.ByteArrayInputStream(content), password_chars.toCharArray()
        )
        alias = keystore.aliases().nextElement()
        key = keystore.getKey(alias, password_chars.toCharArray())
        factory = java.security.KeyFactory.getInstance("Ed25519")
        key_spec = factory.getKeySpec(
            key, java.lang.Class.forName("java.security.spec.PKCS8EncodedKeySpec")
        )
        return keystore.getCertificate(alias).getEncoded(), key_spec.getEncoded()

    if not content:
        return "empty", *[None] * 7
    file_format = (
        "pkcs12"
        if content[4:7] == b"\x02\x01\x03"
        else "der" if content[0] == 0x30 else "pem"
    )
    try:
        cert_der, key_der = (
            (content, None)
            if file_format != "pem"
            else (
                decode_pem_block("CERTIFICATE") or b"",
                decode_pem_block("PRIVATE KEY"),
            )
        )
        if file_format == "pkcs12":
            try:
                cert_der, key_der = load_pkcs12(password or "")
            except Py4JJavaError:
                cert_der, key_der = load_pkcs12("")
        x509 = java.security.cert.CertificateFactory.getInstance("X.509")
        x509 = x509.generateCertificate(java.io.ByteArrayInputStream(cert_der))
    except Py4JJavaError as error:
        return (
            "locked" if "password" in error.java_exception.toString() else "invalid"
        ), *[None] * 7
    validity = x509.getNotBefore(), x509.getNotAfter()
    dates = (
        datetime(1970, 1, 1) + timedelta(milliseconds=java_date.getTime())
        for java_date in validity
    )
    subject = bytes(x509.getSubjectX500Principal().getEncoded()).partition(
        b"\x06\x03\x55\x04\x03"
    )[2]
    common_name = (
        subject[2 : 2 + subject[1]].decode(
            "utf-16-be" if subject[0] == 0x1E else "utf-8"
        )
        if subject
        else None
    )
    hashes = pem_hash("CERTIFICATE", cert_der), key_der and pem_hash(
        "PRIVATE KEY", key_der
    )
    return (
        "loaded",
        file_format,
        str(x509.getSerialNumber()),
        common_name,
        *dates,
        *hashes,
    )


def test_uploaded_file_details_match_java_parsers(spark, tables, target):
    files = (
        load_into_duckdb(tables)
        .sql("SELECT id, content, password FROM certificate_files")
        .fetchall()
    )
    expected = [
        (file_id, *read_with_java(spark._jvm.java, content, password))
        for file_id, content, password in files
    ]
    report_df = details.derive_certificate_details(spark, tables, target).where(
        "source_model = 'certificate_files'"
    )
    assert to_multiset(report_df.drop("source_model").collect()) == to_multiset(
        expected
    )
    assert {row[1] for row in expected} == {"loaded", "locked", "invalid", "empty"}

    outputs = {
        name: df.where("source_model = 'certificate_files'")
        for name, df in read_target(target).items()
    }
    expected_keys = [(row[0], row[-1]) for row in expected if row[-1]]
    assert to_multiset(
        rows(outputs["bundled_keys"], "source_id", "sha1(content)")
    ) == to_multiset(expected_keys)
    expected_details = [
        (file_id, content, row[-2])
        for (file_id, content, _), row in zip(files, expected)
        if row[1] == "loaded"
    ]
    assert to_multiset(
        rows(outputs["certificate_details"], "source_id", "content", "sha1(pem)")
    ) == to_multiset(expected_details)
    expected_findings = [
        (file_id, f"certificate_{status}", None)
        for file_id, status, *_ in expected
        if status != "loaded"
    ]
    assert to_multiset(
        rows(Target(spark, target).findings(), "record_id", "reason", "detail")
    ) == to_multiset(expected_findings)


@pytest.fixture
def with_embedded_key():
    """Build a snapshot with a partner whose key file is mismatched, plus named certificate and key attachments."""
    partner = {
        "id": 1,
        "name": "Ann",
        "company_id": 5,
        "tax_number": "T1",
        "key_password": "sesame",
    }
    attachment = {
        "res_model": "edi_certificates",
        "res_id": 8,
        "create_date": datetime(2024, 1, 2),
    }
    return make_snapshot(
        partners=[
            partner
            | {
                "sign_cert": CERTIFICATE + b" and " + ENCRYPTED_KEY,
                "sign_key": MISMATCHED_KEY,
            }
        ],
        attachments=[
            attachment
            | {
                "id": 1,
                "res_field": "sign_cert",
                "name": "site.crt",
                "db_datas": CERTIFICATE,
            },
            attachment
            | {
                "id": 2,
                "res_field": "sign_key",
                "name": "own.pem",
                "db_datas": ENCRYPTED_KEY,
                "company_id": 7,
            },
        ],
    )


def test_matching_embedded_key_is_stored_and_linked_instead_of_key_file(
    spark, with_embedded_key, target
):
    for _ in range(2):
        report_df = migration.migrate_certificates(spark, with_embedded_key, target)
        assert rows(report_df.where("source_id = 1"), "key_sha1", "key_id") == [
            (hashlib.sha1(ENCRYPTED_KEY).hexdigest(), 2)
        ]
        assert collect_ordered_by_id(
            read_target(target)["certificate_keys"], "content"
        ) == [ENCRYPTED_KEY, ENCRYPTED_KEY]
        assert collect_ordered_by_id(
            read_target(target)["certificates"], "private_key_id"
        ) == [None, 2]
    assert rows(links.link_partner_certificates(spark, with_embedded_key, target)) == [
        (1, 2, 2)
    ]
    assert rows(Target(spark, target).findings(), "record_id", "reason", "detail") == [
        (8, "key_unlinked", "kept")
    ]


def test_upgrade_stores_one_key_per_source_with_names_and_passthrough_columns(
    spark, with_embedded_key, target
):
    columns = (
        "company_id",
        "cert_name",
        "tax_number",
        "create_date",
        "key_name",
        "keeps_password",
        "linked",
    )
    for _ in range(2):
        assert rows(
            upgrade_certificates(spark, with_embedded_key, target), *columns
        ) == [
            (None, "site.crt", None, datetime(2024, 1, 2), "own.pem", False, False),
            (5, "Ann", "T1", None, "Ann.key", True, True),
        ]
        keys = rows(read_target(target)["certificate_keys"], "content", "password")
        assert keys == [(ENCRYPTED_KEY, None), (ENCRYPTED_KEY, "sesame")]
    custom_report_df = upgrade_certificates(
        spark, with_embedded_key, carried={"attachments": ["res_field"]}
    )
    assert "tax_number" not in custom_report_df.columns and rows(
        custom_report_df, "res_field"
    ) == [(None,), ("sign_cert",)]


def test_id_assignment_does_not_sort_binary_content(spark, small_tables):
    with stored_plans() as plans:
        migration.migrate_certificates(spark, small_tables)
    shuffle_inputs = re.findall(r"Exchange rangepartitioning.*\n(.*)", "\n".join(plans))
    assert len(shuffle_inputs) == 2 and not any(
        re.search(r"(\[|, | AS )content#\d+[,\]]", node) for node in shuffle_inputs
    )


@pytest.fixture(scope="module")
def bundle(spark, tables):
    """Return a decryptable PKCS#12 bundle from the snapshot, along with its password."""
    parsed_rows = details.add_certificate_details(
        open_snapshot(spark, tables)["certificate_files"]
    ).collect()
    return min(
        (row.content, row.password)
        for row in parsed_rows
        if row.content_format == "pkcs12" and row.password
    )


def test_truncated_uploads_fail_and_undecryptable_bundle_is_stored_and_reported(
    spark, bundle, target
):
    content, password = bundle
    valid_files = [encode_pem("CERTIFICATE", certificate()), content]
    truncated_files = [
        certificate()[:100],
        certificate()[:-1],
        encode_pem("CERTIFICATE", certificate()[:-3]),
        content[:-1],
        None,
    ]
    # The last file's MAC is deliberately corrupted, so verification fails with any password.
    files = [
        *valid_files,
        *truncated_files,
        content[:-20] + bytes([content[-20] ^ 1]) + content[-19:],
    ]
    source = make_snapshot(
        certificate_files=[
            (file_id, 1, None, payload, password)
            for file_id, payload in enumerate(files, 1)
        ]
    )
    outcomes = rows(
        details.migrate_certificate_files(spark, source, target), "file_id", "outcome"
    )
    assert [outcome for _, outcome in outcomes] == ["created"] * 2 + ["failed"] * 5 + [
        "created"
    ]
    assert collect_ordered_by_id(read_target(target)["certificates"], "password") == [
        None,
        password,
        password,
    ]
    findings = rows(Target(spark, target).findings(), "record_id", "reason")
    assert findings == [
        *((file_id, "certificate_invalid") for file_id in range(3, 8)),
        (8, "bundle_not_opened"),
    ]


def test_corrupted_bundles_never_raise(bundle):
    content, password = bundle
    corrupted_bundles = [
        (
            content[:offset] + bytes([content[offset] ^ 0x41]) + content[offset + 1 :],
            password,
        )
        for offset in range(len(content))
    ]
    parsed_rows = details.add_certificate_details(
        frame("content binary, password string", *corrupted_bundles)
    ).collect()
    assert (
        len(parsed_rows) == len(content)
        and sum(row.status == "loaded" for row in parsed_rows) < len(content) / 10
    )
