"""All certificates and keys in this module are synthetic test data; none is signed or usable."""

import base64
import random
from datetime import datetime

from rowferry.operators.certificates import bundled_keys, read_certificates
from tests.helpers import frame, rows

DETAIL_COLUMNS = ["format", "serial_number", "subject", "valid_from", "valid_until"]


def encode_der_element(tag, *parts):
    body = b"".join(parts)
    length = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + length + body


def name(common_name):
    def encode_attribute(oid_suffix, value):
        return encode_der_element(
            0x31,
            encode_der_element(
                0x30,
                encode_der_element(0x06, b"\x55\x04", oid_suffix),
                encode_der_element(0x0C, value.encode()),
            ),
        )

    return encode_der_element(
        0x30,
        encode_attribute(b"\x0a", "Example " * 20),
        encode_attribute(b"\x03", common_name),
    )


def certificate(version=b"\xa0\x03\x02\x01\x02", signature_size=64):
    serial = encode_der_element(0x02, b"\x00\xbe\xef")
    validity = encode_der_element(
        0x30,
        encode_der_element(0x17, b"991231235959Z"),
        encode_der_element(0x18, b"20510102030405Z"),
    )
    tbs_certificate = encode_der_element(
        0x30,
        version,
        serial,
        encode_der_element(0x30),
        name("Issuer"),
        validity,
        name("Zoë"),
    )
    return encode_der_element(
        0x30,
        tbs_certificate,
        encode_der_element(0x30),
        encode_der_element(0x03, bytes(signature_size)),
    )


def encode_pem(label, content):
    return f"-----BEGIN {label}-----\n{base64.encodebytes(content).decode()}-----END {label}-----".encode()


def collect_certificate_details(*contents):
    files_df = frame("id int, content binary", *enumerate(contents))
    return [
        row[1:]
        for row in rows(read_certificates(files_df, "content"), "id", *DETAIL_COLUMNS)
    ]


def test_parses_x509_der_and_pem_with_optional_version():
    expected_fields = (
        "beef",
        "Zoë",
        datetime(1999, 12, 31, 23, 59, 59),
        datetime(2051, 1, 2, 3, 4, 5),
    )
    pem = b"notes\n" + encode_pem("CERTIFICATE", certificate())
    actual = collect_certificate_details(certificate(), certificate(version=b""), pem)
    assert actual == [
        ("der", *expected_fields),
        ("der", *expected_fields),
        ("pem", *expected_fields),
    ]


def test_parses_pem_with_any_base64_padding():
    pem_files = [
        encode_pem("CERTIFICATE", certificate(signature_size=size))
        for size in (64, 65, 66)
    ]
    assert [serial for _, serial, *_ in collect_certificate_details(*pem_files)] == [
        "beef"
    ] * 3


def test_non_x509_files_return_partial_details():
    pkcs12_container = encode_der_element(
        0x30, encode_der_element(0x02, b"\x03"), bytes(200)
    )
    assert collect_certificate_details(
        b"\xffCERT:0123456789abcdef;", pkcs12_container, b"", None
    ) == [
        ("marker", "0123456789abcdef", None, None, None),
        ("pkcs12", None, None, None, None),
        ("unknown", None, None, None, None),
        ("unknown", None, None, None, None),
    ]


def test_corrupted_files_never_raise():
    original, rng = certificate(), random.Random(1)
    truncated = [original[:end] for end in range(len(original))]
    mutated = [
        original[:offset] + rng.randbytes(1) + original[offset + 1 :]
        for offset in range(len(original))
    ]
    assert len(collect_certificate_details(*truncated, *mutated)) == 2 * len(original)


def test_extracts_bundled_keys_in_order():
    keys = [
        encode_pem("RSA PRIVATE KEY", b"one"),
        b"KEY:0123456789abcdef:lock;",
        encode_pem("PRIVATE KEY", b"two"),
    ]
    bundle_df = frame(
        "content binary",
        (b"\n".join([encode_pem("CERTIFICATE", certificate()), *keys]),),
    )
    assert bundle_df.select(bundled_keys("content")).first()[0] == [
        key.decode() for key in keys
    ]


def test_decodes_bmpstring_subject():
    bmpstring_cert = certificate().replace(
        encode_der_element(0x0C, "Zoë".encode()),
        encode_der_element(0x1E, "Жë".encode("utf-16-be")),
    )
    malformed_cert = bmpstring_cert.replace("Жë".encode("utf-16-be"), b"\xd8\x00\x00A")
    assert [
        subject
        for _, _, subject, *_ in collect_certificate_details(
            bmpstring_cert, malformed_cert
        )
    ] == ["Жë", None]
