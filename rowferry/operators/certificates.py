"""Parse certificate metadata using only native Spark expressions.

Supports X.509 (RFC 5280) in DER and PEM encodings. PKCS#12 containers are detected here and unpacked by
`rowferry.operators.bundles`. Signatures are not verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    base64,
    col,
    concat,
    encode,
    expr,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    when,
)

from rowferry.functions.basics import Expression, as_column, case_when
from rowferry.functions.payloads import bytes_to_text, decode_payload
from rowferry.functions.signing import (
    CERTIFICATE_MARKER,
    KEY_MARKER,
    extract_certificate_fingerprint,
)

PEM_CERTIFICATE = (
    r"-----BEGIN CERTIFICATE-----([A-Za-z0-9+/=\s]++)-----END CERTIFICATE-----"
)
PEM_PLAIN_KEY = (
    r"-----BEGIN PRIVATE KEY-----([A-Za-z0-9+/=\s]++)-----END PRIVATE KEY-----"
)
PEM_KEY = r"(?s)-----BEGIN ((?:[A-Z]+ )?PRIVATE KEY)-----.*?-----END \1-----"

# Regexes over DER decoded as one character per byte: a SEQUENCE header and the common name OID.
_SEQUENCE = r"\x30(?:[\x00-\x80]|\x81.|\x82..|\x83...)"
_COMMON_NAME = r"\x06\x03\x55\x04\x03"


def bundled_keys(content: str) -> Column:
    """Extract the private keys in a file as an array of strings."""
    return regexp_extract_all(bytes_to_text(content), lit(f"{PEM_KEY}|{KEY_MARKER}"), 0)


def from_pem(content: Expression, block_pattern: str) -> Column:
    """Decode the first complete PEM block matching `block_pattern`, ignoring line breaks. Null if none matches."""
    return decode_payload(
        regexp_extract(bytes_to_text(content), block_pattern, 1).cast("binary")
    )


def to_pem(der_bytes: Expression, label: str) -> Column:
    """Encode DER bytes as PEM text, wrapped at 64 characters with a line feed after every line."""
    lines = regexp_replace(
        regexp_replace(base64(as_column(der_bytes)), r"\s", ""), ".{1,64}", "$0\n"
    )
    return concat(
        lit(f"-----BEGIN {label}-----\n"), lines, lit(f"-----END {label}-----\n")
    )


def hex_to_decimal(hexadecimal: str) -> Column:
    """Convert up to 54 hex digits to a decimal string, using high and low parts to avoid decimal overflow."""
    low = "(n.low * 16 + int(conv(digit, 16, 10)))"
    base = f"{10**30}BD"
    struct_sql = "named_struct('high', CAST({} AS decimal(38)), 'low', CAST({} AS decimal(30)))".format
    return expr(
        f"""IF(length({hexadecimal}) > 54, NULL, aggregate(split({hexadecimal}, ''), {struct_sql(0, 0)},
            (n, digit) -> {struct_sql(f"n.high * 16 + {low} div {base}", f"{low} % {base}")},
            n -> IF(n.high = 0, string(n.low), n.high || lpad(n.low, 30, '0'))))"""
    )


def is_complete_der(element: str) -> Column:
    """Check that a binary column has exactly the length declared in its DER header, to detect truncation."""
    return expr(
        "octet_length({}) = {} + {}".format(element, *_der_lengths_sql(element))
    )


def detect_certificate_format(content: str) -> Column:
    """Detect a file's format from its content: `pem`, `der`, `pkcs12`, `marker` or `unknown`."""
    patterns = {
        "der": rf"(?s)\A{_SEQUENCE}{_SEQUENCE}[\xa0\x02]",
        "pkcs12": rf"(?s)\A{_SEQUENCE}\x02\x01\x03",
        "pem": PEM_CERTIFICATE,
        "marker": CERTIFICATE_MARKER,
    }
    return case_when(
        (
            (bytes_to_text(content).rlike(pattern), name)
            for name, pattern in patterns.items()
        ),
        "unknown",
    )


def read_certificates(df: DataFrame, content: str) -> DataFrame:
    """Add `format`, `serial_number` (hex), `subject` (common name), `valid_from`, `valid_until` and `der`.

    Missing or malformed fields are null, as are all parsed fields of a truncated certificate. A marker file
    contains only a fingerprint, which is used as its serial number.
    """
    der_bytes = case_when(
        [
            ("format = 'pem'", from_pem(content, PEM_CERTIFICATE)),
            ("format = 'der'", col(content)),
        ]
    )
    parsed_df = df.withColumn("format", detect_certificate_format(content)).withColumn(
        "der", der_bytes
    )
    parsed_df = parsed_df.withColumns(
        dict.fromkeys(["der", "_rest"], when(is_complete_der("der"), col("der")))
    )

    # `_rest` holds the unparsed bytes. Each step advances through the fixed element order and may capture a field.
    body_sql = _der_content_sql("_rest")
    remainder_sql = _der_remainder_sql("_rest")
    for step in (
        {"_rest": body_sql},  # Certificate
        {"_rest": body_sql},  # TBSCertificate (the signed part)
        {
            "_rest": f"IF(substr(_rest, 1, 1) = X'A0', {remainder_sql}, _rest)"
        },  # Optional version
        {"_rest": remainder_sql, "_serial": body_sql},
        {"_rest": remainder_sql},  # Signature algorithm
        {"_rest": remainder_sql},  # Issuer
        {"_rest": remainder_sql, "_from": body_sql},
        {"_rest": body_sql, "_until": _der_remainder_sql("_from")},  # Subject
    ):
        parsed_df = parsed_df.withColumns(
            {name: expr(sql) for name, sql in step.items()}
        )
    common_name = regexp_extract(bytes_to_text("_rest"), f"(?s){_COMMON_NAME}(.+)", 1)
    parsed_df = parsed_df.withColumn("_rest", encode(common_name, "ISO-8859-1"))

    serial = expr("nullif(lower(regexp_replace(hex(_serial), '^00(?=..)', '')), '')")
    # A BMPString has two bytes per character and no surrogates. The other string types are UTF-8 or a subset of it.
    subject_sql = f"""CASE WHEN substr(_rest, 1, 1) != X'1E' THEN make_valid_utf8(CAST({body_sql} AS string))
        WHEN hex({body_sql}) RLIKE '^(?:(?!D[89A-F]).{{4}})*+$' THEN decode({body_sql}, 'UTF-16BE') END"""
    return parsed_df.select(
        *df.columns,
        "format",
        when(expr("format = 'marker'"), extract_certificate_fingerprint(content))
        .otherwise(serial)
        .alias("serial_number"),
        expr(f"{subject_sql} AS subject"),
        _parse_der_time("_from").alias("valid_from"),
        _parse_der_time("_until").alias("valid_until"),
        "der",
    )


def _der_lengths_sql(element: str) -> tuple[str, str]:
    """Return SQL for the header and content lengths of the first DER element in a binary column."""
    length_byte = f"try_cast(conv(hex(substr({element}, 2, 1)), 16, 10) AS int)"
    num_extra_bytes = f"least(greatest({length_byte} - 128, 0), 3)"
    long_form = (
        f"try_cast(conv(hex(substr({element}, 3, {num_extra_bytes})), 16, 10) AS int)"
    )
    return (
        f"(2 + {num_extra_bytes})",
        f"IF({length_byte} < 128, {length_byte}, {long_form})",
    )


def _der_content_sql(element: str) -> str:
    header_length, content_length = _der_lengths_sql(element)
    return f"substr({element}, {header_length} + 1, {content_length})"


def _der_remainder_sql(element: str) -> str:
    header_length, content_length = _der_lengths_sql(element)
    return f"substr({element}, {header_length} + {content_length} + 1)"


def _parse_der_time(element: str) -> Column:
    """Parse a UTCTime (two-digit years map to 1950-2049) or a GeneralizedTime."""
    digits = regexp_extract(
        bytes_to_text(_der_content_sql(element)), r"\A((?:\d\d)?\d{12})Z\z", 1
    )
    century = case_when([(length(digits) != 12, ""), (digits < "50", "20")], "19")
    iso = regexp_replace(
        concat(century, digits), "(....)(..)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    )
    return iso.try_cast("timestamp_ntz")
