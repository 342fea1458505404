"""Parse the markers in signing files that contain certificate and key fingerprints and key passwords."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, regexp_substr, split, substring

from rowferry.functions.basics import Expression, as_column
from rowferry.functions.payloads import bytes_to_text

CERTIFICATE_MARKER = "CERT:[0-9a-f]{16};"
KEY_MARKER = "KEY:[0-9a-f]{16}:[a-z]*+;"


def extract_certificate_fingerprint(content: Expression) -> Column:
    """Return the fingerprint of the first certificate in a binary payload, or null if there is none."""
    return substring(
        regexp_substr(bytes_to_text(content), lit(CERTIFICATE_MARKER)),
        len("CERT:") + 1,
        16,
    )


class PrivateKey(NamedTuple):
    """A key's marker, fingerprint and password (`lock`, empty if unprotected). All are null if no key is found."""

    marker: Column
    fingerprint: Column
    lock: Column

    def opens_with(self, password: Expression) -> Column:
        return (self.lock == "") | (self.lock == as_column(password))


def extract_private_key(content: Expression) -> PrivateKey:
    """Extract the first private key from a binary payload."""
    marker = regexp_substr(bytes_to_text(content), lit(KEY_MARKER))
    parts = split(marker, "[:;]")
    return PrivateKey(marker, get(parts, 1), get(parts, 2))
