"""Access tokens that are unguessable but deterministic across task retries."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, sha2, substring

from rowferry.functions.basics import Expression, as_column

# Matches the secret as it appears in query plans, for use with `spark.sql.redaction.string.regex`.
SECRET_PATTERN = "token-secret-[0-9a-f]{64}"


def generate_secret() -> str:
    return secrets.token_hex(32)


def derive_token(secret: str, scope: str, key: Expression) -> Column:
    """Derive a 32-character hex token from a secret, a scope (such as the table name) and the row key."""
    scoped_secret = hashlib.sha256(f"{secret}\0{scope}".encode()).hexdigest()
    digest = sha2(
        concat(lit(f"token-secret-{scoped_secret}"), as_column(key).cast("string")), 256
    )
    return substring(digest, 1, 32)
