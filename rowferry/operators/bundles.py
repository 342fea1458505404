"""Decrypt PKCS#12 bundles (RFC 7292) that use the modern defaults: PBKDF2-HMAC-SHA-256, AES-256-CBC, a SHA-256 MAC.

Decryption runs in Spark. Python only parses the structure and handles password verification and key derivation, for
which Spark has no built-in functions. Bundles that use other algorithms are treated as invalid.
"""

from __future__ import annotations

import hmac
import sys
from hashlib import pbkdf2_hmac, sha256

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, transform, try_aes_decrypt, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Cap key derivation iterations so a file with an excessive count cannot stall its task.
_MAX_ITERATIONS = 10_000_000

# DER-encoded object identifiers: unencrypted content, an encrypted key, a certificate, the attribute that pairs a key
# with its certificate, and the only supported hash and cipher.
_PKCS7_DATA_OID = bytes.fromhex("2a864886f70d010701")
_KEY_BAG_OID = bytes.fromhex("2a864886f70d010c0a0102")
_CERTIFICATE_BAG_OID = bytes.fromhex("2a864886f70d010c0a0103")
_LOCAL_KEY_ID_OID = bytes.fromhex("2a864886f70d010915")
_SHA_256_OID = bytes.fromhex("608648016503040201")
_AES_256_CBC_OID = bytes.fromhex("60864801650304012a")

_ENCRYPTED_SCHEMA = "struct<secret binary, sealed binary>"
_BUNDLE_SCHEMA = f"locked boolean, safes array<{_ENCRYPTED_SCHEMA}>, key {_ENCRYPTED_SCHEMA}, key_id binary"


def decrypt_bundles(df: DataFrame, bundle: Column, password: str) -> DataFrame:
    """Add `bundle_key` (unencrypted PKCS#8), the matching `bundle_certificate`, and `bundle_locked`.

    The exact password is tried first, then the empty password. A bundle is locked if it is well-formed but neither
    password passes MAC verification. All three columns are null for a null or unparseable bundle.
    """
    schema = StructType.fromDDL(_BUNDLE_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def parse_bundles(bundles: pa.Array, passwords: pa.Array) -> pa.Array:
        return pa.array(
            map(_parse_bundle, bundles.to_pylist(), passwords.to_pylist()), arrow_type
        )

    def find_certificates(safes: pa.Array, key_ids: pa.Array) -> pa.Array:
        return pa.array(
            map(_find_certificate_for_key, safes.to_pylist(), key_ids.to_pylist()),
            pa.binary(),
        )

    def decrypt_part(part: Column) -> Column:
        plaintext = try_aes_decrypt(part["sealed"], part["secret"], lit("CBC"))
        return when(part["secret"].isNull(), part["sealed"]).otherwise(plaintext)

    parsed = df.withColumn("_parts", arrow_udf(parse_bundles, schema)(bundle, password))
    output_cols = {
        "bundle_key": decrypt_part(col("_parts.key")),
        "bundle_certificate": arrow_udf(find_certificates, "binary")(
            transform("_parts.safes", decrypt_part), "_parts.key_id"
        ),
        "bundle_locked": col("_parts.locked"),
    }
    return parsed.withColumns(output_cols).drop("_parts")


def _parse_bundle(bundle: bytes | None, password: str | None) -> dict | None:
    """Extract a bundle's certificate lists (SafeContents) and private key, with the AES key for each encrypted part."""
    try:
        auth_safe = _at(bundle or b"", 0, 1, 1, 0)
        mac_data = _at(bundle, 0, 2)
        password = next(
            (
                candidate
                for candidate in (password or "", "")
                if _verify_mac(mac_data, auth_safe, candidate)
            ),
            None,
        )
        if password is None:
            return {"locked": True}
        parts = {"locked": False, "safes": []}
        for content in _parse_der_elements(_at(auth_safe, 0)):
            if _at(content, 0) != _PKCS7_DATA_OID:
                parts["safes"].append(
                    _prepare_decryption(
                        password, *_parse_der_elements(_at(content, 1, 0, 1))[1:]
                    )
                )
                continue
            parts["safes"].append({"sealed": _at(content, 1, 0)})
            for key, key_id in _parse_bags(_at(content, 1, 0), _KEY_BAG_OID)[:1]:
                parts |= {
                    "key": _prepare_decryption(password, *_parse_der_elements(key)),
                    "key_id": key_id,
                }
        return parts
    except (IndexError, TypeError, ValueError):
        return None


def _find_certificate_for_key(
    safes: list[bytes | None] | None, key_id: bytes | None
) -> bytes | None:
    """Return the first certificate whose local key id matches `key_id`."""
    try:
        bags = [
            bag
            for safe in safes or ()
            for bag in _parse_bags(safe or b"", _CERTIFICATE_BAG_OID)
        ]
        return next(
            (
                _at(certificate, 1, 0)
                for certificate, local_key_id in bags
                if local_key_id == key_id
            ),
            None,
        )
    except (IndexError, ValueError):
        return None


def _verify_mac(mac_data: bytes, auth_safe: bytes, password: str) -> bool:
    """Check `password` against the bundle's MAC, deriving the MAC key as specified in RFC 7292, Appendix B."""
    digest_info, salt, *iterations = _parse_der_elements(mac_data)
    if _at(digest_info, 0, 0) != _SHA_256_OID:
        raise ValueError("unsupported hash")
    padded = (
        (part * 64)[: -(-len(part) // 64) * 64]
        for part in (salt, f"{password}\0".encode("utf-16-be"))
    )
    key = b"\x03" * 64 + b"".join(padded)
    for _ in range(_parse_iterations(*iterations)):
        key = sha256(key).digest()
    return hmac.compare_digest(
        hmac.digest(key, auth_safe, "sha256"), _at(digest_info, 1)
    )


def _prepare_decryption(
    password: str, scheme: bytes, ciphertext: bytes
) -> dict[str, bytes]:
    """Derive the AES key and prepend the IV to the ciphertext, as Spark expects."""
    (salt, iterations, *_), (cipher, iv) = _parse_der_elements(
        _at(scheme, 1, 0, 1)
    ), _parse_der_elements(_at(scheme, 1, 1))
    if cipher != _AES_256_CBC_OID:
        raise ValueError("unsupported cipher")
    aes_key = pbkdf2_hmac(
        "sha256", password.encode(), salt, _parse_iterations(iterations)
    )
    return {"secret": aes_key, "sealed": iv + ciphertext}


def _parse_iterations(encoded: bytes = b"\x01") -> int:
    if not 0 < int.from_bytes(encoded) <= _MAX_ITERATIONS:
        raise ValueError("implausible number of iterations")
    return int.from_bytes(encoded)


def _parse_bags(
    safe_contents: bytes, target_oid: bytes
) -> list[tuple[bytes, bytes | None]]:
    """Return the value and local key id of each SafeBag of type `target_oid`."""
    bags = []
    for bag_oid, value, *attributes in map(
        _parse_der_elements, _parse_der_elements(_at(safe_contents, 0))
    ):
        if bag_oid == target_oid:
            bags.append(
                (
                    _at(value, 0),
                    dict(
                        map(
                            _parse_der_elements,
                            _parse_der_elements(b"".join(attributes)),
                        )
                    ).get(_LOCAL_KEY_ID_OID),
                )
            )
    return bags


def _at(encoded: bytes, *path: int) -> bytes:
    """Return the content of a nested DER element, where `path` gives its index at each level."""
    for index in path:
        encoded = _parse_der_elements(encoded)[index]
    return encoded


def _parse_der_elements(encoded: bytes) -> list[bytes]:
    contents, offset = [], 0
    while offset < len(encoded):
        length = encoded[offset + 1]
        start = offset + 2 + max(encoded[offset + 1] - 128, 0)
        offset = start + (
            length if length < 128 else int.from_bytes(encoded[offset + 2 : start])
        )
        if offset > len(encoded):
            raise ValueError("cut off")
        contents.append(encoded[start:offset])
    return contents
