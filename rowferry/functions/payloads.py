"""Expressions for binary payloads, which may be raw or base64-encoded and need not be valid UTF-8."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import length, octet_length, regexp_replace, unbase64, when

from rowferry.functions.basics import Expression, as_column, once


def bytes_to_text(content: Expression) -> Column:
    """Decode bytes as one character per byte so that regexes can search arbitrary content."""
    return F.decode(as_column(content), "ISO-8859-1")


def null_if_empty(content: Expression) -> Column:
    """Return the binary or string value, or null if it is empty."""
    column = as_column(content)
    return when(octet_length(column) > 0, column)


def decode_payload(content: Expression) -> Column:
    """Decode an inline binary column, returning null if it is null, empty or only whitespace.

    Valid padded base64 (ignoring whitespace) is decoded. Anything else is treated as raw bytes.
    """
    payload = as_column(content)

    def decode(text: Column) -> Column:
        # Spark's decoder also accepts unpadded and truncated input, so validate the format first.
        is_base64 = (length(text) % 4 == 0) & text.rlike(r"\A[A-Za-z0-9+/]++={0,2}\z")
        return when(is_base64, unbase64(text)).when(text != "", payload)

    return once(regexp_replace(bytes_to_text(payload), r"\s+", ""), decode)
