"""Parse and format `model,id` record references. Input is never trimmed, and invalid input never raises."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, nullif, substr, substring_index, when

from rowferry.functions.basics import Expression, as_column, case_when

# Eighteen digits always fit into a bigint.
ID_PATTERN = "[0-9]{1,18}"


def extract_reference_model(reference: Expression) -> Column:
    """Return the text before the first comma (the whole string if there is no comma), or null if that is empty."""
    return nullif(substring_index(as_column(reference), ",", 1), lit(""))


def reference_id(reference: Expression, model: Column | str | None = None) -> Column:
    """Parse everything after the first comma as an id. If `model` is given, return null for other models."""
    text = as_column(reference)
    parsed_id = when(
        text.rlike(rf"\A[^,]*+,{ID_PATTERN}\z"),
        substring_index(text, ",", -1).try_cast("bigint"),
    )
    return (
        parsed_id
        if model is None
        else when(substring_index(text, ",", 1) == model, parsed_id)
    )


def has_malformed_id(reference: Expression) -> Column:
    """Check whether the text after the first comma is non-empty and not a valid id. Returns null for null input."""
    return as_column(reference).rlike(rf"\A[^,]*+,(?!(?:{ID_PATTERN})?\z)")


def classify_reference(reference: Expression) -> Column:
    """Classify as `ok`, `empty` (empty string, or nothing after the first comma) or `malformed`. Nulls stay null."""
    text = as_column(reference)
    return case_when(
        [
            (text.rlike(rf"\A[^,]++,{ID_PATTERN}\z"), "ok"),
            (text.rlike(r"\A(?:[^,]*+,)?\z"), "empty"),
            (text.isNotNull(), "malformed"),
        ]
    )


def format_reference(model: str, record_id: Expression) -> Column:
    """Build a `model,id` reference, or null if the id is null."""
    return concat(lit(f"{model},"), as_column(record_id).cast("string"))


def formatted_id(reference: Expression, model: str) -> Column:
    """Invert `format_reference` for any signed bigint id. Returns null unless the text round-trips exactly."""
    text = as_column(reference)
    candidate_id = substring_index(text, ",", -1).try_cast("bigint")
    return when(text == format_reference(model, candidate_id), candidate_id)


def replace_prefix(text: Expression, prefixes: Mapping[str, str]) -> Column:
    """Replace the first matching literal prefix in `prefixes` with its mapped value."""
    column = as_column(text)
    cases = [
        (column.startswith(old), concat(lit(new), substr(column, lit(len(old) + 1))))
        for old, new in prefixes.items()
    ]
    return case_when(cases, column)
