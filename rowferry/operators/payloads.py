"""Resolve binary payloads for records and match related files by fingerprint."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from rowferry.functions.basics import case_when, is_true
from rowferry.functions.ordering import highest_first
from rowferry.functions.payloads import decode_payload, null_if_empty
from rowferry.operators.joins import best_row_agg, lookup


def get_latest_attachments(
    attachments: DataFrame, fields: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per (res_model, res_id), with a struct of `columns` from each field's highest-id attachment."""
    field = col("res_field")
    filtered = attachments.where(
        field.isin(*fields) & expr("res_model IS NOT NULL AND res_id IS NOT NULL")
    )
    return filtered.groupBy("res_model", "res_id").agg(
        *(
            best_row_agg(columns, [highest_first("id")], field == name).alias(name)
            for name in fields
        )
    )


def resolve_payload(
    df: DataFrame, fields: Sequence[str], attachments: DataFrame, model: str
) -> DataFrame:
    """Populate the binary `fields` with their raw bytes, or null if there is no payload.

    Fields stored as table columns are decoded in place. All others are read from the record's attachments.
    """
    decoded_columns = {
        name: decode_payload(name) for name in fields if name in df.columns
    }
    attachment_fields = [name for name in fields if name not in decoded_columns]
    if attachment_fields:
        latest = get_latest_attachments(
            attachments.where(col("res_model") == model),
            attachment_fields,
            ["db_datas"],
        )
        df = lookup(df, latest.drop("res_model"), {"res_id": "id"})
    return df.withColumns(
        decoded_columns
        | {name: null_if_empty(col(name)["db_datas"]) for name in attachment_fields}
    )


class Candidate(NamedTuple):
    """A candidate file for the row's owner: its origin, whether it is readable, and its fingerprint."""

    origin: str
    usable: Column
    fingerprint: Column


def match_by_fingerprint(
    df: DataFrame, fingerprint: Column, candidates: Sequence[Candidate]
) -> DataFrame:
    """Select the first usable candidate that matches each row's `fingerprint`.

    Adds the selected candidate's `origin` and `fingerprint` (null if there is none) and a `linked` flag. Rows with
    a null fingerprint fall back to the first usable candidate, with `linked` set to false.
    """
    matches = [
        file.usable & (fingerprint.isNull() | (file.fingerprint == fingerprint))
        for file in candidates
    ]
    selected = case_when(zip(matches, (file.fingerprint for file in candidates)))
    origin = case_when(zip(matches, (file.origin for file in candidates)))
    return df.withColumns(
        {
            "origin": origin,
            "linked": is_true(selected == fingerprint),
            "fingerprint": selected,
        }
    )
