"""Table layout constants and record access helpers shared by all jobs."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rowferry.frames import collect_bounded, union_all
from rowferry.operators.columns import recode_values
from rowferry.operators.schema import tag_model_columns, get_model_column_tags
from rowferry.sources.catalog import CATALOG
from rowferry.sources.snapshot import Snapshot

# Models with a dedicated table of the same name. All small models share the `setup_records` table.
TABLE_MODELS = ("partners", "folders", "doc_files", "hr_contracts")

# Mapping table of (old_name, new_name). It exists only after models have been renamed.
MODEL_RENAMES = "model_renames"
MAX_MODEL_RENAMES = 10_000

# Table of (id, action) for obsolete configuration records that are retained to preserve history.
RETIRED_RECORDS = "retired_records"

SYSTEM_USER_ID = 1
MAIN_COMPANY_ID = 1


def get_setup_records(db: Snapshot, *models: str) -> DataFrame:
    """Return the `setup_records` rows for the given models."""
    return db["setup_records"].where(col("model").isin(*models))


def replace_setup_records(
    db: Snapshot, model: str, replacement_df: DataFrame
) -> DataFrame:
    """Return `setup_records` with the rows for `model` replaced by `replacement_df`."""
    return union_all(
        [
            db["setup_records"].where(col("model") != model),
            replacement_df.withColumn("model", lit(model)),
        ]
    )


def get_record_keys(db: Snapshot, tables: Collection[str] = TABLE_MODELS) -> DataFrame:
    """Return one (model, id) row per record in `setup_records` and in any of `tables` that exist."""
    key_dfs = [
        db[name].select(lit(name).alias("model"), "id") for name in tables if name in db
    ]
    return union_all(
        [
            db["setup_records"]
            .where(~col("model").isin(*tables))
            .select("model", "id"),
            *key_dfs,
        ]
    )


def get_tables_with_model_names(
    db: Snapshot, table_names: Collection[str] | None = None
) -> dict[str, DataFrame]:
    """Return tables with catalog-declared or job-tagged model name columns, optionally limited to `table_names`."""
    specs_by_table = {
        db.current_name(spec.name): spec
        for spec in CATALOG
        if spec.model_names or spec.references
    }

    def get_tagged_table(name: str) -> DataFrame:
        spec = specs_by_table.get(name)
        return (
            tag_model_columns(db[name], spec.model_names, spec.references)
            if spec
            else db[name]
        )

    db.prefetch(table_names or db)
    return {
        name: df
        for name in table_names or db
        if get_model_column_tags(df := get_tagged_table(name))
    }


def model_renames(db: Snapshot) -> dict[str, str]:
    """Return a mapping from each renamed model's original name to its current name."""
    return (
        dict(collect_bounded(db[MODEL_RENAMES], MAX_MODEL_RENAMES, "renamed models"))
        if MODEL_RENAMES in db
        else {}
    )


def with_model_names(
    db: Snapshot, df: DataFrame, column: str = "model", *, old: bool = False
) -> DataFrame:
    """Map the models in `column` to their current names, or back to their original names if `old` is true."""
    renames = model_renames(db)
    return (
        recode_values(
            df, column, dict(map(reversed, renames.items())) if old else renames
        )
        if renames
        else df
    )


def has_merged_folders(db: Snapshot) -> bool:
    """Return whether folders have been merged into the document table."""
    return not db.lacking(["doc_files.origin"])


def settings(db: Snapshot) -> DataFrame:
    """Return the database-wide settings as (id, key, value)."""
    return get_setup_records(db, "setting").selectExpr(
        "id", "code AS key", "body AS value"
    )
