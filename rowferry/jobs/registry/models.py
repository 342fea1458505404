"""Apply the release's model renames to the tables that store model names as data."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    expr,
    inline,
    lit,
    struct,
)

from rowferry.frames import create_literal_df, union_all
from rowferry.jobs.framework import job
from rowferry.jobs.tables import (
    MODEL_RENAMES,
    get_tables_with_model_names,
    model_renames,
)
from rowferry.operators.columns import recode_expr, column_or_default
from rowferry.operators.schema import (
    mentions_of,
    rename_models,
    build_model_rename_exprs,
)
from rowferry.sources.scratch import materialize_measuring
from rowferry.sources.snapshot import Outcome, Snapshot

RENAMED_MODELS = {"hr_contracts": "agreements", "partners": "contacts"}

# Tables with polymorphic references, which can point to records of any model.
GENERIC_TABLES = ("external_ids", "messages", "attachments", "property_values")


@job(*GENERIC_TABLES)
def rename_model_references(
    db: Snapshot, models: Mapping[str, str] = RENAMED_MODELS
) -> Outcome:
    """Rename models in the registry, messages, attachments and properties only, and report every changed value.

    The renames are recorded in a mapping table, which audits use to resolve new names to the original ones.
    """
    tables = get_tables_with_model_names(db, GENERIC_TABLES)
    change_dfs = []
    for table, df in tables.items():
        change_structs = [
            struct(
                lit(name).alias("column_name"),
                col(name).alias("old_value"),
                rename_expr.alias("new_value"),
            )
            for name, rename_expr in build_model_rename_exprs(df, models).items()
        ]
        unpivoted_df = db[table].select(
            lit(table).alias("table_name"),
            expr("id AS row_id"),
            inline(array(*change_structs)),
        )
        changed_df = unpivoted_df.where("old_value != new_value")
        change_dfs.append(changed_df.distinct() if table == "messages" else changed_df)
    return Outcome(union_all(change_dfs), _apply_model_renames(db, tables, models))


@job("external_ids", once=True)
def rename_stored_models(
    db: Snapshot, models: Mapping[str, str] = RENAMED_MODELS
) -> Outcome:
    """Rename models in every column that stores model names, including in tables created by earlier jobs.

    The report counts changed values by table, column and model. Unchanged tables are not rewritten.
    """
    reference_counts = (
        find_model_references(db, models)
        .groupBy("table_name", "column_name", expr("model AS old_name"))
        .count()
    )
    report = reference_counts.select(
        "table_name",
        "column_name",
        "old_name",
        recode_expr("old_name", models).alias("new_name"),
        expr("count AS cells"),
    )
    report, _, metrics = materialize_measuring(
        report, tables=concat_ws(",", collect_set("table_name"))
    )
    changed_tables = {
        name: df
        for name, df in get_tables_with_model_names(db).items()
        if name in metrics["tables"].split(",")
    }
    return Outcome(report, _apply_model_renames(db, changed_tables, models))


def find_model_references(db: Snapshot, models: Collection[str]) -> DataFrame:
    """Return every reference to `models` across all tables as (table_name, id, column_name, model)."""
    return union_all(
        mentions_of(
            df,
            models,
            lit(name).alias("table_name"),
            column_or_default(df, "id").cast("bigint").alias("id"),
        )
        for name, df in get_tables_with_model_names(db).items()
    )


def _apply_model_renames(
    db: Snapshot, tables: Mapping[str, DataFrame], models: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Return the tagged `tables` with models renamed, plus a mapping table from original to latest model names."""
    previous_renames = model_renames(db)
    renames = {
        old: new for old, new in models.items() if old not in previous_renames.values()
    }
    renames |= {
        original: models.get(current, current)
        for original, current in previous_renames.items()
    }
    mapping_rows = ({"old_name": old, "new_name": new} for old, new in renames.items())
    mapping_df = create_literal_df(
        db.spark, mapping_rows, "old_name string, new_name string"
    )
    return {name: rename_models(df, models) for name, df in tables.items()} | {
        MODEL_RENAMES: mapping_df
    }
