"""Idempotent schema evolution: rename, preserve and add columns.

Model names are also stored as data, either alone or in `model,id` references. Columns that hold either form are tagged
in their metadata, which is persisted with the table, so a rename can find them all without an explicit list.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    struct,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import StructField

from rowferry.functions.references import replace_prefix
from rowferry.operators.columns import recode_expr
from rowferry.sources.snapshot import Snapshot

LEGACY_PREFIX = "legacy_"

# The metadata key that tags a column as storing model names, and the two supported formats.
_MODELS_METADATA_KEY = "rowferry.models"
_NAME, _REFERENCE = "name", "reference"


def legacy_column_name(name: str) -> str:
    """Return the name of the legacy column that preserves a column's old value."""
    return LEGACY_PREFIX + name


def old_value(df: DataFrame, name: str) -> Column:
    """Return a column's pre-migration value, using its legacy column if one exists."""
    return col(
        legacy_column_name(name) if legacy_column_name(name) in df.columns else name
    )


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, skipping missing ones. Raises `ValueError` on a name collision."""
    names = [renames.get(name, name) for name in df.columns]
    duplicates = sorted({name for name in names if names.count(name) > 1})
    if duplicates:
        raise ValueError(
            f"cannot rename onto existing columns: {', '.join(duplicates)}"
        )
    return df.toDF(*names)


def rename_schema(
    snapshot: Snapshot,
    tables: Mapping[str, str],
    columns: Mapping[str, Mapping[str, str]],
    models: Mapping[str, str] | None = None,
) -> Snapshot:
    """Rename `models` in every tagged column, then `columns` (keyed by old table name), then `tables`.

    Missing tables and columns are skipped.
    """
    if models:
        tagged_tables = [
            name for name in snapshot if get_model_column_tags(snapshot[name])
        ]
        snapshot = snapshot.replacing(
            {name: rename_models(snapshot[name], models) for name in tagged_tables}
        )
    changed = {
        name: rename_columns(snapshot[name], renames)
        for name, renames in columns.items()
        if name in snapshot
    }
    return snapshot.replacing(
        changed, {old: new for old, new in tables.items() if old in snapshot}
    )


def tag_model_columns(
    df: DataFrame, name_cols: Iterable[str] = (), reference_cols: Iterable[str] = ()
) -> DataFrame:
    """Tag the columns that hold model names or `model,id` references. Missing columns are skipped.

    Use `column.field` to tag a field in an array of structs.
    """
    tags = get_model_column_tags(df)
    for path, kind in (
        dict.fromkeys(name_cols, _NAME) | dict.fromkeys(reference_cols, _REFERENCE)
    ).items():
        column, _, field = path.partition(".")
        tags[column] = tags.get(column, {}) | {field: kind}
    return _with_model_tags(df, tags, {})


def get_model_column_tags(df: DataFrame) -> dict[str, dict[str, str]]:
    """Return tags as {column: {field: kind}}, where kind is `name` or `reference` and field '' is the column itself."""
    return {
        field.name: field.metadata[_MODELS_METADATA_KEY]
        for field in df.schema
        if _MODELS_METADATA_KEY in field.metadata
    }


def build_model_rename_exprs(
    df: DataFrame, models: Mapping[str, str]
) -> dict[str, Column]:
    """Build a rename expression for each tagged column. `models` are renamed simultaneously, on exact matches only."""
    prefixes = {f"{old},": f"{new}," for old, new in models.items()}

    def apply_renames(value: Column, kinds: Mapping[str, str]) -> Column:
        for field, kind in kinds.items():
            text = value[field] if field else value
            text = (
                recode_expr(text, models)
                if kind == _NAME
                else replace_prefix(text, prefixes)
            )
            value = value.withField(field, text) if field else text
        return value

    def build_column_expr(name: str, kinds: Mapping[str, str]) -> Column:
        return (
            apply_renames(col(name), kinds)
            if "" in kinds
            else transform(name, lambda item: apply_renames(item, kinds))
        )

    return {
        name: build_column_expr(name, kinds)
        for name, kinds in get_model_column_tags(df).items()
    }


def rename_models(df: DataFrame, models: Mapping[str, str]) -> DataFrame:
    """Apply the expressions from `build_model_rename_exprs` to `df`, preserving the column tags."""
    return _with_model_tags(
        df, get_model_column_tags(df), build_model_rename_exprs(df, models)
    )


def mentions_of(
    df: DataFrame, models: Collection[str], *extra_cols: Column | str
) -> DataFrame:
    """Return one row per occurrence of any of `models` in a tagged column: `extra_cols`, `column_name` and `model`."""

    def extract_models(column: str, field: str, kind: str) -> Column:
        path = f"{column}.{field}" if field else column
        values = col(path) if field else array(column)
        if kind == _REFERENCE:
            values = transform(
                values,
                lambda text: when(text.contains(","), substring_index(text, ",", 1)),
            )
        return struct(lit(path).alias("column_name"), values.alias("_models"))

    structs = [
        extract_models(column, *tag)
        for column, kinds in get_model_column_tags(df).items()
        for tag in kinds.items()
    ]
    exploded = df.select(*extra_cols, inline(array(*structs))).withColumn(
        "model", explode("_models")
    )
    return exploded.where(col("model").isin(*models)).drop("_models")


def _with_model_tags(
    df: DataFrame, tags: Mapping[str, Mapping[str, str]], updates: Mapping[str, Column]
) -> DataFrame:
    def build_column(field: StructField) -> Column:
        value = updates.get(field.name, col(f"`{field.name}`"))
        if field.name not in tags:
            return value
        return value.alias(
            field.name,
            metadata=field.metadata | {_MODELS_METADATA_KEY: tags[field.name]},
        )

    return df.select(*map(build_column, df.schema))


def preserve_legacy_columns(
    df: DataFrame, columns: Iterable[str], *, move: bool = False
) -> DataFrame:
    """Copy or move old values to legacy columns. An existing legacy column is never overwritten."""
    existing = set(df.columns)
    pending = [
        name
        for name in columns
        if name in existing and legacy_column_name(name) not in existing
    ]
    if move:
        return rename_columns(df, {name: legacy_column_name(name) for name in pending})
    return df.withColumns({legacy_column_name(name): col(name) for name in pending})


def add_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add missing columns. Existing columns are left unchanged, including their null values."""
    existing = set(df.columns)
    return df.withColumns(
        {name: value for name, value in columns.items() if name not in existing}
    )
