"""Row-level column transformations. Each is a single projection, so chaining them requires only one scan."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date
from enum import Enum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, coalesce, col, lit, when

from rowferry.functions.basics import (
    Expression,
    as_column,
    case_when,
    is_empty,
    is_true,
    is_null_or_zero,
)
from rowferry.functions.references import (
    format_reference,
    reference_id,
    extract_reference_model,
    classify_reference,
    replace_prefix,
)
from rowferry.functions.tokens import derive_token

# Sentinel default that keeps the existing value.
KEEP = object()


def column_or_default(df: DataFrame, name: str, default: object = None) -> Column:
    """Return the column `name`, or `default` as a literal if the column does not exist."""
    return col(name) if name in df.columns else lit(default)


def assign(df: DataFrame, updates: Mapping[str | None, Column]) -> DataFrame:
    """Set columns in one projection so every expression sees the original values. Unnamed entries are skipped."""
    return df.withColumns({name: value for name, value in updates.items() if name})


def recode_expr(
    column: Expression, mapping: Mapping[object, object], default: object = KEEP
) -> Column:
    """Build the CASE expression used by `recode_values`."""
    value = as_column(column)
    return case_when(
        [(value == old, new) for old, new in mapping.items()],
        value if default is KEEP else default,
    )


def recode_values(
    df: DataFrame, column: str, mapping: Mapping[object, object], default: object = KEEP
) -> DataFrame:
    """Map old values to new ones in a single pass. Unmapped values and nulls are kept unless `default` is given."""
    return df.withColumn(column, recode_expr(column, mapping, default))


def rewrite_prefix(
    df: DataFrame, column: str, old_prefix: str, new_prefix: str
) -> DataFrame:
    """Replace a literal prefix. Values without the prefix are unchanged."""
    return df.withColumn(column, replace_prefix(column, {old_prefix: new_prefix}))


def fill_defaults(
    df: DataFrame, fallbacks: Mapping[str, Sequence[Expression]]
) -> DataFrame:
    """Fill nulls in each column with its first non-null fallback."""
    return df.withColumns(
        {
            name: coalesce(column_or_default(df, name), *map(as_column, values))
            for name, values in fallbacks.items()
        }
    )


def fill_period(
    df: DataFrame,
    start: str,
    end: str,
    anchor: Expression,
    months: int,
    fallback: tuple[date, date],
) -> DataFrame:
    """Fill a null `start` with the anchor date and a null `end` with that date plus `months`.

    `end` is never derived from `start`. Rows with a null anchor use the two `fallback` dates.
    """
    anchor_date = as_column(anchor).cast("date")
    return fill_defaults(
        df,
        {
            start: [anchor_date, lit(fallback[0])],
            end: [add_months(anchor_date, months), lit(fallback[1])],
        },
    )


class CopyPolicy(Enum):
    """Controls when the source column overwrites the target column."""

    AS_NEW_COLUMN = "as_new_column"
    IF_TARGET_NULL = "if_target_null"
    IF_SOURCE_SET = "if_source_set"
    IF_TARGET_ZERO = "if_target_zero"


def copy_column(
    df: DataFrame, source: str, target: str, policy: CopyPolicy
) -> DataFrame:
    """Copy `source` to `target` where the policy applies. This operation is idempotent."""
    source_value = col(source)
    current = column_or_default(df, target)
    match policy:
        case CopyPolicy.AS_NEW_COLUMN:
            should_copy = lit(target not in df.columns)
        case CopyPolicy.IF_TARGET_NULL:
            should_copy = current.isNull()
        case CopyPolicy.IF_SOURCE_SET:
            should_copy = source_value.isNotNull()
        case CopyPolicy.IF_TARGET_ZERO:
            should_copy = ~is_null_or_zero(source_value) & is_null_or_zero(current)
    return df.withColumn(target, when(should_copy, source_value).otherwise(current))


def enum_to_flags(
    df: DataFrame, column: str, flags: Mapping[str, Collection[object]]
) -> DataFrame:
    """Set each flag where `column` matches one of its values. Other rows are unchanged; new flags default to false."""
    flag_cases = {
        flag: when(col(column).isin(*values), True) for flag, values in flags.items()
    }
    return df.withColumns(
        {
            flag: case.otherwise(column_or_default(df, flag, False))
            for flag, case in flag_cases.items()
        }
    )


def flag_to_enum(
    df: DataFrame,
    flag: str,
    target: str,
    if_true: object,
    otherwise: object = KEEP,
    where: Expression | None = None,
) -> DataFrame:
    """Set `target` to `if_true` when both `flag` and `where` are true, and to `otherwise` for all other rows."""
    fallback = column_or_default(df, target) if otherwise is KEEP else otherwise
    return df.withColumn(
        target, when(is_true(flag) & is_true(where), if_true).otherwise(fallback)
    )


def invert_flag(df: DataFrame, source: str, target: str) -> DataFrame:
    """Set `target` to the negation of `source`. Null is treated as false, so it becomes true."""
    return df.withColumn(target, ~is_true(source))


def merge_flags(
    df: DataFrame, source: str, target: str, mark: str | None = None
) -> DataFrame:
    """Set `target` to true where `source` is true. `mark` flags rows where they differed, treating null as false."""
    current = col(target if target in df.columns else source)
    merged = when(col(source), True).otherwise(current)
    return assign(df, {target: merged, mark: is_true(source) != is_true(current)})


def clear_flag_without_evidence(
    df: DataFrame, flag: str, required_value: Expression
) -> DataFrame:
    """Set `flag` to false where `required_value`, such as a token, is null or empty."""
    return df.withColumn(
        flag, when(is_empty(required_value), False).otherwise(col(flag))
    )


def rescale(
    df: DataFrame,
    source: str,
    target: str,
    divisor: int,
    where: Expression,
    data_type: str,
) -> DataFrame:
    """Set `target` to `source / divisor` for old-unit rows, selected by `where`. The result must fit in `data_type`."""
    quotient = (col(source) / divisor).cast(data_type)
    return df.withColumn(
        target,
        when(as_column(where), quotient).otherwise(
            column_or_default(df, target).cast(data_type)
        ),
    )


class Route(NamedTuple):
    """Routing rule for one output column of a split: optional category, allowed values (all if None) and default."""

    category: object = None
    allowed: Collection[object] | None = None
    default: object = None


def split_by_category(
    df: DataFrame, value_column: str, category_column: str, routes: Mapping[str, Route]
) -> DataFrame:
    """Route each non-null value to the column for the row's category. The other columns get their defaults."""
    value = col(value_column)
    category = col(category_column)

    def build_route_expr(route: Route) -> Column:
        is_allowed = (
            value.isNotNull() if route.allowed is None else value.isin(*route.allowed)
        )
        return when((category == route.category) & is_allowed, value).otherwise(
            route.default
        )

    return df.withColumns(
        {name: build_route_expr(route) for name, route in routes.items()}
    )


def fill_tokens(
    df: DataFrame, column: str, key: Expression, secret: str, scope: str
) -> DataFrame:
    """Fill null tokens with derived values that cannot be predicted without `secret`."""
    return fill_defaults(df, {column: [derive_token(secret, scope, key)]})


def split_references(df: DataFrame, column: str) -> DataFrame:
    """Parse a `model,id` column into `ref_model`, `ref_id` and `status`. Malformed references get a null `ref_id`."""
    model = extract_reference_model(column)
    parsed_id = when(model.isNotNull(), reference_id(column))
    return df.withColumns(
        {"ref_model": model, "ref_id": parsed_id, "status": classify_reference(column)}
    )


def fill_references(
    df: DataFrame,
    target: str,
    model: str,
    id_column: str,
    where: Expression | None = None,
) -> DataFrame:
    """Fill a null `model,id` reference from a plain id column."""
    return fill_defaults(
        df, {target: [when(is_true(where), format_reference(model, id_column))]}
    )
