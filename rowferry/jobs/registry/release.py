"""Read each module's release metadata from the array columns in `app_modules`."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rowferry.operators.joins import matching, without
from rowferry.operators.registry import NAME_KEY


def get_shipped_names(modules: DataFrame) -> DataFrame:
    """Return the distinct (module, name) pairs of the records that the release ships."""
    return _explode_names(modules, "records.name")


def get_obsolete_names(modules: DataFrame) -> DataFrame:
    """Return the distinct (module, name) pairs that the release declares obsolete."""
    return _explode_names(modules, "obsolete")


def get_module_names(modules: DataFrame, condition: str) -> DataFrame:
    """Return the names of the modules matching `condition` in a `module` column."""
    return modules.where(condition).selectExpr("name AS module")


def get_installed_modules(modules: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the installed modules among `names`. Intended for small lists, as it collects to the driver."""
    installed_modules = (
        modules.where(col("name").isin(sorted(set(names))))
        .where("state = 'installed'")
        .select("name")
    )
    return [row.name for row in installed_modules.collect()]


def find_dropped_entries(registry: DataFrame, modules: DataFrame) -> DataFrame:
    """Return installed modules' unpinned entries that the release no longer ships."""
    unpinned_df = matching(
        registry.where("noupdate IS NOT TRUE"),
        get_module_names(modules, "state = 'installed'"),
        "module",
    )
    return without(unpinned_df, get_shipped_names(modules), NAME_KEY)


def _explode_names(modules: DataFrame, array_column: str) -> DataFrame:
    return modules.selectExpr(
        "name AS module", f"explode(array_distinct({array_column})) AS name"
    ).where("name IS NOT NULL")
