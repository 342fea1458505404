"""Immutable snapshots of named tables, and the job results that are applied to them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from rowferry.frames import run_concurrently

Table = DataFrame | Callable[[], DataFrame]


class SnapshotError(Exception):
    """Raised when a snapshot is missing required data or does not match the declared schema."""


@dataclass(frozen=True)
class Outcome:
    """The outputs of one job. `Target.commit` writes them all and then adds the ledger entry.

    `report` records the job's decisions, `tables` are full tables to add or replace, `findings` are the records
    that need manual review, `totals` is a single row of counts for the ledger, and `renamed` maps old
    table names to new ones.
    """

    report: DataFrame | None = None
    tables: Mapping[str, DataFrame] = field(default_factory=dict)
    findings: DataFrame | None = None
    totals: DataFrame | None = None
    renamed: Mapping[str, str] = field(default_factory=dict)


def _cache_table_loader(table: Table) -> Table:
    return (
        cache(table) if callable(table) and not hasattr(table, "cache_info") else table
    )


class Snapshot(Mapping[str, DataFrame]):
    """The tables of a database at one point in a migration.

    A table may be given as a loader function, which is called on first access. A renamed table remains
    accessible by its old name, so downstream jobs need not know whether the rename has happened.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, Table],
        renamed: Mapping[str, str] | None = None,
        origin: Snapshot | None = None,
    ):
        self.spark = spark
        self.renamed = dict(renamed or {})
        self._tables = {
            name: _cache_table_loader(table) for name, table in tables.items()
        }
        self._origin = origin

    def __getitem__(self, name: str) -> DataFrame:
        table = self._tables[self.current_name(name)]
        return table() if callable(table) else table

    def __contains__(self, name: object) -> bool:
        return self.current_name(name) in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def current_name(self, name: str) -> str:
        return self.renamed.get(name, name)

    def prefetch(self, names: Iterable[str]) -> None:
        """Load the named tables concurrently instead of on first access, skipping any that are already loaded."""
        tables = [self._tables.get(self.current_name(name)) for name in set(names)]
        pending_loaders = [
            table
            for table in tables
            if callable(table) and not table.cache_info().currsize
        ]
        run_concurrently(self.spark, lambda loader: loader(), pending_loaders)

    @property
    def origin(self) -> Snapshot:
        """The snapshot that jobs base their decisions on. Defaults to this one unless set by `deciding_on`."""
        return self if self._origin is None else self._origin

    def deciding_on(self, origin: Snapshot) -> Snapshot:
        """Return a copy for jobs that base their decisions on `origin` but apply their changes to these tables."""
        return Snapshot(self.spark, self._tables, self.renamed, origin)

    def replacing(
        self, tables: Mapping[str, Table], renamed: Mapping[str, str] | None = None
    ) -> Snapshot:
        """Return a new snapshot with `renamed` applied first and `tables` then added or replaced."""
        new_renames = renamed or {}
        all_renames = {
            old: new_renames.get(new, new) for old, new in self.renamed.items()
        } | dict(new_renames)
        merged_tables = {
            new_renames.get(name, name): table for name, table in self._tables.items()
        }
        merged_tables |= {
            all_renames.get(name, name): table for name, table in tables.items()
        }
        return Snapshot(self.spark, merged_tables, all_renames, self._origin)

    def after(self, result: Outcome) -> Snapshot:
        """Return a new snapshot with a job's result applied. Nothing is computed or written."""
        return self.replacing(result.tables, result.renamed)

    def lacking(self, requirements: Iterable[str]) -> list[str]:
        """Return the missing `requirements`, each given as `table` or `table.column`."""
        return [
            requirement
            for requirement in requirements
            if not self._has(*requirement.split(".", 1))
        ]

    def _has(self, table: str, column: str | None = None) -> bool:
        return table in self and (column is None or column in self[table].columns)
