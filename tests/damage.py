"""Generate a deliberately corrupted copy of a snapshot. All invalid values are synthetic test data."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rowferry.sources.catalog import CERTIFICATE_FILES, DATABASE_TABLES

NON_NULLABLE_COLUMNS = {
    "companies": {"name"},
    "app_modules": {"name"},
    "external_ids": {"model", "module", "name"},
    "setup_records": {"model"},
    "property_values": {"field", "model", "type"},
    "doc_files": {"folder_id"},
    "payslip_lines": {"slip_id"},
}

# A single unparseable id fails the entire property field, which would leave nothing to compare.
PARSEABLE_COLUMNS = {"res_id", "value_reference"}

SKEWED_COLUMNS = {
    "employee_id",
    "partner_id",
    "contract_id",
    "author_id",
    "salary_rule_id",
    "parent_folder_id",
}
EDGE_CASE_NUMBERS = (float("nan"), float("inf"), -1.5, 0.0, 24.0, 30.25)


def write_corrupted_copy(source: str, output_dir: Path, seed: int = 1) -> str:
    for spec in (
        CERTIFICATE_FILES,
        *(spec for spec in DATABASE_TABLES if not spec.optional),
    ):
        table = pq.read_table(f"{source}/{spec.name}.parquet")
        protected_columns = {"id", *NON_NULLABLE_COLUMNS.get(spec.name, ())}
        rows = []
        for row in table.to_pylist():
            # Seed with the row key so that duplicate rows stay identical.
            rng = random.Random(f"{seed} {spec.name} {row[table.column_names[0]]}")
            rows.append(
                {
                    name: (
                        value
                        if name in protected_columns
                        else _corrupt_value(name, value, rng)
                    )
                    for name, value in row.items()
                }
            )
        random.Random(seed).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            output_dir / f"{spec.name}.parquet",
        )
    return str(output_dir)


def _corrupt_value(column: str, value: object, rng: random.Random) -> object:
    random_value = rng.random()
    if column in SKEWED_COLUMNS and random_value > 2 / 3:
        return 3
    if random_value < 0.04:
        return None
    if isinstance(value, list):
        items = [_corrupt_value("", item, rng) for item in value]
        return items + rng.sample(items, len(items) // 3)
    if isinstance(value, dict):
        return {key: _corrupt_value(key, item, rng) for key, item in value.items()}
    if random_value > 0.08:
        return value
    if isinstance(value, str):
        variants = ["", f" {value}", value.upper()]
        return rng.choice(
            variants
            if column in PARSEABLE_COLUMNS
            else [*variants, f"{value}\n", f"{value}é", value[:-2]]
        )
    if isinstance(value, bytes):
        return rng.choice([b"", value[:-1], b"\xff\x85" + value, b"\x0b " + value])
    if isinstance(value, float):
        return rng.choice(EDGE_CASE_NUMBERS)
    if isinstance(value, int) and not isinstance(value, bool):
        return rng.choice([0, -1, value + 1, 999_999])
    return value
