"""The output folder of a migration and its ledger, an append-only commit log.

    <table>/<version>/            one version of a table
    _reports/<job>/<version>/     a job's decision report
    _findings/<job>/<version>/    records flagged for manual review
    _ledger/<seq>.json            one entry per committed job, referencing the folders above

Every attempt writes to unique folders and commits its ledger entry last. Readers resolve data through the ledger, so
the output of an interrupted attempt is never visible, and nothing is ever overwritten or deleted. When jobs commit
together, the first entry embeds a copy of the others, so a crash between ledger writes loses none of them.

Each micro-batch of a stream adds a part to its tables, and its entry lists all their parts. That entry supersedes the
stream's previous one, so the number of entries a reader loads does not grow with the number of batches.
"""

from __future__ import annotations

import json
import logging
import operator
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from rowferry.frames import run_concurrently, create_literal_df, union_all
from rowferry.operators.findings import FINDING_COLUMNS
from rowferry.sources.merging import Merge
from rowferry.sources.snapshot import Outcome, Snapshot, SnapshotError
from rowferry.sources.storage import Location, store

log = logging.getLogger(__name__)

LEDGER_DIR = "_ledger"
REPORTS_DIR = "_reports"
FINDINGS_DIR = "_findings"
COMPLETION_JOB_NAME = "complete_snapshot"

_LEDGER_COLUMNS = {
    "job": "string",
    "seq": "int",
    "stage": "string",
    "result_rows": "bigint",
    "totals": "map<string,string>",
}

# Once a streaming table has this many parts, the next batch compacts the small ones.
_MAX_UNCOMPACTED_PARTS = 8


@dataclass(frozen=True)
class TableOutput:
    """Metadata for a written table: its folder relative to the target, row count and schema.

    A streaming table also includes the `older` parts, oldest first. If `merge` is set, it is applied on read.
    """

    folder: str
    rows: int
    schema: str
    older: dict[str, int] = field(default_factory=dict)
    merge: Merge | None = None

    @classmethod
    def from_dict(cls, values: dict) -> TableOutput:
        merge = values.get("merge") and Merge(**values["merge"])
        return cls(
            values["folder"],
            values["rows"],
            values["schema"],
            values.get("older", {}),
            merge,
        )

    @property
    def parts(self) -> dict[str, int]:
        """The row count of each part, keyed by folder."""
        return self.older | {self.folder: self.rows}


@dataclass(frozen=True)
class Entry:
    """The commit record of one job, or of a stream up to and including `batch`.

    On commit, `seq` is set to its 1-based sequence number and `in_force` to those of the earlier entries still active.
    `companions` are the entries committed together with this one, which follow it in the ledger.
    """

    job: str
    stage: str | None = None
    result_rows: int | None = None
    totals: dict[str, object] = field(default_factory=dict)
    renamed: dict[str, str] = field(default_factory=dict)
    outputs: dict[str, TableOutput] = field(default_factory=dict)
    batch: int | None = None
    seq: int = 0
    in_force: list[int] = field(default_factory=list)
    companions: list[Entry] = field(default_factory=list)

    @classmethod
    def from_dict(cls, values: dict) -> Entry:
        values.setdefault("in_force", list(range(1, values["seq"])))
        outputs = {
            name: TableOutput.from_dict(output)
            for name, output in values.pop("outputs").items()
        }
        companions = [
            cls.from_dict(companion) for companion in values.pop("companions", [])
        ]
        return cls(**values, outputs=outputs, companions=companions)

    @property
    def tables(self) -> dict[str, TableOutput]:
        return {
            name: output
            for name, output in self.outputs.items()
            if not name.startswith("_")
        }


class Target:
    """A target folder and the jobs committed to it. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.location = Location(spark, folder)
        self.entries: list[Entry] = []
        self._published = self._count_entries()
        if self._published:
            latest = self._read_entry(self._published)
            self.entries = [*map(self._read_entry, latest.in_force), latest]
        for unpublished in [
            companion
            for entry in self.entries
            for companion in entry.companions[self._published - entry.seq :]
        ]:
            self.entries = self._followed_by(unpublished)

    def last(self, job: str) -> Entry | None:
        """Return the latest ledger entry for `job`, or None if it has never been committed."""
        return next(
            (entry for entry in reversed(self.entries) if entry.job == job), None
        )

    def commit(self, job: str, outcome: Outcome, stage: str | None = None) -> None:
        """Write a job's outputs and commit them atomically."""
        self.record(self.write(job, outcome, stage))

    def commit_batch(
        self,
        stream: str,
        batch: int,
        rows: Mapping[str, DataFrame],
        merge: Merge | None = None,
    ) -> None:
        """Atomically append a micro-batch's `rows` to their tables, or upsert them if `merge` is given.

        Each batch writes one new part per table. Older parts are compacted only when many small ones accumulate.
        """
        current_outputs = {
            name: output
            for entry in self.entries
            for name, output in entry.tables.items()
            if name in rows
        }
        retained_parts = {
            name: _parts_to_keep(output.parts)
            for name, output in current_outputs.items()
        }

        def build_part(name: str) -> DataFrame:
            to_compact = (
                [
                    folder
                    for folder in current_outputs[name].parts
                    if folder not in retained_parts[name]
                ]
                if name in retained_parts
                else []
            )
            part_df = union_all(
                [
                    rows[name],
                    (
                        self._scan(current_outputs[name], to_compact)
                        if to_compact
                        else None
                    ),
                ]
            )
            return merge.reduce(part_df) if merge else part_df

        new_outputs = self.write(
            stream, Outcome(tables={name: build_part(name) for name in rows})
        ).outputs
        outputs = {
            name: replace(output, older=retained_parts.get(name, {}), merge=merge)
            for name, output in new_outputs.items()
        }
        self.record(Entry(stream, outputs=outputs, batch=batch))

    def write(
        self,
        job: str,
        outcome: Outcome,
        stage: str | None = None,
        *,
        keep_report: bool = True,
    ) -> Entry:
        """Write the outputs concurrently. They are not visible to readers until the returned entry is recorded.

        If `keep_report` is false, the report's rows are counted but not written.
        """
        version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        output_dfs = dict(outcome.tables)
        if outcome.report is not None and keep_report:
            output_dfs[REPORTS_DIR] = outcome.report
        if outcome.findings is not None:
            output_dfs[FINDINGS_DIR] = outcome.findings.select(
                lit(job).alias("job"), "*"
            )

        def write_output(name: str) -> TableOutput:
            folder = (
                f"{name}/{job}/{version}"
                if name in (REPORTS_DIR, FINDINGS_DIR)
                else f"{name}/{version}"
            )
            row_count = store(output_dfs[name], f"{self.location.path}/{folder}").rows
            return TableOutput(folder, row_count, output_dfs[name].schema.json())

        def fetch_totals() -> dict[str, object]:
            return {} if outcome.totals is None else outcome.totals.first().asDict()

        def count_report_rows() -> int | None:
            return (
                None
                if outcome.report is None or keep_report
                else outcome.report.count()
            )

        actions = [
            fetch_totals,
            count_report_rows,
            *(partial(write_output, name) for name in output_dfs),
        ]
        totals, report_row_count, *written_outputs = run_concurrently(
            self.spark, operator.call, actions
        )
        outputs = dict(zip(output_dfs, written_outputs))
        result_rows = (
            outputs[REPORTS_DIR].rows if REPORTS_DIR in outputs else report_row_count
        )
        return Entry(job, stage, result_rows, totals, dict(outcome.renamed), outputs)

    def record(self, entry: Entry) -> None:
        """Append `entry` to the ledger. Fails if another writer has already used its sequence number."""
        entries = self._followed_by(entry)
        for pending_entry in [
            candidate for candidate in entries if candidate.seq > self._published
        ]:
            self._entry_file(pending_entry.seq).publish_text(
                json.dumps(asdict(pending_entry)) + "\n"
            )
            self._published = pending_entry.seq
        self.entries = entries
        row_counts = {name: output.rows for name, output in entry.outputs.items()}
        log.info(
            "%s finished in %s: rows %s, totals %s",
            entry.job,
            self.location.path,
            row_counts,
            entry.totals,
        )

    def record_together(self, entries: Sequence[Entry]) -> None:
        """Atomically append multiple entries to the ledger."""
        for index, entry in enumerate(entries):
            self.record(
                entry if index else replace(entry, companions=list(entries[1:]))
            )

    def complete(self, source: Snapshot) -> None:
        """Make the target self-contained by copying unchanged source tables and consolidating the findings."""
        written_tables = self.tables()
        current_snapshot = self.over(source)
        pending_tables = {
            name: current_snapshot[name]
            for name in current_snapshot
            if name not in written_tables
        }
        last_completion = self.last(COMPLETION_JOB_NAME)
        if last_completion is None or any(
            FINDINGS_DIR in entry.outputs
            for entry in self.entries
            if entry.seq > last_completion.seq
        ):
            pending_tables["findings"] = self.findings()
        if pending_tables:
            self.commit(
                COMPLETION_JOB_NAME,
                Outcome(tables=pending_tables, renamed=source.renamed),
            )

    def over(self, source: Snapshot) -> Snapshot:
        """Return `source` with the changes of every committed job applied."""
        for entry in self.entries:
            loaders = {
                name: partial(self.read, output)
                for name, output in entry.tables.items()
            }
            source = source.replacing(loaders, entry.renamed)
        return source

    def tables(self) -> Snapshot:
        """Return the latest version of each table written to this target."""
        return self.over(Snapshot(self.spark, {}))

    def read(self, output: TableOutput) -> DataFrame:
        """Read all parts of `output`, applying its merge rule if it has one."""
        base_folder, *delta_folders = output.parts
        if output.merge is None or not delta_folders:
            return self._scan(output, [base_folder, *delta_folders])
        return output.merge.apply(
            self._scan(output, [base_folder]), self._scan(output, delta_folders)
        )

    def report(self, job: str) -> DataFrame:
        """Return the report from the latest run of `job`."""
        entry = self.last(job)
        if entry is None or REPORTS_DIR not in entry.outputs:
            raise SnapshotError(f"{self.location.path} holds no report of {job}")
        return self.read(entry.outputs[REPORTS_DIR])

    def findings(self) -> DataFrame:
        """Return all committed findings. Earlier runs are included, as a rerun may no longer see the original data."""
        entries = [entry for entry in self.entries if FINDINGS_DIR in entry.outputs]
        if not entries:
            return create_literal_df(self.spark, [], f"job string, {FINDING_COLUMNS}")
        findings_df = self._scan(
            entries[0].outputs[FINDINGS_DIR],
            [entry.outputs[FINDINGS_DIR].folder for entry in entries],
        )
        return (
            findings_df
            if len({entry.job for entry in entries}) == len(entries)
            else findings_df.distinct()
        )

    def ledger(self) -> DataFrame:
        """Return the ledger as a DataFrame with one row per committed job and per stream."""
        rows = (
            {name: getattr(entry, name) for name in _LEDGER_COLUMNS}
            for entry in self.entries
        )
        return create_literal_df(
            self.spark, rows, ", ".join(map(" ".join, _LEDGER_COLUMNS.items()))
        )

    def _followed_by(self, entry: Entry) -> list[Entry]:
        """Return the entries that are active after appending `entry` with the next sequence number."""
        active_entries = [
            other
            for other in self.entries
            if other.batch is None or other.job != entry.job
        ]
        seq = self.entries[-1].seq + 1 if self.entries else 1
        return [
            *active_entries,
            replace(entry, seq=seq, in_force=[other.seq for other in active_entries]),
        ]

    def _scan(self, output: TableOutput, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(json.loads(output.schema))
        return self.spark.read.schema(schema).parquet(
            *(f"{self.location.path}/{folder}" for folder in folders)
        )

    def _entry_file(self, seq: int) -> Location:
        return self.location / f"{LEDGER_DIR}/{seq:010d}.json"

    def _read_entry(self, seq: int) -> Entry:
        return Entry.from_dict(json.loads(self._entry_file(seq).read_text()))

    def _count_entries(self) -> int:
        """Count entries by binary search to avoid listing the ledger. Relies on sequence numbers being contiguous."""
        upper_bound = 1
        while self._entry_file(upper_bound).exists():
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                upper_bound // 2 + 1,
                key=lambda seq: not self._entry_file(seq).exists(),
            )
            - 1
        )


def _parts_to_keep(parts: dict[str, int]) -> dict[str, int]:
    """Return the parts that skip compaction: the oldest, as long as each has more rows than all newer ones combined.

    A row is therefore rewritten only when its part at least doubles, and the part count is logarithmic in the row count.
    """
    if len(parts) < _MAX_UNCOMPACTED_PARTS:
        return parts
    retained_parts = {}
    remaining_rows = sum(parts.values())
    for folder, row_count in parts.items():
        remaining_rows -= row_count
        if row_count <= remaining_rows:
            break
        retained_parts[folder] = row_count
    return retained_parts
