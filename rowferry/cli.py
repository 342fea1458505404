"""Migrate a database snapshot from one schema version to the next."""

from __future__ import annotations

import argparse
import json
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rowferry.jobs.audits.areas import AREA_CHECKS
from rowferry.jobs.audits.expectations import record_old_values
from rowferry.jobs.framework import open_target
from rowferry.operators.findings import summarize_findings
from rowferry.plans.audits import AUDITS, audit_target
from rowferry.plans.database import upgrade_database
from rowferry.plans.directory import get_all_jobs
from rowferry.plans.dry_run import preview_changes
from rowferry.plans.everything import upgrade_everything
from rowferry.plans.expectations import confirm_expectations
from rowferry.plans.verification import UPGRADE_CHECKS, verify_target
from rowferry.session import build_session
from rowferry.sources.files import describe_snapshot, import_snapshot, open_snapshot
from rowferry.sources.jdbc import export_database, load_database
from rowferry.sources.snapshot import SnapshotError
from rowferry.sources.target import Target
from rowferry.streaming.batches import Inbox
from rowferry.streaming.messages import (
    stream_last_customer_message,
    stream_message_catch_up,
)
from rowferry.streaming.properties import stream_property_upserts

log = logging.getLogger("rowferry")

EXIT_CHECKS_FAILED, EXIT_BAD_SNAPSHOT = 1, 3
PASSWORD_ENV_VAR = "ROWFERRY_DB_PASSWORD"
STREAM_FORMATS = ("parquet", "orc", "json")
EXPORT_FORMATS = (*STREAM_FORMATS, "csv")

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame]


def _get_credentials(args: Arguments) -> dict[str, str]:
    given = {"user": args.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    return {key: value for key, value in given.items() if value}


def _export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy a live database into a snapshot folder."""
    return export_database(spark, args.url, args.target, _get_credentials(args))


def _load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Create a snapshot's tables in an empty database."""
    return load_database(
        spark, open_snapshot(spark, args.source), args.url, _get_credentials(args)
    )


def _describe(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate an export and count its rows."""
    return describe_snapshot(spark, args.source, args.format)


def _import(spark: SparkSession, args: Arguments) -> DataFrame:
    """Convert an export to a typed Parquet snapshot."""
    return import_snapshot(
        spark, args.source, args.target, args.format, args.file_store
    )


def _preview(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count the rows and cells that some jobs would change."""
    return preview_changes(
        spark, args.source, [get_all_jobs()[name] for name in args.jobs]
    )


def _run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one job and show its report."""
    return get_all_jobs()[args.job](
        spark, args.source, args.target, **json.loads(args.options)
    )


def _complete(spark: SparkSession, args: Arguments) -> DataFrame:
    """Turn a target of single jobs into a snapshot that stands on its own."""
    target = open_target(spark, args.source, args.target, "complete")
    target.complete(open_snapshot(spark, args.source))
    return target.ledger().orderBy("seq")


def _upgrade(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run or resume the upgrade and show its ledger."""
    upgrade = upgrade_everything if args.everything else upgrade_database
    return upgrade(spark, args.source, args.target).orderBy("seq")


def _verify(spark: SparkSession, args: Arguments) -> DataFrame:
    """Check a target against its source; exits with 1 if a check fails."""
    checks = (*UPGRADE_CHECKS, *AREA_CHECKS) if args.everything else UPGRADE_CHECKS
    return verify_target(spark, args.source, args.target, checks)


def _audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Audit one subject of a target against its source; exits with 1 if that fails."""
    return audit_target(spark, args.source, args.target, args.subject)


def _record(spark: SparkSession, args: Arguments) -> DataFrame:
    """Before the upgrade, record in the target what the source shows."""
    return record_old_values(spark, args.source, args.target)


def _confirm(spark: SparkSession, args: Arguments) -> DataFrame:
    """Check a target against that record alone and show what differs; exits with 1 if anything does."""
    return confirm_expectations(spark, args.target).where("result = 'FAIL'")


def _follow(spark: SparkSession, args: Arguments) -> DataFrame:
    """Catch up on files that arrive in an inbox."""
    inbox = Inbox(args.inbox, args.format, poll_every=args.poll_every)
    if args.stream == "properties":
        return stream_property_upserts(spark, inbox, args.target)
    stream = (
        stream_message_catch_up
        if args.stream == "messages"
        else stream_last_customer_message
    )
    return stream(spark, args.source, inbox, args.target)


def _ledger(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the jobs finished in a target."""
    return Target(spark, args.target).ledger().orderBy("seq")


def _findings(spark: SparkSession, args: Arguments) -> DataFrame:
    """Summarize the records in a target that need a decision."""
    return summarize_findings(Target(spark, args.target).findings()).orderBy(
        "reason", "table_name"
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rowferry", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of the result to print"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("jobs", help="List the jobs.").set_defaults(command=None)

    def add(
        command: Command, *positionals: str, formats: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        for name in positionals:
            sub.add_argument(name)
        if formats:
            sub.add_argument("--format", default="parquet", choices=formats)
        return sub

    job_name = {"choices": get_all_jobs(), "metavar": "job"}
    for transfer in (add(_export, "url", "target"), add(_load, "source", "url")):
        transfer.add_argument(
            "--user", help=f"the password is read from {PASSWORD_ENV_VAR}"
        )
    add(_describe, "source", formats=EXPORT_FORMATS)
    importing = add(_import, "source", "target", formats=EXPORT_FORMATS)
    importing.add_argument("--file-store", help="the folder of attachment files")
    add(_preview, "source").add_argument("jobs", nargs="+", **job_name)
    run = add(_run, "source")
    run.add_argument("job", **job_name)
    run.add_argument("--target")
    run.add_argument(
        "--options", default="{}", help="the job's keyword arguments as a JSON object"
    )
    add(_complete, "source", "target")
    add(_upgrade, "source", "target").add_argument(
        "--everything", action="store_true", help="run all jobs"
    )
    add(_verify, "source", "target").add_argument(
        "--everything", action="store_true", help="check every area"
    )
    add(_audit, "source", "target").add_argument("subject", choices=AUDITS)
    add(_record, "source", "target")
    add(_confirm, "target")
    follow = add(_follow, "source", "inbox", "target", formats=STREAM_FORMATS)
    follow.add_argument("stream", choices=["messages", "replies", "properties"])
    follow.add_argument(
        "--poll-every",
        help="keep running and look for files this often, such as '1 minute'",
    )
    add(_ledger, "target")
    add(_findings, "target")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command is None:
        for name, job in get_all_jobs().items():
            print(f"{name:35}{job.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        args.command(spark, args).show(args.rows, truncate=80)
    except SnapshotError as error:
        log.error("%s", error)
        return EXIT_BAD_SNAPSHOT
    judging = args.command in (_verify, _audit, _confirm)
    if judging and Target(spark, args.target).entries[-1].totals["verdict"] != "PASS":
        return EXIT_CHECKS_FAILED
    return 0
