"""Command-line interface: ``python -m bedledger``."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from bedledger.incremental.backfill import MonthEndArchive
from bedledger.jobs.catalog import JOBS
from bedledger.jobs.comparisons import allocation_month_end_backfill
from bedledger.refresh import REPORTS, publish_reports, refresh_extract, sheet_of
from bedledger.session import build_session
from bedledger.settings import Settings, SettingsError, load_settings
from bedledger.sinks.snapshot import Snapshot, list_snapshots
from bedledger.sources.tables import RULE_TABLES, SourceError, read_validated_tables


def main(argv: Sequence[str] | None = None) -> int:
    """Run a single command. Exit with code 2 on invalid settings or missing tables."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, job in JOBS.items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("bedledger").setLevel(logging.INFO)
    try:
        settings = load_settings(options.config)
        options.action(build_session(), settings, options)
    except (SettingsError, SourceError) as error:
        parser.exit(2, f"error: {error}\n")
    return 0


def _refresh(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """publish the reports in full"""
    for target, row_count in publish_reports(
        spark, settings, options.report or REPORTS, options.run
    ):
        print(f"{target}: {row_count} rows")


def _extract(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """publish the result of a warehouse query"""
    row_count = refresh_extract(spark, settings, options.name)
    print(f"{settings.target_of(options.name)}: {row_count} rows")


def _run(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """run a job and store its result"""
    job = JOBS[options.name]
    path = settings.path_of(options.name)
    writes_output = "target" in inspect.signature(job).parameters
    result_df = (
        job(spark, settings.source, path)
        if writes_output
        else job(spark, settings.source)
    )
    if options.sheet:
        sheet = sheet_of(spark, settings, options.name)
        row_count = sheet.replace(result_df)
        print(*sheet.files(), sep="\n")
    else:
        row_count = (
            result_df.count()
            if writes_output
            else Snapshot(spark, path).replace(result_df)
        )
    print(f"{settings.target_of(options.name)}: {row_count} rows")


def _rebuild(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """replace chosen months of the month-end archive, stale or not"""
    job_name = allocation_month_end_backfill.__name__
    tables = read_validated_tables(spark, settings.source, *RULE_TABLES)
    archive = MonthEndArchive(spark, settings.path_of(job_name))
    row_count = archive.rebuild(*tables, sorted(set(options.months)))
    print(f"{settings.target_of(job_name)}: {row_count} rows")


def _unused(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """list the folders of replaced and failed writes"""
    for snapshot in list_snapshots(spark, settings.root):
        for folder in snapshot.unused_folders():
            print(folder)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("bedledger", description="Allocation and property reports")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, action) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=action.__doc__)
        subparser.add_argument(
            "--config", required=True, help="TOML file with the source and root"
        )
        subparser.set_defaults(action=action)
        return subparser

    def month(text: str) -> date:
        return date.fromisoformat(f"{text}-01")

    subparsers.add_parser("list", help="list the jobs")
    refresh_parser = add_command("refresh", _refresh)
    refresh_parser.add_argument(
        "--report", action="append", choices=REPORTS, help="default: both"
    )
    refresh_parser.add_argument(
        "--run", type=int, help="its number; a restart skips finished targets"
    )
    add_command("extract", _extract).add_argument(
        "name", help="a section under [extracts]"
    )
    run_parser = add_command("run", _run)
    run_parser.add_argument("name", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "--sheet", action="store_true", help="store the result as CSV files"
    )
    add_command("rebuild", _rebuild).add_argument(
        "months", nargs="+", type=month, metavar="YYYY-MM"
    )
    add_command("unused", _unused)
    return parser
