"""Run the batch jobs from a shell or a scheduler."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from speclink.jobs import build, daily, ingest, lookup, tracking, update, weekly
from speclink.plans.reports.weekly import WEEK_DAYS
from speclink.plans.snapshot import Snapshot
from speclink.session import build_session
from speclink.sources.schemas import LOOKUPS, SOURCES
from speclink.sources.tables import read_column_map, read_workbook_headings


def _print_written_outputs(output_dir: str, names: Iterable[str]) -> None:
    for name in names:
        print(f"wrote {name} in {output_dir}")


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store a source's exported workbooks or CSV files as its table in the data folder."""
    source, headers = SOURCES[args.source], None
    if args.map:
        headers = read_column_map(spark, args.data, args.map)
    elif args.full_layout:
        headers = read_workbook_headings(spark, args.data, source)
    _print_written_outputs(
        args.data,
        ingest.run(spark, args.export, args.data, source, args.format, headers),
    )


def _run_ingest_delivery(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store all five sources of a delivery in the data folder, or none if any file can't be loaded."""
    _print_written_outputs(
        args.data, ingest.take_delivery(spark, args.delivery, args.data)
    )


def _run_build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Link the sources and write the master with its review lists and extracts."""
    _print_written_outputs(
        args.output, build.run(spark, args.data, args.output, args.date, args.time)
    )


def _run_update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a build's tables up to date with a folder of new source rows, and write the master's changes."""
    _print_written_outputs(
        args.tables, update.run(spark, args.data, args.tables, args.delivery, args.time)
    )


def _run_display(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the weekly report as its readers see it, formatted and stamped."""
    _print_written_outputs(
        f"{args.output}/display",
        weekly.write_display_report(
            spark, args.data, args.tables, args.output, args.date, args.time
        ),
    )


def _run_weekly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the weekly report from a build's tables."""
    _print_written_outputs(
        args.output,
        weekly.run(
            spark, args.data, args.tables, args.output, args.date, args.time, args.days
        ),
    )


def _run_tracking(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the specimen-tracking report and the follow-up list from a build's tables."""
    _print_written_outputs(
        args.output, tracking.run(spark, args.tables, args.output, args.date, args.time)
    )


def _run_lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Pull master rows by id; without any id, those that the lookups table asks for."""
    snapshot = Snapshot(spark, args.data)
    criteria = (args.specimen, args.record, args.range)
    lookups = (
        lookup.build_lookup_table(spark, *criteria)
        if any(criteria)
        else snapshot.read(LOOKUPS)
    )
    _print_written_outputs(
        args.output,
        lookup.run(
            spark, args.tables, args.output, lookups, snapshot.export_headings()
        ),
    )


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the build and both reports, skipping what is already complete for the date."""
    executed_stages = daily.run(spark, args.data, args.output, args.date, args.time)
    print(
        f"stages run: {', '.join(executed_stages) or 'none'}; outputs are in {daily.daily_output_dir(args.output, args.date)}"
    )
    daily.build_delivery_manifest(spark, args.output, args.date).show(truncate=False)


def _build_parser(now: datetime) -> argparse.ArgumentParser:
    options = {
        "--data": {"required": True, "help": "folder of the source tables"},
        "--tables": {"required": True, "help": "output folder of a build"},
        "--output": {"required": True, "help": "folder to write to"},
        "--date": {
            "type": date.fromisoformat,
            "default": now.date(),
            "help": "report date (default: today)",
        },
        "--time": {
            "type": datetime.fromisoformat,
            "default": now,
            "help": "time to stamp (default: now)",
        },
        "--days": {
            "type": int,
            "default": WEEK_DAYS,
            "help": "length of the report week (default: %(default)s)",
        },
        "--specimen": {
            "type": int,
            "nargs": "+",
            "default": [],
            "help": "specimen numbers",
        },
        "--record": {"nargs": "+", "default": [], "help": "record ids, such as WY12"},
        "--range": {
            "type": int,
            "nargs": 2,
            "action": "append",
            "default": [],
            "metavar": ("FIRST", "LAST"),
        },
        "--source": {"required": True, "choices": SOURCES},
        "--export": {"required": True, "help": "exported file, or folder of files"},
        "--format": {"required": True, "choices": ingest.READERS},
        "--map": {
            "help": "name of the column map that translates the export's headings"
        },
        "--full-layout": {
            "action": "store_true",
            "help": "expect the columns that workbook_columns lists",
        },
        "--delivery": {"required": True, "help": "folder of what has newly arrived"},
    }
    commands = {
        "ingest": (
            _run_ingest,
            "--source --export --format --data --map --full-layout",
        ),
        "deliver": (_run_ingest_delivery, "--delivery --data"),
        "build": (_run_build, "--data --output --date --time"),
        "update": (_run_update, "--data --tables --delivery --time"),
        "weekly": (_run_weekly, "--data --tables --output --date --time --days"),
        "display": (_run_display, "--data --tables --output --date --time"),
        "tracking": (_run_tracking, "--tables --output --date --time"),
        "lookup": (_run_lookup, "--data --tables --output --specimen --record --range"),
        "daily": (_run_daily, "--data --output --date --time"),
    }
    parser = argparse.ArgumentParser(prog="speclink", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (handler, flags) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for flag in flags.split():
            subparser.add_argument(flag, **options[flag])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job. This is the only place the date and time default to now."""
    args = _build_parser(datetime.now().replace(microsecond=0)).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("speclink").setLevel(logging.INFO)
    args.action(build_session(), args)
