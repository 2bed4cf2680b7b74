"""Predefined queries that run a job end to end from the raw sources and return its main table."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from speclink.concurrency import run_in_parallel
from speclink.defaults import REPORT_DATE, RUN_TIME
from speclink.jobs import build, daily, lookup, tracking, weekly
from speclink.plans.snapshot import Snapshot
from speclink.sources.files import output_folder
from speclink.sources.schemas import LOOKUPS


def _build_tables(spark: SparkSession, data_dir: str, output_dir: str | None) -> str:
    """Write the build's tables and return their directory."""
    tables_dir = output_folder(spark, output_dir)
    build.write_tables(spark, data_dir, tables_dir, RUN_TIME)
    return tables_dir


def master_build(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    run_time: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all nine build outputs and return the stored master table."""
    return build.run(
        spark, data_dir, output_folder(spark, output_dir), report_date, run_time
    )[build.MASTER_TABLE]


def weekly_report(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the tables, write the weekly report from them, and return its daily summary."""
    tables_dir = _build_tables(spark, data_dir, output_dir)
    return weekly.run(spark, data_dir, tables_dir, tables_dir, report_date, RUN_TIME)[
        "weekly_report"
    ]


def report_display(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    run_time: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the tables, write both formatted, timestamped reports, and return the weekly report's cells."""
    tables_dir = _build_tables(spark, data_dir, output_dir)
    display_outputs, _ = run_in_parallel(
        spark,
        lambda: weekly.write_display_report(
            spark, data_dir, tables_dir, tables_dir, report_date, run_time
        ),
        lambda: tracking.run(spark, tables_dir, tables_dir, report_date, run_time),
    )
    return display_outputs["report_display"]


def tracking_report(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the tables, write the tracking report from them, and return its lines."""
    tables_dir = _build_tables(spark, data_dir, output_dir)
    return tracking.run(spark, tables_dir, tables_dir, report_date, RUN_TIME)[
        "tracking_report"
    ]


def record_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the tables, then write and return the master rows matching the ``lookups`` source."""
    snapshot = Snapshot(spark, data_dir)
    lookups = snapshot.read(LOOKUPS)
    headers = snapshot.export_headings()
    tables_dir = _build_tables(spark, data_dir, output_dir)
    return lookup.run(spark, tables_dir, tables_dir, lookups, headers)["record_lookup"]


def daily_run(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    run_time: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the daily job's build stage, resume with the remaining stages, and return each output's row count."""
    output_root = output_folder(spark, output_dir)
    daily.run(spark, data_dir, output_root, report_date, run_time, last_stage="build")
    daily.run(spark, data_dir, output_root, report_date, run_time)
    return daily.build_delivery_manifest(spark, output_root, report_date)
