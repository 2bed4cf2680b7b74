"""Run the build and both reports as a single resumable job."""

from __future__ import annotations

import logging
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from speclink.concurrency import run_in_parallel
from speclink.jobs import build, tracking, weekly
from speclink.jobs.tables import MASTER_TABLE, ORDER_TABLE, SPECIMEN_TABLE, BuildTables
from speclink.operators.joins import union_by_name
from speclink.sources import files
from speclink.sources.csv_files import read_csv

logger = logging.getLogger(__name__)

STAGES = ("build", "tracking", "weekly")

# Outputs delivered to downstream consumers, by directory name.
DELIVERED_TABLES = (SPECIMEN_TABLE, ORDER_TABLE, MASTER_TABLE)
DELIVERED_FILES = (
    "unmatched_specimens",
    "unmatched_requests",
    "provider_call_list",
    "clinical_extract",
    "master_export",
    "new_matches",
    "follow_up_list",
    "weekly_report",
    "weekly_received",
    "weekly_released",
    "weekly_tests_used",
    "weekly_results",
    "weekly_new_positives",
    "weekly_county_positives",
    "weekly_county_new_patients",
)


def daily_output_dir(output_dir: str, report_date: date) -> str:
    """Return the date's output directory. Each date has its own, so a new build never overwrites tables in use."""
    return f"{output_dir}/{report_date.isoformat()}"


def run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    report_date: date,
    run_time: datetime,
    last_stage: str = STAGES[-1],
) -> list[str]:
    """Run the report date's incomplete stages up to and including ``last_stage`` and return their names.

    A stage is marked complete only after all its outputs are written. An interrupted stage is therefore
    rerun from the start, and the reports never run against an incomplete build.
    """
    run_dir = daily_output_dir(output_dir, report_date)
    actions = {
        "build": lambda: build.run(spark, data_dir, run_dir, report_date, run_time),
        "tracking": lambda: tracking.run(
            spark, run_dir, run_dir, report_date, run_time
        ),
        "weekly": lambda: weekly.run(
            spark, data_dir, run_dir, run_dir, report_date, run_time
        ),
    }
    executed_stages = []
    for stage in STAGES[: STAGES.index(last_stage) + 1]:
        marker_path = f"{run_dir}/_complete/{stage}"
        if files.exists(spark, marker_path):
            logger.info("Stage %s is already complete for %s", stage, report_date)
            continue
        logger.info("Running stage %s for %s", stage, report_date)
        actions[stage]()
        files.touch(spark, marker_path)
        executed_stages.append(stage)
    return executed_stages


def build_delivery_manifest(
    spark: SparkSession, output_dir: str, report_date: date
) -> DataFrame:
    """List each delivered ``output`` of a completed run with the ``row_count`` read from its files."""
    run_dir = daily_output_dir(output_dir, report_date)
    tables = BuildTables.latest(spark, run_dir)

    def count_rows(name: str) -> DataFrame:
        df = (
            tables.read(name)
            if name in DELIVERED_TABLES
            else read_csv(spark, f"{run_dir}/{name}")
        )
        return df.select(lit(name).alias("output"), count("*").alias("row_count"))

    return union_by_name(
        *run_in_parallel(
            spark,
            *(partial(count_rows, name) for name in DELIVERED_TABLES + DELIVERED_FILES),
        )
    )
