"""Generate the daily specimen-tracking report from the master build's tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from speclink.concurrency import run_in_parallel
from speclink.jobs.tables import ORDER_TABLE, BuildTables
from speclink.operators.checkpoints import materialize, materialize_counts
from speclink.operators.grouping import count_by
from speclink.plans.reports import display, tracking
from speclink.plans.reports.outputs import write_report_tables


def build_report_lines(tables: BuildTables, report_date: date) -> DataFrame:
    """Build the report lines, scanning each stored table only once."""
    specimen_counts, order_counts, open_rows = run_in_parallel(
        tables.spark,
        lambda: materialize_counts(
            count_by(
                tables.reportable_specimens(),
                "date_received",
                "status",
                "test_result_cov",
            )
        ),
        lambda: count_by(tables.read(ORDER_TABLE), "status"),
        lambda: materialize(tracking.filter_open_rows(tables.reportable_master())),
    )
    return tracking.report_lines(
        tracking.build_status_funnel(
            specimen_counts, order_counts, report_date, weight="n"
        ),
        tracking.request_funnel(open_rows, report_date),
        tracking.count_released_results(specimen_counts, weight="n"),
        tracking.count_incoming(open_rows, report_date),
    )


def run(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str,
    report_date: date,
    run_time: datetime,
) -> dict[str, DataFrame]:
    """Write the report, its timestamp and the follow-up list as CSV. ``tables_dir`` is the build's output directory."""
    tables = BuildTables.latest(spark, tables_dir)
    builders = {
        "tracking_report": lambda: build_report_lines(tables, report_date),
        "follow_up_list": lambda: tracking.follow_up_list(
            tables.reportable_specimens(), report_date
        ),
        "tracking_stamp": lambda: display.build_timestamp_table(
            spark, display.TRACKING_TIMESTAMP_FORMAT, report_date, run_time
        ),
    }
    return write_report_tables(spark, builders, output_dir)
