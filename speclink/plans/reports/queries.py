"""Query entry points that each compute one report table directly from the raw sources."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from speclink.concurrency import run_in_parallel
from speclink.defaults import REPORT_DATE, RUN_TIME
from speclink.functions.dates import lookback_range
from speclink.operators.checkpoints import materialize
from speclink.plans.master.assembly import reportable_master
from speclink.plans.reports import cumulative, positives, series, tracking, weekly
from speclink.plans.reports.outputs import write_report_table
from speclink.plans.snapshot import Snapshot
from speclink.plans.specimens import table
from speclink.sources.files import output_folder
from speclink.sources.schemas import BENCH_COUNTS, CODE_LABELS, LAB_RESULTS


def _load_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    return Snapshot(spark, data_dir).reportable_specimens()


def _load_week_specimens(
    spark: SparkSession, data_dir: str, report_date: date, days: int = weekly.WEEK_DAYS
) -> DataFrame:
    lab_results = Snapshot(spark, data_dir).read(LAB_RESULTS)
    return table.reportable_specimens(
        table.build_specimens_received_between(
            lab_results, *lookback_range(report_date, days)
        )
    )


def _load_master(
    spark: SparkSession, data_dir: str, patient_ids: bool = False
) -> DataFrame:
    return Snapshot(spark, data_dir).reportable_master(patient_ids)


def _write(name: str, df: DataFrame, output_dir: str | None) -> DataFrame:
    return write_report_table(name, df, output_folder(df.sparkSession, output_dir))


def weekly_summary_seven_days(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    days: int = 7,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the report week's counts by day and category, and write them as a CSV pivoted by category."""
    counts = materialize(
        weekly.count_by_category(
            _load_week_specimens(spark, data_dir, report_date, days), report_date, days
        )
    )
    _write("weekly_summary_matrix", weekly.pivot_category_counts(counts), output_dir)
    return counts


def weekly_received(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the report week's specimen counts by received date as CSV."""
    return _write(
        "weekly_received",
        weekly.count_received(_load_week_specimens(spark, data_dir, report_date)),
        output_dir,
    )


def weekly_released(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the report week's specimen counts by release date and received date as CSV."""
    return _write(
        "weekly_released",
        weekly.count_released(_load_week_specimens(spark, data_dir, report_date)),
        output_dir,
    )


def weekly_tests_used(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write test counts for the report week's specimens by release date and assay as CSV."""
    return _write(
        "weekly_tests_used",
        weekly.count_assays_used(_load_week_specimens(spark, data_dir, report_date)),
        output_dir,
    )


def weekly_results(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the report week's daily result counts as CSV, filling in missing dates."""
    return _write(
        "weekly_results",
        weekly.count_results(
            _load_week_specimens(spark, data_dir, report_date), report_date
        ),
        output_dir,
    )


def weekly_line_lists(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the report week's positive, inconclusive, invalid, rejected and rerun specimens."""
    return weekly.build_line_lists(_load_week_specimens(spark, data_dir, report_date))


def first_positives(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each patient's first positive test, flagged if it was received in the past week."""
    results = positives.select_count_columns(
        _load_master(spark, data_dir, patient_ids=True)
    )
    return positives.get_first_positives(results, report_date).drop("test_result_cov")


def weekly_new_positive_list(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the full master row for each of the past week's newly positive patients, for contact tracing."""
    first_positives_df = positives.get_first_positives(
        _load_master(spark, data_dir, patient_ids=True), report_date
    )
    return first_positives_df.filter("in_week").drop("in_week")


def weekly_new_positives(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the past week's counts of newly positive patients by day as CSV."""
    first_positives_df = first_positives(spark, data_dir, report_date)
    return _write(
        "weekly_new_positives",
        positives.count_new_positives_by_day(first_positives_df),
        output_dir,
    )


def weekly_county_positives(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the past week's positive test counts by county as CSV."""
    counts = positives.count_positive_tests_by_county(
        _load_master(spark, data_dir), report_date
    )
    return _write("weekly_county_positives", counts, output_dir)


def weekly_county_new_patients(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the past week's counts of newly positive patients by county as CSV."""
    first_positives_df = first_positives(spark, data_dir, report_date)
    return _write(
        "weekly_county_new_patients",
        positives.count_new_patients_by_county(first_positives_df),
        output_dir,
    )


def county_week_history(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return county-level metrics for every report week to date."""
    results = materialize(
        positives.select_count_columns(_load_master(spark, data_dir, patient_ids=True))
    )
    return positives.county_week_history(
        results, positives.get_first_positives(results, report_date), report_date
    )


def cumulative_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all specimens received to date by lab status."""
    return cumulative.count_by_status(_load_specimens(spark, data_dir))


def cumulative_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all specimens received to date by final result."""
    return cumulative.count_by_result(_load_specimens(spark, data_dir))


def turnaround_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of specimen turnaround times, in days from receipt to release."""
    return cumulative.turnaround_distribution(_load_specimens(spark, data_dir))


def bench_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare manual bench counts with automated counts by release date and assay."""
    snapshot = Snapshot(spark, data_dir)
    return cumulative.reconcile_bench_counts(
        snapshot.reportable_specimens(), snapshot.read(BENCH_COUNTS)
    )


def received_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count specimens received per day, with a seven-point rolling mean and a running total."""
    return series.build_received_series(_load_specimens(spark, data_dir))


def turnaround_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count specimens by received date and turnaround time bucket."""
    return series.build_turnaround_series(_load_specimens(spark, data_dir))


def result_series(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return a gap-filled daily series for each final result since testing began."""
    return series.build_result_series(_load_specimens(spark, data_dir), report_date)


def result_chart_stacks(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the result series with offsets for the stacked daily and cumulative charts."""
    return series.with_stack_offsets(result_series(spark, data_dir, report_date))


def county_series(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return a gap-filled daily series of positive tests for each county."""
    return series.build_county_series(_load_master(spark, data_dir), report_date)


def weekly_chart_data(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the recent rows of all four daily series in one table."""
    snapshot = Snapshot(spark, data_dir)
    linkage = snapshot.master_linkage(more_specimen_columns=table.REPORT_COLUMNS)
    specimen_counts, master = run_in_parallel(
        spark,
        lambda: materialize(
            cumulative.aggregate_specimen_counts(
                table.reportable_specimens(linkage.specimens)
            )
        ),
        lambda: reportable_master(
            linkage.master(snapshot.read(CODE_LABELS), RUN_TIME, patient_ids=False)
        ),
    )
    chart_data = series.build_chart_data(
        series.build_received_series(specimen_counts, weight="n"),
        series.build_turnaround_series(specimen_counts, weight="n"),
        series.build_result_series(specimen_counts, report_date, weight="n"),
        series.build_county_series(master, report_date),
    )
    return series.filter_recent_chart_data(chart_data, report_date)


def backlog_series(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the number of specimens awaiting release and the age of the oldest for each day to date."""
    return series.build_backlog_series(_load_specimens(spark, data_dir), report_date)


def status_funnel(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Count specimens and portal orders by stage and status."""
    snapshot = Snapshot(spark, data_dir)
    return tracking.build_status_funnel(
        snapshot.reportable_specimens(), snapshot.orders(), report_date
    )


def request_funnel(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Count requests with a specimen in transit and linked specimens in testing."""
    return tracking.request_funnel(_load_master(spark, data_dir), report_date)


def released_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count released specimens by final result and add the grand total."""
    return tracking.count_released_results(_load_specimens(spark, data_dir))


def incoming_by_submitter(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Rank submitters by number of specimens in transit."""
    return tracking.rank_submitters_by_incoming(
        _load_master(spark, data_dir), report_date
    )


def follow_up_list(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a CSV of unreleased specimens received before the report date."""
    return _write(
        "follow_up_list",
        tracking.follow_up_list(_load_specimens(spark, data_dir), report_date),
        output_dir,
    )
