"""Positive tests and newly positive patients, derived from the master table as it has the best patient and county data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    expr,
    floor,
    lit,
)

from speclink.functions.dates import in_lookback_range
from speclink.operators.grouping import asc_nulls_last, count_by, first_per_key
from speclink.operators.joins import join_on
from speclink.vocabulary import NEGATIVE, POSITIVE

# Unlike the weekly windows for specimen counts, these don't overlap, so no case is reported twice.
WEEK_DAYS = 7

POSITIVE_COLUMNS = (
    "covid_id",
    "lims_id",
    "record_id",
    "date_collected",
    "date_received",
    "county",
)


def _in_week(report_date: date) -> Column:
    return in_lookback_range("date_received", report_date, WEEK_DAYS)


def select_count_columns(master: DataFrame) -> DataFrame:
    """Select the master columns required by this module's counts and the county series."""
    return master.select(*POSITIVE_COLUMNS, "test_result_cov")


def filter_positives(master: DataFrame) -> DataFrame:
    """Return the master rows with a positive result. A specimen that is linked twice appears twice."""
    return master.filter(col("test_result_cov") == POSITIVE.upper())


def get_first_positives(master: DataFrame, report_date: date) -> DataFrame:
    """Return each patient's earliest positive row by collection date; ``in_week`` flags receipt in the report week."""
    sort_columns = ("date_collected", "lims_id", "record_id", "date_received", "county")
    # The remaining columns only break ties between versions of a duplicate request, keeping the result deterministic.
    sort_order = asc_nulls_last(
        *sort_columns, *(name for name in master.columns if name not in sort_columns)
    )
    first_positives = first_per_key(filter_positives(master), ["covid_id"], sort_order)
    return first_positives.withColumn(
        "in_week", coalesce(_in_week(report_date), lit(False))
    )


def count_new_positives_by_day(first_positives: DataFrame) -> DataFrame:
    """Count the report week's ``get_first_positives`` rows by received date."""
    return count_by(
        first_positives.filter("in_week"),
        "date_received",
        lit(POSITIVE.upper()).alias("test_result_cov"),
    )


def count_new_patients_by_county(first_positives: DataFrame) -> DataFrame:
    """Count the report week's ``get_first_positives`` rows by county."""
    return count_by(first_positives.filter("in_week"), "county").withColumnRenamed(
        "n", "new_patients"
    )


def count_positive_tests_by_county(master: DataFrame, report_date: date) -> DataFrame:
    """Count the report week's positive master rows by county."""
    weekly_positives = filter_positives(master).filter(_in_week(report_date))
    return count_by(weekly_positives, "county").withColumnRenamed("n", "positive_tests")


def county_week_history(
    master: DataFrame, first_positives: DataFrame, report_date: date
) -> DataFrame:
    """Aggregate tests, positives, positivity rate and new patients by county for each week up to the report date."""
    latest_report_date = lit(report_date)
    weeks_ago = floor(
        (datediff(latest_report_date, "date_received") - 1) / WEEK_DAYS
    ).cast("int")
    group_keys = [
        date_sub(latest_report_date, weeks_ago * WEEK_DAYS).alias("report_date"),
        "county",
    ]
    is_before_report_date = col("date_received") < report_date

    result = col("test_result_cov")
    test_counts = (
        master.filter(
            is_before_report_date & result.isin(POSITIVE.upper(), NEGATIVE.upper())
        )
        .groupBy(*group_keys)
        .agg(
            count("*").alias("tests"),
            count_if(result == POSITIVE.upper()).alias("positive_tests"),
        )
        .withColumn("positivity", expr("positive_tests / tests"))
    )
    patient_counts = (
        first_positives.filter(is_before_report_date)
        .groupBy(*group_keys)
        .agg(count("*").alias("new_patients"))
    )
    return join_on(
        test_counts, patient_counts, ["report_date", "county"], "left"
    ).fillna(0, "new_patients")
