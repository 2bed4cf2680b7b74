"""Daily time series for the report charts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from speclink.defaults import FIRST_TESTING_DAY
from speclink.functions.dates import days_before
from speclink.functions.text import position_in
from speclink.operators.calendar import (
    build_date_spine,
    fill_missing_dates,
    rolling_mean,
    running_total,
)
from speclink.operators.grouping import asc_nulls_last, count_by
from speclink.operators.joins import union_by_name
from speclink.plans.reports.positives import filter_positives
from speclink.plans.reports.weekly import WEEK_DAYS
from speclink.vocabulary import (
    INCONCLUSIVE,
    INVALID,
    NEGATIVE,
    NOT_TESTED,
    POSITIVE,
    RESULT_ORDER,
    UNRUN,
)

CHART_COLUMNS = (
    "chart",
    "series",
    "date_received",
    "n",
    "sevendayavg",
    "running_total",
)

# Bottom-to-top order for stacked charts. Small categories go next to the axis so they are easier to compare.
STACK_ORDER = (POSITIVE, INCONCLUSIVE, INVALID, NOT_TESTED, UNRUN, NEGATIVE)


def build_received_series(specimens: DataFrame, weight: str | None = None) -> DataFrame:
    """Count specimens by received date, with a seven-row rolling mean and running total. Empty days are skipped."""
    date_window = Window.orderBy("date_received")
    return count_by(specimens, "date_received", weight=weight).withColumns(
        {
            "sevendayavg": rolling_mean("n", date_window),
            "cum_total": running_total("n", date_window),
        }
    )


def build_turnaround_series(
    specimens: DataFrame, weight: str | None = None
) -> DataFrame:
    """Count specimens by received date and turnaround time bucket. Negative turnaround times get a null bucket."""
    days = col("turnaround_time")
    bucket = (
        when(days.isNull(), "Unreleased")
        .when(days >= 3, "3+")
        .when(days >= 0, days.cast("string"))
    )
    return count_by(specimens, "date_received", bucket.alias("bucket"), weight=weight)


def build_result_series(
    specimens: DataFrame,
    report_date: date,
    first_day: date = FIRST_TESTING_DAY,
    weight: str | None = None,
) -> DataFrame:
    """Build a gap-filled daily series per result, with a seven-day mean and running total for standard results."""
    counts = count_by(specimens, "date_received", "test_result_cov", weight=weight)
    result_window = Window.partitionBy("test_result_cov").orderBy("date_received")
    is_standard = col("test_result_cov").isin(*RESULT_ORDER)
    return fill_missing_dates(
        counts, "date_received", "test_result_cov", first_day, report_date
    ).withColumns(
        {
            "sevendayavg": when(is_standard, rolling_mean("n", result_window)),
            "cum_result": when(is_standard, running_total("n", result_window)),
        }
    )


def with_stack_offsets(results: DataFrame) -> DataFrame:
    """Add the stacked bar layer number and the daily and cumulative offsets to ``build_result_series`` output."""
    result = coalesce("test_result_cov", lit(UNRUN))
    stack_window = Window.partitionBy("date_received").orderBy(
        *asc_nulls_last(position_in(result, STACK_ORDER), result)
    )
    return results.withColumns(
        {
            "layer": row_number().over(stack_window),
            "n_below": running_total("n", stack_window) - col("n"),
            "cum_below": running_total("cum_result", stack_window) - col("cum_result"),
        }
    )


def build_county_series(
    master: DataFrame, report_date: date, first_day: date = FIRST_TESTING_DAY
) -> DataFrame:
    """Build gap-filled daily positive test counts and running totals per county. The incomplete report date counts as 0."""
    counts = count_by(
        filter_positives(master).filter(col("date_received") < report_date),
        "date_received",
        "county",
    )
    county_window = Window.partitionBy("county").orderBy("date_received")
    filled = fill_missing_dates(
        counts, "date_received", "county", first_day, report_date
    )
    return filled.withColumn("cum_county", running_total("n", county_window))


def build_chart_data(
    received: DataFrame, turnaround: DataFrame, results: DataFrame, counties: DataFrame
) -> DataFrame:
    """Union the four series into one table, labeled by the ``chart`` and ``series`` columns."""
    series_by_chart = {
        "received": received.withColumnRenamed("cum_total", "running_total"),
        "turnaround": turnaround.withColumnRenamed("bucket", "series"),
        "results": results.withColumnsRenamed(
            {"test_result_cov": "series", "cum_result": "running_total"}
        ),
        "counties": counties.withColumnsRenamed(
            {"county": "series", "cum_county": "running_total"}
        ),
    }
    return union_by_name(
        *(df.withColumn("chart", lit(chart)) for chart, df in series_by_chart.items())
    ).select(*CHART_COLUMNS)


def filter_recent_chart_data(
    chart_data: DataFrame, report_date: date, days: int = WEEK_DAYS
) -> DataFrame:
    """Drop ``build_chart_data`` rows before the report week. Rolling means and totals still include earlier days.

    The received chart ends at the report date; the turnaround chart also keeps erroneous future received dates.
    """
    date_received = col("date_received")
    is_future_receipt = (col("chart") == "received") & (date_received > report_date)
    return chart_data.filter(
        (date_received >= days_before(report_date, days)) & ~is_future_receipt
    )


def build_backlog_series(
    specimens: DataFrame, last_day: date, first_day: date = FIRST_TESTING_DAY
) -> DataFrame:
    """For each day, count previously received specimens still awaiting release and compute the age of the oldest.

    Specimens are aggregated by backlog interval before the intervals are exploded into days, so the cost of
    the explode depends only on the date range.
    """
    grouped_by_interval = count_by(specimens, "date_received", "date_approved").groupBy(
        greatest(date_add("date_received", 1), lit(first_day)).alias("since"),
        least(date_sub("date_approved", 1), lit(last_day)).alias("until"),
    )
    backlog_dates = when(expr("since <= until"), sequence("since", "until"))
    daily_backlog = (
        grouped_by_interval.agg(
            F.sum("n").alias("n"), F.min("date_received").alias("oldest")
        )
        .withColumn("report_date", explode(backlog_dates))
        .groupBy("report_date")
        .agg(
            F.sum("n").alias("waiting"),
            datediff("report_date", F.min("oldest")).alias("oldest_days"),
        )
    )
    date_spine = build_date_spine(
        specimens.sparkSession, "report_date", first_day, last_day
    )
    return date_spine.join(daily_backlog, "report_date", "left").fillna(0, "waiting")
