"""Weekly report on specimens received in the report week, which ends the day before the report date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    when,
)

from speclink.functions.dates import in_lookback_range, lookback_range
from speclink.functions.text import lookup_value
from speclink.operators.calendar import build_date_spine, fill_missing_dates
from speclink.operators.columns import collect_pivot_values, deduplicate_column_names
from speclink.operators.grouping import count_by
from speclink.operators.rows import filter_without_pushdown
from speclink.plans.specimens.runs import was_rerun
from speclink.vocabulary import (
    INCONCLUSIVE,
    INVALID,
    NEGATIVE,
    NOT_TESTED,
    POSITIVE,
    RESULT_ORDER,
    UNRUN,
)

# The report week overlaps the previous one by a day.
WEEK_DAYS = 8

# Categories listed first in the pivoted summary; any others follow in alphabetical order.
LEADING_CATEGORIES = (
    "RECEIVED",
    NOT_TESTED.upper(),
    POSITIVE.upper(),
    NEGATIVE.upper(),
    "RERUN",
    "PENDING",
)

# Results that get a specimen-level line list, mapped to the list name.
LISTED_RESULTS = {
    POSITIVE: "positive",
    INCONCLUSIVE: "inconclusive",
    INVALID: "invalid",
    NOT_TESTED: "rejected",
}
LINE_LIST_COLUMNS = (
    "lims_id",
    "date_received",
    "date_collected",
    "test_result_cov",
    "mrn",
    "birth_date",
    "last_name",
    "first_name",
    "county",
    "submitter_name",
)

# A specimen counts as pending if it has been released, but later than the day it was received.
_WAS_PENDING = "turnaround_time > 0"


def filter_report_week(
    specimens: DataFrame, report_date: date, days: int = WEEK_DAYS
) -> DataFrame:
    """Return the specimens received in the report week."""
    return specimens.filter(in_lookback_range("date_received", report_date, days))


def build_summary(
    specimens: DataFrame, report_date: date, days: int = WEEK_DAYS
) -> DataFrame:
    """Return one row per day of the report week with received, per-result, rerun and pending counts."""
    result = col("test_result_cov")
    counts = (
        filter_report_week(specimens, report_date, days)
        .groupBy("date_received")
        .agg(
            count("*").alias("received"),
            count_if(result == NOT_TESTED).alias("sample_not_tested"),
            count_if(result == POSITIVE).alias("positive"),
            count_if(result == NEGATIVE).alias("negative"),
            count_distinct("run_2").alias("rerun"),
            count_if(expr(_WAS_PENDING)).alias("pending"),
            count_if(result == INVALID).alias("invalid"),
            count_if(result == INCONCLUSIVE).alias("inconclusive"),
            count_if(result.isNull()).alias("untested"),
            count_if(~result.isin(*RESULT_ORDER)).alias("other_result"),
        )
    )
    date_spine = build_date_spine(
        specimens.sparkSession, "date_received", *lookback_range(report_date, days)
    )
    return date_spine.join(counts, "date_received", "left").fillna(0)


def count_by_category(
    specimens: DataFrame, report_date: date, days: int = WEEK_DAYS
) -> DataFrame:
    """Return the summary in long format: one row per day and category, with a category for each observed result."""
    stacked_categories = expr(f"""stack(4,
            'RECEIVED', NULL,
            coalesce(upper(test_result_cov), 'UNTESTED'), NULL,
            if({_WAS_PENDING}, 'PENDING', NULL), NULL,
            if(run_2 IS NOT NULL, 'RERUN', NULL), run_2
        ) AS (category, second_run)""")
    counts = (
        filter_report_week(specimens, report_date, days)
        .select("date_received", stacked_categories)
        .filter("category IS NOT NULL")
        .groupBy("date_received", "category")
        .agg(expr("count_if(second_run IS NULL) + count(DISTINCT second_run) AS n"))
    )
    return fill_missing_dates(
        counts, "date_received", "category", *lookback_range(report_date, days)
    )


def pivot_category_counts(counts: DataFrame) -> DataFrame:
    """Pivot the output of ``count_by_category`` to one row per day and one column per observed category."""
    observed = {
        category
        for (category,) in collect_pivot_values(counts.select("category").distinct())
    }
    categories = [name for name in LEADING_CATEGORIES if name in observed] + sorted(
        observed - set(LEADING_CATEGORIES)
    )
    pivoted = (
        counts.groupBy("date_received").pivot("category", categories).agg(F.sum("n"))
    )
    return pivoted.toDF(*deduplicate_column_names(["date_received", *categories]))


def count_received(specimens: DataFrame, weight: str | None = None) -> DataFrame:
    """Count the week's specimens by received date."""
    return count_by(specimens, "date_received", weight=weight)


def count_released(specimens: DataFrame, weight: str | None = None) -> DataFrame:
    """Count the week's specimens by release date (null if unreleased) and received date."""
    return count_by(specimens, "date_approved", "date_received", weight=weight)


def filter_tested(specimens: DataFrame) -> DataFrame:
    """Return the specimens that consumed a test: those with a non-null result other than ``NOT_TESTED``."""
    return filter_without_pushdown(specimens, col("test_result_cov") != NOT_TESTED)


def count_assays_used(
    specimens: DataFrame, include_untested: bool = False, weight: str | None = None
) -> DataFrame:
    """Count the week's specimens by release date and assay, excluding untested specimens by default."""
    return count_by(
        specimens if include_untested else filter_tested(specimens),
        "date_approved",
        "test_name",
        weight=weight,
    )


def count_results(
    specimens: DataFrame, report_date: date, weight: str | None = None
) -> DataFrame:
    """Count the week's specimens by result and received date, from each result's first date through the report date."""
    counts = count_by(
        specimens.fillna(UNRUN, "test_result_cov"),
        "date_received",
        "test_result_cov",
        weight=weight,
    )
    return fill_missing_dates(
        counts, "date_received", "test_result_cov", None, report_date
    )


def build_line_lists(specimens: DataFrame) -> DataFrame:
    """Build the week's line lists: a row per specimen with a result in ``LISTED_RESULTS``, plus one per rerun specimen."""
    list_names = array(
        lookup_value("test_result_cov", LISTED_RESULTS), when(was_rerun(), "rerun")
    )
    return specimens.select(
        explode(list_names).alias("list_name"), *LINE_LIST_COLUMNS
    ).filter("list_name IS NOT NULL")
