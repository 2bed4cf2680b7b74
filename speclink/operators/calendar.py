"""Daily time series helpers. Inputs are daily counts, so each window partition has at most one row per day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
    lead,
    lit,
    row_number,
    sequence,
    when,
)


def build_date_spine(
    spark: SparkSession, date_col: str, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per day from ``start_date`` through ``end_date``."""
    offsets_df = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return offsets_df.select(
        date_add(lit(start_date), col("id").cast("int")).alias(date_col)
    )


def fill_missing_dates(
    counts_df: DataFrame,
    date_col: str,
    group_col: str,
    start_date: date | None,
    end_date: date,
) -> DataFrame:
    """Return one row per group and day from ``start_date`` through ``end_date``, with ``n`` = 0 for missing days.

    If ``start_date`` is None, each group starts on its own earliest date. Counts outside the range are dropped.
    Each row is exploded to cover the missing days that follow it, which avoids a join with a date spine.
    """
    window = Window.partitionBy(group_col).orderBy(date_col)
    span_start = col(date_col)
    in_range = span_start <= end_date
    if start_date is not None:
        in_range &= span_start >= start_date
        span_start = when(row_number().over(window) == 1, lit(start_date)).otherwise(
            span_start
        )
    span_end = coalesce(date_sub(lead(date_col).over(window), 1), lit(end_date))

    spans_df = counts_df.filter(in_range).withColumn(
        "_days", sequence(span_start, span_end)
    )
    daily_df = spans_df.withColumn("_day", explode("_days"))
    daily_count = when(col("_day") == col(date_col), col("n")).otherwise(0)
    return daily_df.select(
        col("_day").alias(date_col), group_col, daily_count.alias("n")
    )


def rolling_mean(column: str, window: WindowSpec, window_size: int = 7) -> Column:
    """Return the mean of the last ``window_size`` rows including the current one, or 0 until the window is full."""
    frame = window.rowsBetween(1 - window_size, Window.currentRow)
    return when(
        count("*").over(frame) == window_size, avg(column).over(frame)
    ).otherwise(0.0)


def running_total(column: str, window: WindowSpec) -> Column:
    """Return the cumulative sum up to and including the current row."""
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
