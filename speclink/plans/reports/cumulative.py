"""Cumulative specimen counts and their reconciliation against manual bench counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lower

from speclink.functions.dates import exact_date
from speclink.functions.text import extract_and_cast, lookup_value, position_in
from speclink.operators.columns import trim_and_nullify
from speclink.operators.grouping import count_by, with_total
from speclink.plans.reports.weekly import filter_tested
from speclink.vocabulary import ASSAYS, RESULT_ORDER, UNRUN


def aggregate_specimen_counts(specimens: DataFrame) -> DataFrame:
    """Pre-aggregate specimens by every dimension used in the report counts and time series.

    The result's size depends on the date range, not on the number of specimens. Pass it to the count and series
    functions in place of ``specimens``, with ``weight="n"``, so that a report scans the specimen table
    once instead of a dozen times.
    """
    return count_by(
        specimens,
        "date_received",
        "date_approved",
        "turnaround_time",
        "status",
        "test_name",
        "test_result_cov",
    )


def count_by_status(specimens: DataFrame, weight: str | None = None) -> DataFrame:
    """Count specimens by lab status."""
    return count_by(specimens.fillna(UNRUN.lower(), "status"), "status", weight=weight)


def count_by_result(specimens: DataFrame, weight: str | None = None) -> DataFrame:
    """Count specimens by final result and add ``display_rank``, which is null for nonstandard results."""
    counts = count_by(
        specimens.fillna(UNRUN, "test_result_cov"), "test_result_cov", weight=weight
    )
    return counts.withColumn(
        "display_rank", position_in("test_result_cov", (*RESULT_ORDER, UNRUN))
    )


def turnaround_distribution(
    specimens: DataFrame, weight: str | None = None
) -> DataFrame:
    """Return the count and percentage of released specimens by days from receipt to release.

    Values are scaled to tenths of a percent before rounding, so ties are exact in binary and round half to even.
    """
    counts = with_total(
        count_by(
            specimens.filter("turnaround_time IS NOT NULL"),
            "turnaround_time",
            weight=weight,
        )
    )
    return counts.selectExpr(
        "turnaround_time", "n", "rint(1000 * n / total) / 10 AS percent"
    )


def manual_counts(bench_counts: DataFrame, assay: str) -> DataFrame:
    """Return the unparsed bench worksheet counts for one assay, including notes."""
    return trim_and_nullify(bench_counts).filter(lower("assay") == assay).drop("assay")


def reconcile_bench_counts(specimens: DataFrame, bench_counts: DataFrame) -> DataFrame:
    """Compare parseable manual bench counts with tested specimen counts by release date and assay."""
    parsed_counts = trim_and_nullify(bench_counts).select(
        exact_date("run_date").alias("run_date"),
        lower("assay").alias("assay"),
        extract_and_cast("samples", r"^[0-9]{1,9}\z", "bigint").alias("n"),
    )
    manual = count_by(
        parsed_counts.dropna().filter(col("assay").isin(*ASSAYS)),
        "run_date",
        "assay",
        weight="n",
    )

    assay_code = lookup_value(
        "test_name", {name: code for code, name in ASSAYS.items()}
    )
    automated = count_by(
        filter_tested(specimens),
        col("date_approved").alias("run_date"),
        assay_code.alias("assay"),
    )

    joined = manual.withColumnRenamed("n", "manual_count").join(
        automated.dropna().withColumnRenamed("n", "automated_count"),
        ["run_date", "assay"],
        "full",
    )
    return joined.withColumn(
        "difference", expr("coalesce(manual_count, 0) - coalesce(automated_count, 0)")
    )
