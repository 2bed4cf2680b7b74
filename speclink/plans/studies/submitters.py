"""Metrics for the sites that submit specimens. The data can be heavily skewed toward one submitter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    get,
    median,
    percentile_approx,
    when,
)

from speclink.operators.joins import join_on
from speclink.vocabulary import NOT_TESTED, PATIENT_KEY, POSITIVE

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def build_scorecard(specimens: DataFrame, unmatched_specimens: DataFrame) -> DataFrame:
    """Compute specimen, patient, positive, rejected and unmatched counts and median transit days per submitter.

    The exact median is cheap because Spark keeps one count per distinct number of days. Distinct patients are
    aggregated separately so that the median's buffers aren't shuffled by patient.
    """
    flagged = specimens.join(
        unmatched_specimens.selectExpr("lims_id", "true AS is_unmatched"),
        "lims_id",
        "left",
    )
    result = col("test_result_cov")
    transit_days = datediff("date_received", "date_collected")
    metrics = flagged.groupBy("lims_submitter_id").agg(
        count("*").alias("specimens"),
        count_if(result == POSITIVE).alias("positives"),
        count_if(result == NOT_TESTED).alias("rejected"),
        count("is_unmatched").alias("unmatched"),
        median(when(transit_days >= 0, transit_days)).alias("median_transit_days"),
    )
    distinct_patients = specimens.select("lims_submitter_id", *PATIENT_KEY).distinct()
    patient_counts = distinct_patients.groupBy("lims_submitter_id").agg(
        count("*").alias("patients")
    )
    return join_on(metrics, patient_counts, ["lims_submitter_id"]).select(
        "lims_submitter_id",
        "specimens",
        "patients",
        "positives",
        "rejected",
        "unmatched",
        "median_transit_days",
    )


def estimate_turnaround_quantiles(specimens: DataFrame) -> DataFrame:
    """Estimate quantiles of days from collection to release per submitter, excluding null and negative durations."""
    turnaround = specimens.selectExpr(
        "lims_submitter_id", "datediff(date_approved, date_collected) AS wait"
    )
    summary = (
        turnaround.filter("wait >= 0")
        .groupBy("lims_submitter_id")
        .agg(
            count("*").alias("n"),
            percentile_approx(
                "wait", list(QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    quantile_columns = (
        get("quantiles", index).alias(name) for index, name in enumerate(QUANTILES)
    )
    return summary.select("lims_submitter_id", "n", *quantile_columns)
