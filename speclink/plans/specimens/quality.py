"""Specimen quality control: control specimens, rerun outcomes and run collisions between subsamples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    size,
    sort_array,
    when,
)

from speclink.functions import controls
from speclink.operators.rows import filter_without_pushdown
from speclink.plans.specimens import runs
from speclink.plans.specimens.table import reportable_specimens
from speclink.vocabulary import WASTEWATER


def find_control_specimens(specimens: DataFrame) -> DataFrame:
    """Return the non-patient specimens, each labelled with the first matching ``kind``."""
    kind = (
        when(
            (col("last_name") == WASTEWATER) & (col("first_name") == WASTEWATER),
            "wastewater",
        )
        .when(controls.is_proficiency_test(), "proficiency")
        .when(controls.is_validation_sample(), "validation")
        .when(controls.has_no_identity(), "no_identity")
    )
    classified = specimens.select(
        "lims_id",
        kind.alias("kind"),
        "date_received",
        "test_name",
        "test_result_cov",
        "submitter_name",
    )
    return filter_without_pushdown(classified, isnotnull("kind"))


def find_run_collisions(subsample_results: DataFrame) -> DataFrame:
    """Find runs shared by multiple subsamples of a specimen. The specimen table keeps only the smallest subsample id.

    The input is already deduplicated by subsample, so each group collects only the distinct ids that it outputs.
    """
    subsamples = subsample_results.withColumn(
        "run_number", runs.run_number("lims_subsample_id")
    )
    subsamples_per_run = subsamples.groupBy("lims_id", "run_number").agg(
        count("*").alias("n_subsamples"),
        array_join(sort_array(collect_list("lims_subsample_id")), ",").alias(
            "subsample_ids"
        ),
        expr("NOT min(sars_cov_2) <=> max(sars_cov_2) AS results_differ"),
    )
    return subsamples_per_run.filter("n_subsamples > 1 AND run_number IS NOT NULL")


def summarise_rerun_outcomes(specimens: DataFrame) -> DataFrame:
    """Count reportable rerun specimens and their extra runs by assay, first-run result and final result."""
    rerun_count = size(array_compact(array(*runs.RERUN_COLUMNS)))
    return (
        reportable_specimens(specimens, also=["sars_cov_2_1"])
        .filter(runs.was_rerun())
        .withColumnsRenamed(
            {"sars_cov_2_1": "first_result", "test_result_cov": "final_result"}
        )
        .groupBy("test_name", "first_result", "final_result")
        .agg(count("*").alias("n_specimens"), F.sum(rerun_count).alias("extra_runs"))
    )
