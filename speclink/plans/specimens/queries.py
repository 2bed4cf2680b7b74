"""Predefined queries on subsamples and specimens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from speclink.operators.checkpoints import materialize
from speclink.plans.snapshot import Snapshot
from speclink.plans.specimens import analytes, history, quality, runs
from speclink.sources.files import output_folder
from speclink.sources.tables import write_table


def subsample_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subsample's run number within its specimen."""
    return runs.get_subsample_runs(Snapshot(spark, data_dir).measurements())


def subsample_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of results per subsample, marked invalid if its extraction control failed."""
    return runs.get_subsample_results(Snapshot(spark, data_dir).measurements())


def analyte_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the subsample results pivoted by analyte, and return the analyte-to-column mapping."""
    results = materialize(
        analytes.get_latest_analyte_results(Snapshot(spark, data_dir).measurements())
    )
    mapping = analytes.assign_analyte_columns(results)
    write_table(
        analytes.pivot_analytes(results, mapping),
        f"{output_folder(spark, output_dir)}/subsample_analytes",
    )
    return mapping


def specimen_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per specimen with up to six test runs."""
    return runs.build_specimen_runs(Snapshot(spark, data_dir).measurements()).select(
        "lims_id", *runs.RUN_COLUMNS
    )


def final_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each specimen's final result per virus, taken from its latest usable run."""
    return runs.with_final_results(specimen_runs(spark, data_dir)).select(
        "lims_id", *runs.FINAL_RESULTS, "cov_run"
    )


def result_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change to a specimen's final result (rerun, amendment or failed control) for follow-up."""
    return history.build_result_history(Snapshot(spark, data_dir).measurements())


def wide_specimens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the specimen table: one row per specimen with patient details, dates, six runs and final results."""
    return write_table(
        Snapshot(spark, data_dir).specimens(),
        f"{output_folder(spark, output_dir)}/wide_specimens",
    )


def run_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs shared by multiple subsamples of the same specimen."""
    return quality.find_run_collisions(subsample_results(spark, data_dir))


def reportable_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the specimens included in reports."""
    return Snapshot(spark, data_dir).reportable_specimens()


def control_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wastewater, proficiency, validation and unidentified specimens with their results."""
    return quality.find_control_specimens(Snapshot(spark, data_dir).specimens())


def rerun_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise first-run versus final results of rerun specimens, per assay."""
    return quality.summarise_rerun_outcomes(Snapshot(spark, data_dir).specimens())
