"""Query entry points for the analyses and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from speclink.operators.checkpoints import materialize
from speclink.operators.rows import ensure_min_partitions
from speclink.plans.intake.cleaning import prepare_requests_for_linking
from speclink.plans.linkage.links import PAIR_KEY, REQUEST_COLUMNS
from speclink.plans.snapshot import Snapshot
from speclink.plans.specimens.table import REPORT_COLUMNS, reportable_specimens
from speclink.plans.studies import (
    field_weights,
    link_score,
    patients,
    positivity,
    submitters,
)
from speclink.sources.files import output_folder
from speclink.sources.schemas import REQUESTS


def submitter_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare submitters by volume, positives, rejected and unmatched specimens, and transit time."""
    linkage = Snapshot(spark, data_dir).linkage(REPORT_COLUMNS)
    return submitters.build_scorecard(
        reportable_specimens(linkage.specimens), linkage.unmatched_specimens()
    )


def approx_turnaround_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of collection-to-release turnaround time for each submitter."""
    return submitters.estimate_turnaround_quantiles(
        Snapshot(spark, data_dir).reportable_specimens()
    )


def approx_patients_tested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patient counts per county and month, with totals."""
    return patients.estimate_patients_tested(
        Snapshot(spark, data_dir).reportable_specimens()
    )


def false_negative_candidates(
    spark: SparkSession, data_dir: str, within_days: int = 14
) -> DataFrame:
    """Find negative results followed by a positive for the same patient within ``within_days`` days."""
    return patients.find_false_negative_candidates(
        Snapshot(spark, data_dir).reportable_specimens(), within_days
    )


def patient_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve specimens to patients, tolerating misspelled names, swapped names and incorrect birth dates."""
    return patients.resolve_patients(Snapshot(spark, data_dir).reportable_specimens())


def match_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each identity field's match weight: how strongly agreement indicates a true link."""
    snapshot = Snapshot(spark, data_dir)
    requests = prepare_requests_for_linking(
        ensure_min_partitions(snapshot.read(REQUESTS))
    )
    return field_weights.estimate_match_weights(
        requests, snapshot.reportable_specimens()
    )


def link_score_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a link scoring model on portal orders, save it, and score every candidate pair."""
    snapshot = Snapshot(spark, data_dir)
    pairs = materialize(
        link_score.candidates(snapshot.order_claims(), snapshot.reportable_specimens())
    )
    model = link_score.train(pairs)
    model.save(spark, f"{output_folder(spark, output_dir)}/link_score_model")
    return pairs.select(*PAIR_KEY, "is_link", "held_out", model.score().alias("score"))


def positivity_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model to predict positive results from symptoms and exposures, save it, and score every specimen."""
    linkage = Snapshot(spark, data_dir).linkage(
        REPORT_COLUMNS, (*REQUEST_COLUMNS, *positivity.ANSWERS)
    )
    reportable = reportable_specimens(linkage.specimens)
    examples = materialize(
        positivity.build_examples(reportable, linkage.pairs, linkage.requests)
    )
    model = positivity.train(examples)
    model.save(spark, f"{output_folder(spark, output_dir)}/positivity_model")
    return examples.select(
        "lims_id", "positive", "held_out", model.score().alias("score")
    )
