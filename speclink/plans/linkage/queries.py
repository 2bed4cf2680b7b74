"""Query entry points for the links between requests, portal orders and specimens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from speclink.concurrency import run_in_parallel
from speclink.operators.checkpoints import materialize
from speclink.plans.linkage import links
from speclink.plans.master import outputs
from speclink.plans.snapshot import Snapshot
from speclink.plans.specimens.table import LIST_COLUMNS
from speclink.sources.files import output_folder
from speclink.sources.schemas import LAB_RESULTS


def portal_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link portal orders to specimens by specimen id."""
    snapshot = Snapshot(spark, data_dir)
    return links.portal_links(
        snapshot.order_claims(), snapshot.read(LAB_RESULTS).select("lims_id").distinct()
    )


def rule_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link requests to specimens using the seven same-day rules, with a flag per rule."""
    snapshot = Snapshot(spark, data_dir)
    return links.rule_links(snapshot.request_identities(), snapshot.specimens())


def date_window_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link specimens without a direct link to the same patient's requests within four days."""
    linkage = Snapshot(spark, data_dir).linkage()
    direct_links = links.build_direct_links(
        linkage.requests, linkage.orders, linkage.specimens
    )
    return links.build_date_window_links(
        linkage.requests, linkage.specimens, direct_links
    )


def linked_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all links, each graded by its strongest rule."""
    return Snapshot(spark, data_dir).linkage().pairs.select(*links.GRADED_COLUMNS)


def unmatched_specimens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write unmatched patient specimens to CSV for manual review."""
    unmatched = Snapshot(spark, data_dir).linkage(LIST_COLUMNS).unmatched_specimens()
    return outputs.write_unmatched_specimens(
        unmatched, output_folder(spark, output_dir)
    )


def unmatched_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all columns of unmatched active requests to CSV; return their patient and contact columns."""
    unmatched = (
        Snapshot(spark, data_dir).linkage(request_columns=["*"]).unmatched_requests()
    )
    written = outputs.write_unmatched_requests(
        unmatched, output_folder(spark, output_dir)
    )
    patient_columns = ("date_collected", "mrn", "date_birth", "last_name", "first_name")
    return written.select(
        "record_id",
        "covid19_timestamp",
        *patient_columns,
        "orderer",
        "submitter",
        "submitter_phone",
    )
