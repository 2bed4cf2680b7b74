"""Queries on the raw sources. Those that write take an ``output_dir``, which defaults to a new shared directory."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speclink.concurrency import run_in_parallel
from speclink.defaults import REPORT_DATE
from speclink.operators.joins import union_by_name
from speclink.operators.rows import ensure_min_partitions
from speclink.plans.intake import cleaning
from speclink.plans.snapshot import Snapshot
from speclink.sources.files import output_folder
from speclink.sources.schemas import (
    CANCELLATIONS,
    LAB_RESULTS,
    PORTAL_ORDERS,
    REQUESTS,
    Source,
)
from speclink.sources.tables import read_source, write_table


def cancelled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requests that the hand-kept list marks as cancelled or sent elsewhere."""
    return cleaning.get_cancelled_records(read_source(spark, data_dir, CANCELLATIONS))


def clean_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed and cleaned registry, with cancellations and entry errors flagged."""
    return Snapshot(spark, data_dir).requests()


def clean_lab_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed and cleaned lab rows."""
    return cleaning.clean_lab_rows(
        ensure_min_partitions(read_source(spark, data_dir, LAB_RESULTS))
    )


def clean_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned portal orders to a table."""
    return write_table(
        Snapshot(spark, data_dir).orders(),
        f"{output_folder(spark, output_dir)}/clean_orders",
    )
