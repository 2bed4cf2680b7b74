"""Daily tracking report tables for specimens that are in transit, in the lab, released or overdue."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    desc,
    equal_null,
    expr,
    inline,
    isnull,
    lit,
    row_number,
    split,
    when,
)

from speclink.functions.dates import days_before
from speclink.functions.text import position_in
from speclink.operators.grouping import asc_nulls_last, count_by, with_total
from speclink.operators.joins import union_by_name
from speclink.operators.numbering import add_row_numbers
from speclink.plans.specimens.table import LIST_COLUMNS
from speclink.vocabulary import NOT_TESTED

SECTIONS = ("status", "requests", "results", "incoming")
STAGES = ("lab", "received", "portal")
PORTAL_STATUS_ORDER = ("in transit", "receivedinlab", "in process")

# A specimen that hasn't been received is assumed to be in transit for this many days after collection.
TRANSIT_DAYS = 3

# Row limit for the report's two unbounded tables.
MAX_LINES_SHOWN = 6


def _with_line_number(counts: DataFrame, sort_order: list[Column]) -> DataFrame:
    """Add a ``line`` row number to a small report table."""
    return counts.withColumn("line", row_number().over(Window.orderBy(*sort_order)))


def _volume_sort_order() -> list[Column]:
    return [desc("n"), *asc_nulls_last("submitter_name")]


def _may_be_in_transit(report_date: date) -> Column:
    date_collected = col("date_collected")
    return date_collected.isNull() | date_collected.between(
        days_before(report_date, TRANSIT_DAYS), report_date
    )


def filter_open_rows(master: DataFrame) -> DataFrame:
    """Return only the master rows and columns required by the request funnel and incoming counts."""
    open_rows = master.filter("status IS NULL OR status = 'IN TRANSIT'")
    return open_rows.select(
        "record_id",
        "lims_id",
        "status",
        "date_collected",
        "date_received",
        "submitter_name",
    )


def build_status_funnel(
    specimens: DataFrame,
    orders: DataFrame,
    report_date: date,
    weight: str | None = None,
) -> DataFrame:
    """Build numbered report lines counting testable specimens by status, recent receipts and open portal orders."""
    is_testable = ~equal_null("test_result_cov", lit(NOT_TESTED))
    is_recently_received = col("date_received") >= days_before(report_date, 1)
    stage_structs = array(
        when(is_testable, expr("struct('lab' AS stage, status AS key)")),
        when(
            is_recently_received,
            expr("struct('received' AS stage, string(date_received) AS key)"),
        ),
    )
    specimen_stages = specimens.select("*", inline(stage_structs)).filter(
        "stage IS NOT NULL"
    )
    order_stages = orders.filter("NOT contains(status, 'released')").selectExpr(
        "*", "'portal' AS stage", "status AS key"
    )

    stage = col("stage")
    sort_order = asc_nulls_last(
        position_in(stage, STAGES),
        when(stage == "portal", position_in("key", PORTAL_STATUS_ORDER)),
        "key",
    )
    lab_label = array_join(split("key", "released", 2), "Total Completed Tests")
    label = (
        when(stage == "lab", coalesce(lab_label, lit("In-house Untested")))
        .when(stage == "received", concat(lit("Received "), "key"))
        .otherwise(col("key"))
    )
    lines = _with_line_number(
        count_by(
            union_by_name(specimen_stages, order_stages), "stage", "key", weight=weight
        ),
        sort_order,
    )
    return lines.select("line", "stage", label.alias("label"), "n")


def request_funnel(master: DataFrame, report_date: date) -> DataFrame:
    """Count in-transit requests and linked specimens in testing, among master rows with a null status."""
    stage = when(
        isnull("lims_id") & _may_be_in_transit(report_date), "In transit"
    ).when(
        expr("lims_id IS NOT NULL AND record_id IS NOT NULL"),
        "Received/In testing process",
    )
    request_stages = (
        master.filter("status IS NULL")
        .select(stage.alias("stage"), "lims_id")
        .filter("stage IS NOT NULL")
    )
    return request_stages.groupBy("stage").agg(
        expr("count_if(lims_id IS NULL) + count(DISTINCT lims_id) AS n")
    )


def count_released_results(
    specimens: DataFrame, weight: str | None = None
) -> DataFrame:
    """Count released specimens by final result and add the grand total."""
    return with_total(
        count_by(
            specimens.filter("status = 'released'"), "test_result_cov", weight=weight
        )
    )


def count_incoming(master: DataFrame, report_date: date) -> DataFrame:
    """Count in-transit specimens by submitter."""
    not_received = filter_open_rows(master).filter("date_received IS NULL")
    return count_by(
        not_received.filter(_may_be_in_transit(report_date)), "submitter_name"
    )


def rank_submitters_by_incoming(master: DataFrame, report_date: date) -> DataFrame:
    """Rank submitters by number of specimens in transit and add the grand total."""
    ranked = add_row_numbers(
        count_incoming(master, report_date), _volume_sort_order(), "line"
    )
    return with_total(ranked).select(
        "submitter_name", "n", "total", col("line").cast("int")
    )


def follow_up_list(specimens: DataFrame, report_date: date) -> DataFrame:
    """Return specimens received before the report date that still have no release date."""
    return specimens.filter(
        isnull("date_approved") & (col("date_received") < report_date)
    ).select(*LIST_COLUMNS)


def report_lines(
    status: DataFrame, requests: DataFrame, results: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Union the funnels, result counts and ``count_incoming`` output into report lines. Totals include omitted rows."""

    def get_top_lines(
        counts: DataFrame, label_column: str, sort_order: list[Column]
    ) -> DataFrame:
        return _with_line_number(
            counts.orderBy(*sort_order).limit(MAX_LINES_SHOWN), sort_order
        ).withColumnRenamed(label_column, "label")

    section_tables = (
        status,
        get_top_lines(requests, "stage", asc_nulls_last("stage")),
        get_top_lines(results, "test_result_cov", asc_nulls_last("test_result_cov")),
        get_top_lines(with_total(incoming), "submitter_name", _volume_sort_order()),
    )
    lines = union_by_name(
        *(
            df.withColumn("section", lit(section))
            for section, df in zip(SECTIONS, section_tables)
        )
    )
    return lines.select("section", "line", "label", "n", "total")
