"""Build the specimen table used by record linkage and all reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, min_by, struct

from speclink.functions.controls import counts_in_reports
from speclink.functions.dates import leading_date
from speclink.functions.text import trim_blanks
from speclink.operators.columns import pack_text, unpack_text
from speclink.operators.grouping import asc_nulls_last, first_per_key
from speclink.operators.key_sets import KeySet
from speclink.operators.rows import filter_without_pushdown
from speclink.plans.intake.cleaning import (
    DETAIL_COLUMNS,
    clean_details,
    trim_details,
    standardise_details,
    clean_lab_dates,
)
from speclink.plans.specimens import runs

WIDE_COLUMNS = (
    "lims_id",
    "date_collected",
    "mrn",
    "birth_date",
    "last_name",
    "first_name",
    "status",
    *runs.FINAL_RESULTS,
    "date_received",
    "date_approved",
    *runs.RUN_COLUMNS,
    "test_name",
    "sex",
    "county",
    "city",
    "specimen_source",
    "submitter_name",
    "lims_submitter_id",
    "turnaround_time",
)

# Specimen columns shown on staff work lists.
LIST_COLUMNS = (
    "lims_id",
    "date_received",
    "status",
    *runs.FINAL_RESULTS,
    "date_collected",
    "mrn",
    "birth_date",
    "last_name",
    "first_name",
    "specimen_source",
    "county",
    "city",
    "submitter_name",
    "lims_submitter_id",
)

REPORT_COLUMNS = (
    *LIST_COLUMNS,
    "date_approved",
    "turnaround_time",
    "test_name",
    *runs.RERUN_COLUMNS,
)

# A specimen's details come from its first lab row in this sort order.
ROW_ORDER = ("run_number", "row_no")

# Text detail columns, packed into groups for the sort and shuffle. Linkage needs only the first group.
_DETAIL_TEXT_GROUPS = {
    "_identity": (
        "test_name",
        "status",
        "submitter_name",
        "lims_submitter_id",
        "last_name",
        "first_name",
        "mrn",
    ),
    "_background": ("specimen_source", "sex", "county", "city"),
}


def get_first_rows(lab_rows: DataFrame) -> DataFrame:
    """Return the row that supplies each specimen's details: lowest run number, then earliest in the export."""
    return first_per_key(lab_rows, ["lims_id"], asc_nulls_last(*ROW_ORDER))


def wide_specimens(lab_results: DataFrame) -> DataFrame:
    """Aggregate raw lab rows to one row per specimen with its details, six runs and final results.

    Details come from the first row only; later rows neither fill nulls nor overwrite values. Details and results
    are reduced separately, before their shuffles, and reach the join already partitioned and sorted by specimen.
    A query that needs no result columns therefore never computes them.
    """
    lab_rows = runs.measurements(lab_results)
    first_rows = unpack_text(
        get_first_rows(pack_text(clean_lab_dates(lab_rows), _DETAIL_TEXT_GROUPS)),
        _DETAIL_TEXT_GROUPS,
    )
    details = trim_details(first_rows.select("lims_id", *DETAIL_COLUMNS))
    results = runs.with_final_results(runs.build_specimen_runs(lab_rows))
    # Casting after the join splits the generated code in two; as a single unit it is too large for the JVM to compile.
    return standardise_details(
        details.join(results.hint("merge"), "lims_id", "left")
    ).select(*WIDE_COLUMNS)


def build_specimens_received_between(
    lab_results: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Build the wide specimens received in an inclusive date range, prefiltering to those with a lab row in range."""
    in_range = leading_date(trim_blanks("date_received")).between(start_date, end_date)
    lab_rows = KeySet.of(lab_results.filter(in_range).select("lims_id")).keep(
        lab_results, "lims_id"
    )
    return filter_without_pushdown(
        wide_specimens(lab_rows), col("date_received").between(start_date, end_date)
    )


def build_streaming_specimens(lab_results: DataFrame) -> DataFrame:
    """Build the same rows as ``wide_specimens`` in one aggregation that a stream can update incrementally."""
    sort_key = struct(isnull("run_number"), "run_number", "row_no")
    first_row = min_by(struct(*DETAIL_COLUMNS), sort_key).alias("first_row")
    summaries = (
        runs.measurements(lab_results)
        .groupBy("lims_id")
        .agg(first_row, *runs.run_summary_aggs())
    )
    specimens = clean_details(
        runs.expand_run_summaries(summaries).select("*", "first_row.*")
    )
    return runs.with_final_results(specimens).select(*WIDE_COLUMNS)


def is_reportable() -> Column:
    """Return whether a specimen was received and is not wastewater, unidentified or a proficiency test."""
    return isnotnull("date_received") & counts_in_reports()


def reportable_specimens(specimens: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Return the specimens included in reports, with empty strings as null. Columns in ``also`` pass through unchanged.

    Only cleaned names and MRNs can be empty strings, so the other columns are left untouched and filters on them
    can still be pushed down to a stored table.
    """
    normalised = specimens.select(*REPORT_COLUMNS, *also).replace(
        "", None, subset=["mrn", "last_name", "first_name"]
    )
    return filter_without_pushdown(normalised, is_reportable())
