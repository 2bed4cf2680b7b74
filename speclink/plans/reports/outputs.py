"""Sort orders, headers and CSV writers for the report tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from speclink.concurrency import run_in_parallel_by_name
from speclink.functions.text import position_in
from speclink.plans.reports.tracking import SECTIONS
from speclink.sources.csv_files import write_csv
from speclink.vocabulary import ASSAYS

# Maps each table name to a function that builds its DataFrame.
TableBuilders = Mapping[str, Callable[[], DataFrame]]


@dataclass(frozen=True)
class Layout:
    """Sort columns and header overrides for a report table.

    Columns sort in ascending order unless listed in ``descending`` or given a ``fixed_order``. Nulls sort last.
    Most tables are aggregates that fit in a single file; ``is_list`` marks those that grow with the data.
    """

    order: tuple[str, ...]
    descending: tuple[str, ...] = ()
    fixed_order: dict[str, tuple[str, ...]] = field(default_factory=dict)
    headings: dict[str, str] = field(default_factory=dict)
    is_list: bool = False

    def leading(self, count: int) -> dict[str, str]:
        """Return the first ``count`` entries of ``headings``."""
        return dict(list(self.headings.items())[:count])

    def sort_key(self, column: str) -> Column:
        """Return the sort expression for one of the ``order`` columns."""
        sort_column = (
            position_in(column, self.fixed_order[column])
            if column in self.fixed_order
            else column
        )
        return (
            desc_nulls_last(sort_column)
            if column in self.descending
            else asc_nulls_last(sort_column)
        )


_SAMPLES_HEADING = "Number of Samples"

LAYOUTS = {
    "weekly_report": Layout(
        ("date_received",),
        headings={
            "date_received": "Date Received",
            "received": "Samples Received",
            "sample_not_tested": "Samples Not Tested",
            "positive": "SARS-COV2 Positive",
            "negative": "SARS-COV2 Negative",
            "rerun": "Rerun",
            "pending": "Pending",
            "invalid": "Invalid Sample",
            "inconclusive": "Inconclusive",
            "untested": "Untested",
            "other_result": "Other Result",
        },
    ),
    "weekly_summary_matrix": Layout(("date_received",)),
    "weekly_received": Layout(
        ("date_received",), headings={"date_received": "Date Received", "n": "Count"}
    ),
    "weekly_released": Layout(
        ("date_approved", "date_received"),
        headings={
            "date_approved": "Date Released",
            "date_received": "Date Sample Received",
            "n": "Count",
        },
    ),
    "weekly_tests_used": Layout(
        ("date_approved", "test_name"),
        headings={"date_approved": "Date Released", "test_name": "Test", "n": "Count"},
    ),
    "weekly_results": Layout(
        ("test_result_cov", "date_received"), descending=("test_result_cov",)
    ),
    "weekly_new_positives": Layout(("date_received",)),
    "weekly_county_positives": Layout(
        ("county",),
        headings={"county": "COUNTY", "positive_tests": "POSITIVE TESTS IN PAST WEEK"},
    ),
    "weekly_county_new_patients": Layout(
        ("county",),
        headings={
            "county": "COUNTY",
            "new_patients": "NEW POSITIVE PATIENTS IN PAST WEEK",
        },
    ),
    "cumulative_status": Layout(
        ("status",), headings={"status": "Specimen Status", "n": _SAMPLES_HEADING}
    ),
    "cumulative_results": Layout(
        ("display_rank", "test_result_cov"),
        headings={
            "test_result_cov": "Test Result",
            "n": _SAMPLES_HEADING,
            "display_rank": "Display Order",
        },
    ),
    "turnaround_distribution": Layout(
        ("turnaround_time",),
        headings={
            "turnaround_time": "Turnaround Time in Days",
            "n": _SAMPLES_HEADING,
            "percent": "Percent",
        },
    ),
    "received_series": Layout(("date_received",)),
    "turnaround_series": Layout(("date_received", "bucket")),
    "result_series": Layout(
        ("test_result_cov", "date_received"), descending=("test_result_cov",)
    ),
    "county_series": Layout(("county", "date_received")),
    "weekly_chart_data": Layout(("chart", "series", "date_received")),
    **{
        f"manual_counts_{assay}": Layout(("run_date", "worksheet"), is_list=True)
        for assay in ASSAYS
    },
    "tracking_report": Layout(
        ("section", "line"),
        fixed_order={"section": SECTIONS},
        headings={
            "section": "Section",
            "line": "Line",
            "label": "Label",
            "n": _SAMPLES_HEADING,
            "total": "Total",
        },
    ),
    "follow_up_list": Layout(("lims_id",), is_list=True),
    "weekly_stamp": Layout(()),
    "tracking_stamp": Layout(()),
}


def write_report_table(name: str, df: DataFrame, output_dir: str) -> DataFrame:
    """Write the table to ``<output_dir>/<name>`` using its layout and return the written rows."""
    layout = LAYOUTS[name]
    sort_order = [layout.sort_key(column) for column in layout.order]
    headings = {column: layout.headings.get(column, column) for column in df.columns}
    return write_csv(
        df, f"{output_dir}/{name}", sort_order, headings, one_file=not layout.is_list
    )


def write_report_tables(
    spark: SparkSession, builders: TableBuilders, output_dir: str
) -> dict[str, DataFrame]:
    """Build and write multiple tables in parallel."""

    def write_table(name: str) -> DataFrame:
        return write_report_table(name, builders[name](), output_dir)

    return run_in_parallel_by_name(
        spark, {name: partial(write_table, name) for name in builders}
    )
