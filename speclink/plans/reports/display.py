"""Report presentation: column headers, cell formatting and run timestamps."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_number,
    inline,
    lit,
    row_number,
    struct,
)

from speclink.functions.dates import timestamp_literal
from speclink.functions.text import position_in
from speclink.operators.grouping import asc_nulls_last
from speclink.operators.joins import union_by_name
from speclink.plans.reports.outputs import LAYOUTS

WEEKLY_TIMESTAMP_FORMAT = "Weekly Report %Y/%m/%d"
TRACKING_TIMESTAMP_FORMAT = "%A %m/%d/%Y %I:%M%p"

# Weekly report tables in display order, each mapping its displayed columns to their headers.
HEADINGS = {
    "weekly_report": LAYOUTS["weekly_report"].leading(9),
    "weekly_received": LAYOUTS["weekly_received"].headings,
    "weekly_tests_used": LAYOUTS["weekly_tests_used"].headings,
    "weekly_county_positives": {"county": "County", "positive_tests": "Positive Tests"},
    "weekly_released": LAYOUTS["weekly_released"].headings,
    "cumulative_status": LAYOUTS["cumulative_status"].headings,
    "cumulative_results": LAYOUTS["cumulative_results"].leading(2),
    "turnaround_distribution": LAYOUTS["turnaround_distribution"].headings,
}
CAPTIONS = {
    "multiplex": "Flu Multiplex Assay",
    "rtpcr": "CDC rRT-PCR Test",
    "xpert": "Xpert Xpress Test",
}


def timestamp_columns(
    pattern: str, report_date: date, run_time: datetime
) -> dict[str, Column]:
    """Return literal columns for the formatted timestamp, report date and run time."""
    formatted_time = lit(run_time.strftime(pattern))
    return {
        "stamp": formatted_time,
        "report_date": lit(report_date),
        "run_time": timestamp_literal(run_time),
    }


def build_timestamp_table(
    spark: SparkSession, pattern: str, report_date: date, run_time: datetime
) -> DataFrame:
    """Build a single-row DataFrame from ``timestamp_columns``."""
    return (
        spark.range(1, numPartitions=1)
        .withColumns(timestamp_columns(pattern, report_date, run_time))
        .drop("id")
    )


def with_assay_caption(manual_counts: DataFrame, assay: str) -> DataFrame:
    """Prepend a ``caption`` column with the assay's display name to its manual counts."""
    return manual_counts.select(lit(CAPTIONS[assay]).alias("caption"), "*")


def _format_cell(column: str, dtype: str) -> Column:
    decimals = {"int": 0, "bigint": 0, "double": 1}
    text = (
        format_number(column, decimals[dtype])
        if dtype in decimals
        else col(column).cast("string")
    )
    return coalesce(text, lit("NA"))


def format_table(name: str, counts: DataFrame) -> DataFrame:
    """Format a report table as strings with display headers and a leading ``line`` number column."""
    dtypes = dict(counts.dtypes)
    line_number = row_number().over(
        Window.orderBy(*asc_nulls_last(*LAYOUTS[name].order))
    )
    display_columns = (
        _format_cell(column, dtypes[column]).alias(heading)
        for column, heading in HEADINGS[name].items()
    )
    return counts.select(line_number.alias("line"), *display_columns)


def unpivot_to_cells(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot ``format_table`` outputs to one row per cell. Each table must also have a ``stamp`` column."""

    def unpivot_table(name: str) -> DataFrame:
        cell_structs = (
            struct(
                lit(position).alias("column_no"),
                lit(heading).alias("heading"),
                col(heading).alias("cell"),
            )
            for position, heading in enumerate(HEADINGS[name].values(), start=1)
        )
        return tables[name].select(
            lit(name).alias("table_name"), "line", inline(array(*cell_structs)), "stamp"
        )

    return union_by_name(*map(unpivot_table, HEADINGS))


def cell_sort_order() -> list[Column]:
    """Return the sort expressions that put ``unpivot_to_cells`` output in display order."""
    return asc_nulls_last(
        position_in("table_name", list(HEADINGS)), "line", "column_no"
    )
