"""Generate the weekly report from the tables written by the master build."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from speclink.concurrency import run_in_parallel, run_in_parallel_by_name
from speclink.functions.dates import lookback_range
from speclink.jobs.tables import BuildTables
from speclink.operators.checkpoints import materialize, materialize_counts
from speclink.plans.reports import cumulative, display, positives, series, weekly
from speclink.plans.reports.outputs import (
    TableBuilders,
    write_report_table,
    write_report_tables,
)
from speclink.sources.csv_files import write_csv
from speclink.sources.schemas import BENCH_COUNTS
from speclink.sources.tables import read_source
from speclink.vocabulary import ASSAYS

_SERIES = ("received_series", "turnaround_series", "result_series", "county_series")


@dataclass(frozen=True)
class WeeklyReport:
    """Builders for the report's tables. Each stored table is scanned once; the summary rereads only its week."""

    tables: BuildTables
    report_date: date
    days: int = weekly.WEEK_DAYS

    def from_specimens(self) -> TableBuilders:
        """Aggregate specimen counts, and return builders for the tables derived from them."""
        counts = materialize_counts(
            cumulative.aggregate_specimen_counts(self.tables.reportable_specimens())
        )
        week_counts = weekly.filter_report_week(counts, self.report_date, self.days)
        date_range = lookback_range(self.report_date, self.days)
        return {
            "weekly_report": lambda: weekly.build_summary(
                self.tables.reportable_specimens(date_range),
                self.report_date,
                self.days,
            ),
            "received_series": lambda: series.build_received_series(counts, weight="n"),
            "turnaround_series": lambda: series.build_turnaround_series(
                counts, weight="n"
            ),
            "result_series": lambda: series.build_result_series(
                counts, self.report_date, weight="n"
            ),
            "weekly_received": lambda: weekly.count_received(week_counts, weight="n"),
            "weekly_released": lambda: weekly.count_released(week_counts, weight="n"),
            "weekly_tests_used": lambda: weekly.count_assays_used(
                week_counts, weight="n"
            ),
            "weekly_results": lambda: weekly.count_results(
                week_counts, self.report_date, weight="n"
            ),
            "cumulative_status": lambda: cumulative.count_by_status(counts, weight="n"),
            "cumulative_results": lambda: cumulative.count_by_result(
                counts, weight="n"
            ),
            "turnaround_distribution": lambda: cumulative.turnaround_distribution(
                counts, weight="n"
            ),
        }

    def from_master(self) -> TableBuilders:
        """Find positive tests and the week's new patients, and return builders for the tables that count them."""
        positive_tests = materialize(
            positives.filter_positives(
                positives.select_count_columns(self.tables.reportable_master())
            )
        )
        first_positives = materialize(
            positives.get_first_positives(positive_tests, self.report_date).filter(
                "in_week"
            )
        )
        return {
            "county_series": lambda: series.build_county_series(
                positive_tests, self.report_date
            ),
            "weekly_new_positives": lambda: positives.count_new_positives_by_day(
                first_positives
            ),
            "weekly_county_positives": lambda: positives.count_positive_tests_by_county(
                positive_tests, self.report_date
            ),
            "weekly_county_new_patients": lambda: positives.count_new_patients_by_county(
                first_positives
            ),
        }


def run(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str,
    output_dir: str,
    report_date: date,
    run_time: datetime,
    days: int = weekly.WEEK_DAYS,
) -> dict[str, DataFrame]:
    """Write all report tables and the report timestamp as CSV under ``output_dir``.

    ``tables_dir`` is the build's output directory. Only the bench counts are read from ``data_dir``.
    """
    report = WeeklyReport(BuildTables.latest(spark, tables_dir), report_date, days)

    def get_extra_builders() -> TableBuilders:
        bench_counts = read_source(spark, data_dir, BENCH_COUNTS)
        return {
            **{
                f"manual_counts_{assay}": partial(
                    cumulative.manual_counts, bench_counts, assay
                )
                for assay in ASSAYS
            },
            "weekly_stamp": lambda: display.build_timestamp_table(
                spark, display.WEEKLY_TIMESTAMP_FORMAT, report_date, run_time
            ),
        }

    def write(get_builders: Callable[[], TableBuilders]) -> dict[str, DataFrame]:
        return write_report_tables(spark, get_builders(), output_dir)

    results = run_in_parallel(
        spark,
        *(
            partial(write, fn)
            for fn in (report.from_specimens, report.from_master, get_extra_builders)
        ),
    )
    written = {name: df for result in results for name, df in result.items()}
    charts = series.filter_recent_chart_data(
        series.build_chart_data(*(written[name] for name in _SERIES)), report_date, days
    )
    return {
        **written,
        "weekly_chart_data": write_report_table(
            "weekly_chart_data", charts, output_dir
        ),
    }


def write_display_report(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str,
    output_dir: str,
    report_date: date,
    run_time: datetime,
) -> dict[str, DataFrame]:
    """Write the formatted report under ``<output_dir>/display``, with the report timestamp on every row.

    The output is eight formatted tables with display headings, the same tables unpivoted to one row per cell as
    ``report_display``, and each assay's manual counts with their caption.
    """
    tables = BuildTables.latest(spark, tables_dir)
    builders = {
        **WeeklyReport(tables, report_date).from_specimens(),
        "weekly_county_positives": lambda: positives.count_positive_tests_by_county(
            tables.reportable_master(), report_date
        ),
    }
    bench_counts = read_source(spark, data_dir, BENCH_COUNTS)
    timestamp_cols = display.timestamp_columns(
        display.WEEKLY_TIMESTAMP_FORMAT, report_date, run_time
    )
    display_dir = f"{output_dir}/display"

    def write_table(name: str) -> DataFrame:
        formatted = display.format_table(name, builders[name]()).withColumns(
            timestamp_cols
        )
        return write_csv(formatted, f"{display_dir}/{name}", ["line"], one_file=True)

    def write_manual_counts(assay: str) -> DataFrame:
        counts = display.with_assay_caption(
            cumulative.manual_counts(bench_counts, assay), assay
        ).withColumns(timestamp_cols)
        return write_report_table(f"manual_counts_{assay}", counts, display_dir)

    write_tasks = {name: partial(write_table, name) for name in display.HEADINGS}
    write_tasks |= {
        f"manual_counts_{assay}": partial(write_manual_counts, assay)
        for assay in ASSAYS
    }
    written = run_in_parallel_by_name(spark, write_tasks)
    cells = write_csv(
        display.unpivot_to_cells(written),
        f"{display_dir}/report_display",
        display.cell_sort_order(),
        one_file=True,
    )
    return {**written, "report_display": cells}
