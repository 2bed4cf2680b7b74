"""CSV writers for the master build: output names, columns and sort order. Each returns the DataFrame it wrote."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif

from speclink.operators.columns import text_columns
from speclink.operators.grouping import asc_nulls_last
from speclink.plans.master.assembly import EXPORT_COLUMNS
from speclink.plans.specimens.table import LIST_COLUMNS
from speclink.sources.csv_files import write_csv

_ID_COLUMNS = ("lims_id", "record_id")


def _id_sort_order() -> list[Column]:
    """Return sort expressions for specimen id, then record id, compared as strings with empty ids last."""
    return asc_nulls_last(*(nullif(col(name), lit("")) for name in _ID_COLUMNS))


def write_unmatched_specimens(specimens: DataFrame, output_dir: str) -> DataFrame:
    """Write unmatched specimens for manual review."""
    return write_csv(
        specimens.select(*LIST_COLUMNS), f"{output_dir}/unmatched_specimens"
    )


def write_unmatched_requests(requests: DataFrame, output_dir: str) -> DataFrame:
    """Write unmatched requests, with all form columns, for manual review."""
    return write_csv(requests, f"{output_dir}/unmatched_requests")


def write_call_list(calls: DataFrame, output_dir: str) -> DataFrame:
    """Write the provider call list, sorted by submitter."""
    sort_order = asc_nulls_last(
        "submitter", "date_collected", "mrn", "date_birth", "last_name", "first_name"
    )
    return write_csv(calls, f"{output_dir}/provider_call_list", sort_order)


def write_clinical_extract(extract: DataFrame, output_dir: str) -> DataFrame:
    """Write the full clinical extract for the study of false negatives."""
    return write_csv(extract, f"{output_dir}/clinical_extract")


def write_export(
    master: DataFrame, output_dir: str, headings: Mapping[str, str]
) -> DataFrame:
    """Write the master table for external consumers, without patient ids."""
    export_rows = master.select(*EXPORT_COLUMNS)
    payload_columns = text_columns(export_rows.drop(*_ID_COLUMNS))
    return write_csv(
        export_rows,
        f"{output_dir}/master_export",
        _id_sort_order(),
        headings,
        carried_text=payload_columns,
    )


def write_new_matches(
    matches: DataFrame, output_dir: str, headings: Mapping[str, str]
) -> DataFrame:
    """Write the day's new rows in the export format."""
    return write_csv(matches, f"{output_dir}/new_matches", ["lims_id"], headings)


def write_changes(
    changes: DataFrame, output_dir: str, headings: Mapping[str, str]
) -> DataFrame:
    """Write the rows added or removed by an update in the export format, with before and after counts."""
    count_headings = {"n_before": "n_before", "n_after": "n_after"}
    return write_csv(
        changes,
        f"{output_dir}/master_changes",
        _id_sort_order(),
        {**headings, **count_headings},
    )


def write_lookup(
    matches: DataFrame, output_dir: str, headings: Mapping[str, str]
) -> DataFrame:
    """Write record lookup results in the export format."""
    return write_csv(matches, f"{output_dir}/record_lookup", _id_sort_order(), headings)
