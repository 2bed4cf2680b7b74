"""Assemble the master rows, coalesce their request and lab fields, and format the result as text."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    lit,
    nullif,
    when,
)

from speclink.functions.controls import counts_in_reports
from speclink.functions.dates import timestamp_literal, format_timestamp
from speclink.functions.identity import format_record_id
from speclink.functions.text import lookup_value
from speclink.operators.bitmaps import IdSet
from speclink.operators.columns import (
    pack_flags,
    pack_text,
    text_columns,
    unpack_flags,
    unpack_text,
)
from speclink.operators.joins import (
    broadcast_if_small,
    left_join_many,
    never_broadcast,
    union_by_name,
)
from speclink.operators.rows import filter_without_pushdown
from speclink.plans.linkage.links import PAIR_KEY
from speclink.plans.specimens.runs import FINAL_RESULTS
from speclink.vocabulary import ASSAYS, NOT_TESTED

# The registry's coded columns; each has a code list of the same name.
CODED_COLUMNS = ("county", "state", "gender")

# Fields present in both sources. Master rows store them as request_<field> and lab_<field>.
LAB_PREFERRED_FIELDS = (
    "date_collected",
    "mrn",
    "birth_date",
    "last_name",
    "first_name",
    "sex",
    "submitter_name",
)
REQUEST_PREFERRED_FIELDS = ("county", "city")
_REQUEST_FIELD_ALIASES = {
    "birth_date": "date_birth",
    "sex": "gender",
    "submitter_name": "submitter",
}
_REQUEST_RENAMES = {
    _REQUEST_FIELD_ALIASES.get(field, field): f"request_{field}"
    for field in (*LAB_PREFERRED_FIELDS, *REQUEST_PREFERRED_FIELDS)
}
_LAB_RENAMES = {
    field: f"lab_{field}"
    for field in (*LAB_PREFERRED_FIELDS, *REQUEST_PREFERRED_FIELDS)
}

# The columns that the formatted master table needs from each source.
REQUEST_COLUMNS = (
    "record_id",
    *_REQUEST_RENAMES,
    "covid19_timestamp",
    "status_comment",
    "state",
    "zip",
    "orderer",
    "submitter_phone",
)
SPECIMEN_COLUMNS = (
    "lims_id",
    *_LAB_RENAMES,
    "status",
    "date_received",
    "test_name",
    *FINAL_RESULTS,
)

# Display labels for lab and portal statuses.
STATUS_LABELS = {
    "in transit": "In Transit",
    "receivedinlab": "Received In Lab",
    "in process": "In Process",
    "released": "Testing Completed",
}

# The specimen number suffix for rapid tests, and the placeholder for a form that was never completed.
RAPID_TEST_MARK = "X"
NOT_COMPLETED = "[NOT COMPLETED]"

EXPORT_COLUMNS = (
    "merge_timestamp",
    "merge_confidence",
    "record_id",
    "lims_id",
    "status",
    "date_received",
    *FINAL_RESULTS,
    "covid19_timestamp",
    "date_collected",
    "mrn",
    "birth_date",
    "first_name",
    "last_name",
    "county",
    "state",
    "zip",
    "orderer",
    "submitter_name",
    "submitter_phone",
)
DATE_COLUMNS = ("date_received", "date_collected", "birth_date")

# The numeric ids underlying the ``lims_id`` and ``record_id`` labels, kept in the stored master table for lookups.
NUMBER_COLUMNS = ("specimen_number", "record_number")


def _decode(
    df: DataFrame, code_labels: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Replace codes with labels in each code list's column. ``unknown_codes`` counts the unmapped codes per row."""
    # Shuffling on such low-cardinality codes would skew nearly all the work onto a few tasks.
    code_labels = broadcast_if_small(code_labels)
    decoded = df
    for code_list, name in columns.items():
        labels = code_labels.filter(col("code_list") == code_list)
        decoded = decoded.join(
            labels.selectExpr(f"code AS {name}", f"label AS {name}_label"), name, "left"
        )
    unknown_count_expr = " + ".join(
        f"int({name} IS NOT NULL AND {name}_label IS NULL)" for name in columns.values()
    )
    select_exprs = [
        f"{name}_label AS {name}" if name in columns.values() else name
        for name in df.columns
    ]
    return decoded.selectExpr(*select_exprs, f"{unknown_count_expr} AS unknown_codes")


def decode_requests(requests: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Replace request codes with labels. Missing or unknown codes become null."""
    return _decode(requests, code_labels, {name: name for name in CODED_COLUMNS})


def decode_master_rows(df: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Replace the request codes in master rows with labels."""
    return _decode(
        df,
        code_labels,
        {name: _REQUEST_RENAMES.get(name, name) for name in CODED_COLUMNS},
    )


def _request_text_groups(requests: DataFrame) -> dict[str, list[str]]:
    """Group request text columns for packing before a shuffle. Counts need only the group of report filter columns."""
    columns = text_columns(requests)
    filter_columns = ("status_comment", "request_last_name", "request_first_name")
    # Correlated columns compress best when adjacent.
    correlated_columns = (
        "request_submitter",
        "submitter_phone",
        "orderer",
        "zip",
        "request_city",
    )
    form_columns = dict.fromkeys(
        name
        for name in (*correlated_columns, *columns)
        if name in columns and name not in filter_columns
    )
    return {
        "_patient": [name for name in filter_columns if name in columns],
        "_form": list(form_columns),
    }


def master_rows(
    pairs: DataFrame,
    requests: DataFrame,
    specimens: DataFrame,
    per_specimen: DataFrame | None = None,
) -> DataFrame:
    """Build one row per link and request row, per unlinked request row and per unlinked specimen, with all columns.

    The three sets are built separately because full outer joins would send every row with a null id to
    one task. The lab status falls back to the portal status, and the request and order timestamps are
    concatenated into one string. ``per_specimen`` adds extra columns and must have at most one row per ``lims_id``.
    """
    requests = requests.withColumnsRenamed(_REQUEST_RENAMES)
    # lims_id is never null, but the explicit filter lets both joins on it reuse one shuffle of the specimens.
    specimens = never_broadcast(
        specimens.withColumnsRenamed(_LAB_RENAMES).filter("lims_id IS NOT NULL")
    )
    links = pairs.select(
        *PAIR_KEY, "merge_confidence", "portal_status", "lwp_timestamp"
    )
    linked_specimen_ids = (
        links.select("lims_id").distinct().withColumn("is_linked", lit(True))
    )
    linked_record_ids = IdSet.of(links, "record_id")
    text_groups = _request_text_groups(requests)
    packed_requests = pack_flags(
        pack_text(linked_record_ids.keep(requests, "record_id"), text_groups)
    )
    linked_rows = left_join_many(
        never_broadcast(links), packed_requests, ["record_id"]
    ).join(specimens, "lims_id")
    linked_rows = unpack_flags(
        unpack_text(linked_rows, text_groups), requests.drop("record_id")
    )
    unlinked_specimens = (
        specimens.join(linked_specimen_ids, "lims_id", "left")
        .filter("is_linked IS NULL")
        .drop("is_linked")
    )
    if per_specimen is not None:
        linked_rows, unlinked_specimens = (
            df.join(never_broadcast(per_specimen), "lims_id", "left")
            for df in (linked_rows, unlinked_specimens)
        )
    all_rows = union_by_name(
        linked_rows, linked_record_ids.drop(requests, "record_id"), unlinked_specimens
    )
    timestamps = concat_ws(
        "_",
        format_timestamp(col("covid19_timestamp")),
        format_timestamp(col("lwp_timestamp")),
    )
    return all_rows.withColumns(
        {
            "status": coalesce("status", "portal_status"),
            "covid19_timestamp": nullif(timestamps, lit("")),
        }
    )


def coalesce_by_precedence(field: str) -> Column:
    """Return the field from its preferred source, falling back to the other source when null."""
    sources = (
        ("request", "lab") if field in REQUEST_PREFERRED_FIELDS else ("lab", "request")
    )
    return coalesce(*(f"{source}_{field}" for source in sources))


def build_golden_records(df: DataFrame) -> DataFrame:
    """Add the preferred value of every field present in both sources. The rows must already be decoded."""
    return df.withColumns(
        {
            field: coalesce_by_precedence(field)
            for field in (*LAB_PREFERRED_FIELDS, *REQUEST_PREFERRED_FIELDS)
        }
    )


def with_display_status(df: DataFrame) -> DataFrame:
    """Add display labels for the ids, and derive ``status`` from the comment, result or status, in that priority.

    The specimen label is null for assays that the lab doesn't report on.
    """
    specimen_number = col("lims_id").cast("string")
    assay = col("test_name")
    return df.withColumns(
        {
            "record_label": format_record_id(col("record_id")),
            "specimen_label": when(
                assay == ASSAYS["xpert"], concat(specimen_number, lit(RAPID_TEST_MARK))
            ).when(assay.isNull() | assay.isin(*ASSAYS.values()), specimen_number),
            "status": coalesce(
                "status_comment",
                when(col("test_result_cov") == NOT_TESTED, "Not Tested"),
                lookup_value("status", STATUS_LABELS),
            ),
        }
    )


def merge_timestamp(run_time: datetime) -> Column:
    """Return the build timestamp for linked rows, and null otherwise."""
    return when(isnotnull("merge_confidence"), timestamp_literal(run_time))


def build_typed_master(
    df: DataFrame, code_labels: DataFrame, run_time: datetime
) -> DataFrame:
    """Build the master table for storage: typed dates, uppercase strings (null if empty) and ``NUMBER_COLUMNS``.

    The ``covid_id`` column is preserved if present.
    """
    golden_records = with_display_status(
        build_golden_records(decode_master_rows(df, code_labels))
    )
    formatted = golden_records.withColumnsRenamed(
        {"lims_id": "specimen_number", "record_id": "record_number"}
    ).withColumns(
        {
            "merge_timestamp": format_timestamp(merge_timestamp(run_time)),
            "record_id": col("record_label"),
            "lims_id": col("specimen_label"),
            "covid19_timestamp": coalesce("covid19_timestamp", lit(NOT_COMPLETED)),
        }
    )
    select_exprs = [
        name if name in DATE_COLUMNS else f"upper(nullif({name}, '')) AS {name}"
        for name in EXPORT_COLUMNS
    ]
    return formatted.selectExpr(
        *select_exprs,
        *(["covid_id"] if "covid_id" in df.columns else []),
        *NUMBER_COLUMNS,
    )


def format_as_text(master: DataFrame) -> DataFrame:
    """Format the typed master table for display, casting columns to strings and replacing nulls with empty strings."""
    columns = master.drop(*NUMBER_COLUMNS).columns
    return master.selectExpr(
        *(f"coalesce(string({name}), '') AS {name}" for name in columns)
    )


def reportable_master(master: DataFrame) -> DataFrame:
    """Remove wastewater, unnamed and proficiency-test rows from a freshly computed ``build_typed_master`` result."""
    return filter_without_pushdown(
        master.drop(*NUMBER_COLUMNS), counts_in_reports(str.upper)
    )
