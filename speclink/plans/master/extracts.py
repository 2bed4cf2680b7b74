"""Lists and extracts derived from the master table and its inputs."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, lower, replace, upper, when

from speclink.functions.controls import PROFICIENCY_BIRTH_DATE, PROFICIENCY_NAMES
from speclink.functions.dates import days_before, leading_date, timestamp_literal
from speclink.functions.identity import format_record_id, record_number
from speclink.functions.text import trim_blanks
from speclink.operators.bitmaps import left_join_sparse
from speclink.operators.checkpoints import materialize
from speclink.operators.columns import move_columns_to_front, pack_text, unpack_text
from speclink.operators.joins import full_join_skewed, union_by_name
from speclink.operators.ranges import range_pushdown_predicate, filter_numbers_in_ranges
from speclink.plans.linkage.rules import PORTAL_RULE
from speclink.plans.master import assembly
from speclink.plans.specimens.runs import FINAL_RESULTS
from speclink.sources.schemas import CLINICAL_FINDINGS, SHARED_QUESTIONS, SYMPTOMS
from speclink.vocabulary import WASTEWATER

CLINICAL_COLUMNS = (
    "merge_timestamp",
    "merge_confidence",
    "record_id",
    "covid19_timestamp",
    "lims_id",
    "date_received",
    "status",
    "status_comment",
    *FINAL_RESULTS,
    "date_collected",
    "specimen_source",
    "mrn",
    "birth_date",
    "last_name",
    "first_name",
    "date_onset",
    *SYMPTOMS,
    "other_sx",
    *CLINICAL_FINDINGS,
    "other_etiology",
    "illness_etiology",
    "travel",
    "travel_hx",
    "healthcare_work",
    "healthsymp",
    "closecontact",
    "caretaker",
    "preexist",
    "submitter_name",
)

CALL_LIST_COLUMNS = (
    "record_id",
    "submitter",
    "submitter_phone",
    "date_collected",
    "mrn",
    "date_birth",
    "first_name",
    "last_name",
    "orderer",
)

# A request and an order that match on all of these columns are the same test and need only one call.
_TEST_DEDUP_COLUMNS = (
    "record_id",
    "last_name",
    "first_name",
    "mrn",
    "date_birth",
    "date_collected",
    "submitter",
    "preexist",
    *SHARED_QUESTIONS,
)


def _bare_specimen_number() -> Column:
    return replace("lims_id", lit(assembly.RAPID_TEST_MARK))


def build_clinical_extract(master_rows: DataFrame, run_time: datetime) -> DataFrame:
    """Build the full extract of master rows, with result and clinical columns first."""
    derived_columns = {
        field: assembly.coalesce_by_precedence(field)
        for field in assembly.LAB_PREFERRED_FIELDS
        if field in CLINICAL_COLUMNS
    }
    derived_columns["merge_timestamp"] = assembly.merge_timestamp(run_time)
    derived_columns["record_id"] = upper(format_record_id(col("record_id")))
    return move_columns_to_front(
        master_rows.withColumns(derived_columns).drop("covid_id"), CLINICAL_COLUMNS
    )


def build_provider_call_list(
    unmatched_requests: DataFrame,
    orders: DataFrame,
    report_date: date,
    run_time: datetime,
    overdue_days: int = 3,
) -> DataFrame:
    """List unmatched requests and unreleased orders collected at least ``overdue_days`` before ``report_date``."""
    open_orders = orders.filter("date_approved IS NULL").withColumnRenamed(
        "dob", "date_birth"
    )
    pending = union_by_name(
        unmatched_requests.selectExpr(
            *_TEST_DEDUP_COLUMNS, "submitter_phone", "orderer", "true AS is_request"
        ),
        open_orders.selectExpr(*_TEST_DEDUP_COLUMNS, "false AS is_request"),
    )
    overdue = materialize(
        pending.filter(col("date_collected") <= days_before(report_date, overdue_days))
    )
    calls = full_join_skewed(
        overdue.filter("is_request"),
        overdue.filter("NOT is_request").select(*_TEST_DEDUP_COLUMNS),
        _TEST_DEDUP_COLUMNS,
    )
    return calls.select(
        *CALL_LIST_COLUMNS, timestamp_literal(run_time).alias("call_list_timestamp")
    )


def get_new_matches(master: DataFrame, report_date: date) -> DataFrame:
    """Return the distinct master rows that are new on ``report_date``.

    Portal links are new if timestamped on or after the previous day, and show only the date of the timestamp.
    Other rows are new if received on ``report_date``, and show the specimen number without its suffix.
    Only definite controls are excluded, because the list is reviewed manually and ambiguous rows can be judged then.
    """
    is_portal_link = col("merge_confidence") == PORTAL_RULE.confidence.upper()
    timestamp_date = leading_date("covid19_timestamp")
    is_new = when(
        is_portal_link, timestamp_date >= days_before(report_date, 1)
    ).otherwise(col("date_received") == report_date.isoformat())
    last_name = col("last_name")
    is_wastewater = (last_name == WASTEWATER.upper()) & (
        col("first_name") == WASTEWATER.upper()
    )
    is_proficiency_test = last_name.isin(*map(str.upper, PROFICIENCY_NAMES)) & (
        col("birth_date") == PROFICIENCY_BIRTH_DATE.isoformat()
    )
    display_columns = {
        "covid19_timestamp": when(
            is_portal_link, timestamp_date.cast("string")
        ).otherwise(col("covid19_timestamp")),
        "lims_id": when(is_portal_link, col("lims_id")).otherwise(
            _bare_specimen_number()
        ),
    }
    new_rows = master.select(*assembly.EXPORT_COLUMNS).filter(
        is_new & ~is_wastewater & ~is_proficiency_test
    )
    return new_rows.withColumns(display_columns).distinct()


def diff_masters(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return distinct rows whose counts differ between two ``format_as_text`` masters, ignoring ``merge_timestamp``."""
    combined = union_by_name(
        before.withColumn("is_new", lit(False)), after.withColumn("is_new", lit(True))
    )
    text_groups = {
        "_row": [name for name in assembly.EXPORT_COLUMNS if name != "merge_timestamp"]
    }
    counts = expr("count_if(NOT is_new) AS n_before"), expr(
        "count_if(is_new) AS n_after"
    )
    changes = (
        pack_text(combined, text_groups)
        .groupBy("_row")
        .agg(*counts)
        .filter("n_before <> n_after")
    )
    return unpack_text(changes, text_groups)


def record_lookup(master: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return stored master rows that match any lookup by specimen number, specimen range or record id, as text.

    The requested ids are pushed down to the scan, and only specimen numbers go through the range join. Master rows are
    then joined to two key tables: without a shuffle if these are small, and otherwise only for rows that may match.
    """
    specimen_ranges = lookups.selectExpr(
        "stack(2, lims_id, lims_id, lims_id_from, lims_id_to) AS (low, high)"
    )
    record_numbers = (
        lookups.select(record_number(lower(trim_blanks("record_id"))).alias("low"))
        .dropna()
        .distinct()
    )
    record_predicate = range_pushdown_predicate(
        "record_number", record_numbers.withColumn("high", col("low"))
    )
    candidates = master.filter(
        range_pushdown_predicate("specimen_number", specimen_ranges) | record_predicate
    )
    # Specimens from unreported assays have no displayed number, so they can't be looked up by number.
    specimen_numbers = candidates.filter("lims_id IS NOT NULL").select(
        col("specimen_number").alias("number")
    )
    for key, values in {
        "specimen_number": filter_numbers_in_ranges(specimen_numbers, specimen_ranges),
        "record_number": record_numbers,
    }.items():
        candidates = left_join_sparse(
            candidates,
            materialize(values.toDF(key)).withColumn(f"{key}_wanted", lit(True)),
            key,
        )
    matches = candidates.filter("specimen_number_wanted OR record_number_wanted")
    return assembly.format_as_text(matches.select(*assembly.EXPORT_COLUMNS))
