"""Query entry points for the master table and its extracts."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from speclink.defaults import REPORT_DATE, RUN_TIME
from speclink.operators.checkpoints import materialize
from speclink.plans.linkage import links
from speclink.plans.master import assembly, extracts, outputs, patients
from speclink.plans.snapshot import Snapshot
from speclink.sources.files import output_folder
from speclink.sources.schemas import CODE_LABELS


def master_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master rows: linked pairs, unlinked requests and unlinked specimens."""
    required_columns = (*links.SPECIMEN_COLUMNS, "status"), (
        *links.REQUEST_COLUMNS,
        "covid19_timestamp",
    )
    master = Snapshot(spark, data_dir).linkage(*required_columns).master_rows()
    return master.select(
        *links.PAIR_KEY,
        "merge_confidence",
        "status",
        "status_comment",
        "covid19_timestamp",
    )


def decoded_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the registry's county, state and gender codes to labels."""
    snapshot = Snapshot(spark, data_dir)
    decoded = assembly.decode_requests(snapshot.requests(), snapshot.read(CODE_LABELS))
    return decoded.select("record_id", *assembly.CODED_COLUMNS, "unknown_codes")


def golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a golden record for each master row, with the preferred value for each field."""
    snapshot = Snapshot(spark, data_dir)
    decoded = assembly.decode_master_rows(
        snapshot.master_linkage().master_rows(), snapshot.read(CODE_LABELS)
    )
    return assembly.build_golden_records(decoded).select(
        *links.PAIR_KEY,
        *assembly.LAB_PREFERRED_FIELDS,
        *assembly.REQUEST_PREFERRED_FIELDS,
        "state",
    )


def patient_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive patient IDs based on the birth date and names on each specimen."""
    linkage = Snapshot(spark, data_dir).linkage(request_columns=links.REQUEST_COLUMNS)
    linkage.prepare_master()
    return patients.get_patients_in_master(
        linkage.patient_ids, linkage.requests, linkage.pairs
    )


def master_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display IDs and resolved status of each master row."""
    master = assembly.with_display_status(
        Snapshot(spark, data_dir).master_linkage().master_rows()
    )
    return master.select(*links.PAIR_KEY, "record_label", "specimen_label", "status")


def reportable_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master table for reporting, with typed columns, normalized nulls and no control specimens."""
    return Snapshot(spark, data_dir).reportable_master()


def master_export(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the master table as sorted CSV with the export headers and return the written rows."""
    snapshot = Snapshot(spark, data_dir)
    headings = snapshot.export_headings()
    master = materialize(snapshot.master(run_time, patient_ids=False))
    return outputs.write_export(master, output_folder(spark, output_dir), headings)


def clinical_extract(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the master table with all request and specimen columns as CSV and return its clinical columns."""
    master = Snapshot(spark, data_dir).linkage(["*"], ["*"]).master_rows()
    extract = extracts.build_clinical_extract(master, run_time)
    return outputs.write_clinical_extract(
        extract, output_folder(spark, output_dir)
    ).select(*extracts.CLINICAL_COLUMNS)


def new_matches(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    run_time: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the new master rows for the report date as CSV."""
    snapshot = Snapshot(spark, data_dir)
    headings = snapshot.export_headings()
    matches = extracts.get_new_matches(
        snapshot.master(run_time, patient_ids=False), report_date
    )
    return outputs.write_new_matches(
        matches, output_folder(spark, output_dir), headings
    )


def provider_call_list(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    run_time: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a CSV of requests and orders that still have no result three days after collection."""
    snapshot = Snapshot(spark, data_dir)
    unmatched = snapshot.linkage(request_columns=["*"]).unmatched_requests()
    call_list = extracts.build_provider_call_list(
        unmatched, snapshot.orders(), report_date, run_time
    )
    return outputs.write_call_list(call_list, output_folder(spark, output_dir))
