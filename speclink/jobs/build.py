"""Master build job: transform the raw sources into reporting tables and six user-facing CSV outputs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from speclink.concurrency import run_in_parallel, run_in_parallel_by_name
from speclink.jobs.tables import (
    MASTER_TABLE,
    ORDER_TABLE,
    PATIENT_TABLE,
    SPECIMEN_TABLE,
    BuildTables,
)
from speclink.operators.checkpoints import materialize
from speclink.plans.master import assembly, extracts, outputs
from speclink.plans.snapshot import Linkage, Snapshot
from speclink.sources.editions import new_edition
from speclink.sources.schemas import CODE_LABELS
from speclink.vocabulary import PATIENT_KEY


def _link_sources(
    snapshot: Snapshot, tables: BuildTables, request_columns: Sequence[str]
) -> Linkage:
    """Write the specimen and portal order tables, then run record linkage and assign patient ids."""

    def write_specimens() -> DataFrame:
        if not snapshot.has_many_specimens:
            return tables.write(SPECIMEN_TABLE, snapshot.specimens())
        specimens_df = snapshot.stored_specimens()
        tables.write(SPECIMEN_TABLE, specimens_df)
        return specimens_df

    linkage_inputs = run_in_parallel(
        snapshot.spark,
        lambda: materialize(snapshot.requests().select(*request_columns)),
        lambda: tables.write(ORDER_TABLE, snapshot.orders()),
        write_specimens,
    )
    linkage = Linkage(*linkage_inputs)
    run_in_parallel(
        snapshot.spark,
        lambda: linkage.pairs,
        lambda: tables.write(
            PATIENT_TABLE, linkage.patient_ids.select("covid_id", *PATIENT_KEY)
        ),
    )
    return linkage


def write_tables(
    spark: SparkSession, data_dir: str, output_dir: str, run_time: datetime
) -> None:
    """Write and publish only the tables that downstream jobs read."""
    snapshot = Snapshot(spark, data_dir)
    code_labels = snapshot.read(CODE_LABELS)
    with new_edition(spark, output_dir) as version_dir:
        tables = BuildTables(snapshot.session, version_dir)
        linked_df = _link_sources(
            snapshot, tables, assembly.REQUEST_COLUMNS
        ).numbered_master_rows()
        tables.write(
            MASTER_TABLE, assembly.build_typed_master(linked_df, code_labels, run_time)
        )


def run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    report_date: date,
    run_time: datetime,
) -> dict[str, DataFrame]:
    """Write the build's nine outputs under ``output_dir``, replacing any previous outputs.

    The tables are published together as the last step, so after any failure the reports still read the previous build.
    """
    snapshot = Snapshot(spark, data_dir)
    headers, code_labels = run_in_parallel(
        spark, snapshot.export_headings, lambda: snapshot.read(CODE_LABELS)
    )
    with new_edition(spark, output_dir) as version_dir:
        tables = BuildTables(snapshot.session, version_dir)
        linkage = _link_sources(snapshot, tables, ["*"])

        def write_master_and_exports(linked_df: DataFrame) -> dict[str, DataFrame]:
            master_df = assembly.format_as_text(
                tables.write(
                    MASTER_TABLE,
                    assembly.build_typed_master(linked_df, code_labels, run_time),
                )
            )
            matches_df = extracts.get_new_matches(master_df, report_date)
            writers = {
                "master_export": lambda: outputs.write_export(
                    master_df, output_dir, headers
                ),
                "new_matches": lambda: outputs.write_new_matches(
                    matches_df, output_dir, headers
                ),
            }
            return {MASTER_TABLE: master_df, **run_in_parallel_by_name(spark, writers)}

        def write_master_outputs() -> dict[str, DataFrame]:
            linked_df = materialize(linkage.numbered_master_rows())
            extract_df, other_outputs = run_in_parallel(
                spark,
                lambda: outputs.write_clinical_extract(
                    extracts.build_clinical_extract(linked_df, run_time), output_dir
                ),
                lambda: write_master_and_exports(linked_df),
            )
            return {**other_outputs, "clinical_extract": extract_df}

        master_outputs, list_outputs = run_in_parallel(
            spark,
            write_master_outputs,
            lambda: _write_lists(linkage, output_dir, report_date, run_time),
        )
    return {
        SPECIMEN_TABLE: tables.read(SPECIMEN_TABLE),
        ORDER_TABLE: linkage.orders,
        **master_outputs,
        **list_outputs,
    }


def _write_lists(
    linkage: Linkage, output_dir: str, report_date: date, run_time: datetime
) -> dict[str, DataFrame]:
    """Write the outputs that depend on the linkage but not on the master rows."""
    unmatched_df = linkage.unmatched_requests()
    writers = {
        "provider_call_list": lambda: outputs.write_call_list(
            extracts.build_provider_call_list(
                unmatched_df, linkage.orders, report_date, run_time
            ),
            output_dir,
        ),
        "unmatched_specimens": lambda: outputs.write_unmatched_specimens(
            linkage.unmatched_specimens(), output_dir
        ),
        "unmatched_requests": lambda: outputs.write_unmatched_requests(
            unmatched_df, output_dir
        ),
    }
    return run_in_parallel_by_name(unmatched_df.sparkSession, writers)
