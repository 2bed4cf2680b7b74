"""End-to-end tests for the jobs, covering output files, restarts and the CLI."""

from __future__ import annotations

import random
from pathlib import Path
from unittest import mock

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from speclink import cli
from speclink.defaults import REPORT_DATE, RUN_TIME
from speclink.jobs import build, daily, tracking, update, weekly
from speclink.jobs.tables import MASTER_TABLE, ORDER_TABLE, SPECIMEN_TABLE, BuildTables
from speclink.plans.master.assembly import EXPORT_COLUMNS, format_as_text
from speclink.plans.master.extracts import CLINICAL_COLUMNS
from speclink.sources.tables import read_column_map
from speclink.statements import Statements
from speclink.vocabulary import ASSAYS, PATIENT_KEY
from tests.awkward import write_sources
from tests.support import SqlResults, assert_same_rows, to_multiset, read_csv_folder


@pytest.fixture(scope="module")
def built(spark, data_dir, tmp_path_factory):
    """Run the build and weekly jobs and return the output directory and their combined outputs."""
    output_dir = str(tmp_path_factory.mktemp("built"))
    outputs = build.run(spark, data_dir, output_dir, REPORT_DATE, RUN_TIME)
    return output_dir, {
        **outputs,
        **weekly.run(spark, data_dir, output_dir, output_dir, REPORT_DATE, RUN_TIME),
    }


def test_outputs_match_reference_sql(built, sql):
    _, outputs = built
    names_with_sql = [name for name in outputs if name in Statements()]
    assert set(outputs) - set(names_with_sql) == {
        "weekly_stamp",
        *(f"manual_counts_{assay}" for assay in ASSAYS),
    }
    for name in names_with_sql:
        sql.assert_equals(name, outputs[name].select(*sql.table(name).columns))


def test_export_has_mapped_header_and_sorted_rows(spark, built, data_dir):
    column_map = read_column_map(spark, data_dir, "export")
    header, rows = read_csv_folder(f"{built[0]}/master_export")
    assert (
        header
        == [column_map[name] for name in EXPORT_COLUMNS]
        == read_csv_folder(f"{built[0]}/new_matches")[0]
    )
    sort_keys = [(row[3] == "", row[3], row[2] == "", row[2]) for row in rows]
    assert sort_keys == sorted(sort_keys)


def test_extracts_and_report_tables_have_expected_layouts(built):
    output_dir, _ = built
    call_sort_keys = [
        (row[1] == "", row[1], row[3])
        for row in read_csv_folder(f"{output_dir}/provider_call_list")[1]
    ]
    assert call_sort_keys == sorted(call_sort_keys)

    header, _ = read_csv_folder(f"{output_dir}/clinical_extract")
    assert tuple(header[: len(CLINICAL_COLUMNS)]) == CLINICAL_COLUMNS
    assert {"street_address", "request_mrn", "lab_mrn", "sars_cov_2_6"} <= set(header)

    results = [
        (result, day)
        for day, result, _ in read_csv_folder(f"{output_dir}/weekly_results")[1]
    ]
    assert results == sorted(sorted(results), key=lambda row: row[0], reverse=True)
    assert read_csv_folder(f"{output_dir}/weekly_county_positives")[0] == [
        "COUNTY",
        "POSITIVE TESTS IN PAST WEEK",
    ]
    assert (
        read_csv_folder(f"{output_dir}/cumulative_results")[1][0][0]
        == "sars-cov2 positive"
    )
    assert "12?" in {
        samples
        for _, _, samples, _ in read_csv_folder(f"{output_dir}/manual_counts_xpert")[1]
    }


def test_missing_column_mapping_fails_build_before_writing(spark, sample_dir, tmp_path):
    source_dir = write_sources(tmp_path / "sources", sample_dir, {})
    column_maps = pq.read_table(f"{source_dir}/column_maps.parquet")
    pq.write_table(
        column_maps.filter(pc.field("names_raw") != "zip"),
        f"{source_dir}/column_maps.parquet",
    )
    with pytest.raises(ValueError, match="zip"):
        build.run(spark, source_dir, str(tmp_path / "output"), REPORT_DATE, RUN_TIME)
    assert not (tmp_path / "output").exists()


def test_restart_reruns_failed_stage_and_skips_completed_stages(
    spark, data_dir, empty_dir, sql, tmp_path
):
    def run_daily(source_dir: str) -> list[str]:
        return daily.run(spark, source_dir, str(tmp_path), REPORT_DATE, RUN_TIME)

    with mock.patch.object(
        build.outputs, "write_export", side_effect=OSError
    ), pytest.raises(OSError):
        run_daily(empty_dir)
    assert not Path(
        daily.daily_output_dir(str(tmp_path), REPORT_DATE), "follow_up_list"
    ).exists()
    with mock.patch.object(
        weekly, "write_report_table", side_effect=OSError
    ), pytest.raises(OSError):
        run_daily(data_dir)

    assert run_daily(data_dir) == ["weekly"]
    assert run_daily(data_dir) == []
    sql.assert_equals(
        "daily_run", daily.build_delivery_manifest(spark, str(tmp_path), REPORT_DATE)
    )


def test_daily_job_writes_all_outputs_for_empty_input(
    spark, empty_dir, tmp_path, capsys
):
    cli.main(
        [
            "daily",
            "--data",
            empty_dir,
            "--output",
            str(tmp_path),
            "--date",
            REPORT_DATE.isoformat(),
        ]
    )
    assert "stages run: build, tracking, weekly" in capsys.readouterr().out
    row_counts = dict(
        daily.build_delivery_manifest(spark, str(tmp_path), REPORT_DATE).collect()
    )
    assert row_counts == {
        **dict.fromkeys(daily.DELIVERED_TABLES + daily.DELIVERED_FILES, 0),
        "weekly_report": 8,
    }


def test_cli_lookup_writes_matching_records(built, data_dir, sql, tmp_path):
    master_ids = sql.rows("master_build", "record_id", "lims_id")
    record_id = max(
        record_id for record_id, _ in master_ids if record_id.startswith("WY")
    )
    path_args = ["--data", data_dir, "--tables", built[0], "--output", str(tmp_path)]
    cli.main(
        [
            "lookup",
            *path_args,
            "--specimen",
            "3",
            "21",
            "--record",
            record_id.lower(),
            "--range",
            "20",
            "29",
        ]
    )

    specimen_ids = {str(specimen_id) for specimen_id in (3, *range(20, 30))}
    expected = [
        ids
        for ids in master_ids
        if ids[0] == record_id or ids[1].removesuffix("X") in specimen_ids
    ]
    assert sorted(
        (row[2], row[3]) for row in read_csv_folder(tmp_path / "record_lookup")[1]
    ) == sorted(expected)


def test_reports_include_display_headers_and_timestamps(built, data_dir, tmp_path):
    output_dir, _ = built
    assert read_csv_folder(f"{output_dir}/weekly_report")[0][:3] == [
        "Date Received",
        "Samples Received",
        "Samples Not Tested",
    ]
    assert read_csv_folder(f"{output_dir}/weekly_received")[0] == [
        "Date Received",
        "Count",
    ]
    assert read_csv_folder(f"{output_dir}/weekly_tests_used")[0] == [
        "Date Released",
        "Test",
        "Count",
    ]
    assert read_csv_folder(f"{output_dir}/weekly_released")[0] == [
        "Date Released",
        "Date Sample Received",
        "Count",
    ]
    assert read_csv_folder(f"{output_dir}/weekly_stamp")[1] == [
        ["Weekly Report 2020/09/11", "2020-09-11", "2020-09-11 17:00:00"]
    ]

    options = [
        "--tables",
        output_dir,
        "--output",
        str(tmp_path),
        "--date",
        "2020-09-11",
        "--time",
        "2020-09-12 17:05",
    ]
    cli.main(["tracking", *options])
    cli.main(["display", "--data", data_dir, *options])
    assert (
        read_csv_folder(tmp_path / "tracking_stamp")[1][0][0]
        == "Saturday 09/12/2020 05:05PM"
    )
    header, rows = read_csv_folder(tmp_path / "display" / "weekly_county_positives")
    assert header == [
        "line",
        "County",
        "Positive Tests",
        "stamp",
        "report_date",
        "run_time",
    ]
    assert [(row[0], row[3]) for row in rows] == [
        (str(n + 1), "Weekly Report 2020/09/12") for n in range(len(rows))
    ]
    assert (
        read_csv_folder(tmp_path / "display" / "manual_counts_rtpcr")[1][0][0]
        == "CDC rRT-PCR Test"
    )


def test_reports_use_previous_build_or_raise_after_failed_build(
    spark, built, empty_dir, sql, tmp_path
):
    for tables_dir in (built[0], str(tmp_path)):
        with mock.patch.object(build, "Linkage", side_effect=OSError), pytest.raises(
            OSError
        ):
            build.write_tables(spark, empty_dir, tables_dir, RUN_TIME)
    assert len(list(Path(built[0], "editions").iterdir())) == 1
    sql.assert_equals(
        "tracking_report",
        tracking.build_report_lines(BuildTables.latest(spark, built[0]), REPORT_DATE),
    )

    (tmp_path / "editions" / "00000001-killed" / SPECIMEN_TABLE).mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="No build"):
        tracking.run(spark, str(tmp_path), str(tmp_path), REPORT_DATE, RUN_TIME)


def test_incremental_updates_match_full_build_and_report_changes(
    spark, data_dir, sample_dir, sql, tmp_path
):
    rng = random.Random(1)
    batches = [{}, {}, {}]
    tables_dir = str(tmp_path / "tables")
    for source in update.INCREMENTAL_SOURCES:
        for row in pq.read_table(f"{data_dir}/{source.name}.parquet").to_pylist():
            rng.choices(batches, [6, 3, 1])[0].setdefault(source.name, []).append(row)
    base_dir, *batch_dirs = (
        write_sources(tmp_path / str(n), sample_dir, rows)
        for n, rows in enumerate(batches)
    )
    build.write_tables(spark, base_dir, tables_dir, RUN_TIME)

    def apply_batch(batch_dir: str) -> list:
        return update.run(spark, base_dir, tables_dir, batch_dir, RUN_TIME)[
            update.CHANGES_TABLE
        ].collect()

    initial_tables = BuildTables.latest(spark, tables_dir)
    with mock.patch.object(update, "relinked", side_effect=OSError), pytest.raises(
        OSError
    ):
        apply_batch(batch_dirs[0])
    assert BuildTables.latest(spark, tables_dir) == initial_tables

    replica = to_multiset(
        SqlResults(base_dir).rows("master_build", *EXPORT_COLUMNS[1:])
    )
    for batch_dir in batch_dirs:
        for *row, n_before, n_after in apply_batch(batch_dir):
            assert replica[tuple(row)] == n_before != n_after
            replica[tuple(row)] = n_after
    assert_same_rows(
        replica, to_multiset(sql.rows("master_build", *EXPORT_COLUMNS[1:]))
    )

    tables = BuildTables.latest(spark, tables_dir)
    apply_batch(batch_dirs[0])
    assert BuildTables.latest(spark, tables_dir) == tables
    for name in (SPECIMEN_TABLE, ORDER_TABLE):
        sql.assert_equals(name, tables.read(name).select(*sql.table(name).columns))
    master_df = tables.read(MASTER_TABLE)
    sql.assert_equals(MASTER_TABLE, format_as_text(master_df).drop("covid_id"))
    patient_ids_df = master_df.selectExpr(
        "specimen_number AS lims_id", "covid_id"
    ).join(tables.read(SPECIMEN_TABLE), "lims_id", "left")
    covid_ids, patient_keys = zip(
        *{
            (row[0], row[1:])
            for row in patient_ids_df.select("covid_id", *PATIENT_KEY).collect()
        }
    )
    assert len(covid_ids) == len(set(covid_ids) - {None}) == len(set(patient_keys))
