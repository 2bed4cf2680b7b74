"""Tests for raw source ingestion. All cell values are synthetic, and some files are deliberately malformed."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PythonException

from speclink import cli
from speclink.plans.intake.cleaning import get_cancelled_records
from speclink.sources.schemas import BENCH_COUNTS, CANCELLATIONS, LAB_RESULTS
from speclink.sources.tables import read_column_map, read_source
from tests.awkward import write_sources
from tests.support import text_cells_xml, write_workbook

BENCH_HEADER = text_cells_xml(["worksheet", "run_date", "samples", "positives"])


@pytest.fixture
def data(tmp_path, sample_dir) -> str:
    return write_sources(tmp_path / "data", sample_dir, {})


def write_sheet(path: Path, column_map: dict[str, str], **cells: str) -> None:
    write_workbook(
        path,
        text_cells_xml(column_map),
        text_cells_xml(map(cells.get, column_map.values())),
    )


def test_cli_ingests_cancellations_with_row_numbers(spark, tmp_path):
    (tmp_path / "list.csv").write_text("row_no,record_id,status_comment\n1,WY1,C\n")
    export_args = ["--export", str(tmp_path / "list.csv"), "--format", "csv"]
    cli.main(
        ["ingest", "--source", "cancellations", *export_args, "--data", str(tmp_path)]
    )
    assert read_source(spark, str(tmp_path), CANCELLATIONS).collect() == [
        (1, "WY1", "C")
    ]


def test_cli_overwrites_lab_results_only_if_all_workbooks_load(spark, data, tmp_path):
    command = [
        "ingest",
        "--source",
        "lab_results",
        "--export",
        str(tmp_path),
        "--format",
        "xlsx",
        "--map",
        "lab",
    ]
    write_sheet(
        tmp_path / "good.xlsx",
        read_column_map(spark, data, "lab"),
        row_no="1",
        lims_id="7",
        birth_date="/  /",
    )
    cli.main([*command, "--data", data])

    write_workbook(tmp_path / "wrong.xlsx", text_cells_xml(["some", "other", "sheet"]))
    with pytest.raises(PythonException, match="wrong.xlsx has 3 columns"):
        cli.main([*command, "--data", data])
    assert read_source(spark, data, LAB_RESULTS).select(
        "row_no", "lims_id", "birth_date"
    ).collect() == [(1, 7, None)]
