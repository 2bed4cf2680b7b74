"""Tests for readers and writers. All values are synthetic, and some are deliberately malformed."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from speclink.concurrency import run_in_parallel
from speclink.operators.checkpoints import materialize, scratch_scope
from speclink.sources import files
from speclink.sources.csv_files import read_csv, read_export, write_csv
from speclink.sources.schemas import CANCELLATIONS, LAB_RESULTS
from speclink.sources.tables import read_source, read_table, write_table
from tests.awkward import TEXTS, to_arrow_table
from tests.support import to_multiset, read_csv_folder


def test_read_source_raises_on_missing_column(spark, tmp_path):
    pq.write_table(
        to_arrow_table(CANCELLATIONS, []).drop(["record_id"]),
        tmp_path / "cancellations.parquet",
    )
    with pytest.raises(ValueError, match="record_id"):
        read_source(spark, str(tmp_path), CANCELLATIONS)


def test_read_table_raises_on_missing_success_marker(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path / "table"))
    assert read_table(spark, str(tmp_path / "table")).count() == 3
    (tmp_path / "table" / "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path / "table"))


def test_intermediate_tables_are_written_under_shared_root(spark):
    root = files.shared_root(spark).removeprefix("file:")
    assert all(root in path for path in materialize(spark.range(3)).inputFiles())


def test_scratch_scope_removes_only_its_own_intermediate_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_files = (
            materialize(outer_df).inputFiles()
            + run_in_parallel(spark, lambda: materialize(outer_df))[0].inputFiles()
        )
    assert outer_df.count() == 3 and not any(
        files.exists(spark, path) for path in scoped_files
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.shared_root(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert files.shared_root(cluster_session) == "hdfs:///shared"


class TestCsv:
    def test_round_trip_preserves_values_and_sort_order(
        self, spark, tmp_path, configure
    ):
        configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
        rows = [
            (text, position, text)
            for position, text in enumerate([*TEXTS, '"', '""', '\\"', " outer "])
        ]
        df = spark.createDataFrame(rows[::-1], "first string, place int, last string")
        written_df = write_csv(
            df,
            str(tmp_path),
            ["place"],
            {"first": "A, b", "place": "No. #", "last": 'The "end"'},
        )

        assert to_multiset(written_df) == to_multiset(rows)
        assert read_csv(spark, str(tmp_path)).count() == len(rows)
        expected_rows = [
            [first or "", str(position), last or ""] for first, position, last in rows
        ]
        assert read_csv_folder(tmp_path) == (
            ["A, b", "No. #", 'The "end"'],
            expected_rows,
        )

    def test_rows_with_equal_sort_keys_are_distributed_across_tasks(
        self, spark, tmp_path, configure
    ):
        configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
        duplicates_df = spark.range(1000, numPartitions=4).selectExpr(
            "least(id, 0) AS same"
        )
        assert len(write_csv(duplicates_df, str(tmp_path), ["same"]).inputFiles()) == 4

    def test_missing_header_mapping_raises_and_preserves_existing_files(
        self, spark, tmp_path
    ):
        write_csv(spark.range(1), str(tmp_path))
        with pytest.raises(ValueError, match="id"):
            write_csv(spark.range(5), str(tmp_path), headings={"other": "Other"})
        assert read_csv_folder(tmp_path) == (["id"], [["0"]])

    def test_read_export_maps_columns_by_header(self, spark, tmp_path):
        (tmp_path / "list.csv").write_bytes(
            b'Why,Extra,Id,Line\r\n"C, maybe",x,NA, 7 \r\n'
        )
        header_mapping = {
            "Line": "row_no",
            "Id": "record_id",
            "Why": "status_comment",
            "Extra": "unused",
        }
        assert read_export(
            spark, str(tmp_path), CANCELLATIONS, header_mapping
        ).collect() == [(7, "NA", "C, maybe")]

        del header_mapping["Extra"]
        with pytest.raises(ValueError, match="Extra"):
            read_export(spark, str(tmp_path), CANCELLATIONS, header_mapping)

    @pytest.mark.parametrize("ansi", ["true", "false"])
    def test_invalid_cast_returns_null_regardless_of_ansi_mode(
        self, spark, tmp_path, configure, ansi
    ):
        configure({"spark.sql.ansi.enabled": ansi})
        (tmp_path / "list.csv").write_text("row_no,record_id,status_comment\nx,WY1,C\n")
        assert read_export(spark, str(tmp_path), CANCELLATIONS).collect() == [
            (None, "WY1", "C")
        ]

    def test_read_export_raises_on_inconsistent_headers(self, spark, tmp_path):
        (tmp_path / "a.csv").write_text(
            "row_no,record_id,status_comment\n1,WY1,C\n2,WY2,C\n"
        )
        (tmp_path / "b.csv").write_text("row_no,status_comment,record_id\n3,C,WY3\n")
        with pytest.raises(Exception, match="CSV header does not conform"):
            read_export(spark, str(tmp_path), CANCELLATIONS).collect()
