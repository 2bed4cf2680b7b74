"""Tests that large sources get more shuffle partitions rather than larger ones, regardless of session config."""

from __future__ import annotations

import random
import re
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from speclink.jobs import queries as jobs
from speclink.jobs.tables import MASTER_TABLE, SPECIMEN_TABLE, BuildTables
from speclink.operators import checkpoints
from speclink.plans.linkage import queries as linkage
from speclink.plans.master import assembly
from speclink.plans.reports import queries as reports
from speclink.plans.snapshot import Snapshot
from tests.support import physical_plan

N_PARTS = 5
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory, data_dir) -> str:
    """Copy the test data and pad it with 36 MB of random lab comments, which do not affect any result."""
    padded_dir = shutil.copytree(
        data_dir,
        tmp_path_factory.mktemp("large") / "data",
        copy_function=shutil.copyfile,
    )
    lab_table = pq.read_table(padded_dir / "lab_results.parquet")
    rng = random.Random(1)
    comments = pa.array(
        [
            rng.randbytes(18 * 2**20 // len(lab_table)).hex()
            for _ in range(len(lab_table))
        ]
    )
    padded_table = lab_table.set_column(
        lab_table.column_names.index("result_comment"), "result_comment", comments
    )
    pq.write_table(padded_table, padded_dir / "lab_results.parquet", compression="none")
    return str(padded_dir)


@pytest.fixture(autouse=True)
def too_few_partitions(configure):
    configure(
        {
            SHUFFLE_PARTITIONS_KEY: "2",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def partition_counts(df) -> set[int]:
    return set(
        map(
            int,
            re.findall(
                r"Exchange hashpartitioning\(.*, (\d+)\), ENSURE", physical_plan(df)
            ),
        )
    )


def count_write_tasks(stored_df) -> int:
    return len({re.search(r"/part-(\d+)", path)[1] for path in stored_df.inputFiles()})


def test_only_large_sources_get_more_partitions_and_caller_config_is_unchanged(
    spark, data_dir, large_dir
):
    original_conf = spark.conf.getAll
    assert Snapshot(spark, data_dir).specimens().sparkSession is spark
    specimens_df = Snapshot(spark, large_dir).specimens()
    assert partition_counts(specimens_df) == {N_PARTS}
    assert specimens_df.sparkSession.conf.get(ADVISORY_PARTITION_SIZE_KEY) == str(
        16 * 2**20
    )
    assert spark.conf.getAll == original_conf


def test_preserves_caller_config_for_smaller_partitions(
    spark, large_dir, configure, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    configure({SHUFFLE_PARTITIONS_KEY: "11", ADVISORY_PARTITION_SIZE_KEY: "2MB"})
    specimens_df = Snapshot(spark, large_dir).specimens()
    assert partition_counts(specimens_df) == {11}
    assert specimens_df.sparkSession.conf.get(ADVISORY_PARTITION_SIZE_KEY) == str(
        2 * 2**20
    )


def test_weekly_report_table_partitions_scale_with_source_size(
    spark, large_dir, sql, tmp_path
):
    sql.assert_equals(
        "weekly_report", jobs.weekly_report(spark, large_dir, output_dir=str(tmp_path))
    )
    tables = BuildTables.latest(spark, str(tmp_path))
    assert count_write_tasks(tables.read(SPECIMEN_TABLE)) == N_PARTS
    sql.assert_equals(
        "master_build", assembly.format_as_text(tables.read(MASTER_TABLE))
    )


def test_chart_data_shuffle_partitions_scale_with_source_size(spark, large_dir, sql):
    chart_df = reports.weekly_chart_data(spark, large_dir)
    assert partition_counts(chart_df) == {N_PARTS}
    sql.assert_equals("weekly_chart_data", chart_df)


def test_unmatched_specimens_bucket_count_scales_with_source_size(
    spark, large_dir, sql, monkeypatch
):
    monkeypatch.setattr(checkpoints, "LEAST_ROWS_PER_BUCKET", 1)
    assert (
        len(Snapshot(spark, large_dir).stored_specimens(["lims_id"]).inputFiles())
        == N_PARTS
    )
    sql.assert_equals(
        "unmatched_specimens", linkage.unmatched_specimens(spark, large_dir)
    )


def test_portal_links_do_not_broadcast_specimen_ids(spark, data_dir, sql):
    links_df = linkage.portal_links(spark, data_dir)
    sql.assert_equals("portal_links", links_df)
    assert "Broadcast" not in physical_plan(links_df)


def test_county_history_shuffle_partitions_scale_with_source_size(
    spark, large_dir, sql
):
    history_df = reports.county_week_history(spark, large_dir)
    assert partition_counts(history_df) == {N_PARTS}
    sql.assert_equals("county_week_history", history_df)


def test_request_funnel_shuffle_partitions_scale_with_source_size(
    spark, large_dir, sql
):
    funnel_df = reports.request_funnel(spark, large_dir)
    assert partition_counts(funnel_df) == {N_PARTS}
    sql.assert_equals("request_funnel", funnel_df)
