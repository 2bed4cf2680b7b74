"""Tests for shuffle volume and rows per task. All test data is synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col, desc, expr, md5

from speclink.defaults import RUN_TIME
from speclink.jobs import build
from speclink.jobs.tables import MASTER_TABLE, SPECIMEN_TABLE, BuildTables
from speclink.operators import bitmaps, checkpoints, key_sets
from speclink.operators.checkpoints import materialize
from speclink.plans.linkage import links
from speclink.plans.master import assembly, patients
from speclink.plans.snapshot import Snapshot
from speclink.plans.specimens.table import wide_specimens
from speclink.sources import parquet
from speclink.sources.csv_files import write_csv
from speclink.sources.schemas import LAB_DATES, LAB_RESULTS
from speclink.sources.tables import read_table
from tests.support import (
    to_multiset,
    read_csv_folder,
    make_source_df,
    max_rows_per_task,
    physical_plan,
    measure_shuffle_bytes,
)

N_ROWS = 4000
NOTE_EXPR = "concat_ws('', transform(sequence(1, 32), part -> md5(id || '-' || part)))"
TOTAL_NOTE_BYTES = N_ROWS * 1024


@pytest.fixture(autouse=True)
def as_if_large(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def measure_query_shuffle_bytes(spark, build_df) -> int:
    return measure_shuffle_bytes(
        spark, lambda: build_df().write.format("noop").mode("append").save()
    )


@pytest.fixture(scope="module")
def sides(spark):
    """Return links, requests and specimens. Requests and specimens have 1 KB of padding per row; 10% are unlinked."""
    patients_df = spark.range(N_ROWS, numPartitions=2).selectExpr(
        "id",
        *(f"DATE '2020-09-01' AS {name}" for name in ("date_collected", "birth_date")),
        *(f"string(id) AS {name}" for name in ("mrn", "last_name", "first_name")),
    )
    timestamp_expr = "TIMESTAMP_NTZ '2020-09-01 08:00:00'"
    links_df = patients_df.filter("id % 10 > 0").selectExpr(
        "id AS record_id",
        "id AS lims_id",
        "'1' AS merge_confidence",
        "'' AS portal_status",
        f"{timestamp_expr} AS lwp_timestamp",
    )
    raw_requests = patients_df.selectExpr(
        "*",
        "string(NULL) AS status_comment",
        f"{timestamp_expr} AS covid19_timestamp",
        f"{NOTE_EXPR} AS note",
    )
    requests = raw_requests.withColumnsRenamed(
        {"id": "record_id", "birth_date": "date_birth"}
    )
    specimens = patients_df.selectExpr(
        "*", "'released' AS status", f"{NOTE_EXPR} AS remark"
    ).withColumnRenamed("id", "lims_id")
    return [materialize(df) for df in (links_df, requests, specimens)]


@pytest.mark.parametrize("most_words", [100, 0], ids=["bitmap", "shuffle"])
def test_id_set_filters_boundary_and_null_ids_exactly(spark, monkeypatch, most_words):
    monkeypatch.setattr(bitmaps, "MOST_BROADCAST_WORDS", most_words)
    members = [(n,) for n in (-(2**63), -65, -1, 0, 0, 31, 63, 64, 2**40, 2**63 - 1)]
    non_members = [
        (n,)
        for n in (
            None,
            None,
            1 - 2**63,
            -64,
            -2,
            1,
            32,
            62,
            65,
            127,
            2**40 + 64,
            2**63 - 2,
        )
    ]
    id_set = bitmaps.IdSet.of(
        spark.createDataFrame([*members, (None,)], "id bigint"), "id"
    )
    df = spark.createDataFrame(members + non_members, "id bigint")
    assert (to_multiset(id_set.keep(df, "id")), to_multiset(id_set.drop(df, "id"))) == (
        to_multiset(members),
        to_multiset(non_members),
    )


def test_master_shuffles_full_specimens_once_and_full_requests_twice(spark, sides):
    patient_ids = patients.patient_ids(sides[2])
    assert (
        measure_query_shuffle_bytes(
            spark, lambda: patients.numbered_master_rows(*sides, patient_ids)
        )
        < 3.5 * TOTAL_NOTE_BYTES
    )


def test_unmatched_queries_do_not_shuffle_full_rows(spark, sides):
    links_df, requests, specimens = sides
    for find_unmatched, df in (
        (links.unmatched_requests, requests),
        (links.unmatched_specimens, specimens),
    ):
        assert find_unmatched(df, links_df).count() == N_ROWS / 10
        assert (
            measure_query_shuffle_bytes(spark, lambda: find_unmatched(df, links_df))
            < TOTAL_NOTE_BYTES / 100
        )


@pytest.mark.parametrize("days", [0, 4])
def test_date_window_is_symmetric_for_every_date(spark, days):
    visits = spark.range(-15, 15, numPartitions=1).selectExpr(
        "id",
        "date_from_unix_date(int(id)) AS date_collected",
        "date(NULL) AS birth_date",
        *(f"'made up' AS {name}" for name in ("mrn", "last_name", "first_name")),
    )
    requests = visits.selectExpr(
        "*", "id AS record_id", "string(NULL) AS status_comment"
    )
    specimens = visits.withColumnRenamed("id", "lims_id")
    expected = [
        (a, b, b - a)
        for a in range(-15, 15)
        for b in range(-15, 15)
        if abs(b - a) <= days
    ]
    assert to_multiset(
        links.build_date_window_links(requests, specimens, specimens.limit(0), days)
    ) == to_multiset(expected)


def test_read_table_scales_task_count_with_table_size(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.files.openCostInBytes": "1024"})
    monkeypatch.setattr(parquet, "BYTES_PER_TASK", 32_000)
    n_rows = 5000 * spark.sparkContext.defaultParallelism
    path = str(tmp_path / "table")
    spark.range(n_rows).select(md5(expr("string(id)")).alias("noise")).write.option(
        "parquet.block.size", 4000
    ).parquet(path)
    original_conf = spark.conf.getAll
    df = read_table(spark, path)
    assert df.count() == n_rows and max_rows_per_task(df) < 1500
    assert df.sparkSession is spark and spark.conf.getAll == original_conf


def test_large_csv_export_is_split_into_ordered_part_files(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    write_csv(
        spark.range(300_000, numPartitions=1), str(tmp_path / "export"), [desc("id")]
    )
    assert [
        len(part.read_text().splitlines())
        for part in sorted(tmp_path.glob("export/*.csv"))
    ] == [250_001, 50_001]
    assert read_csv_folder(tmp_path / "export") == (
        ["id"],
        [[str(n)] for n in reversed(range(300_000))],
    )


@pytest.mark.parametrize("key", ["lims_id", "xxhash64(lims_id)"], ids=["ids", "hashes"])
def test_batch_above_broadcast_limit_does_not_shuffle_history(
    spark, sides, monkeypatch, key
):
    monkeypatch.setattr(key_sets, "MOST_BROADCAST_KEYS", 10)
    history = sides[2].withColumn("key", expr(key))
    batch_keys = key_sets.KeySet.of(history.filter("lims_id % 40 = 0").select("key"))
    for apply_filter, expected_count in (
        (batch_keys.keep, 100),
        (batch_keys.drop, N_ROWS - 100),
    ):
        assert apply_filter(history, "key").count() == expected_count
        assert (
            measure_query_shuffle_bytes(spark, lambda: apply_filter(history, "key"))
            < TOTAL_NOTE_BYTES / 10
        )


def test_large_key_set_excludes_keys_matching_only_on_low_bits(spark, monkeypatch):
    monkeypatch.setattr(key_sets, "MOST_BROADCAST_KEYS", 1)
    history = spark.range(-2, 3).selectExpr("shiftleft(id, 40) + 5 AS key", "id")
    batch_keys = key_sets.KeySet.of(history.filter("abs(id) = 2").select("key"))
    assert to_multiset(batch_keys.keep(history, "key").select("id")) == to_multiset(
        [(-2,), (2,)]
    )


def test_rule_join_shuffles_full_names_only_for_rules_that_compare_them(spark, sides):
    requests, specimens = sides[1].withColumn("first_name", col("note")), sides[2]
    specimens = specimens.withColumn("first_name", col("remark"))
    assert (
        links.rule_links(requests, specimens)
        .filter("rule_1 AND rule_2 AND rule_4")
        .count()
        == N_ROWS
    )
    assert (
        measure_query_shuffle_bytes(
            spark, lambda: links.rule_links(requests, specimens)
        )
        < 4 * TOTAL_NOTE_BYTES
    )


def test_date_window_shuffles_requests_only_for_unmatched_patients(spark, sides):
    links_df, requests, specimens = sides
    padded_dfs = requests.withColumn("first_name", col("note")), specimens.withColumn(
        "first_name", col("remark")
    )
    actual = []
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: actual.extend(
                links.build_date_window_links(*padded_dfs, links_df).collect()
            ),
        )
        < TOTAL_NOTE_BYTES / 2
    )
    assert to_multiset(actual) == to_multiset([(n, n, 0) for n in range(0, N_ROWS, 10)])


def test_master_avoids_shuffling_unlinked_requests_and_preserves_checkbox_columns(
    spark, sides
):
    checkbox_columns = {
        f"tick_{n}": expr(f"array(true, false, NULL)[pmod(hash(id, {n}), 3)]")
        for n in range(34)
    }
    requests = (
        sides[1]
        .withColumn("id", col("record_id"))
        .withColumns(checkbox_columns)
        .drop("id")
    )
    inputs = sides[0].filter("record_id < 100"), requests, sides[2].drop("remark")
    assert (
        measure_query_shuffle_bytes(spark, lambda: assembly.master_rows(*inputs))
        < TOTAL_NOTE_BYTES / 4
    )
    master = assembly.master_rows(*inputs).filter("record_id IS NOT NULL")
    assert to_multiset(master.select("record_id", *checkbox_columns)) == to_multiset(
        requests.select("record_id", *checkbox_columns)
    )
    assert master.columns[master.columns.index("note") + 1 :][:34] == list(
        checkbox_columns
    )


def test_bucketed_specimens_are_not_reshuffled_when_joined_on_lims_id(
    spark, data_dir, sql, monkeypatch
):
    monkeypatch.setattr(checkpoints, "LEAST_ROWS_PER_BUCKET", 1, raising=False)
    original_tables = spark.catalog.listTables()
    specimens = Snapshot(spark, data_dir).linkage(["*"]).specimens
    assert (
        physical_plan(specimens.join(spark.range(9).toDF("lims_id"), "lims_id")).count(
            "Exchange"
        )
        == 1
    )
    sql.assert_equals("wide_specimens", specimens)
    assert (
        len(specimens.inputFiles()) == 8
        and spark.catalog.listTables() == original_tables
    )


def test_build_with_bucketed_specimens_produces_same_tables(
    spark, data_dir, sql, tmp_path, monkeypatch
):
    monkeypatch.setattr(checkpoints, "LEAST_ROWS_PER_BUCKET", 1)
    build.write_tables(spark, data_dir, str(tmp_path), RUN_TIME)
    tables = BuildTables.latest(spark, str(tmp_path))
    sql.assert_equals("wide_specimens", tables.read(SPECIMEN_TABLE))
    sql.assert_equals(
        "master_build", assembly.format_as_text(tables.read(MASTER_TABLE))
    )


def test_lab_dates_are_parsed_before_sort_and_shuffle(spark):
    raw_dates = spark.range(N_ROWS, numPartitions=2).selectExpr(
        "id AS row_no",
        "id AS lims_id",
        f"' 2020-09-01 ' || {NOTE_EXPR} AS date_received",
        "'/  /' AS date_approved",
    )
    lab_results = materialize(
        make_source_df(spark, LAB_RESULTS).unionByName(
            raw_dates, allowMissingColumns=True
        )
    )
    assert (
        measure_query_shuffle_bytes(spark, lambda: wide_specimens(lab_results))
        < TOTAL_NOTE_BYTES / 10
    )
    assert to_multiset(wide_specimens(lab_results).select(*LAB_DATES)) == {
        (None, date(2020, 9, 1), None, None): N_ROWS
    }
