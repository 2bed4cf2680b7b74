"""Tests for the physical plan properties that let the jobs scale to large and skewed tables."""

from __future__ import annotations

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr, spark_partition_id

from speclink.defaults import REPORT_DATE, RUN_TIME
from speclink.jobs import build, lookup, tracking, weekly
from speclink.jobs.tables import MASTER_TABLE, ORDER_TABLE, SPECIMEN_TABLE, BuildTables
from speclink.operators import joins
from speclink.operators.checkpoints import materialize
from speclink.operators.hot_keys import split_hot_keys, split_keys
from speclink.plans.intake import cleaning
from speclink.plans.linkage import links
from speclink.plans.linkage import queries as linkage
from speclink.plans.master import assembly, extracts
from speclink.plans.reports import positives
from speclink.plans.reports import queries as reports
from speclink.plans.reports.tracking import count_released_results, request_funnel
from speclink.plans.snapshot import Linkage, Snapshot
from speclink.plans.specimens.table import wide_specimens
from speclink.plans.studies import link_score
from speclink.sources.schemas import CANCELLATIONS, LAB_RESULTS, PORTAL_ORDERS, REQUESTS
from tests.support import make_source_df, max_rows_per_task, physical_plan


@pytest.fixture(autouse=True)
def as_if_large(configure):
    """Simulate large tables by disabling auto-broadcast joins and lowering the AQE skew threshold to 1 KB."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "32",
        }
    )


def test_lab_rows_are_partially_aggregated_and_joined_without_extra_shuffle(
    spark, sample_dir
):
    plan = physical_plan(Snapshot(spark, sample_dir).specimens())
    exchange_children = re.findall(r"Exchange .*\n\W*(.*)", plan)
    assert len(exchange_children) == 2
    assert all("partial" in operator.lower() for operator in exchange_children)


def test_registry_and_cancellations_are_each_fully_scanned_once(
    spark, sample_dir, written_plans
):
    plan = physical_plan(Snapshot(spark, sample_dir).requests())
    read_schemas = re.findall(r"test_requests\.parquet.*ReadSchema: (.*)", plan)
    assert len(read_schemas) == 2 and "struct<record_id:string>" in read_schemas
    assert "".join([*written_plans, plan]).count("cancellations.parquet") == 1


def test_cumulative_status_does_not_compute_lab_results(spark, sample_dir):
    plan = physical_plan(reports.cumulative_status(spark, sample_dir))
    assert "Join" not in plan and "test_result" not in plan


def test_same_day_rules_share_one_join_and_prune_free_text_columns(spark, sample_dir):
    plan = physical_plan(linkage.rule_links(spark, sample_dir))
    assert re.findall(r"\w*Join|CartesianProduct", plan) == ["SortMergeJoin"]
    assert "travel_hx" not in plan and "result_comment" not in plan


@pytest.mark.parametrize("join", [joins.with_partner, joins.without_partner])
def test_skew_join_applies_when_other_side_is_aggregated(spark, join):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key", "md5(string(id)) AS load"
    )
    result = join(skewed_df, spark.range(30_000).toDF("key"), ["key"]).selectExpr(
        "max(load)"
    )
    result.collect()
    assert "skew=true" in physical_plan(result)


@pytest.fixture
def hot_specimens(spark):
    """Return synthetic specimens, a third of which belong to one patient on one day."""
    ids = spark.range(60_000, numPartitions=8).selectExpr(
        "id AS lims_id", "if(id % 3 = 0, 1, id) AS who"
    )
    return ids.selectExpr(
        "lims_id",
        *(
            f"DATE '2020-09-01' AS {name}"
            for name in ("date_collected", "date_received", "birth_date")
        ),
        *(f"string(who) AS {name}" for name in ("mrn", "last_name", "first_name")),
    )


def links_from_stored_keys(requests, specimens):
    join_inputs = links.get_linkable_requests(requests), specimens.select(
        *links.SPECIMEN_COLUMNS
    )
    return links.link_on_blocking_keys(
        *(materialize(links.by_blocking_key(df)) for df in join_inputs)
    )


@pytest.mark.parametrize(
    "link", [links.rule_links, links_from_stored_keys, link_score.candidates]
)
def test_hot_patient_key_is_distributed_across_tasks(
    hot_specimens, configure, monkeypatch, link
):
    configure({"spark.sql.adaptive.enabled": "false"})
    join_inputs = []

    def split_hot_keys_spy(*args):
        join_inputs.extend(split_hot_keys(*args))
        return join_inputs

    for module in (links, link_score):
        monkeypatch.setattr(module, "split_hot_keys", split_hot_keys_spy)
    requests = hot_specimens.filter("lims_id BETWEEN 1 AND 2").selectExpr(
        "*", "lims_id AS record_id", "string(NULL) AS status_comment"
    )
    assert len(link(requests, hot_specimens).collect()) == 20_002
    assert (
        max_rows_per_task(
            join_inputs[0].join(join_inputs[1], "key").select(*links.PAIR_KEY)
        )
        < 10_000
    )


def test_hot_date_window_is_distributed_across_tasks(
    hot_specimens, configure, monkeypatch
):
    configure({"spark.sql.adaptive.enabled": "false"})
    join_inputs = []

    def split_keys_spy(*args):
        join_inputs.extend(split_keys(*args))
        return join_inputs

    monkeypatch.setattr(links, "split_keys", split_keys_spy)
    backdated_df = hot_specimens.filter("lims_id BETWEEN 1 AND 2").withColumn(
        "date_collected", expr("DATE '2020-08-30'")
    )
    requests = backdated_df.selectExpr(
        "*", "lims_id AS record_id", "string(NULL) AS status_comment"
    )
    window_links = links.build_date_window_links(
        requests, hot_specimens, direct=hot_specimens.filter("lims_id = 3")
    )
    assert sorted(window_links.groupBy("record_id", "day_gap").count().collect()) == [
        (1, 2, 20_000),
        (2, 2, 1),
    ]
    assert (
        max_rows_per_task(
            join_inputs[0].join(join_inputs[1], "key").select(*links.PAIR_KEY)
        )
        < 10_000
    )


@pytest.mark.parametrize(
    "n_left, n_right",
    [(600, 600), (3, 30_000), (30_000, 3)],
    ids=["both", "right", "left"],
)
def test_split_hot_keys_yields_each_pair_exactly_once(
    spark, configure, n_left, n_right
):
    configure({"spark.sql.adaptive.enabled": "false"})

    def make_skewed_df(id_column: str, n_hot: int):
        key_expr = f"CASE WHEN id < {n_hot} THEN -1 WHEN id < {n_hot + 500} THEN id - {n_hot} END AS key"
        return spark.range(n_hot + 1000, numPartitions=4).selectExpr(
            f"id AS {id_column}", key_expr
        )

    left, right = split_hot_keys(
        make_skewed_df("a", n_left),
        make_skewed_df("b", n_right),
        "key",
        "a",
        "b",
        block_rows=100,
    )
    pairs = (
        left.join(right, "key")
        .select("a", "b", spark_partition_id().alias("task"))
        .toArrow()
    )
    assert (
        len(pairs)
        == len(pairs.group_by(["a", "b"]).aggregate([]))
        == n_left * n_right + 500
    )
    assert (
        max(pairs["task"].value_counts().field("counts").to_pylist()) < len(pairs) / 4
    )


def test_split_hot_keys_is_noop_without_hot_keys(spark):
    df = spark.range(10_000).selectExpr("id", "if(id % 3 = 0, NULL, id) AS key")
    assert split_hot_keys(df, empty_df := df.limit(0), "key", "id", "id") == (
        df,
        empty_df,
    )


def test_same_day_linkage_with_null_mrns_and_birth_dates_scales_linearly(spark):
    # Comparing all rows that share the collection date and the null fields would take ten billion comparisons.
    people = spark.range(100_000).selectExpr(
        "id",
        "DATE '2020-09-01' AS date_collected",
        "string(NULL) AS mrn",
        "date(NULL) AS birth_date",
        "lpad(conv(id, 10, 36), 4, '0') AS last_name",
        "'bo' AS first_name",
    )
    requests = people.selectExpr(
        "*", "id AS record_id", "string(NULL) AS status_comment"
    )
    assert (
        links.rule_links(requests, people.withColumnRenamed("id", "lims_id")).count()
        == 100_000
    )


@pytest.fixture(scope="module")
def tables_dir(spark, sample_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("tables"))
    with mock.patch.object(
        assembly, "left_join_many", wraps=assembly.left_join_many
    ) as request_join_spy:
        build.run(spark, sample_dir, output_dir, REPORT_DATE, RUN_TIME)
    assert (
        request_join_spy.call_count == 1
    ), "the build should assemble the master rows once"
    return output_dir


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet or CSV write during the test."""
    plans = []
    for method in ("parquet", "csv"):

        def write_spy(
            writer, *args, original_write=getattr(DataFrameWriter, method), **kwargs
        ):
            plans.append(physical_plan(writer._df))
            return original_write(writer, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, method, write_spy)
    return plans


def test_filters_are_pushed_down_to_table_scans(spark, tables_dir):
    tables = BuildTables.latest(spark, tables_dir)
    weekly_df = weekly.WeeklyReport(tables, REPORT_DATE).from_specimens()[
        "weekly_report"
    ]()
    assert re.search(
        r"PartitionFilters: \[[^\]]*month_received#\d+ >= 202009",
        physical_plan(weekly_df),
    )

    specimen_df = extracts.record_lookup(
        tables.read(MASTER_TABLE), lookup.build_lookup_table(spark, specimen_ids=[7])
    )
    dfs_by_pushed_filter = {
        "GreaterThanOrEqual(date_received,2020-09-03)": weekly_df,
        "EqualTo(status,released)": count_released_results(
            tables.reportable_specimens()
        ),
        "EqualTo(test_result_cov,SARS-COV2 POSITIVE)": positives.filter_positives(
            tables.reportable_master()
        ),
        "IsNull(status)": request_funnel(tables.reportable_master(), REPORT_DATE),
        "LessThanOrEqual(specimen_number,7)": specimen_df,
    }
    assert [
        expected
        for expected, df in dfs_by_pushed_filter.items()
        if expected not in physical_plan(df)
    ] == []


def test_tracking_counts_scan_each_table_once(spark, tables_dir, written_plans):
    report_lines = tracking.build_report_lines(
        BuildTables.latest(spark, tables_dir), REPORT_DATE
    )
    scanned_tables = re.findall(
        r"/editions/[\w-]+/(\w+)\]",
        "".join([*written_plans, physical_plan(report_lines)]),
    )
    assert sorted(scanned_tables) == sorted([SPECIMEN_TABLE, ORDER_TABLE, MASTER_TABLE])


def test_weekly_report_computes_each_series_once(
    spark, sample_dir, tables_dir, tmp_path, written_plans
):
    weekly.run(spark, sample_dir, tables_dir, str(tmp_path), REPORT_DATE, RUN_TIME)
    assert [
        sum(f"AS {total_column}#" in plan for plan in written_plans)
        for total_column in ("cum_total", "cum_county")
    ] == [1, 1]
    assert sum("WindowGroupLimit" in plan for plan in written_plans) == 1
    assert (
        sum("rangepartitioning" in plan for plan in written_plans) == 3
    ), "only the hand counts can be long"


def test_null_join_keys_do_not_cause_skew(spark, configure):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    )
    request_rows = [
        {
            "record_id": str(n) if n % 3 else None,
            "last_name": f"made up {n}",
            "mrn": str(n),
        }
        for n in range(6000)
    ]
    lab_rows = [
        {"lims_id": n, "last_name": row["last_name"]}
        for n, row in enumerate(request_rows)
        if row["record_id"]
    ]
    registry = materialize(
        make_source_df(spark, REQUESTS, *request_rows).repartition(8)
    )
    configure({"spark.sql.files.maxPartitionBytes": "1m"})

    requests = cleaning.clean_requests(
        registry,
        make_source_df(spark, CANCELLATIONS, {"record_id": "1", "status_comment": "C"}),
    )
    specimens = wide_specimens(make_source_df(spark, LAB_RESULTS, *lab_rows))
    linkage = Linkage(
        materialize(requests),
        cleaning.clean_orders(make_source_df(spark, PORTAL_ORDERS)),
        materialize(specimens),
    )
    for df in (requests, linkage.unmatched_requests(), linkage.numbered_master_rows()):
        assert 0 < max_rows_per_task(df) < 1500
