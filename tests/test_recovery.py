"""Results must not change when an executor is lost and Spark recomputes its shuffle files."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor, wait

from speclink.plans.snapshot import Snapshot
from tests.support import assert_same_rows, to_multiset


def test_master_and_patient_ids_are_unchanged_after_shuffle_file_loss(
    spark, data_dir, sql, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    spark_env = spark.sparkContext._jsc.sc().env()

    def build_master():
        master = Snapshot(spark, data_dir).master()
        return master.columns, to_multiset(master)

    with ThreadPoolExecutor(1) as pool:
        future, failure_interval_seconds = pool.submit(build_master), 0.3
        while wait([future], failure_interval_seconds).not_done:
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            failure_interval_seconds *= 1.2

    columns, rows = future.result()
    assert_same_rows(rows, to_multiset(sql.rows("master_build", *columns)))
