"""Tests for the record linkage rules and the incremental link store. All patient data is synthetic."""

from __future__ import annotations

import random
from datetime import date
from itertools import product

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from speclink.plans.linkage import links, queries
from speclink.plans.linkage.store import LinkStore
from speclink.sources.schemas import LAB_RESULTS, PORTAL_ORDERS, REQUESTS
from speclink.sources.tables import read_source
from tests.support import (
    assert_same_rows,
    to_multiset,
    make_source_df,
    measure_shuffle_bytes,
)

BIRTH_DATE = date(1980, 1, 2)


def make_requests_df(spark, rows):
    schema = "record_id bigint, date_collected date, mrn string, date_birth date, last_name string, first_name string"
    return spark.createDataFrame(rows, schema).withColumn(
        "status_comment", lit(None).cast("string")
    )


def make_specimens_df(spark, rows):
    schema = "lims_id bigint, date_collected date, mrn string, birth_date date, last_name string, first_name string"
    return spark.createDataFrame(rows, schema)


def evaluate_match_rules(request: tuple, specimen: tuple) -> tuple[bool, ...]:
    same_day, same_mrn, same_dob, same_last_name, same_first_name = (
        a == b for a, b in zip(request, specimen)
    )
    names_swapped = request[3:] == specimen[:2:-1]
    same_last_prefix, same_first_prefix = (
        None not in (a, b) and a[:4] == b[:4] for a, b in zip(request[3:], specimen[3:])
    )
    identity_matches = (
        same_mrn and same_dob and same_last_name and same_first_name,
        same_mrn and same_dob and names_swapped,
        same_mrn and same_dob and same_last_name,
        same_mrn and same_dob and same_last_prefix,
        same_dob and names_swapped,
        same_mrn and request[1] is not None and same_last_prefix and same_first_prefix,
        same_dob and same_last_name and same_first_name,
    )
    return tuple(same_day and is_match for is_match in identity_matches)


def test_blocking_matches_brute_force_pairwise_comparison(spark):
    names = [None, "", "ames", "amesby", "bo"]
    patients = list(
        product(
            [None, date(2020, 9, 1)],
            [None, "", "ames"],
            [None, BIRTH_DATE],
            names,
            names,
        )
    )
    expected = [
        (record_id, lims_id, *rule_matches)
        for (record_id, request), (lims_id, specimen) in product(
            enumerate(patients), repeat=2
        )
        if any(rule_matches := evaluate_match_rules(request, specimen))
    ]
    rows = [(row_id, *patient) for row_id, patient in enumerate(patients)]
    assert_same_rows(
        to_multiset(
            links.rule_links(
                make_requests_df(spark, rows), make_specimens_df(spark, rows)
            )
        ),
        to_multiset(expected),
    )


def test_date_window_links_only_unlinked_patients_within_four_days(spark):
    def make_row(row_id, day, mrn="7"):
        return (row_id, date(2020, 9, day), mrn, BIRTH_DATE, "ames", None)

    requests_df = make_requests_df(
        spark, [make_row(1, 10), make_row(1, 14), make_row(2, 10, "validation 1")]
    )
    specimen_rows = [
        make_row(20, 5),
        make_row(21, 6),
        make_row(22, 12),
        make_row(23, 18),
        make_row(24, 19),
        make_row(25, 11),
    ]
    specimens_df = make_specimens_df(
        spark, [*specimen_rows, make_row(26, 11, "validation 1")]
    )
    already_linked_df = spark.createDataFrame([(25,)], "lims_id bigint")
    links_df = links.build_date_window_links(
        requests_df, specimens_df, already_linked_df
    )
    assert to_multiset(links_df) == to_multiset([(1, 21, -4), (1, 22, -2), (1, 23, 4)])


class TestLinkStore:
    def test_incremental_batches_match_full_linkage(
        self, spark, data_dir, sql, tmp_path
    ):
        store = LinkStore(spark, str(tmp_path))
        source_dfs = [
            read_source(spark, data_dir, source)
            for source in (LAB_RESULTS, REQUESTS, PORTAL_ORDERS)
        ]
        for batch_id in (*random.Random(6).sample(range(3), 3), 0):
            version = store.take_in(
                *(
                    df.filter(pmod(F.hash(*df.columns), 3) == batch_id)
                    for df in source_dfs
                )
            )
        sql.assert_equals("linked_pairs", store.table.read())
        assert store.changes(version).select("change_kind").distinct().collect() == [
            ("unchanged",)
        ]

    def test_late_arriving_orders_replace_or_update_lower_priority_links(
        self, spark, tmp_path
    ):
        lab_rows = [
            {"lims_id": 1, "last_name": "Ames", "date_collected": "2020-09-01"},
            {"lims_id": 2, "last_name": "Bo", "date_collected": "2020-09-01"},
        ]
        request_rows = [
            {
                "record_id": "11",
                "last_name": "Ames",
                "date_collected": date(2020, 9, 2),
            },
            {"record_id": "12", "last_name": "Bo", "date_collected": date(2020, 9, 1)},
        ]
        order_rows = [
            {"record_id": "OIDWY31", "lims_id": 1},
            {"record_id": "OIDWY12", "lims_id": 2},
        ]
        store = LinkStore(spark, str(tmp_path))
        store.take_in(
            make_source_df(spark, LAB_RESULTS, *lab_rows),
            make_source_df(spark, REQUESTS, *request_rows),
            make_source_df(spark, PORTAL_ORDERS),
        )
        version = store.take_in(
            make_source_df(spark, LAB_RESULTS),
            make_source_df(spark, REQUESTS),
            make_source_df(spark, PORTAL_ORDERS, *order_rows),
        )
        assert to_multiset(store.changes(version)) == to_multiset(
            [
                (11, 1, "6", None, "deleted"),
                (31, 1, None, "lwp", "inserted"),
                (12, 2, "1", "lwp", "updated"),
            ]
        )

    def test_small_batch_shuffle_bytes_do_not_scale_with_history_size(
        self, spark, tmp_path, configure
    ):
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

        def make_batch(row_ids: range) -> list:
            patients = [
                (row_id, {"last_name": f"{row_id:05d}"[::-1], "mrn": str(row_id)})
                for row_id in row_ids
            ]
            return [
                make_source_df(
                    spark,
                    LAB_RESULTS,
                    *({"lims_id": row_id, **patient} for row_id, patient in patients),
                ),
                make_source_df(
                    spark,
                    REQUESTS,
                    *(
                        {"record_id": str(row_id), **patient}
                        for row_id, patient in patients
                    ),
                ),
                make_source_df(
                    spark,
                    PORTAL_ORDERS,
                    *(
                        {"record_id": str(row_id), "lims_id": row_id}
                        for row_id in row_ids
                    ),
                ),
            ]

        def measure_batch_shuffle_bytes(history_size: int) -> int:
            store = LinkStore(spark, str(tmp_path / str(history_size)))
            store.take_in(*make_batch(range(1, history_size)))
            return measure_shuffle_bytes(
                spark,
                lambda: store.take_in(
                    *make_batch(range(1, 2 * history_size, history_size // 10))
                ),
            )

        assert (
            0
            < measure_batch_shuffle_bytes(20_000)
            < 1.3 * measure_batch_shuffle_bytes(2_000)
        )
