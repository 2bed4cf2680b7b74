"""Tests for patient ID assignment and report calculations, using synthetic rows and hand-computed results."""

from __future__ import annotations

from datetime import date

from speclink.plans.master import patients
from speclink.plans.master.register import open_patient_register, register_patients
from speclink.plans.reports import cumulative, series, weekly
from tests.support import to_multiset

BIRTH_DATE = date(1980, 1, 2)


def make_specimens_df(spark, *identities):
    rows = [(lims_id, *identity) for lims_id, identity in enumerate(identities)]
    return spark.createDataFrame(
        rows, "lims_id bigint, birth_date date, last_name string, first_name string"
    )


def test_patient_ids_follow_code_point_order_with_nulls_last(spark):
    names = ["", "z", "é", "ｚ", "😀", None]
    ids = patients.patient_ids(
        make_specimens_df(
            spark, *((BIRTH_DATE, name, "bo") for name in (*reversed(names), "z"))
        )
    )
    assert sorted(ids.select("covid_id", "last_name", "n_specimens").collect()) == [
        ("00001", "", 1),
        ("00002", "z", 2),
        ("00003", "é", 1),
        ("00004", "ｚ", 1),
        ("00005", "😀", 1),
        ("00006", None, 1),
        ("00007", None, 0),
    ]


def test_null_identity_patient_is_included_only_if_referenced_by_master(spark):
    ids = patients.patient_ids(make_specimens_df(spark, (BIRTH_DATE, "ames", "bo")))
    requests = spark.range(2).toDF("record_id")
    assert patients.get_patients_in_master(ids, requests, pairs=requests).count() == 1
    assert (
        patients.get_patients_in_master(
            ids, requests, pairs=requests.filter("record_id = 0")
        ).count()
        == 2
    )


def test_long_ids_are_not_truncated(spark):
    specimens = make_specimens_df(spark, (BIRTH_DATE, "a", "a"), (BIRTH_DATE, "b", "b"))
    assert {
        row.covid_id
        for row in patients.assign_patient_ids(specimens, start=99_999).collect()
    } == {"99999", "100000"}


def test_register_preserves_existing_ids_and_appends_new_patients(spark, tmp_path):
    register = open_patient_register(spark, str(tmp_path))
    specimens = make_specimens_df(
        spark,
        (BIRTH_DATE, "moss", None),
        (None, None, None),
        (BIRTH_DATE, "zed", "bo"),
        (BIRTH_DATE, "ames", "bo"),
    )
    for batch_df in (
        specimens.filter("false"),
        specimens.filter("lims_id < 2"),
        specimens,
        specimens,
    ):
        register_patients(register, batch_df)
    assert sorted(
        register.read().select("covid_id", "last_name", "added_in").collect()
    ) == [
        ("00001", "moss", 1),
        ("00002", None, 1),
        ("00003", "ames", 2),
        ("00004", "zed", 2),
    ]


def test_percentages_round_half_to_even(spark):
    counts = spark.createDataFrame(
        [(0, 3), (1, 5), (2, 7), (3, 1985), (None, 9)], "turnaround_time int, n bigint"
    )
    percentages = cumulative.turnaround_distribution(counts, weight="n").select(
        "turnaround_time", "percent"
    )
    assert dict(percentages.collect()) == {0: 0.2, 1: 0.2, 2: 0.4, 3: 99.2}


def test_backlog_counts_days_strictly_between_receipt_and_release(spark):
    dates = {day: date(2020, 9, day) for day in range(1, 8)}
    intervals = [
        (dates[1], dates[5]),
        (dates[3], dates[4]),
        (dates[4], dates[2]),
        (dates[5], None),
        (dates[5], None),
    ]
    specimens = spark.createDataFrame(
        intervals, "date_received date, date_approved date"
    )
    assert sorted(
        series.build_backlog_series(specimens, dates[7], first_day=dates[3]).collect()
    ) == [
        (dates[3], 1, 2),
        (dates[4], 1, 3),
        (dates[5], 0, None),
        (dates[6], 2, 1),
        (dates[7], 2, 2),
    ]


def test_summary_pivot_has_one_column_per_observed_category(spark):
    monday, tuesday, wednesday = (date(2021, 3, day) for day in (1, 2, 3))
    specimens = spark.createDataFrame(
        [
            (monday, "no. 5", "1a", 0),
            (monday, "sars-cov2 positive", "1a", 0),
            (wednesday, "too late", None, 1),
        ],
        "date_received date, test_result_cov string, run_2 string, turnaround_time int",
    )
    pivoted_df = weekly.pivot_category_counts(
        weekly.count_by_category(specimens, wednesday, days=2)
    )
    assert pivoted_df.columns == [
        "date_received",
        "RECEIVED",
        "SARS-COV2 POSITIVE",
        "RERUN",
        "NO. 5",
    ]
    assert to_multiset(pivoted_df) == to_multiset(
        [(monday, 2, 1, 1, 1), (tuesday, 0, 0, 0, 0)]
    )


def test_assay_usage_includes_untested_specimens_only_when_enabled(spark):
    results = [
        (None, "assay", result)
        for result in ("sars-cov2 negative", "sample not tested", None)
    ]
    specimens = spark.createDataFrame(
        results, "date_approved date, test_name string, test_result_cov string"
    )
    assert [
        weekly.count_assays_used(specimens, include_untested).first().n
        for include_untested in (False, True)
    ] == [1, 3]
