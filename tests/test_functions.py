"""Tests for column expressions against hand-computed values. Names and record numbers are synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from speclink.functions import controls, dates, identity, text
from speclink.functions.hashing import null_safe_hash
from speclink.plans.specimens.runs import run_number

CASES = {
    identity.unpunctuate: {
        "o'neil-roy": "o neil roy",
        "a$b^c_d": "a$b^c d",
        "a - b": "a  b",
        "d’é": "d é",
    },
    identity.surname: {
        "chairman": "c hairman",
        "stclair.": "st clair ",
        "mcchair": "mcchair",
        "-": " ",
    },
    identity.request_mrn: {
        "xxx-xx-012": "12",
        "xx7": "7",
        "x7": "x7",
        "mrn: 0042": "42",
        "000": "",
        "0xx1": "xx1",
    },
    identity.lab_mrn: {
        "xxx-xx-1234": " xx 1234",
        "mrn: 00042": "42",
        "xxmrn 01": "1",
        "1-0": "1 0",
    },
    identity.portal_mrn: {"xxx-xx-1234": "xx 1234", "12.\n": "12"},
    identity.record_number: {
        "wy12": 50000012,
        "wmci7": 1000007,
        "12": 12,
        "wy1b": None,
        "wy1\n": None,
        "9" * 19: None,
    },
    identity.order_number: {
        "oidwy50000012": 50000012,
        "007": 7,
        "oidwy": None,
        "-1": None,
        "1.0": None,
    },
    text.snake_case: {"rsv (a/b)": "rsv_a_b", "3m": "x3m", " - ": "x", "é1": "x1"},
    run_number: {
        "1": 1,
        "1a": 2,
        "1b": 3,
        "1aa": 3,
        "1ba": 4,
        "1aaaa": 5,
        "1ad": 6,
        "1a2": 1,
        "1-a": None,
        "a": None,
    },
    dates.leading_date: {
        "2020-02-29": date(2020, 2, 29),
        "2020-02-29 any\nthing": date(2020, 2, 29),
        "2021-02-29": None,
        "2020-2-9": None,
        "2020-02-29T10:00": None,
        "0000-01-01": None,
    },
    dates.exact_date: {"2020-09-01": date(2020, 9, 1), "2020-09-01 10:00:00": None},
    dates.exact_timestamp: {
        "2020-03-08 02:30:00": datetime(2020, 3, 8, 2, 30),
        "2020-03-08 24:00:00": None,
        "2020-03-08 02:30": None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_string_function_returns_expected_values(spark, function):
    expected = {**CASES[function], None: None}
    input_df = spark.createDataFrame(pa.table({"value": list(expected)}))
    assert dict(input_df.select("value", function("value")).collect()) == expected


def test_format_record_id_inverts_record_number(spark):
    formatted_ids = [
        identity.format_record_id(lit(record_id))
        for record_id in (50000012, 1000007, 3000012, 500000100000)
    ]
    assert tuple(spark.range(1).select(*formatted_ids).first()) == (
        "wy12",
        "wmci7",
        "3000012",
        "wy100000",
    )


def test_surname_spellings_can_be_overridden(spark):
    surname_cols = [
        identity.surname(lit("vanloo-chair"), spellings)
        for spellings in ({"vanloo": "van loo"}, {})
    ]
    assert tuple(spark.range(1).select(*surname_cols).first()) == (
        "van loo chair",
        "vanloo chair",
    )


def test_timestamp_in_session_time_zone_dst_gap_is_formatted_unchanged(spark):
    timestamp_col = dates.timestamp_literal(datetime(2020, 3, 8, 2, 30, 0, 999999))
    assert (
        spark.range(1).select(dates.format_timestamp(timestamp_col)).first()[0]
        == "2020-03-08 02:30:00"
    )


def test_lookback_range_ends_on_previous_day_and_rejects_zero_days():
    assert dates.lookback_range(date(2020, 3, 1), 2) == (
        date(2020, 2, 28),
        date(2020, 2, 29),
    )
    with pytest.raises(ValueError, match="at least one day"):
        dates.lookback_range(date(2020, 3, 1), 0)


def test_null_safe_hash_distinguishes_null_positions(spark):
    name_col = lit("ames")
    null_col = lit(None).cast("string")
    assert (
        spark.range(1)
        .select(
            null_safe_hash(name_col, null_col) != null_safe_hash(null_col, name_col)
        )
        .first()[0]
    )


def test_report_inclusion_criteria(spark):
    birth_date = date(1980, 1, 2)
    expected = {
        ("ames", "bo", birth_date): True,
        (None, None, birth_date): True,
        ("wastewater", "bo", None): True,
        ("pt", "bo", birth_date): True,
        (None, None, None): False,
        ("wastewater", None, None): False,
        ("pt", "bo", None): False,
        ("verification", None, date(2001, 1, 1)): False,
    }
    patients_df = spark.createDataFrame(
        list(expected), "last_name string, first_name string, birth_date date"
    )
    assert {
        row[:3]: row[3]
        for row in patients_df.withColumn(
            "counts", controls.counts_in_reports()
        ).collect()
    } == expected
