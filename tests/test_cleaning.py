"""Tests for cleaning and the specimen table, using synthetic rows and hand-computed expected results."""

from __future__ import annotations

from datetime import date

import pytest

from speclink.plans.intake import cleaning
from speclink.plans.specimens import analytes, runs, table
from speclink.sources.schemas import CANCELLATIONS, LAB_RESULTS, PORTAL_ORDERS, REQUESTS
from speclink.vocabulary import ENTRY_ERROR
from tests.support import to_multiset, make_source_df


def make_measurement_row(
    subsample_id: str, result: str | None, analyte: str = "SARS-CoV-2", **extra_fields
) -> dict:
    measurement = dict(
        lims_subsample_id=subsample_id, analyte_name=analyte, test_result=result
    )
    return dict(lims_id=int(subsample_id[0]), **measurement, **extra_fields)


def test_uses_only_first_cancellation_entry_per_record(spark):
    entries = [
        ("WY1", "D"),
        ("WY1", "C"),
        (" WY2\t", "se"),
        ("WY2", "C"),
        ("NA", ""),
        (None, "c"),
        ("wy1", "C"),
    ]
    cancellations_df = make_source_df(
        spark,
        CANCELLATIONS,
        *(
            {"record_id": record_id, "status_comment": status}
            for record_id, status in entries
        ),
    )
    assert dict(cleaning.get_cancelled_records(cancellations_df).collect()) == {
        "WY2": "sent elsewhere",
        None: "cancelled",
        "wy1": "cancelled",
    }


def test_cancellations_match_case_sensitively_and_unmatched_ids_become_entry_errors(
    spark,
):
    requests_df = make_source_df(
        spark,
        REQUESTS,
        {"record_id": "WY1", "last_name": "Ames"},
        {"record_id": "wy2", "last_name": "Ames"},
        {"record_id": "WY3", "last_name": "NA", "mrn": "1"},
        {"zip": " empty "},
    )
    entries = (
        {"record_id": record_id, "status_comment": "C"}
        for record_id in ("WY1", "WY2", None)
    )
    cleaned_df = cleaning.clean_requests(
        requests_df, make_source_df(spark, CANCELLATIONS, *entries)
    )
    expected_errors = [
        (record_id, "entry error") for record_id in (5000002, 5000003, None)
    ]
    assert to_multiset(cleaned_df.select("record_id", "status_comment")) == to_multiset(
        [(5000001, "cancelled"), (5000002, None), *expected_errors]
    )


def test_portal_names_split_at_first_comma_and_space(spark):
    orders_df = make_source_df(
        spark,
        PORTAL_ORDERS,
        *({"name": name} for name in ("Ames, Bo, Jr.", "Ames,Bo", ",  Bo", " ")),
    )
    names_df = cleaning.clean_orders(orders_df).select("last_name", "first_name")
    assert to_multiset(names_df) == to_multiset(
        [("ames", "bo jr"), ("ames bo", None), ("", "bo")]
    )


def test_final_results(spark):
    lab_results_df = make_source_df(
        spark,
        LAB_RESULTS,
        # An amendment overwrites a result, but a null result or a pending rerun does not.
        *(
            make_measurement_row("1", "Negative"),
            make_measurement_row("1", "**Positive**"),
            make_measurement_row("1", None),
            make_measurement_row("1A", "---"),
        ),
        # A failed control invalidates all three targets of its run.
        *(
            make_measurement_row("2", "Detected"),
            make_measurement_row("2b", "Invalid", "RNase P"),
        ),
        # When two subsamples map to the third run, the smaller ID is used, even though it has no result.
        *(
            make_measurement_row("3", "Not Detected"),
            make_measurement_row("3B", "Detected"),
            make_measurement_row("3AA", None),
        ),
        # Influenza B keeps its own result, and an unrecognized suffix does not map to a run.
        *(
            make_measurement_row("4", "Detected", "Influenza Virus A"),
            make_measurement_row("4", "Not Detected", "Influenza Virus B"),
        ),
        make_measurement_row("4R", "Detected"),
    )
    assert to_multiset(
        table.wide_specimens(lab_results_df).select(
            "lims_id", *runs.FINAL_RESULTS, "run_2", "run_3"
        )
    ) == to_multiset(
        [
            (1, "sars-cov2 positive", None, None, "1a", None),
            (2, "invalid sample", "invalid sample", "invalid sample", None, "2b"),
            (3, "sars-cov2 negative", None, None, None, "3aa"),
            (4, None, "influenza a positive", "influenza b negative", None, None),
        ]
    )


def test_all_specimen_details_come_from_first_run_even_if_entered_last(spark):
    lab_results_df = make_source_df(
        spark,
        LAB_RESULTS,
        make_measurement_row("1R", None, last_name="Unnumbered"),
        make_measurement_row(
            "1A", None, last_name="Rerun", mrn="5", birth_date="1980-01-02"
        ),
        make_measurement_row(
            "1",
            None,
            test_name="Assay",
            submitter_name="Plant",
            date_received="2020-09-01 23:00",
            county="Elk",
        ),
    )
    details_df = table.wide_specimens(lab_results_df).select(
        "last_name", "first_name", "mrn", "date_received", "county"
    )
    assert details_df.collect() == [
        ("wastewater", "wastewater", None, date(2020, 9, 1), "elk county")
    ]


def test_colliding_analyte_names_pivot_to_distinct_columns(spark):
    names = ["2019-nCoV RNase P", "RNase P", "RNase P 2", "LIMS id"]
    lab_results_df = make_source_df(
        spark,
        LAB_RESULTS,
        *(
            make_measurement_row("1", str(index), name)
            for index, name in enumerate(names)
        ),
    )
    latest_df = analytes.get_latest_analyte_results(runs.measurements(lab_results_df))
    assert analytes.pivot_analytes(
        latest_df, analytes.assign_analyte_columns(latest_df)
    ).first().asDict() == {
        "lims_id": 1,
        "lims_subsample_id": "1",
        "rnase_p": "0",
        "rnase_p_2": "1",
        "rnase_p_2_2": "2",
        "lims_id_2": "3",
    }


@pytest.mark.parametrize(
    "form, expected",
    [
        ({"last_name": "Doe"}, ("doe", None, "cancelled")),
        ({"first_name": "Al"}, (None, "al", "cancelled")),
        ({"last_name": "NA"}, (None, None, ENTRY_ERROR)),
    ],
    ids=["named", "no-last-name", "empty"],
)
def test_null_id_cancellation_adds_row_only_if_no_request_has_null_id(
    spark, form, expected
):
    cancellations_df = make_source_df(spark, CANCELLATIONS, {"status_comment": "C"})
    cleaned_df = cleaning.clean_requests(
        make_source_df(spark, REQUESTS, form), cancellations_df
    )
    assert cleaned_df.select("last_name", "first_name", "status_comment").collect() == [
        expected
    ]
