"""Test the master table, extracts, funnels and link reviews on synthetic data with hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from speclink.defaults import REPORT_DATE, RUN_TIME
from speclink.operators.checkpoints import materialize
from speclink.plans.intake import cleaning
from speclink.plans.master import assembly, extracts
from speclink.plans.reports import cumulative, display, positives, series, tracking
from speclink.plans.snapshot import Linkage
from speclink.plans.specimens import analytes, history, runs
from speclink.plans.specimens.table import wide_specimens
from speclink.plans.studies import patients, submitters
from speclink.sources.schemas import (
    BENCH_COUNTS,
    CANCELLATIONS,
    CODE_LABELS,
    LAB_RESULTS,
    PORTAL_ORDERS,
    REQUESTS,
)
from speclink.vocabulary import ASSAYS, INVALID, NEGATIVE, NOT_TESTED, POSITIVE
from tests.support import to_multiset, make_source_df

BIRTH_DATE = date(1980, 1, 2)


def day(day_of_month: int) -> date:
    """Return a date in September 2020. The report date is September 11."""
    return date(2020, 9, day_of_month)


def assert_rows(actual_df, columns: str, *expected: tuple) -> None:
    assert to_multiset(actual_df.select(*columns.split())) == to_multiset(expected)


@pytest.fixture
def table(spark):
    return lambda schema, *rows: spark.createDataFrame(list(rows), schema).coalesce(1)


@pytest.fixture(scope="module")
def code_labels(spark):
    labels = [
        ("county", 1, "Albany County"),
        ("state", 1, "WY"),
        ("gender", 2, "Female"),
    ]
    return materialize(spark.createDataFrame(labels, CODE_LABELS.schema))


@pytest.fixture(scope="module")
def linkage(spark) -> Linkage:
    """Build a linkage of four specimens with their candidate requests and portal orders.

    1. Ames has a duplicated request and a second one that both match rule 1, and a third with swapped names.
    2. Bo has only a portal order and no lab status yet.
    3. Cole's specimen was collected four days after the date of a cancelled request, for an unreported assay.
    4. Dunn's specimen was collected five days after the date of a request, outside the date window.
    """

    def make_request(record_id, last_name, first_name, **overrides):
        names = dict(last_name=last_name, first_name=first_name)
        return (
            dict(
                record_id=record_id,
                date_birth=BIRTH_DATE,
                date_collected=day(1),
                **names,
            )
            | overrides
        )

    def make_lab_row(lims_id, last_name, collection_day, **overrides):
        patient = dict(
            last_name=last_name,
            first_name="Jo",
            birth_date=str(BIRTH_DATE),
            date_collected=str(day(collection_day)),
        )
        return (
            dict(
                lims_id=lims_id,
                lims_subsample_id=str(lims_id),
                analyte_name="SARS-CoV-2",
                **patient,
            )
            | overrides
        )

    completed_fields = dict(
        mrn="7",
        county=1,
        state=1,
        gender=2,
        submitter="Clinic",
        covid19_timestamp="2020-09-01 08:00:00",
    )
    request_rows = [
        *[make_request("WY1", "Ames", "Jo", **completed_fields)] * 2,
        make_request("WMCI2", "Ames", "Jo", mrn="7", county=9, state=9),
        make_request("3", "Jo", "Ames", mrn="8"),
        make_request("WY4", "Cole", "Jo"),
        make_request("WY5", "Dunn", "Jo", mrn="9", gender=2),
        make_request("no id", "Eve", "Jo"),
    ]
    lab_rows = [
        make_lab_row(
            1,
            "Ames",
            1,
            mrn="7",
            county="Teton",
            city="Moose",
            sex="F",
            status="Released",
        ),
        make_lab_row(2, "Bo", 1, mrn="000", test_name="Xpert Xpress SARS-CoV-2"),
        make_lab_row(3, "Cole", 5, test_name="Other", status="Released"),
        make_lab_row(
            4, "Dunn", 6, mrn="9", test_result="Not Tested", status="In Process"
        ),
    ]
    orders = [
        dict(
            record_id="OIDWY5000001",
            lims_id=1,
            name="Ames, Joe",
            dob=BIRTH_DATE,
            mrn="7",
            date_collected=day(1),
        ),
        dict(
            record_id="OIDWY20",
            lims_id=2,
            name="Somebody, Else",
            status="ReceivedInLab",
        ),
        dict(record_id="OIDWY21", lims_id=99, status="InTransit"),
    ]
    orders = [
        dict(order, lwp_timestamp=datetime(2020, 9, 2, 9, 30, 0, 500))
        for order in orders
    ]
    cancellations = make_source_df(
        spark, CANCELLATIONS, dict(record_id="WY4", status_comment="C")
    )
    inputs = (
        cleaning.clean_requests(
            make_source_df(spark, REQUESTS, *request_rows), cancellations
        ),
        cleaning.clean_orders(make_source_df(spark, PORTAL_ORDERS, *orders)),
        wide_specimens(make_source_df(spark, LAB_RESULTS, *lab_rows)),
    )
    return Linkage(*map(materialize, inputs))


def test_master_rows(linkage):
    assert_rows(
        linkage.master_rows(),
        "record_id lims_id merge_confidence status status_comment covid19_timestamp",
        *[
            (
                5000001,
                1,
                "lwp",
                "released",
                None,
                "2020-09-01 08:00:00_2020-09-02 09:30:00",
            )
        ]
        * 2,
        (1000002, 1, "1", "released", None, None),
        (3, 1, "3", "released", None, None),
        (20, 2, "lwp", "receivedinlab", None, "2020-09-02 09:30:00"),
        (5000004, 3, "6", "released", "cancelled", None),
        (None, 4, None, "in process", None, None),
        (5000005, None, None, None, None, None),
        (None, None, None, None, None, None),
    )


def test_display_ids_and_status(linkage):
    assert_rows(
        assembly.with_display_status(linkage.master_rows()),
        "record_label specimen_label status",
        *[("wy1", "1", "Testing Completed")] * 2,
        ("wmci2", "1", "Testing Completed"),
        ("3", "1", "Testing Completed"),
        ("20", "2X", "Received In Lab"),
        ("wy4", None, "cancelled"),
        (None, "4", "Not Tested"),
        ("wy5", None, None),
        (None, None, None),
    )


def test_decoded_requests(linkage, code_labels):
    assert_rows(
        assembly.decode_requests(linkage.requests, code_labels).filter(
            "record_id NOT IN (3, 5000004)"
        ),
        "record_id county state gender unknown_codes",
        *[(5000001, "Albany County", "WY", "Female", 0)] * 2,
        (1000002, None, None, None, 2),
        (5000005, None, None, "Female", 0),
    )


def test_golden_records(linkage, code_labels):
    assert_rows(
        assembly.build_golden_records(
            assembly.decode_master_rows(linkage.master_rows(), code_labels)
        ).dropna(subset="record_id"),
        "record_id date_collected mrn last_name sex submitter_name county city state",
        *[(5000001, day(1), "7", "ames", "f", "clinic", "Albany County", "moose", "WY")]
        * 2,
        (1000002, day(1), "7", "ames", "f", None, "teton county", "moose", None),
        (3, day(1), "7", "ames", "f", None, "teton county", "moose", None),
        (20, day(1), "", "bo", None, None, None, None, None),
        (5000004, day(5), None, "cole", None, None, None, None, None),
        (5000005, day(1), "9", "dunn", "Female", None, None, None, None),
    )


def test_new_matches(spark):
    def make_master_row(record_id, confidence, timestamp, date_received, **overrides):
        fields = dict(
            record_id=record_id,
            merge_confidence=confidence,
            covid19_timestamp=timestamp,
            date_received=date_received,
        )
        return (
            dict.fromkeys(assembly.EXPORT_COLUMNS, "")
            | dict(lims_id="7X", **fields)
            | overrides
        )

    master = [
        make_master_row("YESTERDAY", "LWP", "2020-09-10 00:00:00", ""),
        make_master_row(
            "EARLIER", "LWP", "2020-09-09 23:59:59_2020-09-11 08:00:00", "2020-09-11"
        ),
        make_master_row("UNSTAMPED", "LWP", "[NOT COMPLETED]", "2020-09-11"),
        *[make_master_row("TODAY", "", "[NOT COMPLETED]", "2020-09-11")] * 2,
        make_master_row("NOT TODAY", "1", "2020-09-11 08:00:00", "2020-09-10"),
        make_master_row(
            "SEWER",
            "1",
            "",
            "2020-09-11",
            last_name="WASTEWATER",
            first_name="WASTEWATER",
        ),
        make_master_row(
            "CONTROL", "1", "", "2020-09-11", last_name="PT", birth_date="2001-01-01"
        ),
        make_master_row("DOUBTFUL", "1", "", "2020-09-11", last_name="PT"),
    ]
    assert_rows(
        extracts.get_new_matches(spark.createDataFrame(master), REPORT_DATE),
        "record_id lims_id covid19_timestamp",
        ("YESTERDAY", "7X", "2020-09-10"),
        ("TODAY", "7", "[NOT COMPLETED]"),
        ("DOUBTFUL", "7", ""),
    )


def test_provider_call_list(spark):
    def make_row(record_id, date_collected, **overrides):
        return dict(record_id=record_id, date_collected=date_collected) | overrides

    request_rows = [
        make_row("1", day(8)),
        make_row("2", day(9)),
        make_row("3", None),
        make_row("4", day(1), dead=True),
    ]
    orders = [
        *[make_row("1", day(8))] * 2,
        make_row("4", day(1), dead="No"),
        make_row("5", day(1), date_approved=day(2)),
    ]
    requests = make_source_df(
        spark,
        REQUESTS,
        *(dict(row, last_name="Ames", orderer="Dr Bo") for row in request_rows),
    )
    calls = extracts.build_provider_call_list(
        cleaning.prepare_requests_for_linking(requests),
        cleaning.clean_orders(
            make_source_df(
                spark, PORTAL_ORDERS, *(dict(order, name="Ames") for order in orders)
            )
        ),
        REPORT_DATE,
        RUN_TIME,
    )
    expected = [(1, "dr bo"), (1, "dr bo"), (4, "dr bo"), (4, None)]
    assert_rows(
        calls,
        "record_id orderer call_list_timestamp",
        *((*call, RUN_TIME) for call in expected),
    )


def test_first_positives_and_county_history(table):
    master = table(
        "covid_id string, lims_id string, date_collected date, date_received date, county string,"
        " test_result_cov string",
        ("again", "1", day(1), day(3), "A", POSITIVE.upper()),
        ("again", "2", day(5), day(6), "A", POSITIVE.upper()),
        ("tied", "9", day(2), day(3), "A", POSITIVE.upper()),
        ("tied", "10", day(2), day(4), "A", POSITIVE.upper()),
        ("undated", "3", None, day(5), None, POSITIVE.upper()),
        ("undated", "4", day(9), day(10), None, POSITIVE.upper()),
        ("today", "5", day(1), day(4), "A", NEGATIVE.upper()),
        ("today", "6", day(9), day(11), "A", POSITIVE.upper()),
        ("unreceived", "7", day(9), None, "A", POSITIVE.upper()),
        ("invalid", "8", day(9), day(10), "B", INVALID.upper()),
    ).selectExpr("*", "'' AS record_id")
    first_positives = positives.get_first_positives(master, REPORT_DATE)
    assert_rows(
        first_positives,
        "lims_id in_week",
        ("1", False),
        ("10", True),
        ("4", True),
        ("6", False),
        ("7", False),
    )
    assert_rows(
        positives.county_week_history(master, first_positives, REPORT_DATE),
        "report_date county tests positive_tests positivity new_patients",
        (day(4), "A", 2, 2, 1.0, 1),
        (day(11), "A", 3, 2, 2 / 3, 1),
        (day(11), None, 2, 2, 1.0, 1),
    )


def test_status_funnel(table):
    specimens = table(
        "status string, test_result_cov string, date_received date",
        ("released", NEGATIVE, day(9)),
        ("released", NOT_TESTED, day(10)),
        (None, None, day(12)),
        ("in process", None, day(10)),
    )
    orders = table(
        "status string",
        *zip(["held", "in process", "in transit", "in transit", "pre-released", None]),
    )
    assert_rows(
        tracking.build_status_funnel(specimens, orders, REPORT_DATE),
        "line stage label n",
        (1, "lab", "in process", 1),
        (2, "lab", "Total Completed Tests", 1),
        (3, "lab", "In-house Untested", 1),
        (4, "received", "Received 2020-09-10", 2),
        (5, "received", "Received 2020-09-12", 1),
        (6, "portal", "in transit", 2),
        (7, "portal", "in process", 1),
        (8, "portal", "held", 1),
    )


def test_request_funnel_and_incoming_specimens(table):
    master = table(
        "record_id string, lims_id string, status string, date_collected date, date_received date,"
        " submitter_name string",
        *(
            ("R", None, None, date_collected, None, "B")
            for date_collected in (day(7), day(8), day(11), day(12))
        ),
        ("R", None, None, None, None, None),
        ("R", "1", "IN TRANSIT", day(9), None, "C"),
        ("R", None, "CANCELLED", day(9), None, "C"),
        *((record_id, "2", None, day(9), day(10), "C") for record_id in "RS"),
        (None, "3", None, day(9), None, "A"),
    )
    assert_rows(
        tracking.request_funnel(master, REPORT_DATE),
        "*",
        ("In transit", 3),
        ("Received/In testing process", 1),
    )
    incoming = tracking.rank_submitters_by_incoming(master, REPORT_DATE)
    assert_rows(
        incoming,
        "line submitter_name n total",
        (1, "B", 2, 5),
        (2, "A", 1, 5),
        (3, "C", 1, 5),
        (4, None, 1, 5),
    )


def test_bench_reconciliation(spark, table):
    specimens = table(
        "date_approved date, test_name string, test_result_cov string",
        *(
            (day(1), ASSAYS["xpert"], result)
            for result in (POSITIVE, INVALID, NOT_TESTED, None)
        ),
        (day(2), ASSAYS["rtpcr"], NEGATIVE),
        (None, ASSAYS["rtpcr"], NEGATIVE),
        (day(2), "other", NEGATIVE),
    )
    count_rows = [(" XPERT", "2020-09-01", "3\t")] * 2 + [
        ("xpert", "2020-09-01", "12?"),
        ("xpert", "2020-09-31", "5"),
    ]
    count_rows += [("multiplex", "2020-09-03", "0"), ("other", "2020-09-03", "1")]
    bench_counts = make_source_df(
        spark,
        BENCH_COUNTS,
        *(dict(zip(("assay", "run_date", "samples"), row)) for row in count_rows),
    )
    assert_rows(
        cumulative.reconcile_bench_counts(specimens, bench_counts),
        "run_date assay manual_count automated_count difference",
        (day(1), "xpert", 6, 2, 4),
        (day(2), "rtpcr", None, 1, -1),
        (day(3), "multiplex", 0, None, 0),
    )


def test_stacked_chart_offsets(table):
    points = table(
        "date_received date, test_result_cov string, n long, cum_result long",
        (day(1), NEGATIVE, 9, 90),
        (day(1), "odd", 4, None),
        (day(1), None, 1, None),
        (day(1), POSITIVE, 2, 20),
    )
    expected = (
        (1, POSITIVE, 0, 0),
        (2, None, 2, None),
        (3, NEGATIVE, 3, 20),
        (4, "odd", 12, None),
    )
    assert_rows(
        series.with_stack_offsets(points),
        "layer test_result_cov n_below cum_below",
        *expected,
    )


def test_table_cell_formatting(table):
    counts = table(
        "turnaround_time int, n long, percent double",
        (None, 1, 0.0),
        (10, 1234567, 99.9),
        (-1000, 2, 5.0),
    )
    expected = (
        (1, "-1,000", "2", "5.0"),
        (2, "10", "1,234,567", "99.9"),
        (3, "NA", "1", "0.0"),
    )
    assert_rows(display.format_table("turnaround_distribution", counts), "*", *expected)


def test_false_negative_candidates(table):
    results = [
        (1, day(1), NEGATIVE),
        (2, day(2), NEGATIVE),
        (3, day(16), NEGATIVE),
        (4, day(17), NEGATIVE),
    ]
    results += [
        (6, day(16), POSITIVE),
        (5, day(16), POSITIVE),
        (7, day(20), POSITIVE),
        (8, day(21), NEGATIVE),
    ]
    specimens = table(
        "lims_id long, date_collected date, test_result_cov string,"
        " birth_date date, last_name string, first_name string",
        *(
            (*result, BIRTH_DATE, "ames", first_name)
            for result in results
            for first_name in ("jo", None)
        ),
    )
    candidates = patients.find_false_negative_candidates(specimens)
    assert_rows(
        candidates,
        "lims_id positive_lims_id days_to_positive",
        (2, 5, 14),
        (3, 5, 0),
        (4, 7, 3),
    )


def test_patient_resolution(table):
    specimens = table(
        "lims_id long, birth_date date, last_name string, first_name string, lims_submitter_id string, mrn string",
        (1, BIRTH_DATE, "jo", "ames", None, None),
        (2, BIRTH_DATE, "ames", "jo", "s1", "7"),
        (3, BIRTH_DATE, "amos", "jo", "s1", "7"),
        (4, day(1), "amos", None, "s1", "7"),
        (5, BIRTH_DATE, "amos", None, "s2", "7"),
        *((lims_id, None, "bo", "jo", "s1", "unknown") for lims_id in (6, 7)),
    )
    expected = [(lims_id, 1, 4) for lims_id in (1, 2, 3, 4)] + [
        (lims_id, lims_id, 1) for lims_id in (5, 6, 7)
    ]
    assert_rows(
        patients.resolve_patients(specimens),
        "lims_id patient_key n_specimens",
        *expected,
    )


def test_submitter_scorecard(table):
    specimens = table(
        "lims_id long, lims_submitter_id string, last_name string, test_result_cov string, date_collected date",
        (1, "s1", "ames", POSITIVE, day(4)),
        (2, "s1", None, NOT_TESTED, day(3)),
        (3, "s1", None, None, day(9)),
        (4, None, "ames", POSITIVE, None),
    ).selectExpr(
        "*",
        "DATE '2020-09-05' AS date_received",
        "date(NULL) AS birth_date",
        "'jo' AS first_name",
    )
    assert_rows(
        submitters.build_scorecard(specimens, table("lims_id long", (3,), (9,))),
        "lims_submitter_id specimens patients positives rejected unmatched median_transit_days",
        ("s1", 3, 2, 1, 1, 1, 1.5),
        (None, 1, 1, 1, 0, 0, None),
    )


def make_measurements_df(spark, *entries: tuple):
    rows = (
        dict(
            zip(("lims_subsample_id", "analyte_name", "test_result"), entry), lims_id=1
        )
        for entry in entries
    )
    return runs.measurements(make_source_df(spark, LAB_RESULTS, *rows))


@pytest.mark.parametrize("stretch_rows", [history.ROWS_PER_CHUNK, 3])
def test_result_history(spark, stretch_rows):
    measurements = make_measurements_df(
        spark,
        ("1", "SARS-CoV-2", "---"),
        ("1", "SARS-CoV-2", "Detected"),
        ("1", "SARS-CoV-2", "Detected"),
        ("1B", "SARS-CoV-2", "Not Detected"),
        ("1B", "RNase P", "Invalid"),
        (
            "1AA",
            "Influenza Virus A",
            None,
        ),  # Supersedes the third run and has no result
        ("1B", "RNase P", "Valid"),
        ("1R", "SARS-CoV-2", "Invalid"),
        ("1", "SARS-CoV-2", "0"),
    )
    assert_rows(
        history.build_result_history(measurements, stretch_rows),
        "version from_row_no to_row_no previous_result test_result_cov",
        (1, 1, 3, None, POSITIVE),
        (2, 3, 4, POSITIVE, NEGATIVE),
        (3, 4, 5, NEGATIVE, INVALID),
        (4, 5, 8, INVALID, POSITIVE),
        (5, 8, None, POSITIVE, None),
    )


def test_analyte_column_names_are_suffixed_until_unique(spark):
    column_by_analyte = {
        "RNase P": "rnase_p",
        "2019-nCoV RNase P": "rnase_p_2",
        "RNase P 2": "rnase_p_2_2",
        "LIMS ID": "lims_id_2",
    }
    results = analytes.get_latest_analyte_results(
        make_measurements_df(spark, *(("1", name, "x") for name in column_by_analyte))
    )
    columns = analytes.assign_analyte_columns(results)
    assert_rows(
        columns,
        "analyte_name column_name",
        *((name.lower(), column) for name, column in column_by_analyte.items()),
    )
    assert sorted(analytes.pivot_analytes(results, columns).columns) == sorted(
        [*runs.SUBSAMPLE_KEY, *column_by_analyte.values()]
    )
