"""Text packed into a single column for a shuffle must round-trip unchanged. All test data is synthetic."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout
from itertools import product
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from speclink.operators.columns import pack_text, unpack_text
from speclink.plans.linkage import links
from speclink.plans.master import assembly, extracts, outputs, patients
from speclink.plans.specimens.table import wide_specimens
from speclink.sources.schemas import LAB_RESULTS
from tests.support import (
    to_multiset,
    read_csv_folder,
    make_source_df,
    measure_shuffle_bytes,
)

# Synthetic values that resemble the delimiter, the escape character and the null marker.
CELLS = (None, "", "é,\n名", "\x1f", "\x1b", "\x1bs", "\x1be", "a\x1b\x1f\x1fs")
PEOPLE = [(n, last, first) for n, (last, first) in enumerate(product(CELLS, repeat=2))]


@pytest.fixture
def people(spark):
    return spark.createDataFrame(
        PEOPLE, "id bigint, last_name string, first_name string"
    ).coalesce(2)


def shuffled_columns(df) -> set[str]:
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    assert exchange_inputs
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def test_pack_text_round_trips_arbitrary_text(people):
    # The last column is deliberately invalid UTF-8.
    df = people.selectExpr("*", "last_name AS again", "string(unhex('C3')) AS broken")
    groups = {"a": ("last_name", "broken", "first_name"), "b": ("again",), "c": ()}
    packed_df = pack_text(df, groups)
    assert packed_df.columns == ["id", *groups] and packed_df.select(
        "a"
    ).distinct().count() == len(PEOPLE)
    actual = unpack_text(packed_df, groups).selectExpr(
        "id", "last_name", "first_name", "again", "hex(broken)"
    )
    assert to_multiset(actual) == to_multiset(
        [(n, last, first, last, "C3") for n, last, first in PEOPLE]
    )


def test_packing_short_strings_reduces_shuffle_size(spark):
    column_names = [f"cell_{n}" for n in range(10)]
    column_exprs = (
        f"left(md5('{name}'), 1 + pmod(hash(id, '{name}'), 20)) AS {name}"
        for name in column_names
    )
    df = spark.range(5000, numPartitions=2).selectExpr("id", *column_exprs)
    unpacked_bytes, packed_bytes = (
        measure_shuffle_bytes(
            spark, input_df.repartition("id").write.format("noop").mode("append").save
        )
        for input_df in (df, pack_text(df, {"cells": column_names}))
    )
    assert packed_bytes < 0.8 * unpacked_bytes


def test_specimen_details_are_packed_before_shuffle(spark):
    rows = [
        {"row_no": n, "lims_id": n, "status": status, "city": city}
        for n, status, city in PEOPLE
    ]
    specimens = wide_specimens(make_source_df(spark, LAB_RESULTS, *rows))
    assert not shuffled_columns(specimens) & {
        "last_name",
        "mrn",
        "status",
        "submitter_name",
        "city",
    }
    expected = [(n, status or None, city or None) for n, status, city in PEOPLE]
    assert to_multiset(specimens.select("lims_id", "status", "city")) == to_multiset(
        expected
    )


def test_diff_masters_compares_packed_rows(people):
    name_columns = ("last_name", "first_name")
    master = people.selectExpr(
        "*",
        *(
            f"'' AS {name}"
            for name in assembly.EXPORT_COLUMNS
            if name not in name_columns
        ),
    )
    changes = extracts.diff_masters(master.filter("id < 40"), master.filter("id >= 20"))
    assert not shuffled_columns(changes) & set(name_columns)
    expected = [
        (last, first, int(n < 20), int(n >= 40))
        for n, last, first in PEOPLE
        if not 20 <= n < 40
    ]
    assert to_multiset(
        changes.select(*name_columns, "n_before", "n_after")
    ) == to_multiset(expected)


@pytest.fixture
def sides(people):
    """Return links, requests and specimens with one row per person, omitting the first person's request."""
    timestamp = "TIMESTAMP_NTZ '2020-09-01 08:00:00'"
    visits = people.selectExpr(
        "*",
        "last_name AS mrn",
        "date(NULL) AS date_collected",
        "date(NULL) AS birth_date",
    )
    pairs = people.selectExpr(
        "id AS record_id",
        "id AS lims_id",
        "'1' AS merge_confidence",
        "'' AS portal_status",
        f"{timestamp} AS lwp_timestamp",
    )
    requests = visits.filter("id > 0").selectExpr(
        "*", "first_name AS orderer", f"{timestamp} AS covid19_timestamp"
    )
    specimens = visits.selectExpr("*", "'released' AS status").withColumnRenamed(
        "id", "lims_id"
    )
    return (
        pairs,
        requests.withColumnsRenamed({"id": "record_id", "birth_date": "date_birth"}),
        specimens,
    )


def test_master_packs_request_text_before_shuffle(sides):
    master = assembly.master_rows(*sides)
    text_columns = ["request_last_name", "request_first_name", "request_mrn", "orderer"]
    assert not shuffled_columns(master) & set(text_columns)
    assert to_multiset(master.select("lims_id", *text_columns)) == to_multiset(
        [(n, last, first, last, first) for n, last, first in PEOPLE]
    )


def test_requests_are_deduplicated_on_packed_text(sides):
    requests = sides[1].drop("record_id").selectExpr("*", "7L AS record_id")
    versions = links.get_request_versions(requests.union(requests))
    assert not shuffled_columns(versions) & {"last_name", "first_name", "mrn"}
    assert to_multiset(versions) == to_multiset(
        [(7, None, last, None, last, first) for _, last, first in PEOPLE[1:]]
    )


def test_specimens_join_patient_ids_on_packed_names(sides):
    ids = sides[2].selectExpr(
        "string(lims_id) AS covid_id", "birth_date", "last_name", "first_name"
    )
    joined_df = patients.numbered_master_rows(*sides, ids).select("lims_id", "covid_id")
    assert not shuffled_columns(joined_df) & {"last_name", "first_name"}
    assert to_multiset(joined_df) == to_multiset([(n, str(n)) for n, *_ in PEOPLE])


def test_export_packs_non_id_columns_before_sort(people, tmp_path):
    overrides = {
        "lims_id": "string(id)",
        "record_id": "string(-id)",
        "last_name": "last_name",
        "first_name": "first_name",
    }
    master = people.selectExpr(
        *(
            f"{overrides.get(name, repr(name))} AS {name}"
            for name in assembly.EXPORT_COLUMNS
        )
    )
    with mock.patch.object(
        DataFrameWriter, "csv", autospec=True, side_effect=DataFrameWriter.csv
    ) as csv_spy:
        written_df = outputs.write_export(
            master, str(tmp_path), {name: name for name in master.columns}
        )
    assert shuffled_columns(csv_spy.call_args.args[0]._df) & set(master.columns) == {
        "lims_id",
        "record_id",
    }
    assert to_multiset(written_df) == to_multiset(master)
    header, rows = read_csv_folder(tmp_path / "master_export")
    assert [row[header.index("lims_id")] for row in rows] == sorted(
        str(n) for n, *_ in PEOPLE
    )


def test_linkage_shuffles_only_specimen_identity_columns(spark):
    specimens = wide_specimens(
        make_source_df(spark, LAB_RESULTS, {"lims_id": 1}, {"lims_id": 2})
    )
    assert shuffled_columns(specimens.select(*links.SPECIMEN_COLUMNS)) & {
        "_identity",
        "_background",
    } == {"_identity"}


def test_master_prunes_unused_form_columns_before_shuffle(sides):
    names_df = assembly.master_rows(*sides).select(
        "request_last_name", "request_first_name"
    )
    assert shuffled_columns(names_df) & {"_patient", "_form"} == {"_patient"}
