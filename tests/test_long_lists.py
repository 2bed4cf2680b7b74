"""Joining a list too large to broadcast must not shuffle the whole table. All test data is synthetic."""

from __future__ import annotations

import pytest

from speclink.operators import bitmaps
from speclink.operators.checkpoints import materialize
from speclink.plans.intake import cleaning
from speclink.plans.master import assembly, extracts
from speclink.sources.schemas import CANCELLATIONS, LOOKUPS, REQUESTS
from tests.support import to_multiset, make_source_df, measure_shuffle_bytes

N_ROWS = 2000
NOTE_EXPR = "concat_ws('', transform(sequence(1, 32), part -> md5(id || '-' || part)))"
TOTAL_NOTE_BYTES = N_ROWS * 1024


@pytest.fixture(autouse=True, params=[100, 0], ids=["short", "long"])
def list_length(request, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(bitmaps, "MOST_BROADCAST_ROWS", request.param, raising=False)


def test_lookup_shuffles_only_requested_rows(spark):
    overrides = {"lims_id": "string(id)", "orderer": NOTE_EXPR}
    column_exprs = (
        f"{overrides.get(name, 'string(NULL)')} AS {name}"
        for name in assembly.EXPORT_COLUMNS
    )
    key_exprs = (
        "if(id % 2 = 0, id, NULL) AS specimen_number",
        "if(id % 3 = 0, id, NULL) AS record_number",
    )
    master = materialize(
        spark.range(N_ROWS, numPartitions=2).selectExpr(*column_exprs, *key_exprs)
    )
    lookup_rows = [
        {"lims_id": 1998},
        {"lims_id_from": 1, "lims_id_to": 6},
        *({"record_id": n} for n in ("6", "9", "10")),
    ]
    lookups = make_source_df(spark, LOOKUPS, *lookup_rows)
    actual = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: actual.extend(extracts.record_lookup(master, lookups).collect())
    )
    assert sorted(int(row.lims_id) for row in actual) == [2, 4, 6, 9, 1998]
    assert shuffle_bytes < TOTAL_NOTE_BYTES / 10


def test_cancellation_join_shuffles_only_matching_requests(spark):
    requests = spark.range(N_ROWS, numPartitions=2).selectExpr(
        "if(id % 2 = 0, string(id), NULL) AS record_id",
        "'made up' AS last_name",
        f"{NOTE_EXPR} AS travel_hx",
    )
    registry = materialize(
        make_source_df(spark, REQUESTS).unionByName(requests, allowMissingColumns=True)
    )
    entries = enumerate({"4": "C", "7": "C", None: "SE"}.items())
    cancellations = make_source_df(
        spark,
        CANCELLATIONS,
        *(
            {"row_no": n, "record_id": record_id, "status_comment": status}
            for n, (record_id, status) in entries
        ),
    )
    actual = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: actual.extend(
            cleaning.clean_requests(registry, cancellations).collect()
        ),
    )
    active_rows = [(n, None) for n in range(0, N_ROWS, 2) if n != 4]
    expected = [
        *active_rows,
        (4, "cancelled"),
        (7, "entry error"),
        *[(None, "sent elsewhere")] * (N_ROWS // 2),
    ]
    assert to_multiset(
        [(row.record_id, row.status_comment) for row in actual]
    ) == to_multiset(expected)
    assert shuffle_bytes < TOTAL_NOTE_BYTES / 10
