"""Tests for joining sparse results back to documents across lookup table sizes."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, expr

from speclink.llm import sparse_joins
from speclink.llm.sparse_joins import join_sparse
from tests.support import to_multiset, measure_shuffle_bytes

OVERSIZED_BROADCAST_BYTES = sparse_joins.MOST_BROADCAST_BYTES


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "row_bytes, n_words",
    [(16, 8), (OVERSIZED_BROADCAST_BYTES, 8), (OVERSIZED_BROADCAST_BYTES, 1)],
    ids=["short", "long", "huge"],
)
def test_all_strategies_match_standard_join(
    spark, monkeypatch, how, row_bytes, n_words
):
    monkeypatch.setattr(sparse_joins, "MOST_FILTER_WORDS", n_words)
    colliding_exprs = (
        "id AS own_key",
        "1 AS table_key",
        "2 AS filter_word",
        "3 AS filter_bits",
        "4 AS `a.b`",
    )
    df = spark.range(900, numPartitions=2).selectExpr(
        "int(nullif(id % 300, 0)) AS doc_id", *colliding_exprs
    )
    lookup_df = spark.range(0, 400, 4, numPartitions=2).selectExpr(
        "id AS wanted", "-id AS verdict"
    )

    expected = df.join(lookup_df, expr("doc_id = wanted"), how).drop("wanted")
    actual = join_sparse(df, col("doc_id"), lookup_df, how, 100, row_bytes)
    assert actual.columns == expected.columns and to_multiset(actual) == to_multiset(
        expected
    )


def test_unmatched_rows_are_not_shuffled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(20_000).selectExpr("id", "sha2(string(id), 512) AS text")
    lookup_df = spark.range(0, 20_000, 100)
    baseline_bytes = measure_shuffle_bytes(
        spark, df.join(lookup_df, "id", "left_anti").toArrow
    )
    sparse_bytes = measure_shuffle_bytes(
        spark,
        lambda: join_sparse(
            df, col("id"), lookup_df, "left_anti", 200, OVERSIZED_BROADCAST_BYTES
        ).toArrow(),
    )
    assert sparse_bytes < baseline_bytes / 10
