"""Compare the generic operators with brute-force results on edge cases: chain and star graphs, skew and nulls."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import expr

from speclink.concurrency import run_in_parallel
from speclink.operators import calendar, columns, grouping, joins, key_sets
from speclink.operators.agreement import count_agreement_patterns
from speclink.operators.numbering import add_row_numbers
from speclink.operators.ranges import filter_numbers_in_ranges
from speclink.operators.rows import filter_without_pushdown
from speclink.operators.similarity import BAND_LENGTH, BANDS, find_similar_texts
from tests import brute_force
from tests.support import to_multiset


def test_add_row_numbers_is_consecutive_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values = [*random.Random(1).sample(range(10**6), 3000), None]
    df = spark.createDataFrame([(value,) for value in values], "value bigint")
    numbered_df = add_row_numbers(
        df, grouping.asc_nulls_last("value"), "number", start=99_998
    )
    assert len(numbered_df.inputFiles()) > 1
    assert dict(numbered_df.collect()) == dict(
        zip([*sorted(values[:-1]), None], range(99_998, 103_000))
    )


def test_add_row_numbers_handles_empty_input(spark):
    assert add_row_numbers(
        spark.range(0), grouping.asc_nulls_last("id"), "number"
    ).dtypes[-1] == ("number", "bigint")


def test_count_by_applies_weights_only_when_specified(spark):
    df = spark.range(10).selectExpr("nullif(id % 2, 0) AS parity", "id % 3 AS rest")
    counts = grouping.count_by(df, "parity", "rest")
    assert set(
        grouping.with_total(grouping.count_by(counts, "parity", weight="n")).collect()
    ) == {(None, 5, 10), (1, 5, 10)}
    assert set(grouping.count_by(counts, "parity").collect()) == {(None, 3), (1, 3)}


@pytest.mark.parametrize("most_broadcast", [0, 10])
def test_key_set_filters_identically_with_and_without_broadcast(
    spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr(key_sets, "MOST_BROADCAST_KEYS", most_broadcast)
    df = spark.range(5).selectExpr("nullif(id, 0) AS id")
    odd_keys = key_sets.KeySet.of(df.filter("id IS NULL OR id % 2 = 1"))
    assert (
        to_multiset(odd_keys.keep(df, "id")),
        to_multiset(odd_keys.drop(df, "id")),
    ) == (to_multiset([(1,), (3,)]), to_multiset([(None,), (2,), (4,)]))
    assert key_sets.KeySet.of(df.limit(0)).keep(df, "id").isEmpty()


def test_full_join_skewed_is_null_safe_full_outer_join(spark):
    left = spark.createDataFrame(
        [(1, "a"), (1, "b"), (None, "c"), (2, "d")], "key int, x string"
    )
    right = spark.createDataFrame(
        [(1, "p"), (1, "p"), (None, "q"), (3, "r")], "key int, y string"
    )
    expected = (
        [(1, "a", "p")] * 2
        + [(1, "b", "p")] * 2
        + [(None, "c", "q"), (2, "d", None), (3, None, "r")]
    )
    assert to_multiset(joins.full_join_skewed(left, right, ["key"])) == to_multiset(
        expected
    )


def test_filter_without_pushdown_drops_false_and_null(spark):
    assert filter_without_pushdown(
        spark.range(3), expr("nullif(id, 0) > 1")
    ).collect() == [(2,)]


def test_fill_missing_dates(spark):
    dates = [date(2020, 9, day) for day in range(1, 7)]
    rows = [
        (dates[0], "early", 9),
        (dates[2], None, 2),
        (dates[4], None, 1),
        (dates[5], None, 9),
    ]
    counts = spark.createDataFrame(rows, "day date, kind string, n bigint")
    expected_without_start = [
        (dates[2], None, 2),
        (dates[3], None, 0),
        (dates[4], None, 1),
    ]
    assert to_multiset(
        calendar.fill_missing_dates(counts, "day", "kind", dates[1], dates[4])
    ) == to_multiset([(dates[1], None, 0), *expected_without_start])
    assert to_multiset(
        calendar.fill_missing_dates(
            counts.filter("kind IS NULL"), "day", "kind", None, dates[4]
        )
    ) == to_multiset(expected_without_start)


def test_rolling_mean_is_zero_until_window_is_full(spark):
    means = spark.range(1, 10).select(
        "id", calendar.rolling_mean("id", Window.orderBy("id"))
    )
    assert [mean for _, mean in sorted(means.collect())] == [0, 0, 0, 0, 0, 0, 4, 5, 6]


def test_deduplicate_column_names_is_case_insensitive():
    assert columns.deduplicate_column_names(["id", "ID", "id_", "x"]) == [
        "id",
        "ID_",
        "id__",
        "x",
    ]


def test_collect_pivot_values_raises_above_limit(spark, configure):
    configure({"spark.sql.pivotMaxValues": "3"})
    assert len(columns.collect_pivot_values(spark.range(3))) == 3
    with pytest.raises(ValueError, match="more than 3 columns"):
        columns.collect_pivot_values(spark.range(4))


def test_run_in_parallel_completes_remaining_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


@pytest.mark.parametrize("seed", range(3))
def test_filter_numbers_in_ranges_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    starts = [
        rng.randrange(-(2**bits), 2**bits) for bits in (9, 14, 30, 61) for _ in range(8)
    ]
    ranges = [(low, low + rng.randrange(-2, 2 + abs(low) // 9)) for low in starts]
    ranges += [(2**63 - 40, 2**63 - 1), (-(2**63), -(2**62)), (5, None), (None, None)]
    boundary_values = [
        bound + offset
        for bounds in ranges
        for bound in bounds
        if bound is not None
        for offset in (-1, 0, 1)
    ]
    numbers = [
        number
        for number in (*boundary_values, *range(-600, 600))
        if -(2**63) <= number < 2**63
    ]
    non_null_ranges = [(low, high) for low, high in ranges if high is not None]
    actual = filter_numbers_in_ranges(
        spark.createDataFrame(
            [(number,) for number in (*numbers, None)], "number bigint"
        ),
        spark.createDataFrame(ranges, "low bigint, high bigint"),
    )
    assert to_multiset(actual) == to_multiset(
        {
            (number,)
            for number in numbers
            if any(low <= number <= high for low, high in non_null_ranges)
        }
    )


def test_full_bigint_range_matches_every_number(spark):
    full_range = spark.createDataFrame(
        [(-(2**63), 2**63 - 1)], "low bigint, high bigint"
    )
    assert (
        filter_numbers_in_ranges(spark.range(-3, 3).toDF("number"), full_range).count()
        == 6
    )


def _random_pairs() -> list[tuple[int, int, int]]:
    rng = random.Random(3)
    return [
        (rng.randrange(3), *pair)
        for pair in rng.sample(list(product(range(40), repeat=2)), 200)
    ]


CHAIN_PAIRS = [(0, (step + 1) // 2, step // 2) for step in range(60)]
DENSE_BLOCK_PAIRS = [(1, *pair) for pair in product(range(100, 112), repeat=2)]


def test_find_similar_texts_has_exact_scores_and_high_recall_regardless_of_bucket_splitting(
    spark,
):
    rng = random.Random(4)
    left = [
        "a shared opening " + "".join(rng.choices("abcdefgh😀", k=rng.randrange(4, 16)))
        for _ in range(120)
    ]
    right = [text[:-2] + rng.choice(["", "x", text[-2:], "xyz"]) for text in left]
    left, right = [*left, "ab", "", "abcabc", "abcabc"], [*right, "ab", "bcabca"]
    expected = {
        (a, b): score
        for a in left
        for b in right
        if (score := brute_force.trigram_similarity(a, b)) >= 0.6
    }
    input_dfs = [
        spark.createDataFrame([(text,) for text in (*texts, None)], "text string")
        for texts in (left, right)
    ]

    unsplit_rows, split_rows = (
        find_similar_texts(*input_dfs, threshold=0.6, crowd=bucket_limit).collect()
        for bucket_limit in (10**6, 4)
    )
    actual = {(a, b): score for a, b, score in unsplit_rows}
    assert len(actual) == len(unsplit_rows) >= 0.95 * len(expected)
    assert actual.items() <= expected.items()
    assert all(pair in actual for pair, score in expected.items() if score == 1)
    assert to_multiset(split_rows) == to_multiset(unsplit_rows)


def test_unrelated_texts_do_not_affect_matched_pairs(spark):
    rng = random.Random(8)
    prefixes = ["".join(rng.choices("ghijklmnopqrstuvwxyz", k=22)) for _ in range(600)]
    left, right = (
        spark.createDataFrame(
            [(prefix + suffix,) for prefix in prefixes], "text string"
        )
        for suffix in ("ABCDEF", "UVWXYZ")
    )
    unrelated_df = spark.range(11_000).selectExpr("md5(string(id)) AS text")
    baseline = to_multiset(find_similar_texts(left, right, threshold=0.6))
    assert (
        to_multiset(find_similar_texts(left, right.union(unrelated_df), threshold=0.6))
        == baseline
    )
    assert 1 - (1 - 0.6**BAND_LENGTH) ** BANDS >= 0.98 and len(
        baseline
    ) >= 0.95 * len(prefixes)


def test_count_agreement_patterns_matches_brute_force(spark):
    rng = random.Random(5)
    left, right = (
        [tuple(rng.choice([None, 1, 1, 2]) for _ in range(4)) for _ in range(80)]
        for _ in range(2)
    )
    patterns = (
        tuple(x is not None and x == y for x, y in zip(a, b))
        for a in left
        for b in right
    )
    expected = Counter(pattern[1:] for pattern in patterns if pattern[0])
    input_dfs = [
        spark.createDataFrame(rows, "block int, x int, y int, z int")
        for rows in (left, right)
    ]
    assert (
        count_agreement_patterns(*input_dfs, block=["block"], fields=["x", "y", "z"])
        == expected
    )
