"""Tests for connected components and the underlying salted joins."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count, spark_partition_id

from speclink.llm.skew import salted_lookup_join, with_group_aggregates
from speclink.llm.stars import find_connected_components, union_sets
from tests.llm.graphs import label_components
from tests.support import to_multiset


def test_handles_chains_hubs_self_loops_and_duplicate_edges(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(range(-20, 20)),
        *pairwise(rng.sample(range(100, 160), 60)),
        (7, 7),
        (3, 4),
        (4, 3),
    ]
    edges += [(999, leaf) for leaf in range(200, 500)] + [
        tuple(rng.sample(range(500, 700), 2)) for _ in range(90)
    ]
    expected = {
        (node, root)
        for node, root in label_components(range(-20, 1000), edges).items()
        if node != root
    }
    assert to_multiset(
        find_connected_components(
            spark.createDataFrame([*edges, (None, 1)], "a long, b long")
        )
    ) == to_multiset(expected)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_local_union_find_returns_spanning_forest(edges):
    roots = np.arange(20)
    expected = label_components(range(20), edges)
    forest = [
        edges[i] for i in union_sets(roots, *np.array(edges, int).reshape(-1, 2).T)
    ]
    assert dict(enumerate(roots)) == label_components(range(20), forest) == expected
    assert len(forest) == 20 - len(set(expected.values()))


def test_salting_spreads_hot_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    counts = skewed_df.groupBy("key").agg(count("*").alias("n"))
    expected = to_multiset(skewed_df.join(counts, "key"))
    for joined in (
        salted_lookup_join(skewed_df, counts, ["key"], "id"),
        with_group_aggregates(skewed_df, ["key"], "id", count("*").alias("n")),
    ):
        assert to_multiset(joined) == expected
        assert max(to_multiset(joined.select(spark_partition_id())).values()) < 6000
