"""Tests comparing embedding deduplication with all-pairs cosine similarity in double precision."""

from __future__ import annotations

import math

import numpy as np
import pytest

from speclink.llm import queries
from speclink.llm.embeddings import group_similar_vectors
from tests.llm.graphs import label_components
from tests.support import assert_same_rows, to_multiset


def brute_force_cosine_dedup(vectors: np.ndarray, threshold: float) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = label_components(range(len(unit_vectors)), np.argwhere(adjacency).tolist())
    return [
        (node, adjacency[node].sum(), root, node == root)
        for node, root in roots.items()
    ]


def make_vector_at_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= unit * (orthogonal @ unit)
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


@pytest.mark.parametrize(
    "dimensions, count, block_bytes",
    [(48, 500, 200_000), (8, 600, 10**9), (1100, 30, 10**6)],
)
def test_resolves_pairs_within_int8_quantization_error_of_threshold(
    spark, dimensions, count, block_bytes
):
    rng = np.random.default_rng(1)
    anchors = rng.standard_t(2, size=(count, dimensions))
    near_threshold = [
        make_vector_at_cosine(rng, anchor, 0.9 + rng.choice([-1e-5, 1e-5]))
        for anchor in anchors
    ]
    cluster = [make_vector_at_cosine(rng, anchors[0], 0.94) for _ in range(count)]
    vectors = rng.permutation(
        np.vstack([anchors, near_threshold, cluster, [anchors[1]] * count])
    ).astype(np.float32)
    embeddings = spark.createDataFrame(
        enumerate(vectors.tolist()), "vec_id long, embedding array<float>"
    )
    actual = group_similar_vectors(embeddings, block_bytes=block_bytes)
    assert_same_rows(
        to_multiset(actual),
        to_multiset(brute_force_cosine_dedup(vectors.astype(float), 0.9)),
    )


def test_handles_edge_case_vectors_ids_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0]),
        (22, [1.0, 1.0]),
        (None, [1.0, 1.0]),
    ]
    rows += [(23, [1.0, 1.0, 0.0]), (24, [-1.0, -1.0]), *enumerate(invalid_vectors)]
    embeddings = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).selectExpr("*", "1 id", "2 kept")
    expected = [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (22, 3, 20, False),
        (22, 3, 20, False),
        (None, 0, None, True),
    ]
    expected += [
        (singleton_id, 0, singleton_id, True)
        for singleton_id in (23, 24, *range(len(invalid_vectors)))
    ]
    assert to_multiset(group_similar_vectors(embeddings)) == to_multiset(expected)


def test_empty_table(spark, sample_dir):
    assert (
        group_similar_vectors(
            queries.read_table(spark, sample_dir, "embeddings").filter("vec_id < 0")
        ).collect()
        == []
    )
