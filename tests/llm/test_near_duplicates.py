"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from speclink.llm import near_duplicates, queries
from speclink.llm.minhash import MinHash
from speclink.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.graphs import label_components
from tests.support import assert_same_rows, to_multiset


def brute_force_near_duplicates(
    texts: dict[int, str | None], shingle_size: int
) -> list[tuple]:
    def extract_shingles(text):
        tokens = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        return {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(1, len(tokens) - shingle_size + 1))
        } - {()}

    shingles = {doc_id: extract_shingles(text) for doc_id, text in texts.items()}

    def is_similar(a, b):
        overlap = 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)) and len(a & b)
        return overlap and 100 * overlap >= 80 * (len(a) + len(b) - overlap)

    roots = label_components(
        shingles,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if is_similar(shingles[a], shingles[b])
        ],
    )
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def words(start: int, end: int) -> str:
    return " ".join(f"w{i}" for i in range(start, end))


def test_query_matches_brute_force(spark, larger_sample_dir, sample_documents, stated):
    expected = brute_force_near_duplicates(
        {row["doc_id"]: row["text"] for row in sample_documents}, 2
    )
    assert_same_rows(
        to_multiset(queries.near_duplicate_groups(spark, larger_sample_dir)),
        to_multiset(expected),
    )
    assert_same_rows(
        to_multiset(stated("near_duplicate_groups")), to_multiset(expected)
    )


@pytest.mark.parametrize("crowd_blocks", [16, 2], ids=["tiled", "regrouped"])
def test_oversized_buckets_preserve_matches_near_threshold(
    documents_of, monkeypatch, crowd_blocks
):
    monkeypatch.setattr(near_duplicates, "_CROWD_BLOCKS", crowd_blocks)
    rng = random.Random(1)
    texts = [None, "", " \t\n", "One", "one ", "É", "é", "a b a b a", "b a b"]
    texts += [
        words(0, 11),
        words(0, 9),
        words(20, 120),
        words(20, 100),
    ]  # Pairs exactly at and just below the threshold
    texts += [words(1000 + 9 * step, 1100 + 9 * step) for step in range(12)]
    texts += [
        words(10**5, 2 * 10**5),
        words(10**5, 19 * 10**4),
        words(10**5, 15 * 10**4) + " " + words(0, 50_000),
    ]
    for _ in range(120):
        mutated_positions = set(rng.sample(range(1500), rng.randrange(36, 56)))
        texts.append(
            " ".join(
                f"x{rng.random()}" if pos in mutated_positions else f"t{pos}"
                for pos in range(1500)
            )
        )
    rng.shuffle(texts)
    actual = group_near_duplicates(
        documents_of(*texts), MinHash(shingle_words=2), block_size=16
    )
    assert_same_rows(
        to_multiset(actual),
        to_multiset(brute_force_near_duplicates(dict(enumerate(texts)), 2)),
    )


def test_candidate_count_is_linear_for_large_duplicate_groups(
    documents_of, monkeypatch
):
    original_confirm = near_duplicates._confirm
    candidate_counts = []

    def confirm_spy(candidates, *args):
        candidate_counts.append(candidates.select("a", "b").distinct().count())
        return original_confirm(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    texts = [f"{words(0, 100)} own{i}" for i in range(2000)] + [words(200, 300)] * 2000
    assert to_multiset(
        group_near_duplicates(documents_of(*texts)).select("component_id")
    ) == {(0,): 2000, (2000,): 2000}
    assert sum(candidate_counts) < 4 * 2000


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(
    documents_of, monkeypatch
):
    original_into_tiles = near_duplicates.into_tiles
    tiled_row_counts = []

    def into_tiles_spy(*args):
        tiled_row_counts.append(original_into_tiles(*args).count())
        return original_into_tiles(*args)

    monkeypatch.setattr(near_duplicates, "into_tiles", into_tiles_spy)
    texts = [f"{words(0, 85)} {words(100 * i, 100 * i + 15)}" for i in range(1, 3001)]
    actual = group_near_duplicates(
        documents_of(*texts, texts[-1] + " more"), block_size=4
    )
    assert actual.filter("NOT kept").select("doc_id", "component_id").collect() == [
        (3000, 2999)
    ]
    assert sum(tiled_row_counts) < 40 * len(texts)


def test_keeps_one_row_per_group_with_edge_case_ids_and_column_collisions(spark):
    text = words(0, 100)
    similar = words(0, 98)
    unrelated = words(500, 600)
    rows = [
        (2, text),
        (2, text),
        (3, similar),
        (3, similar),
        (None, text),
        (None, text),
        (5, None),
        (6, None),
        (7, unrelated),
    ]
    colliding_exprs = [
        "*",
        "1 AS id",
        "2 AS kept",
        "3 AS surplus_id",
        "map('a', 4) AS row",
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        *colliding_exprs
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert to_multiset(deduplicated.drop("row")) == to_multiset(
        [(*row, 1, 2, 3) for row in rows[:1] + rows[4:]]
    )


def test_empty_table(documents_of):
    assert drop_near_duplicates(documents_of()).collect() == []


def test_signature_agreement_approximates_jaccard_similarity():
    minhash = MinHash(shingle_words=1)
    texts = [
        words(start + shift, start + shift + 90)
        for start in range(0, 200_000, 100)
        for shift in (0, 10)
    ]
    sketches = minhash.sketch(pa.array(texts)).to_pylist()
    for field, expected in {
        "signature": 0.8,
        "buckets": 0.8**minhash.band_size,
    }.items():
        values = np.array([list(sketch[field]) for sketch in sketches])
        matches = values[::2] == values[1::2]
        assert matches.mean() == pytest.approx(expected, abs=0.01)
        assert matches.sum(axis=1).min() >= (
            minhash.min_agreement if field == "signature" else 1
        )
