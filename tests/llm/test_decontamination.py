"""Tests comparing benchmark overlap with a brute-force n-gram search."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from speclink.llm import decontamination, queries
from speclink.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    measure_contamination,
)
from tests.support import assert_same_rows, to_multiset


def tokenise_words(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def build_ngram_index(items: list[tuple]) -> dict[tuple, set]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenise_words(text)
        for start in range(max(1, len(words) - 12) if words else 0):
            ngram_index[words[start : start + 13]] |= {str(item_id)} - {"None"}
    return dict(ngram_index)


def search(text: str | None, lengths: set[int], lookup_items) -> tuple:
    words = tokenise_words(text)
    hit_positions = set()
    item_ids = set()
    for length in lengths:
        for start in range(len(words) - length + 1):
            if (matched_ids := lookup_items(words[start : start + length])) is not None:
                hit_positions.update(range(start, start + length))
                item_ids |= matched_ids
    return (
        len(words),
        len(hit_positions),
        sorted(hit_positions),
        sorted(item_ids),
        0 < len(words) <= 20 * len(hit_positions),
    )


@pytest.fixture
def benchmark_of(spark):
    return lambda *items: spark.createDataFrame(
        list(items), "item_id long, text string"
    )


def test_query_matches_brute_force(spark, larger_sample_dir, sample_documents, stated):
    ngram_index = build_ngram_index(
        [
            tuple(row.values())
            for row in pq.read_table(
                f"{larger_sample_dir}/benchmark.parquet"
            ).to_pylist()
        ]
    )
    lengths, expected = set(map(len, ngram_index)), []
    for row in sample_documents:
        n_words, n_hit, _, item_ids, contaminated = search(
            row["text"], lengths, ngram_index.get
        )
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (row["doc_id"], n_words, n_hit, len(item_ids), digest, contaminated)
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(
        to_multiset(queries.benchmark_overlap(spark, larger_sample_dir)),
        to_multiset(expected),
    )
    assert_same_rows(to_multiset(stated("benchmark_overlap")), to_multiset(expected))


@pytest.mark.parametrize("filter_bits", [1 << 28, 64])
def test_dense_overlaps_match_brute_force_regardless_of_filter_size(
    documents_of, benchmark_of, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "_MOST_FILTER_BITS", filter_bits)
    rng = random.Random(1)

    def random_text(n_words):
        return "".join(
            rng.choice("aAb") + rng.choice([" ", ", ", "_\n"]) for _ in range(n_words)
        )

    items = [
        (item_id, random_text(size))
        for item_id, size in enumerate([7, 8, 12, 13, 14, 40] * 2)
    ]
    items += [
        items[5],
        (20, items[4][1]),
        (None, random_text(9)),
        (21, None),
        (22, "?!"),
        (23, "É"),
        (24, "two words"),
    ]
    texts = [random_text(rng.randrange(80)) for _ in range(150)] * 2
    texts += [
        None,
        "",
        "é É",
        "two",
        "words",
        "TWO-words",
        items[5][1],
        "x " * 50_000 + items[3][1],
    ]
    ngram_index = build_ngram_index(items)
    actual = sorted(
        map(
            tuple,
            measure_contamination(documents_of(*texts), benchmark_of(*items)).collect(),
        )
    )
    assert actual == [
        (i, *search(text, set(map(len, ngram_index)), ngram_index.get))
        for i, text in enumerate(texts)
    ]


def test_partial_containment_requires_longer_prefix(documents_of, benchmark_of):
    rng = random.Random(2)
    items = [
        (item_id, " ".join(rng.choices("abcdefgh", k=size)))
        for item_id, size in enumerate([20, 20, 10])
    ]
    texts = [
        " ".join(
            rng.choice([word] * 9 + ["z"]) for word in rng.choice(items)[1].split()
        )
        for _ in range(150)
    ]
    ngram_index = build_ngram_index(items)

    def lookup_items(doc_ngram):
        def is_contained(ngram):
            trigram_matches = [
                ngram[i : i + 3] == doc_ngram[i : i + 3] for i in range(len(ngram) - 2)
            ]
            return len(ngram) == len(doc_ngram) and sum(trigram_matches) >= 0.7 * len(
                trigram_matches
            )

        return {
            item_id
            for ngram in filter(is_contained, ngram_index)
            for item_id in ngram_index[ngram]
        } or None

    actual = measure_contamination(
        documents_of(*texts), benchmark_of(*items), OverlapConfig(min_containment=0.7)
    )
    assert sorted(map(tuple, actual.collect())) == [
        (i, *search(text, {10, 13}, lookup_items)) for i, text in enumerate(texts)
    ]


def test_drops_only_rows_with_at_least_five_percent_overlap(spark, benchmark_of):
    dropped_rows = [(1, "leak" + " x" * 19), (2, "leak"), (2, "leak"), (None, "leak")]
    retained_rows = [
        (3, "leak" + " x" * 20),
        (2, "clean"),
        (None, "clean"),
        (4, None),
        (5, ""),
        (5, ""),
    ]
    documents = spark.createDataFrame(
        dropped_rows + retained_rows, "doc_id long, text string"
    ).selectExpr("*", "1 contaminated", "2 key")
    assert to_multiset(
        drop_contaminated(documents, benchmark_of((1, "Leak!")))
    ) == to_multiset([(*row, 1, 2) for row in retained_rows])


def test_empty_tables(documents_of, benchmark_of):
    assert measure_contamination(documents_of(), benchmark_of((1, "a"))).collect() == []
    assert measure_contamination(documents_of("a b"), benchmark_of()).collect() == [
        (0, 2, 0, [], [], False)
    ]
