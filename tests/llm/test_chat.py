"""Tests for reply trees and chat formatting. All chat turns are synthetic."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql.functions import col

from speclink.llm.chat import ChatTemplate, format_conversations
from speclink.llm.reply_trees import to_reply_chains, select_best_paths
from tests.support import assert_same_rows, to_multiset

MESSAGE_SCHEMA = "tree_id long, message_id string, parent_id string, score double, role string, text string"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def test_best_paths_match_exhaustive_traversal(spark):
    rng, rows, expected = random.Random(1), [], []
    for tree, (size, lookback) in enumerate(
        [(1, 1), (17, 1), (40, 3), (400, 400), (16, 1)]
    ):
        paths, scores = {"0": ["0"]}, {
            str(node): float(rng.randrange(-1, 2)) for node in range(size)
        }
        for node in range(1, size):
            paths[str(node)] = [
                *paths[str(rng.randrange(max(0, node - lookback), node))],
                str(node),
            ]
        rows += [
            (tree, node, [None, *path][-2], scores[node], "user", f"text {node}")
            for node, path in paths.items()
        ]
        internal_nodes = {node for path in paths.values() for node in path[:-1]}
        branches = sorted(
            (-sum(map(scores.get, paths[leaf])), -len(paths[leaf]), leaf)
            for leaf in paths.keys() - internal_nodes
        )
        for rank, (cost, _, leaf) in enumerate(branches[:3], 1):
            expected += [
                (tree, leaf, rank, -cost, pos, f"text {node}")
                for pos, node in enumerate(paths[leaf])
            ]
    actual = select_best_paths(spark.createDataFrame(rows, MESSAGE_SCHEMA), per_tree=3)
    assert_same_rows(
        to_multiset(
            actual.select(
                "tree_id", "leaf_id", "branch_rank", "branch_score", "position", "text"
            )
        ),
        to_multiset(expected),
    )


def test_handles_orphans_cycles_duplicates_nulls_and_column_collisions(spark):
    rows = [
        (1, "a", "gone", None, "user", "orphan"),
        *[(1, "b", "a", math.nan, "assistant", None)] * 2,
        (2, "a", "a", 1.0, None, "own parent"),
        *[
            (3, node, parent, 1.0, "user", "cycle")
            for node, parent in ("ab", "bc", "ca", "da")
        ],
        (None, "a", None, 1.0, "user", "no tree"),
        (4, None, None, 1.0, "user", "no id"),
    ]
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA).selectExpr(
        "*", "1 position", "2 above", "3 formatted"
    )
    assert sorted(
        format_conversations(messages)
        .select("tree_id", "branch_score", "formatted", "loss_spans")
        .collect()
    ) == [
        (1, 0.0, "### user\norphan</turn>\n### assistant\n</turn>\n", [(37, 37)]),
        (2, 1.0, "### \nown parent</turn>\n", []),
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_end|>")]
)
def test_arbitrary_roles_and_texts_round_trip(spark, template):
    rng = random.Random(2)
    parts = ["\\", "0", "1", "3", "\n", "#", "<", "\U0001f600", "\ufeff"]
    parts += [template.opener, template.closer, template.closer[:-1]]

    def random_text():
        return "".join(rng.choices(parts, k=rng.randrange(8)))

    turns = {
        tree: [
            (rng.choice(["assistant", random_text()]), random_text())
            for _ in range(rng.randrange(1, 5))
        ]
        for tree in range(300)
    }
    turns[300] = [("user", "long " * 300_000), ("assistant", template.closer * 100_000)]
    rows = [
        (tree, pos, *turn)
        for tree, tree_turns in turns.items()
        for pos, turn in enumerate(tree_turns)
    ]
    formatted = col("formatted")
    conversations = format_conversations(
        to_reply_chains(spark.createDataFrame(rows, TURN_SCHEMA)), template
    )
    parsed_cols = template.read_turns(formatted), template.read_trained_text(
        formatted, col("loss_spans")
    )
    actual = conversations.select("tree_id", formatted, *parsed_cols).collect()
    assert len(actual) == len(turns)
    for tree, rendered, parsed_turns, loss_text in actual:
        assert parsed_turns == turns[tree]
        assert loss_text == "".join(
            text for role, text in turns[tree] if role == "assistant"
        )
        assert (
            rendered.count(template.opener)
            == rendered.count(template.closer)
            == len(turns[tree])
        )


def test_reply_chains_keep_rows_with_duplicate_or_null_turn_numbers(spark):
    rows = [
        (1, None, "user", "d"),
        (1, 5, "user", "c"),
        (1, 5, "user", "b"),
        (1, 5, "user", "b"),
        (1, -1, None, "a"),
    ]
    chain = to_reply_chains(spark.createDataFrame(rows, TURN_SCHEMA)).select(
        "message_id", "parent_id", "text"
    )
    assert sorted(chain.collect()) == [
        (1, None, "a"),
        (2, 1, "b"),
        (3, 2, "b"),
        (4, 3, "c"),
        (5, 4, "d"),
    ]


def test_empty_table(spark):
    assert (
        format_conversations(spark.createDataFrame([], MESSAGE_SCHEMA)).collect() == []
    )


@pytest.mark.parametrize(
    "opener, closer",
    [("", "</t>"), ("1>", "</t>"), ("<t>", "\\"), ("<t>", "##"), ("t<", "</t>")],
)
def test_rejects_ambiguous_delimiters(opener, closer):
    with pytest.raises(ValueError):
        ChatTemplate(opener, closer)
