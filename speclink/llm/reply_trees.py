"""Select the best root-to-leaf paths in reply trees using pointer-jumping self-joins.

The upward pass repeatedly merges each message's path segment with that of the ancestor it points to, until every
leaf has its branch length and score. The expansion pass reuses the jump tables to list the messages of the selected
branches. A tree of depth d takes about 2 log d joins, which carry no text and never collect a tree into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number

from speclink.llm.skew import salted_lookup_join
from speclink.operators.checkpoints import materialize
from speclink.operators.grouping import asc_nulls_last, first_per_key
from speclink.operators.joins import union_by_name

_MESSAGE_KEYS = ["tree_id", "message_id"]


def _double_path_segments(unresolved: DataFrame, segments: DataFrame) -> DataFrame:
    """Extend each segment with that of its ancestor ``above``. If the ancestor is missing, the path is complete."""
    ancestors = segments.selectExpr(
        "tree_id", "message_id AS above", "struct(above, length, score) AS upper"
    )
    return salted_lookup_join(
        unresolved, ancestors, ["tree_id", "above"], "message_id", "left"
    ).selectExpr(
        *_MESSAGE_KEYS,
        "upper.above AS above",
        "length + ifnull(upper.length, 0) AS length",
        "score + ifnull(upper.score, 0) AS score",
    )


def _resolve_root_paths(segments: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return path totals for every message that reaches a root, and a jump table of 2^k-th ancestors for each k.

    If an iteration resolves no new paths, only cycles and their descendants remain, so the loop stops.
    """
    resolved = []
    jump_tables = []
    previous_count = None
    while True:
        resolved.append(segments.filter("above IS NULL"))
        unresolved = segments.filter("above IS NOT NULL")
        unresolved_count = unresolved.count()
        if unresolved_count in (0, previous_count):
            return union_by_name(*resolved), jump_tables
        jump_tables.append(unresolved.select(*_MESSAGE_KEYS, "above"))
        segments = materialize(
            _double_path_segments(unresolved, union_by_name(*resolved, unresolved))
        )
        previous_count = unresolved_count


def _expand_branches(branches: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand each branch to one row per message. Each distance from the leaf is a unique sum of distinct jumps."""
    parts = [
        branches.withColumns(
            {"message_id": col("leaf_id"), "position": expr("n_turns - 1")}
        )
    ]
    for power, jump_table in reversed(list(enumerate(jump_tables))):
        joined = (
            union_by_name(*parts)
            .filter(col("position") >= 2**power)
            .join(jump_table, _MESSAGE_KEYS)
        )
        ancestors = joined.withColumns(
            {"message_id": col("above"), "position": col("position") - 2**power}
        )
        parts.append(materialize(ancestors.drop("above")))
    return union_by_name(*parts)


def select_best_paths(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """Return the messages on each tree's top ``per_tree`` branches, one row per branch and message.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``score``, ``role`` and ``text``; other columns are
    ignored. A branch is keyed by ``tree_id`` and ``leaf_id`` and has ``n_turns``, a ``branch_score`` (the sum of its
    message scores) and a 1-based ``branch_rank``. Ties go to the longer branch, then to the smaller leaf id.
    ``position`` is the 0-based index of a message from the root.

    Null and NaN scores count as 0. A message whose parent is null, missing or itself is a root. Messages with a null
    tree or message id, and those in or below a cycle, are dropped. Rows with a duplicate id are merged into one
    message, using the smallest parent id, the highest score, and the first role and text in sort order.
    """
    valid_messages = messages.select(
        *_MESSAGE_KEYS, "parent_id", "score", "role", "text"
    ).dropna(subset=_MESSAGE_KEYS)
    nodes = materialize(
        valid_messages.groupBy(*_MESSAGE_KEYS).agg(
            expr("min(nullif(parent_id, message_id)) AS above"),
            expr("1L AS length"),
            expr("ifnull(max(nanvl(double(score), NULL)), 0) AS score"),
        )
    )
    paths, jump_tables = _resolve_root_paths(nodes)

    parents = (
        nodes.filter("above IS NOT NULL")
        .selectExpr("tree_id", "above AS message_id")
        .distinct()
    )
    leaves = paths.join(parents, _MESSAGE_KEYS, "left_anti").selectExpr(
        "tree_id", "message_id AS leaf_id", "length AS n_turns", "score AS branch_score"
    )
    # Spark also applies the rank limit before the shuffle, so even a huge tree sends few branches to one task.
    rank_window = Window.partitionBy("tree_id").orderBy(
        desc("branch_score"), desc("n_turns"), "leaf_id"
    )
    top_branches = leaves.withColumn(
        "branch_rank", row_number().over(rank_window)
    ).filter(col("branch_rank") <= per_tree)

    contents = first_per_key(
        valid_messages.select(*_MESSAGE_KEYS, "role", "text"),
        _MESSAGE_KEYS,
        asc_nulls_last("role", "text"),
    )
    return _expand_branches(materialize(top_branches), jump_tables).join(
        contents, _MESSAGE_KEYS
    )


def to_reply_chains(conversations: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to messages that each reply to the previous one.

    All rows are preserved: rows with the same turn are ordered by role and text, and null turns sort last.
    """
    position = row_number().over(
        Window.partitionBy("conv_id").orderBy(*asc_nulls_last("turn", "role", "text"))
    )
    numbered = conversations.select("conv_id", "role", "text", position.alias("place"))
    return numbered.selectExpr(
        "conv_id AS tree_id",
        "place AS message_id",
        "nullif(place - 1, 0) AS parent_id",
        "0D AS score",
        "role",
        "text",
    )
