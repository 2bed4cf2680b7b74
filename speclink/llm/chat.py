"""Format reply tree paths as training texts with a loss mask, and parse those texts back into turns."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    length,
    lit,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from speclink.llm.batches import apply_arrow_udf, sanitize_text
from speclink.llm.reply_trees import select_best_paths

_BRANCH_COLUMNS = ["tree_id", "leaf_id", "branch_rank", "branch_score", "n_turns"]


@dataclass(frozen=True)
class ChatTemplate:
    r"""Template that renders each turn as opener, role, newline, text, closer and newline.

    In roles and texts, a backslash is escaped as ``\0``, the opener as ``\1`` and the closer as ``\2``. In roles,
    a newline is also escaped as ``\3``. The escaping is reversible and prevents a text from injecting a turn.
    """

    opener: str = "### "
    closer: str = "</turn>"
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch(r"[^\d\\\n][^\\\n]*", marker)
            for marker in (self.opener, self.closer)
        ):
            raise ValueError(
                "A marker must not be empty, begin with a digit, or hold a backslash or line break"
            )
        prefixes = tuple(self.closer[:size] for size in range(1, len(self.closer)))
        if (
            self.closer in self.opener
            or self.opener.endswith(prefixes)
            or self.closer.endswith(prefixes)
        ):
            raise ValueError("The closer must not overlap with itself or the opener")

    def _codes(self, in_role: bool) -> list[tuple[Column, Column]]:
        controls = ["\\", self.opener, self.closer] + ["\n"] * in_role
        return [
            (lit(control), lit(f"\\{index}")) for index, control in enumerate(controls)
        ]

    def escape(self, text: Column, in_role: bool = False) -> Column:
        """Replace control strings with their escape sequences."""
        for control, escaped in self._codes(in_role):
            text = replace(text, control, escaped)
        return text

    def unescape(self, text: Column, in_role: bool = False) -> Column:
        """Restore the control strings replaced by ``escape``."""
        for control, escaped in reversed(self._codes(in_role)):
            text = replace(text, escaped, control)
        return text

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of turns, each with ``role`` and ``text``."""

        def parse_turn(turn: Column) -> Column:
            parts = split(substr(turn, lit(len(self.opener) + 1)), "\n", 2)
            return struct(
                self.unescape(parts[0], in_role=True).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return transform(
            array_remove(split(formatted, f"\\Q{self.closer}\\E\n"), ""), parse_turn
        )

    def read_trained_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract the unescaped text in the loss spans. Spark's ``substring`` would rescan from the start per span."""

        def extract_spans(texts: pa.Array, masks: pa.Array) -> pa.Array:
            rows = (
                (text.as_py() or "", mask.as_py() or [])
                for text, mask in zip(texts, masks)
            )
            return pa.array(
                (
                    "".join(text[s["start"] : s["end"]] for s in mask)
                    for text, mask in rows
                ),
                pa.string(),
            )

        return self.unescape(
            apply_arrow_udf(extract_spans, "string", formatted, loss_spans)
        )


def format_conversations(
    messages: DataFrame, template: ChatTemplate = ChatTemplate(), per_tree: int = 1
) -> DataFrame:
    """Return one row per ``select_best_paths`` branch, with its branch columns, ``formatted`` and ``loss_spans``.

    The spans cover the text of each turn of a trained role, as zero-based code point offsets with an exclusive ``end``.
    Null roles and texts are treated as empty. Only a branch must fit in task memory, as it becomes a single value.
    """
    turns = select_best_paths(messages, per_tree).select(
        *_BRANCH_COLUMNS,
        "position",
        sanitize_text("role").isin(*template.trained_roles).alias("trained"),
        concat(
            lit(template.opener),
            template.escape(sanitize_text("role"), in_role=True),
            lit("\n"),
        ).alias("head"),
        template.escape(sanitize_text("text")).alias("body"),
    )
    suffix = f"{template.closer}\n"
    rendered = concat("head", "body", lit(suffix))
    body_end = F.sum(length(rendered)).over(
        Window.partitionBy("tree_id", "leaf_id").orderBy("position")
    ) - len(suffix)
    span = when(
        col("trained"), struct((col("end") - length("body")).alias("start"), "end")
    )
    sorted_turns = sort_array(
        collect_list(struct("position", rendered.alias("written"), span.alias("span")))
    )
    return (
        turns.withColumn("end", body_end)
        .groupBy(*_BRANCH_COLUMNS)
        .agg(sorted_turns.alias("turns"))
        .selectExpr(
            *_BRANCH_COLUMNS,
            "array_join(turns.written, '') AS formatted",
            "array_compact(turns.span) AS loss_spans",
        )
    )


def audit_conversations(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations, and return sizes and SHA-256 digests for validation against the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss spans.
    """
    formatted = col("formatted")
    parsed = conversations.select(
        "tree_id",
        "leaf_id",
        template.read_turns(formatted).alias("turns"),
        template.read_trained_text(formatted, col("loss_spans")).alias("trained"),
        length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "tree_id",
        "leaf_id",
        F.size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
