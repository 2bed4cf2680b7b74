"""Linkage rules, strongest first. Requests and specimens share no id, so they match on manually entered fields."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    sort_array,
    substring,
    try_element_at,
    when,
)

from speclink.functions.hashing import null_safe_hash

# The fields used to match a request to a specimen.
FIELDS = ("date_collected", "mrn", "birth_date", "last_name", "first_name")

PREFIX_LENGTH = 4
DATE_WINDOW_DAYS = 4

# SQL predicates that compare a request with a specimen. They are null-safe (null matches null),
# except for those that use a plain equals sign.
COMPARISONS = {
    "date": "request.date_collected <=> specimen.date_collected",
    "mrn": "request.mrn <=> specimen.mrn",
    "known mrn": "request.mrn = specimen.mrn",
    "birth": "request.birth_date <=> specimen.birth_date",
    "last name": "request.last_name <=> specimen.last_name",
    "first name": "request.first_name <=> specimen.first_name",
    "swapped names": "request.last_name <=> specimen.first_name AND request.first_name <=> specimen.last_name",
    "last prefix": f"left(request.last_name, {PREFIX_LENGTH}) = left(specimen.last_name, {PREFIX_LENGTH})",
    "first prefix": f"left(request.first_name, {PREFIX_LENGTH}) = left(specimen.first_name, {PREFIX_LENGTH})",
}


@dataclass(frozen=True)
class Rule:
    """A linkage rule with its confidence grade and, for same-day rules, its required comparisons."""

    name: str
    confidence: str
    requires: tuple[str, ...] = ()

    @property
    def flag(self) -> str:
        """Name of the boolean column that indicates whether a pair matches the rule."""
        return "rule_" + self.name.replace(".", "_")

    def is_met(self) -> Column:
        """Return the rule's predicate for joined rows aliased ``request`` and ``specimen``. It is never null."""
        return expr(
            f"coalesce({' AND '.join(COMPARISONS[name] for name in self.requires)}, false)"
        )


PORTAL_RULE = Rule("lwp", "lwp")
SAME_DAY_RULES = (
    Rule("1", "1", ("date", "mrn", "birth", "last name", "first name")),
    Rule("1.1", "1", ("date", "mrn", "birth", "swapped names")),
    Rule("2", "2", ("date", "mrn", "birth", "last name")),
    Rule("3", "3", ("date", "mrn", "birth", "last prefix")),
    Rule("3.1", "3", ("date", "birth", "swapped names")),
    Rule("4", "4", ("date", "known mrn", "last prefix", "first prefix")),
    Rule("5", "5", ("date", "birth", "last name", "first name")),
)
DATE_WINDOW_RULE = Rule("6", "6")
RULES = (PORTAL_RULE, *SAME_DAY_RULES, DATE_WINDOW_RULE)

# Maps each blocking key to the same-day rules that imply it. These rules are evaluated on rows that share the key.
RULES_BY_KEY = {
    "mrn_and_birth": ("2", "3"),
    "birth_and_names": ("1", "1.1", "3.1", "5"),
    "mrn_and_prefixes": ("4",),
}


def blocking_keys(qualifier: str = "") -> dict[str, Column]:
    """Return three blocking keys, such that two rows share one exactly when they match a same-day rule.

    The keys are as selective as the rules, so a high-volume day or a placeholder MRN never produces
    candidates that are later discarded. Keys are hashed; the rules are then evaluated on the actual values.
    A new rule needs a key that it implies and an entry in ``RULES_BY_KEY``.
    """
    date_collected, mrn, birth_date, last_name, first_name = (
        col(qualifier + field) for field in FIELDS
    )
    last_prefix = substring(last_name, 1, PREFIX_LENGTH)
    first_prefix = substring(first_name, 1, PREFIX_LENGTH)
    has_mrn_and_names = mrn.isNotNull() & last_name.isNotNull() & first_name.isNotNull()
    key_parts = {
        "mrn_and_birth": (mrn, birth_date, last_prefix),
        "birth_and_names": (birth_date, sort_array(array(last_name, first_name))),
        "mrn_and_prefixes": (mrn, last_prefix, first_prefix),
    }
    hashed_keys = {
        name: null_safe_hash(lit(name), date_collected, *parts)
        for name, parts in key_parts.items()
    }
    return {
        **hashed_keys,
        "mrn_and_prefixes": when(has_mrn_and_names, hashed_keys["mrn_and_prefixes"]),
    }


def is_row_for_key(key: str, key_index_column: str = "key_no") -> Column:
    """Check whether an exploded row is for ``key``. ``key_index_column`` holds its key's index in ``RULES_BY_KEY``."""
    return col(key_index_column) == list(RULES_BY_KEY).index(key)


def row_blocking_key(alias: str) -> Column:
    """Recompute the blocking key of an exploded row in ``alias``. Applying ``compared_values`` doesn't change it."""
    keys = blocking_keys(f"{alias}.")
    return coalesce(
        *(
            when(is_row_for_key(name, f"{alias}.key_no"), key)
            for name, key in keys.items()
        )
    )


def compared_values() -> dict[str, Column]:
    """Return expressions that truncate or null out fields, keeping only what the rules for the row's key compare."""
    is_names_key = is_row_for_key("birth_and_names")
    is_prefixes_key = is_row_for_key("mrn_and_prefixes")
    last_prefix, first_prefix = (
        substring(name, 1, PREFIX_LENGTH) for name in ("last_name", "first_name")
    )
    return {
        "birth_date": when(~is_prefixes_key, col("birth_date")),
        "last_name": when(is_prefixes_key, last_prefix).otherwise(col("last_name")),
        "first_name": when(is_prefixes_key, first_prefix).when(
            is_names_key, col("first_name")
        ),
    }


def best_rule_rank(rules: Sequence[Rule] = RULES) -> Column:
    """Return the 1-based position in ``RULES`` of the first of the given rules whose flag is set."""
    return expr(
        f"CASE {' '.join(f'WHEN {rule.flag} THEN {RULES.index(rule) + 1}' for rule in rules)} END"
    )


def grade_columns(rank_column: str = "rule_rank") -> dict[str, Column]:
    """Derive the ``best_rule`` and ``merge_confidence`` columns from a rule rank."""
    return {
        "best_rule": try_element_at(lit([rule.name for rule in RULES]), rank_column),
        "merge_confidence": try_element_at(
            lit([rule.confidence for rule in RULES]), rank_column
        ),
    }
