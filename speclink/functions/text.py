"""Column expressions for strings.

Patterns end in ``\\z`` rather than ``$``, which in Java also matches before a final line break.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    create_map,
    lit,
    overlay,
    regexp_replace,
    regexp_substr,
    startswith,
    try_element_at,
    when,
)


def trim_blanks(text: Column | str) -> Column:
    """Remove spaces and tabs from both ends."""
    return btrim(text, lit(" \t"))


def trim_white_space(text: Column | str) -> Column:
    """Remove spaces, tabs and line breaks from both ends."""
    return btrim(text, lit(" \t\r\n"))


def apply_replacements(text: Column | str, replacements: Mapping[str, str]) -> Column:
    """Apply regex replacements in order, each to the result of the previous one.

    Plain words use literal replacement, which is several times faster than a regex.
    """
    result = col(text) if isinstance(text, str) else text
    for pattern, replacement in replacements.items():
        replace = (
            F.replace
            if re.fullmatch(r"[\w -]+", pattern + replacement)
            else regexp_replace
        )
        result = replace(result, lit(pattern), lit(replacement))
    return result


def replace_prefix(text: Column | str, replacements: Mapping[str, str]) -> Column:
    """Replace the first matching literal prefix, if any."""
    candidates = (
        when(
            startswith(text, lit(prefix)),
            overlay(text, lit(replacement), 1, len(prefix)),
        )
        for prefix, replacement in replacements.items()
    )
    return coalesce(*candidates, text)


def lookup_value(key: Column | str, table: Mapping) -> Column:
    """Look up the key in a small static mapping, returning null if it is missing."""
    lookup_map = create_map(*map(lit, chain.from_iterable(table.items())))
    return try_element_at(lookup_map, key)


def position_in(value: Column | str, ordered_values: Sequence[str]) -> Column:
    """Return the 1-based position of the value in ``ordered_values``, or null if it isn't listed."""
    return lookup_value(
        value, {item: position for position, item in enumerate(ordered_values, start=1)}
    )


def extract_and_cast(text: Column | str, pattern: str, data_type: str) -> Column:
    """Cast the first regex match to ``data_type``, returning null if there is no match or the cast fails."""
    return regexp_substr(text, lit(pattern)).try_cast(data_type)


def parse_bigint(text: Column | str) -> Column:
    """Parse a digits-only string as a bigint, returning null for other input or on overflow."""
    return extract_and_cast(text, r"^[0-9]+\z", "bigint")


def snake_case(text: Column | str) -> Column:
    """Convert lower-case text to a column name of letters, digits and single inner underscores."""
    return apply_replacements(
        text, {"[^a-z0-9]+": "_", r"^_|_\z": "", "^(?![a-z])": "x"}
    )
