"""Normalize names, medical record numbers (MRNs) and record ids for record linkage.

All functions expect trimmed lower-case text. If cleaning removes every character, the result is empty, not null.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace

from speclink.functions.text import (
    apply_replacements,
    replace_prefix,
    trim_white_space,
    parse_bigint,
)

# Two-part surnames that are often typed as one word.
SURNAME_SPELLINGS = {"chair": "c hair", "cbearing": "c bearing", "stclair": "st clair"}

# Masks, labels and padding that submitters prepend to an MRN, in the order they occur.
REQUEST_MRN_PREFIXES = ("xxx-xx-", "xx+", "mrn: ", "0+")
LAB_MRN_PREFIXES = ("xx+", "mrn ", "0+")

# Maps each registry id prefix to the digits that encode it in a numeric record id.
RECORD_PREFIXES = {"wy": "500000", "wmci": "100000"}
ORDER_PREFIX = "oidwy"


def unpunctuate(text: Column | str) -> Column:
    """Replace punctuation (but not symbols) with spaces, then double spaces with single spaces in one pass."""
    return replace(regexp_replace(text, r"\p{P}", " "), lit("  "), lit(" "))


def surname(
    text: Column | str, spellings: Mapping[str, str] = SURNAME_SPELLINGS
) -> Column:
    """Normalize a registry or lab last name, splitting known concatenated surnames."""
    return unpunctuate(replace_prefix(text, spellings))


def _strip_prefixes(text: Column | str, prefixes: tuple[str, ...]) -> Column:
    return regexp_replace(
        text, "^" + "".join(f"(?:{prefix})?" for prefix in prefixes), ""
    )


def request_mrn(text: Column | str) -> Column:
    """Normalize a registry MRN, stripping prefixes before removing punctuation."""
    return unpunctuate(_strip_prefixes(text, REQUEST_MRN_PREFIXES))


def lab_mrn(text: Column | str) -> Column:
    """Normalize a lab MRN, stripping prefixes after removing punctuation."""
    return _strip_prefixes(unpunctuate(text), LAB_MRN_PREFIXES)


def portal_mrn(text: Column | str) -> Column:
    """Normalize a portal MRN with the lab rules, then trim whitespace."""
    return trim_white_space(lab_mrn(text))


def portal_name(text: Column | str) -> Column:
    """Normalize a portal first or last name."""
    return trim_white_space(unpunctuate(text))


# Normalization functions by source and identity field.
CLEANERS = {
    "request": {"mrn": request_mrn, "last_name": surname, "first_name": unpunctuate},
    "lab": {"mrn": lab_mrn, "last_name": surname, "first_name": unpunctuate},
    "portal": {"mrn": portal_mrn, "last_name": portal_name, "first_name": portal_name},
}


def clean_identity_fields(source: str) -> dict[str, Column]:
    """Return expressions that normalize the source's identity columns, for use with ``withColumns``."""
    return {field: clean(field) for field, clean in CLEANERS[source].items()}


def record_number(
    text: Column | str, prefixes: Mapping[str, str] = RECORD_PREFIXES
) -> Column:
    """Parse a registry id as a number (``wy12`` becomes 50000012), or return null if it is malformed."""
    return parse_bigint(
        apply_replacements(
            text, {f"^{prefix}": digits for prefix, digits in prefixes.items()}
        )
    )


def format_record_id(
    record_id: Column, prefixes: Mapping[str, str] = RECORD_PREFIXES
) -> Column:
    """Format a numeric record id for display (50000012 becomes ``wy12``)."""
    return replace_prefix(
        record_id.cast("string"),
        {digits: prefix for prefix, digits in prefixes.items()},
    )


def order_number(text: Column | str) -> Column:
    """Parse a portal id as a number in the registry's id space, or return null if it is malformed."""
    return parse_bigint(regexp_replace(text, f"^{ORDER_PREFIX}", ""))


def is_valid_mrn(mrn: Column) -> Column:
    """Check whether a normalized MRN can identify a patient; placeholders contain no non-zero digit."""
    return mrn.rlike("[1-9]")
