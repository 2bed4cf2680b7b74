"""Helpers for dates and timezone-naive timestamps. None depends on the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, substring_index

from speclink.functions.text import extract_and_cast

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"


def exact_date(text: Column | str) -> Column:
    """Parse the entire string as a yyyy-MM-dd date, or return null if it is invalid."""
    return extract_and_cast(text, rf"^{_DATE_PATTERN}\z", "date")


def leading_date(text: Column | str) -> Column:
    """Parse a leading yyyy-MM-dd date followed by a space or the end of the string, or return null."""
    return extract_and_cast(text, rf"^{_DATE_PATTERN}(?= |\z)", "date")


def exact_timestamp(text: Column | str) -> Column:
    """Parse the entire string as a yyyy-MM-dd HH:mm:ss timestamp, or return null if it is invalid."""
    return extract_and_cast(
        text, rf"^{_DATE_PATTERN} {_TIME_PATTERN}\z", "timestamp_ntz"
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. A plain ``lit`` would convert the value using the system time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def format_timestamp(timestamp: Column) -> Column:
    """Format a timezone-naive timestamp as yyyy-MM-dd HH:mm:ss.

    ``date_format`` would shift timestamps that fall in the session time zone's daylight-saving gap.
    """
    return substring_index(timestamp.cast("string"), ".", 1)


def days_before(reference_date: date, days: int) -> date:
    """Subtract the given number of days from ``reference_date``."""
    return reference_date - timedelta(days=days)


def lookback_range(reference_date: date, days: int) -> tuple[date, date]:
    """Return the inclusive bounds of a window of ``days`` days ending the day before ``reference_date``."""
    if days < 1:
        raise ValueError(f"A span must have at least one day, not {days}")
    return days_before(reference_date, days), days_before(reference_date, 1)


def in_lookback_range(column: str, reference_date: date, days: int) -> Column:
    """Check whether the column falls within the ``lookback_range`` of ``reference_date``."""
    return col(column).between(*lookback_range(reference_date, days))
