"""Date and time expressions for ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from __future__ import annotations

FIRST_YEAR = 2022


def month_number(timestamp: str) -> str:
    """Return the timestamp's month index, where January of ``FIRST_YEAR`` is 1."""
    return f"((year({timestamp}) - {FIRST_YEAR}) * 12 + month({timestamp}))"


def week_start(timestamp: str) -> str:
    """Return the date of the Monday on or before the timestamp."""
    return f"trunc(CAST({timestamp} AS DATE), 'week')"


def minute_of_day(timestamp: str) -> str:
    """Return the number of whole minutes since midnight."""
    return f"(hour({timestamp}) * 60 + minute({timestamp}))"
