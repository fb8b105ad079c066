"""Calendar arithmetic on ``timestamp_ntz`` values, which the library always interprets as UTC."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.arguments import ColumnLike, as_column

FIXED_UNITS = {
    "microsecond": timedelta(microseconds=1),
    "millisecond": timedelta(milliseconds=1),
    "second": timedelta(seconds=1),
    "minute": timedelta(minutes=1),
    "hour": timedelta(hours=1),
    "day": timedelta(days=1),
    "week": timedelta(weeks=1),
}
MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def as_datetime(value: date) -> datetime:
    """Convert a date or datetime to a naive UTC datetime. Dates map to midnight."""
    if not isinstance(value, datetime):
        return datetime.combine(value, time.min)
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


def normalize_time_unit(datepart: str) -> str:
    """Lowercase ``datepart`` and validate that it is a supported time unit."""
    unit = datepart.lower()
    if unit not in FIXED_UNITS and unit not in MONTHS_PER_UNIT:
        raise ValueError(
            f"datepart must be one of {[*FIXED_UNITS, *MONTHS_PER_UNIT]}, got {datepart!r}"
        )
    return unit


def add_units(timestamp: ColumnLike, datepart: str, count: ColumnLike) -> Column:
    """Add ``count`` units to a date or timestamp, returning ``timestamp_ntz``.

    If the day does not exist in the target month, it is clamped to the last day of that month.
    """
    return F.timestamp_add(
        normalize_time_unit(datepart),
        as_column(count),
        as_column(timestamp).cast("timestamp_ntz"),
    )


def boundaries_between(start: date, end: date, datepart: str) -> int:
    """Count the ``datepart`` boundaries between ``start`` (exclusive) and ``end`` (inclusive).

    31 January to 1 March crosses two month boundaries, though only one full month elapses.
    Weeks start on Monday.
    """
    unit = normalize_time_unit(datepart)

    def get_period_index(timestamp: datetime) -> int:
        if unit in MONTHS_PER_UNIT:
            return (timestamp.year * 12 + timestamp.month - 1) // MONTHS_PER_UNIT[unit]
        return (timestamp - datetime.min) // FIXED_UNITS[unit]

    return get_period_index(as_datetime(end)) - get_period_index(as_datetime(start))
