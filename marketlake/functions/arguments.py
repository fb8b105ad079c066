"""Helpers for converting function arguments to columns.

Wherever the library takes a column, it accepts a ``Column``, a string with a column name or SQL
expression, or a plain Python value.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str | int | float | Decimal | date | None
Columns = Column | str | Sequence[Column | str]

_SORT_SUFFIX = re.compile(
    r"(.+?)(?:\s+(asc|desc))?(?:\s+nulls\s+(first|last))?\s*", re.IGNORECASE | re.DOTALL
)


def literal(value: object) -> Column:
    """Create a literal column. A ``datetime`` becomes a UTC ``timestamp_ntz`` regardless of the session time zone."""
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")
    if isinstance(value, date):
        return F.expr(f"DATE '{value.isoformat()}'")
    return F.lit(value)


def as_column(value: ColumnLike) -> Column:
    """Convert a value to a ``Column``, treating strings as SQL expressions and other Python values as literals."""
    if isinstance(value, Column):
        return value
    return F.expr(value) if isinstance(value, str) else literal(value)


def as_list(columns: Columns | None) -> list[Column | str]:
    """Normalize a single column, a sequence of columns or ``None`` to a list."""
    if columns is None:
        return []
    return [columns] if isinstance(columns, (str, Column)) else list(columns)


def as_columns(columns: Columns | None) -> list[Column]:
    """Convert a single column, a sequence of columns or ``None`` to a list of ``Column`` objects."""
    return [as_column(column) for column in as_list(columns)]


def split_sort_order(order: str) -> tuple[str, str]:
    """Parse a sort order such as ``"price desc"`` into its expression and ``Column`` sort method name.

    Nulls sort as the largest value unless ``nulls first`` or ``nulls last`` is specified.
    """
    expression, direction, null_order = _SORT_SUFFIX.fullmatch(order).groups()
    direction = (direction or "asc").lower()
    null_order = (null_order or ("last" if direction == "asc" else "first")).lower()
    return expression, f"{direction}_nulls_{null_order}"


def as_sort_orders(orders: Columns | None) -> list[Column]:
    """Convert strings such as ``"synced_at desc nulls last"`` to sort expressions; columns pass through unchanged."""
    columns = []
    for order in as_list(orders):
        if isinstance(order, str):
            expression, method = split_sort_order(order)
            order = getattr(F.expr(expression), method)()
        columns.append(order)
    return columns


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression, such as a parser call, so that it is evaluated once per row.

    Spark inlines ordinary expressions into every downstream filter that uses them, but never inlines a generator.
    Use at most one such column per ``select`` or ``withColumn``.
    """
    return F.explode(F.array(value))
