"""Arithmetic expressions that handle nulls and division by zero."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.arguments import ColumnLike, as_column


def safe_add(field_list: Sequence[ColumnLike]) -> Column:
    """Sum the fields, treating nulls as 0."""
    return reduce(operator.add, _coalesce_to_zero(field_list))


def safe_subtract(field_list: Sequence[ColumnLike]) -> Column:
    """Subtract the remaining fields from the first, left to right, treating nulls as 0."""
    return reduce(operator.sub, _coalesce_to_zero(field_list))


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide ``numerator`` by ``denominator``, returning null on division by zero."""
    return F.try_divide(as_column(numerator), as_column(denominator))


def percent_of(
    part: ColumnLike, total: ColumnLike, scale: int, positive_only: bool = False
) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half away from zero to ``scale`` decimal places.

    The result is null if ``total`` is 0, or if it is negative and ``positive_only`` is set.
    """
    percent = F.round(safe_divide(part, total) * 100, scale)
    return F.when(as_column(total) > 0, percent) if positive_only else percent


def width_bucket(
    expr: ColumnLike,
    min_value: ColumnLike,
    max_value: ColumnLike,
    num_buckets: ColumnLike,
) -> Column:
    """Return the 1-based index of the equal-width bucket that contains the value.

    Lower bounds are inclusive. Values below the range map to 0, and values at or above its
    upper bound map to ``num_buckets + 1``.
    """
    value, low, high, count = map(as_column, (expr, min_value, max_value, num_buckets))
    bucket = F.width_bucket(value, low, high, count)
    # Spark subtracts the minimum first, which rounds a value like -1e-17 up to the next bucket boundary.
    lower_bound = F.when(bucket > count, high).otherwise(
        low + (high.cast("double") - low) * (bucket - 1) / count
    )
    return F.when(
        (low < high) & (bucket > 1) & (value < lower_bound), bucket - 1
    ).otherwise(bucket)


def _coalesce_to_zero(field_list: Sequence[ColumnLike]) -> list[Column]:
    if isinstance(field_list, (str, Column)):
        raise TypeError("expected a list of fields, got a single one")
    if not field_list:
        raise ValueError("expected at least one field")
    return [F.coalesce(as_column(field), F.lit(0)) for field in field_list]
