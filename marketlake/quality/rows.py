"""Row-level checks.

Each check also has a predicate that is true for violating rows, so a suite can count failures
for all of a table's row-level checks in one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.arguments import ColumnLike, as_column


def is_missing(column: ColumnLike) -> Column:
    """Return the violation predicate for :func:`not_null`."""
    return as_column(column).isNull()


def not_null(df: DataFrame, column: ColumnLike) -> DataFrame:
    """Return rows where ``column`` is null."""
    return df.filter(is_missing(column))


def is_out_of_range(
    column: ColumnLike,
    min_value: ColumnLike = None,
    max_value: ColumnLike = None,
    inclusive: bool = True,
) -> Column:
    """Return the violation predicate for :func:`accepted_range`."""
    value = as_column(column)
    out_of_range = F.lit(False)
    if min_value is not None:
        out_of_range |= (
            value < as_column(min_value) if inclusive else value <= as_column(min_value)
        )
    if max_value is not None:
        out_of_range |= (
            value > as_column(max_value) if inclusive else value >= as_column(max_value)
        )
    return out_of_range


def accepted_range(
    df: DataFrame,
    column: ColumnLike,
    min_value: ColumnLike = None,
    max_value: ColumnLike = None,
    inclusive: bool = True,
) -> DataFrame:
    """Return rows where ``column`` is outside the given bounds.

    A bound can be a constant, another column or an expression. Omitted or null bounds
    are ignored. With ``inclusive=False``, values equal to a bound also fail.
    """
    return df.filter(is_out_of_range(column, min_value, max_value, inclusive))


def is_false(expression: Column | str, column: str | None = None) -> Column:
    """Return the violation predicate for :func:`expression_is_true`."""
    if column is None:
        return ~as_column(expression)
    if not isinstance(expression, str):
        raise TypeError("with a column, the expression must be SQL text such as '>= 1'")
    return ~F.expr(f"{column} {expression}")


def expression_is_true(
    df: DataFrame, expression: Column | str, column: str | None = None
) -> DataFrame:
    """Return rows where ``expression`` is false. With ``column``, pass a SQL fragment to append, such as ``>= 1``."""
    return df.filter(is_false(expression, column))


def is_empty_string(column: ColumnLike, trim_whitespace: bool = True) -> Column:
    """Return the violation predicate for :func:`not_empty_string`."""
    return (F.trim(as_column(column)) if trim_whitespace else as_column(column)) == ""


def not_empty_string(
    df: DataFrame, column: ColumnLike, trim_whitespace: bool = True
) -> DataFrame:
    """Return rows where ``column`` is empty, optionally after trimming spaces. Tabs and other whitespace pass."""
    return df.filter(is_empty_string(column, trim_whitespace))
