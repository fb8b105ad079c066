"""Checks that compare adjacent rows in sort order, either ungrouped or within groups of any size."""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.arguments import ColumnLike, Columns, as_column, as_columns
from marketlake.functions.names import named, slugify
from marketlake.functions.times import add_units
from marketlake.operators.neighbours import with_next, with_previous

# Maps each gap policy to the required comparison between a range's upper bound and the next lower bound.
GAP_RULES = {
    "allowed": operator.le,
    "not_allowed": operator.eq,
    "required": operator.lt,
}


def sequential_values(
    df: DataFrame,
    column: ColumnLike,
    interval: float = 1,
    datepart: str | None = None,
    by: Columns = (),
) -> DataFrame:
    """Return values that are not one step after the previous value, which is included as ``previous_<column>``.

    The step is ``interval``, in units of ``datepart`` if given. Duplicate values fail,
    the first value in each group passes, and nulls are ignored.
    """
    values_df = df.select(*as_columns(by), as_column(column))
    *group_keys, column_name = values_df.columns
    value = named(column_name)
    previous_value = F.col("_previous")[column_name]
    if datepart:
        is_sequential = value.cast("timestamp_ntz") == add_units(
            previous_value, datepart, interval
        )
    else:
        is_sequential = value == previous_value + interval
    return (
        with_previous(
            values_df.filter(value.isNotNull()), group_keys, [column_name], "_previous"
        )
        .filter(~is_sequential)
        .select(
            *map(named, group_keys),
            value,
            previous_value.alias(f"previous_{slugify(column_name)}"),
        )
    )


def mutually_exclusive_ranges(
    df: DataFrame,
    lower_bound_column: ColumnLike,
    upper_bound_column: ColumnLike,
    partition_by: Columns | None = None,
    gaps: str = "allowed",
    zero_length_range_allowed: bool = False,
) -> DataFrame:
    """Return ranges that are malformed, overlap the next range or violate the gap policy.

    Ranges are compared in order of lower and upper bound. ``bounds_ok`` is true if ``lower_bound`` is less than
    ``upper_bound``, or equal to it when zero length is allowed. ``next_ok`` is true if the gap to
    ``next_lower_bound`` satisfies ``gaps`` (``allowed``, ``not_allowed`` or ``required``), and for the last range
    in a group. A comparison with a null bound counts as false. Rows are returned if either flag is false.
    """
    if gaps not in GAP_RULES:
        raise ValueError(f"gaps must be one of {list(GAP_RULES)}, got {gaps!r}")
    ranges_df = df.select(
        *as_columns(partition_by),
        as_column(lower_bound_column).alias("lower_bound"),
        as_column(upper_bound_column).alias("upper_bound"),
    )
    lower = F.col("lower_bound")
    upper = F.col("upper_bound")
    next_range = F.col("_next")
    has_valid_bounds = lower <= upper if zero_length_range_allowed else lower < upper
    check_columns = {
        "next_lower_bound": next_range["lower_bound"],
        "bounds_ok": F.coalesce(has_valid_bounds, F.lit(False)),
        "next_ok": F.coalesce(
            GAP_RULES[gaps](upper, next_range["lower_bound"]), next_range.isNull()
        ),
    }
    return (
        with_next(
            ranges_df, ranges_df.columns[:-2], ["lower_bound", "upper_bound"], "_next"
        )
        .withColumns(check_columns)
        .drop("_next")
        .filter("NOT (bounds_ok AND next_ok)")
    )
