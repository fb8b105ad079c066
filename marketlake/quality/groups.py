"""Aggregate checks on a column, across the whole table or per group. Null keys form their own group.

All use plain aggregates, so hot keys are partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.arguments import (
    ColumnLike,
    Columns,
    as_column,
    as_columns,
    literal,
)


def unique(df: DataFrame, column: ColumnLike) -> DataFrame:
    """Return duplicate non-null values and their counts, as ``unique_field`` and ``n_records``."""
    values_df = df.select(as_column(column).alias("unique_field")).filter(
        "unique_field IS NOT NULL"
    )
    return (
        values_df.groupBy("unique_field")
        .agg(F.count("*").alias("n_records"))
        .filter("n_records > 1")
    )


def unique_combination_of_columns(
    df: DataFrame, combination_of_columns: Columns
) -> DataFrame:
    """Return duplicate combinations of values. Nulls are treated as equal."""
    counts_df = df.groupBy(*as_columns(combination_of_columns)).agg(
        F.count("*").alias("_n")
    )
    return counts_df.filter("_n > 1").drop("_n")


def accepted_values(
    df: DataFrame, column: ColumnLike, values: Sequence[object]
) -> DataFrame:
    """Return non-null values that are not in ``values`` and their counts, as ``value_field`` and ``n_records``."""
    values_df = df.select(as_column(column).alias("value_field"))
    invalid_df = values_df.filter(
        F.col("value_field").isNotNull() & ~_is_in_values(values)
    )
    return invalid_df.groupBy("value_field").agg(F.count("*").alias("n_records"))


def not_accepted_values(
    df: DataFrame, column: ColumnLike, values: Sequence[object]
) -> DataFrame:
    """Return the distinct disallowed ``values`` found in ``column``, as ``value_field``."""
    return (
        df.select(as_column(column).alias("value_field"))
        .filter(_is_in_values(values))
        .distinct()
    )


def at_least_one(df: DataFrame, column: ColumnLike, by: Columns = ()) -> DataFrame:
    """Return groups that have no non-null value in ``column``, with the non-null count as ``filler_column``.

    Without grouping, the scan stops at the first non-null value, and an empty table fails.
    """
    value = as_column(column)
    group_keys = as_columns(by)
    input_df = df if group_keys else df.filter(value.isNotNull()).limit(1)
    return (
        input_df.groupBy(*group_keys)
        .agg(F.count(value).alias("filler_column"))
        .filter("filler_column = 0")
    )


def not_constant(df: DataFrame, column: ColumnLike, by: Columns = ()) -> DataFrame:
    """Return groups that have exactly one distinct non-null value, with that count as ``filler_column``."""
    value = as_column(column)
    # min == max is equivalent to a distinct count of 1 and avoids shuffling the values.
    flags_df = df.groupBy(*as_columns(by)).agg(
        (F.min(value) == F.max(value)).alias("_constant")
    )
    return (
        flags_df.filter("_constant")
        .drop("_constant")
        .withColumn("filler_column", F.lit(1).cast("long"))
    )


def not_null_proportion(
    df: DataFrame,
    column: ColumnLike,
    at_least: float,
    at_most: float = 1,
    by: Columns = (),
) -> DataFrame:
    """Return groups whose fraction of non-null values, ``not_null_proportion``, is outside the inclusive bounds."""
    proportion = F.try_divide(F.count(as_column(column)), F.count("*")).alias(
        "not_null_proportion"
    )
    return (
        df.groupBy(*as_columns(by))
        .agg(proportion)
        .filter(~F.col("not_null_proportion").between(at_least, at_most))
    )


def _is_in_values(values: Sequence[object]) -> Column:
    return F.col("value_field").isin(
        [literal(value) for value in values if value is not None]
    )
