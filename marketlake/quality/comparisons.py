"""Checks that compare two tables.

Most union the tables and count rows per key on each side. This needs a single shuffle of partial
counts, whereas joins and ``EXCEPT`` would need several and send all rows of a hot key to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, StructField

from marketlake.functions.arguments import ColumnLike, Columns, as_column, as_columns
from marketlake.functions.names import named, exclude_names
from marketlake.operators.series import repeat_rows

# When a precision is given, numbers are cast to this decimal type before rounding.
COMPARISON_DECIMAL = "decimal(38, 6)"

# Failure count expressions for checks where it differs from the number of result rows.
ROWCOUNT_FAILURES = "sum(diff_count)"
FEWER_ROWS_FAILURES = "sum(row_count_delta)"
EQUALITY_FAILURES = "count(*) + abs(count_if(which_diff = 'a_minus_b') - count_if(which_diff = 'b_minus_a'))"


def relationships_where(
    df: DataFrame,
    column: ColumnLike,
    to: DataFrame,
    field: ColumnLike,
    from_condition: ColumnLike = "1=1",
    to_condition: ColumnLike = "1=1",
) -> DataFrame:
    """Filter both sides and return child rows whose non-null key has no parent, as ``id`` and a null ``right_id``."""
    child_df = (
        df.filter(as_column(from_condition))
        .select(as_column(column).alias("id"))
        .filter("id IS NOT NULL")
    )
    parent_df = to.filter(as_column(to_condition)).select(as_column(field).alias("id"))
    orphans_df = (
        _count_rows_per_side(child_df, parent_df).filter("count_b = 0").drop("count_b")
    )
    return repeat_rows(orphans_df, "count_a").withColumn(
        "right_id", F.lit(None).cast(parent_df.schema[0].dataType)
    )


def equal_rowcount(
    df: DataFrame, other: DataFrame, by: Columns = (), strict: bool = False
) -> DataFrame:
    """Return each group's row counts, ``count_a`` and ``count_b``, and their absolute difference, ``diff_count``.

    By default, groups present on only one side, null keys and empty tables are unmatched: each key is
    returned as ``<key>_a`` and ``<key>_b``, and the missing side and the difference are null, so they
    add no failures. With ``strict``, each key is returned once, matching is null-safe, and a missing
    side counts as 0.
    """
    counts_df = _row_counts(df, other, by, strict)
    return counts_df.withColumn(
        "diff_count", F.abs(F.col("count_a") - F.col("count_b"))
    )


def fewer_rows_than(
    df: DataFrame, other: DataFrame, by: Columns = (), strict: bool = False
) -> DataFrame:
    """Return ``count_our_model``, ``count_comparison_model`` and ``row_count_delta`` for each group.

    The delta is 0 if ``df`` has fewer rows, 1 if the counts are equal, and otherwise the number of extra rows.
    Groups are matched as in :func:`equal_rowcount`.
    """
    count_diff = F.col("count_a") - F.col("count_b")
    delta = F.when(count_diff >= 0, F.greatest(count_diff, F.lit(1))).otherwise(0)
    counts_df = _row_counts(df, other, by, strict).withColumn("row_count_delta", delta)
    return counts_df.withColumnsRenamed(
        {"count_a": "count_our_model", "count_b": "count_comparison_model"}
    )


def equality(
    df: DataFrame,
    other: DataFrame,
    compare_columns: Sequence[str] | None = None,
    exclude_columns: Sequence[str] | None = None,
    precision: int | None = None,
) -> DataFrame:
    """Return the symmetric difference, with a leading ``which_diff`` column of ``a_minus_b`` or ``b_minus_a``.

    The comparison is null-safe and ignores duplicates. Without ``compare_columns``, both tables must
    have the same columns apart from ``exclude_columns``. A non-zero ``precision`` first rounds
    fractional numbers to that many decimal places.
    """
    if compare_columns and exclude_columns:
        raise ValueError("give either compare_columns or exclude_columns, not both")
    column_names = list(
        compare_columns or exclude_names(df.columns, exclude_columns or ())
    )
    if not compare_columns:
        other_names = exclude_names(other.columns, exclude_columns or ())
        unmatched_names = exclude_names(column_names, other_names) + exclude_names(
            other_names, column_names
        )
        if unmatched_names:
            raise ValueError(
                f"only one of the tables has the columns {unmatched_names}"
            )

    def normalize(input_df: DataFrame) -> DataFrame:
        selected_df = input_df.select(*map(named, column_names))
        return (
            selected_df.select(
                *(_round_field(field, precision) for field in selected_df.schema)
            )
            if precision
            else selected_df
        )

    diff_df = _count_rows_per_side(normalize(df), normalize(other), "_a", "_b").filter(
        "_a = 0 OR _b = 0"
    )
    diff_label = F.when(F.col("_b") == 0, "a_minus_b").otherwise("b_minus_a")
    return diff_df.select(diff_label.alias("which_diff"), *map(named, column_names))


def cardinality_equality(
    df: DataFrame, column: ColumnLike, to: DataFrame, field: ColumnLike
) -> DataFrame:
    """Return the (value, ``num_rows``) pairs found in only one of the two columns. Null counts as a value."""
    values_df = df.select(as_column(column))
    diff_df = _count_rows_per_side(
        values_df, to.select(as_column(field)), "_a", "_b"
    ).filter("_a <> _b")
    value_counts_df = diff_df.select(
        named(values_df.columns[0]), F.explode(F.array("_a", "_b")).alias("num_rows")
    )
    return value_counts_df.filter("num_rows > 0")


def _count_rows_per_side(
    a_df: DataFrame, b_df: DataFrame, count_a: str = "count_a", count_b: str = "count_b"
) -> DataFrame:
    """Count how often each distinct row occurs in each table. Columns are matched by position."""
    union_df = a_df.withColumn("_in_a", F.lit(True)).union(
        b_df.withColumn("_in_a", F.lit(False))
    )
    return union_df.groupBy(*map(named, a_df.columns)).agg(
        F.count_if("_in_a").alias(count_a), F.count_if(~F.col("_in_a")).alias(count_b)
    )


def _row_counts(
    df: DataFrame, other: DataFrame, by: Columns, strict: bool
) -> DataFrame:
    keys_df = df.select(*as_columns(by))
    counts_df = _count_rows_per_side(keys_df, other.select(*as_columns(by)))
    if strict:
        return counts_df

    def build_side_columns(
        side: str, is_present: Column
    ) -> tuple[list[Column], Column]:
        count = F.col(f"count_{side}")
        is_present &= count > 0
        key_columns = [
            F.when(is_present, named(key)).alias(f"{key}_{side}")
            for key in keys_df.columns
        ]
        return key_columns, F.when(is_present, count).alias(f"count_{side}")

    # Keys containing a null never match, so emit a separate row for each side that has the group.
    has_null_key = F.lit(False)
    for key in keys_df.columns:
        has_null_key |= named(key).isNull()
    output_sides = F.when(has_null_key, F.lit(["a", "b"])).otherwise(F.lit(["ab"]))
    keys_a, count_a = build_side_columns("a", F.col("_sides").contains("a"))
    keys_b, count_b = build_side_columns("b", F.col("_sides").contains("b"))
    return (
        counts_df.withColumn("_sides", F.explode(output_sides))
        .select(
            *(key for pair in zip(keys_a, keys_b) for key in pair), count_a, count_b
        )
        .filter("count_a IS NOT NULL OR count_b IS NOT NULL")
    )


def _round_field(field: StructField, precision: int) -> Column:
    value = named(field.name)
    if not isinstance(field.dataType, (DoubleType, FloatType, DecimalType)):
        return value
    # Values that don't fit the decimal type are non-finite or too large to have a fraction, so keep them as is.
    rounded = F.round(value.try_cast(COMPARISON_DECIMAL), precision).try_cast(
        field.dataType
    )
    return F.coalesce(rounded, value).alias(field.name)
