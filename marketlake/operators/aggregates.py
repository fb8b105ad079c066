"""Grouping, totals and value counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.arguments import (
    ColumnLike,
    Columns,
    as_column,
    as_columns,
    as_list,
    split_sort_order,
)
from marketlake.functions.arithmetic import width_bucket
from marketlake.functions.names import named
from marketlake.operators.joins import as_lookup
from marketlake.operators.ranking import top_k


def group_by(df: DataFrame, n: int) -> GroupedData:
    """Group by the first ``n`` columns."""
    if not 1 <= n <= len(df.columns):
        raise ValueError(f"n must be from 1 to {len(df.columns)}, got {n}")
    return df.groupBy(*map(named, df.columns[:n]))


def group_total(
    df: DataFrame, keys: str | Sequence[str], value_column: str
) -> DataFrame:
    """Sum ``value_column`` per key as ``total_<value_column>``. The total is null if all values are null."""
    return df.groupBy(*map(named, as_list(keys))).agg(
        F.sum(named(value_column)).alias(f"total_{value_column}")
    )


def join_group_total(
    df: DataFrame, keys: str | Sequence[str], value_column: str
) -> DataFrame:
    """Join each row to its group's :func:`group_total`. Rows with a null join key are dropped.

    A window would send a whole group to one task. This uses partial aggregation before the shuffle,
    and the input rows aren't shuffled if the totals are small enough to broadcast.
    """
    keys = as_list(keys)
    if not keys:
        raise ValueError("expected at least one key")
    totals = as_lookup(group_total(df, keys, value_column), keys)
    return df.join(totals, keys).select(
        *map(named, df.columns), named(f"total_{value_column}")
    )


def get_column_values(
    table: DataFrame | str,
    column: ColumnLike,
    order_by: str = "count(*) desc",
    max_records: int | None = None,
    default: Sequence[object] | None = None,
    where: ColumnLike = None,
) -> DataFrame:
    """Return a column's distinct values, including null, as ``position``, ``value`` and ``n_rows``.

    ``order_by`` is an aggregate with a sort direction, and ties are broken by value. ``position`` is
    included only when ``max_records`` is set. ``table`` may be a catalog table name. If the table is
    missing or no rows match, the ``default`` values are returned with ``n_rows`` 0. A missing table
    without a default raises ``LookupError``.
    """
    if isinstance(table, str):
        spark = SparkSession.active()
        if not spark.catalog.tableExists(table):
            if default is None:
                raise LookupError(
                    f"table {table} does not exist, and no default was given"
                )
            return _default_values(spark, default, max_records)
        table = spark.table(table)
    filtered_df = table if where is None else table.filter(as_column(where))
    if default is not None and filtered_df.isEmpty():
        return _default_values(table.sparkSession, default, max_records)

    sort_expr, direction = split_sort_order(order_by)
    counts = filtered_df.groupBy(as_column(column).alias("value")).agg(
        F.count("*").alias("n_rows"), F.expr(sort_expr).alias("measure")
    )
    sort_order = [getattr(F.col("measure"), direction)(), F.asc_nulls_last("value")]
    sorted_df = (
        counts.orderBy(*sort_order)
        if max_records is None
        else top_k(counts, max_records, sort_order, "position")
    )
    return sorted_df.drop("measure")


def histogram(
    df: DataFrame,
    column: ColumnLike,
    min_value: float,
    max_value: float,
    num_buckets: int,
    by: Columns = (),
) -> DataFrame:
    """Compute ``n_rows`` and ``share`` for each equal-width ``bucket`` per group, including empty buckets.

    Buckets 0 and ``num_buckets + 1`` are the underflow and overflow buckets. Nulls aren't counted,
    and a group with only nulls has null shares.
    """
    bucket = width_bucket(column, min_value, max_value, num_buckets).alias("bucket")
    counts = df.groupBy(*as_columns(by), bucket).count()
    group_columns = [named(name) for name in counts.columns[:-2]]
    has_bucket = F.col("bucket").isNotNull()
    counts_by_group = counts.groupBy(*group_columns).agg(
        F.map_from_entries(
            F.collect_list(F.when(has_bucket, F.struct("bucket", "count")))
        ).alias("counts"),
        F.sum(F.when(has_bucket, F.col("count"))).alias("total"),
    )
    all_buckets = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_buckets + 1)))
    n_rows = F.coalesce(F.try_element_at("counts", F.col("bucket")), F.lit(0))
    return counts_by_group.withColumn("bucket", all_buckets).select(
        *group_columns,
        "bucket",
        n_rows.alias("n_rows"),
        F.try_divide(n_rows, "total").alias("share"),
    )


def _default_values(
    spark: SparkSession, default: Sequence[object], max_records: int | None
) -> DataFrame:
    values = F.lit(list(default)) if default else F.array().cast("array<string>")
    defaults_df = spark.range(1).select(F.posexplode(values).alias("index", "value"))
    columns = ["value", F.lit(0).cast("long").alias("n_rows")]
    if max_records is None:
        return defaults_df.select(*columns)
    return defaults_df.filter(F.col("index") < max_records).select(
        (F.col("index") + 1).cast("long").alias("position"), *columns
    )
