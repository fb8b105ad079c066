"""Deduplication, top-k and ranking operators that scale to large or skewed groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.arguments import Columns, as_columns, as_list, as_sort_orders
from marketlake.functions.names import named, quote_name
from marketlake.operators.joins import join_null_safe
from marketlake.session import freeze

# Ranks are computed from two levels of log-scale buckets: 2**31 fine buckets per doubling of the
# value, and 2**21 fine buckets per coarse bucket. For any distribution of doubles, a fine bucket
# therefore spans fewer than 2**23 distinct values and a group has fewer than 2**23 coarse buckets.
FINE_BUCKETS_PER_DOUBLING = 2**31
COARSE_BUCKET_SHIFT_BITS = 21
# The 1100 offset makes log2 of the smallest double positive, and the 1025 cap handles infinity.
_FINE_BUCKET_SQL = (
    "coalesce(CASE WHEN value > 0 THEN 1 WHEN value < 0 THEN -1 ELSE 0 END * "
    f"floor((least(log2(abs(CAST(value AS double))), 1025) + 1100) * {FINE_BUCKETS_PER_DOUBLING}), 0)"
)


def deduplicate(df: DataFrame, partition_by: Columns, order_by: Columns) -> DataFrame:
    """Keep the first row per key, ordered by ``order_by``. Null keys are treated as equal.

    Each task keeps only its top row per key before the shuffle, so hot keys do not cause skew.
    Ties on all ordering columns are broken nondeterministically.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*as_columns(partition_by)).orderBy(*as_sort_orders(order_by))
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def sort_report(df: DataFrame, keys: Columns) -> DataFrame:
    """Sort all rows by ``keys``. Nulls sort as the largest value unless a key specifies otherwise."""
    return df.orderBy(*as_sort_orders(keys))


def top_k(
    df: DataFrame,
    k: int = 10,
    order_by: Columns | None = None,
    position_col: str | None = None,
) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, or ``k`` arbitrary rows if no ordering is given.

    If ``position_col`` is set, prepend a 1-based row number column with that name.
    """
    sort_orders = as_sort_orders(order_by)
    if not sort_orders:
        if position_col:
            raise ValueError("positions need an order")
        return df.limit(k)
    top_df = df.orderBy(*sort_orders).limit(k)
    if not position_col:
        return top_df
    return top_df.select(
        F.row_number()
        .over(Window.orderBy(*sort_orders))
        .cast("long")
        .alias(position_col),
        "*",
    )


def top_k_per_group(
    df: DataFrame,
    partition_by: str | Sequence[str],
    metric: str,
    k: int = 5,
    rank: str = "rank",
) -> DataFrame:
    """Return the rows ranked in the top ``k`` of each group by descending ``metric``, with a rank column.

    Ties share a rank, so a group may return more than ``k`` rows. Rows with a null metric are dropped.
    However ties are broken, a group's first ``k`` rows contain all its top values with their correct ranks.
    These are selected per Spark partition and then per group, so no task processes an entire large group or tie.
    """
    keys = as_list(partition_by)
    metric_desc = named(metric).desc()
    group_cols = [named(key) for key in keys]

    def keep_top_k(input_df: DataFrame, *partition_cols: Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(metric_desc)
        )
        return input_df.withColumn("_place", row_number).filter(F.col("_place") <= k)

    values_df = df.select(*group_cols, named(metric)).filter(named(metric).isNotNull())
    local_top_df = keep_top_k(
        values_df.withColumn("_task", F.spark_partition_id()),
        F.col("_task"),
        *group_cols,
    )
    ranks_df = (
        keep_top_k(local_top_df, *group_cols)
        .groupBy(*group_cols, named(metric))
        .agg(F.min("_place").cast("long").alias(rank))
    )
    return join_null_safe(df, freeze(ranks_df, "leaders"), [*keys, metric])


def rank_both_ways(
    df: DataFrame, partition_by: str | Sequence[str], metric: str
) -> DataFrame:
    """Add ``rank_by_gain`` (descending) and ``rank_by_loss`` (ascending) for a numeric metric within each group.

    Ties share a rank and leave gaps, as in SQL ``rank()``. Rows with a null metric get null ranks.
    """
    query = rank_both_ways_sql("\0", as_list(partition_by), metric)
    return df.sparkSession.sql(
        query.replace("{", "{{").replace("}", "}}").replace("\0", "{rows}"), rows=df
    )


def rank_both_ways_sql(
    relation: str, keys: Sequence[str], metric: str, null_keys: bool = True
) -> str:
    """Build the SQL for :func:`rank_both_ways` over a relation, so that it can be stored as a view.

    ``rank() OVER (PARTITION BY ...)`` would sort an entire group in one task. Instead, the rank is
    derived from the number of smaller values, which is the sum of three counts: values in lower
    coarse buckets, in lower fine buckets of the same coarse bucket, and in the same fine bucket.
    Each is a running sum over a bounded number of counts. The ranks are then joined back to the
    rows, and adaptive query execution (AQE) splits any skewed join keys.

    Pass ``null_keys=False`` only if the keys are never null. Key filters are then pushed down to every scan.
    """
    quoted_metric = quote_name(metric)
    aliases = {quote_name(key): f"key_{index}" for index, key in enumerate(keys)}
    group_keys = "".join(f"{alias}, " for alias in aliases.values())
    partition_clause = f"PARTITION BY {', '.join(aliases.values())}" if keys else ""
    key_conditions = "".join(
        f"ranked.{key} {'<=>' if null_keys else '='} ranks.{alias} AND "
        for key, alias in aliases.items()
    )

    def build_running_count_sql(
        parent_cte: str, parent_col: str, counts_cte: str, child_col: str
    ) -> str:
        """Build SQL computing ``smaller`` for each child of a bucket, as a running sum seeded with the bucket's offset."""
        over_clause = f"OVER (PARTITION BY {group_keys}{parent_col} ORDER BY {child_col} NULLS FIRST)"
        return f"""
            SELECT * FROM (
                SELECT {group_keys}{child_col}, n, sum(n) {over_clause} - n AS smaller, max(total) {over_clause} AS total
                FROM (SELECT {group_keys}{parent_col}, {child_col}, n, NULL AS total FROM {counts_cte}
                      UNION ALL SELECT {group_keys}{parent_col}, NULL, smaller, total FROM {parent_cte}))
            WHERE {child_col} IS NOT NULL"""

    return f"""
        WITH ties AS (
            SELECT {group_keys}value, count(*) AS n, {_FINE_BUCKET_SQL} AS fine,
                   shiftright({_FINE_BUCKET_SQL}, {COARSE_BUCKET_SHIFT_BITS}) AS coarse
            FROM (SELECT {"".join(f"{key} AS {alias}, " for key, alias in aliases.items())}{quoted_metric} AS value
                  FROM {relation} WHERE {quoted_metric} IS NOT NULL)
            GROUP BY {group_keys}value
        ), fine_counts AS (
            SELECT {group_keys}coarse, fine, sum(n) AS n FROM ties GROUP BY {group_keys}coarse, fine
        ), coarse_cells AS (
            SELECT {group_keys}coarse, sum(n) OVER ({partition_clause} ORDER BY coarse) - n AS smaller,
                   sum(n) OVER ({partition_clause}) AS total
            FROM (SELECT {group_keys}coarse, sum(n) AS n FROM ties GROUP BY {group_keys}coarse)
        ), fine_cells AS ({build_running_count_sql("coarse_cells", "coarse", "fine_counts", "fine")}
        ), ranks AS ({build_running_count_sql("fine_cells", "fine", "ties", "value")}
        )
        SELECT ranked.*, ranks.total - ranks.smaller - ranks.n + 1 AS rank_by_gain, ranks.smaller + 1 AS rank_by_loss
        FROM {relation} ranked LEFT JOIN ranks ON {key_conditions}ranked.{quoted_metric} = ranks.value"""
