"""Data profiling statistics for choosing checks and their thresholds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.arguments import (
    ColumnLike,
    Columns,
    as_column,
    as_columns,
    as_list,
)
from marketlake.functions.names import named, quote_name, quote_sql_string

# 2**15 HyperLogLog buckets keep the distinct count's standard error near 0.6% at 32 KB per column.
SKETCH_BITS = 15
# The rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY of the row count.
QUANTILE_ACCURACY = 10_000


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile all columns in one scan: exact ``n_rows``, ``n_null`` and ``is_constant``, plus ``approx_distinct``."""

    def build_stats_sql(name: str) -> str:
        column = quote_name(name)
        # Hash the values so one sketch type supports every data type, as well as empty strings.
        sketch = f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {SKETCH_BITS})"
        return f"""struct(
            {quote_sql_string(name)} AS column_name, count(*) AS n_rows, count(*) - count({column}) AS n_null,
            coalesce(min({column}) = max({column}), false) AS is_constant,
            hll_sketch_estimate({sketch}) AS approx_distinct)"""

    return df.selectExpr(
        f"array({', '.join(map(build_stats_sql, df.columns))}) AS columns"
    ).select(F.inline("columns"))


def quantile_bounds(
    df: DataFrame, column: ColumnLike, quantiles: Mapping[str, float], by: Columns = ()
) -> DataFrame:
    """Drop nulls and compute exact ``n_values``, ``min_value`` and ``max_value`` plus the named quantiles per group.

    Each quantile is approximated from a mergeable sketch and is an actual value from the group.
    """
    value = as_column(column)
    summary_df = (
        df.filter(value.isNotNull())
        .groupBy(*as_columns(by))
        .agg(
            F.count("*").alias("n_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.percentile_approx(
                value, list(quantiles.values()), QUANTILE_ACCURACY
            ).alias("_quantiles"),
        )
    )
    quantile_columns = {
        name: F.get("_quantiles", index) for index, name in enumerate(quantiles)
    }
    return summary_df.withColumns(quantile_columns).drop("_quantiles")


def fit_ranges(
    history_df: DataFrame,
    column: ColumnLike,
    by: str | Sequence[str],
    num_stddevs: float = 3,
    min_rows: int = 10,
) -> DataFrame:
    """Compute ``lower_bound`` and ``upper_bound`` per key as the mean +/- ``num_stddevs`` sample standard deviations.

    Null keys and keys with fewer than ``min_rows`` non-null values are excluded.
    """
    value = as_column(column)
    keys = [named(key) for key in as_list(by)]
    margin = F.stddev_samp(value) * num_stddevs
    bounds_df = (
        history_df.dropna(subset=[quote_name(key) for key in as_list(by)])
        .groupBy(*keys)
        .agg(
            F.count(value).alias("_n"),
            (F.avg(value) - margin).alias("lower_bound"),
            (F.avg(value) + margin).alias("upper_bound"),
        )
    )
    return bounds_df.filter(F.col("_n") >= min_rows).drop("_n")


def apply_ranges(
    df: DataFrame,
    bounds_df: DataFrame,
    column: ColumnLike,
    by: str | Sequence[str],
    tolerance: float = 1e-9,
) -> DataFrame:
    """Join the fitted bounds by key and add ``out_of_range``, which is false if the value or bounds are null."""
    value = as_column(column)
    is_outlier = (F.col("lower_bound") - value > tolerance) | (
        value - F.col("upper_bound") > tolerance
    )
    return df.join(bounds_df, as_list(by), "left").withColumn(
        "out_of_range", F.coalesce(is_outlier, F.lit(False))
    )
