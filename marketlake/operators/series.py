"""Row generators: integer series, date spines and row replication."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.names import named
from marketlake.functions.times import (
    FIXED_UNITS,
    add_units,
    boundaries_between,
    normalize_time_unit,
)
from marketlake.session import shuffle_partitions

REPEATS_PER_CHUNK = 100_000


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Generate a ``generated_number`` column from 1 to ``upper_bound``, inclusive."""
    if upper_bound <= 0:
        raise ValueError(f"upper_bound must be positive, got {upper_bound}")
    return spark.range(1, upper_bound + 1).toDF("generated_number")


def date_spine(
    spark: SparkSession, datepart: str, start_date: date, end_date: date
) -> DataFrame:
    """Generate a ``date_<datepart>`` column with one row per unit boundary between ``start_date`` and ``end_date``.

    The start is inclusive and the end exclusive. Each value is an offset from the start, so a series
    of month ends doesn't drift. Date inputs produce dates unless the unit is shorter than a day.
    """
    unit = normalize_time_unit(datepart)
    num_periods = boundaries_between(start_date, end_date, unit)
    if num_periods <= 0:
        raise ValueError(f"no {unit} boundary lies between {start_date} and {end_date}")
    spine_col = add_units(start_date, unit, "generated_number - 1")
    is_sub_daily = unit in FIXED_UNITS and FIXED_UNITS[unit] < FIXED_UNITS["day"]
    if not isinstance(start_date, datetime) and not is_sub_daily:
        spine_col = spine_col.cast("date")
    return generate_series(spark, num_periods).select(spine_col.alias(f"date_{unit}"))


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    This reverses a count aggregation used to avoid shuffling a hot key. Large counts are split
    into chunks so that the expansion is distributed across tasks.
    """
    count = named(count_col).cast("long")
    chunks_df = df.filter(count > 0).withColumn(
        "_done",
        F.explode(
            F.sequence(F.lit(0).cast("long"), count - 1, F.lit(REPEATS_PER_CHUNK))
        ),
    )
    copies = F.array_repeat(
        F.lit(True),
        F.least(count - F.col("_done"), F.lit(REPEATS_PER_CHUNK)).cast("int"),
    )
    return (
        chunks_df.repartition(
            shuffle_partitions(df.sparkSession), *map(named, chunks_df.columns)
        )
        .withColumn("_copy", F.explode(copies))
        .drop(count_col, "_done", "_copy")
    )
