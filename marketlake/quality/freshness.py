"""Data freshness checks. ``now`` is in UTC and defaults to the current time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.arguments import (
    ColumnLike,
    Columns,
    as_column,
    as_columns,
    literal,
)
from marketlake.functions.times import add_units, utc_now
from marketlake.operators.series import date_spine

WARN_AFTER = timedelta(hours=24)
ERROR_AFTER = timedelta(hours=48)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


class StaleDataError(RuntimeError):
    """Raised when a table has received no rows within the freshness threshold."""


def recency(
    df: DataFrame,
    field: ColumnLike,
    datepart: str,
    interval: int,
    ignore_time_component: bool = False,
    by: Columns = (),
    now: datetime | None = None,
) -> DataFrame:
    """Return groups whose ``most_recent`` value is before ``threshold``, which is ``interval`` units ago.

    ``ignore_time_component`` compares dates only. All-null groups and empty tables pass.
    """
    latest = F.max(as_column(field))
    threshold = add_units(now or utc_now(), datepart, -interval)
    if ignore_time_component:
        latest = latest.cast("date")
        threshold = threshold.cast("date")
    latest_df = df.groupBy(*as_columns(by)).agg(latest.alias("most_recent"))
    return latest_df.withColumn("threshold", threshold).filter(
        "most_recent < threshold"
    )


def ingestion_counts(
    df: DataFrame, column: ColumnLike, hours: int = 1, now: datetime | None = None
) -> DataFrame:
    """Return one row: ``total_rows``, ``recent_rows`` (at most ``hours`` old) and ``passed`` (any row is recent)."""
    is_recent = as_column(column) >= add_units(now or utc_now(), "hour", -hours)
    counts_df = df.agg(
        F.count("*").alias("total_rows"), F.count_if(is_recent).alias("recent_rows")
    )
    return counts_df.withColumn("passed", F.col("recent_rows") > 0)


def verify_ingestion(
    df: DataFrame, column: ColumnLike, hours: int = 1, now: datetime | None = None
) -> tuple[int, int]:
    """Return the total and recent row counts from :func:`ingestion_counts`, or raise if no row is recent."""
    total_rows, recent_rows, passed = ingestion_counts(df, column, hours, now).first()
    if not passed:
        raise StaleDataError(f"no row was loaded in the last {hours} hour(s)")
    return total_rows, recent_rows


def source_freshness(
    df: DataFrame,
    loaded_at_field: ColumnLike,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
    now: datetime | Sequence[datetime] | None = None,
) -> DataFrame:
    """Report the latest load's freshness as ``checked_at``, ``max_loaded_at``, ``age_seconds`` and ``status``.

    The status is ``error`` if the age exceeds ``error_after`` or there are no loads, ``warn`` if it exceeds
    ``warn_after``, and ``pass`` otherwise. Multiple ``now`` values produce one row each from a single scan.
    """
    check_times = (
        [now or utc_now()] if now is None or isinstance(now, datetime) else now
    )
    latest_df = df.agg(
        F.max(as_column(loaded_at_field)).cast("timestamp_ntz").alias("max_loaded_at")
    )
    checks_df = latest_df.select(
        F.explode(F.array(*map(literal, check_times))).alias("checked_at"),
        "max_loaded_at",
    )
    return checks_df.withColumns(
        {
            "age_seconds": _age_micros() / MICROS_PER_SECOND,
            "status": _status(warn_after, error_after),
        }
    )


def stale_source(
    df: DataFrame,
    loaded_at_field: ColumnLike,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
    now: datetime | None = None,
) -> DataFrame:
    """Return the :func:`source_freshness` row as a violation unless its status is ``pass``."""
    return source_freshness(df, loaded_at_field, warn_after, error_after, now).filter(
        "status <> 'pass'"
    )


def freshness_history(
    df: DataFrame,
    loaded_at_field: ColumnLike,
    start: datetime,
    end: datetime,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Replay the ingestion and source freshness checks hourly from ``start`` to ``end`` (exclusive).

    Returns ``checked_at``, ``max_loaded_at``, ``recent_rows`` for the preceding hour (both ends
    inclusive) and ``status``. The table is pre-aggregated by hour in a single pass, so the
    running maximum processes only one row per hour.
    """
    loaded_at = as_column(loaded_at_field).cast("timestamp_ntz")
    elapsed = F.timestamp_diff("microsecond", literal(start), loaded_at)
    until_next_hour = F.pmod(-elapsed, F.lit(MICROS_PER_HOUR))
    # Rows loaded over an hour before the first check only affect the maximum, so they can share a bucket.
    hour_bucket = F.greatest(
        add_units(loaded_at, "microsecond", until_next_hour),
        add_units(start, "hour", -2),
    )
    hourly_loads_df = (
        df.filter(loaded_at < literal(end))
        .groupBy(hour_bucket.alias("checked_at"))
        .agg(
            F.max(loaded_at).alias("newest"),
            F.count("*").alias("n"),
            F.count_if(until_next_hour == 0).alias("sharp"),
        )
    )
    spine_df = date_spine(
        df.sparkSession, "hour", start - timedelta(hours=2), end
    ).toDF("checked_at")
    window = Window.orderBy("checked_at")
    recent_rows = F.coalesce("n", F.lit(0)) + F.coalesce(
        F.lag("sharp").over(window), F.lit(0)
    )
    return (
        spine_df.join(hourly_loads_df, "checked_at", "left")
        .select(
            "checked_at",
            F.max("newest").over(window).alias("max_loaded_at"),
            recent_rows.alias("recent_rows"),
        )
        .filter(F.col("checked_at") >= literal(start))
        .withColumn("status", _status(warn_after, error_after))
    )


def _age_micros() -> Column:
    return F.timestamp_diff("microsecond", "max_loaded_at", "checked_at")


def _status(warn_after: timedelta, error_after: timedelta) -> Column:
    def is_within(max_age: timedelta) -> Column:
        return _age_micros() <= max_age // timedelta(microseconds=1)

    return (
        F.when(is_within(min(warn_after, error_after)), "pass")
        .when(is_within(error_after), "warn")
        .otherwise("error")
    )
