"""Reconciliation reports: row counts across layers, replica consistency and date gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.joins import as_lookup
from marketlake.plans.marts import PRICE_CHANGE_COLUMN
from marketlake.plans.staging import NATURAL_KEY, PRECEDENCE_COLUMNS, parse_quotes

REPLICATED_VALUES = ("current_price_usd", "market_cap_usd")
RELATIVE_TOLERANCE = 1e-9


def reconcile_layers(raw_df: DataFrame) -> DataFrame:
    """Count raw rows per ``load_date`` by outcome: dropped for a missing id, superseded, or staged.

    ``mover_rows`` counts the staged rows that appear in the movers view. Each payload is parsed once,
    and each asset's quotes are pre-aggregated to a count and the highest-precedence quote before the shuffle.
    """
    load_date = F.col("ingestion_timestamp").cast("date").alias("load_date")
    assets_df = (
        parse_quotes(raw_df)
        .groupBy(load_date, "coin_id")
        .agg(
            F.count("*").alias("n"),
            F.max(F.struct(*PRECEDENCE_COLUMNS)).alias("winner"),
        )
    )
    parsed_counts_df = assets_df.groupBy("load_date").agg(
        F.sum("n").alias("taken_rows"),
        F.count("*").alias("staging_rows"),
        F.count(F.col("winner")[PRICE_CHANGE_COLUMN]).alias("mover_rows"),
    )
    counts_df = (
        raw_df.groupBy(load_date)
        .agg(F.count("*").alias("raw_rows"))
        .join(parsed_counts_df, "load_date", "left")
        .fillna(0)
    )
    return counts_df.selectExpr(
        "load_date",
        "raw_rows",
        "raw_rows - taken_rows AS dropped_rows",
        "taken_rows - staging_rows AS superseded_rows",
        "staging_rows",
        "mover_rows",
    )


def reconcile_replica(history_df: DataFrame, replica_df: DataFrame) -> DataFrame:
    """Compare price and market cap with a replica, counting matching, changed, missing and extra keys per date.

    The replica is deduplicated to the most recently synced row per key; ``n_surplus`` counts the duplicates.
    Values match if they are within floating-point tolerance or both null.
    """
    latest_replica_df = replica_df.groupBy(*NATURAL_KEY).agg(
        F.count("*").alias("n_copies"),
        F.max(F.struct("synced_at", *REPLICATED_VALUES)).alias("copy"),
    )
    source_df = history_df.select(
        *NATURAL_KEY, F.struct(*REPLICATED_VALUES).alias("original")
    )
    join_conditions = [
        F.col(f"h.{key}").eqNullSafe(F.col(f"r.{key}")) for key in NATURAL_KEY
    ]
    joined_df = source_df.alias("h").join(
        latest_replica_df.alias("r"), join_conditions, "full"
    )

    source_values = F.col("original")
    replica_values = F.col("copy")
    in_both = source_values.isNotNull() & replica_values.isNotNull()
    values_match = F.lit(True)
    for name in REPLICATED_VALUES:
        values_match &= _is_close(source_values[name], replica_values[name])
    return joined_df.groupBy(
        F.coalesce("h.ingestion_date", "r.ingestion_date").alias("ingestion_date")
    ).agg(
        F.count_if(in_both & values_match).alias("n_same"),
        F.count_if(in_both & ~values_match).alias("n_changed"),
        F.count_if(replica_values.isNull()).alias("n_lost"),
        F.count_if(source_values.isNull()).alias("n_extra"),
        F.sum(F.coalesce(F.col("n_copies") - 1, F.lit(0))).alias("n_surplus"),
    )


def find_missing_days(history_df: DataFrame) -> DataFrame:
    """Return the missing dates between each asset's first and last snapshot.

    ``whole_day_missing`` distinguishes a feed outage from an asset-level gap. The history has one row
    per asset and date, so each window partition is bounded by the number of calendar days.
    """
    day = F.col("ingestion_date")
    next_date = F.lead(day).over(Window.partitionBy("coin_id").orderBy(day))
    intervals_df = history_df.filter("coin_id IS NOT NULL").select(
        "coin_id", day, next_date.alias("following")
    )
    missing_df = intervals_df.filter(F.datediff("following", day) > 1).select(
        "coin_id",
        F.explode(F.sequence(F.date_add(day, 1), F.date_sub("following", 1))).alias(
            "missing_date"
        ),
    )
    loaded_days_df = history_df.select(
        day.alias("missing_date"), F.lit(True).alias("loaded")
    ).distinct()
    return missing_df.join(
        as_lookup(loaded_days_df, ["missing_date"]), "missing_date", "left"
    ).select(
        "coin_id", "missing_date", F.col("loaded").isNull().alias("whole_day_missing")
    )


def _is_close(expected: Column, actual: Column) -> Column:
    within_tolerance = F.abs(actual - expected) <= RELATIVE_TOLERANCE * F.abs(expected)
    return F.coalesce(within_tolerance, expected.isNull() & actual.isNull())
