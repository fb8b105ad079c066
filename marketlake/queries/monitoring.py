"""Monitoring queries for feed freshness and completeness, and profiling to set data quality thresholds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.catalog.tables import materialize_table
from marketlake.catalog.warehouse import Warehouse
from marketlake.operators.unions import union_relations
from marketlake.plans.marts import PRICE_CHANGE_COLUMN
from marketlake.plans.reconciliation import find_missing_days, reconcile_layers
from marketlake.quality import freshness, profiling
from marketlake.queries import model_sql
from marketlake.queries.inputs import read_table

RAW_TABLES = ("raw_market", "raw_backfill")

_STATUS_SQL = """CASE WHEN max_loaded_at IS NULL OR max_loaded_at < checked_at - INTERVAL 48 HOUR THEN 'error'
    WHEN max_loaded_at < checked_at - INTERVAL 24 HOUR THEN 'warn' ELSE 'pass' END"""


def recent_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each raw table for recent loads, using a one-hour lookback from 06:30 on 29 March 2025."""
    now = datetime(2025, 3, 29, 6, 30)
    counts = {
        name: freshness.ingestion_counts(
            read_table(spark, data_dir, name), "ingestion_timestamp", now=now
        )
        for name in RAW_TABLES
    }
    return union_relations(counts, source_column_name="source_table")


RECENT_LOADS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS source_table, count(*) AS total_rows,
               count(*) FILTER (ingestion_timestamp >= TIMESTAMP '2025-03-29 05:30:00') AS recent_rows,
               recent_rows > 0 AS passed
        FROM {name}""" for name in RAW_TABLES
)


def source_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age and freshness status of each raw table's latest load at three check times after the feed ends."""
    check_times = [
        datetime(2025, 3, 30, 5),
        datetime(2025, 3, 31, 3),
        datetime(2025, 4, 2),
    ]
    freshness_by_table = {
        name: freshness.source_freshness(
            read_table(spark, data_dir, name), "ingestion_timestamp", now=check_times
        )
        for name in RAW_TABLES
    }
    return union_relations(freshness_by_table, source_column_name="source_table")


SOURCE_AGES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS source_table, checked_at, max_loaded_at,
               date_diff('microsecond', max_loaded_at, checked_at) / 1e6 AS age_seconds, {_STATUS_SQL} AS status
        FROM (SELECT max(ingestion_timestamp) AS max_loaded_at, unnest(
                  CAST(['2025-03-30 05:00:00', '2025-03-31 03:00:00', '2025-04-02 00:00:00'] AS TIMESTAMP[])
              ) AS checked_at
              FROM {name})""" for name in RAW_TABLES
)


def freshness_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the load and freshness checks for every hour of the month covered by the feed."""
    raw_df = read_table(spark, data_dir, "raw_market")
    return freshness.freshness_history(
        raw_df, "ingestion_timestamp", datetime(2025, 2, 28), datetime(2025, 4, 2)
    )


FRESHNESS_HISTORY_SQL = f"""
    SELECT *, {_STATUS_SQL} AS status
    FROM (SELECT checked_at, max(ingestion_timestamp) AS max_loaded_at,
                 count(*) FILTER (ingestion_timestamp >= checked_at - INTERVAL 1 HOUR) AS recent_rows
          FROM range(TIMESTAMP '2025-02-28', TIMESTAMP '2025-04-02', INTERVAL 1 HOUR) hours(checked_at)
          LEFT JOIN raw_market ON ingestion_timestamp <= checked_at GROUP BY checked_at)"""


def stale_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assets whose latest quote was over a day old on 1 March 2025, flagging those also stale at date grain."""
    snapshots = read_table(spark, data_dir, "market_snapshots")
    stale_df = freshness.recency(
        snapshots,
        "coin_last_updated_at",
        "day",
        1,
        by="coin_id",
        now=datetime(2025, 3, 1, 5, 58),
    )
    return stale_df.withColumn(
        "fails_by_date",
        F.col("most_recent").cast("date") < F.col("threshold").cast("date"),
    )


STALE_QUOTES_SQL = """
    SELECT coin_id, max(coin_last_updated_at) AS most_recent, TIMESTAMP '2025-02-28 05:58:00' AS threshold,
           most_recent < TIMESTAMP '2025-02-28' AS fails_by_date
    FROM market_snapshots GROUP BY coin_id HAVING most_recent < threshold"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts against dropped, superseded and staged rows per load date."""
    return reconcile_layers(read_table(spark, data_dir, "raw_market"))


LAYER_RECONCILIATION_SQL = f"""
    SELECT load_date, raw_rows, dropped_rows, raw_rows - dropped_rows - coalesce(n_staged, 0) AS superseded_rows,
           coalesce(n_staged, 0) AS staging_rows, coalesce(n_movers, 0) AS mover_rows
    FROM (SELECT CAST(ingestion_timestamp AS DATE) AS load_date, count(*) AS raw_rows,
                 count(*) FILTER (NOT {model_sql.has_id("raw_payload")}) AS dropped_rows FROM raw_market GROUP BY 1)
    LEFT JOIN (SELECT ingestion_date AS load_date, count(*) AS n_staged, count(price_change_pct_24h) AS n_movers
               FROM {model_sql.deduplicate_quotes(model_sql.typed("raw_market"))} GROUP BY 1) USING (load_date)"""


def missing_snapshot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which an asset has no snapshot, distinguishing feed outages from per-asset gaps."""
    return find_missing_days(read_table(spark, data_dir, "market_snapshots"))


MISSING_SNAPSHOT_DAYS_SQL = """
    WITH expected AS (
        SELECT coin_id, CAST(unnest(generate_series(min(ingestion_date), max(ingestion_date), INTERVAL 1 DAY)) AS DATE)
                   AS missing_date
        FROM market_snapshots WHERE coin_id IS NOT NULL GROUP BY coin_id)
    SELECT *, missing_date NOT IN (SELECT ingestion_date FROM market_snapshots) AS whole_day_missing
    FROM (FROM expected EXCEPT SELECT coin_id, ingestion_date FROM market_snapshots)"""


def snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the snapshot history for nulls, constant values and uniqueness."""
    return profiling.profile_columns(read_table(spark, data_dir, "market_snapshots"))


def daily_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily min, max and approximate quantiles of the 24-hour change, to help tune range checks."""
    snapshots = read_table(spark, data_dir, "market_snapshots")
    bounds = profiling.quantile_bounds(
        snapshots,
        PRICE_CHANGE_COLUMN,
        {"p01": 0.01, "p50": 0.5, "p99": 0.99},
        by="ingestion_date",
    )
    return bounds.withColumnsRenamed(
        {"min_value": "min_change", "max_value": "max_change"}
    )


def unusual_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store per-asset bounds on 24-hour changes before 20 February 2025, and flag outliers from then on."""
    changes = read_table(spark, data_dir, "market_snapshots").select(
        "coin_id", "ingestion_date", PRICE_CHANGE_COLUMN
    )
    before_cutoff = F.expr("ingestion_date < DATE '2025-02-20'")
    fitted_bounds = profiling.fit_ranges(
        changes.filter(before_cutoff), PRICE_CHANGE_COLUMN, "coin_id"
    )
    bounds = materialize_table(
        fitted_bounds, Warehouse.scratch(spark).table("audit", "fitted_change_bounds")
    )
    return profiling.apply_ranges(
        changes.filter(~before_cutoff), bounds, PRICE_CHANGE_COLUMN, "coin_id"
    )


UNUSUAL_CHANGES_SQL = """
    WITH bounds AS (
        SELECT coin_id, avg(price_change_pct_24h) - 3 * stddev_samp(price_change_pct_24h) AS lower_bound,
               avg(price_change_pct_24h) + 3 * stddev_samp(price_change_pct_24h) AS upper_bound
        FROM market_snapshots WHERE ingestion_date < DATE '2025-02-20'
        GROUP BY coin_id HAVING count(price_change_pct_24h) >= 10)
    SELECT coin_id, ingestion_date, price_change_pct_24h, lower_bound, upper_bound,
           coalesce(price_change_pct_24h NOT BETWEEN lower_bound - 1e-9 AND upper_bound + 1e-9, false) AS out_of_range
    FROM market_snapshots LEFT JOIN bounds USING (coin_id) WHERE ingestion_date >= DATE '2025-02-20'"""
