"""Marts and analytical queries over the typed snapshot history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.arithmetic import percent_of
from marketlake.operators.aggregates import group_total, join_group_total
from marketlake.operators.columns import filter_not_null
from marketlake.operators.ranking import (
    rank_both_ways,
    sort_report,
    top_k,
    top_k_per_group,
)
from marketlake.plans import marts
from marketlake.queries import model_sql
from marketlake.queries.inputs import read_table, create_warehouse_from_snapshots

SNAPSHOT_MARTS_SQL = model_sql.marts("market_snapshots")


def daily_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each snapshot with its price range and the percentage of its supply in circulation."""
    return marts.publish_summary(create_warehouse_from_snapshots(spark, data_dir))


SUMMARY_SQL = f"SELECT {', '.join(marts.SUMMARY_COLUMNS)} FROM {SNAPSHOT_MARTS_SQL}"


def market_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each asset's share of the daily market cap and return the rows sorted by date and rank."""
    dominance = marts.publish_dominance(
        create_warehouse_from_snapshots(spark, data_dir)
    )
    return sort_report(dominance, ["report_date", "market_cap_rank", "coin_id"])


DOMINANCE_SQL = f"SELECT {', '.join(marts.DOMINANCE_COLUMNS)} FROM {SNAPSHOT_MARTS_SQL}"


def top_movers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view that ranks assets by 24-hour gain and loss within each day."""
    return marts.publish_movers(create_warehouse_from_snapshots(spark, data_dir))


MOVERS_SQL = f"SELECT {', '.join(marts.MOVER_COLUMNS)} FROM {SNAPSHOT_MARTS_SQL} WHERE price_change_pct_24h IS NOT NULL"


def top_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten (asset, date) rows with the highest market dominance."""
    dominance = marts.market_dominance(read_table(spark, data_dir, "market_snapshots"))
    selected_df = dominance.select(
        "report_date", "coin_id", "symbol", "market_cap_usd", "market_dominance_pct"
    )
    order_by = ["market_dominance_pct desc nulls last", "report_date", "coin_id"]
    return filter_not_null(
        top_k(selected_df, 10, order_by, "position"), "market_dominance_pct"
    )


TOP_DOMINANCE_SQL = f"""
    SELECT row_number() OVER (ORDER BY market_dominance_pct DESC, report_date, coin_id NULLS LAST) AS position,
           report_date, coin_id, symbol, market_cap_usd, market_dominance_pct
    FROM {SNAPSHOT_MARTS_SQL} WHERE market_dominance_pct IS NOT NULL QUALIFY position <= 10"""


def top_gainers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers per day, including ties."""
    snapshots = read_table(spark, data_dir, "market_snapshots").withColumnRenamed(
        "ingestion_date", "report_date"
    )
    selected_df = snapshots.select(
        *marts.IDENTITY_COLUMNS, "current_price_usd", marts.PRICE_CHANGE_COLUMN
    )
    return top_k_per_group(
        selected_df, "report_date", marts.PRICE_CHANGE_COLUMN, 5, "rank_by_gain"
    )


TOP_GAINERS_SQL = f"""
    SELECT report_date, coin_id, symbol, coin_name, current_price_usd, price_change_pct_24h, rank_by_gain
    FROM {SNAPSHOT_MARTS_SQL} WHERE rank_by_gain <= 5"""


def daily_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total tracked market cap per day."""
    return group_total(
        read_table(spark, data_dir, "market_snapshots"),
        "ingestion_date",
        "market_cap_usd",
    )


DAILY_MARKET_CAP_SQL = """
    SELECT ingestion_date, sum(market_cap_usd) AS total_market_cap_usd FROM market_snapshots GROUP BY ALL"""


def volume_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume as a percentage of each asset's total volume, to reveal spikes and inactive periods."""
    volumes = read_table(spark, data_dir, "market_snapshots").selectExpr(
        "coin_id", "ingestion_date", "total_volume_usd AS volume_usd"
    )
    volume_pct = percent_of("volume_usd", "total_volume_usd", 2, positive_only=True)
    return join_group_total(volumes, "coin_id", "volume_usd").withColumn(
        "volume_pct", volume_pct
    )


VOLUME_SHARE_SQL = f"""
    SELECT *, CASE WHEN total_volume_usd > 0 THEN {model_sql.rounded("volume_usd / total_volume_usd * 100", 2)} END
                  AS volume_pct
    FROM (SELECT coin_id, ingestion_date, volume_usd, sum(volume_usd) OVER (PARTITION BY coin_id) AS total_volume_usd
          FROM (SELECT coin_id, ingestion_date, total_volume_usd AS volume_usd FROM market_snapshots)
          WHERE coin_id IS NOT NULL)"""


def all_time_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank snapshots by 24-hour gain and loss across the full history rather than per day."""
    changes = read_table(spark, data_dir, "market_snapshots").select(
        "coin_id", "ingestion_date", marts.PRICE_CHANGE_COLUMN
    )
    return rank_both_ways(
        filter_not_null(changes, marts.PRICE_CHANGE_COLUMN),
        [],
        marts.PRICE_CHANGE_COLUMN,
    )


ALL_TIME_MOVERS_SQL = """
    SELECT coin_id, ingestion_date, price_change_pct_24h,
           rank() OVER (ORDER BY price_change_pct_24h DESC) AS rank_by_gain,
           rank() OVER (ORDER BY price_change_pct_24h) AS rank_by_loss
    FROM market_snapshots WHERE price_change_pct_24h IS NOT NULL"""
