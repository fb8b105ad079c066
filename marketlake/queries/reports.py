"""Business reports on listings, price changes and campaigns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators.aggregates import histogram
from marketlake.plans import activity
from marketlake.queries.derived_columns import (
    CHANGE_BUCKETS_SQL,
    URL_HOST_SQL,
    url_parameter_sql,
)
from marketlake.queries.inputs import read_table


def active_listings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the assets listed on each venue at every month end from January 2021 to February 2025."""
    periods = read_table(spark, data_dir, "listing_periods")
    venues = read_table(spark, data_dir, "venues")
    return activity.active_listings(
        periods, venues, date(2021, 1, 31), date(2025, 3, 1)
    )


ACTIVE_LISTINGS_SQL = """
    SELECT date_month, grid.venue_id, count(DISTINCT coin_id) AS n_assets
    FROM (SELECT venue_id, last_day(DATE '2021-01-01' + to_months(CAST(unnest(range(50)) AS INTEGER))) AS date_month
          FROM venues) grid
    LEFT JOIN listing_periods listed ON listed.venue_id = grid.venue_id AND valid_from <= date_month
        AND coalesce(valid_to, DATE '9999-12-31') > date_month
    GROUP BY ALL"""


def change_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily histogram of 24-hour changes, with 1% buckets from -8% to 8% plus underflow and overflow."""
    snapshots = read_table(spark, data_dir, "market_snapshots")
    counts = histogram(
        snapshots, "price_change_pct_24h", -8, 8, 16, by="ingestion_date"
    )
    return counts.withColumnRenamed("n_rows", "n_assets")


CHANGE_HISTOGRAM_SQL = f"""
    SELECT *, n_assets / nullif(sum(n_assets) OVER (PARTITION BY ingestion_date), 0) AS share
    FROM (SELECT grid.ingestion_date, bucket, count(change_bucket) AS n_assets
          FROM (SELECT ingestion_date, unnest(range(18)) AS bucket
                FROM (SELECT DISTINCT ingestion_date FROM market_snapshots)) grid
          LEFT JOIN ({CHANGE_BUCKETS_SQL}) found
              ON found.ingestion_date = grid.ingestion_date AND change_bucket = bucket
          GROUP BY ALL)"""


def campaign_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily visits and visitors by host and campaign source."""
    return activity.campaign_traffic(read_table(spark, data_dir, "asset_visits"))


CAMPAIGN_TRAFFIC_SQL = f"""
    SELECT CAST(visited_at AS DATE) AS visit_date, {URL_HOST_SQL} AS url_host,
           {url_parameter_sql("utm_source")} AS utm_source, count(*) AS n_visits,
           count(DISTINCT visitor_id) AS n_visitors,
           count(*) / nullif(count(DISTINCT visitor_id), 0) AS visits_per_visitor
    FROM (SELECT DISTINCT ON (visit_id) * FROM asset_visits) GROUP BY 1, 2, 3"""
