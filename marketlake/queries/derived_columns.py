"""Queries that derive columns: surrogate keys, supply metrics, ratios, buckets, distances and URL components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake import functions
from marketlake.functions.keys import NULL_PLACEHOLDER
from marketlake.queries.inputs import read_table


def replica_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate hashed surrogate keys for each replica row, using both current and legacy null handling."""
    key_cols = ["coin_id", "ingestion_date", "market_cap_rank", "sync_zone"]
    return read_table(spark, data_dir, "snapshot_replica").select(
        *key_cols,
        functions.generate_surrogate_key(key_cols).alias("surrogate_key"),
        functions.generate_surrogate_key(key_cols, nulls_as_empty=True).alias(
            "legacy_key"
        ),
    )


def _key_sql(null_value: str) -> str:
    key_cols = ("coin_id", "ingestion_date", "market_cap_rank", "sync_zone")
    return (
        "md5("
        + " || '-' || ".join(
            f"coalesce(CAST({name} AS VARCHAR), '{null_value}')" for name in key_cols
        )
        + ")"
    )


REPLICA_KEYS_SQL = f"""
    SELECT coin_id, ingestion_date, market_cap_rank, sync_zone,
           {_key_sql(NULL_PLACEHOLDER)} AS surrogate_key, {_key_sql("")} AS legacy_key
    FROM snapshot_replica"""


def withheld_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each asset's locked and burned supply, treating nulls as 0."""
    supply_cols = ["locked_supply", "burned_supply"]
    return read_table(spark, data_dir, "assets").select(
        "coin_id",
        *supply_cols,
        functions.safe_add(supply_cols).alias("withheld_supply"),
    )


WITHHELD_SUPPLY_SQL = """
    SELECT coin_id, locked_supply, burned_supply,
           coalesce(locked_supply, 0) + coalesce(burned_supply, 0) AS withheld_supply
    FROM assets"""


def free_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract locked and burned supply from each asset's issued supply, treating nulls as 0."""
    supply_cols = ["issued_supply", "locked_supply", "burned_supply"]
    return read_table(spark, data_dir, "assets").select(
        "coin_id",
        *supply_cols,
        functions.safe_subtract(supply_cols).alias("free_supply"),
    )


FREE_SUPPLY_SQL = """
    SELECT coin_id, issued_supply, locked_supply, burned_supply,
           coalesce(issued_supply, 0) - coalesce(locked_supply, 0) - coalesce(burned_supply, 0) AS free_supply
    FROM assets"""


def snapshot_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each snapshot's turnover and implied price, returning null where the denominator is 0."""
    return read_table(spark, data_dir, "market_snapshots").select(
        "coin_id",
        "ingestion_date",
        functions.safe_divide("total_volume_usd", "market_cap_usd").alias("turnover"),
        functions.safe_divide("market_cap_usd", "circulating_supply").alias(
            "implied_price_usd"
        ),
    )


SNAPSHOT_RATIOS_SQL = """
    SELECT coin_id, ingestion_date, total_volume_usd / nullif(market_cap_usd, 0) AS turnover,
           market_cap_usd / nullif(circulating_supply, 0) AS implied_price_usd
    FROM market_snapshots"""


def change_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin 24-hour price changes into 16 equal-width buckets from -8 to 8 percent, plus underflow and overflow."""
    bucket = functions.width_bucket("price_change_pct_24h", -8, 8, 16)
    return read_table(spark, data_dir, "market_snapshots").select(
        "coin_id",
        "ingestion_date",
        "price_change_pct_24h",
        bucket.alias("change_bucket"),
    )


CHANGE_BUCKETS_SQL = """
    SELECT coin_id, ingestion_date, price_change_pct_24h,
           CASE WHEN price_change_pct_24h < -8 THEN 0 WHEN price_change_pct_24h >= 8 THEN 17
                ELSE CAST(floor(price_change_pct_24h) AS BIGINT) + 9 END AS change_bucket
    FROM market_snapshots"""


def visitor_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the haversine distance between the visitor and the venue for each visit, in miles and kilometres."""
    visits = read_table(spark, data_dir, "asset_visits").alias("visit")
    venues = read_table(spark, data_dir, "venues").alias("venue")
    coordinates = (
        "visit.latitude",
        "visit.longitude",
        "venue.latitude",
        "venue.longitude",
    )
    distances = [
        functions.haversine_distance(*coordinates, unit).alias(f"distance_{unit}")
        for unit in ("mi", "km")
    ]
    return visits.join(venues, "venue_id", "left").select(
        "visit_id", "venue_id", *distances
    )


VISITOR_DISTANCES_SQL = """
    WITH angles AS (
        SELECT visit_id, venue_id,
               pow(sin(radians((b.latitude - a.latitude) / 2)), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude))
                   * pow(sin(radians((b.longitude - a.longitude) / 2)), 2) AS h
        FROM asset_visits a LEFT JOIN venues b USING (venue_id))
    SELECT visit_id, venue_id,
           asin(sqrt(CASE WHEN h > 1 THEN 1 WHEN h < 0 THEN 0 ELSE h END)) * 7922 AS distance_mi,
           distance_mi * 1.60934 AS distance_km
    FROM angles"""


def visited_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the host from each visited URL."""
    host = functions.get_url_host("page_url").alias("url_host")
    return read_table(spark, data_dir, "asset_visits").select(
        "visit_id", "page_url", host
    )


URL_HOST_SQL = """regexp_extract(
    replace(replace(replace(page_url, 'android-app://', ''), 'http://', ''), 'https://', ''), '^[^/?]*')"""
VISITED_HOSTS_SQL = (
    f"SELECT visit_id, page_url, {URL_HOST_SQL} AS url_host FROM asset_visits"
)


def visited_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the path from each visited URL."""
    path = functions.get_url_path("page_url").alias("url_path")
    return read_table(spark, data_dir, "asset_visits").select(
        "visit_id", "page_url", path
    )


VISITED_PATHS_SQL = """
    SELECT visit_id, page_url,
           CASE WHEN contains(rest, '/') THEN regexp_extract(rest, '/([^?]*)', 1)
                WHEN contains(rest, '?') THEN '' ELSE rest END AS url_path
    FROM (SELECT *, replace(replace(page_url, 'http://', ''), 'https://', '') AS rest FROM asset_visits)"""


def visited_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ``utm_source``, ``utm_campaign`` and ``id`` query parameters from each visited URL."""
    return read_table(spark, data_dir, "asset_visits").select(
        "visit_id",
        functions.get_url_parameter("page_url", "utm_source").alias("utm_source"),
        functions.get_url_parameter("page_url", "utm_campaign").alias("utm_campaign"),
        functions.get_url_parameter("page_url", "id").alias("id_parameter"),
    )


def url_parameter_sql(name: str) -> str:
    """Build a DuckDB SQL expression that extracts a query parameter from ``page_url``."""
    return f"nullif(regexp_extract(page_url, '(?s){name}=(.*?)(&|{name}=|$)', 1), '')"


VISITED_PARAMETERS_SQL = f"""
    SELECT visit_id, {url_parameter_sql("utm_source")} AS utm_source,
           {url_parameter_sql("utm_campaign")} AS utm_campaign, {url_parameter_sql("id")} AS id_parameter
    FROM asset_visits"""
