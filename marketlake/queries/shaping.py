"""Queries that use the table operators to project, reshape, aggregate, union and generate rows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import operators
from marketlake.catalog.tables import materialize_table
from marketlake.catalog.warehouse import Warehouse
from marketlake.queries.inputs import read_table


def _visit_date() -> Column:
    return F.col("visited_at").cast("date").alias("visit_date")


def asset_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assets without the description and price bounds, renaming columns to avoid name collisions in joins."""
    assets = read_table(spark, data_dir, "assets")
    excluded_columns = [
        "ABOUT_TEXT",
        "Price_Floor_USD",
        "price_ceiling_usd",
        "no_such_column",
    ]
    return assets.select(
        operators.star(assets, except_=excluded_columns, prefix="asset_", suffix="_now")
    )


ASSET_FACTS_SQL = r"""
    SELECT COLUMNS('(.*)') AS 'asset_\1_now'
    FROM (SELECT * EXCLUDE (about_text, price_floor_usd, price_ceiling_usd) FROM assets)"""


def assets_without_empty_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assets table with empty strings replaced by null."""
    return operators.nullcheck_table(read_table(spark, data_dir, "assets"))


ASSETS_WITHOUT_EMPTY_STRINGS_SQL = """
    SELECT * REPLACE (
        nullif(coin_id, '') AS coin_id, nullif(symbol, '') AS symbol, nullif(coin_name, '') AS coin_name,
        nullif(category, '') AS category, nullif(listing_status, '') AS listing_status,
        nullif(about_text, '') AS about_text)
    FROM assets"""


def snapshot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the snapshot history to one row per asset, day and numeric metric."""
    non_numeric_columns = [
        "symbol",
        "coin_name",
        "ath_date",
        "atl_date",
        "coin_last_updated_at",
        "ingestion_timestamp",
    ]
    snapshots = read_table(spark, data_dir, "market_snapshots")
    return operators.unpivot(
        snapshots,
        "double",
        exclude=["coin_id", "ingestion_date"],
        remove=non_numeric_columns,
    )


SNAPSHOT_METRICS_SQL = """
    SELECT coin_id, ingestion_date, field_name, value
    FROM (SELECT * EXCLUDE (symbol, coin_name, ath_date, atl_date, coin_last_updated_at, ingestion_timestamp)
                   REPLACE (CAST(market_cap_rank AS DOUBLE) AS market_cap_rank) FROM market_snapshots)
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (coin_id, ingestion_date))))"""


def asset_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the descriptive columns of the assets table, casting every value to string."""
    to_drop = [
        "about_text",
        "price_floor_usd",
        "price_ceiling_usd",
        "issued_supply",
        "locked_supply",
        "burned_supply",
    ]
    return operators.unpivot(
        read_table(spark, data_dir, "assets"), exclude=["coin_id"], remove=to_drop
    )


ASSET_ATTRIBUTES_SQL = """
    SELECT coin_id, field_name, value
    FROM (SELECT coin_id, symbol, coin_name, category, listing_status,
                 CAST(is_stablecoin AS VARCHAR) AS is_stablecoin, CAST(listed_on AS VARCHAR) AS listed_on FROM assets)
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (coin_id))))"""


def visits_by_day_venue_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct visits and distinct visitors per day, venue and device."""
    visits = read_table(spark, data_dir, "asset_visits")
    return operators.group_by(
        visits.select(_visit_date(), "venue_id", "device", "visit_id", "visitor_id"), 3
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("visit_id").alias("n_visits"),
        F.count_distinct("visitor_id").alias("n_visitors"),
    )


VISITS_BY_DAY_VENUE_DEVICE_SQL = """
    SELECT CAST(visited_at AS DATE) AS visit_date, venue_id, device, count(*) AS n_rows,
           count(DISTINCT visit_id) AS n_visits, count(DISTINCT visitor_id) AS n_visitors
    FROM asset_visits GROUP BY ALL"""


def most_visited_on_desktop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 assets with the most desktop visits."""
    visits = read_table(spark, data_dir, "asset_visits")
    return operators.get_column_values(
        visits, "coin_id", max_records=50, where="device = 'Desktop'"
    )


MOST_VISITED_ON_DESKTOP_SQL = """
    SELECT row_number() OVER (ORDER BY count(*) DESC, coin_id NULLS LAST) AS position,
           coin_id AS value, count(*) AS n_rows
    FROM asset_visits WHERE device = 'Desktop' GROUP BY coin_id QUALIFY position <= 50"""


def visits_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per asset, pivoted on a fixed list of devices."""
    devices = [
        "Desktop",
        "Mobile Web",
        "mobile-app",
        "Trader's Desk",
        "3rd Widget",
        "Kiosk",
    ]
    pivot_exprs = operators.pivot(
        "device", devices, suffix="_visits", quote_identifiers=False
    )
    return (
        read_table(spark, data_dir, "asset_visits").groupBy("coin_id").agg(*pivot_exprs)
    )


VISITS_PER_DEVICE_SQL = """
    SELECT coin_id, count(*) FILTER (device = 'Desktop') AS desktop_visits,
           count(*) FILTER (device = 'Mobile Web') AS mobile_web_visits,
           count(*) FILTER (device = 'mobile-app') AS mobile_app_visits,
           count(*) FILTER (device = 'Trader''s Desk') AS traders_desk_visits,
           count(*) FILTER (device = '3rd Widget') AS _3rd_widget_visits,
           count(*) FILTER (device = 'Kiosk') AS kiosk_visits
    FROM asset_visits GROUP BY coin_id"""


def visitors_per_device_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct visitors per day, pivoted on overlapping device classes."""
    pivot_exprs = operators.pivot(
        "device",
        ["desktop", "mobile%", "%desk%"],
        agg="count",
        cmp="ilike",
        prefix="visitors_",
        then_value="visitor_id",
        else_value=None,
        quote_identifiers=False,
        distinct=True,
    )
    return (
        read_table(spark, data_dir, "asset_visits")
        .groupBy(_visit_date())
        .agg(*pivot_exprs)
    )


VISITORS_PER_DEVICE_CLASS_SQL = """
    SELECT CAST(visited_at AS DATE) AS visit_date,
           count(DISTINCT visitor_id) FILTER (lower(device) = 'desktop') AS visitors_desktop,
           count(DISTINCT visitor_id) FILTER (starts_with(lower(device), 'mobile')) AS visitors_mobile,
           count(DISTINCT visitor_id) FILTER (contains(lower(device), 'desk')) AS visitors_desk
    FROM asset_visits GROUP BY ALL"""


def market_cap_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the daily market cap pivoted on asset category, and return it unpivoted."""
    categories = read_table(spark, data_dir, "assets").select("coin_id", "category")
    snapshots = read_table(spark, data_dir, "market_snapshots").join(
        categories, "coin_id", "left"
    )
    wide_df = operators.pivot_discovered(
        snapshots, "ingestion_date", "category", "market_cap_usd", "cap_", categories
    )
    materialized_df = materialize_table(
        wide_df, Warehouse.scratch(spark).table("marts", "market_cap_by_category")
    )
    return operators.unpivot(
        materialized_df,
        "double",
        ["ingestion_date"],
        field_name="column_name",
        value_name="market_cap_usd",
    )


MARKET_CAP_BY_CATEGORY_SQL = """
    WITH labelled AS (
        SELECT coin_id, regexp_replace(
                   regexp_replace(lower('cap_' || category), '[ -]+', '_', 'g'), '[^a-z0-9_]', '', 'g') AS column_name
        FROM assets WHERE category IS NOT NULL
    ), cells AS (
        SELECT ingestion_date, unnest((SELECT list(DISTINCT column_name) FROM labelled)) AS column_name
        FROM (SELECT DISTINCT ingestion_date FROM market_snapshots))
    SELECT ingestion_date, column_name, coalesce(sum(market_cap_usd), 0) AS market_cap_usd
    FROM cells LEFT JOIN (FROM market_snapshots JOIN labelled USING (coin_id)) USING (ingestion_date, column_name)
    GROUP BY ALL"""


def latest_replica_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the replica, keeping the most recently synced row per asset and date."""
    order_by = [
        "synced_at",
        "symbol",
        "current_price_usd",
        "market_cap_usd",
        "market_cap_rank",
        "sync_zone",
    ]
    replica = read_table(spark, data_dir, "snapshot_replica")
    return operators.deduplicate(
        replica,
        ["coin_id", "ingestion_date"],
        [F.desc_nulls_last(name) for name in order_by],
    )


LATEST_REPLICA_ROWS_SQL = """
    SELECT DISTINCT ON (coin_id, ingestion_date) * FROM snapshot_replica
    ORDER BY synced_at DESC NULLS LAST, symbol DESC NULLS LAST, current_price_usd DESC NULLS LAST,
             market_cap_usd DESC NULLS LAST, market_cap_rank DESC NULLS LAST, sync_zone DESC NULLS LAST"""


def replica_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated replica, then upsert the snapshot history to correct drift and restore missing rows."""
    merge_keys = ["coin_id", "ingestion_date"]
    columns = [
        "coin_id",
        "symbol",
        "current_price_usd",
        "market_cap_usd",
        "ingestion_date",
    ]
    table = replace(
        Warehouse.scratch(spark).table("staging", "replica"),
        partition_by=("ingestion_date",),
    )
    operators.upsert(
        latest_replica_rows(spark, data_dir).select(*columns), table, merge_keys
    )
    operators.upsert(
        read_table(spark, data_dir, "market_snapshots").select(*columns),
        table,
        merge_keys,
    )
    return table.read()


REPLICA_REPAIRED_SQL = f"""
    SELECT DISTINCT ON (coin_id, ingestion_date) coin_id, symbol, current_price_usd, market_cap_usd, ingestion_date
    FROM (SELECT *, 1 AS priority FROM market_snapshots
          UNION ALL BY NAME SELECT *, 2 AS priority FROM ({LATEST_REPLICA_ROWS_SQL}))
    ORDER BY priority"""


def replica_and_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the replica and snapshot history rows that have a positive price, adding a source column."""
    return operators.union_relations(
        {
            name: read_table(spark, data_dir, name)
            for name in ("snapshot_replica", "market_snapshots")
        },
        column_override={"market_cap_rank": "string"},
        include=[
            "COIN_ID",
            "Ingestion_Date",
            "symbol",
            "coin_name",
            "market_cap_usd",
            "market_cap_rank",
            "sync_zone",
        ],
        where="current_price_usd > 0",
    )


REPLICA_AND_HISTORY_SQL = """
    SELECT source_relation, coin_id, ingestion_date, symbol, market_cap_usd,
           CAST(market_cap_rank AS VARCHAR) AS market_cap_rank, sync_zone, coin_name
    FROM (SELECT 'snapshot_replica' AS source_relation, * FROM snapshot_replica
          UNION ALL BY NAME SELECT 'market_snapshots' AS source_relation, * FROM market_snapshots)
    WHERE current_price_usd > 0"""


def raw_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the integers from 1 to the raw table's row count."""
    return operators.generate_series(
        spark, read_table(spark, data_dir, "raw_market").count()
    )


RAW_ROW_NUMBERS_SQL = "SELECT row_number() OVER () AS generated_number FROM raw_market"


def load_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a minute-grain date spine from the first raw load up to the last, including minutes with no loads."""
    raw_df = read_table(spark, data_dir, "raw_market")
    first_load, last_load = raw_df.agg(
        F.min("ingestion_timestamp"), F.max("ingestion_timestamp")
    ).first()
    if first_load is None:
        raise ValueError("the raw table has no loads")
    return operators.date_spine(spark, "minute", first_load, last_load)


LOAD_MINUTES_SQL = """
    SELECT first_load + to_minutes(unnest(range(date_diff('minute', first_load, last_load)))) AS date_minute
    FROM (SELECT min(ingestion_timestamp) AS first_load, max(ingestion_timestamp) AS last_load FROM raw_market)"""
