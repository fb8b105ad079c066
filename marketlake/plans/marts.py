"""Data marts: daily market summary, market dominance and daily top movers.

Each mart row depends only on staging rows with the same date, so a mart table can be rebuilt
in full or incrementally for just the changed date partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.catalog.relations import Partition
from marketlake.catalog.tables import TableTransaction, materialize_view
from marketlake.catalog.warehouse import Warehouse
from marketlake.functions.arithmetic import percent_of
from marketlake.operators.aggregates import join_group_total
from marketlake.operators.columns import filter_not_null
from marketlake.operators.ranking import rank_both_ways, rank_both_ways_sql
from marketlake.session import run_concurrently

PRICE_CHANGE_COLUMN = "price_change_pct_24h"
IDENTITY_COLUMNS = ["report_date", "coin_id", "symbol", "coin_name"]
SUMMARY_COLUMNS = [
    *IDENTITY_COLUMNS,
    "current_price_usd",
    "high_24h_usd",
    "low_24h_usd",
    "price_range_usd",
    "price_change_24h_usd",
    PRICE_CHANGE_COLUMN,
    "market_cap_usd",
    "market_cap_rank",
    "total_volume_usd",
    "circulating_supply",
    "total_supply",
    "max_supply",
    "pct_supply_in_circulation",
]
DOMINANCE_COLUMNS = [
    *IDENTITY_COLUMNS,
    "market_cap_usd",
    "market_cap_rank",
    "total_market_cap_usd",
    "market_dominance_pct",
]
MOVER_COLUMNS = [
    *IDENTITY_COLUMNS,
    "current_price_usd",
    PRICE_CHANGE_COLUMN,
    "total_volume_usd",
    "market_cap_usd",
    "market_cap_rank",
    "rank_by_gain",
    "rank_by_loss",
]
SUMMARY = "daily_market_summary"
DOMINANCE = "market_dominance"
MOVERS = "top_movers_daily"
# Table metadata key recording the staging version that each mart partition was built from.
SOURCE_VERSIONS_KEY = "built_from"


def daily_market_summary(staging: DataFrame) -> DataFrame:
    """Return each snapshot with its 24-hour price range and circulating supply as a percentage of maximum supply."""
    derived_cols = {
        "price_range_usd": F.col("high_24h_usd") - F.col("low_24h_usd"),
        "pct_supply_in_circulation": percent_of(
            "circulating_supply", "max_supply", 2, positive_only=True
        ),
    }
    return _with_report_date(staging).withColumns(derived_cols).select(*SUMMARY_COLUMNS)


def market_dominance(staging: DataFrame) -> DataFrame:
    """Return each snapshot with the total tracked market cap for its date and its percentage of that total."""
    with_totals_df = join_group_total(
        _with_report_date(staging), "report_date", "market_cap_usd"
    )
    dominance_pct = percent_of("market_cap_usd", "total_market_cap_usd", 4)
    return with_totals_df.withColumn("market_dominance_pct", dominance_pct).select(
        *DOMINANCE_COLUMNS
    )


def top_movers_daily(staging: DataFrame) -> DataFrame:
    """Rank snapshots with a non-null 24-hour price change by gain and by loss within each date."""
    movers_df = filter_not_null(_with_report_date(staging), PRICE_CHANGE_COLUMN)
    return rank_both_ways(movers_df, "report_date", PRICE_CHANGE_COLUMN).select(
        *MOVER_COLUMNS
    )


def publish_summary(
    warehouse: Warehouse, dates: Collection[Partition] | None = None
) -> DataFrame:
    """Write the summary mart, in full or for the given dates, and return the rows written."""
    return _publish_mart(warehouse, SUMMARY, daily_market_summary, dates)


def publish_dominance(
    warehouse: Warehouse, dates: Collection[Partition] | None = None
) -> DataFrame:
    """Write the dominance mart, in full or for the given dates, and return the rows written."""

    def build_sorted_dominance(staging: DataFrame) -> DataFrame:
        return market_dominance(staging).sortWithinPartitions(
            "report_date", F.asc_nulls_last("market_cap_rank")
        )

    return _publish_mart(warehouse, DOMINANCE, build_sorted_dominance, dates)


def publish_movers(warehouse: Warehouse) -> DataFrame:
    """Publish :func:`top_movers_daily` as a view over the staging table, and return its rows.

    Filters on ``report_date`` prune staging partitions, so querying one day scans only that day.
    """
    warehouse.staging.attach()
    staging_table = warehouse.staging.identifier
    movers_sql = f"(SELECT *, ingestion_date AS report_date FROM {staging_table} WHERE {PRICE_CHANGE_COLUMN} IS NOT NULL)"
    ranked_sql = rank_both_ways_sql(
        movers_sql, ["report_date"], PRICE_CHANGE_COLUMN, null_keys=False
    )
    query = f"SELECT {', '.join(MOVER_COLUMNS)} FROM ({ranked_sql})"
    return materialize_view(query, warehouse.table("marts", MOVERS))


def publish_marts(warehouse: Warehouse, rebuild: bool = False) -> set[Partition]:
    """Refresh the two mart tables and the movers view from staging, and return the dates written.

    Each table records the staging partition versions it was built from, so only stale partitions are
    rebuilt, regardless of which job changed them. Detecting them needs no file listing, so a daily run
    processes one day of data however long the history is. ``rebuild`` forces a full refresh.
    """
    fingerprints = warehouse.staging.fingerprints()
    written_dates = set()
    jobs = [partial(publish_movers, warehouse)]
    for name, publish in ((SUMMARY, publish_summary), (DOMINANCE, publish_dominance)):
        table = warehouse.table("marts", name)
        mart_version = table.version()
        built_from = (
            set() if rebuild else set(mart_version.notes.get(SOURCE_VERSIONS_KEY, ()))
        )
        if rebuild and mart_version.notes.get(SOURCE_VERSIONS_KEY):
            # Clear the source versions so that, if this run is interrupted, the next treats every date as stale.
            TableTransaction(table).publish({SOURCE_VERSIONS_KEY: []})
        stale_dates = {
            day
            for day, fingerprint in fingerprints.items()
            if fingerprint not in built_from
        }
        if not built_from:
            jobs.append(partial(publish, warehouse))
        elif stale_dates or mart_version.folders.keys() - fingerprints.keys():
            jobs.append(partial(publish, warehouse, stale_dates))
        else:
            jobs.append(table.attach)
        written_dates |= stale_dates
    run_concurrently(warehouse.spark, jobs)
    return written_dates


def get_mart_versions(warehouse: Warehouse) -> dict[Partition, str]:
    """Return a fingerprint per date that changes whenever that partition is written in staging or a mart table."""
    tables = [
        warehouse.staging,
        warehouse.table("marts", SUMMARY),
        warehouse.table("marts", DOMINANCE),
    ]
    versions = [table.fingerprints() for table in tables]
    return {
        day: " ".join(version.get(day, "") for version in versions)
        for day in versions[0]
    }


def _with_report_date(staging: DataFrame) -> DataFrame:
    return staging.withColumnRenamed("ingestion_date", "report_date")


def _publish_mart(
    warehouse: Warehouse,
    name: str,
    model: Callable[[DataFrame], DataFrame],
    dates: Collection[Partition] | None,
) -> DataFrame:
    table = warehouse.table("marts", name)
    staging_version = warehouse.staging.version()
    mart_df = model(warehouse.staging.read(dates, staging_version))
    if dates is None:
        table.replace(
            mart_df, {SOURCE_VERSIONS_KEY: sorted(staging_version.folders.values())}
        )
    else:
        mart_version = table.version()
        prev_built_from = set(mart_version.notes.get(SOURCE_VERSIONS_KEY, ()))
        built_from = sorted(
            folder
            for day, folder in staging_version.folders.items()
            if day in dates or folder in prev_built_from
        )
        deleted_dates = (
            mart_version.folders.keys() - staging_version.folders.keys()
            if staging_version.number
            else set()
        )
        table.replace_partitions(
            mart_df,
            {SOURCE_VERSIONS_KEY: built_from},
            dropped=deleted_dates | set(dates),
        )
    return table.read(dates).select(*mart_df.columns)
