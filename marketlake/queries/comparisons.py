"""Data quality checks that compare two market tables, mostly the history table and its replica."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake import quality
from marketlake.plans.reconciliation import reconcile_replica
from marketlake.queries import model_sql
from marketlake.queries.inputs import read_table


def _read_history_and_replica(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "market_snapshots"), read_table(
        spark, data_dir, "snapshot_replica"
    )


def _counts_sql(table: str, group_key: str) -> str:
    return f"(SELECT {group_key}, count(*) AS num_rows FROM {table} GROUP BY ALL)"


def _differences_sql(columns: str) -> str:
    history_sql = f"SELECT {columns} FROM market_snapshots"
    replica_sql = f"SELECT {columns} FROM snapshot_replica"
    return f"""
        SELECT 'a_minus_b' AS which_diff, * FROM ({history_sql} EXCEPT {replica_sql})
        UNION ALL SELECT 'b_minus_a', * FROM ({replica_sql} EXCEPT {history_sql})"""


def visits_to_inactive_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return desktop visits with no matching active asset in the catalog."""
    visits = read_table(spark, data_dir, "asset_visits")
    assets = read_table(spark, data_dir, "assets")
    return quality.relationships_where(
        visits,
        "coin_id",
        assets,
        "coin_id",
        "device = 'Desktop'",
        "listing_status = 'active'",
    )


VISITS_TO_INACTIVE_ASSETS_SQL = """
    SELECT coin_id AS id, CAST(NULL AS VARCHAR) AS right_id
    FROM asset_visits ANTI JOIN (FROM assets WHERE listing_status = 'active') USING (coin_id)
    WHERE device = 'Desktop' AND coin_id IS NOT NULL"""


def row_counts_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare history and replica row counts per date."""
    return quality.equal_rowcount(
        *_read_history_and_replica(spark, data_dir), by="ingestion_date"
    )


ROW_COUNTS_BY_DATE_SQL = f"""
    SELECT a.ingestion_date AS ingestion_date_a, b.ingestion_date AS ingestion_date_b,
           a.num_rows AS count_a, b.num_rows AS count_b, abs(a.num_rows - b.num_rows) AS diff_count
    FROM {_counts_sql("market_snapshots", "ingestion_date")} a
    FULL JOIN {_counts_sql("snapshot_replica", "ingestion_date")} b ON a.ingestion_date = b.ingestion_date"""


def row_counts_by_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare history and replica row counts per asset, using 0 where an asset is missing from one table."""
    return quality.equal_rowcount(
        *_read_history_and_replica(spark, data_dir), by="coin_id", strict=True
    )


ROW_COUNTS_BY_ASSET_SQL = f"""
    SELECT coalesce(a.coin_id, b.coin_id) AS coin_id, coalesce(a.num_rows, 0) AS count_a,
           coalesce(b.num_rows, 0) AS count_b, abs(count_a - count_b) AS diff_count
    FROM {_counts_sql("market_snapshots", "coin_id")} a
    FULL JOIN {_counts_sql("snapshot_replica", "coin_id")} b ON a.coin_id IS NOT DISTINCT FROM b.coin_id"""


def replica_excess_by_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the replica has fewer rows per asset than the history table, reporting the excess (1 for a tie)."""
    history, replica = _read_history_and_replica(spark, data_dir)
    return quality.fewer_rows_than(replica, history, by="coin_id")


REPLICA_EXCESS_BY_ASSET_SQL = f"""
    SELECT a.coin_id AS coin_id_a, b.coin_id AS coin_id_b, a.num_rows AS count_our_model,
           b.num_rows AS count_comparison_model,
           CASE sign(a.num_rows - b.num_rows) WHEN 1 THEN a.num_rows - b.num_rows WHEN 0 THEN 1 ELSE 0 END
               AS row_count_delta
    FROM {_counts_sql("snapshot_replica", "coin_id")} a
    FULL JOIN {_counts_sql("market_snapshots", "coin_id")} b ON a.coin_id = b.coin_id"""


def replica_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that differ between the history table and the replica, using exact comparison."""
    columns = [
        "coin_id",
        "ingestion_date",
        "symbol",
        "current_price_usd",
        "market_cap_rank",
    ]
    return quality.equality(
        *_read_history_and_replica(spark, data_dir), compare_columns=columns
    )


REPLICA_DIFFERENCES_SQL = _differences_sql(
    "coin_id, ingestion_date, symbol, current_price_usd, market_cap_rank"
)


def replica_differences_beyond_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that differ in any common column except ``symbol``, rounding numbers to four decimal places."""
    history, replica = _read_history_and_replica(spark, data_dir)
    common_cols = [name for name in replica.columns if name in history.columns]
    return quality.equality(
        history.select(common_cols),
        replica.select(common_cols),
        exclude_columns=["symbol"],
        precision=4,
    )


REPLICA_DIFFERENCES_BEYOND_NOISE_SQL = _differences_sql(f"""
    coin_id, ingestion_date, {model_sql.rounded("current_price_usd", 6, 4)} AS current_price_usd,
    {model_sql.rounded("market_cap_usd", 6, 4)} AS market_cap_usd, market_cap_rank""")


def symbol_frequency_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return symbols whose row counts differ between the history table and the replica."""
    history, replica = _read_history_and_replica(spark, data_dir)
    return quality.cardinality_equality(history, "symbol", replica, "symbol")


SYMBOL_FREQUENCY_DIFFERENCES_SQL = f"""
    SELECT symbol, num_rows
    FROM (FROM {_counts_sql("market_snapshots", "symbol")} UNION ALL FROM {_counts_sql("snapshot_replica", "symbol")})
    GROUP BY ALL HAVING count(*) = 1"""


def replica_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the replica's matching, changed, missing and extra keys, and its duplicate rows, per date."""
    return reconcile_replica(*_read_history_and_replica(spark, data_dir))


def _within_tolerance_sql(column: str) -> str:
    return f"""((h.{column} IS NULL AND r.{column} IS NULL)
        OR coalesce(abs(h.{column} - r.{column}) <= 1e-9 * abs(h.{column}), false))"""


REPLICA_RECONCILIATION_SQL = f"""
    WITH reduced AS (
        SELECT *, count(*) OVER (PARTITION BY coin_id, ingestion_date) AS copies FROM snapshot_replica
        QUALIFY row_number() OVER (PARTITION BY coin_id, ingestion_date
            ORDER BY synced_at DESC NULLS LAST, current_price_usd DESC NULLS LAST, market_cap_usd DESC NULLS LAST) = 1
    ), verdicts AS (
        SELECT coalesce(h.ingestion_date, r.ingestion_date) AS ingestion_date, coalesce(copies - 1, 0) AS surplus,
               CASE WHEN copies IS NULL THEN 'lost' WHEN h.present IS NULL THEN 'extra'
                    WHEN {_within_tolerance_sql("current_price_usd")} AND {_within_tolerance_sql("market_cap_usd")} THEN 'same'
                    ELSE 'changed' END AS verdict
        FROM (SELECT *, true AS present FROM market_snapshots) h FULL JOIN reduced r
            ON h.coin_id IS NOT DISTINCT FROM r.coin_id AND h.ingestion_date IS NOT DISTINCT FROM r.ingestion_date)
    SELECT ingestion_date, count(*) FILTER (verdict = 'same') AS n_same,
           count(*) FILTER (verdict = 'changed') AS n_changed,
           count(*) FILTER (verdict = 'lost') AS n_lost, count(*) FILTER (verdict = 'extra') AS n_extra,
           CAST(sum(surplus) AS BIGINT) AS n_surplus
    FROM verdicts GROUP BY ALL"""
