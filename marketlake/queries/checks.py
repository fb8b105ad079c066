"""Data quality checks on individual market tables. Each returns its violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import quality
from marketlake.catalog.warehouse import Warehouse
from marketlake.quality import Check
from marketlake.quality.rows import is_empty_string
from marketlake.queries.inputs import read_table

# Open-ended listing periods use a far-future sentinel end date.
PERIOD_END = "coalesce(valid_to, DATE '2099-01-01')"


def snapshots_without_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots with a null price."""
    return quality.not_null(
        read_table(spark, data_dir, "market_snapshots"), "current_price_usd"
    )


SNAPSHOTS_WITHOUT_PRICE_SQL = (
    "SELECT * FROM market_snapshots WHERE current_price_usd IS NULL"
)


def extreme_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots whose 24-hour price change isn't strictly between -10 and 10 percent."""
    snapshots = read_table(spark, data_dir, "market_snapshots")
    return quality.accepted_range(
        snapshots, "price_change_pct_24h", -10, 10, inclusive=False
    )


EXTREME_CHANGES_SQL = (
    "SELECT * FROM market_snapshots WHERE abs(price_change_pct_24h) >= 10"
)


def prices_outside_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots whose price is outside the expected range in the asset catalog."""
    prices = read_table(spark, data_dir, "market_snapshots").select(
        "coin_id", "ingestion_date", "current_price_usd"
    )
    price_bounds = read_table(spark, data_dir, "assets").select(
        "coin_id", "price_floor_usd", "price_ceiling_usd"
    )
    return quality.accepted_range(
        prices.join(price_bounds, "coin_id"),
        "current_price_usd",
        "price_floor_usd",
        "price_ceiling_usd",
    )


PRICES_OUTSIDE_BAND_SQL = """
    SELECT coin_id, ingestion_date, current_price_usd, price_floor_usd, price_ceiling_usd
    FROM market_snapshots JOIN assets USING (coin_id)
    WHERE current_price_usd NOT BETWEEN price_floor_usd AND price_ceiling_usd"""


def prices_outside_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots whose price isn't between their 24-hour low and high."""
    condition = "low_24h_usd <= current_price_usd AND current_price_usd <= high_24h_usd"
    return quality.expression_is_true(
        read_table(spark, data_dir, "market_snapshots"), condition
    )


PRICES_OUTSIDE_DAY_RANGE_SQL = """
    SELECT * FROM market_snapshots WHERE current_price_usd < low_24h_usd OR current_price_usd > high_24h_usd"""


def blank_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assets whose name is empty or only spaces, flagging names that are empty before trimming."""
    return quality.not_empty_string(
        read_table(spark, data_dir, "assets"), "coin_name"
    ).select(
        "coin_id",
        F.trim("coin_name").alias("coin_name"),
        is_empty_string("coin_name", trim_whitespace=False).alias("fails_untrimmed"),
    )


BLANK_NAMES_SQL = """
    SELECT coin_id, '' AS coin_name, assets.coin_name = '' AS fails_untrimmed
    FROM assets WHERE regexp_full_match(assets.coin_name, ' *')"""


def repeated_visit_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate visit IDs."""
    return quality.unique(read_table(spark, data_dir, "asset_visits"), "visit_id")


REPEATED_VISIT_IDS_SQL = """
    SELECT visit_id AS unique_field, count(*) AS n_records
    FROM asset_visits GROUP BY visit_id HAVING count(visit_id) > 1"""


def repeated_replica_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (asset, date) keys in the replica."""
    replica = read_table(spark, data_dir, "snapshot_replica")
    return quality.unique_combination_of_columns(replica, ["coin_id", "ingestion_date"])


REPEATED_REPLICA_KEYS_SQL = "SELECT coin_id, ingestion_date FROM snapshot_replica GROUP BY ALL HAVING count(*) > 1"


def unknown_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing statuses outside the three accepted values, with their counts."""
    assets = read_table(spark, data_dir, "assets")
    return quality.accepted_values(
        assets, "listing_status", ["active", "delisted", "preview"]
    )


UNKNOWN_STATUSES_SQL = """
    SELECT listing_status AS value_field, count(*) AS n_records
    FROM assets WHERE listing_status NOT IN ('active', 'delisted', 'preview') GROUP BY ALL"""


def forbidden_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disallowed device labels found in the visits table."""
    visits = read_table(spark, data_dir, "asset_visits")
    return quality.not_accepted_values(
        visits, "device", ["", "desktop", "Kiosk", "Trader's Desk"]
    )


FORBIDDEN_DEVICES_SQL = """
    SELECT DISTINCT device AS value_field
    FROM asset_visits WHERE device IN ('', 'desktop', 'Kiosk', 'Trader''s Desk')"""


def assets_without_max_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assets whose maximum supply is null in every snapshot."""
    return quality.at_least_one(
        read_table(spark, data_dir, "market_snapshots"), "max_supply", by="coin_id"
    )


ASSETS_WITHOUT_MAX_SUPPLY_SQL = """
    SELECT coin_id, CAST(0 AS BIGINT) AS filler_column
    FROM market_snapshots GROUP BY coin_id HAVING bool_and(max_supply IS NULL)"""


def constant_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assets whose price never changes."""
    return quality.not_constant(
        read_table(spark, data_dir, "market_snapshots"),
        "current_price_usd",
        by="coin_id",
    )


CONSTANT_PRICES_SQL = """
    SELECT coin_id, count(DISTINCT current_price_usd) AS filler_column
    FROM market_snapshots GROUP BY coin_id HAVING filler_column = 1"""


def sparse_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assets whose 24-hour price change is non-null in less than 95% of their snapshots."""
    snapshots = read_table(spark, data_dir, "market_snapshots")
    return quality.not_null_proportion(
        snapshots, "price_change_pct_24h", at_least=0.95, by="coin_id"
    )


SPARSE_CHANGES_SQL = """
    SELECT coin_id, count(price_change_pct_24h) / count(*) AS not_null_proportion
    FROM market_snapshots GROUP BY coin_id HAVING 20 * count(price_change_pct_24h) < 19 * count(*)"""


def replica_day_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps and duplicate dates in each asset's daily time series in the replica."""
    replica = read_table(spark, data_dir, "snapshot_replica")
    return quality.sequential_values(
        replica, "ingestion_date", datepart="day", by="coin_id"
    )


REPLICA_DAY_BREAKS_SQL = """
    SELECT coin_id, ingestion_date,
           lag(ingestion_date) OVER (PARTITION BY coin_id ORDER BY ingestion_date) AS previous_ingestion_date
    FROM snapshot_replica WHERE ingestion_date IS NOT NULL QUALIFY ingestion_date - previous_ingestion_date <> 1"""


def visit_counter_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps and duplicates in the visit ID sequence across the whole table."""
    return quality.sequential_values(
        read_table(spark, data_dir, "asset_visits"), "visit_id"
    )


VISIT_COUNTER_BREAKS_SQL = """
    SELECT visit_id, lag(visit_id) OVER (ORDER BY visit_id) AS previous_visit_id
    FROM asset_visits QUALIFY visit_id - previous_visit_id <> 1"""


def _range_breaks_sql(
    ranges_sql: str, partition_clause: str, bounds_op: str, next_range_op: str
) -> str:
    return f"""
        SELECT * EXCLUDE (is_last), coalesce(lower_bound {bounds_op} upper_bound, false) AS bounds_ok,
               is_last OR coalesce(upper_bound {next_range_op} next_lower_bound, false) AS next_ok
        FROM (SELECT *, lead(lower_bound) OVER sequence AS next_lower_bound, lead(1) OVER sequence IS NULL AS is_last
              FROM ({ranges_sql}) WINDOW sequence AS ({partition_clause} ORDER BY lower_bound NULLS LAST, upper_bound NULLS LAST))
        WHERE NOT bounds_ok OR NOT next_ok"""


_PERIODS_SQL = f"SELECT coin_id, venue_id, valid_from AS lower_bound, {PERIOD_END} AS upper_bound FROM listing_periods"


def overlapping_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overlapping, zero-length or inverted listing periods per asset and venue."""
    periods = read_table(spark, data_dir, "listing_periods")
    return quality.mutually_exclusive_ranges(
        periods, "valid_from", PERIOD_END, ["coin_id", "venue_id"]
    )


OVERLAPPING_LISTINGS_SQL = _range_breaks_sql(
    _PERIODS_SQL, "PARTITION BY coin_id, venue_id", "<", "<="
)


def interrupted_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing periods that don't end exactly where the next one starts, per asset and venue."""
    periods = read_table(spark, data_dir, "listing_periods")
    return quality.mutually_exclusive_ranges(
        periods,
        "valid_from",
        PERIOD_END,
        ["coin_id", "venue_id"],
        gaps="not_allowed",
        zero_length_range_allowed=True,
    )


INTERRUPTED_LISTINGS_SQL = _range_breaks_sql(
    _PERIODS_SQL, "PARTITION BY coin_id, venue_id", "<=", "="
)


def overlapping_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that didn't finish before the next one started, across the whole log."""
    requests = read_table(spark, data_dir, "api_responses")
    return quality.mutually_exclusive_ranges(
        requests,
        "requested_at",
        "answered_at",
        gaps="required",
        zero_length_range_allowed=True,
    )


OVERLAPPING_REQUESTS_SQL = _range_breaks_sql(
    "SELECT requested_at AS lower_bound, answered_at AS upper_bound FROM api_responses",
    "",
    "<=",
    "<",
)


def low_above_high(snapshots: DataFrame) -> DataFrame:
    """Return snapshots whose 24-hour low exceeds their high. Used as a custom check."""
    return snapshots.filter("low_24h_usd > high_24h_usd")


HISTORY_CHECKS = [
    Check(
        "market_snapshots",
        "not_null",
        {"column": "ingestion_date"},
        name="date_present",
    ),
    Check(
        "market_snapshots",
        "not_null",
        {"column": "current_price_usd"},
        name="price_present",
        severity="warn",
    ),
    Check(
        "market_snapshots",
        "accepted_range",
        {"column": "market_cap_rank", "min_value": 1, "max_value": 100},
        name="rank_in_range",
        where="ingestion_date >= DATE '2025-02-20'",
        error_if="> 1000",
    ),
    Check("market_snapshots", low_above_high, name="low_not_above_high"),
    Check(
        "market_snapshots",
        "relationships_where",
        {"column": "coin_id", "to": "assets", "field": "coin_id"},
        name="coin_in_catalog",
        warn_if="> 100",
        error_if="> 10000",
    ),
    Check(
        "snapshot_replica",
        "unique_combination_of_columns",
        {"combination_of_columns": ["coin_id", "ingestion_date"]},
        name="replica_key_unique",
    ),
    Check(
        "market_snapshots",
        "equal_rowcount",
        {"other": "snapshot_replica", "strict": True},
        name="replica_rowcount",
    ),
]


def history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``HISTORY_CHECKS`` on the history table and its replica, storing each check's failing rows."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("market_snapshots", "snapshot_replica", "assets")
    }
    warehouse = Warehouse.scratch(spark)
    report = quality.audit(
        tables,
        HISTORY_CHECKS,
        warehouse.table("audit", "check_results"),
        warehouse.failures,
    )
    return quality.require_no_faults(report).select("check_name", "failures", "status")


HISTORY_AUDIT_SQL = f"""
    SELECT check_name, failures,
           CASE WHEN failures > error_above THEN 'error' WHEN failures > warn_above THEN 'warn'
                ELSE 'pass' END AS status
    FROM (VALUES
        ('date_present', 0, 0, (SELECT count(*) FROM market_snapshots WHERE ingestion_date IS NULL)),
        ('price_present', 0, NULL, (SELECT count(*) FROM market_snapshots WHERE current_price_usd IS NULL)),
        ('rank_in_range', 0, 1000, (SELECT count(*) FROM market_snapshots
            WHERE market_cap_rank NOT BETWEEN 1 AND 100 AND ingestion_date >= DATE '2025-02-20')),
        ('low_not_above_high', 0, 0, (SELECT count(*) FROM market_snapshots WHERE low_24h_usd > high_24h_usd)),
        ('coin_in_catalog', 100, 10000, (SELECT count(coin_id) FROM market_snapshots ANTI JOIN assets USING (coin_id))),
        ('replica_key_unique', 0, 0, (SELECT count(*) FROM ({REPEATED_REPLICA_KEYS_SQL}))),
        ('replica_rowcount', 0, 0,
            abs((SELECT count(*) FROM market_snapshots) - (SELECT count(*) FROM snapshot_replica)))
    ) checks(check_name, warn_above, error_above, failures)"""
