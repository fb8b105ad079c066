"""Run every check type against the market tables, as configured in ``market_checks.json``."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from marketlake.catalog.warehouse import Warehouse
from marketlake.quality.suite import audit, checks_from_json
from marketlake.queries import checks, comparisons, monitoring
from marketlake.queries.inputs import read_table


def configured_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and report the configured checks. A check that can't run gets status ``fault``, and its cause is stored."""
    suite = checks_from_json(
        files(__package__).joinpath("market_checks.json").read_text(encoding="utf-8")
    )
    tables = {
        name: read_table(spark, data_dir, name)
        for name in {name for check in suite for name in check.tables}
    }
    report = audit(
        tables, suite, Warehouse.scratch(spark).table("audit", "custom_check_results")
    )
    return report.select("check_name", "failures", "status")


def _freshness_sql(
    check_name: str, table: str, warn_after: str, error_after: str
) -> str:
    return f"""
        SELECT '{check_name}', CAST(status <> 'pass' AS BIGINT), status
        FROM (SELECT CASE WHEN max(ingestion_timestamp) + INTERVAL {warn_after} >= '2025-03-31 03:00:00' THEN 'pass'
                          WHEN max(ingestion_timestamp) + INTERVAL {error_after} >= '2025-03-31 03:00:00' THEN 'warn'
                          ELSE 'error' END AS status FROM {table})"""


_VIOLATIONS_SQL = {
    "not_null": checks.SNAPSHOTS_WITHOUT_PRICE_SQL,
    "accepted_range": checks.EXTREME_CHANGES_SQL,
    "expression_is_true": checks.PRICES_OUTSIDE_DAY_RANGE_SQL,
    "not_empty_string": checks.BLANK_NAMES_SQL,
    "unique": checks.REPEATED_VISIT_IDS_SQL,
    "unique_combination_of_columns": checks.REPEATED_REPLICA_KEYS_SQL,
    "accepted_values": checks.UNKNOWN_STATUSES_SQL,
    "not_accepted_values": checks.FORBIDDEN_DEVICES_SQL,
    "at_least_one": checks.ASSETS_WITHOUT_MAX_SUPPLY_SQL,
    "not_constant": checks.CONSTANT_PRICES_SQL,
    "not_null_proportion": checks.SPARSE_CHANGES_SQL,
    "recency": monitoring.STALE_QUOTES_SQL,
    "sequential_values": checks.REPLICA_DAY_BREAKS_SQL,
    "mutually_exclusive_ranges": checks.OVERLAPPING_LISTINGS_SQL,
    "relationships_where": comparisons.VISITS_TO_INACTIVE_ASSETS_SQL,
    "equal_rowcount": comparisons.ROW_COUNTS_BY_DATE_SQL,
    "fewer_rows_than": comparisons.REPLICA_EXCESS_BY_ASSET_SQL,
    "equality": comparisons.REPLICA_DIFFERENCES_SQL,
    "cardinality_equality": comparisons.SYMBOL_FREQUENCY_DIFFERENCES_SQL,
}
_FAILURES_SQL = {
    "equal_rowcount": "sum(diff_count)",
    "fewer_rows_than": "sum(row_count_delta)",
    "equality": "count(*) + abs(count(*) - 2 * count(*) FILTER (which_diff = 'a_minus_b'))",
}
CONFIGURED_AUDIT_SQL = " UNION ALL ".join(
    [
        *(
            f"""SELECT '{check_name}' AS check_name,
                       CAST(coalesce({_FAILURES_SQL.get(check_name, "count(*)")}, 0) AS BIGINT) AS failures,
                       CASE WHEN failures = 0 THEN 'pass' ELSE 'error' END AS status FROM ({violations_sql})"""
            for check_name, violations_sql in _VIOLATIONS_SQL.items()
        ),
        _freshness_sql("market_freshness", "raw_market", "24 HOUR", "48 HOUR"),
        _freshness_sql("backfill_freshness", "raw_backfill", "60 DAY", "90 DAY"),
    ]
)
