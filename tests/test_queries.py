"""Tests that each built-in query matches its reference SQL on the sample tables."""

import pytest

from marketlake.queries import (
    checks,
    comparisons,
    configured_suite,
    derived_columns,
    ingestion,
    marts,
    monitoring,
    reports,
    shaping,
    staging,
)
from tests.support import assert_matches_sql, data_dir, sample_folders

QUERIES_AND_SQL = [
    (checks.snapshots_without_price, checks.SNAPSHOTS_WITHOUT_PRICE_SQL),
    (checks.extreme_changes, checks.EXTREME_CHANGES_SQL),
    (checks.prices_outside_band, checks.PRICES_OUTSIDE_BAND_SQL),
    (checks.prices_outside_day_range, checks.PRICES_OUTSIDE_DAY_RANGE_SQL),
    (checks.blank_names, checks.BLANK_NAMES_SQL),
    (checks.repeated_visit_ids, checks.REPEATED_VISIT_IDS_SQL),
    (checks.repeated_replica_keys, checks.REPEATED_REPLICA_KEYS_SQL),
    (checks.unknown_statuses, checks.UNKNOWN_STATUSES_SQL),
    (checks.forbidden_devices, checks.FORBIDDEN_DEVICES_SQL),
    (checks.assets_without_max_supply, checks.ASSETS_WITHOUT_MAX_SUPPLY_SQL),
    (checks.constant_prices, checks.CONSTANT_PRICES_SQL),
    (checks.sparse_changes, checks.SPARSE_CHANGES_SQL),
    (checks.replica_day_breaks, checks.REPLICA_DAY_BREAKS_SQL),
    (checks.visit_counter_breaks, checks.VISIT_COUNTER_BREAKS_SQL),
    (checks.overlapping_listings, checks.OVERLAPPING_LISTINGS_SQL),
    (checks.interrupted_listings, checks.INTERRUPTED_LISTINGS_SQL),
    (checks.overlapping_requests, checks.OVERLAPPING_REQUESTS_SQL),
    (checks.history_audit, checks.HISTORY_AUDIT_SQL),
    (comparisons.visits_to_inactive_assets, comparisons.VISITS_TO_INACTIVE_ASSETS_SQL),
    (comparisons.row_counts_by_date, comparisons.ROW_COUNTS_BY_DATE_SQL),
    (comparisons.row_counts_by_asset, comparisons.ROW_COUNTS_BY_ASSET_SQL),
    (comparisons.replica_excess_by_asset, comparisons.REPLICA_EXCESS_BY_ASSET_SQL),
    (comparisons.replica_differences, comparisons.REPLICA_DIFFERENCES_SQL),
    (
        comparisons.replica_differences_beyond_noise,
        comparisons.REPLICA_DIFFERENCES_BEYOND_NOISE_SQL,
    ),
    (
        comparisons.symbol_frequency_differences,
        comparisons.SYMBOL_FREQUENCY_DIFFERENCES_SQL,
    ),
    (comparisons.replica_reconciliation, comparisons.REPLICA_RECONCILIATION_SQL),
    (configured_suite.configured_audit, configured_suite.CONFIGURED_AUDIT_SQL),
    (derived_columns.replica_keys, derived_columns.REPLICA_KEYS_SQL),
    (derived_columns.withheld_supply, derived_columns.WITHHELD_SUPPLY_SQL),
    (derived_columns.free_supply, derived_columns.FREE_SUPPLY_SQL),
    (derived_columns.snapshot_ratios, derived_columns.SNAPSHOT_RATIOS_SQL),
    (derived_columns.change_buckets, derived_columns.CHANGE_BUCKETS_SQL),
    (derived_columns.visitor_distances, derived_columns.VISITOR_DISTANCES_SQL),
    (derived_columns.visited_hosts, derived_columns.VISITED_HOSTS_SQL),
    (derived_columns.visited_paths, derived_columns.VISITED_PATHS_SQL),
    (derived_columns.visited_parameters, derived_columns.VISITED_PARAMETERS_SQL),
    (ingestion.daily_market_run, ingestion.DAILY_MARKET_SQL),
    (ingestion.read_paged_json, ingestion.PAGE_OUTCOMES_SQL),
    (ingestion.failed_responses, ingestion.FAILED_RESPONSES_SQL),
    (ingestion.missing_pages, ingestion.MISSING_PAGES_SQL),
    (ingestion.dominance_revisions, ingestion.DOMINANCE_REVISIONS_SQL),
    (ingestion.staged_records, ingestion.STAGED_RECORDS_SQL),
    (ingestion.ingest_api_responses, ingestion.LANDED_RECORDS_SQL),
    (ingestion.append_archives, ingestion.APPENDED_ARCHIVES_SQL),
    (marts.daily_market_summary, marts.SUMMARY_SQL),
    (marts.market_dominance, marts.DOMINANCE_SQL),
    (marts.top_movers_daily, marts.MOVERS_SQL),
    (marts.top_dominance, marts.TOP_DOMINANCE_SQL),
    (marts.top_gainers_per_day, marts.TOP_GAINERS_SQL),
    (marts.daily_market_cap, marts.DAILY_MARKET_CAP_SQL),
    (marts.volume_share_by_day, marts.VOLUME_SHARE_SQL),
    (marts.all_time_movers, marts.ALL_TIME_MOVERS_SQL),
    (monitoring.recent_loads, monitoring.RECENT_LOADS_SQL),
    (monitoring.source_ages, monitoring.SOURCE_AGES_SQL),
    (monitoring.freshness_history, monitoring.FRESHNESS_HISTORY_SQL),
    (monitoring.stale_quotes, monitoring.STALE_QUOTES_SQL),
    (monitoring.layer_reconciliation, monitoring.LAYER_RECONCILIATION_SQL),
    (monitoring.missing_snapshot_days, monitoring.MISSING_SNAPSHOT_DAYS_SQL),
    (monitoring.unusual_changes, monitoring.UNUSUAL_CHANGES_SQL),
    (reports.active_listings_by_month, reports.ACTIVE_LISTINGS_SQL),
    (reports.change_histogram, reports.CHANGE_HISTOGRAM_SQL),
    (reports.campaign_traffic, reports.CAMPAIGN_TRAFFIC_SQL),
    (shaping.asset_facts, shaping.ASSET_FACTS_SQL),
    (shaping.assets_without_empty_strings, shaping.ASSETS_WITHOUT_EMPTY_STRINGS_SQL),
    (shaping.snapshot_metrics, shaping.SNAPSHOT_METRICS_SQL),
    (shaping.asset_attributes, shaping.ASSET_ATTRIBUTES_SQL),
    (shaping.visits_by_day_venue_device, shaping.VISITS_BY_DAY_VENUE_DEVICE_SQL),
    (shaping.most_visited_on_desktop, shaping.MOST_VISITED_ON_DESKTOP_SQL),
    (shaping.visits_per_device, shaping.VISITS_PER_DEVICE_SQL),
    (shaping.visitors_per_device_class, shaping.VISITORS_PER_DEVICE_CLASS_SQL),
    (shaping.market_cap_by_category, shaping.MARKET_CAP_BY_CATEGORY_SQL),
    (shaping.latest_replica_rows, shaping.LATEST_REPLICA_ROWS_SQL),
    (shaping.replica_repaired, shaping.REPLICA_REPAIRED_SQL),
    (shaping.replica_and_history, shaping.REPLICA_AND_HISTORY_SQL),
    (shaping.raw_row_numbers, shaping.RAW_ROW_NUMBERS_SQL),
    (shaping.load_minutes, shaping.LOAD_MINUTES_SQL),
    (staging.refresh_gate_outcomes, staging.GATE_OUTCOMES_SQL),
    (staging.transform_and_test, staging.STANDING_CHECKS_SQL),
    (staging.identified_payloads, staging.IDENTIFIED_PAYLOADS_SQL),
    (staging.flatten_payload, staging.TYPED_QUOTES_SQL),
    (staging.flatten_payload_lenient, staging.LENIENT_QUOTES_SQL),
    (staging.pending_loads, staging.PENDING_LOADS_SQL),
    (staging.stg_crypto_market, staging.STAGING_SQL),
    (staging.staging_merge_existing, staging.MERGED_STAGING_SQL),
    (staging.staging_incremental_runs, staging.INCREMENTAL_STAGING_SQL),
    (staging.staging_late_loads, staging.STAGING_SQL),
    (staging.staging_full_refresh, staging.REFRESHED_STAGING_SQL),
    (staging.staging_backfill, staging.BACKFILLED_STAGING_SQL),
    (staging.staging_past_bad_values, staging.STAGED_AND_QUARANTINED_SQL),
    (staging.backfill_rolled_back, staging.DOMINANCE_OF_FEED_SQL),
    (staging.marts_changed_dates, staging.REBUILT_MARTS_SQL),
    (staging.standing_check_failures, staging.STANDING_FAILURES_SQL),
]


@pytest.mark.parametrize("folder", sample_folders())
@pytest.mark.parametrize(
    "query, sql", QUERIES_AND_SQL, ids=[query.__name__ for query, _ in QUERIES_AND_SQL]
)
def test_query_matches_reference_sql(spark, query, sql, folder):
    assert_matches_sql(query(spark, data_dir(folder)), sql, data_dir(folder))


def test_dominance_report_is_sorted_by_date_and_rank(spark):
    rows = marts.market_dominance(spark, data_dir("sf0.01")).collect()
    sort_keys = [
        (row.report_date, row.market_cap_rank is None, row.market_cap_rank or 0)
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)
