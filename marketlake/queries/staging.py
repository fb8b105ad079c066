"""Queries that build and incrementally update the staging table."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.catalog.warehouse import Warehouse
from marketlake.operators.incremental import incremental_filter
from marketlake.operators.joins import join_null_safe
from marketlake.operators.payloads import BAD_KEYS, require_json_key
from marketlake.operators.unions import union_all
from marketlake.plans import refresh
from marketlake.plans.marts import publish_marts
from marketlake.plans.staging import (
    NATURAL_KEY,
    QUOTE_COLUMNS,
    Quarantine,
    import_history,
    backfill_staging,
    create_staging_table,
    merge_new_loads,
    parse_quotes,
    update_staging,
)
from marketlake.plans.standing_checks import (
    STANDING_CHECKS,
    date_column,
    run_standing_checks,
)
from marketlake.queries import model_sql
from marketlake.queries.inputs import (
    read_table,
    read_text_table,
    create_warehouse_from_raw,
)
from marketlake.session import freeze, run_concurrently, create_small_df
from marketlake.sources.raw import append_raw

log = logging.getLogger(__name__)

# Staging columns that show which quote was retained after deduplication.
WINNER_COLUMNS = [
    *NATURAL_KEY,
    "ingestion_timestamp",
    "coin_last_updated_at",
    "current_price_usd",
    "market_cap_usd",
]
WINNER_COLUMNS_SQL = ", ".join(WINNER_COLUMNS)

FULL_BUILD_SQL = model_sql.deduplicate_quotes(model_sql.typed("raw_market"))
MERGED_SQL = model_sql.upsert_snapshots(
    model_sql.deduplicate_quotes(
        model_sql.typed(model_sql.loaded_after_snapshots("raw_market"))
    )
)
INCREMENTAL_BUILD_SQL = model_sql.deduplicate_quotes(
    f"""(
    WITH quotes AS (SELECT * FROM {model_sql.typed("raw_market")}), marks AS (
        SELECT batch_no, max(max(ingestion_timestamp)) OVER (
                   ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
        FROM quotes GROUP BY batch_no)
    SELECT * FROM quotes JOIN marks USING (batch_no) WHERE mark IS NULL OR ingestion_timestamp > mark)"""
)


def create_warehouse_with_history(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with its staging table seeded from ``market_snapshots``."""
    warehouse = Warehouse.scratch(spark)
    import_history(read_table(spark, data_dir, "market_snapshots"), warehouse.staging)
    return warehouse


def identified_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payloads with an id (required for staging) per day and source. A drop indicates a broken feed."""
    payloads_with_id = require_json_key(read_table(spark, data_dir, "raw_market"), "id")
    return payloads_with_id.groupBy(
        F.col("ingestion_timestamp").cast("date").alias("load_date"), "source_api"
    ).agg(F.count("*").alias("n_payloads"))


IDENTIFIED_PAYLOADS_SQL = f"""
    SELECT CAST(ingestion_timestamp AS DATE) AS load_date, source_api, count(*) AS n_payloads
    FROM raw_market WHERE {model_sql.has_id("raw_payload")} GROUP BY ALL"""


def flatten_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw payloads that have an id into typed columns. Any cast failure fails the job."""
    return parse_quotes(read_text_table(spark, data_dir, "raw_market")).select(
        *QUOTE_COLUMNS
    )


TYPED_QUOTES_SQL = (
    f"SELECT {model_sql.QUOTE_COLUMNS_SQL} FROM {model_sql.typed('raw_market')}"
)


def flatten_payload_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse untrusted archive payloads into typed columns, listing the keys whose values fail to cast."""
    return parse_quotes(
        read_text_table(spark, data_dir, "raw_backfill"), strict=False
    ).select(*QUOTE_COLUMNS, BAD_KEYS)


LENIENT_QUOTES_SQL = f"SELECT {model_sql.QUOTE_COLUMNS_SQL}, bad_keys FROM {model_sql.typed('raw_backfill')}"


def pending_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of raw rows past the history's high-water mark, which await the next merge."""
    raw = read_table(spark, data_dir, "raw_market")
    history = read_table(spark, data_dir, "market_snapshots")
    pending = incremental_filter(raw, history, "ingestion_timestamp")
    return pending.groupBy(
        F.col("ingestion_timestamp").cast("date").alias("load_date")
    ).agg(
        F.count("*").alias("n_rows"), F.min("ingestion_timestamp").alias("first_load")
    )


PENDING_LOADS_SQL = f"""
    SELECT CAST(ingestion_timestamp AS DATE) AS load_date, count(*) AS n_rows, min(ingestion_timestamp) AS first_load
    FROM {model_sql.loaded_after_snapshots("raw_market")} GROUP BY ALL"""


def stg_crypto_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging table from all raw payloads and return its contents."""
    staging = Warehouse.scratch(spark).staging
    update_staging(
        read_text_table(spark, data_dir, "raw_market"), staging, full_refresh=True
    )
    return staging.read()


STAGING_SQL = f"SELECT {model_sql.KEY_SQL} AS surrogate_key, * FROM {FULL_BUILD_SQL}"


def staging_merge_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily incremental merge of newly loaded raw rows into the existing history."""
    staging = create_warehouse_with_history(spark, data_dir).staging
    update_staging(read_text_table(spark, data_dir, "raw_market"), staging)
    return staging.read()


MERGED_STAGING_SQL = f"SELECT {model_sql.KEY_SQL} AS surrogate_key, * FROM {MERGED_SQL}"


def staging_incremental_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed in batches, merging after each one. Late-arriving rows are skipped."""
    warehouse = Warehouse.scratch(spark)
    create_staging_table(warehouse.staging)
    for batch in _split_into_batches(read_table(spark, data_dir, "raw_market")):
        append_raw(batch, warehouse.raw)
        update_staging(warehouse.raw, warehouse.staging)
    return warehouse.staging.read().select(*WINNER_COLUMNS)


INCREMENTAL_STAGING_SQL = f"SELECT {WINNER_COLUMNS_SQL} FROM {INCREMENTAL_BUILD_SQL}"


def staging_late_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed in batches, merging each new load. Late-arriving rows are included, matching a full build."""
    warehouse = Warehouse.scratch(spark)
    create_staging_table(warehouse.staging)
    for batch in _split_into_batches(read_table(spark, data_dir, "raw_market")):
        append_raw(batch, warehouse.raw)
        merge_new_loads(warehouse.raw, warehouse.staging)
    return warehouse.staging.read()


def staging_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh staging and compare each row with the incremental result, which omits late-arriving rows."""
    raw = read_text_table(spark, data_dir, "raw_market")
    staging = Warehouse.scratch(spark).staging
    create_staging_table(staging)
    for batch in _split_into_batches(raw):
        update_staging(batch, staging)
    before_refresh = staging.read().select(
        *NATURAL_KEY,
        F.col("ingestion_timestamp").alias("previous_ingestion_timestamp"),
        F.col("current_price_usd").alias("previous_price_usd"),
    )
    before_refresh = freeze(before_refresh, "before_refresh")
    update_staging(raw, staging, full_refresh=True)
    return join_null_safe(
        staging.read().select(*WINNER_COLUMNS), before_refresh, NATURAL_KEY, "left"
    )


REFRESHED_STAGING_SQL = f"""
    SELECT rebuilt.*, earlier.ingestion_timestamp AS previous_ingestion_timestamp,
           earlier.current_price_usd AS previous_price_usd
    FROM (SELECT {WINNER_COLUMNS_SQL} FROM {FULL_BUILD_SQL}) rebuilt
    LEFT JOIN {INCREMENTAL_BUILD_SQL} earlier
        ON rebuilt.coin_id IS NOT DISTINCT FROM earlier.coin_id AND rebuilt.ingestion_date = earlier.ingestion_date"""


def staging_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archives into the existing history, quarantining payloads that fail to cast."""
    warehouse = create_warehouse_with_history(spark, data_dir)
    quarantine = warehouse.table("audit", "backfill_quarantine")
    backfill_staging(
        read_text_table(spark, data_dir, "raw_backfill"), warehouse.staging, quarantine
    )
    return warehouse.staging.read().select(*WINNER_COLUMNS)


_CLEAN_ARCHIVES_SQL = (
    f"(SELECT * FROM {model_sql.typed('raw_backfill')} WHERE bad_keys = '')"
)
BACKFILLED_STAGING_SQL = f"""
    SELECT {WINNER_COLUMNS_SQL} FROM {model_sql.upsert_snapshots(model_sql.deduplicate_quotes(_CLEAN_ARCHIVES_SQL))}"""


def staging_past_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and merge the untrusted archives and then the feed, quarantining rows that fail to cast.

    Returns the staged quotes (with empty ``bad_keys``) and all quarantined quotes.
    """
    warehouse = Warehouse.scratch(spark)
    quarantine = Quarantine.of(warehouse, max_share=1)
    for table_name in ("raw_backfill", "raw_market"):
        append_raw(read_table(spark, data_dir, table_name), warehouse.raw)
        merge_new_loads(warehouse.raw, warehouse.staging, quarantine=quarantine)
    quarantined = parse_quotes(quarantine.table.read(), strict=False).select(
        *WINNER_COLUMNS, BAD_KEYS
    )
    return quarantined.union(
        warehouse.staging.read().select(*WINNER_COLUMNS, F.lit(""))
    )


_ALL_LOADS_SQL = "(FROM raw_backfill UNION ALL BY NAME FROM raw_market)"
STAGED_AND_QUARANTINED_SQL = f"""
    WITH quotes AS MATERIALIZED {model_sql.typed(_ALL_LOADS_SQL)}, convertible AS (FROM quotes WHERE bad_keys = '')
    SELECT {WINNER_COLUMNS_SQL}, bad_keys FROM quotes WHERE bad_keys <> ''
    UNION ALL SELECT {WINNER_COLUMNS_SQL}, '' FROM {model_sql.deduplicate_quotes("convertible")}"""


def backfill_rolled_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back a backfill after merging the feed's last batch on top of it, and return the dominance mart."""
    warehouse = Warehouse.scratch(spark)
    feed = read_text_table(spark, data_dir, "raw_market")
    is_last_batch = F.col("batch_no") == F.lit(feed.agg(F.max("batch_no")).first()[0])
    append_raw(feed.filter(~is_last_batch), warehouse.raw)
    merge_new_loads(warehouse.raw, warehouse.staging)
    pre_backfill_version = warehouse.staging.version().number

    quarantine = warehouse.table("audit", "backfill_quarantine")
    backfill_staging(
        read_text_table(spark, data_dir, "raw_backfill"), warehouse.staging, quarantine
    )
    append_raw(feed.filter(is_last_batch), warehouse.raw)
    merge_new_loads(warehouse.raw, warehouse.staging)
    publish_marts(warehouse)

    refresh.roll_back_staging(warehouse, pre_backfill_version)
    dominance = warehouse.scan_layer("marts", "market_dominance")
    return dominance.select(
        "report_date", "coin_id", "market_cap_usd", "market_dominance_pct"
    )


DOMINANCE_OF_FEED_SQL = f"""
    SELECT report_date, coin_id, market_cap_usd, market_dominance_pct FROM {model_sql.marts(FULL_BUILD_SQL)}"""


def marts_changed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new raw rows and then the archives, and return the marts with the run that last rebuilt each date."""
    warehouse = create_warehouse_with_history(spark, data_dir)
    rebuilt_by = dict.fromkeys(publish_marts(warehouse), "initial")
    update_staging(read_text_table(spark, data_dir, "raw_market"), warehouse.staging)
    rebuilt_by |= dict.fromkeys(publish_marts(warehouse), "merge")
    quarantine = warehouse.table("audit", "backfill_quarantine")
    backfill_staging(
        read_text_table(spark, data_dir, "raw_backfill"), warehouse.staging, quarantine
    )
    rebuilt_by |= dict.fromkeys(publish_marts(warehouse), "backfill")

    join_keys = ["report_date", "coin_id"]
    runs = create_small_df(
        spark,
        [(*partition, run) for partition, run in rebuilt_by.items()],
        "report_date string, rebuilt_by string",
    )
    runs = runs.withColumn("report_date", F.col("report_date").cast("date"))
    summary = warehouse.scan_layer("marts", "daily_market_summary").select(
        *join_keys, "current_price_usd", "price_range_usd"
    )
    dominance = warehouse.scan_layer("marts", "market_dominance").select(
        *join_keys, "market_cap_usd", "total_market_cap_usd", "market_dominance_pct"
    )
    return join_null_safe(
        join_null_safe(summary, dominance, join_keys),
        F.broadcast(runs),
        ["report_date"],
    )


REBUILT_MARTS_SQL = f"""
    WITH merged AS MATERIALIZED {MERGED_SQL},
    backfilled AS MATERIALIZED {model_sql.upsert_snapshots(model_sql.deduplicate_quotes(_CLEAN_ARCHIVES_SQL), "merged")}
    SELECT report_date, coin_id, current_price_usd, price_range_usd, market_cap_usd, total_market_cap_usd,
           market_dominance_pct,
           CASE WHEN report_date IN (SELECT ingestion_date FROM (FROM backfilled EXCEPT FROM merged)) THEN 'backfill'
                WHEN report_date IN (SELECT ingestion_date FROM (
                    FROM merged EXCEPT SELECT {model_sql.QUOTE_COLUMNS_SQL} FROM market_snapshots)) THEN 'merge'
                ELSE 'initial' END AS rebuilt_by
    FROM {model_sql.marts("backfilled")}"""


def transform_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build staging and the marts from the raw table, and return the results of the 19 data quality checks."""
    report = refresh.transform_and_test(
        create_warehouse_from_raw(spark, data_dir), now=refresh.newest_load
    )
    return report.selectExpr(
        "table_name AS model_name",
        "column_name",
        "test AS check_name",
        "failures",
        "status",
    )


_HAS_CHANGE = "price_change_pct_24h IS NOT NULL"
_STANDING_VIOLATIONS = {
    "stg_crypto_market": model_sql.STAGING_VIOLATIONS,
    "daily_market_summary": [
        ("report_date", "not_null", "report_date IS NULL"),
        ("coin_id", "not_null", "coin_id IS NULL"),
        ("current_price_usd", "not_null", "current_price_usd IS NULL"),
        ("price_range_usd", "accepted_range", "price_range_usd < 0"),
        (
            "pct_supply_in_circulation",
            "accepted_range",
            "pct_supply_in_circulation NOT BETWEEN 0 AND 100",
        ),
    ],
    "market_dominance": [
        ("market_dominance_pct", "not_null", "market_dominance_pct IS NULL"),
        (
            "market_dominance_pct",
            "accepted_range",
            "market_dominance_pct NOT BETWEEN 0 AND 100",
        ),
    ],
    "top_movers_daily": [
        (column, "not_null", f"{_HAS_CHANGE} AND {column} IS NULL")
        for column in ("price_change_pct_24h", "rank_by_gain", "rank_by_loss")
    ],
}
STANDING_CHECKS_SQL = (
    f"WITH models AS MATERIALIZED (FROM {model_sql.marts(FULL_BUILD_SQL)})"
    + " UNION ALL ".join(
        f"""SELECT '{model}' AS model_name, '{column}' AS column_name, '{check}' AS check_name, count(*) AS failures,
               CASE WHEN failures = 0 THEN 'pass' ELSE 'error' END AS status
        FROM models WHERE {failure_condition}"""
        for model, violations in _STANDING_VIOLATIONS.items()
        for column, check, failure_condition in violations
    )
)


def standing_check_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts from the history, store rows that fail a data quality check, and list their assets and dates."""
    warehouse = create_warehouse_with_history(spark, data_dir)
    publish_marts(warehouse)
    run_standing_checks(warehouse, store_failures=True)
    failures = [
        warehouse.failures(check.name)
        .read()
        .select(
            F.lit(check.table).alias("model_name"),
            F.lit(check.column).alias("column_name"),
            F.lit(check.test_name).alias("check_name"),
            F.col(date_column(check.table)).alias("report_date"),
            "coin_id",
            (F.lit(None) if check.test == "not_null" else F.col(check.column))
            .cast("double")
            .alias("failing_value"),
        )
        for check in STANDING_CHECKS
    ]
    return union_all(failures)


_HISTORY_MARTS_SQL = model_sql.marts("market_snapshots")
STANDING_FAILURES_SQL = f"WITH models AS MATERIALIZED (FROM {_HISTORY_MARTS_SQL})" + " UNION ALL ".join(
    f"""SELECT '{model}' AS model_name, '{column}' AS column_name, '{check}' AS check_name, report_date, coin_id,
               CAST({"NULL" if check == "not_null" else column} AS DOUBLE) AS failing_value
        FROM models WHERE {failure_condition}"""
    for model, violations in _STANDING_VIOLATIONS.items()
    for column, check, failure_condition in violations
)


def refresh_gate_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the history on time, a week late, and from the untyped archives, and report any failed step per run."""

    def run_scenario(
        run_name: str, raw_table: str, now: datetime, full_refresh: bool = False
    ) -> DataFrame:
        warehouse = create_warehouse_from_raw(spark, data_dir, raw_table)
        import_history(
            read_table(spark, data_dir, "market_snapshots"), warehouse.staging
        )
        try:
            refresh.refresh_market(warehouse, now=now, full_refresh=full_refresh)
            failed_step = None
        except refresh.StepFailedError as exc:
            log.warning("run %s: %s", run_name, exc)
            failed_step = exc.step
        return warehouse.staging.read().select(
            F.lit(run_name).alias("run_name"),
            F.lit(failed_step).cast("string").alias("stopped_at"),
            F.count("*").alias("staging_rows"),
        )

    scenarios = [
        partial(run_scenario, "fresh", "raw_market", datetime(2025, 3, 29, 6, 30)),
        partial(run_scenario, "no_load", "raw_market", datetime(2025, 4, 5, 6, 30)),
        partial(
            run_scenario,
            "bad_value",
            "raw_backfill",
            datetime(2025, 2, 9, 9, 30),
            full_refresh=True,
        ),
    ]
    return union_all(run_concurrently(spark, scenarios))


def _gate_outcome_sql(
    run_name: str, raw_table: str, now: str, input_sql: str, refreshed_sql: str
) -> str:
    return f"""
        SELECT '{run_name}' AS run_name, stopped_at,
               CASE WHEN stopped_at IS NULL THEN (SELECT count(*) FROM {refreshed_sql})
                    ELSE (SELECT count(*) FROM market_snapshots) END AS staging_rows
        FROM (SELECT CASE
            WHEN NOT EXISTS (FROM {raw_table} WHERE ingestion_timestamp >= TIMESTAMP '{now}' - INTERVAL 1 HOUR)
                THEN 'verify'
            WHEN EXISTS (FROM {model_sql.typed(input_sql)} WHERE bad_keys <> '') THEN 'staging' END AS stopped_at)"""


_NEW_ROWS_SQL = model_sql.loaded_after_snapshots("raw_market")
_ARCHIVE_BUILD_SQL = model_sql.deduplicate_quotes(model_sql.typed("raw_backfill"))
GATE_OUTCOMES_SQL = " UNION ALL ".join(
    [
        _gate_outcome_sql(
            "fresh", "raw_market", "2025-03-29 06:30:00", _NEW_ROWS_SQL, MERGED_SQL
        ),
        _gate_outcome_sql(
            "no_load", "raw_market", "2025-04-05 06:30:00", _NEW_ROWS_SQL, MERGED_SQL
        ),
        _gate_outcome_sql(
            "bad_value",
            "raw_backfill",
            "2025-02-09 09:30:00",
            "raw_backfill",
            _ARCHIVE_BUILD_SQL,
        ),
    ]
)


def _split_into_batches(raw: DataFrame) -> list[DataFrame]:
    batch_numbers = raw.select("batch_no").distinct().collect()
    return [
        raw.filter(F.col("batch_no") == batch_no)
        for (batch_no,) in sorted(batch_numbers)
    ]
