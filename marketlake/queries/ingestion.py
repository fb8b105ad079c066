"""Ingestion queries, from loading API responses into the raw table to running the full daily job."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.catalog.files import TempDirectory
from marketlake.catalog.warehouse import Warehouse
from marketlake.functions.json_values import get_field_text
from marketlake.operators.changes import table_changes
from marketlake.operators.joins import join_null_safe
from marketlake.operators.payloads import JsonField, flatten_payload
from marketlake.plans import refresh
from marketlake.queries import model_sql
from marketlake.queries.inputs import read_table, read_text_table
from marketlake.session import get_shared_dir
from marketlake.sources import api, stage
from marketlake.sources.raw import append_raw
from marketlake.sources.responses import load_responses

PREVIEW_FIELDS = (
    JsonField("id", "coin_id", "string"),
    JsonField("name", "coin_name", "string"),
    JsonField("current_price", "current_price", "double"),
    JsonField("last_updated", "last_updated", "string"),
)

RESPONSE_RECORDS_SQL = f"""(
    SELECT run_at AS ingestion_timestamp, CAST(unnest(json_extract(response_body, '$[*]')) AS VARCHAR) AS raw_payload
    FROM (SELECT * FROM api_responses WHERE http_status = 200 AND {model_sql.is_array("response_body")}))"""


def preview_payloads(raw_df: DataFrame) -> DataFrame:
    """Extract a few payload fields to preview the raw rows. Values that fail to cast become null."""
    return flatten_payload(raw_df, PREVIEW_FIELDS, strict=False)


def read_paged_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the request log to fetch every listing page with up to two retries, and return each page's outcome."""
    request_log = read_table(spark, data_dir, "api_responses")
    pages = request_log.select(*api.PAGE_KEY).distinct()
    return api.page_outcomes(
        api.read_paged_json(pages, api.make_replay_transport(request_log))
    )


PAGE_OUTCOMES_SQL = f"""
    WITH numbered AS (
        SELECT *, coalesce(http_status = 200, false) AND {model_sql.is_array("response_body")} AS good,
               row_number() OVER (PARTITION BY run_at, page_no ORDER BY attempt_no, response_id) AS n
        FROM api_responses
    ), last_made AS (
        SELECT *, CASE WHEN good THEN response_body END AS listing FROM numbered WHERE n <= 3
        QUALIFY row_number() OVER (
            PARTITION BY run_at, page_no ORDER BY CASE WHEN good THEN n END NULLS LAST, n DESC) = 1
    )
    SELECT run_at, page_no, n AS attempts, good AS fetched, CASE WHEN good THEN response_id END AS response_id,
           CAST(json_array_length(listing) AS BIGINT) AS n_records,
           json_extract_string(listing, '$[0].id') AS first_coin_id
    FROM last_made"""


def failed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that did not yield a listing, with the failure reason."""
    return api.failed_responses(read_table(spark, data_dir, "api_responses"))


FAILED_RESPONSES_SQL = f"""
    SELECT response_id, run_at, page_no, http_status,
           CASE WHEN http_status IS NULL THEN 'no answer' WHEN http_status <> 200 THEN 'HTTP error'
                ELSE 'body is not a JSON array' END AS reason
    FROM api_responses WHERE http_status IS DISTINCT FROM 200 OR NOT {model_sql.is_array("response_body")}"""


def missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the responses and return the pages missing from the load. Totals for the affected days are understated."""
    warehouse = Warehouse.scratch(spark)
    load_responses(read_text_table(spark, data_dir, "api_responses"), warehouse)
    return warehouse.scan_layer("audit", "missing_pages")


MISSING_PAGES_SQL = f"""
    SELECT run_at, page_no, count(*) AS failed_attempts FROM api_responses GROUP BY ALL
    HAVING count(*) FILTER (http_status = 200 AND {model_sql.is_array("response_body")}) = 0"""


def staged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the successful responses as compressed NDJSON and count the staged records and distinct IDs per run."""
    stage_dir = TempDirectory(spark, get_shared_dir(spark), "stage").path
    responses = read_text_table(spark, data_dir, "api_responses")
    stage.stage_ndjson(responses.filter(F.col("http_status") == api.HTTP_OK), stage_dir)
    records = stage.read_raw_json(spark, stage_dir)
    return records.groupBy(F.col("ingestion_timestamp").alias("run_at")).agg(
        F.count("*").alias("n_records"),
        F.count_distinct(get_field_text("raw_payload", "id")).alias("n_ids"),
    )


STAGED_RECORDS_SQL = f"""
    SELECT ingestion_timestamp AS run_at, count(*) AS n_records,
           count(DISTINCT {model_sql.extract_json_text("raw_payload", "id")}) AS n_ids
    FROM {RESPONSE_RECORDS_SQL} GROUP BY 1"""


def ingest_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the responses into records, stage, load and verify them, and return a preview of the raw table."""
    warehouse = Warehouse.scratch(spark)
    refresh.ingest_responses(
        read_text_table(spark, data_dir, "api_responses"),
        warehouse,
        now=refresh.newest_load,
    )
    preview_columns = [field.column for field in PREVIEW_FIELDS]
    return preview_payloads(warehouse.raw.read()).select(
        "ingestion_timestamp", "source_api", *preview_columns
    )


LANDED_RECORDS_SQL = f"""
    SELECT ingestion_timestamp, 'marketfeed' AS source_api,
           {model_sql.extract_json_text("raw_payload", "id")} AS coin_id,
           {model_sql.extract_json_text("raw_payload", "name")} AS coin_name,
           TRY_CAST({model_sql.extract_json_text("raw_payload", "current_price")} AS DOUBLE) AS current_price,
           {model_sql.extract_json_text("raw_payload", "last_updated")} AS last_updated
    FROM {RESPONSE_RECORDS_SQL}"""


def append_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the archived payloads to a raw table and count its rows and distinct IDs per load date and source."""
    warehouse = Warehouse.scratch(spark)
    append_raw(read_table(spark, data_dir, "raw_backfill"), warehouse.raw)
    raw_df = warehouse.scan_layer("raw", "raw_crypto_market")
    return raw_df.groupBy("load_date", "source_api").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(get_field_text("raw_payload", "id")).alias("n_ids"),
    )


APPENDED_ARCHIVES_SQL = f"""
    SELECT CAST(ingestion_timestamp AS DATE) AS load_date, source_api, count(*) AS n_rows,
           count(DISTINCT {model_sql.extract_json_text("raw_payload", "id")}) AS n_ids
    FROM raw_backfill GROUP BY ALL"""


def daily_market_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job on the API responses and join the three marts on report date and asset."""
    warehouse = Warehouse.scratch(spark)
    refresh.daily_market_run(
        read_text_table(spark, data_dir, "api_responses"),
        warehouse,
        now=refresh.newest_load,
    )

    join_keys = ["report_date", "coin_id"]
    summary = warehouse.scan_layer("marts", "daily_market_summary")
    dominance = warehouse.scan_layer("marts", "market_dominance").select(
        *join_keys, "market_dominance_pct"
    )
    ranks = warehouse.scan_layer("marts", "top_movers_daily").select(
        *join_keys, "rank_by_gain", "rank_by_loss"
    )
    return join_null_safe(
        join_null_safe(summary, dominance, join_keys), ranks, join_keys, "left"
    ).select(
        *join_keys,
        "symbol",
        "current_price_usd",
        "price_range_usd",
        "market_cap_usd",
        "market_dominance_pct",
        "price_change_pct_24h",
        "rank_by_gain",
        "rank_by_loss",
    )


DAILY_MARKET_SQL = f"""
    SELECT report_date, coin_id, symbol, current_price_usd, price_range_usd, market_cap_usd, market_dominance_pct,
           price_change_pct_24h, rank_by_gain, rank_by_loss
    FROM {model_sql.marts(model_sql.deduplicate_quotes(model_sql.typed(RESPONSE_RECORDS_SQL)))}"""


def dominance_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish after one attempt per page, retry missing pages up to twice, and return the changed dominance rows."""
    warehouse = Warehouse.scratch(spark)
    request_log = read_table(spark, data_dir, "api_responses")
    pages = request_log.select(*api.PAGE_KEY).distinct()
    replay = api.make_replay_transport(request_log)
    fetch_once = partial(api.read_paged_json, transport=replay, max_attempts=1)
    retry_fetch = partial(
        api.read_paged_json,
        transport=lambda df, attempt: replay(df, attempt + 1),
        max_attempts=2,
    )

    refresh.fetch_and_run(
        pages, fetch_once, warehouse, now=refresh.newest_load, allow_missing_pages=True
    )
    dominance = warehouse.table("marts", "market_dominance")
    keys = ["report_date", "coin_id"]
    base_version = dominance.version().number
    refresh.recover_missing_pages(retry_fetch, warehouse, since=None)
    return table_changes(
        dominance,
        keys,
        base_version,
        columns=["market_cap_usd", "market_dominance_pct"],
    ).selectExpr(
        *keys,
        "change",
        "old.market_cap_usd AS old_market_cap_usd",
        "new.market_cap_usd AS new_market_cap_usd",
        "old.market_dominance_pct AS old_dominance_pct",
        "new.market_dominance_pct AS new_dominance_pct",
    )


DOMINANCE_REVISIONS_SQL = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY run_at, page_no ORDER BY attempt_no, response_id) AS n
        FROM api_responses
    ), answers AS (
        SELECT * FROM numbered WHERE n <= 3 AND http_status = 200 AND {model_sql.is_array("response_body")}
        QUALIFY n = min(n) OVER (PARTITION BY run_at, page_no)
    ), records AS (
        SELECT n, run_at AS ingestion_timestamp,
               CAST(unnest(json_extract(response_body, '$[*]')) AS VARCHAR) AS raw_payload
        FROM answers
    ), quotes AS MATERIALIZED {model_sql.typed("records")},
    earlier AS {model_sql.marts(model_sql.deduplicate_quotes("(SELECT * FROM quotes WHERE n = 1)"))},
    later AS {model_sql.marts(model_sql.deduplicate_quotes("quotes"))}
    SELECT later.report_date, later.coin_id,
           CASE WHEN earlier.report_date IS NULL THEN 'added' ELSE 'revised' END AS change,
           earlier.market_cap_usd AS old_market_cap_usd, later.market_cap_usd AS new_market_cap_usd,
           earlier.market_dominance_pct AS old_dominance_pct, later.market_dominance_pct AS new_dominance_pct
    FROM later LEFT JOIN earlier
        ON later.report_date = earlier.report_date AND later.coin_id IS NOT DISTINCT FROM earlier.coin_id
    WHERE change = 'added' OR old_market_cap_usd IS DISTINCT FROM new_market_cap_usd
       OR old_dominance_pct IS DISTINCT FROM new_dominance_pct"""
