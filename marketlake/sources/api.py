"""Source for the paginated market listing API.

Each page is a DataFrame row, so any number of pages can be fetched in parallel. A transport makes one
fetch attempt for a DataFrame of pages, either over HTTP in production or by replaying a request log.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping
from datetime import datetime, timedelta
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.arguments import literal, evaluate_once
from marketlake.functions.json_values import (
    array_elements,
    is_json_array,
    get_field_text,
)
from marketlake.operators.series import generate_series
from marketlake.operators.unions import union_all
from marketlake.session import freeze

# Query parameters sent with each listing request, in addition to the page number.
LISTING_PARAMETERS = {
    "vs_currency": "usd",
    "order": "market_cap_desc",
    "per_page": 50,
    "sparkline": "false",
}
TIMEOUT_SECONDS = 30
MAX_ATTEMPTS = 3
HTTP_OK = 200

PAGE_KEY = ["run_at", "page_no"]
RESPONSE_COLUMNS = ["response_id", *PAGE_KEY, "http_status", "response_body"]

# Maps pages and an attempt number to a DataFrame of RESPONSE_COLUMNS. A null status means no
# response was received; a page with no row was not requested.
Transport = Callable[[DataFrame, int], DataFrame]


def listing_pages(spark: SparkSession, run_at: datetime, pages: int = 1) -> DataFrame:
    """Return one row for each of the first ``pages`` pages of a run."""
    return generate_series(spark, pages).select(
        literal(run_at).alias("run_at"), F.col("generated_number").alias("page_no")
    )


def http_transport(
    url: str,
    params: Mapping[str, object] = LISTING_PARAMETERS,
    timeout: float = TIMEOUT_SECONDS,
    connections: int = 4,
    opener: Callable = urlopen,
) -> Transport:
    """Create a transport that calls ``url`` from the executors with at most ``connections`` concurrent requests."""

    def fetch_page(page_no: int) -> tuple[int | None, str | None]:
        try:
            with opener(
                f"{url}?{urlencode({**params, 'page': page_no})}", timeout=timeout
            ) as response:
                return response.status, response.read().decode("utf-8", "replace")
        except HTTPError as exc:
            return exc.code, None
        except (OSError, HTTPException):
            return None, None

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, page_no in enumerate(batch["page_no"].to_pylist()):
                status, body = fetch_page(page_no)
                page = batch.slice(row_index, 1).append_column(
                    "http_status", pa.array([status], pa.int32())
                )
                yield page.append_column("response_body", pa.array([body], pa.string()))

    def fetch_pages(pages: DataFrame, attempt_no: int) -> DataFrame:
        requests = pages.select(*PAGE_KEY).repartition(connections, *PAGE_KEY)
        responses = requests.mapInArrow(
            fetch_partition,
            "run_at timestamp_ntz, page_no bigint, http_status int, response_body string",
        )
        # A successful response has the same id regardless of attempt number, so a rerun doesn't load it twice.
        return responses.withColumn(
            "response_id", F.xxhash64(*PAGE_KEY, F.when(~succeeded(), attempt_no))
        )

    return fetch_pages


def make_replay_transport(request_log: DataFrame) -> Transport:
    """Create a transport that returns a page's n-th logged response on attempt n, ordered by ``attempt_no``."""
    attempt_rank = F.row_number().over(
        Window.partitionBy(*PAGE_KEY).orderBy("attempt_no", "response_id")
    )

    def replay_pages(pages: DataFrame, attempt_no: int) -> DataFrame:
        return (
            request_log.withColumn("_place", attempt_rank)
            .filter(F.col("_place") == attempt_no)
            .join(pages, PAGE_KEY)
        )

    return replay_pages


def succeeded() -> Column:
    """Return a predicate for responses with status 200 whose body is one complete JSON array, including ``[]``."""
    return F.col("http_status").eqNullSafe(HTTP_OK) & is_json_array("response_body")


def with_records(responses: DataFrame) -> DataFrame:
    """Replace ``response_body`` with ``records``, an array of JSON strings that is null for failed responses."""
    records = F.when(F.col("http_status") == HTTP_OK, array_elements("response_body"))
    return responses.withColumn("records", evaluate_once(records)).drop("response_body")


def read_paged_json(
    pages: DataFrame,
    transport: Transport,
    max_attempts: int = MAX_ATTEMPTS,
    retry_delay: timedelta = timedelta(0),
) -> DataFrame:
    """Fetch each ``(run_at, page_no)``, retrying until it succeeds or reaches ``max_attempts``.

    Returns every attempt, with ``attempt_no`` and ``succeeded``. Responses are materialized after each
    attempt so that downstream steps and executor loss never repeat a completed request.
    """
    attempts = []
    for attempt_no in range(1, max_attempts + 1):
        responses = transport(pages, attempt_no).select(*RESPONSE_COLUMNS)
        attempts.append(
            freeze(
                responses.withColumns(
                    {"attempt_no": F.lit(attempt_no), "succeeded": succeeded()}
                ),
                "responses",
            )
        )
        pages = attempts[-1].filter("NOT succeeded").select(*PAGE_KEY)
        if attempt_no == max_attempts or pages.isEmpty():
            break
        time.sleep(retry_delay.total_seconds())
    return union_all(attempts)


def page_outcomes(attempts: DataFrame) -> DataFrame:
    """Summarize the output of :func:`read_paged_json` per page: attempt count, fetch status and contents.

    The last three columns are null for a failed page, which distinguishes it from an empty page.
    """
    return (
        with_records(attempts)
        .groupBy(*PAGE_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.bool_or("succeeded").alias("fetched"),
            F.max(F.when(F.col("succeeded"), F.col("response_id"))).alias(
                "response_id"
            ),
            F.max(F.array_size("records")).cast("long").alias("n_records"),
            F.max(get_field_text(F.get("records", 0), "id")).alias("first_coin_id"),
        )
    )


def require_all_pages(attempts: DataFrame) -> None:
    """Raise if any page from :func:`read_paged_json` never succeeded, as a partial listing gives misleading totals."""
    missing_count = (
        attempts.groupBy(*PAGE_KEY)
        .agg(F.bool_or("succeeded").alias("fetched"))
        .filter("NOT fetched")
        .count()
    )
    if missing_count:
        raise ConnectionError(f"{missing_count} page(s) could not be fetched")


def failed_responses(responses: DataFrame) -> DataFrame:
    """Return failed responses with a ``reason``. The input must have ``response_body`` or ``n_records``."""
    is_failed = (
        F.col("n_records").isNull()
        if "n_records" in responses.columns
        else ~succeeded()
    )
    status = F.col("http_status")
    reason = (
        F.when(status.isNull(), "no answer")
        .when(status != HTTP_OK, "HTTP error")
        .otherwise("body is not a JSON array")
    )
    return responses.filter(is_failed).select(
        "response_id", *PAGE_KEY, "http_status", reason.alias("reason")
    )
