"""The daily pipeline, from API responses or landing files to validated marts.

The steps are ``fetch``, ``load``, ``verify``, ``freshness``, ``staging``, ``marts`` and ``checks``. A failed
step raises :class:`StepFailedError` and aborts the run. Data quality violations are only reported:
they neither fail the step nor roll anything back. Every step is safe to rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.catalog.warehouse import Warehouse
from marketlake.functions.arguments import literal
from marketlake.functions.times import utc_now
from marketlake.plans.marts import publish_marts
from marketlake.plans.staging import Quarantine, merge_new_loads
from marketlake.plans.standing_checks import run_standing_checks, update_standing_checks
from marketlake.quality.freshness import (
    ERROR_AFTER,
    WARN_AFTER,
    StaleDataError,
    source_freshness,
    verify_ingestion,
)
from marketlake.sources.api import PAGE_KEY, require_all_pages
from marketlake.sources.archive import replay_archive
from marketlake.sources.raw import DEFAULT_SOURCE, read_loads_since
from marketlake.sources.responses import (
    resume_interrupted_loads,
    load_responses,
    missing_pages,
    find_pending_pages,
)
from marketlake.sources.stage import load_stage

log = logging.getLogger(__name__)

LOAD_TIME_COLUMN = "ingestion_timestamp"

# Reference time for ingestion and freshness checks: a UTC datetime, a callable like newest_load, or None for now.
TimeSource = datetime | Callable[[Warehouse], datetime] | None
# Maps pages to their request attempts: ``read_paged_json`` configured with a transport and retry policy.
PageFetcher = Callable[[DataFrame], DataFrame]


class StepFailedError(RuntimeError):
    """Raised when a pipeline step fails. ``step`` is the step name and ``__cause__`` is the original exception."""

    def __init__(self, step: str, cause: Exception):
        reason, *_ = str(cause).strip().splitlines() or [repr(cause)]
        super().__init__(f"step '{step}' failed: {reason}")
        self.step = step


def newest_load(warehouse: Warehouse) -> datetime:
    """Return the latest raw load time, or the current time if there is none. Use as ``now`` to replay old data."""
    (max_loaded_at,) = warehouse.raw.read_latest().agg(F.max(LOAD_TIME_COLUMN)).first()
    return max_loaded_at or utc_now()


def daily_market_run(
    responses: DataFrame,
    warehouse: Warehouse,
    now: TimeSource = None,
    archive: str | None = None,
    **options: Any,
) -> DataFrame:
    """Run the full pipeline on API responses, and return the data quality report.

    Responses loaded by an earlier run are skipped. Pages without a successful response don't fail the run;
    they are recorded in ``audit.missing_pages``, and the marts are corrected when a later run loads them.
    Staged records are archived to ``archive``. ``options`` are passed to :func:`transform_and_test`.
    """
    with step("load"):
        load_responses(responses, warehouse, archive=archive)
    return transform_and_test(warehouse, _verify_load(warehouse, now), **options)


def fetch_and_run(
    pages: DataFrame,
    fetch: PageFetcher,
    warehouse: Warehouse,
    now: TimeSource = None,
    archive: str | None = None,
    allow_missing_pages: bool = False,
    **options: Any,
) -> DataFrame:
    """Fetch the ``pages`` that are not yet loaded, then run :func:`daily_market_run`.

    A retry does not request pages that an earlier attempt loaded. A page that fails on every attempt
    aborts the run before any response is loaded, unless ``allow_missing_pages`` is set.
    """
    with step("load"):
        resume_interrupted_loads(warehouse, archive)
    with step("fetch"):
        responses = fetch(find_pending_pages(pages, warehouse))
        if not allow_missing_pages:
            require_all_pages(responses)
    return daily_market_run(responses, warehouse, now, archive, **options)


def recover_missing_pages(
    fetch: PageFetcher,
    warehouse: Warehouse,
    since: datetime | None,
    archive: str | None = None,
    max_bad_share: float = 0,
) -> DataFrame:
    """Backfill pages missed by earlier runs, rebuild the affected dates, and return the data quality report.

    Each page is loaded with its original run timestamp. A live endpoint returns only current data, so only runs
    at or after ``since`` are backfilled; pass None if the source serves historical data. Pages that fail again
    remain marked as missing. Ingestion and freshness checks are skipped.
    See :func:`transform_and_test` for ``max_bad_share``.
    """
    with step("load"):
        resume_interrupted_loads(warehouse, archive)
        if not warehouse.raw.settle():
            raise FileNotFoundError(f"{warehouse.root} holds no load")
    with step("fetch"):
        pages = missing_pages(warehouse).select(*PAGE_KEY)
        responses = fetch(
            pages.filter(F.col("run_at") >= literal(since)) if since else pages
        )
    with step("load"):
        load_responses(responses, warehouse, archive=archive)
    return _build_and_check_models(warehouse, max_bad_share=max_bad_share)


def refresh_market(
    warehouse: Warehouse,
    landing: str | None = None,
    archive: str | None = None,
    now: TimeSource = None,
    **options: Any,
) -> DataFrame:
    """Run the full pipeline on the files in ``landing``, and return the data quality report.

    Loaded files are moved to ``archive``, which defaults to a warehouse directory. If ``landing`` is omitted,
    the raw table must already be populated. ``options`` are passed to :func:`transform_and_test`.
    """
    if landing:
        with step("load"):
            load_time = now if isinstance(now, datetime) else None
            load_stage(
                landing,
                warehouse,
                now=load_time,
                archive=archive or warehouse.folder("archive"),
            )
    return transform_and_test(warehouse, _verify_load(warehouse, now), **options)


def ingest_responses(
    responses: DataFrame,
    warehouse: Warehouse,
    source_api: str = DEFAULT_SOURCE,
    now: TimeSource = None,
) -> DataFrame:
    """Load all records from successful responses into the raw table, timestamped with ``run_at``, and verify the load.

    Failed responses are stored in ``audit.failed_responses`` and returned.
    """
    with step("load"):
        failures_df = load_responses(responses, warehouse, source_api)
    _verify_load(warehouse, now)
    return failures_df


def restore_warehouse(
    archive: str, warehouse: Warehouse, max_bad_share: float = 0
) -> DataFrame:
    """Rebuild raw, staging and the marts from an archive alone, and return the data quality report.

    Rows keep their original load time and source. Ingestion and freshness checks are skipped because the loads
    may be of any age. Loads already in the warehouse are skipped, so this also resumes a partial restore.
    See :func:`transform_and_test` for ``max_bad_share``.
    """
    with step("load"):
        log.info("%d load(s) restored", replay_archive(archive, warehouse.raw))
        if not warehouse.raw.settle():
            raise FileNotFoundError(f"{archive} holds no load")
    return _build_and_check_models(warehouse, max_bad_share=max_bad_share)


def roll_back_staging(
    warehouse: Warehouse, version: int, late_rows: bool = True, max_bad_share: float = 0
) -> DataFrame:
    """Roll staging back to ``version`` to undo writes that bypassed the raw table, such as a bad backfill.

    The rollback also restores that version's record of consumed loads. Later loads are merged again, changed
    mart partitions are rebuilt, and the data quality report is returned. If interrupted, call it again or let
    the next run finish the work. See :func:`transform_and_test` for the options.
    """
    with step("staging"):
        warehouse.staging.roll_back(version)
    return _build_and_check_models(
        warehouse, late_rows=late_rows, max_bad_share=max_bad_share
    )


def transform_and_test(
    warehouse: Warehouse,
    now: TimeSource = None,
    full_refresh: bool = False,
    check_history: bool = True,
    store_failures: bool = False,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
    late_rows: bool = True,
    max_bad_share: float = 0,
) -> DataFrame:
    """Check raw table freshness, update staging and the marts, and return the data quality report.

    Logs a warning if the latest load is older than ``warn_after``, and fails if it is older than ``error_after``.
    Staging merges every unprocessed load, or with ``late_rows=False`` only rows past its load time watermark.
    ``full_refresh`` rebuilds everything from all raw rows. The report covers the full history, or with
    ``check_history=False`` only the dates written by this run; either way only changed dates are scanned.
    ``store_failures`` also persists the failing rows, and scans every date the report covers.

    Cast failures abort the run unless the fraction of merged raw rows affected is at most ``max_bad_share``.
    In that case the bad rows are quarantined in ``audit.staging_quarantine``.
    """
    with step("freshness"):
        as_of = _resolve_now(warehouse, now)
        freshness = source_freshness(
            warehouse.raw.read_latest(),
            LOAD_TIME_COLUMN,
            warn_after,
            error_after,
            as_of,
        ).first()
        if freshness.status == "error":
            raise StaleDataError(f"nothing was loaded since {as_of - error_after}")
        level = logging.WARNING if freshness.status == "warn" else logging.INFO
        log.log(
            level,
            "the newest load is from %s, and it is %s",
            freshness.max_loaded_at,
            as_of,
        )
    return _build_and_check_models(
        warehouse, full_refresh, late_rows, check_history, store_failures, max_bad_share
    )


@contextmanager
def step(name: str) -> Iterator[None]:
    """Run a block as a named pipeline step, logging its start and wrapping any error in :class:`StepFailedError`."""
    log.info("step %s", name)
    try:
        yield
    except Exception as cause:
        raise StepFailedError(name, cause) from cause


def _build_and_check_models(
    warehouse: Warehouse,
    full_refresh: bool = False,
    late_rows: bool = True,
    check_history: bool = True,
    store_failures: bool = False,
    max_bad_share: float = 0,
) -> DataFrame:
    with step("staging"):
        quarantine = Quarantine.of(warehouse, max_bad_share)
        merge_new_loads(
            warehouse.raw, warehouse.staging, full_refresh, late_rows, quarantine
        )
    with step("marts"):
        written_dates = publish_marts(warehouse, rebuild=full_refresh)
    with step("checks"):
        dates = None if check_history else written_dates
        if store_failures:
            return run_standing_checks(warehouse, dates, store_failures=True)
        return update_standing_checks(warehouse, dates)


def _resolve_now(warehouse: Warehouse, now: TimeSource) -> datetime:
    return now(warehouse) if callable(now) else now or utc_now()


def _verify_load(warehouse: Warehouse, now: TimeSource) -> datetime:
    """Verify that rows were ingested in the last hour, and return the reference time used for the check."""
    with step("verify"):
        as_of = _resolve_now(warehouse, now)
        last_hour_df = read_loads_since(warehouse.raw, as_of - timedelta(hours=1))
        _, recent_count = verify_ingestion(last_hour_df, LOAD_TIME_COLUMN, now=as_of)
        log.info("%d rows were loaded in the last hour", recent_count)
        return as_of
