"""The 19 data quality checks that run after every build of staging and the marts."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from marketlake.catalog.relations import Partition, partition_filter
from marketlake.catalog.warehouse import Warehouse
from marketlake.plans.marts import DOMINANCE, MOVERS, SUMMARY, get_mart_versions
from marketlake.quality.suite import (
    Check,
    audit,
    report_of_counts,
    require_no_faults,
    row_check_counts,
)
from marketlake.session import run_concurrently, create_small_df

STAGING = "stg_crypto_market"
MODELS = (STAGING, SUMMARY, DOMINANCE, MOVERS)
COUNTS_SCHEMA = "day string, version string, check_name string, failures bigint"


def _not_null_checks(table: str, *columns: str) -> list[Check]:
    return [Check(table, "not_null", {"column": column}) for column in columns]


def _range_check(
    table: str, column: str, min_value: float, max_value: float | None = None
) -> Check:
    return Check(
        table,
        "accepted_range",
        {"column": column, "min_value": min_value, "max_value": max_value},
    )


STAGING_CHECKS = [
    *_not_null_checks(
        STAGING,
        "coin_id",
        "symbol",
        "coin_name",
        "current_price_usd",
        "market_cap_rank",
        "ingestion_date",
    ),
    _range_check(STAGING, "current_price_usd", 0),
    _range_check(STAGING, "market_cap_usd", 0),
    _range_check(STAGING, "market_cap_rank", 1, 100),
]
MART_CHECKS = [
    *_not_null_checks(SUMMARY, "report_date", "coin_id", "current_price_usd"),
    _range_check(SUMMARY, "price_range_usd", 0),
    _range_check(SUMMARY, "pct_supply_in_circulation", 0, 100),
    *_not_null_checks(DOMINANCE, "market_dominance_pct"),
    _range_check(DOMINANCE, "market_dominance_pct", 0, 100),
    *_not_null_checks(MOVERS, "price_change_pct_24h", "rank_by_gain", "rank_by_loss"),
]
STANDING_CHECKS = [*STAGING_CHECKS, *MART_CHECKS]


def run_standing_checks(
    warehouse: Warehouse,
    dates: Collection[Partition] | None = None,
    store_failures: bool = False,
) -> DataFrame:
    """Run all checks on the four stored models, scanning each once, and write ``audit.check_results``.

    If ``dates`` is given, only those partitions are read and reported on. ``store_failures`` also writes
    each check's failing rows to ``warehouse.failures(check_name)``. If a check cannot be executed,
    the remaining checks still run before an error is raised.
    """
    model_dfs = {model: _rows_of(warehouse, model, dates) for model in MODELS}
    get_failures_table = warehouse.failures if store_failures else None
    return require_no_faults(
        audit(
            model_dfs,
            STANDING_CHECKS,
            warehouse.table("audit", "check_results"),
            get_failures_table,
        )
    )


def update_standing_checks(
    warehouse: Warehouse, dates: Collection[Partition] | None = None
) -> DataFrame:
    """Incrementally compute the :func:`run_standing_checks` report for newly published marts.

    ``audit.check_counts`` caches failure counts per check and date. Only dates rebuilt since they were counted
    are rescanned, or all dates if the check definitions changed. The report sums over ``dates`` (default: all).
    """
    counts_table = warehouse.table("audit", "check_counts")
    checks_hash = zlib.crc32(repr(STANDING_CHECKS).encode())
    versions = {
        day: f"{build}/{checks_hash}"
        for day, build in get_mart_versions(warehouse).items()
    }
    cached_counts = (
        counts_table.read().collect() if counts_table.version().number else []
    )
    counts = [row for row in cached_counts if versions.get((row.day,)) == row.version]
    stale_dates = versions.keys() - {(row.day,) for row in counts}
    if stale_dates:
        scan_dates = None if stale_dates == versions.keys() else stale_dates
        model_counts = run_concurrently(
            warehouse.spark,
            [partial(_count, warehouse, model, scan_dates) for model in MODELS],
        )
        counts += [
            (day, versions[day,], name, failures)
            for rows in model_counts
            for day, name, failures in rows
        ]

    totals: Counter[str] = Counter()
    for day, _, name, failures in counts:
        totals[name] += failures if dates is None or (day,) in dates else 0
    jobs = [
        partial(
            report_of_counts,
            warehouse.table("audit", "check_results"),
            STANDING_CHECKS,
            totals,
        )
    ]
    if stale_dates:
        jobs.append(
            lambda: counts_table.replace(
                create_small_df(warehouse.spark, counts, COUNTS_SCHEMA)
            )
        )
    return run_concurrently(warehouse.spark, jobs)[0]


def date_column(model: str) -> str:
    """Return the name of the model's date column."""
    return "ingestion_date" if model == STAGING else "report_date"


def _rows_of(
    warehouse: Warehouse, model: str, dates: Collection[Partition] | None
) -> DataFrame:
    if model != MOVERS:
        return warehouse.table("staging" if model == STAGING else "marts", model).read(
            dates
        )
    movers_df = warehouse.scan_layer("marts", MOVERS)
    return (
        movers_df
        if dates is None
        else movers_df.filter(partition_filter(movers_df, [date_column(model)], dates))
    )


def _count(
    warehouse: Warehouse, model: str, dates: Collection[Partition] | None
) -> list[Row]:
    checks = [check for check in STANDING_CHECKS if check.table == model]
    counts_df = row_check_counts(
        _rows_of(warehouse, model, dates), checks, date_column(model)
    )
    return counts_df.select(
        F.col(date_column(model)).cast("string"), "check_name", "failures"
    ).collect()
