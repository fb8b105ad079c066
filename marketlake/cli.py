"""The command line, for a scheduler to call.

The exit status is 0 on success, 1 if a data check ends in an error, and 2 if a step fails or a check can't run.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from marketlake.catalog.tables import Table
from marketlake.catalog.warehouse import Warehouse
from marketlake.functions.times import as_datetime, utc_now
from marketlake.operators.changes import table_changes
from marketlake.plans import refresh
from marketlake.plans.marts import publish_marts, publish_movers
from marketlake.plans.staging import backfill_staging
from marketlake.plans.standing_checks import run_standing_checks, update_standing_checks
from marketlake.quality.freshness import ERROR_AFTER, WARN_AFTER
from marketlake.quality.suite import FAULT, audit, checks_from_json
from marketlake.session import build_session
from marketlake.sources import api

log = logging.getLogger(__name__)

OK, CHECKS_FAILED, STEP_FAILED = 0, 1, 2


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marketlake").setLevel(logging.INFO)
    warehouse = Warehouse(
        build_session(options.master), options.warehouse, options.name
    )
    try:
        return options.command(warehouse, options)
    except refresh.StepFailedError as exc:
        log.error("%s", exc)
        return STEP_FAILED


def _run(warehouse: Warehouse, options: argparse.Namespace) -> int:
    pages = api.listing_pages(
        warehouse.spark, options.run_at or utc_now(), options.pages
    )
    run_kwargs = {
        **_refresh_kwargs(options),
        "allow_missing_pages": options.allow_missing_pages,
    }
    return _print_report(
        refresh.fetch_and_run(
            pages,
            _build_fetcher(options),
            warehouse,
            options.run_at,
            options.archive,
            **run_kwargs,
        )
    )


def _recover(warehouse: Warehouse, options: argparse.Namespace) -> int:
    fetcher = _build_fetcher(options)
    since = utc_now() - options.max_age
    return _print_report(
        refresh.recover_missing_pages(
            fetcher, warehouse, since, options.archive, options.max_bad_share
        )
    )


def _build_fetcher(options: argparse.Namespace) -> refresh.PageFetcher:
    transport = api.http_transport(options.url, connections=options.connections)
    return partial(
        api.read_paged_json,
        transport=transport,
        retry_delay=timedelta(seconds=options.retry_seconds),
    )


def _refresh(warehouse: Warehouse, options: argparse.Namespace) -> int:
    return _print_report(
        refresh.refresh_market(
            warehouse,
            options.landing,
            options.archive,
            options.now,
            **_refresh_kwargs(options),
        )
    )


def _refresh_kwargs(options: argparse.Namespace) -> dict[str, object]:
    return {
        "full_refresh": options.full_refresh,
        "check_history": not options.check_changed_only,
        "store_failures": options.store_failures,
        "warn_after": options.warn_after,
        "error_after": options.error_after,
        "late_rows": not options.skip_late_rows,
        "max_bad_share": options.max_bad_share,
    }


def _restore(warehouse: Warehouse, options: argparse.Namespace) -> int:
    return _print_report(
        refresh.restore_warehouse(options.archive, warehouse, options.max_bad_share)
    )


def _roll_back(warehouse: Warehouse, options: argparse.Namespace) -> int:
    include_late_rows = not options.skip_late_rows
    return _print_report(
        refresh.roll_back_staging(
            warehouse, options.version, include_late_rows, options.max_bad_share
        )
    )


def _history(warehouse: Warehouse, options: argparse.Namespace) -> int:
    with refresh.step("history"):
        _get_versioned_table(warehouse, options.table).history(options.rows).show(
            options.rows, truncate=False
        )
    return OK


def _changes(warehouse: Warehouse, options: argparse.Namespace) -> int:
    with refresh.step("changes"):
        table = _get_versioned_table(warehouse, options.table)
        changes = table_changes(
            table, options.key, options.since, options.until, options.columns
        )
        changes.show(options.rows, truncate=False)
    return OK


def _get_versioned_table(warehouse: Warehouse, name: str) -> Table:
    layer, _, table_name = name.partition(".")
    table = warehouse.table(layer, table_name)
    if not isinstance(table, Table) or not table.version().number:
        raise ValueError(f"{name} isn't a stored table with versions")
    return table


def _list_unused(warehouse: Warehouse, options: argparse.Namespace) -> int:
    for folder in warehouse.unused_folders(options.keep_versions):
        print(folder)
    return OK


def _backfill(warehouse: Warehouse, options: argparse.Namespace) -> int:
    quarantine = warehouse.table("audit", "backfill_quarantine")
    with refresh.step("staging"):
        dates = backfill_staging(
            warehouse.spark.read.parquet(options.archives),
            warehouse.staging,
            quarantine,
        )
        log.info(
            "%d date(s) written, %d row(s) set aside",
            len(dates),
            quarantine.read().count(),
        )
    with refresh.step("marts"):
        publish_marts(warehouse)
    with refresh.step("checks"):
        return _print_report(update_standing_checks(warehouse))


def _check(warehouse: Warehouse, options: argparse.Namespace) -> int:
    with refresh.step("checks"):
        _register_warehouse(warehouse)
        if not options.config:
            return _print_report(
                run_standing_checks(warehouse, store_failures=options.store_failures)
            )
        checks = checks_from_json(options.config.read_text(encoding="utf-8"))
        # Checks that reference a missing table are reported as faults; the other checks still run.
        referenced_tables = {
            name: warehouse.table(*name.split("."))
            for check in checks
            for name in check.tables
        }
        tables = {
            name: table.read()
            for name, table in referenced_tables.items()
            if table.is_registered()
        }
        failure_sink = warehouse.failures if options.store_failures else None
        return _print_report(
            audit(
                tables,
                checks,
                warehouse.table("audit", "custom_check_results"),
                failure_sink,
            )
        )


def _sql(warehouse: Warehouse, options: argparse.Namespace) -> int:
    _register_warehouse(warehouse)
    warehouse.spark.sql(options.query).show(options.rows, truncate=False)
    return OK


def _register_warehouse(warehouse: Warehouse) -> None:
    """Register the warehouse in the session catalog, which starts empty when there is no metastore."""
    warehouse.attach()
    if warehouse.staging.is_registered():
        publish_movers(warehouse)


def _print_report(report: DataFrame) -> int:
    results = report.orderBy("table_name", "check_name").collect()
    for result in results:
        print(
            f"{result.status:<5} {result.failures!s:>12}  {result.check_name}  {result.cause or ''}".rstrip()
        )
    statuses = {result.status for result in results}
    return (
        STEP_FAILED
        if FAULT in statuses
        else CHECKS_FAILED if "error" in statuses else OK
    )


def _parse_timestamp(text: str) -> datetime:
    return as_datetime(datetime.fromisoformat(text))


def _parse_reference_time(text: str) -> refresh.TimeSource:
    return refresh.newest_load if text == "newest-load" else _parse_timestamp(text)


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketlake", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--name", default="market", help="the prefix of the warehouse's databases"
    )
    parser.add_argument(
        "--master", help="a Spark master, unless spark-submit names one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    run_parser = subparsers.add_parser(
        "run", help="fetch the listing and run the daily job on it"
    )
    run_parser.add_argument("--pages", type=int, default=1)
    run_parser.add_argument(
        "--allow-missing-pages",
        action="store_true",
        help="go on if some pages never succeed",
    )
    run_parser.add_argument(
        "--run-at",
        type=_parse_timestamp,
        help="the scheduled ISO time, so that a retry loads no page twice",
    )
    run_parser.set_defaults(command=_run)

    recover_parser = subparsers.add_parser(
        "recover", help="fetch the pages that recent runs went on without"
    )
    recover_parser.add_argument(
        "--max-age",
        type=_parse_hours,
        default="6",
        help="hours after which a run is left as it is",
    )
    recover_parser.set_defaults(command=_recover)
    for subparser in (run_parser, recover_parser):
        subparser.add_argument("url", help="the listing's address, without parameters")
        subparser.add_argument(
            "--connections",
            type=int,
            default=4,
            help="how many requests may be open at once",
        )
        subparser.add_argument(
            "--retry-seconds",
            type=float,
            default=300,
            help="the wait before a page is asked again",
        )

    refresh_parser = subparsers.add_parser(
        "refresh", help="run the daily job on a folder of JSON-lines files"
    )
    refresh_parser.add_argument("landing")
    refresh_parser.add_argument(
        "--now",
        type=_parse_reference_time,
        help="for a replay: an ISO time, or newest-load",
    )
    refresh_parser.set_defaults(command=_refresh)

    roll_back_parser = subparsers.add_parser(
        "roll-back", help="return staging to a version, and merge the later loads again"
    )
    roll_back_parser.add_argument(
        "version", type=int, help="a number from the history of staging"
    )
    roll_back_parser.set_defaults(command=_roll_back)
    for subparser in (run_parser, refresh_parser, recover_parser):
        subparser.add_argument(
            "--archive",
            help="where loaded files are moved; by default a folder of the warehouse",
        )
    for subparser in (run_parser, refresh_parser, roll_back_parser):
        subparser.add_argument(
            "--skip-late-rows",
            action="store_true",
            help="stage no row at or before the newest load",
        )
    for subparser in (run_parser, refresh_parser):
        subparser.add_argument(
            "--full-refresh",
            action="store_true",
            help="rebuild everything from all raw rows",
        )
        subparser.add_argument(
            "--check-changed-only",
            action="store_true",
            help="report only on the dates written",
        )
        subparser.add_argument(
            "--warn-after",
            type=_parse_hours,
            default=WARN_AFTER,
            help="hours since a load that warn",
        )
        subparser.add_argument(
            "--error-after",
            type=_parse_hours,
            default=ERROR_AFTER,
            help="hours since a load that stop",
        )

    restore_parser = subparsers.add_parser(
        "restore", help="rebuild a lost warehouse from its archive"
    )
    restore_parser.add_argument(
        "archive", help="the folder that earlier runs moved their files to"
    )
    restore_parser.set_defaults(command=_restore)
    for subparser in (
        run_parser,
        refresh_parser,
        recover_parser,
        restore_parser,
        roll_back_parser,
    ):
        subparser.add_argument(
            "--max-bad-share",
            type=float,
            default=0,
            help="the share of rows that may be set aside for a bad value",
        )

    backfill_parser = subparsers.add_parser(
        "backfill", help="upsert archived payloads into staging, however old"
    )
    backfill_parser.add_argument(
        "archives", help="Parquet data with ingestion_timestamp and raw_payload"
    )
    backfill_parser.set_defaults(command=_backfill)

    check_parser = subparsers.add_parser(
        "check", help="run the standing checks, or those in a JSON file"
    )
    check_parser.add_argument(
        "config",
        nargs="?",
        type=Path,
        help="a list of checks on tables named layer.table",
    )
    check_parser.set_defaults(command=_check)
    for subparser in (run_parser, refresh_parser, check_parser):
        subparser.add_argument(
            "--store-failures",
            action="store_true",
            help="keep each check's failing rows",
        )

    sql_parser = subparsers.add_parser("sql", help="query the warehouse")
    sql_parser.add_argument("query")
    sql_parser.set_defaults(command=_sql)

    history_parser = subparsers.add_parser(
        "history", help="list a table's last versions"
    )
    history_parser.set_defaults(command=_history)

    changes_parser = subparsers.add_parser(
        "changes", help="show the rows that differ between two versions of a table"
    )
    changes_parser.add_argument(
        "--key", nargs="+", required=True, help="the columns that identify a row"
    )
    changes_parser.add_argument(
        "--since", type=int, required=True, help="the earlier version"
    )
    changes_parser.add_argument(
        "--until", type=int, help="the later version; by default the newest"
    )
    changes_parser.add_argument(
        "--columns", nargs="+", help="the columns to compare; by default all"
    )
    changes_parser.set_defaults(command=_changes)
    for subparser in (history_parser, changes_parser):
        subparser.add_argument("table", help="a name like marts.market_dominance")
    for subparser in (sql_parser, history_parser, changes_parser):
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )

    unused_parser = subparsers.add_parser(
        "unused", help="list the folders of replaced rows and stopped writes"
    )
    unused_parser.add_argument(
        "--keep-versions",
        type=int,
        default=1,
        help="how many versions of each table to spare",
    )
    unused_parser.set_defaults(command=_list_unused)
    return parser
