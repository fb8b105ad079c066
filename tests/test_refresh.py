"""Tests for the daily refresh job and its CLI, using a synthetic feed."""

import io
import json
import re
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest

from marketlake import cli
from marketlake.catalog import files
from marketlake.catalog.raw_table import LoadTransaction
from marketlake.catalog.warehouse import Warehouse
from marketlake.plans import refresh, standing_checks
from marketlake.plans.marts import DOMINANCE, SUMMARY, publish_marts
from marketlake.plans.staging import backfill_staging
from marketlake.sources import api
from marketlake.sources.archive import Claim
from marketlake.sources.raw import append_raw
from marketlake.sources.stage import load_stage
from tests.support import RAW_ROWS_SCHEMA, assert_rows, quote

NOW = datetime(2025, 3, 1, 6)
RESPONSE_LOG_SCHEMA = "response_id bigint, run_at timestamp_ntz, page_no bigint, http_status int, response_body string"


def make_valid_quote(coin, market_cap=10):
    return quote(
        coin,
        symbol=coin,
        name=coin,
        current_price=1,
        market_cap=market_cap,
        market_cap_rank=1,
    )


def get_market_dominance(warehouse):
    return (
        warehouse.scan_layer("marts", "market_dominance")
        .select("coin_id", "market_dominance_pct")
        .collect()
    )


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "first.json").write_text(
        f"{make_valid_quote('a', 30)}\n{{bad\n{make_valid_quote('b')}\n"
    )
    return landing_dir


def test_daily_run_builds_and_validates_marts(spark, warehouse, frame):
    page = f"[{make_valid_quote('a', 30)}, {quote('nameless', market_cap=10)}]"
    responses_df = frame(
        RESPONSE_LOG_SCHEMA,
        (1, NOW, 1, 200, page),
        (2, NOW, 2, 500, f"[{make_valid_quote('refused')}]"),
        (3, NOW, 3, 200, "[{"),
    )
    report_df = refresh.daily_market_run(responses_df, warehouse, now=NOW)

    assert report_df.filter("status = 'error'").count() == 5
    assert_rows(get_market_dominance(warehouse), [("a", 75.0), ("nameless", 25.0)])
    assert_rows(
        warehouse.scan_layer("audit", "failed_responses").select("response_id"),
        [(2,), (3,)],
    )
    assert files.list_names(spark, warehouse.folder("stage")) == []


@pytest.mark.parametrize(
    "stopped_step",
    [(LoadTransaction, "commit"), (Claim, "shelve")],
    ids=["unloaded", "loaded"],
)
def test_retried_run_loads_each_response_exactly_once(
    warehouse, frame, monkeypatch, stopped_step
):
    page = f"[{make_valid_quote('a')}, {make_valid_quote('a')}]"
    initial_responses = [(1, NOW, 1, 200, page)]
    all_responses = [(1, NOW, 1, 200, page), (2, NOW, 1, 200, page)]
    with monkeypatch.context() as patch, pytest.raises(refresh.StepFailedError):
        patch.setattr(*stopped_step, lambda *_: 1 / 0)
        refresh.ingest_responses(
            frame(RESPONSE_LOG_SCHEMA, *initial_responses), warehouse, now=NOW
        )
    for responses, expected_count in (
        (initial_responses, 2),
        (all_responses, 4),
        (all_responses, 4),
    ):
        refresh.ingest_responses(
            frame(RESPONSE_LOG_SCHEMA, *responses), warehouse, now=NOW
        )
        assert warehouse.raw.read().count() == expected_count


def test_page_recovered_on_retry_corrects_marts(warehouse, frame, caplog):
    def get_warehouse_state():
        tables = [
            warehouse.staging,
            *(warehouse.table("marts", name) for name in (SUMMARY, DOMINANCE)),
        ]
        return sorted(warehouse.raw.read().inputFiles()), [
            table.fingerprints() for table in tables
        ]

    initial_responses = [
        (1, NOW, 1, 200, f"[{make_valid_quote('a', 10)}]"),
        (2, NOW, 2, 503, None),
        (3, NOW, 2, None, None),
    ]
    all_responses = [
        *initial_responses,
        (4, NOW, 2, 200, f"[{make_valid_quote('b', 90)}, {make_valid_quote('a', 5)}]"),
    ]
    refresh.daily_market_run(
        frame(RESPONSE_LOG_SCHEMA, *initial_responses), warehouse, now=NOW
    )
    assert_rows(get_market_dominance(warehouse), [("a", 100.0)])
    assert_rows(warehouse.scan_layer("audit", "missing_pages"), [(NOW, 2, 2)])
    assert "without 1 page" in caplog.text

    refresh.daily_market_run(
        frame(RESPONSE_LOG_SCHEMA, *all_responses), warehouse, now=NOW
    )
    assert_rows(get_market_dominance(warehouse), [("a", 10.0), ("b", 90.0)])
    state_before = get_warehouse_state()
    refresh.daily_market_run(
        frame(RESPONSE_LOG_SCHEMA, *all_responses), warehouse, now=NOW
    )
    assert (
        get_warehouse_state() == state_before
        and warehouse.scan_layer("audit", "missing_pages").isEmpty()
    )


def test_api_load_lists_no_files_and_prunes_response_log_partitions(
    warehouse, frame, monkeypatch
):
    # Add a corrupt partition so that any read that scans it fails.
    corrupt_partition = (
        Path(files.strip_scheme_and_host(warehouse.raw.response_log.location))
        / "run_date=2025-01-01"
        / "load_id=old"
    )
    corrupt_partition.mkdir(parents=True)
    (corrupt_partition / "part-0.parquet").write_text("not Parquet")
    listed_files = []
    original_list_files = files.list_data_files
    monkeypatch.setattr(
        files,
        "list_data_files",
        lambda *args: listed_files.extend(original_list_files(*args)) or [],
    )
    for _ in range(2):
        refresh.ingest_responses(
            frame(RESPONSE_LOG_SCHEMA, (1, NOW, 1, 200, f"[{make_valid_quote('a')}]")),
            warehouse,
            now=NOW,
        )
    assert warehouse.raw.read().count() == 1 and listed_files == []


@pytest.mark.parametrize("responses", [[], [(1, NOW, 1, 200, "[]")]])
def test_run_without_records_fails_load_verification(warehouse, frame, responses):
    with pytest.raises(refresh.StepFailedError, match="verify") as exc_info:
        refresh.ingest_responses(
            frame(RESPONSE_LOG_SCHEMA, *responses), warehouse, now=refresh.newest_load
        )
    assert exc_info.value.step == "verify" and not warehouse.staging.is_registered()


def test_refresh_is_idempotent(spark, warehouse, landing):
    assert (
        refresh.refresh_market(warehouse, str(landing), now=NOW)
        .filter("status <> 'pass'")
        .isEmpty()
    )
    assert not any(files.list_data_files(spark, str(landing)))
    state_before = warehouse.raw.read().inputFiles(), warehouse.staging.fingerprints()

    refresh.refresh_market(warehouse, str(landing), now=NOW)
    assert (
        warehouse.raw.read().inputFiles(),
        warehouse.staging.fingerprints(),
    ) == state_before
    assert_rows(get_market_dominance(warehouse), [("a", 75.0), ("b", 25.0)])


def test_failed_refresh_leaves_published_tables_unchanged(warehouse, landing, frame):
    refresh.refresh_market(warehouse, str(landing), now=NOW)
    fingerprints_before = warehouse.staging.fingerprints()
    tomorrow = NOW + timedelta(days=1)

    def run_expecting_failure(job, **options):
        with pytest.raises(refresh.StepFailedError) as exc_info:
            job(warehouse, **options)
        assert warehouse.staging.fingerprints() == fingerprints_before
        assert_rows(get_market_dominance(warehouse), [("a", 75.0), ("b", 25.0)])
        return exc_info.value

    assert run_expecting_failure(refresh.refresh_market, now=tomorrow).step == "verify"
    assert (
        run_expecting_failure(
            refresh.transform_and_test, now=NOW + timedelta(hours=48, seconds=1)
        ).step
        == "freshness"
    )
    append_raw(
        frame(RAW_ROWS_SCHEMA, (tomorrow, quote("a", current_price="n/a"))),
        warehouse.raw,
    )
    for full_refresh in (False, True):
        error = run_expecting_failure(
            refresh.refresh_market, now=tomorrow, full_refresh=full_refresh
        )
        assert error.step == "staging" and "current_price does not convert" in str(
            error
        )


def test_checks_can_be_limited_to_written_partitions(warehouse, frame):
    def load_and_count_null_names(day, coin, **options):
        append_raw(
            frame(RAW_ROWS_SCHEMA, (NOW + timedelta(days=day), quote(coin))),
            warehouse.raw,
        )
        report_df = refresh.transform_and_test(
            warehouse, now=refresh.newest_load, **options
        )
        return report_df.filter("column_name = 'coin_name'").first().failures

    assert load_and_count_null_names(0, "a", check_history=False) == 1
    assert load_and_count_null_names(1, "b", check_history=False) == 1
    assert load_and_count_null_names(2, "c") == 3


def test_daily_run_checks_one_partition_and_reports_full_history(
    warehouse, frame, monkeypatch
):
    def load_and_transform(day, *payloads):
        append_raw(
            frame(
                RAW_ROWS_SCHEMA,
                *((NOW + timedelta(days=day), payload) for payload in payloads),
            ),
            warehouse.raw,
        )
        return refresh.transform_and_test(warehouse, now=refresh.newest_load).collect()

    load_and_transform(0, quote("a"), make_valid_quote("b", -5), make_valid_quote("c"))
    load_and_transform(1, quote("a"))
    checked_partitions = []
    original_count = standing_checks._count
    monkeypatch.setattr(
        standing_checks,
        "_count",
        lambda *args: checked_partitions.append(args[-1]) or original_count(*args),
    )
    report_rows = load_and_transform(1.1, make_valid_quote("a"), quote(None))
    assert checked_partitions == [{("2025-03-02",)}] * 4
    assert_rows(standing_checks.run_standing_checks(warehouse), report_rows)


@pytest.mark.parametrize("late_rows", [False, True])
def test_daily_run_does_not_read_earlier_partitions(warehouse, frame, late_rows):
    for day in range(3):
        append_raw(
            frame(RAW_ROWS_SCHEMA, (NOW + timedelta(days=day), quote("a"))),
            warehouse.raw,
        )
        report_df = refresh.transform_and_test(
            warehouse, now=refresh.newest_load, late_rows=late_rows
        )
        # Deliberately corrupt the previous day's partition in every table.
        for path in Path(files.strip_scheme_and_host(warehouse.root)).glob(
            f"**/*_date=2025-03-0{day}/**/*.parquet"
        ):
            path.write_text("not Parquet")
    assert report_df.filter("column_name = 'coin_name'").first().failures == 3


def test_daily_run_does_not_scan_earlier_raw_loads(warehouse, frame):
    append_raw(frame(RAW_ROWS_SCHEMA, (NOW, make_valid_quote("a"))), warehouse.raw)
    refresh.transform_and_test(warehouse, now=NOW)
    # Add a malformed partition so that any listing that includes it fails.
    corrupt_partition = (
        Path(warehouse.raw.location.removeprefix("file:"))
        / "load_date=2025-01-01"
        / "other=1"
    )
    corrupt_partition.mkdir(parents=True)
    (corrupt_partition / "part-0.parquet").write_text("not Parquet")
    append_raw(
        frame(RAW_ROWS_SCHEMA, (NOW + timedelta(days=1), make_valid_quote("b"))),
        warehouse.raw,
        load_id="next_day",
    )
    refresh.refresh_market(warehouse, now=refresh.newest_load)
    assert_rows(get_market_dominance(warehouse), [("a", 100.0), ("b", 100.0)])


def test_backfill_rebuilds_only_changed_partitions(warehouse, frame):
    def backfill_and_publish(*market_caps):
        archive_df = frame(
            RAW_ROWS_SCHEMA,
            *(
                (NOW + timedelta(days=day), make_valid_quote("a", cap))
                for day, cap in enumerate(market_caps)
            ),
        )
        backfill_staging(
            archive_df, warehouse.staging, warehouse.table("audit", "quarantine")
        )
        return publish_marts(warehouse)

    assert (
        len(backfill_and_publish(1, 2)),
        backfill_and_publish(1, 2),
        backfill_and_publish(1, 3),
    ) == (2, set(), {("2025-03-02",)})


def test_each_run_overwrites_stored_failures(warehouse, frame):
    failures_table = warehouse.failures("not_null_stg_crypto_market_coin_name")
    for hour, payload, expected in (
        (0, quote("a"), [("a",)]),
        (1, make_valid_quote("a"), []),
    ):
        append_raw(
            frame(RAW_ROWS_SCHEMA, (NOW + timedelta(hours=hour), payload)),
            warehouse.raw,
        )
        report_df = refresh.transform_and_test(
            warehouse, now=refresh.newest_load, store_failures=True
        )
        assert report_df.count() == 19
        assert_rows(failures_table.read().select("coin_id"), expected)


def test_freshness_threshold_is_configurable(warehouse, frame):
    append_raw(frame(RAW_ROWS_SCHEMA, (NOW, make_valid_quote("a"))), warehouse.raw)
    with pytest.raises(refresh.StepFailedError, match="freshness"):
        refresh.transform_and_test(
            warehouse, now=NOW + timedelta(hours=3), error_after=timedelta(hours=2)
        )


def test_readme_example_runs(spark, landing, tmp_path, capsys):
    example = re.search(
        r"```python\n(.*?)```",
        (Path(__file__).parents[1] / "README.md").read_text(),
        re.S,
    )[1]
    exec(example.replace("/data/", f"{tmp_path}/"), {"spark": spark})
    assert "75.0" in capsys.readouterr().out


def test_stale_load_within_error_threshold_only_warns(warehouse, frame, caplog):
    append_raw(frame(RAW_ROWS_SCHEMA, (NOW, make_valid_quote("a"))), warehouse.raw)
    refresh.transform_and_test(warehouse, now=NOW + timedelta(hours=48))
    assert "newest load" in caplog.text and warehouse.staging.read().count() == 1


@pytest.fixture
def command(spark, warehouse, monkeypatch):
    """Return a CLI runner that uses an empty catalog on each call to simulate a new process."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    run_ids = iter(range(100))

    def run_cli(*args):
        name = f"{warehouse.name}_{next(run_ids)}"
        return cli.main(
            [
                "--warehouse",
                warehouse.root,
                "--name",
                name,
                *(str(arg).format(db=name) for arg in args),
            ]
        )

    return run_cli


def test_cli_refresh_backfill_sql_and_check(command, landing, frame, tmp_path, capsys):
    assert command("refresh", landing, "--now", "2025-03-01T07:00:00+01:00") == cli.OK
    assert command("refresh", landing, "--check-changed-only") == cli.STEP_FAILED
    assert command("check") == cli.OK

    frame(
        RAW_ROWS_SCHEMA,
        (NOW - timedelta(days=30), quote("old", price_change_percentage_24h=2)),
    ).write.parquet(str(tmp_path / "old"))
    assert command("backfill", tmp_path / "old") == cli.CHECKS_FAILED
    capsys.readouterr()
    assert (
        command("sql", "SELECT coin_id, rank_by_gain FROM {db}_marts.top_movers_daily")
        == cli.OK
    )
    assert "|old    |1 " in capsys.readouterr().out
    assert (
        command("sql", "SELECT count(*) AS loaded FROM {db}_raw.raw_crypto_market")
        == cli.OK
    )
    assert "|2     |" in capsys.readouterr().out

    config = tmp_path / "checks.json"
    config.write_text(
        json.dumps(
            [
                {
                    "table": "staging.stg_crypto_market",
                    "test": "unique",
                    "arguments": {"column": "coin_id"},
                }
            ]
        )
    )
    assert command("check", config, "--store-failures") == cli.OK
    assert "unique_staging_stg_crypto_market_coin_id" in capsys.readouterr().out
    config.write_text(
        json.dumps(
            [
                {
                    "table": "staging.missing",
                    "test": "unique",
                    "arguments": {"column": "coin_id"},
                }
            ]
        )
    )
    assert command("check", config) == cli.STEP_FAILED


def test_cli_ingests_from_api(command, warehouse, monkeypatch):
    body = f"[{make_valid_quote('a')}]".encode()

    def fake_urlopen(url, timeout):
        if url.endswith("page=3"):
            raise TimeoutError
        response = io.BytesIO(body)
        response.status = 200
        return response

    monkeypatch.setattr(
        api, "http_transport", partial(api.http_transport, opener=fake_urlopen)
    )
    args = ["run", "https://feed.invalid/list", "--pages", 3, "--retry-seconds", 0]
    assert command(*args) == cli.STEP_FAILED
    assert command(*args, "--allow-missing-pages") == cli.OK
    assert warehouse.raw.read().count() == 2
    for _ in range(2):
        assert (
            command(*args, "--allow-missing-pages", "--run-at", "2025-03-01T06:00")
            == cli.OK
        )
    assert warehouse.spark.read.parquet(warehouse.raw.location).count() == 4


def test_cli_restores_from_archive_and_lists_unused_directories(
    spark, command, warehouse, landing, capsys
):
    source_warehouse = Warehouse.scratch(spark)
    assert command("restore", source_warehouse.folder("archive")) == cli.STEP_FAILED
    load_stage(
        str(landing),
        source_warehouse,
        now=NOW,
        archive=source_warehouse.folder("archive"),
    )
    assert command("restore", source_warehouse.folder("archive")) == cli.OK
    assert_rows(get_market_dominance(warehouse), [("a", 75.0), ("b", 25.0)])

    (old_fingerprint,) = warehouse.staging.fingerprints().values()
    assert (
        command("refresh", landing, "--now", "newest-load", "--full-refresh") == cli.OK
    )
    assert command("unused") == cli.OK
    assert old_fingerprint.split("/")[0] in capsys.readouterr().out


def test_cli_recovers_page_shows_changes_and_rolls_back(
    command, warehouse, monkeypatch, capsys
):
    bodies = {
        "1": f"[{make_valid_quote('a', 10)}]",
        "2": f"[{make_valid_quote('b', 90)}]",
    }
    original_transport = api.http_transport

    def mock_api(*available_pages):
        def fake_urlopen(url, timeout):
            response = io.BytesIO(bodies[url[-1]].encode())
            response.status = 200 if url[-1] in available_pages else 503
            return response

        monkeypatch.setattr(
            api, "http_transport", partial(original_transport, opener=fake_urlopen)
        )

    feed_args = ["https://feed.invalid/list", "--retry-seconds", 0, "--connections", 1]
    mock_api("1")
    assert command("recover", *feed_args) == cli.STEP_FAILED
    assert command("run", *feed_args, "--pages", 2, "--allow-missing-pages") == cli.OK
    mock_api("2")
    assert command("recover", *feed_args) == cli.OK
    assert command("history", "marts.market_dominance") == cli.OK
    assert "|2      |20" in capsys.readouterr().out

    diff_args = [
        "--key",
        "report_date",
        "coin_id",
        "--since",
        1,
        "--columns",
        "market_dominance_pct",
    ]
    assert command("changes", "marts.market_dominance", *diff_args) == cli.OK
    assert "|revised|{100.0}|{10.0}|" in capsys.readouterr().out
    assert (
        command("history", "marts.top_movers_daily")
        == command("roll-back", 9)
        == cli.STEP_FAILED
    )
    assert command("roll-back", 1) == cli.OK
    assert_rows(get_market_dominance(warehouse), [("a", 10.0), ("b", 90.0)])
