"""Tests for loading staged files. The malformed lines are synthetic."""

import gzip
import json
import os
import shutil
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pytest

from marketlake.catalog import files
from marketlake.catalog.raw_table import LoadTransaction
from marketlake.plans.staging import stg_crypto_market
from marketlake.sources import batches, raw, stage
from marketlake.sources.raw import append_raw
from tests.support import RAW_ROWS_SCHEMA, assert_rows, quote

NOW = datetime(2025, 3, 1, 6)
LOAD_REPORT_COLUMNS = (
    "rows_parsed",
    "rows_loaded",
    "errors_seen",
    "rows_with_id",
    "status",
)


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing zone"
    landing_dir.mkdir()
    return landing_dir


def write_stage_file(stage_dir, name, *lines):
    path = stage_dir / name
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)


def get_loaded_ids(warehouse):
    return sorted(
        row[0]
        for row in warehouse.raw.read()
        .selectExpr("get_json_object(raw_payload, '$.id')")
        .collect()
    )


@pytest.mark.parametrize("cleared", [False, True])
def test_load_report_has_one_row_per_file(warehouse, landing, cleared):
    write_stage_file(
        landing,
        "mixed.json.gz",
        quote("a"),
        quote("a"),
        "",
        "{bad",
        quote("b") + quote("c"),
        "[1]",
        quote(None),
        "null",
    )
    write_stage_file(landing, "sub/we+ird [1]%20é*.json", quote("d"))
    write_stage_file(landing, "bad.json", " ")
    write_stage_file(landing, "empty.json")
    write_stage_file(landing, "_incomplete.json", quote("hidden"))

    report_df = stage.load_stage(
        str(landing),
        warehouse,
        "feed",
        NOW,
        warehouse.folder("archive") if cleared else None,
    )
    assert_rows(
        [
            (
                row.source_file.removeprefix(f"{landing}/"),
                *(row[name] for name in LOAD_REPORT_COLUMNS),
            )
            for row in report_df.collect()
        ],
        [
            ("mixed.json.gz", 8, 5, 3, 3, "PARTIALLY_LOADED"),
            ("sub/we+ird [1]%20é*.json", 1, 1, 0, 1, "LOADED"),
            ("bad.json", 1, 0, 1, 0, "LOAD_FAILED"),
            ("empty.json", 0, 0, 0, 0, "LOADED"),
        ],
    )
    assert_rows(
        warehouse.raw.read().select("ingestion_timestamp", "source_api"),
        [(NOW, "feed")] * 6,
    )
    rejected_df = warehouse.scan_layer("raw", "rejected_lines").select("raw_payload")
    assert_rows(rejected_df, [("",), ("{bad",), (quote("b") + quote("c"),), (" ",)])
    assert (landing / "_incomplete.json").exists()


def test_loaded_files_are_moved_to_archive(spark, warehouse, landing, tmp_path):
    write_stage_file(landing, "day/a.json", quote("a"))
    stage.load_stage(str(landing), warehouse, archive=str(tmp_path / "archive"))
    assert not any(files.list_data_files(spark, str(landing)))
    assert [path.read_text() for path in (tmp_path / "archive").rglob("a.json")] == [
        quote("a") + "\n"
    ]

    shutil.copy2(next((tmp_path / "archive").rglob("a.json")), landing / "day")
    assert stage.load_stage(
        str(landing), warehouse, archive=str(tmp_path / "archive")
    ).isEmpty()

    write_stage_file(landing, "day/a.json", quote("same name, new content"))
    stage.load_stage(str(landing), warehouse, archive=str(tmp_path / "archive"))
    assert get_loaded_ids(warehouse) == ["a", "same name, new content"]
    with pytest.raises(ValueError, match="outside"):
        stage.load_stage(str(landing), warehouse, archive=str(landing / "done"))


def test_unarchived_files_are_not_loaded_twice(warehouse, landing):
    write_stage_file(landing, "a.json", quote("a"))
    stage.load_stage(str(landing), warehouse)
    assert stage.load_stage(str(landing), warehouse).isEmpty()
    write_stage_file(landing, "copy of a.json", quote("a"))
    assert stage.load_stage(str(landing), warehouse).count() == 1
    assert get_loaded_ids(warehouse) == ["a", "a"]


def test_uncommitted_load_is_never_visible(warehouse, landing, monkeypatch):
    write_stage_file(landing, "a.json", quote("a"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(LoadTransaction, "commit", lambda *_: 1 / 0)
        stage.load_stage(str(landing), warehouse, now=NOW)
    assert get_loaded_ids(warehouse) == []
    write_stage_file(landing, "b.json", quote("b"))
    stage.load_stage(str(landing), warehouse, now=datetime(2025, 3, 2))
    assert get_loaded_ids(warehouse) == ["a", "b"]


def test_retry_completes_load_killed_at_any_step(
    spark, warehouse, landing, tmp_path, killed_at
):
    def run_load():
        stage.load_new_files(
            str(landing),
            warehouse.raw,
            now=NOW,
            archive=str(archive_dir),
            skip_repeats=False,
        )

    archive_dir = tmp_path / "archive"
    expected_ids = []
    for step in count():
        expected_ids += [f"early {step}", f"late {step}"]
        write_stage_file(
            landing, "staged_at=2025-02-01T06-00-00/a.json", quote(expected_ids[-2])
        )
        write_stage_file(landing, "a.json", quote(expected_ids[-1]))
        (landing / "cut.json.gz").touch()
        was_killed = killed_at(step, run_load)
        run_load()
        assert get_loaded_ids(warehouse) == sorted(expected_ids)
        if not was_killed:
            break
    assert step > 10 and warehouse.load_log.read().count() == 3 * (step + 1)
    assert not [path for path in landing.rglob("*") if path.is_file()]
    assert (
        len(list(archive_dir.glob("loaded/**/*.json*")))
        == 2 * len(list(archive_dir.glob("damaged/*/*")))
        == len(expected_ids)
    )


def test_orphaned_load_directories_are_listed_and_safe_to_delete(
    warehouse, frame, killed_at
):
    def append_quote(coin):
        append_raw(
            frame(RAW_ROWS_SCHEMA, (NOW, quote(coin))), warehouse.raw, load_id=coin
        )

    def delete_orphaned_dirs():
        for directory in warehouse.unused_folders():
            shutil.rmtree(files.strip_scheme_and_host(directory))

    for step in count():
        was_killed = killed_at(step, lambda: append_quote(f"coin{step}"))
        delete_orphaned_dirs()
        append_quote(f"coin{step}")
        if not was_killed:
            break
    with LoadTransaction(warehouse.raw):
        delete_orphaned_dirs()
        assert (
            len(
                list(
                    Path(files.strip_scheme_and_host(warehouse.raw.location)).glob(
                        "_pending*"
                    )
                )
            )
            == 1
        )
    assert step > 3 and get_loaded_ids(warehouse) == [
        f"coin{i}" for i in range(step + 1)
    ]


@pytest.mark.parametrize("cleared", [False, True])
def test_load_prunes_log_partitions_by_file_date(warehouse, landing, cleared):
    def run_load():
        return stage.load_stage(
            str(landing),
            warehouse,
            archive=warehouse.folder("archive") if cleared else None,
        )

    # Add corrupt partitions so that any read that scans them fails.
    for table in (warehouse.load_log, warehouse.raw):
        corrupt_partition = (
            Path(files.strip_scheme_and_host(table.location))
            / f"{table.date_column}=2001-01-01"
            / "load_id=old"
        )
        corrupt_partition.mkdir(parents=True)
        (corrupt_partition / "part-0.parquet").write_text("not Parquet")
    for expected_count in (1, 0):
        write_stage_file(landing, "a.json", quote("a"))
        os.utime(landing / "a.json", (1_700_000_000, 1_700_000_000))
        assert run_load().count() == expected_count


@pytest.mark.parametrize("cleared", [False, True])
def test_loads_all_large_files_across_multiple_batches(
    warehouse, landing, monkeypatch, cleared
):
    monkeypatch.setattr(stage, "FILES_PER_LOAD", 2)
    monkeypatch.setattr(batches, "LARGE_FILE_BYTES", 1)
    for name in ("a.json.gz", "b.json", "c.json.gz"):
        write_stage_file(landing, name, quote(name[0]))
    report_df = stage.load_stage(
        str(landing),
        warehouse,
        archive=warehouse.folder("archive") if cleared else None,
    )
    assert_rows(report_df.select("rows_parsed", "rows_loaded"), [(1, 1)] * 3)
    assert get_loaded_ids(warehouse) == ["a", "b", "c"]


@pytest.mark.parametrize("files_per_load", [1, 10_000])
def test_latest_quote_is_kept_regardless_of_batch_size(
    warehouse, landing, monkeypatch, files_per_load
):
    timestamps = (NOW + timedelta(seconds=second) for second in range(100))
    for module in (stage, raw):
        monkeypatch.setattr(module, "utc_now", lambda: next(timestamps))
    monkeypatch.setattr(stage, "FILES_PER_LOAD", files_per_load)
    for name, prices in (("a.json", (2, 1)), ("b.json", (1, 2))):
        write_stage_file(
            landing,
            name,
            *(
                quote(coin, current_price=price, last_updated=f"2025-03-0{price}")
                for coin, price in zip("xy", prices)
            ),
        )
    stage.load_stage(str(landing), warehouse)
    assert_rows(
        stg_crypto_market(warehouse.raw.read()).select("current_price_usd"),
        [(2.0,), (2.0,)],
    )


def test_corrupt_files_load_no_rows_until_redelivered_intact(
    spark, warehouse, landing, tmp_path
):
    def run_load():
        report_df = stage.load_stage(
            str(landing), warehouse, archive=str(tmp_path / "archive")
        )
        assert not any(files.list_data_files(spark, str(landing)))
        return report_df.selectExpr(
            "substring_index(source_file, '/', -1)",
            "rows_loaded",
            "status",
            "damage IS NOT NULL",
        )

    quotes = [quote(i) for i in range(20_000)]
    write_stage_file(landing, "good.json.gz", quote("a"))
    write_stage_file(landing, "cut [1].json.gz", *quotes)
    (landing / "cut [1].json.gz").write_bytes(
        (landing / "cut [1].json.gz").read_bytes()[:30_000]
    )
    (landing / "plain.json.gz").write_text(quote("not compressed at all"))
    expected_failures = [
        (name, 0, "LOAD_FAILED", True) for name in ("cut [1].json.gz", "plain.json.gz")
    ]
    assert_rows(run_load(), [("good.json.gz", 1, "LOADED", False), *expected_failures])
    assert get_loaded_ids(warehouse) == ["a"]

    write_stage_file(landing, "cut [1].json.gz", *quotes)
    assert_rows(run_load(), [("cut [1].json.gz", 20_000, "LOADED", False)])
    assert warehouse.raw.read().count() == 20_001


def test_read_error_unrelated_to_file_corruption_fails_load(
    warehouse, landing, monkeypatch
):
    write_stage_file(landing, "a.json.gz", quote("a"))
    failing_expr = "boolean(raise_error('lost')) AS is_valid"
    monkeypatch.setattr(
        batches, "judged_lines", lambda lines_df: lines_df.selectExpr("*", failing_expr)
    )
    with pytest.raises(Exception, match="lost"):
        stage.load_stage(str(landing), warehouse)
    assert warehouse.load_log.read().isEmpty()


def test_single_run_is_staged_in_parallel_and_keeps_duplicate_keys(
    spark, frame, landing
):
    body = '[\n{"id":"a"},\r\n {"id":"b","roi":{"x":1,\n"x":2}}]'
    responses_df = frame(
        "run_at timestamp_ntz, response_body string", *[(NOW, body)] * 8, partitions=4
    )
    stage.stage_ndjson(responses_df, str(landing))
    assert len(list(files.list_data_files(spark, str(landing)))) == 4
    assert stage.read_raw_json(spark, str(landing)).count() == 16


def test_missing_stage_directory_loads_nothing(warehouse, tmp_path):
    assert stage.load_stage(str(tmp_path / "nowhere"), warehouse).isEmpty()


def test_ndjson_round_trip_preserves_payloads_and_timestamps(
    spark, frame, landing, setting
):
    setting("spark.sql.session.timeZone", "America/New_York")
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30, 0, 120)
    elements = [{"id": "é\n🚀", "roi": {"x": [1, 2.5e-09, None]}}, None, "text", [1]]
    responses = [
        (dst_gap_timestamp, json.dumps(elements)),
        (NOW, "[7]"),
        (NOW, "[]"),
        (NOW, '[{"id":'),
        (NOW, "{}"),
        (NOW, None),
    ]
    stage.stage_ndjson(
        frame("run_at timestamp_ntz, response_body string", *responses), str(landing)
    )

    assert all(
        file.path.endswith(".gz") for file in files.list_data_files(spark, str(landing))
    )
    rows = (
        stage.read_raw_json(spark, str(landing))
        .selectExpr("ingestion_timestamp", "raw_payload")
        .collect()
    )
    assert_rows(
        [(timestamp, json.loads(payload)) for timestamp, payload in rows],
        [(NOW, 7), *((dst_gap_timestamp, item) for item in elements)],
    )


def test_append_raw_keeps_all_rows_and_is_idempotent_per_load_id(warehouse, frame):
    append_raw(
        frame(RAW_ROWS_SCHEMA, (NOW, "{bad"), (None, quote("a"))),
        warehouse.raw,
        now=datetime(2025, 3, 2),
    )
    for coin in ("b", "c"):
        append_raw(
            frame("raw_payload string", (quote(coin),)),
            warehouse.raw,
            "other",
            NOW,
            load_id="retried",
        )
    assert_rows(
        warehouse.raw.read().selectExpr("day(load_date)", "source_api", "raw_payload"),
        [
            (1, "marketfeed", "{bad"),
            (2, "marketfeed", quote("a")),
            (1, "other", quote("b")),
        ],
    )


@pytest.fixture
def after_listing(monkeypatch):
    """Let a test run a callback after the stage is first listed but before its files are moved."""

    def register_callback(callback):
        original_list_files = files.list_data_files
        pending_callbacks = [callback]

        def list_files_with_callback(*args):
            listed_files = list(original_list_files(*args))
            if pending_callbacks:
                pending_callbacks.pop()()
            return iter(listed_files)

        monkeypatch.setattr(files, "list_data_files", list_files_with_callback)

    return register_callback


def test_empty_file_overwritten_after_listing_is_loaded(
    warehouse, landing, after_listing
):
    write_stage_file(landing, "quotes.json")
    after_listing(lambda: write_stage_file(landing, "quotes.json", quote("a")))
    report_df = stage.load_stage(
        str(landing), warehouse, now=NOW, archive=warehouse.folder("archive")
    )
    assert get_loaded_ids(warehouse) == ["a"]
    assert_rows(report_df.select(*LOAD_REPORT_COLUMNS), [(1, 1, 0, 1, "LOADED")])


def test_file_deleted_after_listing_does_not_block_other_files(
    warehouse, landing, after_listing, monkeypatch
):
    monkeypatch.setattr(stage, "FILES_PER_LOAD", 1)
    for coin in "abc":
        write_stage_file(landing, f"{coin}.json", quote(coin))
    after_listing((landing / "b.json").unlink)
    report_df = stage.load_stage(
        str(landing), warehouse, now=NOW, archive=warehouse.folder("archive")
    )
    assert (
        get_loaded_ids(warehouse) == ["a", "c"]
        and report_df.count() == 2
        and not any(landing.iterdir())
    )
