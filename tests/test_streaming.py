"""Tests for the streaming jobs, restarted between input batches. The malformed lines are synthetic."""

import gzip
import os
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from marketlake import streaming
from marketlake.catalog import files
from marketlake.functions.json_values import get_field_text
from marketlake.plans.marts import market_dominance
from marketlake.plans.staging import stg_crypto_market
from marketlake.plans.standing_checks import STAGING_CHECKS
from marketlake.sources import batches
from marketlake.sources.archive import time_of_change
from marketlake.streaming import jobs
from tests.support import RAW_ROWS_SCHEMA, assert_rows, quote

MORNING = datetime(2025, 3, 1, 6)
EVENING = datetime(2025, 3, 1, 18)
NEXT_DAY = datetime(2025, 3, 2, 6)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def deliver(spark, inbox):
    """Return a function that appends a DataFrame to the input directory and reads that directory as a stream."""

    def append_and_read_stream(df):
        df.write.mode("append").parquet(str(inbox))
        return spark.readStream.schema(df.schema).parquet(str(inbox))

    return append_and_read_stream


def crash_once_after(monkeypatch, function_name):
    """Fail one micro-batch after its write but before its checkpoint commit, forcing a replay."""
    original = getattr(jobs, function_name)

    def call_then_crash(*args, **kwargs):
        original(*args, **kwargs)
        monkeypatch.setattr(jobs, function_name, original)
        raise RuntimeError("crash")

    monkeypatch.setattr(jobs, function_name, call_then_crash)


def test_each_file_is_ingested_exactly_once(warehouse, inbox, checkpoint, monkeypatch):
    def run_stream():
        streaming.ingest_new_files(
            str(inbox), warehouse.raw, checkpoint
        ).awaitTermination()
        return sorted(
            row[0]
            for row in warehouse.raw.read()
            .select(get_field_text("raw_payload", "id"))
            .collect()
        )

    (inbox / "a.json").write_text(f"{quote('a')}\n{quote('a')}\n{{bad\n")
    assert run_stream() == run_stream() == ["a", "a"]

    (inbox / "old.json").write_text(quote("b"))
    os.utime(inbox / "old.json", (1_000_000_000, 1_000_000_000))
    crash_once_after(monkeypatch, "load_new_files")
    with pytest.raises(StreamingQueryException):
        run_stream()
    assert run_stream() == ["a", "a", "b"]


def test_files_with_reused_name_are_each_loaded_once_and_archived(
    warehouse, inbox, checkpoint, tmp_path
):
    def run_stream():
        options = {"archive": str(tmp_path / "archive"), "clock": time_of_change}
        streaming.ingest_new_files(
            str(inbox), warehouse.raw, checkpoint, **options
        ).awaitTermination()
        assert not any(inbox.iterdir())

    # The second file has the same name, size, modification time and content as the first.
    for coin in "aab":
        (inbox / "quotes.json").write_text(quote(coin))
        os.utime(inbox / "quotes.json", (1_740_808_800, 1_740_808_800))
        run_stream()
    run_stream()
    assert_rows(
        warehouse.raw.read()["ingestion_timestamp", "raw_payload"],
        [(MORNING, quote(coin)) for coin in "aab"],
    )
    checkpoint_references = [
        path
        for path in Path(checkpoint).rglob("*")
        if path.is_file() and b"quotes" in path.read_bytes()
    ]
    assert checkpoint_references == []


def test_overwritten_file_is_reloaded_when_archiving_is_disabled(
    warehouse, inbox, checkpoint
):
    for coin in ("a", "longer"):
        (inbox / "quotes.json").write_text(quote(coin))
        streaming.ingest_new_files(
            str(inbox), warehouse.raw, checkpoint
        ).awaitTermination()
    assert_rows(
        warehouse.raw.read().select("raw_payload"), [(quote("a"),), (quote("longer"),)]
    )


def test_large_file_is_repartitioned(warehouse, inbox, checkpoint, monkeypatch):
    monkeypatch.setattr(batches, "LARGE_FILE_BYTES", 100)
    (inbox / "large.json.gz").write_bytes(
        gzip.compress("\n".join(map(quote, range(200))).encode())
    )
    (inbox / "small.json.gz").write_bytes(gzip.compress(quote("a").encode()))
    streaming.ingest_new_files(str(inbox), warehouse.raw, checkpoint).awaitTermination()
    assert (
        warehouse.raw.read().count() == warehouse.raw.read().distinct().count() == 201
    )
    assert (
        len(warehouse.raw.read().inputFiles())
        == 1 + warehouse.spark.sparkContext.defaultParallelism
    )


def test_corrupt_file_is_quarantined_without_failing_stream(
    warehouse, inbox, checkpoint, tmp_path
):
    def run_stream():
        streaming.ingest_new_files(
            str(inbox), warehouse.raw, checkpoint, archive=str(archive_dir)
        ).awaitTermination()
        return warehouse.raw.read().count()

    archive_dir = tmp_path / "archive"
    gzip_bytes = gzip.compress("\n".join(map(quote, range(5000))).encode())
    # Deliberately corrupt the file by truncating it halfway.
    (inbox / "cut.json.gz").write_bytes(gzip_bytes[: len(gzip_bytes) // 2])
    (inbox / "odd [name] 100%+.json").write_text(quote("a"))
    (inbox / "no_lines.json.gz").write_bytes(gzip.compress(b""))
    assert run_stream() == 1 and not any(inbox.iterdir())
    assert [path.name for path in archive_dir.glob("damaged/*/*")] == ["cut.json.gz"]

    (inbox / "only_damage.json.gz").write_bytes(gzip_bytes[:-10])
    assert run_stream() == 1
    assert (
        warehouse.load_log.read()
        .filter("status = 'LOAD_FAILED' AND damage IS NOT NULL")
        .count()
        == 2
    )
    (inbox / "cut.json.gz").write_bytes(gzip_bytes)
    assert run_stream() == run_stream() == 5001


def test_new_checkpoint_does_not_overwrite_or_duplicate_earlier_load(
    warehouse, inbox, tmp_path
):
    for name in ("first", "second"):
        (inbox / f"{name}.json").write_text(quote("a"))
        streaming.ingest_new_files(
            str(inbox), warehouse.raw, str(tmp_path / name)
        ).awaitTermination()
    assert warehouse.raw.read().count() == 2


def test_staging_upsert_is_independent_of_arrival_order(
    warehouse, frame, deliver, checkpoint
):
    latest_rows = [
        (EVENING, quote("a", current_price=2)),
        (NEXT_DAY, quote("a")),
        (MORNING, quote(None, symbol="x")),
    ]
    late_arriving_rows = [
        (MORNING, quote("a", current_price=1)),
        (MORNING, quote(None, symbol="y")),
        (MORNING, "[]"),
    ]
    for rows in (latest_rows, late_arriving_rows, latest_rows):
        streaming.stream_staging_upsert(
            deliver(frame(RAW_ROWS_SCHEMA, *rows)), warehouse.staging, checkpoint
        ).awaitTermination()
    assert_rows(
        warehouse.staging.read(),
        stg_crypto_market(
            frame(RAW_ROWS_SCHEMA, *latest_rows, *late_arriving_rows)
        ).collect(),
    )


def test_market_dominance_is_recomputed_when_late_rows_arrive(
    warehouse, frame, deliver, checkpoint, monkeypatch
):
    raw_rows = [
        (MORNING, quote("a", market_cap=30)),
        (NEXT_DAY, quote("a", market_cap=5)),
        (MORNING, quote(None, market_cap=10)),
    ]
    snapshots_df = stg_crypto_market(frame(RAW_ROWS_SCHEMA, *raw_rows)).drop(
        "surrogate_key"
    )

    def run_stream(batch_df):
        streaming.stream_market_dominance(
            deliver(batch_df), warehouse, checkpoint
        ).awaitTermination()

    run_stream(snapshots_df.filter("coin_id = 'a'"))
    crash_once_after(monkeypatch, "upsert")
    with pytest.raises(StreamingQueryException):
        run_stream(snapshots_df.filter("coin_id IS NULL"))
    run_stream(snapshots_df.limit(0))

    expected_df = market_dominance(snapshots_df)
    assert_rows(
        warehouse.scan_layer("marts", "market_dominance").select(*expected_df.columns),
        expected_df.collect(),
    )


def test_check_counts_resume_after_restart(warehouse, frame, deliver, checkpoint):
    results_table = warehouse.table("audit", "counts")
    for coin, rank in (("a", 101), ("b", 1), ("c", 0)):
        snapshots_df = deliver(
            stg_crypto_market(
                frame(RAW_ROWS_SCHEMA, (MORNING, quote(coin, market_cap_rank=rank)))
            )
        )
        streaming.stream_row_checks(
            snapshots_df, STAGING_CHECKS, "ingestion_date", results_table, checkpoint
        ).awaitTermination()
    assert results_table.read().count() == 9
    assert_rows(
        results_table.read()
        .filter("column_name = 'market_cap_rank'")
        .select("ingestion_date", "rows_checked", "failures", "status"),
        [(date(2025, 3, 1), 3, 0, "pass"), (date(2025, 3, 1), 3, 2, "error")],
    )


@pytest.mark.parametrize(
    "moment", ["/b.json", "/archive/loaded/", "/market_dominance/_versions/0000000002"]
)
def test_mid_batch_crash_does_not_lose_or_duplicate_rows(
    spark, warehouse, inbox, checkpoint, monkeypatch, moment
):
    def run_stream():
        streaming.stream_stage_to_marts(
            str(inbox), warehouse, checkpoint
        ).awaitTermination()

    def move_or_crash(spark, source, target):
        if moment in target:
            raise RuntimeError("crash")
        original_move(spark, source, target)

    for name, payload in (
        ("a", quote("a", market_cap=3)),
        ("b", quote("b", market_cap=1)),
        ("c", "{bad"),
    ):
        (inbox / f"{name}.json").write_text(payload)
    original_move = files.move
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "move", move_or_crash)
        run_stream()
    run_stream()
    assert (
        not any(files.list_data_files(spark, str(inbox)))
        and warehouse.raw.read().count() == 2
    )
    dominance_df = warehouse.scan_layer("marts", "market_dominance").select(
        "coin_id", "market_dominance_pct"
    )
    assert_rows(dominance_df, [("a", 75.0), ("b", 25.0)])
