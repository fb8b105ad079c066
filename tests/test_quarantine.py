"""Tests for quarantining rows that fail type conversion. The feed and its invalid values are synthetic."""

from datetime import datetime, timedelta

import pytest

from marketlake import cli, streaming
from marketlake.plans import staging
from marketlake.plans.staging import Quarantine, merge_new_loads
from marketlake.sources.raw import append_raw
from tests.support import RAW_ROWS_SCHEMA, assert_rows, quote

NOW = datetime(2025, 3, 1, 6)
GOOD = quote("a", current_price=1, market_cap=5)
BAD = quote("a", current_price="n/a", market_cap=[])


@pytest.fixture
def load(warehouse, frame):
    def append_load(minutes, *payloads):
        rows = ((NOW + timedelta(minutes=minutes), payload) for payload in payloads)
        append_raw(frame(RAW_ROWS_SCHEMA, *rows), warehouse.raw, load_id=f"at{minutes}")

    return append_load


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "quotes.json").write_text(f"{GOOD}\n{BAD}\n")
    return str(tmp_path / "landing")


def merge(warehouse, max_share, **options):
    return merge_new_loads(
        warehouse.raw,
        warehouse.staging,
        quarantine=Quarantine.of(warehouse, max_share),
        **options,
    )


def set_aside(warehouse):
    return warehouse.scan_layer("audit", "staging_quarantine")


@pytest.mark.parametrize(
    "options", [{}, {"late_rows": False}, {"full_refresh": True}], ids=str
)
def test_invalid_quote_does_not_overwrite_valid_quote_or_block_later_loads(
    warehouse, load, options
):
    for minutes, payloads in enumerate(
        [(GOOD, BAD, BAD), (BAD, quote("b", current_price=2))]
    ):
        load(minutes, *payloads)
        merge(warehouse, 0.7, **options)
    assert_rows(
        warehouse.staging.read().select("coin_id", "current_price_usd"),
        [("a", 1.0), ("b", 2.0)],
    )
    expected = [
        (load_id, BAD, "current_price,market_cap") for load_id in ("at0", "at0", "at1")
    ]
    assert_rows(
        set_aside(warehouse).select("load_id", "raw_payload", "bad_keys"), expected
    )


def test_load_is_retried_without_duplicates_after_threshold_breach_or_interruption(
    warehouse, load, monkeypatch
):
    load(0, GOOD, BAD)
    with pytest.raises(ValueError, match="1 of 2 raw rows"):
        merge(warehouse, 0.49)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(staging, "upsert", lambda *_, **__: 1 / 0)
        merge(warehouse, 0.5)
    assert not warehouse.staging.version().number
    assert merge(warehouse, 0.5) == {("2025-03-01",)} and not merge(warehouse, 0)
    assert set_aside(warehouse).count() == warehouse.staging.read().count() == 1


def test_quarantine_requires_table_partitioned_by_load_id(warehouse):
    with pytest.raises(ValueError, match="partitioned by load_id"):
        Quarantine(warehouse.table("audit", "plain"), 0.5)


def test_cli_max_bad_share_unblocks_failed_refresh(warehouse, landing):
    command = [
        "--warehouse",
        warehouse.root,
        "--name",
        warehouse.name,
        "refresh",
        landing,
        "--now",
        NOW.isoformat(),
    ]
    assert cli.main(command) == cli.STEP_FAILED
    assert cli.main([*command, "--max-bad-share", "0.5"]) != cli.STEP_FAILED
    assert_rows(
        warehouse.scan_layer("marts", "market_dominance").select(
            "coin_id", "market_cap_usd"
        ),
        [("a", 5.0)],
    )
    assert set_aside(warehouse).first().source_file.endswith("/landing/quotes.json")


def test_stream_quarantines_invalid_rows_and_continues(warehouse, landing, tmp_path):
    streaming.stream_stage_to_marts(
        landing, warehouse, str(tmp_path / "stream"), max_bad_share=0.5
    ).awaitTermination()
    assert (
        warehouse.scan_layer("marts", "daily_market_summary").count()
        == set_aside(warehouse).count()
        == 1
    )
