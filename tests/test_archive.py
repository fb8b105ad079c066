"""Test restoring a warehouse from its archive. The feed and its corrupt files are synthetic."""

import gzip
import os
from datetime import datetime, timedelta

import pytest

from marketlake.catalog.warehouse import Warehouse
from marketlake.plans import refresh
from marketlake.sources import archive as archives
from marketlake.sources.archive import replay_archive, time_of_change
from marketlake.sources.responses import load_responses
from marketlake.sources.stage import load_new_files
from tests.support import assert_rows, quote

NOW = datetime(2020, 3, 1, 23, 59, 59, 999_999)
RESPONSE_LOG_SCHEMA = "response_id bigint, run_at timestamp_ntz, page_no bigint, http_status int, response_body string"


def collect_raw_rows(warehouse):
    return warehouse.raw.read().drop("source_file").collect()


def snapshot_files(folder):
    return {
        path: (path.stat().st_mtime_ns, path.read_bytes())
        for path in folder.rglob("*")
        if path.is_file()
    }


@pytest.fixture(scope="module")
def responses(frame):
    return frame(
        RESPONSE_LOG_SCHEMA,
        (1, NOW, 1, 200, f"[{quote('from the api', market_cap=1)}]"),
        (2, NOW, 2, 500, None),
    )


@pytest.fixture(scope="module")
def lost(spark, responses, tmp_path_factory):
    """Return a warehouse populated by every load type, along with its archive."""
    warehouse, stage, archive = Warehouse.scratch(spark), *map(
        tmp_path_factory.mktemp, ("stage", "archive [1]")
    )

    def stage_and_load(name, content, **options):
        (stage / name).parent.mkdir(exist_ok=True)
        (stage / name).write_bytes(content)
        os.utime(stage / name, (1_500_000_000, 1_500_000_000))
        load_new_files(str(stage), warehouse.raw, archive=str(archive), **options)

    lines = f"{quote('a', market_cap=3)}\n{{bad\n{quote('a', market_cap=3)}\n".encode()
    stage_and_load("quotes.json", lines, source_api="Feed, é/2+2=4%", now=NOW)
    stage_and_load("quotes.json", lines, now=NOW + timedelta(days=1))
    stage_and_load("quotes.json", quote("b").encode(), clock=time_of_change)
    stage_and_load(
        "staged_at=2019-05-05T05-05-05/late.json.gz", gzip.compress(quote("c").encode())
    )
    stage_and_load("cut.json.gz", gzip.compress(lines)[:-5])
    load_responses(responses, warehouse, archive=str(archive))
    return warehouse, archive


@pytest.mark.parametrize("loads_per_turn", [2, 1000])
def test_replay_restores_all_rows_with_ingestion_metadata(
    lost, warehouse, monkeypatch, loads_per_turn
):
    monkeypatch.setattr(archives, "LOADS_PER_REPLAY", loads_per_turn)
    original, archive = lost
    files_before = snapshot_files(archive)
    assert replay_archive(str(archive), warehouse.raw) > 0
    assert (
        replay_archive(str(archive), warehouse.raw)
        == replay_archive(str(archive), original.raw)
        == 0
    )
    assert (
        len(collect_raw_rows(original)) == 5 and snapshot_files(archive) == files_before
    )
    assert_rows(collect_raw_rows(warehouse), collect_raw_rows(original))


def test_interrupted_replay_resumes(lost, warehouse, killed_at):
    original, archive = lost
    assert killed_at(4, lambda: replay_archive(str(archive), warehouse.raw))
    replay_archive(str(archive), warehouse.raw)
    assert_rows(collect_raw_rows(warehouse), collect_raw_rows(original))


def test_restore_builds_marts_from_stale_data_and_prevents_duplicate_response_loads(
    lost, warehouse, responses
):
    assert refresh.restore_warehouse(str(lost[1]), warehouse).count() == 19
    dominance_df = warehouse.scan_layer("marts", "market_dominance").select(
        "coin_id", "market_dominance_pct"
    )
    assert_rows(
        dominance_df, [("a", 75.0), ("from the api", 25.0), ("b", None), ("c", None)]
    )
    load_responses(responses, warehouse)
    assert len(collect_raw_rows(warehouse)) == 5
