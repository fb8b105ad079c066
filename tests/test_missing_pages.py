"""Tests for tracking and recovering missing API pages, using a synthetic feed."""

from datetime import datetime, timedelta

import pytest

from marketlake.plans import refresh
from marketlake.sources import api, responses
from marketlake.sources.responses import load_responses, missing_pages
from tests.support import assert_rows, quote

MONDAY, TUESDAY, WEDNESDAY = (
    datetime(2025, 3, 3, 6) + timedelta(days=day) for day in range(3)
)
RESPONSE_LOG_SCHEMA = "response_id bigint, run_at timestamp_ntz, page_no bigint, attempt_no int, http_status int, response_body string"


class FakePaginatedApi:
    """Fake API that records requests and returns one asset per page, with a market cap of 10 * page number."""

    def __init__(self, frame):
        self.frame = frame
        self.down = set()
        self.asked = []

    def answers(self, *pages):
        rows = []
        for run_at, page_no in pages:
            self.asked.append((run_at, page_no))
            body = f"[{quote(f'coin{page_no}', market_cap=10 * page_no)}]"
            rows.append(
                (
                    len(self.asked),
                    run_at,
                    page_no,
                    1,
                    503 if (run_at, page_no) in self.down else 200,
                    body,
                )
            )
        return self.frame(RESPONSE_LOG_SCHEMA, *rows)

    def fetch(self, pages):
        return api.read_paged_json(
            pages,
            api.make_replay_transport(self.answers(*pages.collect())),
            max_attempts=1,
        )


@pytest.fixture
def feed(frame):
    return FakePaginatedApi(frame)


def test_missing_page_is_tracked_until_recovered_and_only_its_partition_is_rebuilt(
    warehouse, feed, caplog
):
    feed.down = {(MONDAY, 3), (TUESDAY, 3), (TUESDAY, 4)}
    load_responses(feed.answers((MONDAY, 1), (TUESDAY, 1), *feed.down), warehouse)
    caplog.clear()
    refresh.daily_market_run(feed.answers((WEDNESDAY, 1)), warehouse, now=WEDNESDAY)
    assert_rows(missing_pages(warehouse), [(*page, 1) for page in feed.down])
    assert "going on without" not in caplog.text

    dominance_table = warehouse.table("marts", "market_dominance")
    fingerprints_before = dominance_table.fingerprints()
    request_count = len(feed.asked)
    feed.down = {(TUESDAY, 4)}
    assert (
        refresh.recover_missing_pages(feed.fetch, warehouse, since=TUESDAY).count()
        == 19
    )
    assert sorted(feed.asked[request_count:]) == [(TUESDAY, 3), (TUESDAY, 4)]
    assert_rows(missing_pages(warehouse), [(MONDAY, 3, 1), (TUESDAY, 4, 1)])
    rebuilt_partitions = {
        day
        for day, _ in dominance_table.fingerprints().items()
        - fingerprints_before.items()
    }
    assert rebuilt_partitions == {(str(TUESDAY.date()),)}
    assert_rows(
        dominance_table.read(rebuilt_partitions).select(
            "coin_id", "market_dominance_pct"
        ),
        [("coin1", 25.0), ("coin3", 75.0)],
    )


def test_next_load_reports_missing_pages_from_interrupted_load(
    warehouse, feed, monkeypatch
):
    feed.down = {(MONDAY, 2)}
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(responses, "materialize_table", lambda *_: 1 / 0)
        load_responses(feed.answers((MONDAY, 1), (MONDAY, 2), (MONDAY, 2)), warehouse)
    load_responses(feed.answers((TUESDAY, 1)), warehouse)
    assert_rows(missing_pages(warehouse), [(MONDAY, 2, 2)])
    assert warehouse.raw.read().count() == 2


def test_retry_requests_only_missing_pages(spark, warehouse, feed):
    pages = api.listing_pages(spark, MONDAY, 3)
    feed.down = {(MONDAY, 2)}
    refresh.fetch_and_run(
        pages, feed.fetch, warehouse, now=MONDAY, allow_missing_pages=True
    )
    with pytest.raises(refresh.StepFailedError, match="1 page"):
        refresh.fetch_and_run(pages, feed.fetch, warehouse, now=MONDAY)
    feed.down = set()
    for _ in range(2):
        refresh.fetch_and_run(pages, feed.fetch, warehouse, now=MONDAY)
    assert feed.asked[3:] == [(MONDAY, 2)] * 2
    assert (
        warehouse.raw.read().count() == warehouse.staging.read().count() == 3
        and missing_pages(warehouse).isEmpty()
    )
