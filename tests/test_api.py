"""Test the paginated listing API source. The endpoint is mocked, so no test opens a connection."""

import io
from datetime import datetime
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

from marketlake.sources import api
from tests.support import assert_rows

RUN_AT = datetime(2025, 3, 1, 6)
RESPONSE_LOG_SCHEMA = (
    "response_id bigint, run_at timestamp_ntz, page_no bigint, attempt_no bigint, "
    "http_status int, response_body string"
)


def test_http_errors_and_timeouts_are_retried(spark, tmp_path):
    call_log_dir = str(tmp_path)

    def fake_urlopen(url, timeout):
        query = parse_qs(urlsplit(url).query)
        page = int(query["page"][0])
        assert (query["per_page"], timeout) == (["50"], 30)
        with open(f"{call_log_dir}/{page}", "a+") as call_log:
            call_log.write("x")
            attempt = call_log.tell()
        if page == 2 and attempt == 1:
            raise HTTPError(url, 429, "slow down", {}, None)
        if page == 3:
            raise TimeoutError
        response = io.BytesIO(f'[{{"id": "coin-{page}"}}]'.encode())
        response.status = 200
        return response

    attempts = api.read_paged_json(
        api.listing_pages(spark, RUN_AT, 3),
        api.http_transport("https://feed.invalid/list", opener=fake_urlopen),
    )
    assert_rows(
        api.page_outcomes(attempts).drop("run_at", "response_id"),
        [
            (1, 1, True, 1, "coin-1"),
            (2, 2, True, 1, "coin-2"),
            (3, 3, False, None, None),
        ],
    )
    assert_rows(
        api.failed_responses(attempts).select("page_no", "http_status", "reason"),
        [(2, 429, "HTTP error"), *[(3, None, "no answer")] * 3],
    )
    assert [(tmp_path / str(page)).read_text() for page in (1, 2, 3)] == [
        "x",
        "xx",
        "xxx",
    ]


def test_replay_stops_at_first_success_or_third_attempt(frame):
    responses_by_page = {
        1: [(200, "[]"), (200, '[{"id":"never asked"}]')],
        2: [(200, '[{"id":'), (200, '{"error":1}'), (200, '[1, {"id":"second"}]')],
        3: [(500, "[]"), (None, None), (200, None), (200, "[1]")],
        4: [(503, "down")],
    }
    response_log = frame(
        RESPONSE_LOG_SCHEMA,
        *(
            (page * 10 + index, RUN_AT, page, index * 2 + 1, *response)
            for page, responses in responses_by_page.items()
            for index, response in enumerate(responses)
        ),
    )
    attempts = api.read_paged_json(
        response_log.select(*api.PAGE_KEY).distinct(),
        api.make_replay_transport(response_log),
    )
    assert_rows(
        api.page_outcomes(attempts).drop("run_at"),
        [
            (1, 1, True, 10, 0, None),
            (2, 3, True, 22, 2, None),
            (3, 3, False, None, None, None),
            (4, 1, False, None, None, None),
        ],
    )
