import gzip
import hashlib
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlake.llm.capture_index import (
    build_capture_index,
    get_capture_history,
    loser_tree_merge,
    url_key,
)
from marketlake.llm.warc import parse_archive, read_warc, write_warc
from tests.llm.corpus import random_text
from tests.support import assert_rows

PAGES_SCHEMA = "page_id long, url string, html string, fetched timestamp_ntz"
NOON = datetime(2025, 3, 9, 12)


def test_edge_case_pages_round_trip_and_duplicates_become_revisits(
    spark, frame, tmp_path
):
    # The large synthetic page embeds text that looks like a WARC record boundary.
    large = "é" * 490 + "\r\n\r\nWARC/1.1\r\n\r\n\x00abc"
    small = "x" * 999
    huge = "a" * (17 << 20)
    pages = [
        *(
            (page_id, "http://a.example/", large, NOON)
            for page_id in (1, 1, 9, 9, 5, None)
        ),
        *((page_id, "http://b.example/é", small, NOON) for page_id in (2, 3)),
        (4, None, None, None),
        (6, "http://c.example/a b\r\nWARC-Type: x", "", NOON),
        (7, "http://d.example/", huge, NOON),
    ]
    docs = frame(
        f"{PAGES_SCHEMA}, payload int, original int", *((*page, 0, 0) for page in pages)
    )
    write_warc(docs, str(tmp_path / "out"), F.col("fetched"), archive_bytes=2000)

    def build_expected_row(page_id, url, html, fetched):
        payload = (html or "").encode()
        is_revisit = html == large and page_id in (1, 5)
        url = {4: "about:blank", 6: "http://c.example/a%20b%0D%0AWARC-Type:%20x"}.get(
            page_id, url
        )
        metadata = (
            page_id,
            url,
            fetched or datetime(1970, 1, 1),
            len(payload),
            hashlib.sha1(payload).hexdigest(),
        )
        return (
            ("revisit", *metadata, 9, None)
            if is_revisit
            else ("response", *metadata, None, metadata[-1])
        )

    records = read_warc(spark, str(tmp_path / "out")).drop(
        "archive", "offset", "length"
    )
    assert_rows(
        records.withColumn("payload", F.sha1("payload")),
        [build_expected_row(*page) for page in pages],
    )
    archives = list((tmp_path / "out").glob("[!._]*"))
    assert archives and all(archive.name.endswith(".warc.gz") for archive in archives)
    for archive in archives:
        assert gzip.decompress(archive.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: "
        )
        with pytest.raises(ValueError, match="ends inside"):
            list(parse_archive("cut", pa.BufferReader(archive.read_bytes()[:-3])))


def test_index_is_globally_sorted_and_locates_each_record(spark, frame, tmp_path):
    rng = random.Random(0)
    urls = [f"https://{rng.choice('abé')}.example.org/{page}" for page in range(30)] + [
        "http://www.hot.example/"
    ] * 20
    pages = [
        (
            n,
            rng.choice(urls),
            random_text(n, 20),
            NOON + timedelta(hours=rng.randrange(9)),
        )
        for n in range(300)
    ]
    write_warc(
        frame(PAGES_SCHEMA, *pages, partitions=4),
        str(tmp_path / "out"),
        F.col("fetched"),
        archive_bytes=5000,
    )
    index = build_capture_index(spark, str(tmp_path / "out"), captures_per_shard=25)

    captures = index.orderBy("shard", "position").collect()
    assert [(row.url_key, row.captured_at) for row in captures] == sorted(
        (url_key(page[1]), page[3]) for page in pages
    )
    assert len({row.archive for row in captures}) > 10
    for row in captures:
        member = Path(row.archive.removeprefix("file:")).read_bytes()[
            row.offset : row.offset + row.length
        ]
        assert gzip.decompress(member).endswith(
            pages[row.page_id][2].encode() + b"\r\n\r\n"
        )
    history = get_capture_history(index, "HTTPS://hot.example:443").collect()
    assert [row.captured_at for row in history] == sorted(
        page[3] for page in pages if "hot" in page[1]
    )
    assert len({row.shard for row in history}) > 2


def test_archive_over_binary_size_limit_is_streamed(spark, tmp_path):
    # A sparse 3 GB archive with a malformed first record. The parse error proves that the reader reached it.
    with open(tmp_path / "huge.warc.gz", "wb") as sparse_file:
        sparse_file.write(gzip.compress(b"no record"))
        sparse_file.truncate(3 << 30)
    with pytest.raises(Exception, match="no whole WARC record at offset 0"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_archives(spark, frame, tmp_path):
    write_warc(frame(PAGES_SCHEMA), str(tmp_path / "out"), F.col("fetched"))
    assert build_capture_index(spark, str(tmp_path / "out")).isEmpty()
    assert not list((tmp_path / "out").glob("*.warc.gz"))


def test_write_is_atomic_and_never_overwrites(spark, frame, tmp_path):
    pages = frame(PAGES_SCHEMA, (1, "http://a.example/", "one", NOON))
    output_dir = str(tmp_path / "out")
    with pytest.raises(Exception, match="no clock"):
        write_warc(pages, output_dir, F.raise_error("no clock"))
    assert not (tmp_path / "out").exists()

    write_warc(pages, output_dir, F.col("fetched"))
    with pytest.raises(FileExistsError):
        write_warc(pages.withColumn("html", F.lit("two")), output_dir, F.col("fetched"))
    assert_rows(
        read_warc(spark, output_dir).select(F.col("payload").cast("string")), [("one",)]
    )


def test_reads_archives_from_other_crawlers(spark, tmp_path):
    # Synthetic WARC 1.0 records: target URIs are in angle brackets and revisits may have no digest.
    def make_gzip_member(record_type, block):
        header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Target-URI: <http://a.example/>\r\n"
        header += f"WARC-Date: 2025-03-09T12:00:00Z\r\nContent-Length: {len(block)}"
        return gzip.compress(f"{header}\r\n\r\n{block}\r\n\r\n".encode())

    blocks = {
        "request": "GET / HTTP/1.1\r\n\r\n",
        "response": "HTTP/1.1 200 OK\r\n\r\nhello",
        "revisit": "",
    }
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(
            make_gzip_member(record_type, block)
            for record_type, block in blocks.items()
        )
    )
    index = build_capture_index(spark, str(tmp_path))
    assert_rows(
        index.select(
            "url_key", "captured_at", "record_type", "payload_bytes", "payload_digest"
        ),
        [
            ("example,a)/", NOON, "response", 5, hashlib.sha1(b"hello").hexdigest()),
            ("example,a)/", NOON, "revisit", None, None),
        ],
    )


@settings(max_examples=200)
@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=12))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(item for run in runs for item in run)


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Example.com/a?y=1&x=2#top", "com,example)/a?x=2&y=1"),
        ("http://user@m.example.com.:8080", "com,example,m:8080)/"),
        ("about:Blank", "about:blank"),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key
