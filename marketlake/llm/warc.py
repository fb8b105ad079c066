"""Read and write WARC 1.1 archives, deduplicating repeated payloads with revisit records."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.catalog import files
from marketlake.catalog.task_files import map_files
from marketlake.llm.columns import as_id, as_text, with_lookup_columns

ARCHIVE_BYTES = 16 << 20
ARCHIVE_SUFFIX = ".warc.gz"
COMPRESSION_LEVEL = 3
GZIP_WBITS = 31
READ_BYTES = 4 << 20
DECOMPRESS_CHUNK_BYTES = 16 << 10
RECORDS_PER_BATCH = 256
BLANK_LINE = b"\r\n\r\n"
PLACEHOLDER_URL = "about:blank"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.timestamp("us"),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: Column,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = ARCHIVE_BYTES,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one record per row to ``.warc.gz`` files of about ``archive_bytes``. ``output_dir`` must not exist.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response and the others as revisits of it. Each record is a separate gzip member, so it can be read by offset.
    Spark's writer commits the files, so task retries leave no duplicates. ``output_dir`` appears only after that.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. A null URL is written as ``about:blank``,
    and spaces and control characters in URLs are percent-encoded. Timestamps are treated as UTC, and nulls default
    to the Unix epoch. Duplicate rows each produce a record. A row with a null id is always written as a response
    and is never referenced by a revisit.
    """
    if files.exists(pages.sparkSession, output_dir):
        raise FileExistsError(output_dir)
    payload = as_text(html_column).cast("binary")
    capture_time = F.coalesce(
        captured_at.cast("timestamp_ntz"), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    captures = pages.select(
        as_id(id_column).alias("id"),
        F.coalesce(
            F.nullif(as_text(url_column), F.lit("")), F.lit(PLACEHOLDER_URL)
        ).alias("url"),
        capture_time.alias("captured_at"),
        payload.alias("payload"),
    )
    # WARC records a SHA-1 digest, but SHA-1 is vulnerable to collision attacks, so deduplicate on SHA-256.
    content_hash = F.unhex(F.sha2("payload", 256))
    dedup_candidates = captures.filter(
        (F.length("payload") >= min_revisit_bytes) & F.col("id").isNotNull()
    )
    originals = dedup_candidates.groupBy(content_hash.alias("content")).agg(
        F.max(F.struct("id", "url", "captured_at")).alias("original"),
        F.count("*").alias("copies"),
    )

    def resolve_original(match: Column) -> dict[str, Column]:
        return {
            "original": F.when(match["original"]["id"] > F.col("id"), match["original"])
        }

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = bytearray()
        for batch in batches:
            for start in range(0, len(batch), RECORDS_PER_BATCH):
                for capture in batch.slice(start, RECORDS_PER_BATCH).to_pylist():
                    archive += zlib.compress(
                        _serialize_record(**capture), COMPRESSION_LEVEL, GZIP_WBITS
                    )
                    if len(archive) >= archive_bytes:
                        yield _archive_to_line(archive)
                        archive = bytearray()
        if archive:
            yield _archive_to_line(archive)

    records = with_lookup_columns(
        captures,
        originals.filter("copies > 1"),
        {"content": content_hash},
        resolve_original,
    )
    _publish_archives(
        records.mapInArrow(build_archives, "archive binary").select(
            F.col("archive").cast("string")
        ),
        output_dir,
    )


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the response and revisit records in ``input_dir``, preserving their order within each archive.

    The output follows ``RECORD_SCHEMA``. A response's size and hex SHA-1 are computed from its payload. A revisit
    has no payload and reports the size and digest it recorded for the original, or null if they are missing.
    Archives must have one gzip member per record, and each archive is streamed by a single task.
    A truncated or corrupt archive raises an error.
    """

    def read_batches(path: str, stream: pa.NativeFile) -> Iterator[pa.RecordBatch]:
        for records in batched(parse_archive(path, stream), RECORDS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(records), RECORD_SCHEMA)

    return map_files(
        spark.read.load(input_dir, format="binaryFile"),
        read_batches,
        to_spark_schema(RECORD_SCHEMA),
    )


def to_spark_schema(schema: pa.Schema) -> str:
    """Convert a flat Arrow schema to a Spark DDL string."""
    spark_types = {
        pa.string(): "string",
        pa.int64(): "long",
        pa.binary(): "binary",
        pa.timestamp("us"): "timestamp_ntz",
    }
    return ", ".join(f"`{field.name}` {spark_types[field.type]}" for field in schema)


def parse_archive(path: str, stream: pa.NativeFile) -> Iterator[dict]:
    """Yield the response and revisit records of one archive, skipping other record types."""
    for offset, length, record in _iter_gzip_members(path, stream):
        warc_header, _, body = record.partition(BLANK_LINE)
        fields = _parse_headers(warc_header)
        if record and not (
            warc_header.startswith(b"WARC/")
            and body[int(fields["content-length"]) :] == BLANK_LINE
        ):
            raise ValueError(f"{path} has no whole WARC record at offset {offset}")
        if fields.get("warc-type") not in ("response", "revisit"):
            continue
        http_header, _, payload = body[: -len(BLANK_LINE)].partition(BLANK_LINE)
        is_response = fields["warc-type"] == "response"
        recorded_digest = fields.get("warc-payload-digest")
        yield {
            "archive": path,
            "offset": offset,
            "length": length,
            "record_type": fields["warc-type"],
            "page_id": _number(fields.get("warc-page-id")),
            "url": _parse_target_uri(fields["warc-target-uri"], warc_header),
            "captured_at": datetime.fromisoformat(fields["warc-date"]).replace(
                tzinfo=None
            ),
            "payload_bytes": (
                len(payload)
                if is_response
                else _number(_parse_headers(http_header).get("content-length"))
            ),
            "payload_digest": (
                hashlib.sha1(payload).hexdigest()
                if is_response
                else _digest_to_hex(recorded_digest)
            ),
            "refers_to": _number(fields.get("warc-refers-to-page-id")),
            "payload": payload if is_response else None,
        }


def _serialize_record(
    id: int | None,
    url: str,
    captured_at: datetime,
    payload: bytes,
    original: dict | None,
) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + BLANK_LINE + (b"" if original else payload)
    identity = _capture_identity(id, url, captured_at, digest)
    fields = {"WARC-Type": "revisit" if original else "response"}
    fields |= zip(
        ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date", "WARC-Page-ID"), identity
    )
    if original:
        names = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
            "WARC-Refers-To-Page-ID",
        )
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            **dict(zip(names, _capture_identity(**original, digest=digest))),
        }
    fields |= {
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return warc_header.encode() + BLANK_LINE + block + BLANK_LINE


def _capture_identity(
    id: int | None, url: str, captured_at: datetime, digest: str
) -> tuple[str, str, str, int | None]:
    """Return the record id, target URI, date and page id. Record ids are deterministic so revisits can reference them."""
    target_uri = INVALID_HEADER_CHARS.sub(lambda match: quote(match[0]), url)
    date = f"{captured_at.isoformat()}Z"
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_uri} {date} {id} {digest}').urn}>",
        target_uri,
        date,
        id,
    )


def _archive_to_line(archive: bytearray) -> pa.RecordBatch:
    """Wrap an archive as one line for the text writer, whose line separator restores the trailing zero byte.

    A gzip member ends with its uncompressed size, so its last byte is zero for records under 16 MB.
    If the last byte is nonzero, an empty member is appended.
    """
    if archive[-1]:
        archive += zlib.compress(b"", COMPRESSION_LEVEL, GZIP_WBITS)
    return pa.record_batch(
        {"archive": pa.array([memoryview(archive)[:-1]], pa.binary())}
    )


def _publish_archives(lines: DataFrame, output_dir: str) -> None:
    """Write one file per line to a sibling temp directory, add the archive suffix, and move them to ``output_dir``."""
    spark = lines.sparkSession
    with files.TempDirectory(
        spark, files.qualify_path(spark, output_dir).rpartition("/")[0], "_warc"
    ) as temp_dir:
        parts_dir = f"{temp_dir.path}/written"
        staging_dir = f"{temp_dir.path}/named"
        lines.write.options(maxRecordsPerFile=1, lineSep="\0", compression="none").text(
            parts_dir
        )
        parts = (part for part in files.list_data_files(spark, parts_dir) if part.size)
        archive_names = {
            part.uri: part.relative_path.removesuffix(".txt") + ARCHIVE_SUFFIX
            for part in parts
        }
        files.move_into(spark, archive_names, staging_dir)
        files.touch(spark, f"{staging_dir}/_SUCCESS")
        files.move(spark, staging_dir, output_dir)


def _iter_gzip_members(
    path: str, stream: pa.NativeFile
) -> Iterator[tuple[int, int, bytes]]:
    position, buffer = 0, b""
    while buffer := buffer or stream.read(READ_BYTES):
        start = position
        decompressor = zlib.decompressobj(GZIP_WBITS)
        parts = []
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(READ_BYTES)):
                raise ValueError(f"{path} ends inside the record at offset {start}")
            # Feed small chunks, because the decompressor copies all input past the end of a member.
            chunk = memoryview(buffer)[:DECOMPRESS_CHUNK_BYTES]
            parts.append(decompressor.decompress(chunk))
            consumed = len(chunk) - len(decompressor.unused_data)
            position = position + consumed
            buffer = memoryview(buffer)[consumed:]
        yield start, position - start, b"".join(parts)


def _parse_headers(header: bytes) -> dict[str, str]:
    pairs = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


def _number(value: str | None) -> int | None:
    return None if value is None else int(value)


def _parse_target_uri(uri: str, header: bytes) -> str:
    """Strip the angle brackets that WARC 1.0 puts around a target URI."""
    return (
        uri[1:-1]
        if header.startswith(b"WARC/1.0") and uri.startswith("<") and uri.endswith(">")
        else uri
    )


def _digest_to_hex(labelled_digest: str | None) -> str | None:
    if labelled_digest is None:
        return None
    value = labelled_digest.partition(":")[2]
    return base64.b32decode(value).hex() if len(value) == 32 else value.lower()
