"""Detect compressed files that cannot be decompressed.

Executors decompress each file fully, in chunks, and discard the output, keeping only the validation result.
"""

from __future__ import annotations

import bz2
import sys
import zlib
from collections.abc import Callable, Collection, Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.catalog.files import strip_scheme_and_host
from marketlake.catalog.task_files import map_files

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE_BYTES = 1024 * 1024
TRUNCATED_FILE_MESSAGE = "the file ends before its compressed data does"


def _validate_members(decoder_factory: Callable, stream: pa.NativeFile) -> str | None:
    """Return an error unless the stream has one or more complete members, valid checksums and no trailing data."""
    decoder = decoder_factory()
    compressed = stream.read(PIECE_BYTES)
    while compressed:
        decoder = decoder_factory() if decoder.eof else decoder
        try:
            while (
                len(decoder.decompress(compressed, PIECE_BYTES)) == PIECE_BYTES
                and not decoder.eof
            ):
                compressed = getattr(decoder, "unconsumed_tail", b"")
        except (OSError, zlib.error) as error:
            return str(error)
        compressed = decoder.unused_data or stream.read(PIECE_BYTES)
    return None if decoder.eof else TRUNCATED_FILE_MESSAGE


def _validate_zstd(stream: pa.NativeFile) -> str | None:
    decompressed = pa.CompressedInputStream(stream, "zstd")
    try:
        while decompressed.read(PIECE_BYTES):
            pass
    except OSError as error:
        # Arrow raises the same exception type for corrupt data and storage failures.
        if not str(error).startswith(("ZSTD", "Truncated")):
            raise
        return str(error)
    return None


def _validate_hadoop_blocks(
    codec: str, chunk_bytes: int, stream: pa.NativeFile
) -> str | None:
    """Validate Hadoop block framing: each block has its uncompressed size, then length-prefixed compressed chunks.

    The format has no checksums or end marker, so truncation exactly at a block boundary cannot be detected.
    """
    while header := stream.read(4):
        remaining_bytes = int.from_bytes(header.ljust(4, b"\xff"))
        while remaining_bytes > 0:
            size = int.from_bytes(stream.read(4))
            if (
                not 0 < size <= 2 * chunk_bytes
                or len(compressed := stream.read(size)) < size
            ):
                return "a block is cut short or has no valid size"
            try:
                pa.decompress(compressed, min(remaining_bytes, chunk_bytes), codec)
            except (OSError, pa.ArrowInvalid) as error:
                return str(error)
            remaining_bytes -= chunk_bytes
    return None


_validate_gzip = partial(
    _validate_members, partial(zlib.decompressobj, zlib.MAX_WBITS | 16)
)
CODEC_VALIDATORS = {
    "gz": _validate_gzip,
    "gzip": _validate_gzip,
    "deflate": partial(_validate_members, zlib.decompressobj),
    "bz2": partial(_validate_members, bz2.BZ2Decompressor),
    "zst": _validate_zstd,
    "zstd": _validate_zstd,
    # These are the maximum chunk sizes for Hadoop's default 256 KB buffer.
    "lz4": partial(_validate_hadoop_blocks, "lz4_raw", 261_100),
    "snappy": partial(_validate_hadoop_blocks, "snappy", 218_422),
}
COMPRESSION_FORMATS = set(CODEC_VALIDATORS)
# Spark fails on any corruption in these formats, so they are validated only after a failure.
# In other formats it may silently skip corrupt data.
SPARK_VALIDATED_FORMATS = {"gz", "gzip", "deflate"}


def file_extension(path: str) -> Column:
    """Return the lowercase file extension of a path column. Spark selects the codec by extension."""
    return F.lower(F.substring_index(path, ".", -1))


def find_corrupt_files(files_df: DataFrame, formats: Collection[str]) -> dict[str, str]:
    """Return the decompression error for each corrupt file of the given ``formats`` in a ``binaryFile`` DataFrame.

    Keys are paths without scheme or host. Storage errors are raised rather than reported as corruption.
    """

    def validate_file(uri: str, stream: pa.NativeFile) -> Iterator[pa.RecordBatch]:
        if error := CODEC_VALIDATORS[uri.rpartition(".")[2].lower()](stream):
            yield pa.record_batch({"uri": [uri], "cause": [error]})

    if not formats:
        return {}
    compressed_df = files_df.filter(
        file_extension("_metadata.file_name").isin(*formats)
    )
    return {
        strip_scheme_and_host(uri): error
        for uri, error in map_files(
            compressed_df, validate_file, "uri string, cause string"
        ).collect()
    }
