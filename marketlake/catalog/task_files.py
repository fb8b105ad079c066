"""Open whole files inside Spark tasks, without loading each into a single value as the ``binaryFile`` source does."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame

from marketlake.catalog.files import SCHEME_AND_HOST, strip_scheme_and_host

# Takes a file's URI and an open file handle, and yields record batches.
FileReader = Callable[[str, pa.NativeFile], Iterator[pa.RecordBatch]]


def map_files(files_df: DataFrame, read_file: FileReader, schema: str) -> DataFrame:
    """Apply ``read_file`` to each file in a ``binaryFile`` DataFrame. All files must be on the same file system.

    Tasks open files of any size directly if Arrow can access the file system: a mounted disk, HDFS,
    S3, GCS or Azure. Otherwise Spark passes each file as a single binary value, which must be under 2 GB.
    """
    sample_row = files_df.select("path").first()
    fs, root = _arrow_store(sample_row.path) if sample_row else (None, "")

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, uri in enumerate(batch["path"].to_pylist()):
                path = root + re.sub(SCHEME_AND_HOST, "", uri)
                with (
                    fs.open_input_file(path)
                    if fs
                    else pa.BufferReader(batch[1][row_index].as_buffer())
                ) as stream:
                    yield from read_file(uri, stream)

    return files_df.select("path", *([] if fs else ["content"])).mapInArrow(
        read_files, schema
    )


def _arrow_store(sample_uri: str) -> tuple[FileSystem | None, str]:
    """Return the Arrow file system and path prefix for a file, or ``(None, "")`` if Arrow can't access it."""
    uri_parts = urlsplit(sample_uri)
    try:
        fs, root = FileSystem.from_uri(
            f"{re.sub('^s3[an]$', 's3', uri_parts.scheme)}://{uri_parts.netloc}/"
        )
        file_exists = (
            fs.get_file_info(root.rstrip("/") + strip_scheme_and_host(sample_uri)).type
            == FileType.File
        )
    except (OSError, pa.ArrowException):
        return None, ""
    return (fs, root.rstrip("/")) if file_exists else (None, "")
