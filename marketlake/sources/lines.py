"""Read plain or compressed JSON Lines files as raw table rows.

Files under a directory such as ``staged_at=2025-03-29T18-00-00`` are ingested with that timestamp,
so late-arriving data is assigned to the correct date. All other files use the load time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.catalog import files
from marketlake.functions.arguments import ColumnLike, as_column, evaluate_once
from marketlake.functions.json_values import has_parsed_key, is_document, object_fields
from marketlake.sources.damage import COMPRESSION_FORMATS, file_extension

STAGED_AT = "staged_at"
# Matches producer directories and the archive directories that record a file's or a load's timestamp.
TIMESTAMP_FOLDER_PATTERN = "^.*/(?:staged|arrived|loaded)_at=([^/,]+)[^/]*/"
FOLDER_TIME_FORMAT = "yyyy-MM-dd'T'HH-mm-ss[.SSSSSS]"
UNSPLITTABLE_FORMATS = COMPRESSION_FORMATS - {"bz2"}


def staged_at_folder(timestamp: ColumnLike) -> Column:
    """Format a timestamp as the ``staged_at`` partition column for staged files."""
    return F.translate(
        as_column(timestamp).cast("timestamp_ntz").cast("string"), " :", "T-"
    ).alias(STAGED_AT)


def extract_path_timestamp(path: str) -> Column:
    """Return the timestamp of the deepest timestamped directory in a path, or null if there is none."""
    timestamp_str = F.nullif(
        F.regexp_extract(path, TIMESTAMP_FOLDER_PATTERN, 1), F.lit("")
    )
    return F.to_timestamp_ntz(timestamp_str, F.lit(FOLDER_TIME_FORMAT))


def read_lines_with_path(
    text_df: DataFrame, large_file_bytes: int | None = None
) -> DataFrame:
    """Return each line of a text source as ``raw_payload``, with its file's ``path`` (no scheme or host).

    An unsplittable compressed file is read by a single task regardless of size. Lines from such files
    larger than ``large_file_bytes`` are repartitioned so that parsing runs on all cores.
    """
    columns = [
        F.col("value").alias("raw_payload"),
        files.file_path_column().alias("path"),
    ]
    if large_file_bytes is None:
        return text_df.select(*columns)
    # Filters on file metadata prune whole files, so each file is still read only once.
    is_large = (F.col("_metadata.file_size") > large_file_bytes) & file_extension(
        "_metadata.file_name"
    ).isin(*UNSPLITTABLE_FORMATS)
    repartitioned_df = (
        text_df.filter(is_large)
        .select(*columns)
        .repartition(text_df.sparkSession.sparkContext.defaultParallelism)
    )
    return text_df.filter(~is_large).select(*columns).union(repartitioned_df)


def judged_lines(lines: DataFrame) -> DataFrame:
    """Add ``is_valid`` (one complete JSON value) and ``has_id`` flags to the output of :func:`read_lines_with_path`."""
    payload = F.col("raw_payload")
    fields = F.col("_fields")
    # Nearly every line is a JSON object and needs only this one parse.
    parsed_df = lines.withColumn(
        "_fields", evaluate_once(object_fields(payload, {"id": "string"}))
    )
    flags = {
        "is_valid": fields.isNotNull() | is_document(payload),
        "has_id": has_parsed_key(payload, fields, "id"),
    }
    return parsed_df.withColumns(flags).drop("_fields")
