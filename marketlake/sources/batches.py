"""Atomically load a batch of files into the raw table and its logs.

Each line is decompressed, parsed and written once. Files are tracked in a manifest DataFrame
built from Spark's own file listing. Only the paths of corrupt files are collected to the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property, partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.catalog import files
from marketlake.catalog.raw_table import LoadTransaction, RawTable
from marketlake.session import MIN_SPLIT_BYTES, run_concurrently, create_small_df
from marketlake.sources.damage import (
    TRUNCATED_FILE_MESSAGE,
    COMPRESSION_FORMATS,
    SPARK_VALIDATED_FORMATS,
    find_corrupt_files,
    file_extension,
)
from marketlake.sources.lines import judged_lines, read_lines_with_path
from marketlake.sources.raw import load_date

log = logging.getLogger(__name__)

# Size above which a non-splittable file always becomes a bottleneck for the load.
LARGE_FILE_BYTES = 128 * 1024 * 1024
# All three columns identify a file, so a path reused for new content is loaded again.
FILE_IDENTITY = ["source_file", "file_bytes", "modified_ms"]
MILLISECONDS_PER_DAY = 86_400_000


@dataclass(frozen=True)
class Batch:
    """The files at or under ``paths`` that make up the loads in ``load_ids``.

    ``origin`` derives ``source_file``, ``source_api``, ``ingestion_timestamp`` and ``load_id`` from ``path``.
    Spark's readers skip zero-byte files, so those are listed in ``empty_files``.
    ``responses`` holds the response log rows to commit atomically with the batch.
    """

    spark: SparkSession
    paths: Sequence[str]
    load_ids: Sequence[str]
    origin: Mapping[str, Column]
    empty_files: Sequence[files.DataFile] = ()
    responses: DataFrame | None = None

    def read(self, source: str) -> DataFrame:
        """Read the files using the given Spark data source format."""
        reader = self.spark.read.options(
            recursiveFileLookup=True, ignoreCorruptFiles=False, ignoreMissingFiles=False
        )
        return reader.load([files.escape_glob(path) for path in self.paths], source)

    @cached_property
    def listing(self) -> DataFrame:
        """The files as a ``binaryFile`` DataFrame."""
        return self.read("binaryFile")

    def manifest(self) -> DataFrame:
        """Return one row per file with its ``path``, ``FILE_IDENTITY`` and ``origin`` columns, without opening it."""
        metadata = self.listing.select(
            files.file_path_column(), "length", F.unix_millis("modificationTime")
        )
        metadata = (
            metadata.union(build_manifest(self.spark, self.empty_files))
            if self.empty_files
            else metadata
        )
        return metadata.toDF("path", "file_bytes", "modified_ms").withColumns(
            dict(self.origin)
        )


def build_manifest(
    spark: SparkSession, data_files: Iterable[files.DataFile]
) -> DataFrame:
    """Build a DataFrame of ``FILE_IDENTITY`` columns from an existing file listing."""
    rows = [(file.path, file.size, file.modified_ms) for file in data_files]
    return create_small_df(
        spark, rows, "source_file string, file_bytes bigint, modified_ms bigint"
    )


def find_loaded_files(manifest: DataFrame, raw: RawTable) -> DataFrame:
    """Return the manifest's already loaded files, reading only the log partitions for their modification dates."""
    days = (
        [day for (day,) in manifest.select(_modified_date()).distinct().collect()]
        if raw.load_log.days()
        else []
    )
    return manifest.join(raw.load_log.read(days), FILE_IDENTITY, "left_semi")


def load_batch(batch: Batch, raw: RawTable) -> None:
    """Append the batch's valid JSON lines to the raw table, store invalid lines as rejected, and log each file.

    A file that fails to decompress contributes no rows. It is logged with its error, and the other files still load.
    """
    formats, large_file_threshold = _inspect_manifest(batch.manifest())
    corrupt_files = find_corrupt_files(batch.listing, formats - SPARK_VALIDATED_FORMATS)
    with ExitStack() as stack:
        txn = stack.enter_context(LoadTransaction(raw))
        try:
            _write_lines(txn, batch, corrupt_files, large_file_threshold)
        except (PySparkException, Py4JJavaError):
            # Checking the files is the only way to distinguish corruption from a storage or executor failure.
            if not (
                new_corrupt_files := find_corrupt_files(
                    batch.listing, formats & SPARK_VALIDATED_FORMATS
                )
            ):
                raise
            corrupt_files, txn = corrupt_files | new_corrupt_files, stack.enter_context(
                LoadTransaction(raw)
            )
            _write_lines(txn, batch, corrupt_files, large_file_threshold)
        logs = {
            raw.load_log: _build_load_log_rows(txn, batch, corrupt_files),
            raw.response_log: batch.responses,
        }
        run_concurrently(
            raw.spark,
            [
                partial(txn.write, *entry)
                for entry in logs.items()
                if entry[1] is not None
            ],
        )
        txn.commit(batch.load_ids)
    for path, error in corrupt_files.items():
        log.warning("%s can't be unpacked and is left out: %s", path, error)


def _inspect_manifest(manifest: DataFrame) -> tuple[set[str], int | None]:
    """Return the compression formats present and the per-task size threshold (None if no file exceeds it)."""
    compression = F.when(
        file_extension("path").isin(*COMPRESSION_FORMATS), file_extension("path")
    )
    stats = manifest.coalesce(1).agg(
        F.collect_set(compression), F.sum("file_bytes"), F.max("file_bytes")
    )
    ((formats, total_bytes, max_file_bytes),) = stats.fillna(0).collect()
    bytes_per_task = (
        total_bytes // manifest.sparkSession.sparkContext.defaultParallelism
    )
    threshold = min(max(bytes_per_task, MIN_SPLIT_BYTES), LARGE_FILE_BYTES)
    return set(formats), threshold if max_file_bytes > threshold else None


def _write_lines(
    txn: LoadTransaction,
    batch: Batch,
    corrupt_files: Mapping[str, str],
    large_file_threshold: int | None,
) -> None:
    text = batch.read("text")
    readable_text = (
        text.filter(~files.file_path_column().isin(*corrupt_files))
        if corrupt_files
        else text
    )
    lines = judged_lines(
        read_lines_with_path(readable_text, large_file_threshold)
    ).withColumns(dict(batch.origin))
    txn.write_lines(
        lines.withColumn("load_date", load_date()).drop("path"), F.col("is_valid")
    )


def _build_load_log_rows(
    txn: LoadTransaction, batch: Batch, corrupt_files: Mapping[str, str]
) -> DataFrame:
    """Build the load log rows, counting lines from their stored ``is_valid`` and ``has_id`` flags."""
    flags = txn.read_lines(
        "source_file string, is_valid boolean, has_id boolean, load_id string"
    )
    flags_and_files = flags.unionByName(
        batch.manifest().select("load_id", *FILE_IDENTITY), allowMissingColumns=True
    )
    file_stats = flags_and_files.groupBy("load_id", "source_file").agg(
        F.max("file_bytes").alias("file_bytes"),
        F.max("modified_ms").alias("modified_ms"),
        F.count("is_valid").alias("rows_parsed"),
        F.count_if("is_valid").alias("rows_loaded"),
        F.count_if(~F.col("is_valid")).alias("errors_seen"),
        F.count_if("has_id").alias("rows_with_id"),
    )
    error = F.when(
        (F.col("file_bytes") == 0)
        & file_extension("source_file").isin(*COMPRESSION_FORMATS),
        TRUNCATED_FILE_MESSAGE,
    )
    if corrupt_files:
        file_errors = create_small_df(
            batch.spark, list(corrupt_files.items()), "path string, damage string"
        )
        file_errors = file_errors.select(
            batch.origin["source_file"].alias("source_file"), "damage"
        )
        file_stats = file_stats.join(file_errors, "source_file", "left")
        error = F.coalesce("damage", error)
    file_stats = file_stats.withColumn("damage", error)
    is_fully_loaded = (F.col("errors_seen") == 0) & F.col("damage").isNull()
    status = (
        F.when(is_fully_loaded, "LOADED")
        .when(F.col("rows_loaded") == 0, "LOAD_FAILED")
        .otherwise("PARTIALLY_LOADED")
    )
    return file_stats.withColumns({"status": status, "modified_date": _modified_date()})


def _modified_date() -> Column:
    return F.date_from_unix_date(
        F.floor(F.col("modified_ms") / MILLISECONDS_PER_DAY).cast("int")
    )
