"""The stage: a directory of plain or compressed JSON Lines files awaiting ingestion.

Producers must publish each file atomically by writing it under a name starting with ``_`` or ``.`` and renaming it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime
from itertools import batched, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.catalog import files
from marketlake.catalog.raw_table import RawTable
from marketlake.catalog.warehouse import Warehouse
from marketlake.functions.arguments import ColumnLike, literal
from marketlake.functions.json_values import array_elements
from marketlake.functions.times import as_datetime, utc_now
from marketlake.session import unique_name
from marketlake.sources.archive import (
    DAMAGED,
    REPEATED,
    Claim,
    FileTimestampFn,
    require_archive_outside_stage,
)
from marketlake.sources.batches import (
    LARGE_FILE_BYTES,
    Batch,
    load_batch,
    find_loaded_files,
    build_manifest,
)
from marketlake.sources.lines import (
    STAGED_AT,
    judged_lines,
    read_lines_with_path,
    staged_at_folder,
    extract_path_timestamp,
)
from marketlake.sources.raw import DEFAULT_SOURCE

# A stage with more files than this is loaded in multiple batches.
FILES_PER_LOAD = 10_000


def stage_ndjson(
    responses: DataFrame,
    path: str,
    body_column: str = "response_body",
    staged_at: ColumnLike = "run_at",
) -> None:
    """Explode JSON array bodies and append them to the stage as gzipped JSON Lines, without a shuffle.

    Bodies that are not a single complete array are skipped.
    """
    lines = responses.select(
        staged_at_folder(staged_at), F.explode(array_elements(body_column))
    )
    lines.write.mode("append").partitionBy(STAGED_AT).text(path, compression="gzip")


def read_raw_json(spark: SparkSession, path: str) -> DataFrame:
    """Read one JSON value per line from all files under ``path``, skipping malformed lines. Arrays are not exploded."""
    lines = judged_lines(
        read_lines_with_path(
            spark.read.text(path, recursiveFileLookup=True), LARGE_FILE_BYTES
        )
    )
    return lines.filter("is_valid").select(
        extract_path_timestamp("path").alias("ingestion_timestamp"),
        F.col("path").alias("source_file"),
        "raw_payload",
    )


def load_stage(
    stage: str,
    warehouse: Warehouse,
    source_api: str = DEFAULT_SOURCE,
    now: datetime | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Run :func:`load_new_files` and return the new load log rows.

    The log records each file's parsed, loaded and rejected line counts, with a status of ``LOADED``,
    ``PARTIALLY_LOADED`` or ``LOAD_FAILED``. If a file cannot be decompressed, ``damage`` holds the error.
    """
    raw_table = warehouse.raw
    previous_commit = raw_table.settle()
    load_new_files(stage, raw_table, source_api, now, archive)
    return raw_table.load_log.scan(
        raw_table.folders_of(
            range(previous_commit + 1, raw_table.settle() + 1), raw_table.load_log
        )
    )


def load_new_files(
    stage: str,
    raw_table: RawTable,
    source_api: str = DEFAULT_SOURCE,
    now: datetime | None = None,
    archive: str | None = None,
    skip_repeats: bool = True,
    clock: FileTimestampFn | None = None,
) -> None:
    """Append each staged file to the raw table exactly once, even if an earlier call was interrupted.

    Malformed lines and corrupt files don't block the load. Files without their own timestamp share the same ``now``.

    If ``archive`` (a directory on the same file system) is set, staged files are moved there; nothing is deleted.
    A redelivered file with the same path, size and modification time is skipped unless ``skip_repeats`` is false.
    Pass ``clock`` to assign a per-file ingestion timestamp instead of ``now``.

    Without ``archive`` the stage is not modified, and loaded files are identified by path, size and modification time.
    """
    spark = raw_table.spark
    stage = files.qualify_path(spark, stage)
    now = _parse_stage_timestamp(stage) or as_datetime(now or utc_now())
    raw_table.settle()
    if not archive:
        if clock:
            raise ValueError(
                "a clock needs an archive, in which the times that it gives are kept"
            )
        for file_batch in batched(files.list_data_files(spark, stage), FILES_PER_LOAD):
            _load_in_place(file_batch, raw_table, source_api, now)
        return

    require_archive_outside_stage(spark, archive, stage)
    for claim in Claim.waiting(spark, stage):
        _load_and_archive(claim, raw_table, archive, skip_repeats)
    staged_files = files.list_data_files(spark, stage)
    while (claim := Claim(spark, stage, source_api, now)).take(
        islice(staged_files, FILES_PER_LOAD), clock
    ):
        _load_and_archive(claim, raw_table, archive, skip_repeats)


def _load_and_archive(
    claim: Claim, raw_table: RawTable, archive: str, skip_repeats: bool
) -> None:
    if not raw_table.has_load(claim.load_id):
        claim.admit_refilled()
        if skip_repeats and raw_table.load_log.days():
            claim.set_aside(
                find_loaded_files(claim.batch().manifest(), raw_table),
                archive,
                REPEATED,
            )
        load_batch(claim.batch(), raw_table)
    load_log_df = raw_table.load_log.scan(
        raw_table.folders_of([raw_table.number_of(claim.load_id)], raw_table.load_log)
    )
    claim.set_aside(load_log_df.filter(F.col("damage").isNotNull()), archive, DAMAGED)
    claim.shelve(archive)


def _load_in_place(
    staged_files: Sequence[files.DataFile],
    raw_table: RawTable,
    source_api: str,
    now: datetime,
) -> None:
    loaded_paths = {
        row.source_file
        for row in find_loaded_files(
            build_manifest(raw_table.spark, staged_files), raw_table
        ).collect()
    }
    new_files = [file for file in staged_files if file.path not in loaded_paths]
    load_id = unique_name("load")
    if new_files:
        lineage_columns = {
            "source_file": F.col("path"),
            "source_api": F.lit(source_api),
            "ingestion_timestamp": F.coalesce(
                extract_path_timestamp("path"), literal(now)
            ),
            "load_id": F.lit(load_id),
        }
        empty_files = [file for file in new_files if not file.size]
        load_batch(
            Batch(
                raw_table.spark,
                [file.uri for file in new_files],
                [load_id],
                lineage_columns,
                empty_files,
            ),
            raw_table,
        )


def _parse_stage_timestamp(stage: str) -> datetime | None:
    """Return the timestamp in the stage path, if any. It applies to all its files, so the archive must preserve it."""
    matches = re.findall(f"/{STAGED_AT}=([^/T]+)T([^/]+)", stage)
    return (
        datetime.fromisoformat(f"{matches[-1][0]}T{matches[-1][1].replace('-', ':')}")
        if matches
        else None
    )
