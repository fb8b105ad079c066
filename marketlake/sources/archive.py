"""Archive staged files and replay the archive into a new raw table.

A load first claims its files by moving them into a hidden directory in the stage. This immediately frees their
names for reuse and keeps the load's file set stable across retries. After loading, the whole directory is moved
to the archive. Its path encodes the load id, timestamp and source, so the archive alone can restore the load::

    <stage>/_claim_<load>/loaded_at=<time>,source_api=<name>/<file>
    <archive>/loaded/<date>/<load>/loaded_at=<time>,source_api=<name>/<file>
    <archive>/damaged/<load>/<file>
    <archive>/repeated/<load>/<file>
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta
from functools import partial
from itertools import batched
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.catalog import files
from marketlake.catalog.raw_table import RawTable
from marketlake.functions.times import as_datetime
from marketlake.session import unique_name
from marketlake.sources.batches import Batch, load_batch
from marketlake.sources.lines import extract_path_timestamp

CLAIM_PREFIX = "_claim_"
LOADED = "loaded"
DAMAGED = "damaged"
REPEATED = "repeated"
LABEL_TIME_FORMAT = "%Y-%m-%dT%H-%M-%S.%f"
# Hidden subdirectories of a claim, for zero-byte files and for the outcomes of its source API responses.
EMPTY_FILES, OUTCOMES = "_empty", "_outcomes"
OUTCOME_SCHEMA = "response_id bigint, run_at string, page_no bigint, http_status int, n_records bigint"
LOADS_PER_REPLAY = 1000

# Returns the load timestamp to assign to a file when it is claimed.
FileTimestampFn = Callable[[files.DataFile], datetime]


def time_of_change(file: files.DataFile) -> datetime:
    """Return the file's modification time. As a :data:`FileTimestampFn`, this ignores any delay before loading."""
    return datetime(1970, 1, 1) + timedelta(milliseconds=file.modified_ms)


@dataclass(frozen=True)
class Claim:
    """The staged files reserved for a single load. ``stage`` is a fully qualified URI."""

    spark: SparkSession
    stage: str
    source_api: str
    loaded_at: datetime
    load_id: str = field(default_factory=partial(unique_name, "load"))

    @classmethod
    def waiting(cls, spark: SparkSession, stage: str) -> Iterator[Claim]:
        """Yield the pending claims left in a stage by interrupted runs."""
        for path in files.glob_paths(spark, stage, f"{CLAIM_PREFIX}*/loaded_at=*"):
            load_id, timestamp, source = re.fullmatch(
                f"{CLAIM_PREFIX}(.*)/loaded_at=(.*),source_api=(.*)", path
            ).groups()
            yield cls(
                spark,
                stage,
                unquote(source),
                datetime.strptime(timestamp, LABEL_TIME_FORMAT),
                load_id,
            )

    @property
    def folder(self) -> str:
        """The claim's hidden top-level directory."""
        return f"{self.stage}/{CLAIM_PREFIX}{self.load_id}"

    @property
    def root(self) -> str:
        """The directory that holds the claimed files under their stage-relative paths."""
        timestamp = self.loaded_at.strftime(LABEL_TIME_FORMAT)
        source = quote(self.source_api, safe="")
        return f"{self.folder}/loaded_at={timestamp},source_api={source}"

    def take(
        self,
        staged_files: Iterable[files.DataFile],
        clock: FileTimestampFn | None = None,
    ) -> int:
        """Move staged files into the claim as they are listed, and return the file count.

        If ``clock`` is given, each file goes in a subdirectory that encodes its own load timestamp. Files
        removed by the producer since the listing are skipped.
        """

        def get_target_path(file: files.DataFile) -> str:
            subdir = (
                f"arrived_at={as_datetime(clock(file)):{LABEL_TIME_FORMAT}}/"
                if clock and file.size
                else ""
            )
            return self._place(subdir + file.relative_path, file.size)

        return files.move_all(
            self.spark,
            ((file.uri, get_target_path(file)) for file in staged_files),
            missing_ok=True,
        )

    def admit_refilled(self) -> None:
        """Include in the load any files that were empty when listed but overwritten with data before the move."""
        listed_files = files.list_data_files(self.spark, f"{self.root}/{EMPTY_FILES}")
        non_empty_files = (file for file in listed_files if file.size)
        files.move_all(
            self.spark,
            (
                (file.uri, self._place(file.relative_path, file.size))
                for file in non_empty_files
            ),
        )

    def batch(self) -> Batch:
        """Return the claimed files as a batch, identified by stage path plus any subdirectory added by :meth:`take`."""
        relative_path = F.substr(
            "path", F.lit(len(files.strip_scheme_and_host(self.root)) + 1)
        )
        origin = {
            "source_file": F.concat(
                F.lit(files.strip_scheme_and_host(self.stage)), relative_path
            ),
            "source_api": F.lit(self.source_api),
            "ingestion_timestamp": extract_path_timestamp("path"),
            "load_id": F.lit(self.load_id),
        }
        listed_files = files.list_data_files(self.spark, f"{self.root}/{EMPTY_FILES}")
        empty_files = [
            replace(file, uri=f"{self.root}/{file.relative_path}")
            for file in listed_files
        ]
        return Batch(
            self.spark,
            [self.root],
            [self.load_id],
            origin,
            empty_files,
            _read_response_log_rows(self.spark, [self.root]),
        )

    def set_aside(self, rejected_files: DataFrame, archive: str, reason: str) -> None:
        """Move files, identified by ``source_file`` and ``file_bytes``, to an archive directory that replays skip."""
        stage_prefix = f"{files.strip_scheme_and_host(self.stage)}/"
        target_dir = f"{archive}/{reason}/{self.load_id}"
        entries = (
            (path.removeprefix(stage_prefix), size)
            for path, size in rejected_files["source_file", "file_bytes"].collect()
        )
        moves = (
            (self._place(name, size), f"{target_dir}/{name}") for name, size in entries
        )
        files.move_all(
            self.spark, (move for move in moves if files.exists(self.spark, move[0]))
        )

    def shelve(self, archive: str) -> None:
        """Archive the claim's remaining files with a single directory rename."""
        files.move(
            self.spark,
            self.folder,
            f"{archive}/{LOADED}/{self.loaded_at.date()}/{self.load_id}",
        )

    def _place(self, relative_path: str, size: int) -> str:
        return (
            f"{self.root}/{relative_path}"
            if size
            else f"{self.root}/{EMPTY_FILES}/{relative_path}"
        )


def require_archive_outside_stage(
    spark: SparkSession, archive: str, stage: str
) -> None:
    """Raise if ``archive`` is the stage directory or is nested inside it."""
    if f"{files.qualify_path(spark, archive)}/".startswith(
        f"{files.qualify_path(spark, stage)}/"
    ):
        raise ValueError("the archive must lie outside the stage")


def read_outcomes(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """Read the API response outcomes of claimed or archived loads. ``n_records`` is null for failed responses."""
    path_globs = [files.escape_glob(root) + f"/{OUTCOMES}/*" for root in roots]
    outcomes = spark.read.json(
        path_globs, OUTCOME_SCHEMA, mode="FAILFAST", recursiveFileLookup=True
    )
    load_id = F.regexp_extract(
        files.file_path_column(), f"^.*/(?:{CLAIM_PREFIX})?([^/]+)/loaded_at=", 1
    )
    return outcomes.withColumns(
        {"run_at": F.col("run_at").cast("timestamp_ntz"), "load_id": load_id}
    )


def replay_archive(archive: str, raw: RawTable) -> int:
    """Restore archived loads that are missing from the raw table, and return the number restored.

    Each load keeps its original id, timestamp and source. Its log entries are also restored, with files recorded
    under their archive paths. The archive is not modified. Replay is idempotent, even after an interruption.
    """
    spark, restored_count = raw.spark, 0
    loaded_dir = f"{files.qualify_path(spark, archive)}/{LOADED}"
    raw.settle()
    days = files.list_names(spark, loaded_dir)
    roots = (
        root
        for day in days
        for root in files.glob_paths(spark, loaded_dir, f"{day}/*/loaded_at=*")
    )
    # The relative path starts with <date>/<load>/loaded_at=<time>,source_api=<name>.
    path_parts = F.split(
        F.substr("path", F.lit(len(files.strip_scheme_and_host(loaded_dir)) + 2)),
        "/",
        4,
    )
    origin = {
        "source_file": F.col("path"),
        "source_api": F.url_decode(F.substring_index(path_parts[2], "=", -1)),
        "ingestion_timestamp": extract_path_timestamp("path"),
        "load_id": path_parts[1],
    }
    for chunk in batched(
        (root for root in roots if not raw.has_load(root.split("/")[1])),
        LOADS_PER_REPLAY,
    ):
        paths = [f"{loaded_dir}/{root}" for root in chunk]
        load_ids = [root.split("/")[1] for root in chunk]
        load_batch(
            Batch(
                spark,
                paths,
                load_ids,
                origin,
                responses=_read_response_log_rows(spark, paths),
            ),
            raw,
        )
        restored_count += len(chunk)
    return restored_count


def _read_response_log_rows(
    spark: SparkSession, roots: Sequence[str]
) -> DataFrame | None:
    """Return response log rows for the claimed or archived loads that came from the API, or None if none did."""
    api_roots = [root for root in roots if files.exists(spark, f"{root}/{OUTCOMES}")]
    if not api_roots:
        return None
    successful_responses = (
        read_outcomes(spark, api_roots)
        .filter(F.col("n_records").isNotNull())
        .drop("http_status")
    )
    return successful_responses.withColumn(
        "run_date", F.col("run_at").cast("date")
    ).hint("rebalance", "run_date")
