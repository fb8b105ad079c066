"""The append-only landing table and its logs, written in one transaction per load.

A load writes its raw rows and log rows to a hidden pending directory, commits to the raw table's commit log, and
then moves each date partition into place. A load interrupted before the commit is never visible. One interrupted
after it is completed by the next writer. Incremental consumers also use commit numbers to identify new loads.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.catalog import files
from marketlake.catalog.ledger import CommitLog
from marketlake.catalog.relations import Relation
from marketlake.functions.names import quote_name
from marketlake.session import create_small_df

RAW_COLUMNS = "ingestion_timestamp timestamp_ntz, source_api string, raw_payload string, source_file string"
LOAD_LOG_COLUMNS = (
    "source_file string, file_bytes bigint, modified_ms bigint, "
    "rows_parsed bigint, rows_loaded bigint, errors_seen bigint, rows_with_id bigint, status string, damage string"
)
RESPONSE_LOG_COLUMNS = (
    "response_id bigint, run_at timestamp_ntz, page_no bigint, n_records bigint"
)
TABLE_COLUMN = "table"
# Prefix of a load's pending directory. It is followed by the load's expected commit number.
PENDING_DIR = "_pending"


@dataclass(frozen=True)
class LoadTable(Relation):
    """A table partitioned by date, then load ID. Reads list only the loads in the requested date partitions."""

    columns: str = RAW_COLUMNS
    date_column: str = "load_date"

    @property
    def schema(self) -> str:
        """The DDL schema: the data columns, followed by the date and load ID partition columns."""
        return f"{self.columns}, {self.date_column} date, load_id string"

    def days(self) -> list[date]:
        """Return the partition dates in ascending order."""
        partitions = [
            name.split("=", 1)
            for name in files.list_names(self.spark, self.location)
            if name[0] not in "_."
        ]
        if any(partition[0] != self.date_column for partition in partitions):
            raise ValueError(
                f"{self.location} isn't partitioned by date first; load its rows into a new warehouse"
            )
        return [date.fromisoformat(day) for _, day in partitions]

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the given dates, or all by default. Fall back to the view of the same name if there are no files."""
        stored_dates = self.days()
        if not stored_dates and self.is_registered():
            return self.spark.table(self.identifier)
        return self.scan(
            [
                f"{self.date_column}={day}"
                for day in stored_dates
                if dates is None or day in dates
            ]
        )

    def read_since(self, start_date: date) -> DataFrame:
        """Read the partitions on or after ``start_date``. A view of external data is read in full."""
        return self.read({day for day in self.days() if day >= start_date})

    def read_latest(self) -> DataFrame:
        """Read the latest date partition. A view of external data is read in full."""
        return self.read(self.days()[-1:])

    def scan(self, relative_paths: Sequence[str]) -> DataFrame:
        """Read the given directories, relative to the table's location."""
        if not relative_paths:
            return create_small_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.location)
        return reader.parquet(
            *(files.escape_glob(f"{self.location}/{path}") for path in relative_paths)
        )

    def attach(self) -> None:
        """Register a non-empty table in the catalog, as a view that lists the files again for each query."""
        if self.days():
            columns = ", ".join(StructType.fromDDL(self.schema).names)
            self.define_as(f"SELECT {columns} FROM parquet.{quote_name(self.location)}")


@dataclass(frozen=True)
class RawTable(LoadTable):
    """The landing table, with its sibling log tables and their shared commit log."""

    @property
    def load_log(self) -> LoadTable:
        """One row per loaded file, partitioned by modification date because lookups filter on it."""
        return self._beside("load_log", LOAD_LOG_COLUMNS, "modified_date")

    @property
    def response_log(self) -> LoadTable:
        """One row per loaded API response, partitioned by run date."""
        return self._beside("response_log", RESPONSE_LOG_COLUMNS, "run_date")

    @property
    def rejected_lines(self) -> LoadTable:
        """The lines of loaded files that aren't valid JSON, with the same schema as the raw table."""
        return self._beside("rejected_lines", RAW_COLUMNS, "load_date")

    @property
    def ledger(self) -> CommitLog:
        """The commit log of the table's loads."""
        return CommitLog(self.spark, f"{self.location}/_loads")

    def settle(self) -> int:
        """Complete any outstanding moves for the last committed load, and return the latest commit number."""
        commit_number = self.ledger.last_number()
        entry = self.ledger.entry(commit_number) if commit_number else None
        if entry and not self.has_load(entry["load_ids"][-1]):
            pending_dir = f"{self.location}/{entry['pending']}"
            layer_dir = self.location.rpartition("/")[0]
            paths = _list_pending_folders(self.spark, pending_dir)
            files.move_all(
                self.spark,
                (
                    (f"{pending_dir}/{TABLE_COLUMN}={p}", f"{layer_dir}/{p}")
                    for p in paths
                ),
            )
            for load_id in entry["load_ids"]:
                if not self.has_load(load_id):
                    files.touch(self.spark, f"{self._receipt(load_id)}/{commit_number}")
        return commit_number

    def has_load(self, load_id: str) -> bool:
        """Return whether the table contains a load. Call :meth:`settle` first."""
        return self.number_of(load_id) > 0

    def number_of(self, load_id: str) -> int:
        """Return a load's commit number, or 0 if not found. Takes one lookup, regardless of the number of loads."""
        if not re.fullmatch(r"[\w-]+", load_id):
            raise ValueError(
                f"a load's id may hold only letters, digits, underscores and dashes, got {load_id!r}"
            )
        return max(
            map(int, files.list_names(self.spark, self._receipt(load_id))), default=0
        )

    def folders_of(
        self, commit_numbers: Iterable[int], table: LoadTable | None = None
    ) -> list[str]:
        """Return the directories that the given commits added to this table, or to one of its log tables."""
        prefix = f"{(table or self).name}/"
        added_paths = (
            path
            for number in commit_numbers
            for path in self.ledger.entry(number)["folders"]
        )
        return [
            path.removeprefix(prefix) for path in added_paths if path.startswith(prefix)
        ]

    def unused_folders(self) -> list[str]:
        """List pending directories orphaned by interrupted loads, excluding any that can still commit or recover."""
        latest = self.ledger.last_number()
        entry = self.ledger.entry(latest) if latest else None
        in_flight = (
            entry["pending"]
            if entry and not self.has_load(entry["load_ids"][-1])
            else None
        )
        names = files.glob_paths(self.spark, self.location, f"{PENDING_DIR}_*_*")
        return [
            f"{self.location}/{name}"
            for name in names
            if int(name.split("_")[-2]) <= latest and name != in_flight
        ]

    def _beside(self, name: str, columns: str, date_column: str) -> LoadTable:
        location = f"{self.location.rpartition('/')[0]}/{name}"
        return LoadTable(
            self.spark, self.database, name, location, columns, date_column
        )

    def _receipt(self, load_id: str) -> str:
        return f"{self.ledger.folder}/by_id/{load_id}"


class LoadTransaction:
    """A transaction that commits rows to the raw table and its logs atomically.

    Exiting the ``with`` block before :meth:`commit` discards the pending rows.
    """

    def __init__(self, raw: RawTable):
        self.raw = raw
        self._number = raw.settle() + 1
        self._committing = False
        self._folder = files.TempDirectory(
            raw.spark, raw.location, f"{PENDING_DIR}_{self._number}"
        )

    def __enter__(self) -> LoadTransaction:
        return self

    def __exit__(self, *_: object) -> None:
        if not self._committing:
            self._folder.remove()

    def write(self, table: LoadTable, df: DataFrame) -> None:
        """Write pending rows for ``table``. ``df`` must match its schema, including the date column and ``load_id``."""
        df.write.parquet(
            self._root_of(table), partitionBy=[table.date_column, "load_id"]
        )

    def write_lines(self, df: DataFrame, is_valid: Column) -> None:
        """Route lines matching ``is_valid`` to the raw table and the rest to ``rejected_lines``, in a single pass."""
        target = F.when(is_valid, self.raw.name).otherwise(self.raw.rejected_lines.name)
        partition_by = [TABLE_COLUMN, self.raw.date_column, "load_id"]
        df.withColumn(TABLE_COLUMN, target).write.parquet(
            self._folder.path, mode="append", partitionBy=partition_by
        )

    def read_lines(self, schema: str) -> DataFrame:
        """Read back the lines written by :meth:`write_lines`, with the columns in ``schema``."""
        roots = [self._root_of(table) for table in (self.raw, self.raw.rejected_lines)]
        paths = [
            files.escape_glob(root)
            for root in roots
            if files.exists(self.raw.spark, root)
        ]
        lines_df = (
            self.raw.spark.read.schema(schema)
            .option("basePath", self._folder.path)
            .parquet(*paths)
        )
        return lines_df.drop(TABLE_COLUMN, self.raw.date_column)

    def commit(self, load_ids: Sequence[str]) -> None:
        """Commit all pending rows under the given load IDs."""
        self._committing = True
        entry = {"load_ids": list(load_ids), "pending": self._folder.name}
        self.raw.ledger.add(
            self._number,
            entry
            | {"folders": _list_pending_folders(self.raw.spark, self._folder.path)},
        )
        self.raw.settle()
        self._folder.remove()

    def _root_of(self, table: LoadTable) -> str:
        return f"{self._folder.path}/{TABLE_COLUMN}={table.name}"


def _list_pending_folders(spark: SparkSession, load_dir: str) -> list[str]:
    """List the partitions in a load's pending directory, as table/date/load paths."""
    return [
        path.partition("=")[2]
        for path in files.glob_paths(spark, load_dir, f"{TABLE_COLUMN}=*/*=*/load_id=*")
    ]
