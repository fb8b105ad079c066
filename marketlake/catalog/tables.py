"""Versioned Parquet tables with atomic commits.

Committed files are immutable. New rows are written to a new directory under the table and published by a single
commit log entry, which records the directory of each partition. An interrupted write therefore leaves either the
complete old version or the complete new one. Partitions are written only once, and their paths identify their versions.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from itertools import pairwise
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.catalog import files
from marketlake.catalog.ledger import CommitLog
from marketlake.catalog.relations import Partition, Relation, partition_filter
from marketlake.functions.names import named
from marketlake.functions.times import utc_now
from marketlake.session import create_small_df

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Write directories are named like partitions, so that a single scan can read partitions from multiple writes.
WRITE_COLUMN = "_write"
HISTORY_SCHEMA = "version bigint, published_at timestamp_ntz, partitions bigint, changed bigint, dropped bigint"


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table. Version 0 is the state before the first commit.

    ``folders`` are relative to the table's location. ``notes`` holds metadata that must be committed atomically
    with the data, such as which input has been processed.
    """

    number: int = 0
    schema: StructType = field(default_factory=StructType)
    folders: Mapping[Partition, str] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    published_at: datetime | None = None


@dataclass(frozen=True)
class Table(Relation):
    """A versioned table, created on first write. If it has no files, reads fall back to the view of the same name.

    The files are the source of truth, so no metastore is needed. Of two concurrent writers, the second to commit fails.
    """

    partition_by: tuple[str, ...] = ()

    @property
    def ledger(self) -> CommitLog:
        """The commit log of the table's versions."""
        return CommitLog(self.spark, f"{self.location}/_versions")

    def version(self, number: int | None = None) -> TableVersion:
        """Return the version with the given number, or the latest committed version by default."""
        latest = self.ledger.last_number()
        if not latest and any(
            not name.startswith(("_", "."))
            for name in files.list_names(self.spark, self.location)
        ):
            raise ValueError(
                f"{self.location} holds files without a version; write their rows to a new table"
            )
        if number is not None and not 0 <= number <= latest:
            raise ValueError(
                f"{self.identifier} has no version {number}; its newest is {latest}"
            )
        return self._stored_version(latest if number is None else number)

    def history(self, limit: int = 20) -> DataFrame:
        """Return the last ``limit`` versions, with commit times and total, changed and dropped partition counts."""
        latest, rows = self.version().number, []
        for prev, curr in pairwise(
            map(self._stored_version, range(max(latest - limit, 0), latest + 1))
        ):
            changed = curr.folders.items() - prev.folders.items()
            dropped = prev.folders.keys() - curr.folders
            rows.append(
                (
                    curr.number,
                    curr.published_at,
                    len(curr.folders),
                    len(changed),
                    len(dropped),
                )
            )
        return create_small_df(self.spark, rows, HISTORY_SCHEMA)

    def read(
        self,
        partitions: Collection[Partition] | None = None,
        version: TableVersion | None = None,
    ) -> DataFrame:
        """Read the latest or a given version. If ``partitions`` is given, only those are listed and read.

        The result is pinned to that version and is unaffected by later commits.
        """
        version = version or self.version()
        if not version.number:
            df = self.spark.table(self.identifier)
            return (
                df
                if partitions is None
                else df.filter(partition_filter(df, self.partition_by, partitions))
            )
        selected_dirs = [
            path
            for values, path in version.folders.items()
            if partitions is None or values in partitions
        ]
        paths = [files.escape_glob(f"{self.location}/{path}") for path in selected_dirs]
        if not paths:
            return create_small_df(self.spark, [], version.schema)
        reader = self.spark.read.schema(version.schema).option(
            "basePath", self.location
        )
        return reader.parquet(*paths).drop(WRITE_COLUMN)

    def partitions(self) -> set[Partition]:
        """Return the stored partitions. An unpartitioned table has at most one, ``()``."""
        return set(self.version().folders)

    def fingerprints(self) -> dict[Partition, str]:
        """Return a fingerprint for each partition that changes when it is rewritten, without listing its files."""
        return dict(self.version().folders)

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the partitions that ``df`` would be written to."""
        if not self.partition_by:
            return set() if df.isEmpty() else {()}
        values_df = df.select(*map(named, self.partition_by)).distinct()
        strings_df = values_df.select(
            *(
                F.nullif(named(name).cast("string"), F.lit(""))
                for name in self.partition_by
            )
        )
        return {tuple(row) for row in strings_df.collect()}

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by the partition columns to avoid small files. Large partitions are split."""
        return df.hint("rebalance", *map(named, self.partition_by))

    def create(self, schema: StructType | str) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.ledger.last_number():
            TableTransaction(
                self, StructType.fromDDL(schema) if isinstance(schema, str) else schema
            ).publish()

    def replace(self, df: DataFrame, metadata: Mapping[str, Any] | None = None) -> None:
        """Overwrite the table's data and schema with ``df``, and replace its ``notes`` with ``metadata``."""
        TableTransaction(self, df.schema).write(df).publish(metadata)

    def replace_partitions(
        self,
        df: DataFrame,
        metadata: Mapping[str, Any] | None = None,
        dropped: Collection[Partition] = (),
    ) -> None:
        """Overwrite the partitions present in ``df``, keeping all others except those in ``dropped``."""
        TableTransaction(self).write(df).publish(metadata, dropped)

    def roll_back(self, number: int) -> None:
        """Restore an earlier version's data, schema and metadata as a new version, without copying any data.

        A rollback can therefore be rolled back too. It fails if cleanup has deleted any of the version's directories.
        """
        latest = self.version()
        target = self.version(number)
        if not number:
            raise ValueError("a table's first version is number 1")
        for _, path in target.folders.items() - latest.folders.items():
            if not files.glob_paths(self.spark, f"{self.location}/{path}", "*.parquet"):
                raise FileNotFoundError(
                    f"version {number} of {self.identifier} has lost the rows in {path}"
                )
        self.publish(replace(target, number=latest.number + 1))

    def publish(self, version: TableVersion) -> None:
        """Commit a version. Its directories must be fully written, and its number must directly follow the latest."""
        entry = {
            "schema": version.schema.jsonValue(),
            "folders": sorted(version.folders.values()),
            "notes": version.notes,
            "published_at": utc_now().isoformat(),
        }
        self.ledger.add(version.number, entry)
        self.attach()

    def attach(self) -> None:
        """Register the latest version in the catalog under the table's name, regardless of which session wrote it."""
        version = self.version()
        if version.number:
            # A table opened by name alone doesn't know its partition columns; they come last in the schema.
            depth = max(map(len, version.folders), default=len(self.partition_by))
            locations = {
                partition: f"{self.location}/{path}"
                for partition, path in version.folders.items()
            }
            self.point_at(
                version.schema,
                version.schema.names[len(version.schema) - depth :],
                locations,
            )

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List the directories of overwritten data and superseded, uncommitted writes.

        They can be deleted once no reader is using them. The last ``keep_versions`` versions don't reference them,
        so those versions remain available for comparison and rollback.
        """
        version = self.version()
        used, unused = set(version.folders.values()), []
        for number in range(max(version.number - keep_versions, 0) + 1, version.number):
            used.update(self._stored_version(number).folders.values())
        depths = {path.split("/")[0]: path.count("/") for path in used}
        for write_dir in files.glob_paths(
            self.spark, self.location, f"{WRITE_COLUMN}=*"
        ):
            if write_dir in depths:
                unused += (
                    set(
                        files.glob_paths(
                            self.spark,
                            self.location,
                            write_dir + "/*=*" * depths[write_dir],
                        )
                    )
                    - used
                )
            elif int(write_dir.partition("=")[2].partition("_")[0]) <= version.number:
                unused.append(write_dir)
        return sorted(f"{self.location}/{path}" for path in unused)

    def _stored_version(self, number: int) -> TableVersion:
        if not number:
            return TableVersion()
        entry = self.ledger.entry(number)
        partition_dirs = {
            _parse_partition_path(path): path for path in entry["folders"]
        }
        published_at = (
            datetime.fromisoformat(entry["published_at"])
            if "published_at" in entry
            else None
        )
        return TableVersion(
            number,
            StructType.fromJson(entry["schema"]),
            partition_dirs,
            entry["notes"],
            published_at,
        )


class TableTransaction:
    """A transaction that writes a table's next version. Nothing is visible to readers before :meth:`publish`.

    If ``schema`` is given, it starts from an empty table. Otherwise it starts from the latest version, and
    retains that version's metadata, schema and any partitions that it doesn't overwrite.
    """

    def __init__(self, table: Table, schema: StructType | None = None):
        latest = table.version()
        if not latest.number and table.is_registered():
            raise ValueError(
                f"{table.identifier} is a view or table of data elsewhere, and can't be written"
            )
        self.table = table
        self.base = (
            latest
            if schema is None
            else TableVersion(latest.number, self._stored_form(schema))
        )
        self.schema = self.base.schema
        self.written: dict[Partition, str] = {}
        self._folder: files.TempDirectory | None = None

    def write(self, df: DataFrame) -> TableTransaction:
        """Append ``df`` to the transaction's pending rows. If the write fails, all pending rows are discarded."""
        self.schema = self.schema or self._stored_form(df.schema)
        table, write_dir = self.table, self._own_folder()
        try:
            df.to(self.schema).write.parquet(
                write_dir.path, mode="append", partitionBy=list(table.partition_by)
            )
        except Exception:
            write_dir.remove()
            raise
        paths = files.glob_paths(
            table.spark,
            table.location,
            write_dir.name + "/*=*" * len(table.partition_by),
        )
        self.written = {_parse_partition_path(path): path for path in paths}
        return self

    def take(self, source_dir: str) -> TableTransaction:
        """Move a directory of fully written Parquet files in as the entire contents of an unpartitioned table."""
        write_dir = self._own_folder()
        write_dir.remove()
        files.move(self.table.spark, source_dir, write_dir.path)
        self.written = {(): write_dir.name}
        return self

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the rows written so far in this transaction."""
        return self.table.read(
            partitions, TableVersion(self.base.number + 1, self.schema, self.written)
        )

    def publish(
        self,
        metadata: Mapping[str, Any] | None = None,
        dropped: Collection[Partition] = (),
        only: Collection[Partition] | None = None,
    ) -> None:
        """Commit the written partitions, restricted to ``only`` if given, and remove the ``dropped`` partitions."""
        retained = {
            partition: path
            for partition, path in self.base.folders.items()
            if partition not in dropped
        }
        new = {
            partition: path
            for partition, path in self.written.items()
            if only is None or partition in only
        }
        self.table.publish(
            TableVersion(
                self.base.number + 1,
                self.schema,
                retained | new,
                {**self.base.notes, **(metadata or {})},
            )
        )

    def _own_folder(self) -> files.TempDirectory:
        if not self._folder:
            prefix = f"{WRITE_COLUMN}={self.base.number + 1}"
            self._folder = files.TempDirectory(
                self.table.spark, self.table.location, prefix
            )
        return self._folder

    def _stored_form(self, schema: StructType) -> StructType:
        """Return the schema as it is read back from files: all columns nullable, with the partition columns last."""
        schema, partition_by = schema.toNullable(), self.table.partition_by
        return StructType(
            [
                *(col for col in schema if col.name not in partition_by),
                *(schema[name] for name in partition_by),
            ]
        )


def materialize_table(df: DataFrame, table: Table) -> DataFrame:
    """Atomically overwrite ``table`` with ``df`` and return the stored rows."""
    table.replace(df)
    return table.read()


def materialize_view(query: str, view: Table) -> DataFrame:
    """Register an SQL query as a view, which is re-evaluated on every read, and return its rows."""
    view.define_as(query)
    return view.read()


def _parse_partition_path(path: str) -> Partition:
    values = (unquote(segment.partition("=")[2]) for segment in path.split("/")[1:])
    return tuple(None if value == NULL_PARTITION else value for value in values)
