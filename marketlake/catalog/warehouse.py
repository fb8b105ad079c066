"""Warehouse layout: one directory and one database per layer."""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from marketlake.catalog import files
from marketlake.catalog.raw_table import LoadTable, RawTable
from marketlake.catalog.relations import Relation
from marketlake.catalog.tables import Table
from marketlake.functions.names import quote_name, slugify
from marketlake.session import get_shared_dir, unique_name

LAYERS = ("raw", "staging", "marts", "audit")
RAW_TABLE = "raw_crypto_market"
MAX_SLUG_LENGTH = 100

# Parquet statistics don't enable data skipping on timestamp_ntz columns, so every large table is partitioned by date.
PARTITION_COLUMNS = {
    ("staging", "stg_crypto_market"): ("ingestion_date",),
    ("marts", "daily_market_summary"): ("report_date",),
    ("marts", "market_dominance"): ("report_date",),
    ("audit", "staging_quarantine"): ("load_id",),
}


@dataclass(frozen=True)
class Warehouse:
    """The tables stored under ``root``, exposed in SQL as ``<name>_<layer>.<table>``."""

    spark: SparkSession
    root: str
    name: str = "market"

    def __post_init__(self) -> None:
        # The catalog would resolve a relative location against its own warehouse directory.
        object.__setattr__(self, "root", files.qualify_path(self.spark, self.root))
        for layer in LAYERS:
            database = quote_name(f"{self.name}_{layer}")
            if self.spark.catalog.databaseExists(database):
                db_location = unquote(
                    self.spark.catalog.getDatabase(database).locationUri
                )
                if files.qualify_path(self.spark, db_location) != self.folder(layer):
                    raise ValueError(
                        f"database {database} lies in {db_location}; give this warehouse another name"
                    )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared directory."""
        name = unique_name("scratch")
        return cls(spark, f"{get_shared_dir(spark)}/{name}", name)

    def folder(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join([self.root, *parts])

    def table(self, layer: str, name: str) -> Table | LoadTable:
        """Return a handle to a table or view in a layer, whether or not it exists yet."""
        if layer not in LAYERS:
            raise ValueError(f"layer must be one of {LAYERS}, got {layer!r}")
        if not name.isidentifier():
            raise ValueError(
                f"a table's name may hold only letters, digits and underscores, got {name!r}"
            )
        for load_table in (
            self.raw,
            self.raw.load_log,
            self.raw.response_log,
            self.raw.rejected_lines,
        ):
            if (layer, name) == ("raw", load_table.name):
                return load_table
        partition_by = PARTITION_COLUMNS.get((layer, name), ())
        return Table(
            self.spark,
            f"{self.name}_{layer}",
            name,
            self.folder(layer, name),
            partition_by,
        )

    def scan_layer(self, layer: str, name: str) -> DataFrame:
        """Read a table or view by its logical name."""
        return self.table(layer, name).read()

    def failures(self, check_name: str) -> Table:
        """Return the table for a check's failing rows. Any name is accepted and can't clash with non-failure tables."""
        slug = slugify(check_name)[:MAX_SLUG_LENGTH]
        suffix = "" if slug == check_name else f"_{zlib.crc32(check_name.encode()):08x}"
        return self.table("audit", f"failures_{slug}{suffix}")

    def tables(self) -> list[Table | LoadTable]:
        """List all tables that have a directory under the warehouse root."""
        table_dirs = (
            (layer, name)
            for layer in LAYERS
            for name in files.list_names(self.spark, self.folder(layer))
        )
        return [
            self.table(layer, name) for layer, name in table_dirs if name.isidentifier()
        ]

    def attach(self) -> None:
        """Register all stored tables in the catalog, so that a session without a metastore can query them in SQL."""
        for table in self.tables():
            table.attach()

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List directories that no retained version references. The library never deletes them; a cleanup job may."""
        unused_by_table = (
            table.unused_folders(keep_versions)
            for table in self.tables()
            if isinstance(table, Table)
        )
        return [
            path
            for paths in (self.raw.unused_folders(), *unused_by_table)
            for path in paths
        ]

    @property
    def raw(self) -> RawTable:
        """The append-only landing table: one JSON payload per asset and load."""
        return RawTable(
            self.spark, f"{self.name}_raw", RAW_TABLE, self.folder("raw", RAW_TABLE)
        )

    @property
    def load_log(self) -> LoadTable:
        """One row for each file that was loaded into the raw table."""
        return self.raw.load_log

    @property
    def staging(self) -> Table:
        """The staging table of typed historical data: one row per asset and load date."""
        return self.table("staging", "stg_crypto_market")


def register_external_table(table: Relation, path: str) -> None:
    """Register ``table`` as a read-only view of external Parquet data, without copying it."""
    table.define_as(f"SELECT * FROM parquet.{quote_name(path)}")
