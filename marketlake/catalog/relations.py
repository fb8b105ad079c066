"""Spark catalog relations that can be switched atomically to a new set of files."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlake.functions.names import quote_name, quote_sql_string

# Partition column values, as strings.
Partition = tuple[str | None, ...]

# Suffixes of the two catalog tables that alternate as a view's backing table.
BLUE_GREEN_SUFFIXES = ("__blue", "__green")


@dataclass(frozen=True)
class Relation:
    """A named table or view and its storage location. The database is created lazily."""

    spark: SparkSession
    database: str
    name: str
    location: str

    @property
    def identifier(self) -> str:
        """The quoted, database-qualified SQL identifier."""
        return self._identifier_of(self.name)

    def is_registered(self) -> bool:
        """Return whether the relation exists in the session's catalog."""
        return self.spark.catalog.tableExists(self.identifier)

    def define_as(self, query: str) -> None:
        """Create or update the relation as a view of an SQL query."""
        self._create_database()
        # CREATE OR REPLACE would drop the view first, leaving it briefly unavailable.
        self.spark.sql(
            f"{'ALTER' if self.is_registered() else 'CREATE'} VIEW {self.identifier} AS {query}"
        )

    def point_at(
        self,
        schema: StructType,
        partition_by: Sequence[str],
        locations: Mapping[Partition, str],
    ) -> None:
        """Point the relation at the Parquet files in ``locations``. This is a no-op if it is already up to date.

        The catalog needs separate statements to change a table's columns and partitions. The relation is therefore
        a view of one of two external tables: the inactive one is fully built, then a single statement swaps it in.
        """
        digest = hashlib.sha1(
            repr((schema.json(), sorted(locations.values()))).encode()
        ).hexdigest()
        view_ddl = (
            self.spark.sql(f"SHOW CREATE TABLE {self.identifier}").first()[0]
            if self.is_registered()
            else ""
        )
        if digest in view_ddl:
            return
        blue, green = (
            self._identifier_of(self.name + suffix) for suffix in BLUE_GREEN_SUFFIXES
        )
        inactive_table = green if blue in view_ddl else blue
        self._create_database()
        if self.spark.catalog.tableExists(inactive_table):
            self.spark.sql(f"DROP TABLE {inactive_table}")
        layout = (
            f"PARTITIONED BY ({', '.join(map(quote_name, partition_by))})"
            if partition_by
            else ""
        )
        location = quote_sql_string(locations.get((), f"{self.location}/_no_rows"))
        self.spark.sql(
            f"CREATE TABLE {inactive_table} ({schema.toDDL()}) USING parquet {layout} LOCATION {location}"
        )
        if partition_by and locations:
            clauses = (
                _partition_clause(partition_by, values, path)
                for values, path in locations.items()
            )
            self.spark.sql(f"ALTER TABLE {inactive_table} ADD {' '.join(clauses)}")
        self.define_as(f"SELECT * FROM {inactive_table} AS files_{digest}")

    def _identifier_of(self, name: str) -> str:
        return f"{quote_name(self.database)}.{quote_name(name)}"

    def _create_database(self) -> None:
        database = quote_name(self.database)
        location = quote_sql_string(self.location.rpartition("/")[0])
        if not self.spark.catalog.databaseExists(database):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}"
            )


def partition_filter(
    df: DataFrame, columns: Sequence[str], partitions: Collection[Partition]
) -> str:
    """Build an SQL predicate for the rows of ``df`` whose ``columns`` match any of ``partitions``."""
    column_types = dict(df.dtypes)

    def build_predicate(name: str, value: str | None) -> str:
        comparison = (
            "IS NULL"
            if value is None
            else f"= CAST({quote_sql_string(value)} AS {column_types[name]})"
        )
        return f"{quote_name(name)} {comparison}"

    predicates = (
        " AND ".join(map(build_predicate, columns, partition)) or "true"
        for partition in partitions
    )
    return " OR ".join(f"({predicate})" for predicate in predicates) or "false"


def _partition_clause(columns: Sequence[str], values: Partition, location: str) -> str:
    literals = (
        "NULL" if value is None else quote_sql_string(value) for value in values
    )
    assignments = ", ".join(
        f"{quote_name(name)} = {literal}" for name, literal in zip(columns, literals)
    )
    return f"PARTITION ({assignments}) LOCATION {quote_sql_string(location)}"
