"""Row-level diffs between two table snapshots, for downstream consumers of the earlier one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.catalog.tables import Table
from marketlake.functions.arguments import as_list
from marketlake.functions.names import named
from marketlake.session import unique_name


def row_changes(
    old_df: DataFrame,
    new_df: DataFrame,
    unique_key: str | Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return each changed key with its ``change`` type and its ``old`` and ``new`` values as structs.

    ``change`` is ``added``, ``removed`` or ``revised``. Only ``columns`` are compared, by default all non-key columns.
    Comparisons are null-safe, including on the key, and a column missing from one side is treated as null.
    For duplicate keys, the row with the greatest values is used. Both sides are shuffled once, after partial aggregation.
    """
    keys = as_list(unique_key)
    is_new = unique_name("is_new")
    union_df = old_df.withColumn(is_new, F.lit(False)).unionByName(
        new_df.withColumn(is_new, F.lit(True)), True
    )
    compared_columns = (
        union_df.drop(is_new, *keys).columns if columns is None else columns
    )
    values = F.struct(*map(named, compared_columns))
    paired_df = union_df.groupBy(F.struct(*map(named, keys)).alias("key")).agg(
        F.max(F.when(~F.col(is_new), values)).alias("old"),
        F.max(F.when(F.col(is_new), values)).alias("new"),
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("revised")
    )
    return paired_df.filter("NOT old <=> new").select(
        "key.*", change_type.alias("change"), "old", "new"
    )


def table_changes(
    table: Table,
    unique_key: str | Sequence[str],
    since: int,
    until: int | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the :func:`row_changes` between table versions ``since`` and ``until`` (the latest by default).

    Only partitions written or dropped between the versions are read, so the key must determine a row's partition.
    With ``since=0``, every row is reported as added. The earlier version's files must not have been cleaned up.
    """
    old_version = table.version(since)
    new_version = table.version(until)
    if not new_version.number:
        raise ValueError(f"{table.identifier} has no published version to compare with")
    changed = {
        partition
        for partition, _ in old_version.folders.items() ^ new_version.folders.items()
    }
    new_df = table.read(changed, new_version)
    return row_changes(
        table.read(changed, old_version) if since else new_df.limit(0),
        new_df,
        unique_key,
        columns,
    )
