"""Incremental loads and upserts.

Plain Parquet tables have no ``MERGE``, so an upsert rewrites each affected partition once and commits
them atomically. A failure before the commit leaves the table and its high-water mark unchanged.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.catalog.relations import Partition
from marketlake.catalog.tables import TableTransaction, Table
from marketlake.functions.arguments import Columns, as_list
from marketlake.functions.names import named
from marketlake.operators.joins import join_null_safe
from marketlake.operators.ranking import deduplicate


def incremental_filter(
    source: DataFrame, target: DataFrame, column: str, date_column: str | None = None
) -> DataFrame:
    """Return source rows strictly newer than the target's maximum ``column``, or all rows if the target is empty.

    Late-arriving rows at or before this high-water mark are skipped. ``date_column`` names a source
    partition column that holds the date of ``column``, which enables partition pruning.
    """
    max_df = target.agg(F.max(named(column)).alias("mark"))
    (max_text,) = max_df.select(F.col("mark").cast("string")).first()
    if max_text is None:
        return source
    high_water_mark = F.lit(max_text).cast(max_df.schema[0].dataType)
    new_rows = source.filter(named(column) > high_water_mark)
    return (
        new_rows.filter(named(date_column) >= high_water_mark.cast("date"))
        if date_column
        else new_rows
    )


def upsert(
    updates: DataFrame,
    target: Table,
    unique_key: str | Sequence[str],
    full_refresh: bool = False,
    prefer: Columns | None = None,
    skip_unchanged: bool = False,
    within: Collection[Partition] | None = None,
    notes: Mapping[str, Any] | None = None,
) -> set[Partition]:
    """Replace existing rows that match an update's key, insert the other updates, and return the changed partitions.

    The key must determine a row's partition, and key matching is null-safe. Keys in ``updates`` must be
    unique unless ``prefer`` gives a sort order. In that case, incoming and existing rows are deduplicated
    together, keeping the first row per key in that order, so arrival order doesn't matter. With ``prefer``,
    callers that know the affected partitions can pass them as ``within`` to avoid an extra scan.

    Updates are cast to the table's schema, which only ``full_refresh`` can change. A full refresh discards
    all existing rows. With ``skip_unchanged``, a partition whose rows are all unchanged keeps its files
    and version. ``notes`` are committed together with the rows.
    The upsert is atomic: if it fails or is interrupted, either all changes are applied or none are.
    """
    keys = as_list(unique_key)
    txn = TableTransaction(target, updates.schema if full_refresh else None)
    if prefer is None:
        changed = _upsert_rows(txn, updates, keys, skip_unchanged)
    else:
        _upsert_by_precedence(txn, updates, keys, prefer, within)
        changed = _find_changed_partitions(txn) if skip_unchanged else set(txn.written)
    if changed or notes or full_refresh or not txn.base.number:
        txn.publish(notes, only=changed)
    else:
        target.attach()
    return changed


def _upsert_rows(
    txn: TableTransaction, updates: DataFrame, keys: list[str], skip_unchanged: bool
) -> set[Partition]:
    """Write the updates first to discover their partitions, then append the unmatched existing rows."""
    target = txn.table
    txn.write(target.clustered(updates))
    changed = _find_changed_partitions(txn) if skip_unchanged else set(txn.written)
    overlapping = changed & txn.base.folders.keys()
    if overlapping:
        updated_keys = txn.read(overlapping).select(*map(named, keys))
        txn.write(
            target.clustered(
                join_null_safe(
                    target.read(overlapping, txn.base), updated_keys, keys, "left_anti"
                )
            )
        )
    return changed


def _upsert_by_precedence(
    txn: TableTransaction,
    updates: DataFrame,
    keys: list[str],
    prefer: Columns,
    within: Collection[Partition] | None,
) -> None:
    target = txn.table
    existing = txn.base.folders.keys()
    overlapping = existing & (
        target.partitions_of(updates)
        if within is None and existing
        else set(within or ())
    )
    if overlapping:
        updates = updates.to(txn.schema).unionByName(target.read(overlapping, txn.base))
    txn.write(
        target.clustered(deduplicate(updates, [named(name) for name in keys], prefer))
    )
    if unexpected := (existing & txn.written.keys()) - overlapping:
        raise ValueError(
            f"the updates reach partitions that they weren't expected in: {sorted(map(str, unexpected))}"
        )


def _find_changed_partitions(txn: TableTransaction) -> set[Partition]:
    """Return the written partitions that contain at least one new or modified row."""
    overlapping = txn.written.keys() & txn.base.folders.keys()
    if not overlapping:
        return set(txn.written)
    changed_rows = join_null_safe(
        txn.read(overlapping),
        txn.table.read(overlapping, txn.base),
        txn.schema.names,
        "left_anti",
    )
    return (txn.written.keys() - overlapping) | txn.table.partitions_of(changed_rows)
