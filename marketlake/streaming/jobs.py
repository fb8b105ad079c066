"""Streaming jobs for the raw table, staging, marts and row-level checks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketlake.catalog.raw_table import RawTable
from marketlake.catalog.tables import Table
from marketlake.catalog.warehouse import Warehouse
from marketlake.functions.arguments import Columns
from marketlake.operators.incremental import upsert
from marketlake.plans.marts import publish_dominance, publish_marts
from marketlake.plans.staging import (
    SURROGATE_KEY,
    DEDUP_ORDER,
    Quarantine,
    to_staging_rows,
    create_staging_table,
    merge_new_loads,
    parse_quotes,
)
from marketlake.quality.suite import Check, row_check_counts
from marketlake.sources.archive import FileTimestampFn, require_archive_outside_stage
from marketlake.sources.raw import DEFAULT_SOURCE, load_date
from marketlake.sources.stage import load_new_files


def ingest_new_files(
    stage: str,
    raw_table: RawTable,
    checkpoint: str,
    source_api: str = DEFAULT_SOURCE,
    every: str | None = None,
    archive: str | None = None,
    after_load: Callable[[], object] | None = None,
    clock: FileTimestampFn | None = None,
) -> StreamingQuery:
    """Append each newly staged file to the raw table exactly once, skipping malformed lines and corrupt files.

    If ``archive`` (a directory on the same file system) is set, each micro-batch claims, loads and archives the
    available files. Every file is treated as new, so producers may reuse file names. Otherwise files stay in
    place and are reloaded whenever their size or modification time changes. In both modes each file gets a row
    in the load log. ``after_load`` is called at the end of each micro-batch. ``clock``, such as
    ``time_of_change``, assigns each file's ingestion timestamp; the default is the micro-batch start time.

    Progress is tracked in the claims and the raw table's commit log, so memory use and checkpoint size stay
    bounded. Spark's file source isn't used because it tracks every path indefinitely and ignores reused paths.
    """
    if archive:
        require_archive_outside_stage(raw_table.spark, archive, stage)

    def ingest_batch(*_: object) -> None:
        load_new_files(
            stage,
            raw_table,
            source_api,
            archive=archive,
            skip_repeats=False,
            clock=clock,
        )
        if after_load:
            after_load()

    trigger_stream = raw_table.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return _start_query(trigger_stream, ingest_batch, checkpoint, every)


def stream_stage_to_marts(
    stage: str,
    warehouse: Warehouse,
    checkpoint: str,
    archive: str | None = None,
    every: str | None = None,
    max_bad_share: float = 0,
) -> StreamingQuery:
    """Incrementally update the raw table, staging and all marts from staged files, which may arrive out of order.

    Loaded files move to ``archive``, which defaults to a warehouse directory. Each batch refreshes only the dates
    it affects. Cast failures stop the stream unless they affect at most ``max_bad_share`` of a batch's raw rows,
    in which case those rows are quarantined in ``audit.staging_quarantine``.
    """
    quarantine = Quarantine.of(warehouse, max_bad_share)
    if not warehouse.raw.settle():
        # Create empty tables so readers can query them before the first file arrives.
        create_staging_table(warehouse.staging)
        publish_marts(warehouse)

    def refresh_downstream() -> None:
        if warehouse.raw.settle():
            merge_new_loads(warehouse.raw, warehouse.staging, quarantine=quarantine)
            publish_marts(warehouse)

    archive = archive or warehouse.folder("archive")
    return ingest_new_files(
        stage,
        warehouse.raw,
        checkpoint,
        every=every,
        archive=archive,
        after_load=refresh_downstream,
    )


def stream_staging_upsert(
    raw_stream: DataFrame, staging: Table, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the top-ranked quote per asset and day into staging, regardless of arrival order.

    The target table holds the state, so no watermark is needed and no row is dropped for being late.
    """
    create_staging_table(staging)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        # Derive the partitions from ingestion timestamps alone so payloads are parsed only once.
        dates = staging.partitions_of(
            batch_df.select(load_date().alias("ingestion_date"))
        )
        upsert(
            to_staging_rows(parse_quotes(batch_df)),
            staging,
            SURROGATE_KEY,
            prefer=DEDUP_ORDER,
            within=dates,
        )

    return _start_query(raw_stream, upsert_batch, checkpoint, every)


def stream_market_dominance(
    snapshots: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update staging and the dominance mart from typed snapshots.

    A single snapshot changes every market share for its date, so each batch recomputes just the affected dates.
    """
    create_staging_table(warehouse.staging)

    def refresh_dominance(batch_df: DataFrame, _: int) -> None:
        publish_dominance(
            warehouse,
            upsert(batch_df, warehouse.staging, SURROGATE_KEY, prefer=DEDUP_ORDER),
        )

    return _start_query(
        to_staging_rows(snapshots), refresh_dominance, checkpoint, every
    )


def stream_row_checks(
    rows: DataFrame,
    checks: Sequence[Check],
    by: Columns,
    results_table: Table,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain running counts of checked and failing rows per group and check in ``results_table``.

    The state holds one row of counters per group, so ``by`` should have low cardinality, such as a date.
    """
    counts_df = row_check_counts(rows, checks, by)
    results_table.create(counts_df.schema)
    return _start_query(
        counts_df,
        lambda batch_df, _: results_table.replace(batch_df),
        checkpoint,
        every,
        "complete",
    )


def _start_query(
    rows: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    writer = (
        rows.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
