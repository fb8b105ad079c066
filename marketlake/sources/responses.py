"""Load API responses into the raw table exactly once, even across reruns."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.catalog import files
from marketlake.catalog.raw_table import LoadTable
from marketlake.catalog.tables import materialize_table
from marketlake.catalog.warehouse import Warehouse
from marketlake.functions.times import utc_now
from marketlake.operators.joins import join_null_safe
from marketlake.session import run_concurrently, create_small_df
from marketlake.sources.api import (
    PAGE_KEY,
    RESPONSE_COLUMNS,
    failed_responses,
    with_records,
)
from marketlake.sources.archive import OUTCOMES, Claim, read_outcomes
from marketlake.sources.batches import load_batch
from marketlake.sources.lines import STAGED_AT, staged_at_folder
from marketlake.sources.raw import DEFAULT_SOURCE

log = logging.getLogger(__name__)

RESPONSE_KEY = ["response_id", *PAGE_KEY]
MISSING_PAGES = "missing_pages"
MISSING_PAGES_SCHEMA = "run_at timestamp_ntz, page_no bigint, failed_attempts bigint"


def load_responses(
    responses: DataFrame,
    warehouse: Warehouse,
    source_api: str = DEFAULT_SOURCE,
    archive: str | None = None,
) -> DataFrame:
    """Append records from successful responses that are not yet loaded, and return the failed responses.

    Records are written to the warehouse stage as compressed JSON Lines and then moved to ``archive``,
    which defaults to a warehouse directory. They are committed atomically with their entries in the
    response log. Files left in the stage by an interrupted call are loaded first.

    Failed responses are saved to ``audit.failed_responses``. Their pages are added to :func:`missing_pages`
    unless another response, from this call or an earlier one, has supplied them.
    """
    spark, raw_table = warehouse.spark, warehouse.raw
    stage = warehouse.folder("stage")
    archive = archive or warehouse.folder("archive")
    resume_interrupted_loads(warehouse, archive)

    logged_responses = _read_logged_responses(responses, raw_table.response_log)
    claim = Claim(spark, stage, source_api, utc_now())
    is_staged = _stage_responses(
        join_null_safe(
            responses.select(*RESPONSE_COLUMNS),
            logged_responses,
            RESPONSE_KEY,
            "left_anti",
        ),
        claim,
    )
    outcomes = read_outcomes(spark, [claim.root] if is_staged else [])
    failures_table = warehouse.table("audit", "failed_responses")
    audit_tasks = [
        lambda: failures_table.replace(
            failures_table.clustered(failed_responses(outcomes))
        ),
        partial(_update_missing_pages, outcomes, logged_responses, warehouse),
    ]
    run_concurrently(
        spark,
        (
            [lambda: load_batch(claim.batch(), raw_table), *audit_tasks]
            if is_staged
            else audit_tasks
        ),
    )
    if is_staged:
        claim.shelve(archive)
    return failures_table.read()


def resume_interrupted_loads(warehouse: Warehouse, archive: str | None = None) -> None:
    """Load, audit and archive files left in the warehouse stage by interrupted :func:`load_responses` calls."""
    spark, raw_table = warehouse.spark, warehouse.raw
    raw_table.settle()
    for claim in Claim.waiting(spark, warehouse.folder("stage")):
        if not raw_table.has_load(claim.load_id):
            load_batch(claim.batch(), raw_table)
        if files.exists(spark, f"{claim.root}/{OUTCOMES}"):
            outcomes = read_outcomes(spark, [claim.root])
            _update_missing_pages(
                outcomes,
                _read_logged_responses(outcomes, raw_table.response_log),
                warehouse,
            )
        claim.shelve(archive or warehouse.folder("archive"))


def find_pending_pages(pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the ``(run_at, page_no)`` rows that have no loaded response."""
    return join_null_safe(
        pages,
        _read_logged_responses(pages, warehouse.raw.response_log),
        PAGE_KEY,
        "left_anti",
    )


def missing_pages(warehouse: Warehouse) -> DataFrame:
    """Return pages that were requested but not received, across all runs. Totals for their dates are understated.

    A page stays in ``audit.missing_pages`` until a response supplies it. ``failed_attempts`` is the count
    from the most recent load in which the page failed.
    """
    table = warehouse.table("audit", MISSING_PAGES)
    version = table.version()
    return (
        table.read(version=version)
        if version.number
        else create_small_df(warehouse.spark, [], MISSING_PAGES_SCHEMA)
    )


def _read_logged_responses(responses: DataFrame, response_log: LoadTable) -> DataFrame:
    """Read the response log for the dates in ``responses``, without listing other partitions."""
    run_dates = (
        responses.select(F.col("run_at").cast("date")).distinct().collect()
        if response_log.days()
        else []
    )
    return response_log.read([run_date for (run_date,) in run_dates]).select(
        *RESPONSE_KEY, "n_records"
    )


def _stage_responses(responses: DataFrame, claim: Claim) -> bool:
    """Write records and outcomes to the claim directory in one pass, and return whether there were any responses."""
    spark, is_record = claim.spark, F.col("place") > 0
    metadata_columns = [
        "response_id",
        F.col("run_at").cast("string").alias("run_at"),
        "page_no",
        "http_status",
    ]
    outcome = F.to_json(
        F.struct(*metadata_columns, F.array_size("records").alias("n_records"))
    )
    lines = F.posexplode(
        F.array_prepend(F.coalesce("records", F.array()), outcome)
    ).alias("place", "line")
    part = F.when(is_record, "records").otherwise("outcomes").alias("part")
    staged_at = (
        F.when(is_record, staged_at_folder("run_at")).otherwise("any").alias(STAGED_AT)
    )
    output_df = (
        with_records(responses).select("run_at", lines).select(part, staged_at, "line")
    )
    with files.TempDirectory(spark, claim.stage, "_responses") as temp_dir:
        output_df.write.mode("append").partitionBy("part", STAGED_AT).text(
            temp_dir.path, compression="gzip"
        )
        if not files.exists(spark, f"{temp_dir.path}/part=outcomes"):
            return False
        files.move(
            spark, f"{temp_dir.path}/part=outcomes", f"{temp_dir.path}/{OUTCOMES}"
        )
        files.move(spark, temp_dir.path, claim.root)
    return True


def _update_missing_pages(
    outcomes: DataFrame, known: DataFrame, warehouse: Warehouse
) -> None:
    """Add a load's missing pages to the audit table and remove the pages it supplied. This is idempotent."""
    table = warehouse.table("audit", MISSING_PAGES)
    attempts = (
        outcomes.select(*known.columns).union(known).withColumn("attempts", F.lit(1))
    )
    by_page = attempts.unionByName(
        missing_pages(warehouse), allowMissingColumns=True
    ).groupBy(*PAGE_KEY)
    failed_attempts = F.coalesce(F.sum("attempts"), F.max("failed_attempts"))
    counts_df = by_page.agg(
        failed_attempts.alias("failed_attempts"), F.count("n_records").alias("answers")
    )
    missing_df = materialize_table(
        counts_df.filter("answers = 0").drop("answers"), table
    )
    if missing_count := join_null_safe(
        missing_df, outcomes, PAGE_KEY, "left_semi"
    ).count():
        log.warning(
            "going on without %d page(s), which %s lists",
            missing_count,
            table.identifier,
        )
