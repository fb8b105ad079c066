"""Build the staging table: the latest typed quote per asset and ingestion date, with a surrogate key."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.catalog.raw_table import RawTable
from marketlake.catalog.relations import Partition
from marketlake.catalog.tables import TableTransaction, Table
from marketlake.catalog.warehouse import Warehouse
from marketlake.functions.keys import generate_surrogate_key
from marketlake.operators.incremental import incremental_filter, upsert
from marketlake.operators.payloads import BAD_KEYS, JsonField, flatten_payload
from marketlake.operators.ranking import deduplicate

log = logging.getLogger(__name__)

# Maps each market payload key to its target column and data type.
MARKET_FIELDS = (
    JsonField("id", "coin_id", "string"),
    JsonField("symbol", "symbol", "string"),
    JsonField("name", "coin_name", "string"),
    JsonField("current_price", "current_price_usd", "double"),
    JsonField("high_24h", "high_24h_usd", "double"),
    JsonField("low_24h", "low_24h_usd", "double"),
    JsonField("price_change_24h", "price_change_24h_usd", "double"),
    JsonField("price_change_percentage_24h", "price_change_pct_24h", "double"),
    JsonField("market_cap", "market_cap_usd", "double"),
    JsonField("market_cap_rank", "market_cap_rank", "bigint"),
    JsonField("total_volume", "total_volume_usd", "double"),
    JsonField("circulating_supply", "circulating_supply", "double"),
    JsonField("total_supply", "total_supply", "double"),
    JsonField("max_supply", "max_supply", "double"),
    JsonField("ath", "ath_usd", "double"),
    JsonField("ath_change_percentage", "ath_change_pct", "double"),
    JsonField("ath_date", "ath_date", "timestamp_ntz"),
    JsonField("atl", "atl_usd", "double"),
    JsonField("atl_change_percentage", "atl_change_pct", "double"),
    JsonField("atl_date", "atl_date", "timestamp_ntz"),
    JsonField("last_updated", "coin_last_updated_at", "timestamp_ntz"),
)
QUOTE_COLUMNS = [
    *(field.column for field in MARKET_FIELDS),
    "ingestion_timestamp",
    "ingestion_date",
]
NATURAL_KEY = ["coin_id", "ingestion_date"]
SURROGATE_KEY = "surrogate_key"
# Staging metadata key that stores the last consumed offset in the raw table's ledger.
LOADS_CONSUMED_KEY = "loads_consumed"

# Deduplication keeps the first quote per asset and date, ordered by these columns descending, nulls last.
# The trailing columns are only tiebreakers that make reruns deterministic.
_RECENCY_COLUMNS = ["ingestion_timestamp", "coin_last_updated_at"]
PRECEDENCE_COLUMNS = [
    *_RECENCY_COLUMNS,
    *(name for name in QUOTE_COLUMNS if name not in (*NATURAL_KEY, *_RECENCY_COLUMNS)),
]
DEDUP_ORDER = [f"{name} desc nulls last" for name in PRECEDENCE_COLUMNS]


def parse_quotes(raw_df: DataFrame, strict: bool = True) -> DataFrame:
    """Parse payloads that have an ``id`` into typed columns and derive ``ingestion_date`` from the load time."""
    quotes_df = flatten_payload(raw_df, MARKET_FIELDS, strict=strict, required_key="id")
    return quotes_df.withColumn(
        "ingestion_date", F.col("ingestion_timestamp").cast("date")
    )


def to_staging_rows(quotes_df: DataFrame) -> DataFrame:
    """Select the 24 staging columns, starting with a surrogate key hashed from asset and date."""
    return quotes_df.select(
        generate_surrogate_key(NATURAL_KEY).alias(SURROGATE_KEY), *QUOTE_COLUMNS
    )


def deduplicate_quotes(quotes_df: DataFrame) -> DataFrame:
    """Return the latest quote for each asset and date, in the staging schema."""
    return to_staging_rows(
        deduplicate(quotes_df.select(*QUOTE_COLUMNS), NATURAL_KEY, DEDUP_ORDER)
    )


def stg_crypto_market(raw_df: DataFrame) -> DataFrame:
    """Build the staging model from raw rows. Any cast error fails the job."""
    return deduplicate_quotes(parse_quotes(raw_df))


@dataclass(frozen=True)
class Quarantine:
    """Lets a merge tolerate cast errors in up to ``max_share`` of its raw rows.

    The raw table is append-only, so a single invalid value would otherwise fail every later merge. Invalid rows
    are written to ``table`` with their ``bad_keys``. It is partitioned by load, so reruns create no duplicates.
    """

    table: Table
    max_share: float

    def __post_init__(self) -> None:
        if not 0 <= self.max_share <= 1 or self.table.partition_by != ("load_id",):
            raise ValueError(
                "a quarantine needs a share from 0 to 1, and a table that is partitioned by load_id"
            )

    @classmethod
    def of(cls, warehouse: Warehouse, max_share: float) -> Quarantine | None:
        """Return a quarantine backed by ``audit.staging_quarantine``, or ``None`` if ``max_share`` is 0."""
        return (
            cls(warehouse.table("audit", "staging_quarantine"), max_share)
            if max_share
            else None
        )

    def sift(self, rows: DataFrame, start_over: bool = False) -> DataFrame:
        """Return the valid rows from :func:`parse_quotes`. Invalid rows are written first, even above ``max_share``."""
        quotes_df = parse_quotes(rows, strict=False)
        is_valid = F.col(BAD_KEYS) == ""
        invalid_df = quotes_df.filter(~is_valid).select(*rows.columns, BAD_KEYS)
        txn = TableTransaction(
            self.table, invalid_df.schema if start_over else None
        ).write(self.table.clustered(invalid_df))
        if txn.written or start_over or not txn.base.number:
            txn.publish()
        if txn.written:
            invalid_count = txn.read().count()
            total_count = rows.count()
            message = f"{invalid_count} of {total_count} raw rows have a value that doesn't convert; see {self.table.identifier}"
            if invalid_count / total_count > self.max_share:
                raise ValueError(message)
            log.warning("%s", message)
        return quotes_df.filter(is_valid)


def create_staging_table(staging: Table) -> None:
    """Create the staging table if it does not exist."""
    fields_ddl = ", ".join(
        f"{field.column} {field.data_type}" for field in MARKET_FIELDS
    )
    staging.create(
        f"{SURROGATE_KEY} string, {fields_ddl}, ingestion_timestamp timestamp_ntz, ingestion_date date"
    )


def update_staging(
    raw: RawTable | DataFrame, staging: Table, full_refresh: bool = False
) -> set[Partition]:
    """Upsert raw rows loaded after the staging watermark and return the date partitions written.

    Late-arriving rows, loaded at or before the watermark, are only included with ``full_refresh``,
    which rebuilds the table from all of ``raw``. :func:`merge_new_loads` also handles them.
    """
    if full_refresh:
        raw = raw.read() if isinstance(raw, RawTable) else raw
    else:
        raw = _read_after_watermark(raw, staging)
    return upsert(stg_crypto_market(raw), staging, SURROGATE_KEY, full_refresh)


def merge_new_loads(
    raw: RawTable,
    staging: Table,
    full_refresh: bool = False,
    late_rows: bool = True,
    quarantine: Quarantine | None = None,
) -> set[Partition]:
    """Merge unconsumed loads into staging and return the date partitions written.

    Loads are consumed in completion order, regardless of row timestamps. Retried pages and late-arriving
    files are therefore merged, with ``DEDUP_ORDER`` resolving conflicts between new and existing quotes.
    The ledger offset is committed atomically with the data, so an interrupted run cannot skip a load.

    With ``late_rows=False``, rows at or before the staging watermark are permanently skipped. ``full_refresh``
    rebuilds the table from all loads. A cast error fails the merge unless the row is sent to ``quarantine``.
    A linked raw table has no loads, so it falls back to the watermark and does not use the quarantine.
    """
    latest_offset = raw.settle()
    if not latest_offset:
        return update_staging(raw, staging, full_refresh)
    metadata = {LOADS_CONSUMED_KEY: _get_ledger_offset(raw, latest_offset)}
    consumed_offset = 0 if full_refresh else count_consumed_loads(raw, staging)
    if consumed_offset == latest_offset:
        return set()
    partition_dirs = (
        [f"{raw.date_column}={day}" for day in raw.days()]
        if not consumed_offset
        else None
    )
    input_dirs = partition_dirs or raw.folders_of(
        range(consumed_offset + 1, latest_offset + 1)
    )
    raw_df = raw.scan(input_dirs)
    if not (late_rows or full_refresh):
        raw_df = _read_after_watermark(raw_df, staging)
    quotes_df = (
        quarantine.sift(raw_df, start_over=full_refresh)
        if quarantine
        else parse_quotes(raw_df)
    )
    if full_refresh or not late_rows:
        return upsert(
            deduplicate_quotes(quotes_df),
            staging,
            SURROGATE_KEY,
            full_refresh,
            notes=metadata,
        )
    dates = {(input_dir.split("/")[0].partition("=")[2],) for input_dir in input_dirs}
    return upsert(
        to_staging_rows(quotes_df),
        staging,
        SURROGATE_KEY,
        prefer=DEDUP_ORDER,
        within=dates,
        notes=metadata,
    )


def count_consumed_loads(raw: RawTable, staging: Table) -> int:
    """Return the number of ledger entries staging has consumed, or 0 if it was built from another raw table."""
    offset = staging.version().notes.get(LOADS_CONSUMED_KEY)
    is_valid = (
        offset
        and offset[0] <= raw.ledger.last_number()
        and offset == _get_ledger_offset(raw, offset[0])
    )
    return offset[0] if is_valid else 0


def import_history(history_df: DataFrame, staging: Table) -> set[Partition]:
    """Add surrogate keys to external typed snapshots (one per asset and date) and upsert them."""
    return upsert(to_staging_rows(history_df), staging, SURROGATE_KEY)


def backfill_staging(
    raw_df: DataFrame, staging: Table, quarantine: Table
) -> set[Partition]:
    """Upsert archived payloads regardless of age and return the date partitions written.

    Unchanged partitions are not rewritten. Archives contain values that cannot be cast. Those rows are
    excluded from the upsert and written to ``quarantine`` with their payloads and ``bad_keys``,
    overwriting the rows from the previous backfill.
    """
    quotes_df = parse_quotes(raw_df, strict=False)
    is_valid = F.col(BAD_KEYS) == ""
    quarantine.replace(quotes_df.filter(~is_valid).select(*raw_df.columns, BAD_KEYS))
    return upsert(
        deduplicate_quotes(quotes_df.filter(is_valid)),
        staging,
        SURROGATE_KEY,
        skip_unchanged=True,
    )


def _get_ledger_offset(raw: RawTable, number: int) -> list:
    """Return a ledger entry's number and unique name. The name distinguishes a rebuilt raw table from the old one."""
    return [number, raw.ledger.entry(number)["pending"]]


def _read_after_watermark(raw: RawTable | DataFrame, staging: Table) -> DataFrame:
    """Read raw rows after the watermark. It is in staging's latest partition, so both scans prune earlier dates."""
    latest_date = max((day for (day,) in staging.partitions() if day), default=None)
    if isinstance(raw, RawTable):
        raw = raw.read_since(
            date.fromisoformat(latest_date) if latest_date else date.min
        )
    if not latest_date:
        return raw
    date_column = "load_date" if "load_date" in raw.columns else None
    return incremental_filter(
        raw, staging.read({(latest_date,)}), "ingestion_timestamp", date_column
    )
