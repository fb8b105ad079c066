"""The raw landing table: unmodified payloads with their ingestion timestamp and source.

Payloads are stored as JSON text. This preserves each line byte for byte, and loading and parsing text
is faster than building a variant and casting it later, at the cost of larger files.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.catalog.raw_table import LoadTransaction, RawTable
from marketlake.functions.arguments import literal
from marketlake.functions.times import as_datetime, utc_now
from marketlake.operators.payloads import payload_text
from marketlake.session import unique_name

DEFAULT_SOURCE = "marketfeed"


def load_date() -> Column:
    """Return the partition date of a raw row."""
    return F.col("ingestion_timestamp").cast("date")


def read_loads_since(raw_table: RawTable, since: datetime) -> DataFrame:
    """Return raw rows ingested at or after ``since``, without listing loads from earlier dates."""
    return raw_table.read_since(as_datetime(since).date()).filter(
        F.col("ingestion_timestamp") >= literal(since)
    )


def append_raw(
    df: DataFrame,
    table: RawTable,
    source_api: str = DEFAULT_SOURCE,
    now: datetime | None = None,
    load_id: str | None = None,
) -> str:
    """Append each row's ``raw_payload`` in a single load and return the load ID.

    Existing ``ingestion_timestamp``, ``source_api`` and ``source_file`` values are preserved; the
    first two default to the ``now`` and ``source_api`` arguments. The load is atomic and is skipped
    if its ``load_id`` is already in the table, so retries are idempotent.
    """

    def column_or_default(name: str, default: Column) -> Column:
        return (F.coalesce(name, default) if name in df.columns else default).alias(
            name
        )

    raw_df = df.select(
        column_or_default("ingestion_timestamp", literal(now or utc_now())),
        column_or_default("source_api", F.lit(source_api)),
        payload_text(df).alias("raw_payload"),
        column_or_default("source_file", F.lit(None).cast("string")),
    )
    load_id = load_id or unique_name("append")
    with LoadTransaction(table) as transaction:
        if not table.has_load(load_id):
            transaction.write(
                table,
                raw_df.withColumns(
                    {"load_date": load_date(), "load_id": F.lit(load_id)}
                ),
            )
            transaction.commit([load_id])
    return load_id
