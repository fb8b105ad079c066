"""Streaming jobs that maintain the same tables as the batch pipeline.

Each job starts and returns a Structured Streaming query. By default the query processes all available
data and stops; with a trigger interval in ``every``, such as ``"1 minute"``, it keeps running. A query
restarted with the same checkpoint resumes from it, and replaying a batch after a crash is idempotent.
"""

from marketlake.streaming.jobs import (
    ingest_new_files,
    stream_market_dominance,
    stream_row_checks,
    stream_stage_to_marts,
    stream_staging_upsert,
)

__all__ = [
    "ingest_new_files",
    "stream_market_dominance",
    "stream_row_checks",
    "stream_stage_to_marts",
    "stream_staging_upsert",
]
