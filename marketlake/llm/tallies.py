"""Compute per-text sums of values from a lookup table that grows with the corpus.

A few hot keys account for most of any text. Their values are broadcast, up to a given limit, and summed
map-side. Only the remaining keys are joined with the table. The limit does not affect the sums, and the
join has no hot keys for the corpus that the table was built from.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.columns import as_id, sort_merge_join, as_text
from marketlake.llm.texts import map_text_batches, split_text_batches
from marketlake.session import freeze

# A task merges its buffered counts at this many rows, and flushes them if at least half as many remain.
KEYS_PER_TASK = 1 << 21
BANDS_PER_DOUBLING = 8


def count_keys(
    docs: DataFrame,
    text_column: str,
    count: Callable[[pa.Array], pa.Table],
    key_type: str,
) -> DataFrame:
    """Apply ``count`` to batches of texts and sum the resulting ``n`` by ``key``, pre-aggregating in each task."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        totals = (
            pa.concat_tables(tables)
            .group_by("key", use_threads=False)
            .aggregate([("n", "sum")])
        )
        return totals.rename_columns({"n_sum": "n"})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []
        for chunk in split_text_batches(batches):
            buffer.append(count(chunk["text"]))
            if sum(map(len, buffer)) >= KEYS_PER_TASK:
                buffer = [merge_counts(buffer)]
                if len(buffer[0]) >= KEYS_PER_TASK // 2:
                    yield from buffer.pop().to_batches(1 << 16)
        if buffer:
            yield from merge_counts(buffer).to_batches(1 << 16)

    counts_df = docs.select(as_text(text_column).alias("text")).mapInArrow(
        count_partition, f"key {key_type}, n long"
    )
    return counts_df.groupBy("key").agg(F.sum("n").alias("n"))


def most_frequent(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the highest ``n``, using a histogram (at most 512 buckets) to avoid a sort."""
    bucket = F.floor(F.log2("n") * BANDS_PER_DOUBLING)
    histogram = sorted(counts_df.groupBy(bucket).count().collect(), reverse=True)
    top_buckets = [
        b
        for (b, _), total in zip(histogram, accumulate(size for _, size in histogram))
        if total <= limit
    ]
    return counts_df.filter(bucket >= top_buckets[-1] if top_buckets else F.lit(False))


def compute_partial_sums(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    sum_batch: Callable[[pa.Array], pa.StructArray],
    schema: str,
) -> DataFrame:
    """Return each row's ``id``, a unique ``row`` id, and the ``schema`` fields ``sum_batch`` computes from its text.

    ``schema`` must include ``rest``, the list of keys that ``sum_batch`` has no value for.
    """
    sums = map_text_batches(sum_batch, schema, as_text(text_column)).alias("sums")
    sums_df = docs.select(as_id(id_column).alias("id"), sums)
    return freeze(
        sums_df.select("id", F.monotonically_increasing_id().alias("row"), "sums.*"),
        "partial_sums",
    )


def explode_unmatched_keys(partial_df: DataFrame) -> DataFrame:
    """Return ``row`` and ``key`` for each occurrence that :func:`compute_partial_sums` had no value for."""
    return partial_df.select("row", F.explode("rest").alias("key"))


def complete_partial_sums(
    partial_df: DataFrame, table: DataFrame, values: Mapping[str, Column]
) -> DataFrame:
    """Add ``values`` from ``table`` to the result of :func:`compute_partial_sums`. A missing ``key`` adds nothing."""
    matched_df = sort_merge_join(explode_unmatched_keys(partial_df), table, "key")
    values_df = matched_df.select(
        "row", *(value.alias(name) for name, value in values.items())
    )
    passthrough = [
        F.max(name).alias(name)
        for name in partial_df.columns
        if name not in ("row", "rest", *values)
    ]
    combined_df = partial_df.drop("rest").unionByName(
        values_df, allowMissingColumns=True
    )
    return (
        combined_df.groupBy("row")
        .agg(*passthrough, *(F.sum(name).alias(name) for name in values))
        .drop("row")
    )
