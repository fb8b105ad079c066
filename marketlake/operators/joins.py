"""Helpers for null-safe joins and for avoiding skew when joining a table to its own aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from marketlake.functions.names import named
from marketlake.session import freeze


def as_lookup(aggregate_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prepare an aggregate with one row per ``keys`` to be joined back to its source rows.

    An aggregate keyed only by date has low cardinality, so it is broadcast. Any other aggregate is
    materialized first so that Spark knows its actual size and broadcasts it only if it is small.
    Otherwise Spark can apply skew join optimization, which it can't while one side is still an aggregate.
    """
    key_types = [
        field.dataType for field in aggregate_df.select(*map(named, keys)).schema
    ]
    if key_types == [DateType()]:
        return F.broadcast(aggregate_df)
    return freeze(aggregate_df, "lookup")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{position}" for position, key in enumerate(keys)}
    conditions = [
        named(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
