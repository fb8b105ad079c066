"""Projections derived from a DataFrame's schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlake.functions.arguments import ColumnLike, as_column
from marketlake.functions.names import named, quote_name, exclude_names


def get_filtered_columns(df: DataFrame, except_: Iterable[str] = ()) -> list[str]:
    """Return the column names in order, excluding ``except_`` (case-insensitive). Unknown names are ignored."""
    return exclude_names(df.columns, except_)


def star(
    df: DataFrame,
    relation_alias: str | None = None,
    except_: Iterable[str] = (),
    prefix: str = "",
    suffix: str = "",
) -> list[Column]:
    """Return all columns not in ``except_``, aliased with a prefix and suffix, for ``select`` or ``groupBy``.

    ``relation_alias`` qualifies the columns, for use after a join in which ``df`` has that alias.
    """
    qualifier = f"{quote_name(relation_alias)}." if relation_alias else ""
    return [
        F.col(qualifier + quote_name(name)).alias(f"{prefix}{name}{suffix}")
        for name in get_filtered_columns(df, except_)
    ]


def nullcheck(df: DataFrame, columns: Iterable[str] | None = None) -> list[Column]:
    """Return ``columns`` (all by default) with empty strings replaced by null. Whitespace is not trimmed."""
    fields = df.schema if columns is None else df.select(*map(named, columns)).schema
    return [
        (
            F.nullif(named(field.name), F.lit("")).alias(field.name)
            if isinstance(field.dataType, StringType)
            else named(field.name)
        )
        for field in fields
    ]


def nullcheck_table(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Apply the :func:`nullcheck` projection to ``df``."""
    return df.select(nullcheck(df, columns))


def filter_not_null(df: DataFrame, column: ColumnLike) -> DataFrame:
    """Return the rows where ``column`` is not null. Unlike ``dropna``, this keeps NaN."""
    return df.filter(as_column(column).isNotNull())
