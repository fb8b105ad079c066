"""Column expressions and join helpers shared across operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators.joins import join_null_safe
from marketlake.session import unique_name

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def as_text(column: str) -> Column:
    """Cast a column to string, mapping null to the empty string and invalid UTF-8 to replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def as_id(column: str) -> Column:
    """Cast an id column to long."""
    return F.col(column).cast("long")


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it inside a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def with_derived_columns(
    df: DataFrame,
    expr: Column,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add the columns that ``derive_columns`` builds from a single expensive expression."""
    temp_column = unique_name("record")
    return (
        df.withColumn(temp_column, expr)
        .withColumns(dict(derive_columns(F.col(temp_column))))
        .drop(temp_column)
    )


def sort_merge_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join, for a ``right`` side that grows with the corpus and should never be broadcast.

    The null-safe key comparison also gives each side its own shuffle, even if it was just grouped by ``key``.
    Adaptive query execution needs those shuffles to split a skewed key in ``left`` across tasks.
    """
    return join_null_safe(left, right.hint("merge"), [key], how)


def with_lookup_columns(
    df: DataFrame,
    lookup: DataFrame,
    keys: Mapping[str, Column],
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join ``lookup`` and add the columns that ``derive_columns`` builds from each row's match.

    ``keys`` maps the join keys of ``lookup`` to expressions over ``df``. ``lookup`` must be unique on those keys.
    Null keys match each other. ``derive_columns`` receives the matched row as a struct, or null if there is none.
    Uses the same join strategy as ``sort_merge_join``.
    """
    match_column = unique_name("match")
    key_aliases = {key: unique_name(key) for key in keys}
    left = df.withColumns({key_aliases[key]: expr for key, expr in keys.items()})
    right = lookup.select(F.struct(*lookup.columns).alias(match_column)).hint("merge")
    joined = left.join(
        right,
        [F.col(key_aliases[key]).eqNullSafe(F.col(match_column)[key]) for key in keys],
        "left",
    )
    return joined.withColumns(dict(derive_columns(F.col(match_column)))).drop(
        match_column, *key_aliases.values()
    )
