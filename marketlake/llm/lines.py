"""Helpers for splitting documents into lines and rebuilding them with selected lines removed."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.columns import as_id, bind_once, as_text, with_lookup_columns


def split_lines(text: Column) -> Column:
    """Split ``text`` on line feeds. An empty string yields a single empty line."""
    return F.split(text, "\n")


def row_key(
    id_column: str, text_column: str, *extra_columns: Column
) -> dict[str, Column]:
    """Build the key that joins a line to its source row. ``version`` disambiguates duplicate and null ids."""
    return {
        "id": as_id(id_column),
        "version": F.xxhash64(as_text(text_column), *extra_columns),
    }


def explode_lines(
    docs: DataFrame, key: Mapping[str, Column], text_column: str, *extra_columns: Column
) -> DataFrame:
    """Return one row per line with the document ``key``, ``extra_columns``, zero-based ``line_no`` and ``line``."""
    key_columns = (value.alias(name) for name, value in key.items())
    keyed = docs.select(
        *key_columns, *extra_columns, as_text(text_column).alias("text")
    )
    return keyed.select(
        "*", F.posexplode(split_lines(F.col("text"))).alias("line_no", "line")
    ).drop("text")


def remove_lines(
    docs: DataFrame,
    lines_to_remove: DataFrame,
    key: Mapping[str, Column],
    text_column: str,
    build_metrics: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Remove the lines matching ``lines_to_remove`` on ``key`` and ``line_no``. Unmatched texts are unchanged.

    ``build_metrics`` receives a row's removed lines as an array of structs with the non-key columns of
    ``lines_to_remove``, and returns the columns to add. These are evaluated against the original text.
    """
    value_columns = [name for name in lines_to_remove.columns if name not in key]
    removals = lines_to_remove.groupBy(*key).agg(
        F.collect_set(F.struct(*value_columns)).alias("lines")
    )

    def build_columns(match: Column) -> dict[str, Column]:
        def rebuild(lines: Column) -> Column:
            kept_line_nos = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), match["lines"]["line_no"]
            )
            return F.array_join(
                F.transform(kept_line_nos, lambda line_no: F.get(lines, line_no)), "\n"
            )

        text = F.when(match.isNull(), F.col(text_column)).otherwise(
            bind_once(split_lines(as_text(text_column)), rebuild)
        )
        return {
            **build_metrics(F.coalesce(match["lines"], F.array())),
            text_column: text,
        }

    return with_lookup_columns(docs, removals, key, build_columns)
