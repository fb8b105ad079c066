"""Pivot and unpivot operators for converting between long and wide formats."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.arguments import (
    ColumnLike,
    Columns,
    as_column,
    as_columns,
    literal,
)
from marketlake.functions.names import named, slug, slugify, exclude_names

COMPARISONS: dict[str, Callable[[Column, Column], Column]] = {
    "=": operator.eq,
    "!=": operator.ne,
    "<>": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "<=>": F.equal_null,
    "like": F.like,
    "ilike": F.ilike,
    "rlike": F.rlike,
    "not like": lambda text, pattern: ~F.like(text, pattern),
    "not ilike": lambda text, pattern: ~F.ilike(text, pattern),
}
DISTINCT_AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "count": F.count_distinct,
    "sum": F.sum_distinct,
    "avg": lambda value: F.try_divide(F.sum_distinct(value), F.count_distinct(value)),
    "min": F.min,
    "max": F.max,
}


def pivot(
    column: ColumnLike,
    values: Iterable[object],
    alias: bool = True,
    agg: str = "sum",
    cmp: str = "=",
    prefix: str = "",
    suffix: str = "",
    then_value: ColumnLike = 1,
    else_value: ColumnLike = 0,
    quote_identifiers: bool = True,
    distinct: bool = False,
) -> list[Column]:
    """Build one conditional aggregate per value, for use in ``groupBy(...).agg(*...)``.

    Each expression aggregates ``then_value`` where ``column <cmp> value`` is true and ``else_value``
    otherwise. Unlike ``GroupedData.pivot``, the comparison can be a pattern match or an inequality,
    and a row may contribute to several columns. Output columns are named ``prefix + value + suffix``,
    slugified if ``quote_identifiers=False``.
    """
    if cmp.lower() not in COMPARISONS:
        raise ValueError(f"cmp must be one of {list(COMPARISONS)}, got {cmp!r}")
    if distinct and agg.lower() not in DISTINCT_AGGREGATES:
        raise ValueError(
            f"a distinct aggregate must be one of {list(DISTINCT_AGGREGATES)}, got {agg!r}"
        )
    agg_exprs = []
    for value in values:
        condition = COMPARISONS[cmp.lower()](as_column(column), literal(value))
        case_expr = F.when(condition, as_column(then_value)).otherwise(
            as_column(else_value)
        )
        agg_expr = (
            DISTINCT_AGGREGATES[agg.lower()](case_expr)
            if distinct
            else F.call_function(agg, case_expr)
        )
        name = f"{prefix}{value}{suffix}"
        agg_exprs.append(
            agg_expr.alias(name if quote_identifiers else slugify(name))
            if alias
            else agg_expr
        )
    return agg_exprs


def pivot_discovered(
    df: DataFrame,
    group_by: Columns,
    column: str,
    value: ColumnLike,
    prefix: str = "",
    values_from: DataFrame | None = None,
) -> DataFrame:
    """Pivot on the distinct strings in ``column``, summing ``value`` per group and filling empty cells with 0.

    Output column names are the slugified ``prefix`` plus pivot value; values with the same slug share a column.
    If ``values_from`` is given (a dimension table, for example), the pivot values come from its ``column``
    instead. Raises ``ValueError`` if the number of pivot columns would exceed ``spark.sql.pivotMaxValues``.
    """
    label = slug(F.concat(F.lit(prefix), named(column))).alias("_label")
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    source_df = df if values_from is None else values_from
    label_rows = (
        source_df.select(named(column))
        .distinct()
        .select(label)
        .dropna()
        .distinct()
        .take(max_values + 1)
    )
    if len(label_rows) > max_values:
        raise ValueError(f"{column} would give more than {max_values} columns")
    labels = sorted(row[0] for row in label_rows)

    # Pre-aggregate by pivot value so that slugs are computed and compared once per group, not once per row.
    sums_df = df.groupBy(*as_columns(group_by), named(column)).agg(
        F.sum(as_column(value)).alias("_sum")
    )
    group_cols = [named(name) for name in sums_df.columns[:-2]]
    if not labels:
        return sums_df.select(*group_cols).distinct()
    agg_exprs = pivot("_label", labels, then_value="coalesce(_sum, 0)")
    return (
        sums_df.select(*group_cols, label, "_sum").groupBy(*group_cols).agg(*agg_exprs)
    )


def unpivot(
    df: DataFrame,
    cast_to: str = "string",
    exclude: Sequence[str] | None = None,
    remove: Sequence[str] | None = None,
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and value column in a single scan, preserving null values.

    ``exclude`` lists the identifier columns to pass through and ``remove`` the columns to drop;
    both are case-insensitive. All other columns are cast to ``cast_to`` and unpivoted.
    """
    id_names = list(exclude or ())
    unpivot_names = exclude_names(df.columns, [*id_names, *(remove or ())])
    if not unpivot_names:
        null_cols = [
            F.lit(None).cast("string").alias(field_name),
            F.lit(None).cast(cast_to).alias(value_name),
        ]
        return df.select(*map(named, id_names), *null_cols).limit(0)
    value_cols = [named(name).cast(cast_to).alias(name) for name in unpivot_names]
    return df.unpivot(
        [named(name) for name in id_names], value_cols, field_name, value_name
    )
