"""Union tables with different schemas, and discover tables in the catalog by name pattern."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from marketlake.catalog.relations import BLUE_GREEN_SUFFIXES
from marketlake.functions.arguments import ColumnLike, as_column
from marketlake.functions.names import named, quote_name


def union_relations(
    relations: Mapping[str, DataFrame],
    column_override: Mapping[str, str] | None = None,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    source_column_name: str | None = "source_relation",
    where: ColumnLike = None,
) -> DataFrame:
    """Union relations by column name, keeping duplicates and filling missing columns with null.

    Each column takes its position and type from its first occurrence, unless ``column_override``
    sets another type. Names are matched case-insensitively. A leading column records each row's
    source relation, unless ``source_column_name`` is None. ``where`` filters every input and may
    reference columns that aren't in the output.
    """
    if include and exclude:
        raise ValueError("give either include or exclude, not both")
    included = {name.lower() for name in include}
    excluded = {name.lower() for name in exclude}
    type_overrides = {
        name.lower(): data_type for name, data_type in (column_override or {}).items()
    }

    fields: dict[str, StructField] = {}
    for df in relations.values():
        for field in df.schema:
            key = field.name.lower()
            if key not in excluded and (key in included or not included):
                fields.setdefault(key, field)
    if not fields:
        raise ValueError(f"no columns to stack in {list(relations)}")

    def align_schema(relation_name: str, df: DataFrame) -> DataFrame:
        input_cols = {name.lower(): named(name) for name in df.columns}
        aligned_cols = [
            input_cols.get(key, F.lit(None))
            .cast(type_overrides.get(key, field.dataType))
            .alias(field.name)
            for key, field in fields.items()
        ]
        lineage_cols = (
            []
            if source_column_name is None
            else [F.lit(relation_name).alias(source_column_name)]
        )
        return (df if where is None else df.filter(as_column(where))).select(
            *lineage_cols, *aligned_cols
        )

    return union_all(
        [align_schema(relation_name, df) for relation_name, df in relations.items()]
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, keeping duplicates. Pairwise unions keep the query plan shallow."""
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def find_relations(
    spark: SparkSession,
    schema_pattern: str,
    table_pattern: str,
    exclude: str = "",
    database: str | None = None,
) -> dict[str, DataFrame]:
    """Return the tables and views matching case-insensitive ``LIKE`` patterns, keyed by ``schema.name``.

    Names matching ``exclude`` are skipped. ``database`` is the catalog to search, by default the current one.
    """
    catalog = quote_name(database or spark.catalog.currentCatalog())
    schemas_df = (
        spark.sql(f"SHOW SCHEMAS IN {catalog}")
        .toDF("name")
        .filter(F.col("name").ilike(schema_pattern))
    )
    name_col = F.col("tableName")
    # Skip blue/green backing tables, which would duplicate the rows of the published relation.
    is_internal = F.col("isTemporary") | name_col.rlike(
        f"({'|'.join(BLUE_GREEN_SUFFIXES)})$"
    )
    is_match = ~is_internal & name_col.ilike(table_pattern) & ~name_col.ilike(exclude)
    relations = {}
    for (schema,) in sorted(schemas_df.collect()):
        namespace = f"{catalog}.{quote_name(schema)}"
        for (table,) in sorted(
            spark.sql(f"SHOW TABLES IN {namespace}")
            .filter(is_match)
            .select(name_col)
            .collect()
        ):
            relations[f"{schema}.{table}".lower()] = spark.table(
                f"{namespace}.{quote_name(table)}"
            )
    return relations


def union_by_pattern(
    spark: SparkSession,
    schema_pattern: str,
    table_pattern: str,
    exclude: str = "",
    database: str | None = None,
) -> DataFrame:
    """Union the shards matched by :func:`find_relations` into one DataFrame."""
    shards = find_relations(spark, schema_pattern, table_pattern, exclude, database)
    if not shards:
        raise LookupError(f"no table or view matches {schema_pattern}.{table_pattern}")
    return union_relations(shards)


def union_by_prefix(
    spark: SparkSession,
    schema: str,
    prefix: str,
    exclude: str = "",
    database: str | None = None,
) -> DataFrame:
    """Union the tables and views in ``schema`` whose names start with ``prefix``."""
    return union_by_pattern(spark, schema, f"{prefix}%", exclude, database)
