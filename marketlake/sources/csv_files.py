"""Load manually maintained CSV files as typed tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from marketlake.catalog.tables import Table, materialize_table
from marketlake.functions.names import exclude_names

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
    "enforceSchema": False,
    "recursiveFileLookup": True,
}


def load_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str] | None = None,
    expected_schema: StructType | str | None = None,
) -> DataFrame:
    """Read CSV files with headers under ``path``, inferring column types unless overridden by ``column_types``.

    Overrides apply at parse time, so a code read as ``string`` keeps its leading zeros.
    Empty fields are null. The read fails on a mismatched header, a line with the wrong number
    of fields, a whitespace-only line or a value that can't be parsed as its column's type.

    With inference alone, one malformed date would turn its whole column into strings. Types in
    ``expected_schema`` therefore take precedence over inferred types, and values must conform to them.
    """
    overrides = {
        name.lower(): DataType.fromDDL(data_type)
        for name, data_type in (column_types or {}).items()
    }
    inferred_schema = (
        spark.read.options(**CSV_OPTIONS).csv(path, inferSchema=True).schema
    )
    unknown_columns = exclude_names(overrides, inferred_schema.names)
    if unknown_columns:
        raise ValueError(f"the files have no columns {unknown_columns}")
    # Spark's CSV reader would silently skip whitespace-only lines.
    if (
        not spark.read.text(path, recursiveFileLookup=True)
        .filter(F.col("value").rlike(r"^[\x00-\x20]+$"))
        .isEmpty()
    ):
        raise ValueError(f"a file below {path} has a line of only white space")
    expected_schema = (
        StructType.fromDDL(expected_schema)
        if isinstance(expected_schema, str)
        else expected_schema or StructType()
    )
    types = {
        field.name.lower(): field.dataType
        for field in (*inferred_schema, *expected_schema)
    } | overrides
    fields = [StructField(name, types[name.lower()]) for name in inferred_schema.names]
    return spark.read.options(**CSV_OPTIONS).csv(path, StructType(fields))


def load_csv_table(
    path: str,
    table: Table,
    column_types: Mapping[str, str] | None = None,
    expected_schema: StructType | str | None = None,
) -> DataFrame:
    """Overwrite a table with the result of :func:`load_csv` and return it. A failed load leaves the table unchanged.

    ``expected_schema`` defaults to the table's current schema.
    """
    expected_schema = (
        table.version().schema if expected_schema is None else expected_schema
    )
    return materialize_table(
        load_csv(table.spark, path, column_types, expected_schema), table
    )
