"""Shared test helpers for locating sample tables and comparing results."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# Maps DuckDB type names to their Spark equivalents.
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

RAW_ROWS_SCHEMA = "ingestion_timestamp timestamp_ntz, raw_payload string"


def data_dir(name: str) -> str:
    """Return the path of a sample dataset under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def sample_folders() -> list[str]:
    """List the standard sample dataset and, if present, the one with extra nulls and duplicates."""
    return ["sf0.01", *(["odd"] if os.path.isdir(data_dir("odd")) else [])]


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        source = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, using null-safe equality and a float tolerance."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows = sorted(map(tuple, rows), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for index, (left, right) in enumerate(zip(actual_rows, expected_rows)):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"row {index}: {left} is not {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {(actual_rows + expected_rows)[-3:]}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that ``df`` matches the columns, types and rows of ``sql`` run in DuckDB on the tables in ``folder``."""
    with connect_duckdb(folder) as connection:
        result = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        assert df.dtypes == list(zip(result.columns, types))
        assert_rows(df, result.fetchall())


def quote(coin_id: object, **fields: object) -> str:
    """Build a synthetic market quote as a JSON payload."""
    return json.dumps({"id": coin_id, **fields})


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, (float, int)):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(row: tuple) -> tuple:
    def format_value(value: object) -> str:
        is_number = isinstance(value, (float, int)) and not isinstance(value, bool)
        return f"{value + 0.0:.12e}" if is_number else repr(value)

    non_numeric_key = [
        format_value(value) for value in row if not isinstance(value, (float, int))
    ]
    return non_numeric_key, [format_value(value) for value in row]
