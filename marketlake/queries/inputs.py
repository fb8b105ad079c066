"""Helpers for locating and reading the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.catalog import files
from marketlake.catalog.warehouse import Warehouse, register_external_table
from marketlake.session import MIN_SPLIT_BYTES

# Minimum compressed input size that justifies a separate parsing task.
BYTES_PER_PARSING_TASK = 192 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from Parquet."""
    return spark.read.parquet(table_path(data_dir, name))


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table whose text is expensive to parse, repartitioning it if Spark would use too few tasks."""
    size_bytes = files.total_size(spark, table_path(data_dir, name))
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // BYTES_PER_PARSING_TASK)
    df = read_table(spark, data_dir, name)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * MIN_SPLIT_BYTES
        else df
    )


def create_warehouse_from_raw(
    spark: SparkSession, data_dir: str, name: str = "raw_market"
) -> Warehouse:
    """Create a scratch warehouse with an input table registered as its raw table."""
    warehouse = Warehouse.scratch(spark)
    register_external_table(warehouse.raw, table_path(data_dir, name))
    return warehouse


def create_warehouse_from_snapshots(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with ``market_snapshots`` registered as its staging table."""
    warehouse = Warehouse.scratch(spark)
    register_external_table(warehouse.staging, table_path(data_dir, "market_snapshots"))
    return warehouse
