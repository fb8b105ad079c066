"""Prebuilt jobs and reports over a directory of market tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame, where ``data_dir`` contains one
``<table>.parquet`` per input table. Jobs that write data use their own scratch warehouse.
Most have a matching ``*_SQL`` constant: an equivalent DuckDB query over views named after
the tables, which serves as documentation and as the reference implementation in tests.
"""
