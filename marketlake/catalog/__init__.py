"""Storage layer: Parquet tables and views, the warehouse catalog, and file system utilities."""
