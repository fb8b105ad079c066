"""Data ingestion: the paginated API, staged JSON Lines files, the raw table and CSV files."""
