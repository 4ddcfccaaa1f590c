"""Storage layer for tables, exports and intermediate results: Parquet folders on shared storage."""
