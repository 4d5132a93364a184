"""Data sinks: Parquet tables, bulk-load files and relational databases."""
