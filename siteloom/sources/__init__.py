"""Data sources and sinks: declared schemas, Parquet tables, raw files and scratch storage."""
