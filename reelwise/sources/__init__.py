"""Readers and writers: declared schemas, Parquet tables, CSV files."""
