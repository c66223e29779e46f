"""Readers and writers: Parquet tables, headed CSV files, the JSON run log and typed ingest."""
