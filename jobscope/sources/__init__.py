"""Readers and writers: result pages, parquet tables and the store, CSV snapshots."""
