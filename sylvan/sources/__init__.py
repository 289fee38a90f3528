"""Readers and writers: parquet tables, landed CSV lines, CSV files, traces."""
