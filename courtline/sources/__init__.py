"""Readers and writers: parquet tables and the CSV export."""
