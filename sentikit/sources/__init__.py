"""Readers and writers: Parquet tables, CSV files, uploaded lines, models."""
