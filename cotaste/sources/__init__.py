"""Readers and writers for typed Parquet tables and delimited text layouts."""
