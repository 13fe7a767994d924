"""Readers and writers for landed files, Parquet tables, CSV exports and relational databases."""
