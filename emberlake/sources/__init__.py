"""Readers and writers: CSV exports, Parquet datasets, the warehouse and SQL databases."""
