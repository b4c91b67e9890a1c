"""Readers and writers: Parquet tables, CSV folders, object listings and loads."""
