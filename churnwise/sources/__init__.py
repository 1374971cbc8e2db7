"""Readers and writers: Parquet tables, uploaded CSV rows, JSON requests, JDBC, model bundles."""
