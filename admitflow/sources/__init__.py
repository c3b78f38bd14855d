"""Readers and writers: Parquet tables, header CSV, JSON reports, catalog tables and JDBC."""
