"""Readers and writers: raw Parquet tables, CSV snapshots, JDBC tables, table sinks."""
