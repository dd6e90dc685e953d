"""Readers and writers: raw Parquet folders, delimited files, text, JDBC and the catalog."""
