"""Readers and writers: Parquet tables, CSV and text files, JDBC, SQL dumps and saved stages."""
