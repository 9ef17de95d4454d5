"""Readers and writers for Parquet directories, standalone files and JDBC."""
