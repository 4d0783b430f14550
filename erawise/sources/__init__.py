"""Readers: Parquet tables, text files by glob, zipped dataset drops."""
