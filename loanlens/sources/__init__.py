"""Readers and writers: Parquet tables, pipe-delimited loan files, shared work folders."""
