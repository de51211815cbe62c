"""Readers and writers: declared raw schemas, parquet tables, delimited files, sinks."""
