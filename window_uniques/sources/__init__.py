"""Readers and writers: Parquet tables, text log files and key/value messages."""
