"""Readers and writers: Parquet tables, plain-text log files, CSV reports."""
