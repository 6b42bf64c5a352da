"""Readers and writers: log files, example files and versioned Parquet tables."""
