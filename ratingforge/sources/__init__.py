"""Readers and writers: Parquet tables, JDBC, CSV, JSON lines, SequenceFiles, factors."""
