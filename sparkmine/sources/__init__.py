"""Readers and writers: Parquet tables with declared schemas, delimited text,
tagged SGML records, and the CSV, text and table sinks the jobs write."""
