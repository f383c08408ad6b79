"""Readers and writers: Parquet tables, CSV article and score files, and the keyed cell table."""
