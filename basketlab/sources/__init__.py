"""Readers and writers: raw Parquet tables, raw text files, published tables."""
