"""Readers and writers: parquet tables, CSV files and landed crawl exports."""
