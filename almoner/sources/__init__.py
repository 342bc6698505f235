"""Readers for Parquet tables, CSV, ZIP archives, workbooks, XML, HTTP responses and manually maintained sheets."""
