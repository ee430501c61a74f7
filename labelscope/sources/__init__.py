"""Readers and writers: CSV with and without a declared schema, Parquet, the
in-memory cache, and the parser for raw uploaded CSV lines."""

from labelscope.sources.files import (
    cache_table,
    csv_scan_raw,
    csv_scan_typed,
    parquet_scan,
    parquet_sink,
    read_table,
)

__all__ = [
    "cache_table",
    "csv_scan_raw",
    "csv_scan_typed",
    "parquet_scan",
    "parquet_sink",
    "read_table",
]
