"""Inputs: raw Parquet tables and CSV seed text."""

from tablewright.sources.tables import empty_like, read_table, table_path

__all__ = ["empty_like", "read_table", "table_path"]
