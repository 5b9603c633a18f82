"""Readers for the marketplace tables and file sources and sinks."""

from quillspark.sources.tables import TABLE_SCHEMAS, read_table, table_path

__all__ = ["TABLE_SCHEMAS", "read_table", "table_path"]
