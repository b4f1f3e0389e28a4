"""Typed readers and writers for the marketplace tables."""

from marketlens.sources.tables import SCHEMAS, read_csv, read_table, write_table

__all__ = ["SCHEMAS", "read_csv", "read_table", "write_table"]
