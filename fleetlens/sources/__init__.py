"""Readers and writers of the library's tables and message streams."""

from fleetlens.sources.tables import read_table, table_exists, table_path

__all__ = ["read_table", "table_exists", "table_path"]
