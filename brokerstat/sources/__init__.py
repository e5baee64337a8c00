"""Readers: declared-schema table scans, saved series files and render replies."""

from brokerstat.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
