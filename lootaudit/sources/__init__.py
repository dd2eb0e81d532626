"""Readers for the eight game tables."""

from lootaudit.sources.tables import read_csv_table, read_table, read_tables

__all__ = ["read_table", "read_tables", "read_csv_table"]
