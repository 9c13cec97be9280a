"""Readers for source tables: Parquet folders, the raw catalog namespace and JDBC."""

from possum.sources.tables import read_table, read_pos_tables, pos_tables_from

__all__ = ["read_table", "read_pos_tables", "pos_tables_from"]
