"""Typed scans and writes of the stored tables, and parsers for the landed feeds."""

from equiscan.sources.tables import read_table, upsert_partitions, work_dir, write_table

__all__ = ["read_table", "upsert_partitions", "work_dir", "write_table"]
