"""Readers: Parquet tables, store files held as lines, CSV folders and JDBC."""

from salestally.sources.store_files import StoreParse, parse_store_files
from salestally.sources.tables import read_table, scan_online_sales, scan_totals_table

__all__ = ["StoreParse", "parse_store_files", "read_table", "scan_online_sales",
           "scan_totals_table"]
