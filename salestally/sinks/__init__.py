"""Writers: CSV folders, the versioned warehouse table and JDBC upserts."""

from salestally.sinks.csv import read_csv_folder, sink_csv
from salestally.sinks.warehouse import WarehouseTable

__all__ = ["read_csv_folder", "sink_csv", "WarehouseTable"]
