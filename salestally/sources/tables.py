"""Reading the sales tables with their declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestally.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Where table ``name`` lives under a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table and bring its columns to the declared schema by name.

    Parquet files are split into slices that Spark reads in parallel; each
    row is read exactly once. Casts that match the stored type vanish from
    the plan, so filters and column pruning still reach the scan.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = TABLES.get(name)
    if schema is None:
        return df
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks column(s) {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def scan_online_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every online sales row with all eight columns, types unchanged."""
    return read_table(spark, tables_dir, "online_sales")


def scan_totals_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row and column of the warehouse totals table, for inspection."""
    return read_table(spark, tables_dir, "sales_aggregated")


# SQL stating the same result (DuckDB dialect, tables as views; used by tests)
# for the two table scans.
SCAN_ONLINE_SALES_SQL = "SELECT * FROM online_sales"
SCAN_TOTALS_TABLE_SQL = "SELECT * FROM sales_aggregated"
