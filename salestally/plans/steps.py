"""Each step of the daily job, run alone over the tables.

Useful for inspecting what one stage contributes and for re-running a
stage by itself: every function takes ``(spark, tables_dir)`` plus the
run date where the step depends on it, and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestally.functions.dates import as_date, lookback_cutoff
from salestally.operators.sales import (
    drop_incomplete,
    filter_recent,
    project_columns,
    sort_by_key,
    totals_by_product,
    union_sources,
)
from salestally.plans.daily import Sources, online_extract, refreshed_table
from salestally.schemas import SALES_COLUMNS, WAREHOUSE_TOTALS
from salestally.session import run_folder
from salestally.sinks.csv import read_csv_folder, sink_csv


def projected_online_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All online rows, only product_id, quantity and sale_amount (pruned at the scan)."""
    return project_columns(Sources.read(spark, tables_dir).online_sales, SALES_COLUMNS)


def recent_online_sales(spark: SparkSession, tables_dir: str,
                        run_date: dt.date | str | None = None) -> DataFrame:
    """Online rows, all columns, dated on or after the day before ``run_date``."""
    return filter_recent(Sources.read(spark, tables_dir).online_sales, as_date(run_date))


def cutoffs_by_sale_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every online sale date taken as a run date, the cut-off that run uses."""
    days = Sources.read(spark, tables_dir).online_sales.where(F.col("sale_date").isNotNull())
    return days.select(F.col("sale_date").alias("run_date")).distinct().select(
        "run_date", lookback_cutoff(F.col("run_date")).alias("cutoff"))


def stacked_sales(spark: SparkSession, tables_dir: str,
                  run_date: dt.date | str | None = None) -> DataFrame:
    """Recent online rows and all store records, three columns, repeats kept."""
    sources = Sources.read(spark, tables_dir)
    return union_sources(online_extract(sources.online_sales, run_date),
                         project_columns(sources.store().sales(), SALES_COLUMNS))


def complete_sales(spark: SparkSession, tables_dir: str,
                   run_date: dt.date | str | None = None) -> DataFrame:
    """The stacked rows without any row that has a null in the three columns."""
    return drop_incomplete(stacked_sales(spark, tables_dir, run_date), SALES_COLUMNS)


def product_totals(spark: SparkSession, tables_dir: str,
                   run_date: dt.date | str | None = None) -> DataFrame:
    """Exact per-product sums of the complete rows."""
    return totals_by_product(complete_sales(spark, tables_dir, run_date))


def sorted_product_totals(spark: SparkSession, tables_dir: str,
                          run_date: dt.date | str | None = None) -> DataFrame:
    """The per-product totals in ascending product_id order."""
    return sort_by_key(product_totals(spark, tables_dir, run_date))


def upserted_totals(spark: SparkSession, tables_dir: str,
                    run_date: dt.date | str | None = None) -> DataFrame:
    """The warehouse table with a run's totals upserted, as a plan (nothing written)."""
    sources = Sources.read(spark, tables_dir)
    return refreshed_table(sources.sales_aggregated, product_totals(spark, tables_dir, run_date),
                           as_date(run_date))


def exported_warehouse_table(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """The warehouse table written as a sorted CSV folder and read back unchanged."""
    out_dir = out_dir or run_folder(spark, "export_warehouse_table")
    path = sink_csv(Sources.read(spark, tables_dir).sales_aggregated,
                    f"{out_dir}/sales_aggregated_csv", sort_keys=["product_id"])
    return read_csv_folder(spark, path, WAREHOUSE_TOTALS)


# SQL stating the same result (DuckDB dialect, tables as views; used by tests)
# for the steps that read only the online and warehouse tables; {run_date} is
# an ISO date.
PROJECTED_ONLINE_SALES_SQL = "SELECT product_id, quantity, sale_amount FROM online_sales"

RECENT_ONLINE_SALES_SQL = """
SELECT * FROM online_sales WHERE sale_date >= DATE '{run_date}' - INTERVAL 1 DAY
"""

CUTOFFS_BY_SALE_DATE_SQL = """
SELECT DISTINCT sale_date AS run_date, CAST(sale_date - INTERVAL 1 DAY AS DATE) AS cutoff
FROM online_sales WHERE sale_date IS NOT NULL
"""

EXPORTED_WAREHOUSE_TABLE_SQL = "SELECT * FROM sales_aggregated"
