"""Tables that keep what the warehouse table and the sources looked like over time.

Both are extended run by run. A run stopped at any point can be started again,
and repeating a finished run changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salestally.functions.dates import as_date, as_instant
from salestally.operators.sales import drop_incomplete
from salestally.plans.daily import Sources, attempt_folder, totals_by_run_date
from salestally.schemas import ONLINE, SALES_COLUMNS, STORE, TOTAL_AMOUNT, TOTALS
from salestally.session import run_folder
from salestally.sinks.warehouse import WarehouseTable

VERSIONS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("total_quantity", T.LongType()),
    T.StructField("total_sale_amount", TOTAL_AMOUNT),
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
])


def extended_versions(standing: DataFrame, runs: DataFrame) -> DataFrame:
    """``standing`` versions (those without a valid_to) and what the totals in ``runs`` make of them.

    ``runs`` has a run_date and a product's totals per row. Totals equal to those
    before them begin no version. A product has at most one row per run, so its rows fit a task.
    """
    totals = ["total_quantity", "total_sale_amount"]
    rows = standing.drop("valid_to").unionByName(
        runs.select("product_id", *totals, F.col("run_date").alias("valid_from")), allowMissingColumns=True)
    in_order = Window.partitionBy("product_id").orderBy("valid_from")
    before = F.lag(F.struct(*totals)).over(in_order)
    begun = rows.withColumn("begins", ~before.eqNullSafe(F.struct(*totals))).where("begins")
    first = F.coalesce(F.first("version").over(in_order), F.lit(1))
    return begun.select("product_id", (first + F.row_number().over(in_order) - 1).cast("int").alias("version"), *totals,
                        "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"))


def read_versions(table: WarehouseTable) -> DataFrame:
    """Every version so far: those that each load has closed, and those that stand after the latest."""
    closed = [f"{row.path}/closed" for row in table.commits().select("path").collect()]
    standing = table.read_part("standing", VERSIONS)
    return table.spark.read.schema(VERSIONS).parquet(*closed).unionByName(standing)


def warehouse_totals_history(spark: SparkSession, tables_dir: str, first_date: dt.date | str, last_date: dt.date | str,
                             out_dir: str | None = None, history_dir: str | None = None) -> DataFrame:
    """Each version of the warehouse totals with the run dates it held for.

    The daily runs from ``first_date`` to ``last_date`` are replayed, each with the data it would have
    seen, on the totals the warehouse started from. A version begins with the run that changed the
    product's totals (valid_from; null if they were there before all runs) and ends with the run that replaced
    them (valid_to; null if they still stand).

    With a ``history_dir`` of earlier calls, only run dates after the last one there are
    added. Closed versions are never written again: a load adds those that it has closed,
    and a new list of those that stand.
    """
    first, last = as_date(first_date), as_date(last_date)
    out_dir = out_dir or run_folder(spark, "warehouse_totals_history")
    table = WarehouseTable(spark, history_dir or f"{out_dir}/history")
    sources = Sources.read(spark, tables_dir)
    if table.latest() is None:
        standing = sources.sales_aggregated.select(
            "product_id", F.lit(1).alias("version"), *TOTALS.fieldNames()[1:], F.lit(None).cast("date").alias("valid_from"))
    else:
        standing = table.read_part("standing", VERSIONS)
        first = max(first, as_date(table.latest().run_date) + dt.timedelta(days=1))
    if first <= last:
        runs = totals_by_run_date(sources.online_sales, sources.store().sales(), first, last)
        path = f"{attempt_folder(out_dir)}/versions"
        extended_versions(standing, runs).write.parquet(path)
        versions = spark.read.schema(VERSIONS).parquet(path)
        table.commit_parts({"closed": versions.where("valid_to IS NOT NULL"),
                            "standing": versions.where("valid_to IS NULL")}, str(last), "history")
    return read_versions(table)


def arrivals(sources: Sources, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """Daily sums of the rows that arrived up to ``until``, apart for those from before and after ``since``.

    sale_date, channel, product_id, new (arrived after ``since``), quantity, sale_amount and rows.
    """
    online = sources.online_sales.where("sale_date IS NOT NULL").select(
        "sale_date", F.lit(ONLINE).alias("channel"), F.col("recorded_at").alias("arrived"), *SALES_COLUMNS)
    store = sources.store().sales().select(
        F.col("business_date").alias("sale_date"), F.lit(STORE).alias("channel"),
        F.col("delivered_at").alias("arrived"), *SALES_COLUMNS)
    rows = drop_incomplete(online.unionByName(store), SALES_COLUMNS).where(F.col("arrived") <= F.lit(until))
    return rows.groupBy("sale_date", "channel", "product_id", (F.col("arrived") > F.lit(since)).alias("new")).agg(
        F.sum("quantity").alias("quantity"), F.sum("sale_amount").alias("sale_amount"), F.count(F.lit(1)).alias("rows"))


def _daily(sums: DataFrame) -> DataFrame:
    return sums.groupBy("sale_date", "channel", "product_id").agg(
        F.sum("quantity").alias("total_quantity"), F.sum("sale_amount").cast(TOTAL_AMOUNT).alias("total_sale_amount"),
        F.sum("rows").alias("rows"))


def restate_daily_history(spark: SparkSession, tables_dir: str, since: dt.datetime | str, until: dt.datetime | str,
                          out_dir: str | None = None, history_dir: str | None = None) -> DataFrame:
    """Bring the daily history up to date with rows that arrived after ``since``, up to ``until``.

    Only the dates that such rows carry are written again, with all their rows; the files of other dates stay as
    they are. Returns the new rows of those dates: units, revenue and rows per sale_date, channel and product.

    ``history_dir`` holds the history, a folder per date, as of ``since``. Without one, the history up
    to ``since`` is written first.
    """
    since, until = as_instant(since), as_instant(until)
    out_dir = out_dir or run_folder(spark, "restate_daily_history")
    path = f"{attempt_folder(out_dir)}/arrivals"
    arrivals(Sources.read(spark, tables_dir), since, until).write.parquet(path)
    sums = spark.read.parquet(path)
    # There are only so many days. Every task holds them, so that no rows are dealt by date: most carry the same few.
    touched = F.broadcast(sums.where("new").select("sale_date").distinct())

    def write(rows: DataFrame) -> None:
        (_daily(rows).hint("rebalance", "sale_date").write.option("partitionOverwriteMode", "dynamic")
         .mode("overwrite").partitionBy("sale_date").parquet(history))

    history = history_dir or f"{out_dir}/daily_history"
    if history_dir is None:
        write(sums.where("NOT new"))
    write(sums.join(touched, "sale_date", "left_semi"))
    return (spark.read.parquet(history).join(touched, "sale_date", "left_semi")
            .select("sale_date", "channel", "product_id", "total_quantity", "total_sale_amount", "rows"))
