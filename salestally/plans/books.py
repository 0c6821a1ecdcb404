"""Monthly books whose closed months never change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salestally.functions.dates import as_instant
from salestally.operators.dedupe import copies_of_files, distinct_by_key
from salestally.operators.sales import drop_incomplete
from salestally.plans.daily import Sources, attempt_folder
from salestally.schemas import ONLINE, SALES_COLUMNS, STORE, TOTAL_AMOUNT
from salestally.session import run_folder
from salestally.sinks.warehouse import WarehouseTable
from salestally.sources.store_files import parse_store_files

BOOKS = T.StructType([
    T.StructField("booked_month", T.DateType()),
    T.StructField("sale_month", T.DateType()),
    T.StructField("channel", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("total_quantity", T.LongType()),
    T.StructField("total_sale_amount", TOTAL_AMOUNT),
])
_MICROS_PER_DAY = 86_400_000_000


def earliest_open_month(arrived: Column, close_days: int) -> Column:
    """The first day of the earliest month that is open at ``arrived``, in microseconds since 1970.

    A month closes ``close_days`` days after the next one begins, at 00:00 UTC.
    """
    day = F.floor(arrived / _MICROS_PER_DAY).cast("int") - close_days
    return F.trunc(F.date_from_unix_date(day), "month")


def arrived_sales(sources: Sources, until: dt.datetime | None = None) -> DataFrame:
    """Complete rows of both channels that arrived up to ``until``: sale_date, channel, arrived and the sale.

    Double-inserted online sales and redelivered store files count once, as of their first arrival.
    """
    online, files = sources.online_sales.where("sale_date IS NOT NULL"), sources.store_files
    if until is not None:
        online, files = online.where(F.col("recorded_at") <= F.lit(until)), files.where(F.col("delivered_at") <= F.lit(until))
    online = distinct_by_key(online.select("sale_id", "sale_date", F.lit(ONLINE).alias("channel"),
                                           F.unix_micros("recorded_at").alias("arrived"), *SALES_COLUMNS), ["sale_id"])
    copies = copies_of_files(files, sources.store_lines).select("file_name")
    parse = parse_store_files(files.join(copies, "file_name", "left_anti"),
                              sources.store_lines.join(copies, "file_name", "left_anti"))
    store = parse.sales().select(F.col("business_date").alias("sale_date"), F.lit(STORE).alias("channel"),
                                 F.unix_micros("delivered_at").alias("arrived"), *SALES_COLUMNS)
    return drop_incomplete(online.drop("sale_id").unionByName(store), SALES_COLUMNS)


def monthly_close(spark: SparkSession, tables_dir: str, close_days: int = 3, until: dt.datetime | str | None = None,
                  out_dir: str | None = None, books_dir: str | None = None) -> DataFrame:
    """Units and revenue per product, channel and month, booked so that closed months never change.

    A sale is booked in its own month. If that has closed when the sale arrives, it is booked in the
    earliest month still open, and sale_month tells where it belongs. A month closes ``close_days``
    days after its end.

    The books in ``books_dir`` are extended run by run: each run writes the months that were still open after the
    run before, with all that has arrived since, and never touches the files of closed ones. ``until`` leaves out later
    arrivals. A run without new arrivals changes nothing.
    """
    out_dir = out_dir or run_folder(spark, "monthly_close")
    table = WarehouseTable(spark, books_dir or f"{out_dir}/books")
    rows = arrived_sales(Sources.read(spark, tables_dir), None if until is None else as_instant(until))
    sale_month = F.trunc("sale_date", "month")
    path = f"{attempt_folder(out_dir)}/bookings"
    (rows.groupBy(F.greatest(sale_month, earliest_open_month(F.col("arrived"), close_days)).alias("booked_month"),
                  sale_month.alias("sale_month"), "channel", "product_id")
     .agg(F.sum("quantity").alias("total_quantity"), F.sum("sale_amount").cast(TOTAL_AMOUNT).alias("total_sale_amount"),
          F.max("arrived").alias("arrived")).write.parquet(path))
    booked = spark.read.parquet(path)
    clock, head = booked.agg(F.max("arrived")).first()[0], table.latest()
    if head is None or (clock is not None and (head.clock is None or clock > int(head.clock))):
        if head is not None and head.clock is not None:
            booked = booked.where(F.col("booked_month") >= earliest_open_month(F.lit(int(head.clock)), close_days))
        is_open = F.lit(True) if clock is None else (
            F.col("booked_month") >= earliest_open_month(F.lit(clock), close_days))
        booked = booked.select(*BOOKS.fieldNames())
        table.commit_parts({"closed": booked.where(~is_open), "open": booked.where(is_open)}, kind="close",
                           clock=None if clock is None else str(clock))
    closed = [f"{row.path}/closed" for row in table.commits().select("path").collect()]
    return spark.read.schema(BOOKS).parquet(*closed).unionByName(table.read_part("open", BOOKS))
