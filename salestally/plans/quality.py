"""Data-quality jobs: what the daily totals lose, count twice or never see."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestally.functions.dates import as_date, lookback_cutoff, utc_midnight
from salestally.operators.dedupe import copies_of_files, distinct_by_key, repeated_keys
from salestally.operators.sales import drop_incomplete, filter_recent
from salestally.plans.daily import Sources, consolidate, online_extract
from salestally.schemas import (
    BAD_NUMBER,
    EXTRA_FIELDS,
    ONLINE,
    SALES_COLUMNS,
    STORE,
    TOTAL_AMOUNT,
)
from salestally.session import run_folder
from salestally.sources.store_files import parse_store_files

_MICROS_PER_DAY = 86_400_000_000


def quarantine_store_records(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Every store record or file that cannot be read, with the reason, in its own table.

    Files whose header lacks product_id, quantity or sale_amount give one
    row at line 1 ('missing_column'); records with more cells than the
    header give 'extra_fields'; records with a required cell that is not a
    number of the right form give 'bad_number'.
    """
    out_dir = out_dir or run_folder(spark, "quarantine_store_records")
    path = f"{out_dir}/quarantine"
    Sources.read(spark, tables_dir).store().rejected().write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def store_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: header ok, and how many records count, are incomplete or rejected."""
    parse = Sources.read(spark, tables_dir).store()
    incomplete = F.col("product_id").isNull() | F.col("quantity").isNull() | F.col("sale_amount").isNull()
    readable = F.col("reason").isNull()
    counts = parse.records.groupBy("file_name").agg(
        F.count(F.when(readable, F.lit(1))).alias("records"),
        F.count(F.when(readable & incomplete, F.lit(1))).alias("incomplete"),
        F.count(F.when(F.col("reason").isin(EXTRA_FIELDS, BAD_NUMBER), F.lit(1))).alias("rejected"))
    zero = F.lit(0).cast("bigint")
    return (parse.files.join(counts, "file_name", "left")
            .select("file_name", "store_code", "business_date", "delivered_at", "header_ok",
                    *[F.when(F.col("header_ok"), F.coalesce(F.col(c), zero)).otherwise(zero).alias(c)
                      for c in ("records", "incomplete", "rejected")]))


def excluded_rows_report(spark: SparkSession, tables_dir: str,
                         run_date: dt.date | str | None = None) -> DataFrame:
    """For one run date, rows each source loses before the totals, by reason, and rows kept."""
    sources = Sources.read(spark, tables_dir)
    cutoff = lookback_cutoff(as_date(run_date))
    incomplete = F.col("product_id").isNull() | F.col("quantity").isNull() | F.col("sale_amount").isNull()
    online = sources.online_sales.select(
        F.lit(ONLINE).alias("source"),
        F.when(F.col("sale_date").isNull(), F.lit("null_date"))
         .when(F.col("sale_date") < cutoff, F.lit("before_cutoff"))
         .when(incomplete, F.lit("incomplete"))
         .otherwise(F.lit("kept")).alias("reason"))
    parse = sources.store()
    store = parse.records.select(
        F.lit(STORE).alias("source"),
        F.when(F.col("reason").isNotNull(), F.lit("rejected"))
         .when(incomplete, F.lit("incomplete"))
         .otherwise(F.lit("kept")).alias("reason"))
    bad_files = parse.files.where(~F.col("header_ok")).select(
        F.lit(STORE).alias("source"), F.lit("rejected_file").alias("reason"))
    return (online.unionByName(store).unionByName(bad_files)
            .groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rows")))


def duplicate_online_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Online sale_ids inserted more than once, with the number of copies and their values."""
    online = Sources.read(spark, tables_dir).online_sales
    return repeated_keys(online, ["sale_id"],
                         ["product_id", "quantity", "sale_amount", "sale_date"], "copies")


def distinct_online_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Online sales with each double-inserted sale kept once; every other row as it is."""
    return distinct_by_key(Sources.read(spark, tables_dir).online_sales, ["sale_id"])


def redelivered_store_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store files delivered again with identical content, each with its original."""
    sources = Sources.read(spark, tables_dir)
    return copies_of_files(sources.store_files, sources.store_lines)


def consolidate_sales_deduplicated(spark: SparkSession, tables_dir: str,
                                   run_date: dt.date | str | None = None) -> DataFrame:
    """Per-product totals counting each double-inserted sale and redelivered file once."""
    sources = Sources.read(spark, tables_dir)
    # Copies of a sale are equal in every column, so the date filter can go first.
    online = distinct_by_key(filter_recent(sources.online_sales, as_date(run_date)), ["sale_id"])
    copies = copies_of_files(sources.store_files, sources.store_lines).select("file_name")
    store = parse_store_files(sources.store_files.join(copies, "file_name", "left_anti"),
                              sources.store_lines.join(copies, "file_name", "left_anti"))
    return consolidate(online, store.sales())


def late_online_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale date, complete online rows recorded after the last run covering that date.

    The last daily run that covers sale date S fires at S + 1 day, 00:00
    UTC; rows recorded at or after it are never totalled.
    """
    online = drop_incomplete(Sources.read(spark, tables_dir).online_sales,
                             ["sale_date", *SALES_COLUMNS])
    deadline = utc_midnight(F.date_add(F.col("sale_date"), 1))
    late = online.where(F.col("recorded_at") >= deadline).withColumn(
        "delay", F.floor((F.unix_micros("recorded_at") - F.unix_micros(deadline)) / _MICROS_PER_DAY))
    return late.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.sum("quantity").alias("late_quantity"),
        F.sum("sale_amount").cast(TOTAL_AMOUNT).alias("late_amount"),
        F.max("delay").cast("int").alias("max_delay_days"))


def missing_store_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store trading days with no delivered file, between each store's first and last day."""
    files = Sources.read(spark, tables_dir).store_files.select("store_code", "business_date")
    delivered = files.distinct()
    spans = files.groupBy("store_code").agg(F.min("business_date").alias("first"),
                                            F.max("business_date").alias("last"))
    days = spans.select("store_code",
                        F.explode(F.sequence("first", "last")).alias("business_date"))
    return days.join(delivered, ["store_code", "business_date"], "left_anti")


def upsert_change_report(spark: SparkSession, tables_dir: str,
                         run_date: dt.date | str | None = None) -> DataFrame:
    """What a run's load does to each warehouse product, with old and new totals."""
    sources = Sources.read(spark, tables_dir)
    totals = consolidate(online_extract(sources.online_sales, run_date), sources.store().sales())
    old = sources.sales_aggregated.select(
        "product_id", F.col("total_quantity").alias("old_quantity"),
        F.col("total_sale_amount").alias("old_amount"), F.lit(True).alias("_in_table"))
    new = totals.select(
        "product_id", F.col("total_quantity").alias("new_quantity"),
        F.col("total_sale_amount").alias("new_amount"), F.lit(True).alias("_in_run"))
    both = old.join(new, "product_id", "full_outer")
    status = (F.when(F.col("_in_table").isNull(), F.lit("inserted"))
              .when(F.col("_in_run").isNull(), F.lit("untouched"))
              .when((F.col("old_quantity") == F.col("new_quantity"))
                    & (F.col("old_amount") == F.col("new_amount")), F.lit("unchanged"))
              .otherwise(F.lit("updated")))
    return both.select("product_id", status.alias("status"), "old_quantity",
                       F.col("old_amount").cast(TOTAL_AMOUNT).alias("old_amount"),
                       "new_quantity", "new_amount")


# SQL stating the same result (DuckDB dialect, tables as views; used by tests)
# for the online and file checks above.
DUPLICATE_ONLINE_SALES_SQL = """
SELECT sale_id, count(*) AS copies, any_value(product_id) AS product_id,
       any_value(quantity) AS quantity, any_value(sale_amount) AS sale_amount,
       any_value(sale_date) AS sale_date
FROM online_sales
GROUP BY sale_id
HAVING count(*) > 1
"""

DISTINCT_ONLINE_SALES_SQL = "SELECT DISTINCT * FROM online_sales"

LATE_ONLINE_SALES_SQL = """
WITH complete AS (
  SELECT *, timezone('UTC', CAST(sale_date + INTERVAL 1 DAY AS TIMESTAMP)) AS deadline
  FROM online_sales
  WHERE sale_date IS NOT NULL AND product_id IS NOT NULL
    AND quantity IS NOT NULL AND sale_amount IS NOT NULL)
SELECT sale_date, count(*) AS late_rows, CAST(sum(quantity) AS BIGINT) AS late_quantity,
       CAST(sum(sale_amount) AS DECIMAL(28,2)) AS late_amount,
       CAST(max(floor((epoch_us(recorded_at) - epoch_us(deadline)) / 86400000000)) AS INTEGER)
         AS max_delay_days
FROM complete
WHERE recorded_at >= deadline
GROUP BY sale_date
"""

MISSING_STORE_FILES_SQL = """
WITH spans AS (
  SELECT store_code, min(business_date) AS first_day, max(business_date) AS last_day
  FROM store_files GROUP BY store_code),
days AS (
  SELECT store_code, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE)
           AS business_date
  FROM spans)
SELECT store_code, business_date FROM days
EXCEPT
SELECT store_code, business_date FROM store_files
"""


def store_delivery_delays(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per store and month of business date: how long after the day its files arrive.

    The delay of a file is the time from the end of its business day
    (business_date + 1 day, 00:00 UTC) to its delivery, in hours. Reported
    per store_code and month: files, median_delay_hours (a mergeable
    quantile estimate, rank error at most files / ``accuracy``, so a store
    sending most files is summarised in many tasks) and max_delay_hours
    (exact). Redelivered copies count as their own deliveries.
    """
    files = Sources.read(spark, tables_dir).store_files
    day_end = utc_midnight(F.date_add(F.col("business_date"), 1))
    delay = ((F.unix_micros("delivered_at") - F.unix_micros(day_end)) / 3_600_000_000).alias("delay")
    return (files.select("store_code", F.trunc("business_date", "month").alias("month"), delay)
            .groupBy("store_code", "month")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.percentile_approx("delay", 0.5, accuracy).alias("median_delay_hours"),
                 F.max("delay").alias("max_delay_hours")))
