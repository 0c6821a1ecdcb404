"""The daily consolidation job and its stages.

Two kinds of functions live here:

* plan builders over DataFrames (``online_extract``, ``consolidate``,
  ``store_extract``), lazy and free of I/O, that other jobs and reports
  reuse;
* jobs over a folder of tables, ``(spark, tables_dir, ...)``, which read
  the sources, run the plan and write what the job is for: CSV exports,
  the quarantine table and the warehouse table.

Jobs write into ``out_dir``, by default a new folder under the session's
shared checkpoint folder, and never delete anything.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salestally.functions.dates import as_date, utc_midnight
from salestally.operators.sales import (
    drop_incomplete,
    filter_recent,
    project_columns,
    totals_by_product,
    union_sources,
)
from salestally.operators.upsert import check_unique_keys, upsert_by_key
from salestally.plans.store_state import take_new_store_files
from salestally.schemas import (
    SALES_COLUMNS,
    STORE_RECORDS,
    TOTALS,
    SALES,
    TOTAL_AMOUNT,
    WAREHOUSE_TOTALS,
)
from salestally.session import run_folder
from salestally.sinks.csv import read_csv_folder, sink_csv
from salestally.sinks.warehouse import WarehouseTable
from salestally.sources.store_files import DEFAULT_CHUNK_LINES, StoreParse, parse_store_files
from salestally.sources.tables import read_table, table_path


_STORED_TOTALS = T.StructType([*WAREHOUSE_TOTALS.fields, T.StructField("run_date", T.DateType())])


class Sources:
    """The job's input tables, each read on first use with its declared types."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._parses: dict[int, StoreParse] = {}

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> "Sources":
        return cls(spark, tables_dir)

    @cached_property
    def online_sales(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "online_sales")

    @cached_property
    def store_files(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "store_files")

    @cached_property
    def store_lines(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "store_lines")

    @cached_property
    def sales_aggregated(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "sales_aggregated")

    def store(self, chunk_lines: int = DEFAULT_CHUNK_LINES) -> StoreParse:
        """The store files read as CSV records (the plan is built once per chunk size)."""
        if chunk_lines not in self._parses:
            self._parses[chunk_lines] = parse_store_files(self.store_files, self.store_lines,
                                                          chunk_lines)
        return self._parses[chunk_lines]


# ---------------------------------------------------------------- plan builders

def online_extract(online_sales: DataFrame, run_date: dt.date | str | None = None) -> DataFrame:
    """Online rows dated on or after the day before ``run_date``: product, quantity, amount.

    No upper bound; null dates are left out; repeats and nulls in the three
    columns stay. The cut-off is a literal, so it is pushed into the scan.
    """
    return project_columns(filter_recent(online_sales, as_date(run_date)), SALES_COLUMNS)


def store_extract(parse: StoreParse) -> DataFrame:
    """Readable store records with their file and starting line; nulls stay."""
    return parse.sales().select(*STORE_RECORDS.fieldNames())


def consolidate(*channels: DataFrame) -> DataFrame:
    """Per-product totals over the stacked channels after dropping incomplete rows.

    Each channel is projected to product_id, quantity and sale_amount and
    stacked with repeats. A row with a null in any of the three goes
    whole. Sums are exact and keep their sign.
    """
    stacked = union_sources(*[project_columns(c, SALES_COLUMNS) for c in channels])
    return totals_by_product(drop_incomplete(stacked, SALES_COLUMNS))


def refreshed_table(target: DataFrame, totals: DataFrame, run_date: dt.date | str) -> DataFrame:
    """The warehouse table after upserting one run's totals.

    Products in ``totals`` take the new totals; existing rows keep
    created_at; new products are stamped with the run's date at 00:00 UTC,
    which makes a re-run produce identical rows.
    """
    return upsert_by_key(target, totals, keys=["product_id"], keep=["created_at"],
                         default={"created_at": utc_midnight(as_date(run_date))})


def commit_run(table: WarehouseTable, totals: DataFrame, run_date: dt.date, kind: str) -> None:
    """Upsert one run's totals into the warehouse table and commit it.

    The stored table also keeps, per product, the date of the run that its
    totals come from. Totals of an older run never replace those of a newer
    one, so missed days can be caught up on at any time.
    """
    stored = table.read(_STORED_TOTALS)
    newer = stored.where(F.col("run_date") > F.lit(run_date)).select("product_id")
    updates = (totals.select(*TOTALS.fieldNames()).join(newer, "product_id", "left_anti")
               .withColumn("run_date", F.lit(run_date)))
    table.commit(refreshed_table(stored, updates, run_date), str(run_date), kind)


# ------------------------------------------------------------------ staging

def stage_store_records(spark: SparkSession, sources: Sources, path: str,
                        chunk_lines: int = DEFAULT_CHUNK_LINES) -> tuple[DataFrame, DataFrame]:
    """Parse the store files once and write the records to ``path``.

    Returns the staged records (read back, lineage cut) and the file facts.
    The raw text is kept only for rejected records.
    """
    parse = sources.store(chunk_lines)
    (parse.records
     .withColumn("raw_record", F.when(F.col("reason").isNotNull(), F.col("raw_record")))
     .write.mode("errorifexists").parquet(path))
    return spark.read.parquet(path), parse.files


def write_quarantine(records: DataFrame, files: DataFrame, path: str) -> DataFrame:
    """Write every rejected store record and file, with the reason, to its own table."""
    staged = StoreParse(files=files, records=records)
    staged.rejected().write.mode("errorifexists").parquet(path)
    return records.sparkSession.read.parquet(path)


# --------------------------------------------------------------------- jobs

def attempt_folder(out_dir: str) -> str:
    """A fresh folder for one attempt's staging, so a restart never meets a half-written one."""
    return f"{out_dir}/attempt-{uuid.uuid4().hex[:12]}"


def extract_online(spark: SparkSession, tables_dir: str, run_date: dt.date | str | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Export the online extract for ``run_date`` as a CSV folder; return it read back."""
    out_dir = out_dir or run_folder(spark, "extract_online")
    src = read_table(spark, tables_dir, "online_sales")
    path = sink_csv(online_extract(src, run_date), f"{attempt_folder(out_dir)}/online_sales_extract")
    return read_csv_folder(spark, path, SALES)


def extract_in_store(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Read all delivered store files, quarantine what cannot be read, export the rest.

    Writes ``quarantine`` (Parquet) and ``store_sales_extract`` (CSV with a
    header) to a new folder under ``out_dir``, so that a stopped run can be
    repeated, and returns the exported records read back.
    """
    out_dir = out_dir or run_folder(spark, "extract_in_store")
    sources = Sources.read(spark, tables_dir)
    stage = attempt_folder(out_dir)
    records, files = stage_store_records(spark, sources, f"{stage}/store_records", chunk_lines)
    write_quarantine(records, files, f"{stage}/quarantine")
    typed = records.where(F.col("reason").isNull()).select(*STORE_RECORDS.fieldNames())
    path = sink_csv(typed, f"{stage}/store_sales_extract")
    return read_csv_folder(spark, path, STORE_RECORDS)


def consolidate_sales(spark: SparkSession, tables_dir: str, run_date: dt.date | str | None = None,
                      out_dir: str | None = None,
                      chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Per-product totals for ``run_date`` over both channels, exported as sorted CSV.

    The flagship job: recent online rows plus every readable store record,
    incomplete rows dropped, exact sums per product. The totals are written
    as a CSV folder in ascending product_id order and returned read back.
    """
    out_dir = out_dir or run_folder(spark, "consolidate_sales")
    sources = Sources.read(spark, tables_dir)
    totals = consolidate(online_extract(sources.online_sales, run_date),
                         store_extract(sources.store(chunk_lines)))
    path = sink_csv(totals, f"{out_dir}/totals", sort_keys=["product_id"])
    return read_csv_folder(spark, path, TOTALS)


def warehouse_table(spark: SparkSession, tables_dir: str, warehouse_dir: str) -> WarehouseTable:
    """Open the warehouse table, starting it from ``sales_aggregated`` when new."""
    table = WarehouseTable(spark, warehouse_dir, WAREHOUSE_TOTALS)
    if table.latest() is None:
        table.adopt(table_path(tables_dir, "sales_aggregated"))
    return table


def load_totals(spark: SparkSession, tables_dir: str, run_date: dt.date | str | None = None,
                out_dir: str | None = None, warehouse_dir: str | None = None,
                totals_csv: str | None = None) -> DataFrame:
    """Upsert exported per-product totals into the warehouse table.

    The totals are read from a CSV export (``totals_csv``; by default the
    export of :func:`consolidate_sales` for ``run_date`` is made first).
    Keys must be unique and not null, else the job fails before writing.
    Totals that come from a run of a later date stay in place.
    The new table is committed all at once and returned.
    """
    run_date = as_date(run_date)
    out_dir = out_dir or run_folder(spark, "load_totals")
    if totals_csv is None:
        export = attempt_folder(out_dir)
        consolidate_sales(spark, tables_dir, run_date, out_dir=export)
        totals_csv = f"{export}/totals"
    updates = read_csv_folder(spark, totals_csv, TOTALS)
    check_unique_keys(updates, ["product_id"])
    table = warehouse_table(spark, tables_dir, warehouse_dir or f"{out_dir}/warehouse")
    commit_run(table, updates, run_date, "load")
    return table.read()


def add_store_totals(online: DataFrame, store_totals: DataFrame) -> DataFrame:
    """Per-product totals of online rows plus already summed store totals.

    Equal to :func:`consolidate` over the online rows and the store records
    behind ``store_totals``: exact sums add up per product.
    """
    parts = consolidate(online).unionByName(
        store_totals.select("product_id", "total_quantity", "total_sale_amount"))
    return parts.groupBy("product_id").agg(
        F.sum("total_quantity").alias("total_quantity"),
        F.sum("total_sale_amount").cast(TOTAL_AMOUNT).alias("total_sale_amount"))


def daily_refresh(spark: SparkSession, tables_dir: str, run_date: dt.date | str | None = None,
                  out_dir: str | None = None, warehouse_dir: str | None = None,
                  chunk_lines: int = DEFAULT_CHUNK_LINES, force: bool = False,
                  store_state_dir: str | None = None) -> DataFrame:
    """Refresh the warehouse totals for one run date, end to end.

    Extracts recent online sales and every readable store record (writing
    the quarantine table), totals them per product and upserts the totals
    into the warehouse table in one commit. A run date that this job has
    already committed is not applied again unless ``force``, so repeating or
    restarting the job leaves the table as one clean run would. Loads and
    backfills of the same date don't count: they may have seen less.

    With ``store_state_dir``, store files are read once across runs: the
    run takes in only files not yet recorded there and adds the kept
    per-product store totals, instead of reading every file again.
    """
    run_date = as_date(run_date)
    out_dir = out_dir or run_folder(spark, "daily_refresh")
    table = warehouse_table(spark, tables_dir, warehouse_dir or f"{out_dir}/warehouse")
    if not force and str(run_date) in table.committed_run_dates("daily"):
        return table.read()
    sources = Sources.read(spark, tables_dir)
    stage = attempt_folder(out_dir)
    online = online_extract(sources.online_sales, run_date)
    if store_state_dir is not None:
        store_totals = take_new_store_files(spark, sources.store_files, sources.store_lines,
                                            store_state_dir, chunk_lines=chunk_lines)
        totals = add_store_totals(online, store_totals)
    else:
        records, files = stage_store_records(spark, sources, f"{stage}/store_records", chunk_lines)
        write_quarantine(records, files, f"{stage}/quarantine")
        totals = consolidate(online, records.where(F.col("reason").isNull()))
    commit_run(table, totals, run_date, "daily")
    return table.read()


def _utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_add(F.lit(dt.date(1970, 1, 1)),
                      F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def totals_by_run_date(online_sales: DataFrame, store_sales: DataFrame,
                       first: dt.date, last: dt.date) -> DataFrame:
    """The totals every daily run from ``first`` to ``last`` computes, in one pass.

    Run D sees online rows recorded before D 00:00 UTC with sale_date on or
    after D - 1 day, and store records of files delivered before D 00:00.
    So an online row belongs to the runs from the day after it was recorded
    to the day after its sale date (usually one or two runs), and a store
    record to every run from the day after its delivery. Store records are
    summed per (first run that sees them, product) and then added up along the
    run dates, so the rows in between are about as many as those of the result.
    The result has one row per
    (run_date, product_id) with rows in that run, equal to what
    :func:`consolidate` gives for each run alone.
    """
    keep = ["product_id", "quantity", "sale_amount"]
    online = drop_incomplete(online_sales, ["sale_date", *SALES_COLUMNS])
    o_lo = F.greatest(F.lit(first), F.date_add(_utc_day(F.col("recorded_at")), 1))
    o_hi = F.least(F.lit(last), F.date_add(F.col("sale_date"), 1))
    online_runs = (online.where(o_lo <= o_hi)
                   .select(F.explode(F.sequence(o_lo, o_hi)).alias("run_date"), *keep))
    store = drop_incomplete(store_sales, SALES_COLUMNS)
    s_lo = F.greatest(F.lit(first), F.date_add(_utc_day(F.col("delivered_at")), 1))
    first_seen = (store.where(s_lo <= F.lit(last))
                  .groupBy(s_lo.alias("first_run"), "product_id")
                  .agg(F.sum("quantity").alias("quantity"), F.sum("sale_amount").alias("sale_amount")))
    # From one addition to the day before the next, a product's sums stay the same.
    by_product = Window.partitionBy("product_id").orderBy("first_run")
    so_far = by_product.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.date_sub(F.lead("first_run").over(by_product), 1), F.lit(last))
    store_runs = first_seen.select(
        "first_run", until.alias("until"), "product_id", F.sum("quantity").over(so_far).alias("quantity"),
        F.sum("sale_amount").over(so_far).alias("sale_amount"),
    ).select(F.explode(F.sequence("first_run", "until")).alias("run_date"), *keep)
    runs = online_runs.unionByName(store_runs)
    return totals_by_product(runs, keys=["run_date", "product_id"])


def backfill_refresh(spark: SparkSession, tables_dir: str, first_date: dt.date | str,
                     last_date: dt.date | str, out_dir: str | None = None,
                     warehouse_dir: str | None = None,
                     chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Apply the daily refresh for each run date from ``first_date`` to ``last_date``.

    Run D sees only online rows recorded before D 00:00 UTC and store files
    delivered before then, as a run on that day would have. All runs'
    totals are computed in one pass and staged by run date; then each run
    date is one upsert and one commit, in date order, reading only its own
    totals. Products that a later run has totalled keep those totals. Dates
    already refreshed or backfilled are skipped, so a restarted backfill
    resumes at the first date not yet loaded.
    """
    first, last = as_date(first_date), as_date(last_date)
    if last < first:
        raise ValueError("last_date is before first_date")
    out_dir = out_dir or run_folder(spark, "backfill_refresh")
    table = warehouse_table(spark, tables_dir, warehouse_dir or f"{out_dir}/warehouse")
    done = table.committed_run_dates("daily", "backfill")
    pending = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    pending = [d for d in pending if str(d) not in done]
    if not pending:
        return table.read()
    sources = Sources.read(spark, tables_dir)
    stage = attempt_folder(out_dir)
    records, files = stage_store_records(spark, sources, f"{stage}/store_records", chunk_lines)
    write_quarantine(records, files, f"{stage}/quarantine")
    runs_path = f"{stage}/totals_by_run_date"
    (totals_by_run_date(sources.online_sales, records.where(F.col("reason").isNull()),
                        pending[0], last)
     .hint("rebalance", "run_date").write.partitionBy("run_date").parquet(runs_path))
    runs = spark.read.parquet(runs_path)
    for day in pending:
        totals = runs.where(F.col("run_date") == F.lit(day)).drop("run_date")
        commit_run(table, totals, day, "backfill")
    return table.read()


# SQL stating the same result (DuckDB dialect, tables as views; used by tests)
# for the online extract; {run_date} is an ISO date.
EXTRACT_ONLINE_SQL = """
SELECT product_id, quantity, sale_amount
FROM online_sales
WHERE sale_date >= DATE '{run_date}' - INTERVAL 1 DAY
"""
