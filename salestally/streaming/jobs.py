"""Structured Streaming jobs that keep totals current as input arrives.

Each job reads its source table folder as a file stream (a new Parquet
file is a new delivery) and handles every micro-batch with
``foreachBatch``. Per-batch work is an ordinary batch plan: parse, drop
incomplete rows, aggregate with partial sums, then merge into a state
table that is committed once per batch and tagged with the batch id.

Exactly once: Spark's checkpoint records which files each batch read and
replays an unfinished batch with the same id after a restart; a batch id
that already has a state commit is skipped, so nothing counts twice and
nothing is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salestally.functions.dates import utc_midnight
from salestally.operators.sales import drop_incomplete, totals_by_product
from salestally.operators.upsert import upsert_by_key
from salestally.schemas import (
    ONLINE_SALES,
    SALES_COLUMNS,
    STORE_FILES,
    TOTAL_AMOUNT,
    TOTALS,
    WAREHOUSE_TOTALS,
)
from salestally.session import run_folder
from salestally.sinks.warehouse import WarehouseTable
from salestally.plans.store_state import STORE_TOTALS, take_new_store_files
from salestally.sources.store_files import DEFAULT_CHUNK_LINES
from salestally.sources.tables import read_table, table_path


def add_totals(state: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Running totals plus one batch's totals, per key (full outer join, exact sums)."""
    s = state.select(*keys, F.col("total_quantity").alias("_sq"), F.col("total_sale_amount").alias("_sa"))
    d = delta.select(*keys, F.col("total_quantity").alias("_dq"), F.col("total_sale_amount").alias("_da"))
    joined = s.join(d, list(keys), "full_outer")
    zero_q, zero_a = F.lit(0).cast("bigint"), F.lit(0).cast(TOTAL_AMOUNT)
    return joined.select(
        *keys,
        (F.coalesce("_sq", zero_q) + F.coalesce("_dq", zero_q)).alias("total_quantity"),
        (F.coalesce("_sa", zero_a) + F.coalesce("_da", zero_a)).cast(TOTAL_AMOUNT).alias("total_sale_amount"))


def _run(stream: DataFrame, handle, checkpoint_dir: str) -> None:
    """Process all that has arrived since the last run, then stop."""
    (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
     .trigger(availableNow=True).start().awaitTermination())


def _file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    """A stream of the Parquet files at ``path``, a table folder or a single file.

    The last character is written as a one-letter glob class so the file
    source accepts a single file as well as a folder of parts.
    """
    path = path.rstrip("/")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def stream_store_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None,
                        chunk_lines: int = DEFAULT_CHUNK_LINES,
                        store_files_path: str | None = None) -> DataFrame:
    """Per-product store totals, kept current as store files are delivered.

    The store_files table (or ``store_files_path``) is watched as a stream
    of delivered files. Each batch's files are taken into the running
    totals of :mod:`salestally.plans.store_state` (``out_dir/state``):
    files already taken are skipped, so a replayed batch adds nothing, and
    unreadable records and files are committed with the totals. Returns the
    totals as committed after the last batch.
    """
    out_dir = out_dir or run_folder(spark, "stream_store_totals")
    store_files_path = store_files_path or table_path(tables_dir, "store_files")
    store_lines = read_table(spark, tables_dir, "store_lines")
    state_dir = f"{out_dir}/state"

    def handle(batch: DataFrame, batch_id: int) -> None:
        take_new_store_files(spark, batch, store_lines, state_dir, chunk_lines=chunk_lines)

    _run(_file_stream(spark, store_files_path, STORE_FILES, max_files_per_trigger), handle,
         f"{out_dir}/checkpoint")
    totals = WarehouseTable(spark, state_dir).read_part("totals", STORE_TOTALS)
    if totals is None:
        return spark.createDataFrame([], TOTALS)
    return totals.select(*TOTALS.fieldNames())


_DAY_TOTALS = T.StructType([
    T.StructField("sale_date", T.DateType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("total_quantity", T.LongType()),
    T.StructField("total_sale_amount", TOTAL_AMOUNT),
])
_LATE = T.StructType([T.StructField("late_rows", T.LongType())])


def stream_online_daily_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               close_after_days: int = 3,
                               max_files_per_trigger: int | None = None,
                               online_sales_path: str | None = None) -> DataFrame:
    """Per sale date and product, online totals that close a fixed time after the day.

    The totals of sale date S close at S + ``close_after_days`` days, 00:00
    UTC: a row counts only when it was recorded before then; later rows are
    dropped and counted. The stream's clock is the latest recorded_at seen;
    when it passes a day's closing time, that day's totals are emitted once
    and leave the open state. Each batch commits one version of the state
    table in ``out_dir/state`` holding the open totals, the totals closed by
    that batch and its count of late rows. Returns all totals: closed days
    and those still open.
    """
    out_dir = out_dir or run_folder(spark, "stream_online_daily_totals")
    online_sales_path = online_sales_path or table_path(tables_dir, "online_sales")
    state = WarehouseTable(spark, f"{out_dir}/state")
    keys = ["sale_date", "product_id"]
    if state.latest() is None:
        empty = spark.createDataFrame([], _DAY_TOTALS)
        state.commit_parts({"open": empty, "closed": empty,
                            "late": spark.createDataFrame([], _LATE)}, kind="initial")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if state.has_batch(batch_id):
            return
        head = state.latest()
        rows = drop_incomplete(batch, ["sale_date", *SALES_COLUMNS]).withColumn(
            "closes_at", utc_midnight(F.date_add(F.col("sale_date"), close_after_days)))
        late = F.col("recorded_at") >= F.col("closes_at")
        stats = rows.agg(F.max(F.unix_micros("recorded_at")).alias("clock"),
                         F.count(F.when(late, F.lit(1))).alias("late_rows")).collect()[0]
        clocks = [int(c) for c in (head.clock, stats.clock) if c is not None]
        clock = max(clocks) if clocks else None
        delta = totals_by_product(rows.where(~late), keys=keys)
        merged = add_totals(state.read_part("open", _DAY_TOTALS), delta, keys)
        closing = F.lit(False)
        if clock is not None:
            closes = utc_midnight(F.date_add(F.col("sale_date"), close_after_days))
            closing = F.unix_micros(closes) <= F.lit(clock)
        late_count = spark.range(1).select(F.lit(int(stats.late_rows)).cast("long").alias("late_rows"))
        state.commit_parts({"open": merged.where(~closing), "closed": merged.where(closing),
                            "late": late_count},
                           kind="batch", batch_id=batch_id,
                           clock=None if clock is None else str(clock))

    _run(_file_stream(spark, online_sales_path, ONLINE_SALES, max_files_per_trigger), handle,
         f"{out_dir}/checkpoint")
    return daily_totals_so_far(spark, out_dir)


def _committed_paths(state: WarehouseTable) -> list[str]:
    log = state.commits()
    return [] if log is None else [r.path for r in log.select("path").collect()]


def daily_totals_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    """Closed and open totals of a :func:`stream_online_daily_totals` run, one row per key.

    Closed totals come from every committed batch; a day closed twice (rows
    out of recorded_at order) adds its parts.
    """
    state = WarehouseTable(spark, f"{out_dir}/state")
    closed = spark.read.schema(_DAY_TOTALS).parquet(*[f"{p}/closed" for p in _committed_paths(state)])
    parts = state.read_part("open", _DAY_TOTALS).unionByName(closed)
    return totals_by_product(parts.withColumnsRenamed(
        {"total_quantity": "quantity", "total_sale_amount": "sale_amount"}),
        keys=["sale_date", "product_id"])


def late_rows_dropped(spark: SparkSession, out_dir: str) -> int:
    """Rows a :func:`stream_online_daily_totals` run dropped as recorded too late."""
    state = WarehouseTable(spark, f"{out_dir}/state")
    late = spark.read.schema(_LATE).parquet(*[f"{p}/late" for p in _committed_paths(state)])
    return int(late.agg(F.sum("late_rows")).collect()[0][0] or 0)


def stream_online_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None,
                         online_sales_path: str | None = None) -> DataFrame:
    """Upsert each arriving batch's per-product online totals into the warehouse table.

    Like the daily load, a product's totals in a batch replace its stored
    totals; products the batch does not touch keep their rows, and new
    products are stamped with the batch's latest recorded_at. The table
    starts from the sales_aggregated table and gets one commit per batch.
    """
    out_dir = out_dir or run_folder(spark, "stream_online_upsert")
    online_sales_path = online_sales_path or table_path(tables_dir, "online_sales")
    table = WarehouseTable(spark, f"{out_dir}/warehouse")
    if table.latest() is None:
        table.adopt(table_path(tables_dir, "sales_aggregated"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        rows = drop_incomplete(batch, SALES_COLUMNS)
        totals = totals_by_product(rows)
        stamp = rows.agg(F.max("recorded_at")).collect()[0][0]
        new = upsert_by_key(table.read(), totals, keys=["product_id"], keep=["created_at"],
                            default={"created_at": F.lit(stamp).cast("timestamp")})
        table.commit(new.select(*WAREHOUSE_TOTALS.fieldNames()), kind="batch", batch_id=batch_id)

    _run(_file_stream(spark, online_sales_path, ONLINE_SALES, max_files_per_trigger), handle,
         f"{out_dir}/checkpoint")
    return table.read()


_LAST_DELIVERIES = T.StructType([
    T.StructField("store_code", T.StringType()),
    T.StructField("last_delivery", T.TimestampType()),
    T.StructField("alarmed", T.BooleanType()),
])
_ALARMS = T.StructType([
    T.StructField("store_code", T.StringType()),
    T.StructField("last_delivery", T.TimestampType()),
    T.StructField("deadline", T.TimestampType()),
])
_MICROS_PER_DAY = 86_400_000_000


def store_feed_alarms(spark: SparkSession, tables_dir: str, days: int = 7, out_dir: str | None = None,
                      max_files_per_trigger: int | None = None,
                      store_files_path: str | None = None) -> DataFrame:
    """An alarm for every store that delivers nothing for more than ``days`` days (1 at least).

    store_files is watched as a stream in the order of delivery, and the latest delivery of
    any store is its clock. A store's alarm is raised in the batch in which the clock passes its
    deadline, once per silence. Each batch commits its alarms with every store's last delivery
    (``out_dir/state``), so neither the batches' sizes nor a restart change the alarms.

    Silences are longer than a day. So a batch is first reduced to each store's first and last
    delivery of a day, and a store that sends most files is folded in many tasks.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    out_dir = out_dir or run_folder(spark, "store_feed_alarms")
    state = WarehouseTable(spark, f"{out_dir}/state")
    if state.latest() is None:
        state.commit_parts({"stores": spark.createDataFrame([], _LAST_DELIVERIES),
                            "alarms": spark.createDataFrame([], _ALARMS)}, kind="initial")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if state.has_batch(batch_id):
            return
        arrived = F.unix_micros("delivered_at")
        clocks = [batch.agg(F.max(arrived)).first()[0], state.latest().clock]
        clock = max((int(c) for c in clocks if c is not None), default=None)
        seen = (batch.groupBy("store_code", F.floor(arrived / _MICROS_PER_DAY).alias("day"))
                .agg(F.min(arrived).alias("first"), F.max(arrived).alias("last"))
                .select("store_code", "first", "last", F.lit(False).alias("alarmed")))
        last = F.unix_micros("last_delivery")
        known = state.read_part("stores", _LAST_DELIVERIES).select(
            "store_code", last.alias("first"), last.alias("last"), "alarmed")
        following = F.lead("first").over(Window.partitionBy("store_code").orderBy("first", "last"))
        deadline = F.col("last") + days * _MICROS_PER_DAY
        rows = (known.unionByName(seen).withColumn("following", following)
                .withColumn("silent", F.coalesce("following", F.lit(clock).cast("long")) > deadline))
        since = F.timestamp_micros("last").alias("last_delivery")
        state.commit_parts({
            "stores": rows.where("following IS NULL").select("store_code", since, F.expr("alarmed OR silent").alias("alarmed")),
            "alarms": rows.where("silent AND NOT alarmed").select(
                "store_code", since, F.timestamp_micros(deadline).alias("deadline")),
        }, kind="batch", batch_id=batch_id, clock=None if clock is None else str(clock))

    _run(_file_stream(spark, store_files_path or table_path(tables_dir, "store_files"), STORE_FILES,
                      max_files_per_trigger), handle, f"{out_dir}/checkpoint")
    return spark.read.schema(_ALARMS).parquet(*[f"{p}/alarms" for p in _committed_paths(state)])
