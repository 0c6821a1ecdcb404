"""Running per-product store totals that take in each store file once.

Every daily run counts all store records ever delivered, so re-reading the
whole file history each day makes the daily cost grow with the history.
This state keeps, per product, the exact sums of complete store records
and the number of files that contributed, plus the list of files already
taken. A run reads only files not yet taken, quarantines what cannot be
read, and commits the new totals, the file list and this run's quarantined
input as one version, so a run stopped at any point leaves the state
unchanged and the next run takes exactly the files not yet recorded. Sums of exact decimals add up, so the
totals equal those of reading all taken files at once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salestally.operators.sales import drop_incomplete
from salestally.schemas import SALES_COLUMNS, TOTAL_AMOUNT
from salestally.sinks.warehouse import WarehouseTable
from salestally.sources.store_files import DEFAULT_CHUNK_LINES, StoreParse, parse_store_files

STORE_TOTALS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("total_quantity", T.LongType()),
    T.StructField("total_sale_amount", TOTAL_AMOUNT),
    T.StructField("files", T.LongType()),
])
QUARANTINE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("raw_record", T.StringType()),
])
TAKEN_FILES = T.StructType([T.StructField("file_name", T.StringType())])


def take_new_store_files(spark: SparkSession, store_files: DataFrame, store_lines: DataFrame,
                         state_dir: str, select: Column | None = None,
                         chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Add the files of ``store_files`` (matching ``select``) not yet taken; return the totals.

    The records are typed once and staged; what cannot be read is committed
    with the totals and listed by :func:`quarantined_input`.
    """
    state = WarehouseTable(spark, state_dir)
    totals = state.read_part("totals", STORE_TOTALS)
    taken = state.read_part("files", TAKEN_FILES)
    if totals is None:
        totals = spark.createDataFrame([], STORE_TOTALS)
        taken = spark.createDataFrame([], TAKEN_FILES)

    candidates = store_files if select is None else store_files.where(select)
    new_files = candidates.join(taken, "file_name", "left_anti")
    names = new_files.select("file_name")
    lines = store_lines.join(names, "file_name", "left_semi")
    parse = parse_store_files(new_files, lines, chunk_lines)
    staged = f"{state.root}/staged-{uuid.uuid4().hex[:12]}"
    (parse.records
     .withColumn("raw_record", F.when(F.col("reason").isNotNull(), F.col("raw_record")))
     .write.parquet(staged))
    parse = StoreParse(files=parse.files, records=spark.read.parquet(staged))
    added = drop_incomplete(parse.sales(), SALES_COLUMNS).groupBy("product_id").agg(
        F.sum("quantity").alias("q"), F.sum("sale_amount").alias("a"),
        F.countDistinct("file_name").alias("f"))
    zero = {"q": F.lit(0).cast("bigint"), "a": F.lit(0).cast(TOTAL_AMOUNT),
            "f": F.lit(0).cast("bigint")}
    merged = totals.join(added, "product_id", "full_outer").select(
        "product_id",
        (F.coalesce("total_quantity", zero["q"]) + F.coalesce("q", zero["q"])).alias("total_quantity"),
        (F.coalesce("total_sale_amount", zero["a"]) + F.coalesce("a", zero["a"]))
        .cast(TOTAL_AMOUNT).alias("total_sale_amount"),
        (F.coalesce("files", zero["f"]) + F.coalesce("f", zero["f"])).alias("files"))
    state.commit_parts({"totals": merged, "files": taken.unionByName(new_files.select("file_name")),
                        "quarantine": parse.rejected()}, kind="take")
    return state.read_part("totals", STORE_TOTALS)


def quarantined_input(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every record and file that the runs behind ``state_dir`` set aside, each once."""
    log = WarehouseTable(spark, state_dir).commits()
    paths = [] if log is None else [r.path for r in log.select("path").collect()]
    if not paths:
        return spark.createDataFrame([], QUARANTINE)
    return spark.read.schema(QUARANTINE).parquet(*(f"{p}/quarantine" for p in paths))
