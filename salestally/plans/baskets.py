"""What store customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestally.operators.dedupe import copies_of_files
from salestally.plans.daily import Sources
from salestally.session import run_folder
from salestally.sources.store_files import parse_store_files

#: Products of one receipt that are paired in one place.
BLOCK_PRODUCTS = 200
_RECEIPT = ("file_name", "receipt_no")


def purchases(sources: Sources) -> DataFrame:
    """Each product on each store receipt once: file_name, receipt_no, product_id.

    Only records with a quantity above 0 count; files delivered again are left out.
    """
    copies = copies_of_files(sources.store_files, sources.store_lines).select("file_name")
    parse = parse_store_files(sources.store_files.join(copies, "file_name", "left_anti"),
                              sources.store_lines.join(copies, "file_name", "left_anti"), more=["receipt_no"])
    return (parse.sales().where("receipt_no IS NOT NULL AND product_id IS NOT NULL AND quantity > 0")
            .select(*_RECEIPT, "product_id").distinct())


def pairs_on_receipts(bought: DataFrame, sizes: DataFrame, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """One row per receipt and two of its products: product_a below product_b.

    ``sizes`` has the number of ``products`` per receipt. A large receipt's products are
    dealt into blocks; every block meets itself and every other one under a key of its own, so
    that the pairs of one receipt are made in many tasks.
    """
    blocks = F.ceil(F.col("products") / block).cast("int")
    own = F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int")
    dealt = (bought.join(sizes.where("products > 1").select(*_RECEIPT, blocks.alias("blocks")), list(_RECEIPT))
             .select(*_RECEIPT, "product_id", own.alias("own"),
                     F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select(*_RECEIPT, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "own", "product_id"))
    place = [*_RECEIPT, "low", "high"]
    other = dealt.select(*place, F.col("own").alias("other_own"), F.col("product_id").alias("product_b"))
    return (dealt.withColumnRenamed("product_id", "product_a").join(other, place)
            .where("product_a < product_b AND (low = high OR own <> other_own)").select("product_a", "product_b"))


def products_bought_together(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Products that share store receipts, with how much more often than chance (lift).

    One row per two products with a receipt in common: receipts with both, and lift, which is
    1 where the two meet as often as independent products would.
    """
    out_dir = out_dir or run_folder(spark, "products_bought_together")
    purchases(Sources.read(spark, tables_dir)).write.parquet(f"{out_dir}/purchases")
    bought = spark.read.parquet(f"{out_dir}/purchases")
    bought.groupBy(*_RECEIPT).agg(F.count(F.lit(1)).alias("products")).write.parquet(f"{out_dir}/receipts")
    sizes = spark.read.parquet(f"{out_dir}/receipts")
    alone = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    both = pairs_on_receipts(bought, sizes).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("receipts"))
    lift = F.col("receipts") * F.lit(sizes.count()) / (F.col("n_a") * F.col("n_b"))
    return (both.join(alone.toDF("product_a", "n_a"), "product_a").join(alone.toDF("product_b", "n_b"), "product_b")
            .select("product_a", "product_b", "receipts", lift.alias("lift")))
