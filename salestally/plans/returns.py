"""Which sales returned units came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salestally.operators.dedupe import distinct_by_key
from salestally.session import run_folder
from salestally.sources.tables import read_table

#: A product's rows are put in order within spans of this length, and its spans among each other.
SPAN_SECONDS = 3600
#: Units of one product that are matched in one place.
BLOCK_UNITS = 100_000

_FIRST, _HERE = Window.unboundedPreceding, Window.currentRow


def unit_ranges(online_sales: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """The units that each row sold or took back, as a range of the product's units in order of sale.

    Sales number the units of a product from 0 on. A return takes the next units that no return has
    taken, as far as they are sold by then; the rest is ``unmatched`` for good. So what all earlier returns
    lacked is the most by which returned units ever exceeded sold ones, and running sums and maxima
    give every range: within spans of time first, then over a product's spans.
    """
    rows = distinct_by_key(
        online_sales.where("product_id IS NOT NULL AND quantity <> 0").select(
            "sale_id", "product_id", "quantity", "recorded_at",
            (F.col("sale_amount").cast("double") / F.col("quantity")).alias("unit_price"),
            F.floor(F.unix_micros("recorded_at") / (span_seconds * 1_000_000)).alias("span")), ["sale_id"])
    in_span = Window.partitionBy("product_id", "span").orderBy("recorded_at", "sale_id")
    zero, excess = F.lit(0).cast("long"), F.col("returned") - F.col("sold")
    rows = rows.withColumns({
        "sold": F.sum(F.greatest("quantity", zero)).over(in_span.rowsBetween(_FIRST, _HERE)),
        "returned": F.sum(F.greatest(-F.col("quantity"), zero)).over(in_span.rowsBetween(_FIRST, _HERE)),
    }).withColumn("excess_before", F.max(excess).over(in_span.rowsBetween(_FIRST, -1)))

    earlier = Window.partitionBy("product_id").orderBy("span").rowsBetween(_FIRST, -1)
    spans = (rows.groupBy("product_id", "span")
             .agg(F.max("sold").alias("sold"), F.max("returned").alias("returned"), F.max(excess).alias("excess"))
             .withColumns({"sold_0": F.coalesce(F.sum("sold").over(earlier), zero),
                           "returned_0": F.coalesce(F.sum("returned").over(earlier), zero)})
             .withColumn("lacking_0", F.max(F.col("returned_0") - F.col("sold_0") + F.col("excess")).over(earlier))
             .select("product_id", "span", "sold_0", "returned_0", "lacking_0"))

    sold, returned = F.col("sold_0") + F.col("sold"), F.col("returned_0") + F.col("returned")
    lacking = F.greatest(zero, "lacking_0", F.col("returned_0") - F.col("sold_0") + F.col("excess_before"))
    is_sale = F.col("quantity") > 0
    return (rows.join(spans, ["product_id", "span"])
            .withColumn("unmatched", F.when(is_sale, zero).otherwise(F.greatest(zero, returned - sold - lacking)))
            .withColumn("start", F.when(is_sale, sold - F.col("quantity")).otherwise(
                returned + F.col("quantity") - lacking))
            .select("product_id", "sale_id", "quantity", "unit_price", "unmatched", "start",
                    (F.col("start") + F.abs("quantity") - F.col("unmatched")).alias("end")))


def matched_units(ranges: DataFrame, block_units: int = BLOCK_UNITS) -> DataFrame:
    """Every sale and return whose :func:`unit_ranges` overlap, with the units they share.

    Both kinds of ranges lie end to end, so each overlap begins where one of them does: with the
    latest sale and the latest return that have begun by then. These are found within blocks of units
    and handed on from block to block; no pairs are tried.
    """
    kinds = {"sale": F.col("quantity") > 0, "return": F.col("quantity") < 0}
    starts = (ranges.where("end > start")
              .select("product_id", F.floor(F.col("start") / block_units).alias("block"), "start",
                      *(F.when(of, F.struct("start", "end", "sale_id", "unit_price")).alias(kind)
                        for kind, of in kinds.items()))
              .repartition("product_id", "block")
              .groupBy("product_id", "block", "start").agg(*(F.max(kind).alias(kind) for kind in kinds)))
    earlier = Window.partitionBy("product_id").orderBy("block").rowsBetween(_FIRST, -1)
    blocks = (starts.groupBy("product_id", "block").agg(*(F.max(kind).alias(kind) for kind in kinds))
              .select("product_id", "block", *(F.max(kind).over(earlier).alias(f"{kind}_0") for kind in kinds)))
    so_far = Window.partitionBy("product_id", "block").orderBy("start").rowsBetween(_FIRST, _HERE)
    begun = (starts.select("product_id", "block", "start", *(F.max(kind).over(so_far).alias(kind) for kind in kinds))
             .join(blocks, ["product_id", "block"])
             .select("product_id", "start", *(F.greatest(kind, f"{kind}_0").alias(kind) for kind in kinds)))
    return begun.where("return.end > start").select(
        "product_id", "sale", "return", (F.least("sale.end", "return.end") - F.col("start")).alias("units"))


def match_returns_to_sales(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Returned online units matched to the oldest sales of the product that aren't returned yet.

    One row per return and sale with units in common: how many, what was refunded for them and what
    had been paid. Units returned before enough were sold stay unmatched, in a row without a sale.
    A sale inserted twice counts once.
    """
    path = f"{out_dir or run_folder(spark, 'match_returns_to_sales')}/unit_ranges"
    unit_ranges(read_table(spark, tables_dir, "online_sales")).write.parquet(path)
    ranges = spark.read.parquet(path)
    refunded = F.col("units") * F.col("return.unit_price")
    matched = matched_units(ranges).select(
        F.col("return.sale_id").alias("return_id"), F.col("sale.sale_id").alias("sale_id"), "product_id", "units",
        refunded.alias("refunded"), (F.col("units") * F.col("sale.unit_price")).alias("paid"))
    unmatched = ranges.where("unmatched > 0").select(
        F.col("sale_id").alias("return_id"), F.lit(None).cast("long").alias("sale_id"), "product_id",
        F.col("unmatched").alias("units"), (F.col("unmatched") * F.col("unit_price")).alias("refunded"),
        F.lit(None).cast("double").alias("paid"))
    return matched.unionByName(unmatched)
