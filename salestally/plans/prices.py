"""What products cost: online against stores, and over time."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salestally.plans.daily import Sources
from salestally.schemas import TOTAL_AMOUNT
from salestally.sources.tables import read_table


def _priced(online_sales: DataFrame) -> DataFrame:
    """Online rows that tell a price, with their unit_price."""
    return (online_sales
            .where("product_id IS NOT NULL AND sale_date IS NOT NULL AND quantity > 0 AND sale_amount > 0")
            .withColumn("unit_price", F.col("sale_amount").cast("double") / F.col("quantity")))


def store_against_online_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, what store customers paid and what the same units would have cost online that day.

    A day's online price is that of the latest online sale up to that day. Store records
    from before a product's first online sale are left out. Both channels are first reduced to a row per
    product and day, so the search for the latest price sees one row per day, however well a product sells.
    """
    sources = Sources.read(spark, tables_dir)
    paid = (sources.store().sales().where("product_id IS NOT NULL AND sale_amount IS NOT NULL AND quantity > 0")
            .groupBy("product_id", F.col("business_date").alias("day"))
            .agg(F.sum("quantity").alias("units"), F.sum("sale_amount").alias("amount")))
    online = (_priced(sources.online_sales).groupBy("product_id", F.col("sale_date").alias("day"))
              .agg(F.max(F.struct("recorded_at", "sale_id", "unit_price")).alias("latest"))
              .select("product_id", "day", F.col("latest.unit_price").alias("unit_price")))
    up_to_day = Window.partitionBy("product_id").orderBy("day")
    return (paid.join(online, ["product_id", "day"], "full_outer")
            .withColumn("unit_price", F.last("unit_price", ignorenulls=True).over(up_to_day))
            .where("units IS NOT NULL AND unit_price IS NOT NULL").groupBy("product_id")
            .agg(F.sum("units").alias("units"), F.sum("amount").cast(TOTAL_AMOUNT).alias("store_amount"),
                 F.sum(F.col("units") * F.col("unit_price")).alias("online_amount")))


def level_starts(values: np.ndarray, penalty: float) -> list[int]:
    """Where the runs begin that cut ``values`` at the least cost, the first one at 0.

    The cost is the sum of squared differences from each run's mean, and ``penalty`` for each cut.
    Starts that can't be part of a best cut any more are dropped on the way, which
    keeps the search short where levels change now and then.
    """
    centred = values - values.mean()
    sums = np.concatenate([[0.0], np.cumsum(centred)])
    squares = np.concatenate([[0.0], np.cumsum(centred ** 2)])
    best, came_from = np.full(len(values) + 1, -penalty), np.zeros(len(values) + 1, int)
    starts = np.array([0])
    for end in range(1, len(values) + 1):
        cost = best[starts] + squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        least = cost.argmin()
        best[end], came_from[end] = cost[least] + penalty, starts[least]
        starts = np.append(starts[cost <= best[end]], end)
    found = [int(came_from[-1])]
    while found[-1]:
        found.append(int(came_from[found[-1]]))
    return found[::-1]


def price_level_changes(spark: SparkSession, tables_dir: str, penalty: float = 0.1) -> DataFrame:
    """When products' online prices moved to a new level, and from what to what.

    A product's daily prices are the medians of its unit prices. Their logarithms are cut into runs of
    about equal values (:func:`level_starts`); a higher ``penalty`` finds fewer and larger
    changes. One row per cut: the first day at the new level, and the two levels' mean prices.

    Equal prices are counted before the medians are taken, and a product then has one value per day.
    """
    @F.pandas_udf("starts array<int>, levels array<double>")
    def levels(series: pd.Series) -> pd.DataFrame:
        starts = [level_starts(values, penalty) for values in series]
        means = [[float(run.mean()) for run in np.split(values, at[1:])] for values, at in zip(series, starts)]
        return pd.DataFrame({"starts": starts, "levels": means})

    daily = (_priced(read_table(spark, tables_dir, "online_sales"))
             .groupBy("product_id", "sale_date", "unit_price").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("product_id", "sale_date").agg(F.percentile("unit_price", F.lit(0.5), F.col("n")).alias("price")))
    series = (daily.groupBy("product_id")
              .agg(F.sort_array(F.collect_list(F.struct("sale_date", F.log("price").alias("value")))).alias("days"))
              .where(F.size("days") > 1)
              .select("product_id", "days.sale_date", levels("days.value").alias("found")))
    return (series.select("product_id", "sale_date", "found", F.posexplode("found.starts").alias("run", "start"))
            .where("run > 0")
            .select("product_id", F.col("sale_date")[F.col("start")].alias("changed_on"),
                    F.exp(F.col("found.levels")[F.col("run") - 1]).alias("old_price"),
                    F.exp(F.col("found.levels")[F.col("run")]).alias("new_price")))
