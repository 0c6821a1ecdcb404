"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salestally.llm.staging import staged


def are_stars(links: DataFrame) -> bool:
    """Whether each node of ``links`` (a, b) either has one link to a smaller node or is where such links end."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    return nodes.agg(F.count_if(F.expr("up > 1 OR (up = 1 AND down > 0)"))).first()[0] == 0


def components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (a, b) the smallest node it can reach: node, component.

    Alternates two steps until every component is a star around its smallest
    node (large-star and small-star): every node hands its larger, then its
    smaller neighbours to the smallest node it knows. Each round is a written
    table; only a count reaches the driver. The rounds grow with the logarithm
    of the longest path.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                         F.least("a", "b").alias("b")).distinct()
    links = staged(links, "links")
    while not are_stars(links):
        # Large star: every neighbour above a node links to the least around it.
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        links = (both.where("b > a").join(staged(least, "least"), "a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        # Small star: a node and its neighbours below it link to the least of these.
        links = staged(links, "links")
        least = staged(links.groupBy("a").agg(F.min("b").alias("least")), "least")
        links = (links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least).where("a <> b").distinct())
        links = staged(links, "links")
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select("b", "b").distinct()))
