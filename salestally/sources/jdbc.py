"""Reading relational tables over JDBC in parallel slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              predicates: list[str] | None = None) -> DataFrame:
    """Read a table (or an aliased subquery) over JDBC.

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries; the first and last ranges are open-ended and the first
    also takes nulls, so the slices cover every row exactly once. With
    ``predicates``, each predicate is one slice (they must not overlap).
    Filters and column selections applied to the result are pushed into
    the queries.
    """
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)


def scan_totals_jdbc(spark: SparkSession, url: str, table: str = "sales_aggregated",
                     properties: dict[str, str] | None = None) -> DataFrame:
    """Every row and column of the warehouse totals table in a database."""
    return scan_jdbc(spark, url, table, properties)
