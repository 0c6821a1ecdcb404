"""CSV folders with a header row, written and read back exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def sink_csv(df: DataFrame, path: str, sort_keys: Sequence[str] | None = None,
             mode: str = "errorifexists") -> str:
    """Write ``df`` as a folder of CSV parts with a header row.

    The folder must not exist yet unless the caller asks for another
    ``mode`` (such as ``"overwrite"`` to replace an earlier export).

    With ``sort_keys`` the rows are range-partitioned and sorted, so the
    parts, taken in name order, hold the keys in ascending order. Quotes
    inside fields are doubled and white space is kept, so reading the
    folder back with :func:`read_csv_folder` returns the same values.
    """
    out = df.orderBy(*sort_keys) if sort_keys else df
    out.write.mode(mode).options(**_OPTIONS).csv(path)
    return path


def read_csv_folder(spark: SparkSession, path: str, schema: T.StructType,
                    multiline: bool = False) -> DataFrame:
    """Read a CSV folder written by :func:`sink_csv` with its known schema.

    The header is checked against the schema's names (a reordered or
    renamed column is an error rather than a silent swap).
    """
    return (spark.read.schema(schema).options(**_OPTIONS)
            .option("enforceSchema", "false").option("mode", "FAILFAST")
            .option("multiLine", "true" if multiline else "false")
            .csv(path))
