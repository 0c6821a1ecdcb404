"""Finding and removing repeated input: double inserts and redelivered files.

All three operators aggregate with partial (map-side) combining, so a key
or a set of copies that holds a large share of the rows is folded inside
each map task before anything is shuffled, and no set of copies is ever
expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FINGERPRINT = T.DecimalType(38, 0)


def repeated_keys(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                  count_name: str = "copies") -> DataFrame:
    """Keys that occur in more than one row, with the count and the rows' values.

    Meant for rows that are equal whenever their keys are (double inserts),
    so any row's values stand for all of them.
    """
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias(count_name), *[F.first(v).alias(v) for v in values])
            .where(F.col(count_name) > 1))


def distinct_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, other rows untouched (rows sharing a key are copies)."""
    return df.dropDuplicates(list(keys)).select(*df.columns)


def file_fingerprints(store_lines: DataFrame) -> DataFrame:
    """Per file: its number of lines and two 64-bit hashes of its content.

    Each line is hashed together with its line number by two independent
    hash functions and the hashes are summed exactly per file, so equal
    files have equal fingerprints regardless of the order rows are read in,
    and any change to a line's text, case, spaces or carriage returns
    changes them. The sums are partial aggregates; a huge file folds
    inside each map task.
    """
    h1 = F.xxhash64("line_no", "line").cast(_FINGERPRINT)
    h2 = F.xxhash64(F.lit("salestally"), "line", "line_no").cast(_FINGERPRINT)
    return store_lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2"))


def copies_of_files(store_files: DataFrame, store_lines: DataFrame) -> DataFrame:
    """Files that repeat an earlier file of the same store and business date.

    Files are copies when they have the same store_code, business_date and
    content (same lines at the same line numbers; decided by line count
    and a 128-bit content fingerprint). The original of each set is the
    one delivered first, ties to the smaller file_name; one row per other
    member names it.
    """
    prints = file_fingerprints(store_lines)
    zero = F.lit(0).cast(_FINGERPRINT)
    files = (store_files.select("file_name", "store_code", "business_date", "delivered_at")
             .join(prints, "file_name", "left")
             .select("file_name", "store_code", "business_date", "delivered_at",
                     F.coalesce("n_lines", F.lit(0).cast("bigint")).alias("n_lines"),
                     F.coalesce("h1", zero).alias("h1"), F.coalesce("h2", zero).alias("h2")))
    content = ["store_code", "business_date", "n_lines", "h1", "h2"]
    originals = files.groupBy(*content).agg(
        F.min(F.struct("delivered_at", "file_name")).alias("first"),
        F.count(F.lit(1)).alias("members"),
    ).where(F.col("members") > 1).select(*content, F.col("first.file_name").alias("original_file"))
    return (files.join(originals, content)
            .where(F.col("file_name") != F.col("original_file"))
            .select("file_name", "original_file", "store_code", "business_date", "delivered_at"))
