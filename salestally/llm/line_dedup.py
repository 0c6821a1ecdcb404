"""Removing runs of lines that already stand earlier in the corpus.

Three consecutive lines form a window; windows overlap. A window that also
occurs earlier, in a document with a smaller doc_id or higher up in the same
one, is a repeat, and every line it covers goes. Single lines that recur on
their own, such as a heading, stay.

- Lines are compared without the white space around them; blank lines belong
  to no window and stay, so spacing doesn't hide a repeat.
- A text of fewer than three lines that aren't blank has no window and stays
  as it is, also an empty or null text.
- Rows with the same doc_id count as copies of one document: they don't make
  each other's lines repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salestally.llm.repeats import later_occurrences
from salestally.llm.staging import let, unused_name

WINDOW_LINES = 3


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def line_windows(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """One row per window of consecutive lines: doc_id, key_a, key_b, first, last."""
    filled = F.filter(
        F.transform(_lines(F.col("text")), lambda line, i: F.struct(
            i.alias("at"), F.trim(F.regexp_replace(line, r"[\t\r]", " ")).alias("line"))),
        lambda x: x.line != "")

    def windows(lines: Column) -> Column:
        starts = F.when(F.size(lines) >= window,
                        F.sequence(F.lit(0), F.size(lines) - window)).otherwise(
                            F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.struct(
            F.xxhash64(*[lines[i + k].line for k in range(window)]).alias("key_a"),
            F.xxhash64(F.lit(window), *[lines[i + k].line for k in reversed(range(window))])
            .alias("key_b"),
            lines[i].at.alias("first"), lines[i + window - 1].at.alias("last")))

    return docs.select("doc_id", F.inline(let(filled, windows)))


def dedup_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """``docs`` with repeated lines cut out of ``text``, and n_lines and n_removed_lines.

    All other columns stay. Columns of those two names are replaced.
    """
    covered = (later_occurrences(line_windows(docs, window), "repeated_lines")
               .groupBy("doc_id")
               .agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last"))))
                    .alias("covered")))
    gone = unused_name(docs, "covered")
    joined = docs.join(covered.withColumnRenamed("covered", gone), "doc_id", "left")
    n_lines = F.coalesce(F.size(_lines(F.col("text"))), F.lit(0))

    def kept(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(gone))
        return F.array_join(F.transform(left, lambda i: lines[i]), "\n")

    text = F.when(F.col(gone).isNull(), F.col("text")).otherwise(
        let(_lines(F.col("text")), kept))
    return (joined
            .withColumns({"text": text,
                          "n_lines": F.when(F.col("text").isNull(), 0).otherwise(n_lines)
                          .cast("long"),
                          "n_removed_lines": F.coalesce(F.size(gone), F.lit(0)).cast("long")})
            .drop(gone))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its repeated lines: doc_id, n_lines, n_removed_lines, text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "n_lines", "n_removed_lines", "text")
