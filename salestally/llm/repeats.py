"""Finding spans of text that occur earlier in the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salestally.llm.staging import staged


def later_occurrences(spans: DataFrame, name: str) -> DataFrame:
    """The spans whose key also stands earlier: at a smaller doc_id, or earlier in the document.

    ``spans`` has doc_id, key_a and key_b (two independent 64-bit hashes of
    the content, so that trillions of spans stay free of false matches),
    first and last (positions within the document). Each map task reduces a
    key to its earliest place before anything is shuffled, so a passage that
    stands in a third of all documents costs one row per task. Only keys seen
    twice are written out; the spans then join that table, and adaptive
    execution broadcasts it or splits a hot key as its size demands.
    """
    place = F.struct("doc_id", "first")
    earliest = (spans.groupBy("key_a", "key_b")
                .agg(F.min(place).alias("earliest"), F.count(F.lit(1)).alias("n"))
                .where("n > 1").drop("n"))
    return (spans.join(staged(earliest, name), ["key_a", "key_b"])
            .where(place > F.col("earliest"))
            .select("doc_id", "first", "last"))
