"""Removing passages that already stand earlier in the corpus, by runs of sentences.

A passage is a run of one or more sentences with sixteen words or more. If it also
occurs earlier, in a document with a smaller doc_id or higher up in the same one, it
is a repeat, and all its sentences go. The word minimum keeps short sentences that
meet by chance ("It was. So it is.").

Only the shortest passages that start or end at a sentence are compared. They cover
every longer one: any sentence of a repeated passage lies in a shortest one that
starts or ends within it.

- A sentence ends at ``.``, ``!`` or ``?`` before white space, or at a line end.
- White space around sentences doesn't count in comparisons.
- Null, empty and very short texts hold no passage and stay as they are.
- Rows with the same doc_id count as copies of one document: they don't make
  each other's sentences repeats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salestally.llm.repeats import later_occurrences
from salestally.llm.staging import unused_name

MIN_RUN_WORDS = 16

_END = re.compile(r"(?<=[.!?])\s+|\n\s*")
_RUNS = "doc_id long, key_a long, key_b long, first int, last int"
#: Runs per Arrow batch sent back to Spark.
_BATCH_RUNS = 200_000


def sentence_runs(text: str, min_words: int) -> Iterator[tuple[int, int, bytes]]:
    """(start, end, digest) of the shortest runs that start or end at each sentence; end includes white space."""
    bounds = [0, *(m.end() for m in _END.finditer(text))]
    if bounds[-1] < len(text):
        bounds.append(len(text))
    starts, ends, digests, before = [], [], [], [0]
    for start, end in zip(bounds, bounds[1:]):
        words = text[start:end].split()
        if words:
            starts.append(start)
            ends.append(end)
            digests.append(xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "replace")))
            before.append(before[-1] + len(words))
    runs, first, last = set(), 0, 0
    for i in range(len(starts)):
        while last < len(starts) and before[last] - before[i] < min_words:
            last += 1
        if before[last] - before[i] >= min_words:
            runs.add((i, last))
        while before[i + 1] - before[first + 1] >= min_words:
            first += 1
        if before[i + 1] - before[first] >= min_words:
            runs.add((first, i + 1))
    for first, last in runs:
        yield starts[first], ends[last - 1], xxhash.xxh3_128_digest(b"".join(digests[first:last]))


def text_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """One row per run: doc_id, key_a, key_b (its 128-bit digest), first, last (character offsets)."""
    def batch(ids: list, places: list, digests: list) -> pa.RecordBatch:
        keys = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        at = np.array(places, np.int32).reshape(-1, 2)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1]),
             pa.array(at[:, 0]), pa.array(at[:, 1])],
            names=["doc_id", "key_a", "key_b", "first", "last"])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, places, digests = [], [], []
        for b in batches:
            for doc_id, text in zip(b["doc_id"].to_pylist(), b["text"]):
                for start, end, digest in sentence_runs(text.as_py() or "", min_words):
                    ids.append(doc_id)
                    places.append((start, end))
                    digests.append(digest)
                if len(ids) >= _BATCH_RUNS:
                    yield batch(ids, places, digests)
                    ids, places, digests = [], [], []
        yield batch(ids, places, digests)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(runs, _RUNS)


def _cut(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.Series:
    """Texts without the union of their covered spans."""
    def one(text: str | None, first: np.ndarray | None, last: np.ndarray | None) -> str | None:
        if text is None or first is None:
            return text
        kept, end = [], 0
        for start, stop in sorted(zip(first, last)):
            if start > end:
                kept.append(text[end:start])
            end = max(end, stop)
        return "".join([*kept, text[end:]])

    return pd.Series([one(*row) for row in zip(texts, firsts, lasts)], dtype=object)


def dedup_passages(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; all other columns stay."""
    covered = (later_occurrences(text_runs(docs, min_words), "repeated_runs")
               .groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("covered")))
    gone = unused_name(docs, "covered")
    spans, cut = F.col(gone), F.pandas_udf(_cut, T.StringType())
    return (docs.join(covered.withColumnRenamed("covered", gone), "doc_id", "left")
            .withColumn("text", F.when(spans.isNull(), F.col("text")).otherwise(
                cut("text", spans["first"], spans["last"])))
            .drop(gone))


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its repeated passages: doc_id, n_removed_chars, text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", "text", F.coalesce(F.length("text"), F.lit(0)).alias("before"))
    return dedup_passages(docs).select(
        "doc_id", (F.col("before") - F.coalesce(F.length("text"), F.lit(0))).cast("long")
        .alias("n_removed_chars"), "text")
