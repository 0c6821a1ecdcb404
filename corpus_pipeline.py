"""From raw documents to a training mix: filter, deduplicate, decontaminate and weigh.

``STAGES`` lists (name, function) in order. Each function takes (spark, docs,
tables_dir) and returns what it keeps of docs, with the columns of docs; the
last one returns the mix, where ``repetition`` numbers the copies of a document.

    spark-submit --py-files salestally.zip corpus_pipeline.py TABLES_DIR OUT_DIR
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salestally.llm import decontamination, line_dedup, mixing, quality_rules, similarity_join
from salestally.llm.staging import staged, unused_name


def _set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The columns ``used`` by an operator, and all others in one, so that no name clashes with the operator's own."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(0).alias("_"), *others).alias("others"))


def _restored(docs: DataFrame, *used: str) -> list[Column]:
    """The columns of ``docs`` as they were before :func:`_set_aside`."""
    return [F.col(c) if c in used else F.col("others").getField(c).alias(c) for c in docs.columns]


def drop_junk(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones; those left without any word go."""
    used = [c for c in ("doc_id", "text", "n_chars") if c in docs.columns]
    cut = line_dedup.dedup_lines(_set_aside(docs, *used))
    emptied = (F.col("n_removed_lines") > 0) & (F.trim(F.regexp_replace("text", r"\s", " ")) == "")
    left = cut.where(~F.coalesce(emptied, F.lit(False)))
    if "n_chars" in used:
        left = left.withColumn("n_chars", F.when(F.col("n_removed_lines") > 0, F.length("text").cast("long"))
                               .otherwise(F.col("n_chars")))
    return left.select(*_restored(docs, *used))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return similarity_join.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any item of the benchmark table."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents repeated, always whole, until the sources have their weights."""
    used = ("doc_id", "text", "source")
    mixed = mixing.mix_sources(_set_aside(docs, *used), mixing.cycling_weights(docs))
    copies = mixing.repeat_documents(mixed, [*used, "others"])
    return copies.select(*_restored(docs, *used), F.col("repetition").alias(unused_name(docs, "repetition")))


STAGES = [
    ("quality_rules", drop_junk),
    ("line_dedup", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing what each one keeps."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name)
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus_pipeline").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
