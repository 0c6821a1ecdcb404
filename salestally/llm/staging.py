"""Tables that one job writes for its own later steps, and names for helper columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestally.session import run_folder


_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder in the shared checkpoint folder; read it back.

    The rows no longer depend on what made them: a lost executor costs no
    recomputation, Spark knows the table's size when it plans the next join,
    and a join on it can split a hot key. Files that the write shuffled are
    no longer needed either, so Spark removes them as soon as it ends.
    """
    spark, path = df.sparkSession, f"{run_folder(df.sparkSession, name)}/{name}"
    before = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until ``df`` has no column of that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


#: Stands for a null doc_id while rows are handled as numpy arrays.
NO_ID = -(1 << 63)


def ids_and_texts(docs: DataFrame) -> DataFrame:
    """doc_id and text of ``docs``, with ``NO_ID`` in place of null ids; see :func:`null_ids`."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")


def null_ids(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` with ``NO_ID`` turned back to null in ``columns``, by default in doc_id."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit(NO_ID)) for c in columns or ("doc_id",)})


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]
