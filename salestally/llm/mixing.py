"""Mixing sources to target weights.

Each source gets a share of the mix in proportion to its weight, but never
more than ``max_epochs`` times its own size. What a clamped source can't take
goes to the others by weight, until none is above its limit (water-filling).
The documents of a source are then repeated: each one the whole number of
times that the target holds the source, and a seeded random choice of them
once more for the remaining fraction. The target of a source ends within one of its
documents. That one is taken whole or not at all, by a seeded draw in proportion to the
part within the target, so that sources meet their targets on average and no text is cut.

- Size counts words; a null or empty text has size 0 and is never taken.
- A null source is a source of its own.
- A source without a weight, or with a null, zero or negative one, gets nothing.
- Rows with equal doc_id and text are separate documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salestally.llm.staging import staged, unused_name

MAX_EPOCHS = 3.0
SEED = 17
#: Documents per block of the running sums within a source.
BLOCK_DOCS = 5_000

_WORD = r"[^\x20\x09-\x0D]+"


def text_words(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame, total: float | None = None,
                 max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Water-filling over ``sources`` (source, source_size, weight): adds ``target``.

    ``total`` is the size of the mix, by default that of all sources. Each
    round raises the level of all sources still open and clamps those that
    exceed their limit; only three sums reach the driver, so the number of
    sources isn't bounded. It ends after at most one round per clamped source.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    weight = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    if total is None:
        total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        clamped = weight * F.lit(level) >= cap
        taken, open_weight = sources.agg(
            F.sum(F.when(clamped & (weight > 0), cap).otherwise(0.0)),
            F.sum(F.when(~clamped, weight).otherwise(0.0))).first()
        if not open_weight:
            break
        raised = (total - taken) / open_weight
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return sources.withColumn("target", F.least(weight * F.lit(level), cap))


def mix_sources(docs: DataFrame, weights: DataFrame, max_epochs: float = MAX_EPOCHS,
                seed: int = SEED) -> DataFrame:
    """``docs`` with size, source_size, target and taken: how many words of each the mix takes.

    ``weights`` has source and weight. A document is taken ``taken / size``
    times: whole repetitions, and for one document per source a part.

    Documents lie in a seeded random order within their source. The words
    before a document in that order come from two running sums, over blocks of
    documents and within a block, so no task holds a whole source.
    """
    names = {n: unused_name(docs, n) for n in ("order_", "block_", "before_", "key_")}
    order, block, before, key = (names[n] for n in ("order_", "block_", "before_", "key_"))
    has_null = F.struct(F.col("source").isNull(), F.coalesce("source", F.lit("")))
    sized = docs.withColumns({
        "size": text_words(F.col("text")), key: has_null,
        order: F.xxhash64(F.lit(seed), "doc_id", "text")})
    sizes = staged(sized.groupBy(key).agg(F.sum("size").alias("source_size"),
                                          F.count(F.lit(1)).alias("n_docs")), "source_sizes")
    weighted = sizes.join(weights.groupBy(has_null.alias(key)).agg(
        F.sum(F.col("weight").cast("double")).alias("weight")), key, "left")
    targets = staged(fill_targets(weighted, max_epochs=max_epochs).drop("weight"), "targets")

    n_blocks = F.ceil(F.col("n_docs") / BLOCK_DOCS)
    dealt = (sized.drop("source_size", "target", "taken", "n_docs").join(targets, key)
             .withColumn(block, F.pmod(F.shiftright(order, 20), n_blocks)).drop("n_docs"))
    blocks = dealt.groupBy(key, block).agg(F.sum("size").alias(before))
    earlier = Window.partitionBy(key).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    blocks = staged(blocks.withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0))),
                    "source_blocks")
    inside = (Window.partitionBy(key, block).orderBy(order, "doc_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    rest = F.round(F.col("target")) % F.greatest("source_size", F.lit(1))
    whole = F.floor(F.round(F.col("target")) / F.greatest("source_size", F.lit(1)))
    start = F.col(before) + F.coalesce(F.sum("size").over(inside), F.lit(0))
    part = F.least(F.greatest(rest - start, F.lit(0)), F.col("size"))
    return (dealt.join(blocks, [key, block])
            .withColumn("taken", (whole * F.col("size") + part).cast("long"))
            .drop(key, block, order, before))


def repeat_documents(mixed: DataFrame, columns: list[str], seed: int = SEED) -> DataFrame:
    """The mix itself: each document once per repetition, always whole.

    ``mixed`` comes from :func:`mix_sources`; ``repetition`` numbers the copies from 1.
    """
    size = F.greatest("size", F.lit(1))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("last copy"), F.lit(seed), "doc_id", "text"), 11) / F.lit(2.0 ** 53)
    copies = (F.floor(F.col("taken") / size) + (F.col("taken") % size > draw * size).cast("long")).cast("int")
    return (mixed.withColumn("repetition", F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies))))
            .select(*columns, "repetition"))


def cycling_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating, over the sources in code point order, null last."""
    ordered = docs.select("source").distinct().orderBy(F.col("source").asc_nulls_last())
    numbered = ordered.rdd.zipWithIndex().map(lambda x: (x[0][0], float(x[1] % cycle + 1)))
    return docs.sparkSession.createDataFrame(numbered, "source string, weight double")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document a mix weighted 1, 2, 3 by source takes.

    Columns: doc_id, size, source_size, target, taken, source.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs, cycling_weights(docs)).select(
        "doc_id", "size", "source_size", "target", "taken", "source")
