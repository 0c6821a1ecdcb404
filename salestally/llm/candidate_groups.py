"""Groups of documents that may link, and their comparison within bounded tasks.

Operators that link similar documents differ in how they find candidates and
compare them. What they share is here: equal documents count once, candidates
meet in groups, large groups are dealt over many tasks, and the links that
hold tie documents together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestally.llm.components import components
from salestally.llm.packing import Columns, exchange
from salestally.llm.staging import ids_and_texts, null_ids, staged
from salestally.llm.words import find_words, mix, shingle_sets, text_blocks

#: Shingles per block of a large candidate group; a task holds two blocks.
BLOCK_SHINGLES = 200_000
#: Marks that tell most documents outside all candidate groups before their texts are sent anywhere.
MARKS = 1 << 20
#: Counts of elements that every task holds, whatever the size of the corpus.
SLOTS = 1 << 20


def sets_of(batch: pa.RecordBatch, n: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(doc_ids, shingles, bounds) for each block of texts."""
    for block in text_blocks(batch):
        yield block.ids, *shingle_sets(find_words(block), len(block.ids), n)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each slice of ``values``; empty slices give 0."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])
    return total[bounds[1:]] - total[bounds[:-1]]


def shingle_counts(docs: DataFrame, n: int) -> DataFrame:
    """doc_id, n_shingles, and the set's 128-bit fingerprint as set_a and set_b."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, shingles, bounds in sets_of(batch, n):
                prints = [sums(mix(shingles + np.uint64(k)), bounds).view(np.int64) for k in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (ids, np.diff(bounds), *prints)],
                    names=["doc_id", "n_shingles", "set_a", "set_b"])

    return docs.mapInArrow(count, "doc_id long, n_shingles long, set_a long, set_b long")


def rare_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect all documents which may have enough elements in common.

    ``sets`` has doc_id, keys (distinct elements) and needed: how many of its elements a
    document must share with another to link with it. Put in one order, rarest first,
    two such documents share one of the first size - needed + 1 elements. Those of no other document
    come first of all, so a document with too many of its own is out at once.
    """
    elements = sets.select("doc_id", "needed", F.explode("keys").alias("key"))
    shared = staged(elements.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared_elements")
    rarest = (elements.join(shared, "key").groupBy("doc_id", "needed")
              .agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("found"))
              .where(F.size("found") >= F.col("needed"))
              .select("doc_id", F.explode(F.slice("found", 1, F.size("found") - F.col("needed") + 1)).alias("found"))
              .select("doc_id", "found.key"))
    return first_links(rarest)


def first_links(elements: DataFrame) -> DataFrame:
    """Links (a, b) from each document to the first one that has one of its ``elements`` (doc_id, key) too."""
    rarest = staged(elements, "rarest_elements")
    hubs = staged(rarest.groupBy("key").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("n"))
                  .where("n > 1").drop("n"), "first_documents")
    return rarest.join(hubs, "key").where("doc_id <> hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))


def element_counts(sets: DataFrame) -> np.ndarray:
    """How often the elements of ``sets`` (keys) occur, in ``SLOTS`` slots that they share by hash: never too low."""
    def send(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, Columns]]:
        slots, n = np.unique(slots_of(batch["keys"].flatten().to_numpy()), return_counts=True)
        yield mix(slots.astype(np.uint64)), {"slot": slots, "n": n}

    def receive(parts: Columns) -> Iterator[pa.RecordBatch]:
        slots, where = np.unique(parts["slot"], return_inverse=True)
        n = np.bincount(where, parts["n"], len(slots)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(n)], names=["slot", "n"])

    found = exchange(sets, send, receive, {"slot": np.int64, "n": np.int64}, "slot long, n long", records=SLOTS).toPandas()
    counts = np.zeros(SLOTS, np.int32)
    counts[found["slot"].to_numpy(np.int64)] = np.minimum(found["n"].to_numpy(np.int64), np.iinfo(np.int32).max)
    return counts


def slots_of(keys: np.ndarray) -> np.ndarray:
    """The slot in :func:`element_counts` of each element."""
    return (mix(keys.view(np.uint64)) % np.uint64(SLOTS)).astype(np.int64)


def prefix_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all documents whose sets may be ``percent`` alike.

    ``sets`` has doc_id and keys. As in :func:`rare_links`, two such documents share one of their first
    elements in any order that holds for all. Here :func:`element_counts` give the order, which is rarest first but for
    chance. Every task holds them, so that only the first elements of a document, a fifth at 80 %, become rows.
    """
    counts = sets.sparkSession.sparkContext.broadcast(element_counts(sets))

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch["keys"].offsets.to_numpy())
            keys, owner = batch["keys"].flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes)
            n = counts.value[slots_of(keys)]
            shared = n > 1
            keys, owner, n = keys[shared], owner[shared], n[shared]
            order = np.lexsort((keys, n, owner))
            keys, owner = keys[order], owner[order]
            starts = np.searchsorted(owner, np.arange(len(sizes) + 1))
            spare = np.diff(starts) + (-sizes.astype(np.int64) * percent // 100)  # shared ones less those needed
            taken = np.arange(len(keys)) - starts[owner] <= spare[owner]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(owner[taken])), pa.array(keys[taken])],
                                             names=["doc_id", "key"])

    return first_links(sets.mapInArrow(first, "doc_id long, key long"))


def members(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """``docs`` without most of those that aren't a node of ``groups``; all nodes stay.

    Each node sets one of ``MARKS`` marks. These are few enough for every task to
    hold, whatever the size of the corpus; the more nodes, the fewer others go.
    """
    def mark(doc_id: str) -> Column:
        return F.pmod(F.xxhash64(doc_id), F.lit(MARKS)).cast("int")

    marks = groups.select(mark("node").alias("mark")).distinct()
    return docs.join(F.broadcast(marks), mark("doc_id") == F.col("mark"), "left_semi")


def compared(docs: DataFrame, groups: DataFrame, counts: DataFrame, n: int,
             roots: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Links (a, b) that tie together the true components inside candidate groups.

    ``groups`` has node and component; ``counts`` the shingles of each document.
    ``roots(shingles, bounds)`` compares sets: for each the index of one in its component.
    Large groups are dealt into blocks, and every two blocks meet in one call. Small ones share a
    call with others, as each has a price of its own; sets of separate groups have no links.
    """
    sized = groups.join(counts.select(F.col("doc_id").alias("node"), "n_shingles").distinct(), "node")
    totals = staged(sized.groupBy("component").agg(F.sum("n_shingles").alias("shingles"))
                    .withColumn("blocks", F.ceil(F.col("shingles") / BLOCK_SHINGLES).cast("int")), "group_sizes")
    small = totals.agg(F.sum(F.when(F.col("blocks") == 1, F.col("shingles")))).first()[0] or 0
    shared = F.pmod(F.xxhash64("component"), F.lit(2 * small // BLOCK_SHINGLES + 1)).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    many = F.col("blocks") > 1
    dealt = (groups.join(totals, "component")
             .select("node", "component", "blocks", F.when(many, own).otherwise(shared).alias("own"),
                     F.explode(F.when(many, F.sequence(F.lit(0), F.col("blocks") - 1))
                               .otherwise(F.array(shared))).alias("other"))
             .select(F.col("node").alias("doc_id"), F.when(many, F.col("component")).alias("component"),
                     F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
             # Two blocks in one call are also compared within themselves.
             .where("low < high OR component IS NULL"))
    texts = members(docs, groups).join(staged(dealt, "group_members"), "doc_id")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        found = [s for b in table.combine_chunks().to_batches() for s in sets_of(b, n)]
        ids = np.concatenate([s[0] for s in found])
        sizes = np.concatenate([np.diff(s[2]) for s in found])
        first = roots(np.concatenate([s[1] for s in found]), np.concatenate([[0], np.cumsum(sizes)]))
        return pa.table({"a": ids, "b": ids[first]})

    return texts.groupBy("component", "low", "high").applyInArrow(compare, "a long, b long")


def linked_documents(docs: DataFrame, n: int,
                     find_links: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links lead to, per row.

    ``find_links(distinct, counts)`` gets the documents without those whose set equals that of a
    smaller doc_id, and :func:`shingle_counts`; it returns links (a, b).
    """
    docs = ids_and_texts(docs)
    counts = staged(shingle_counts(docs, n), "shingle_counts")
    same = staged(counts.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles")
                  .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
                  .where("n > 1").drop("n"), "equal_sets")
    firsts = counts.join(same, ["set_a", "set_b", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id"))
    firsts = staged(firsts, "first_ids")
    copies = staged(firsts.where("doc_id <> first_id").select("doc_id"), "copies")
    found = components(find_links(docs.join(copies, "doc_id", "left_anti"), counts))
    found = found.withColumnRenamed("node", "first_id")
    return null_ids(firsts.join(staged(found, "components"), "first_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id")),
        "doc_id", "component_id")
