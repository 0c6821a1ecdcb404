"""Join of documents whose word shingles overlap, and the groups that the links form.

Two documents link when their sets of n-word shingles have a Jaccard
similarity of at least ``percent`` / 100. Comparing all pairs is out of the
question, so documents are first brought into groups of candidates, and only
then compared:

1. Documents with equal sets collapse into the one with the smallest doc_id.
2. The least values of a set under many hash functions are combined into bands.
   Sharing a band makes two documents candidates. There are so many bands that a
   link right at the threshold is missed once in a hundred million times, and
   closer ones far less; a passage that many documents share makes no candidates by itself.
3. Connected candidates form a group. Two linked documents also share one of their rarest
   shingles, which splits groups of texts that are alike only in what many have.
4. A task holds the group's token matrix: for
   each component found so far, which shingles occur in it. A document opens a
   component and is compared with its members, exactly, only if its overlap with
   that union is large enough for a link. Large groups are dealt into blocks, and a
   task takes two of them, so that memory stays bounded.

- A text with fewer than n words has its whole word sequence as its one shingle.
- Null and empty texts have no shingles and link with nothing.
- Rows with the same doc_id count as one document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestally.llm.candidate_groups import compared, linked_documents, members, prefix_links, sets_of, sums
from salestally.llm.components import components
from salestally.llm.packing import Columns, exchange
from salestally.llm.staging import staged
from salestally.llm.words import mix

SHINGLE_WORDS = 5
PERCENT = 80
#: Minima per band: more of them keep unlike documents apart, at the price of more bands.
ROWS = 5
#: Probability of missing a link right at the threshold.
MISS = 1e-8
#: Candidate groups of more documents are split by rare shingles before they are compared.
LARGE_GROUP = 50


def n_bands(rows: int, percent: int, miss: float = MISS) -> int:
    """Bands of ``rows`` minima after which a link at the threshold is missed with probability ``miss``."""
    return math.ceil(math.log(miss) / math.log1p(-(percent / 100) ** rows))


def band_keys(shingles: np.ndarray, bounds: np.ndarray, rows: int, bands: int) -> Iterator[np.ndarray]:
    """For each band, a key per set (none of them empty) that combines ``rows`` minima."""
    seeds = mix(np.arange(1, 2 * rows * bands + 1, dtype=np.uint64)).astype(np.uint32).reshape(bands, rows, 2)
    short = (shingles >> np.uint64(32)).astype(np.uint32)  # half the bits take a quarter of the time
    for band in range(bands):
        key = np.full(len(bounds) - 1, band, np.uint64)
        for flip, factor in seeds[band]:
            least = np.minimum.reduceat((short ^ flip) * (factor | np.uint32(1)), bounds[:-1])
            key = mix(key * np.uint64(31) + least)
        yield key


def candidate_links(docs: DataFrame, n: int, percent: int, rows: int) -> DataFrame:
    """Links (a, b) from each document to the smallest one that shares a band with it."""
    bands = n_bands(rows, percent)

    def send(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, Columns]]:
        found = []
        for ids, shingles, bounds in sets_of(batch, n):
            filled = np.diff(bounds) > 0
            starts = np.append(bounds[:-1][filled], bounds[-1])
            if len(starts) > 1:
                found += [(key, ids[filled]) for key in band_keys(shingles, starts, rows, bands)]
        if found:
            keys = np.concatenate([f[0] for f in found])
            yield keys, {"key": keys, "doc": np.concatenate([f[1] for f in found])}

    def receive(parts: Columns) -> Iterator[pa.RecordBatch]:
        order = np.argsort(parts["key"])
        key, doc = parts["key"][order], parts["doc"][order]
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[:len(key)])
        if not len(starts):
            return
        hub = np.repeat(np.minimum.reduceat(doc, starts), np.diff([*starts, len(key)]))
        links = np.unique(np.stack([doc, hub], 1)[doc != hub], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    return exchange(docs, send, receive, {"key": np.uint64, "doc": np.int64}, "a long, b long")


def linked_roots(shingles: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """For each set the index of the first set in its component, by exact comparison."""
    sizes = np.diff(bounds)
    tokens, ids, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = np.cumsum(counts > 1) - 1  # only shingles of two sets or more can overlap
    common = counts[ids] > 1
    owner = np.repeat(np.arange(len(sizes)), sizes)[common]
    ids = shared[ids][common]
    cuts = np.searchsorted(owner, np.arange(len(sizes) + 1))
    n_shared = int((counts > 1).sum())
    matrix = np.zeros((8, n_shared), bool)  # row: component; column: shingle
    parts: list[list[int]] = []
    for x in range(len(sizes)):
        own = ids[cuts[x]:cuts[x + 1]]
        overlap = matrix[:len(parts), own].sum(1) if len(own) else np.zeros(len(parts), int)
        linked = []
        mark = np.zeros(n_shared, bool)
        mark[own] = True
        for g in np.flatnonzero((100 * overlap >= percent * sizes[x]) & (overlap > 0)):
            # One link is enough. Whoever gave the last one is asked first, then ever more parts.
            group, start, step = parts[g], 0, 8
            while start < len(group):
                part = np.array(group[start:start + step])
                lengths = cuts[part + 1] - cuts[part]
                hits = mark[np.concatenate([ids[cuts[y]:cuts[y + 1]] for y in part])]
                both = sums(hits.astype(np.int64), np.concatenate([[0], np.cumsum(lengths)]))
                close = np.flatnonzero(100 * both >= percent * (sizes[x] + sizes[part] - both))
                if len(close):
                    last = start + int(close[0])
                    group[0], group[last] = group[last], group[0]
                    linked.append(int(g))
                    break
                start, step = start + step, 2 * step
        if not linked:
            linked = [len(parts)]
            parts.append([])
            if len(parts) > len(matrix):
                matrix = np.concatenate([matrix, np.zeros_like(matrix)])
        home = linked[0]
        for g in linked[1:]:
            parts[home] += parts[g]
            matrix[home] |= matrix[g]
            parts[g], matrix[g] = [], False
        parts[home].append(x)
        matrix[home, own] = True
    roots = np.zeros(len(sizes), np.int64)
    for group in parts:
        if group:
            roots[group] = min(group)
    return roots


def rare_groups(docs: DataFrame, groups: DataFrame, n: int, percent: int) -> DataFrame:
    """Large ``groups`` split into documents that share a shingle which is rare among all their members.

    Texts made from one template, or around one long quotation, fall into one group by their bands.
    Their rarest shingles, of which linked documents must share one, tell most of them apart.
    """
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, values, bounds in sets_of(batch, n):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)),
                                                             pa.array(values.view(np.int64)))], names=["doc_id", "keys"])

    sizes = staged(groups.groupBy("component").agg((F.count(F.lit(1)) > LARGE_GROUP).alias("large")), "large_groups")
    groups = groups.join(sizes, "component")
    large = groups.where("large").select(F.col("node").alias("doc_id"))
    texts = members(docs, groups.where("large")).join(large, "doc_id", "left_semi")
    sets = staged(texts.mapInArrow(shingles, "doc_id long, keys array<long>"), "member_shingles")
    split = components(prefix_links(sets, percent))
    return groups.where("NOT large").select("node", "component").union(split)


def near_duplicates(docs: DataFrame, n: int = SHINGLE_WORDS, percent: int = PERCENT,
                    rows: int = ROWS) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links lead to, per row."""
    def find_links(distinct: DataFrame, counts: DataFrame) -> DataFrame:
        groups = staged(components(candidate_links(distinct, n, percent, rows)), "candidate_groups")
        groups = staged(rare_groups(distinct, groups, n, percent), "rare_groups")
        return compared(distinct, groups, counts, n, lambda *sets: linked_roots(*sets, percent))

    return linked_documents(docs, n, find_links)


def keep_one_of_each(docs: DataFrame, n: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with only the first document of each group of near copies; all columns stay."""
    found = near_duplicates(docs, n, percent)
    later = staged(found.where("doc_id <> component_id").select("doc_id").distinct(), "near_copies")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group at 90 % similarity of three-word shingles."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicates(docs, n=3, percent=90, rows=8)
