"""Near duplicates by MinHash: an inverted join on the coordinates of signatures.

A signature has ``COORDINATES`` values, each made of the least shingles of a
document under ``ROWS`` hash functions. Two documents agree in a coordinate with
probability similarity ** ROWS, so similar ones agree in many. Documents are posted under
each pair of coordinate and value, and two of them are candidates once they meet under
at least ``matches`` pairs, a number so low that a link right at the
threshold is missed once in a hundred million times.

Lists are merged from the rarest pair on, and only as many as are needed to see every two candidates at
least once; the frequent rest is looked at only for pairs that have met. A list is skipped
when all its documents are tied to the one at hand already. Candidates are then compared on their full
sets of shingles.

- A text with fewer than n words has its whole word sequence as its one shingle.
- Null and empty texts have no shingles and link with nothing.
- Rows with the same doc_id count as one document.
- Texts are read whole, however long; memory for one is some fifty times its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestally.llm.candidate_groups import compared, linked_documents, rare_links, sets_of, sums
from salestally.llm.components import components
from salestally.llm.similarity_join import band_keys
from salestally.llm.staging import staged

SHINGLE_WORDS = 5
PERCENT = 80
COORDINATES = 64
#: Least shingles that make up a coordinate: more of them keep unlike documents apart.
ROWS = 3
#: Probability of missing a link right at the threshold.
MISS = 1e-8


def matches(percent: int, miss: float = MISS) -> int:
    """Coordinates in which documents at the threshold agree, but for a probability of ``miss``."""
    p, fewer = (percent / 100) ** ROWS, 0.0
    for n in range(COORDINATES + 1):
        fewer += comb(COORDINATES, n) * p ** n * (1 - p) ** (COORDINATES - n)
        if fewer > miss:
            return max(n, 1)
    return COORDINATES


def signatures(docs: DataFrame, n: int) -> DataFrame:
    """doc_id and keys, one per coordinate, of all documents that have shingles."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, shingles, bounds in sets_of(batch, n):
                filled = np.diff(bounds) > 0
                if filled.any():
                    keys = _coordinates(shingles, np.append(bounds[:-1][filled], bounds[-1])).view(np.int64)
                    places = np.arange(len(keys) + 1, dtype=np.int32) * COORDINATES
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[filled]), pa.ListArray.from_arrays(pa.array(places), pa.array(keys.ravel()))],
                        names=["doc_id", "keys"])

    return docs.mapInArrow(sign, "doc_id long, keys array<long>")


def _coordinates(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.stack(list(band_keys(shingles, bounds, ROWS, COORDINATES)), 1)


class _Tied:
    """Which sets are tied together: ``label`` is equal within a component."""

    def __init__(self, n: int):
        self.label = np.arange(n)
        self.members = [[x] for x in range(n)]

    def tie(self, x: int, y: int) -> None:
        small, large = sorted((self.label[x], self.label[y]), key=lambda c: len(self.members[c]))
        if small != large:
            self.label[self.members[small]] = large
            self.members[large] += self.members[small]
            self.members[small] = []


def merged_roots(shingles: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """For each set the index of one set in its component, by merging lists of equal coordinates."""
    n, least = len(bounds) - 1, matches(percent)
    _, keys, counts = np.unique(_coordinates(shingles, bounds), return_inverse=True, return_counts=True)
    rarest_first = np.empty(len(counts), np.int64)
    rarest_first[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    keys = rarest_first[keys].reshape(n, COORDINATES)
    looked_at = np.sort(keys, 1)[:, :COORDINATES - least + 1]
    shared = looked_at >= (counts == 1).sum()
    order = np.lexsort((np.nonzero(shared)[0], looked_at[shared]))
    posted = np.nonzero(shared)[0][order]  # documents by list, ascending within each
    starts = np.searchsorted(looked_at[shared][order], np.arange(len(counts) + 1))
    tied, compared_with = _Tied(n), np.full(n, -1)
    one_of = np.full(len(counts), -1)  # a document of each list, if all so far are tied; -2 if not
    sizes = np.diff(bounds)

    def linked(x: int, others: np.ndarray) -> np.ndarray:
        others = others[(keys[others] == keys[x]).sum(1) >= least]
        if not len(others):
            return others
        own = shingles[bounds[x]:bounds[x + 1]]
        theirs = np.concatenate([shingles[bounds[y]:bounds[y + 1]] for y in others])
        hits = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
        both = sums(hits.astype(np.int64), np.concatenate([[0], np.cumsum(sizes[others])]))
        return others[100 * both >= percent * (sizes[x] + sizes[others] - both)]

    for x in range(n):
        lists = looked_at[x][shared[x]]
        for key in lists:
            if one_of[key] == -1 or one_of[key] >= 0 and tied.label[one_of[key]] == tied.label[x]:
                continue
            others, step = posted[starts[key]:starts[key + 1]], 8
            others = others[:np.searchsorted(others, x)]
            while True:
                others = others[(tied.label[others] != tied.label[x]) & (compared_with[others] != x)]
                if not len(others):
                    break
                compared_with[others[:step]] = x
                for y in linked(x, others[:step]):
                    tied.tie(x, int(y))
                step *= 2
        for key in lists:
            if one_of[key] == -1:
                one_of[key] = x
            elif one_of[key] >= 0 and tied.label[one_of[key]] != tied.label[x]:
                one_of[key] = -2
    return tied.label


def near_duplicates(docs: DataFrame, n: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest doc_id that links lead to) and kept, per row.

    One document of each component is kept: that with the component's doc_id.
    """
    def find_links(distinct: DataFrame, counts: DataFrame) -> DataFrame:
        posted = staged(signatures(distinct, n).withColumn("needed", F.lit(matches(percent))), "signatures")
        groups = staged(components(rare_links(posted)), "candidate_groups")
        return compared(distinct, groups, counts, n, lambda *sets: merged_roots(*sets, percent))

    found = linked_documents(docs, n, find_links)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its component at 80 % similarity of word pairs, and whether it is kept."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), n=2)
