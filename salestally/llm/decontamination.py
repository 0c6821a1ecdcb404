"""Finding training documents that contain items of a benchmark.

The test items form a BM25 inverted index, and every passage of every document
is a query against it. Items whose score reaches a share of what they score
against themselves are looked at closely: the passage must hold both the
question and the answer, by their three-word shingles.

Retrieval is exact and skips by upper bounds (block-max WAND): items lie in
blocks of similar score, each term knows its greatest impact in each block, and
only blocks whose bounds add up to their least threshold are scored. Most
passages have no such block.

Passages are windows of twice the longest item's length, each starting
halfway through the one before, so that every item lies whole in one of them.

The items needn't fit a task: they are dealt into shards of bounded size, and
the documents pass each shard's index. A benchmark of a few megabytes is one shard.

- Items don't mark their answers; the last quarter of an item, at least five words, counts as one.
- Items of fewer than ``MIN_ITEM_WORDS`` words, null or empty ones can't be told from
  chance and match nothing. Null and empty documents hold no item.
- Rows with the same item_id are separate items; the best match is reported.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestally.llm.staging import ids_and_texts, null_ids, staged, unused_name
from salestally.llm.words import NOT_ALPHANUMERIC, Lexicon, find_words, split_words, text_blocks, word_hashes

SCORE_SHARE = 0.6
OVERLAP = 0.5
MIN_ITEM_WORDS = 8
#: Words in more items than this share (and than three) don't tell items apart and aren't indexed,
#: unless an item has fewer than MIN_RARE_WORDS others.
COMMON_SHARE = 0.03
MIN_RARE_WORDS = 4
SHARD_BYTES = 8 << 20
BLOCK_ITEMS = 4
_K1, _B = 1.2, 0.75
_HITS = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def _shingles(words: list) -> set[tuple]:
    n = min(3, len(words))
    return set(zip(*(words[k:] for k in range(n)))) if n else set()


class ItemIndex:
    """An inverted index of test items with impacts and their greatest values per block."""

    def __init__(self, items: list[tuple[int, str]], share: float = SCORE_SHARE):
        texts = [(i, w) for i, t in items if len(w := split_words(t or "")) >= MIN_ITEM_WORDS]
        frequency = Counter(w for _, words in texts for w in set(words))
        vocabulary = {w: k for k, w in enumerate(sorted(frequency))}
        mean = sum(len(w) for _, w in texts) / max(len(texts), 1)
        common = {w for w, n in frequency.items() if n > max(3, COMMON_SHARE * len(texts))}
        scored = []
        for item_id, words in texts:
            rare = [w for w in words if w not in common]
            length = _K1 * (1 - _B + _B * len(words) / mean)
            impacts = {vocabulary[w]: math.log(1 + (len(texts) - frequency[w] + 0.5)
                                               / (frequency[w] + 0.5)) * n * (_K1 + 1) / (n + length)
                       for w, n in Counter(rare if len(set(rare)) >= MIN_RARE_WORDS else words).items()}
            scored.append((share * sum(impacts.values()), item_id, impacts, words))
        scored.sort(key=lambda x: (x[0], x[1]))  # blocks hold items with like thresholds
        self.lexicon = Lexicon(word_hashes(list(vocabulary)))
        self.item_ids = [x[1] for x in scored]
        self.thresholds = np.array([x[0] for x in scored])
        self.stride = max((len(x[3]) for x in scored), default=1)
        self.parts = []
        for *_, words in scored:
            ids = [vocabulary[w] for w in words]
            cut = len(ids) - max(5, len(ids) // 4)
            self.parts.append((_shingles(ids[:cut]), _shingles(ids[cut:])))
        term, item, impact = (np.array(x) for x in zip(*(
            (t, i, v) for i, x in enumerate(scored) for t, v in x[2].items()))) if scored else (
                np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        order = np.lexsort((item, term))
        self.item, self.impact = item[order], impact[order]
        self.first = np.searchsorted(term[order], np.arange(len(vocabulary) + 1))
        self.n_blocks = -(-len(scored) // BLOCK_ITEMS)
        self.block_least = self.thresholds[::BLOCK_ITEMS]
        pair, where = np.unique(term[order] * max(self.n_blocks, 1) + self.item // BLOCK_ITEMS,
                                return_inverse=True)
        self.block = pair % max(self.n_blocks, 1)
        self.block_most = np.zeros(len(pair))
        np.maximum.at(self.block_most, where, self.impact)
        self.block_first = np.searchsorted(pair // max(self.n_blocks, 1), np.arange(len(vocabulary) + 1))

    def open_blocks(self, passage: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(passage, block) pairs whose bounds reach the least threshold of the block's items.

        Takes the distinct terms of many passages at once.
        """
        counts = self.block_first[term + 1] - self.block_first[term]
        at = np.arange(counts.sum()) + np.repeat(self.block_first[term] - np.cumsum(counts) + counts, counts)
        pair, where = np.unique(np.repeat(passage, counts) * self.n_blocks + self.block[at],
                                return_inverse=True)
        bounds = np.bincount(where, self.block_most[at], len(pair))
        pair = pair[bounds >= self.block_least[pair % self.n_blocks] - 1e-9]
        return pair // self.n_blocks, pair % self.n_blocks

    def search(self, terms: np.ndarray, blocks: np.ndarray) -> list[tuple[int, float]]:
        """(item, score) of the items in ``blocks`` that reach their thresholds for distinct terms."""
        at = np.concatenate([np.arange(self.first[t], self.first[t + 1]) for t in terms])
        at = at[np.isin(self.item[at] // BLOCK_ITEMS, blocks)]
        item, where = np.unique(self.item[at], return_inverse=True)
        scores = np.bincount(where, self.impact[at], len(item))
        reached = scores >= self.thresholds[item] - 1e-9
        return list(zip(item[reached].tolist(), scores[reached].tolist()))

    def matches(self, ids: np.ndarray, blocks: np.ndarray) -> Iterator[tuple[int, float, float, float]]:
        """(item_id, score, question and answer overlap) for a passage's words, -1 for unknown ones."""
        found = self.search(np.unique(ids[ids >= 0]), blocks)
        held = _shingles(ids.tolist()) if found else set()
        for item, score in found:
            overlaps = [len(part & held) / len(part) for part in self.parts[item]]
            if min(overlaps) >= OVERLAP:
                yield self.item_ids[item], score, *overlaps


def _passages(ids: np.ndarray, text: np.ndarray, n_texts: int,
              index: ItemIndex) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(text, word ids, blocks of items) of the passages that could reach some item's threshold."""
    first = np.searchsorted(text, np.arange(n_texts + 1))
    halves = -(-np.diff(first) // index.stride)
    base = np.concatenate([[0], np.cumsum(halves)])
    owner = np.repeat(np.arange(n_texts), halves)
    known = np.flatnonzero(ids >= 0)
    half = base[text[known]] + (known - first[text[known]]) // index.stride
    # A word is in the passage that starts with its half, and in the one before.
    before = half > base[text[known]]
    n_terms = len(index.first)
    pairs = np.unique(np.concatenate([half * n_terms + ids[known],
                                      (half[before] - 1) * n_terms + ids[known][before]]))
    passage, block = index.open_blocks(pairs // n_terms, pairs % n_terms)
    for h in np.unique(passage):
        start = first[owner[h]] + (h - base[owner[h]]) * index.stride
        yield owner[h], ids[start:min(start + 2 * index.stride, first[owner[h] + 1])], block[passage == h]


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and benchmark item in it: doc_id, item_id, score and the overlaps."""
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = size // SHARD_BYTES + 1
    found = spark.createDataFrame([], _HITS)
    for shard in range(n_shards):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard)
        index = ItemIndex([tuple(r) for r in part.collect()])
        if index.item_ids:
            found = found.union(_search_all(docs, spark.sparkContext.broadcast(index)))
    best = F.max(F.struct("score", "question_overlap", "answer_overlap")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def _search_all(docs: DataFrame, shared) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            hits = []
            for block in text_blocks(batch):
                words = find_words(block, NOT_ALPHANUMERIC)
                ids = index.lexicon.ids(words.hash)
                for text, passage, blocks in _passages(ids, words.text, len(block.ids), index):
                    hits += [(int(block.ids[text]), *m) for m in index.matches(passage, blocks)]
            columns = zip(*hits) if hits else [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return null_ids(ids_and_texts(docs).mapInArrow(search, _HITS))


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; all columns stay."""
    found = unused_name(docs, "leaked")
    leaked = staged(find_leaks(docs, items).select(F.col("doc_id").alias(found)).distinct(), "leaked")
    return docs.join(leaked, F.col("doc_id").eqNullSafe(F.col(found)), "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that contain an item of the ``benchmark`` table, and which."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                      spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
