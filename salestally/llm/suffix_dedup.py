"""Removing every byte string of some length that also starts earlier in the corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts at an
earlier place: in a document with a smaller doc_id, or further up in the same
one. Strings overlap, and are judged on the input, not on what is left of it.

The longest previous factor of a position is the longest string from there
that also starts earlier. A suffix array gives it: among the suffixes in
alphabetical order, the nearest one above and the nearest one below that start
earlier share the longest prefixes. No array of a whole corpus fits a task, so
positions are first dealt out in a way that keeps equal strings together:

1. A string's anchor is the least of the hashes of its short substrings. Equal
   strings have equal anchors; neighbouring strings mostly share theirs, so a
   text falls into runs of some forty positions with one anchor each.
2. Runs meet by anchor. Runs with the same bytes fold into the first of them;
   all strings of the later ones start earlier too.
3. Where runs of one anchor differ, as at the edges of copied passages, their
   bytes are fetched, and suffix arrays tell which strings start earlier.

Documents with the same text as an earlier one are settled beforehand, so a
text with millions of copies passes these steps once.

- Null and empty texts, and those shorter than ``length``, stay as they are.
- Rows with the same doc_id count as one document only if their texts are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestally.llm.packing import Columns, exchange
from salestally.llm.staging import ids_and_texts, null_ids, staged
from salestally.llm.words import BLOCK_BYTES, Block, mix, span_hashes, text_blocks

LENGTH = 100
ANCHOR_BYTES = 24
#: Positions per suffix array.
ARRAY_POSITIONS = 500_000

_RUN = {"key": np.uint64, "doc": np.int64, "first": np.int32, "count": np.int32}
_SPAN = {"doc": np.int64, "first": np.int32, "last": np.int32}


def _one_row(columns: Columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns.values()],
                                      names=list(columns))


def _unrow(batch: pa.RecordBatch, types: dict[str, type]) -> Iterator[Columns]:
    for row in batch.to_pylist():
        yield {name: np.frombuffer(row[name], kind) for name, kind in types.items()}


def _binary(types: dict[str, type]) -> str:
    return ", ".join(f"{name} binary" for name in types)


def anchored_runs(block: Block, length: int, anchor: int) -> Columns:
    """Runs of positions whose strings have the same anchor: key, doc, first, count, content hash."""
    n = len(block.data) - anchor + 1
    width = length - anchor + 1
    if n < width:
        return {name: np.zeros(0, kind) for name, kind in (_RUN | {"content": np.uint64}).items()}
    at = np.arange(n)
    hashes = span_hashes(block.data, at, at + anchor)
    # The place in the low half lets the leftmost of equal hashes win, and names it.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    span = 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[:span - width], least[width - span:])
    steps = np.zeros(len(least) + 1, np.int32)
    starts, ends = block.bounds[:-1], block.bounds[1:] - length + 1
    fits = ends > starts
    steps[starts[fits]] += 1
    steps[ends[fits]] -= 1
    valid = np.cumsum(steps[:-1]) > 0
    change = np.concatenate([[True], (least[1:] != least[:-1]) | (valid[1:] != valid[:-1])])
    first = np.flatnonzero(change)
    count = np.diff([*first, len(least)])
    first, count = first[valid[first]], count[valid[first]]
    text = np.searchsorted(block.bounds, first, "right") - 1
    key = hashes[(least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)]
    return {"key": mix(key), "doc": block.ids[text],
            "first": (first - block.bounds[text]).astype(np.int32), "count": count.astype(np.int32),
            "content": span_hashes(block.data, first, first + count + length - 1)}


def fold_equal_runs(runs: Columns, length: int) -> tuple[Columns, Columns]:
    """(spans covered by runs that repeat an earlier one; first runs whose anchor has others)."""
    order = np.lexsort((runs["first"], runs["doc"], runs["content"], runs["key"]))
    key, content = runs["key"][order], runs["content"][order]
    new_key = np.concatenate([[True], key[1:] != key[:-1]])[:len(key)]
    new = new_key | np.concatenate([[True], content[1:] != content[:-1]])[:len(key)]
    later = order[~new]
    spans = {"doc": runs["doc"][later], "first": runs["first"][later],
             "last": runs["first"][later] + runs["count"][later] + np.int32(length - 1)}
    kinds = np.bincount(np.cumsum(new_key) - 1, weights=new) if len(key) else np.zeros(0)
    open_runs = order[new & (kinds[np.cumsum(new_key) - 1] > 1)] if len(key) else order
    return spans, {name: runs[name][open_runs] for name in _RUN}


def previous_factors(windows: np.ndarray, place: np.ndarray) -> np.ndarray:
    """For each row of ``windows`` (bytes from a position) the longest prefix that starts earlier.

    ``place`` ranks the positions. Suffix order, common prefixes of neighbours,
    then for each the nearest neighbour above and below with a smaller place.
    """
    n, length = windows.shape
    padded = np.zeros((n, -length % 8 + length), np.uint8)
    padded[:, :length] = windows
    words = padded.view(">u8").astype(np.uint64)
    order = np.lexsort(words.T[::-1])
    words, rank = words[order], place[order]
    common = np.zeros(n, np.int64)  # common prefix with the suffix before, in bytes
    same = np.arange(1, n)
    for k in range(words.shape[1]):
        differ = words[same, k] ^ words[same - 1, k]
        leading = sum((differ < np.uint64(1 << bits)).astype(np.int64) for bits in range(8, 64, 8))
        common[same] = 8 * k + leading  # equal bytes at the start of this word
        same = same[differ == 0]
    common[same] = length

    best = np.zeros(n, np.int64)
    for step in (-1, 1):
        near = np.arange(n) + step
        shared = common.copy() if step < 0 else np.append(common[1:], 0)
        near[-1 if step > 0 else 0] = n  # none
        wait = np.flatnonzero(near < n)
        while len(wait := wait[near[wait] < n]) and len(
                wait := wait[(rank[near[wait]] > rank[wait]) & (shared[wait] > best[wait])]):
            over = near[wait]
            shared[wait] = np.minimum(shared[wait], shared[over])
            near[wait] = near[over]
        found = (near < n)
        found[found] = rank[near[found]] < rank[found]
        best[found] = np.maximum(best[found], shared[found])
    out = np.zeros(n, np.int64)
    out[order] = np.minimum(best, length)
    return out


def repeated_strings(runs: Columns, length: int) -> Iterator[Columns]:
    """Spans of the strings in ``runs`` (with their ``bytes``) that start earlier in other runs."""
    order = np.lexsort((runs["first"], runs["doc"], runs["key"]))
    runs = {name: column[order] for name, column in runs.items()}
    total = np.cumsum(runs["count"])
    new_key = np.flatnonzero(np.concatenate([[True], runs["key"][1:] != runs["key"][:-1]]))
    cut = 0
    while cut < len(order):
        # Whole anchors up to the size of an array, or one anchor if it is larger.
        limit = np.searchsorted(total, (total[cut - 1] if cut else 0) + ARRAY_POSITIONS)
        ends = new_key[(new_key > cut) & (new_key <= limit)]
        end = ends[-1] if len(ends) else next(iter(new_key[new_key > cut]), len(order))
        if limit >= len(order):
            end = len(order)
        count = runs["count"][cut:end]
        owner = np.repeat(np.arange(cut, end), count)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        content = runs["bytes"][cut:end].view(np.uint8).reshape(end - cut, -1)
        windows = np.lib.stride_tricks.sliding_window_view(content, length, axis=1)
        start = runs["first"][owner] + offset
        place = np.empty(len(owner), np.int64)
        place[np.lexsort((start, runs["doc"][owner]))] = np.arange(len(owner))
        hit = previous_factors(windows[owner - cut, offset], place) >= length
        yield {"doc": runs["doc"][owner[hit]], "first": start[hit].astype(np.int32),
               "last": (start[hit] + length).astype(np.int32)}
        cut = end


def merged(spans: Columns) -> Columns:
    """Overlapping and touching spans of each document joined, in order."""
    order = np.lexsort((spans["first"], spans["doc"]))
    doc, first, last = (spans[n][order].astype(np.int64) for n in ("doc", "first", "last"))
    if not len(doc):
        return spans
    index = np.concatenate([[0], np.cumsum(doc[1:] != doc[:-1])])
    base = index << 32  # separates documents, so that one running maximum serves all
    reach = np.maximum.accumulate(last + base)
    new = np.concatenate([[True], (first + base)[1:] > reach[:-1]])
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(doc)) - 1
    return {"doc": doc[starts], "first": first[starts].astype(np.int32),
            "last": (reach[ends] - base[ends]).astype(np.int32)}


def _by_document(df: DataFrame, types: dict[str, type], join_spans: bool) -> DataFrame:
    """Packed records gathered per document: doc_id and one binary value per other column."""
    def send(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, Columns]]:
        for columns in _unrow(batch, types):
            yield mix(columns["doc"].view(np.uint64)), columns

    names = [name for name in types if name != "doc"]

    def receive(columns: Columns) -> Iterator[pa.RecordBatch]:
        if join_spans:
            columns = merged(columns)
        order = np.lexsort((columns["first"], columns["doc"]))
        doc = columns["doc"][order]
        cuts = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]])[:len(doc)])
        arrays = [pa.array(doc[cuts])]
        for name in names:
            column = columns[name][order]
            arrays.append(pa.array([column[a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], len(doc)])],
                                   pa.binary()))
        yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", *names])

    return exchange(df, send, receive, types,
                    "doc_id long, " + ", ".join(f"{name} binary" for name in names))


def repeated_spans(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR_BYTES) -> DataFrame:
    """doc_id, and first and last: packed int32 byte offsets of its repeated spans, in order."""
    width = length - anchor + length  # bytes that the longest run covers

    def send_runs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, Columns]]:
        for block in text_blocks(batch):
            runs = anchored_runs(block, length, anchor)
            yield runs["key"], runs

    def meet(runs: Columns) -> Iterator[pa.RecordBatch]:
        spans, open_runs = fold_equal_runs(runs, length)
        none = {"key": np.zeros(0, np.uint64), "count": np.zeros(0, np.int32)}
        yield _one_row(spans | none | {"settled": np.ones(1, bool)})
        yield _one_row({"doc": open_runs["doc"], "first": open_runs["first"],
                        "last": open_runs["first"], "key": open_runs["key"],
                        "count": open_runs["count"], "settled": np.zeros(1, bool)})

    found = staged(exchange(docs, send_runs, meet, _RUN | {"content": np.uint64},
                            _binary(_SPAN | {"key": 0, "count": 0, "settled": 0})), "runs")
    settled = found.where(F.col("settled") == F.lit(b"\x01"))
    unsettled = found.where(F.col("settled") == F.lit(b"\x00"))
    needed = _by_document(unsettled, _RUN, False)

    def send_bytes(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, Columns]]:
        for row in zip(*(batch[c] for c in ("doc_id", "text", "key", "first", "count"))):
            doc_id, text, key, first, count = (x.as_py() for x in row)
            data = np.frombuffer(text.encode("utf-8", "surrogatepass") + bytes(width), np.uint8)
            key, first, count = (np.frombuffer(x, _RUN[n]) for n, x in
                                 (("key", key), ("first", first), ("count", count)))
            for a in range(0, len(key), BLOCK_BYTES // width):
                part = slice(a, a + BLOCK_BYTES // width)
                at = first[part, None] + np.arange(width)
                content = np.where(np.arange(width) < count[part, None] + length - 1, data[at], 0)
                yield key[part], {"key": key[part], "doc": np.full(len(at), doc_id),
                                  "first": first[part], "count": count[part],
                                  "bytes": content.astype(np.uint8).view(f"V{width}")[:, 0]}

    def search(runs: Columns) -> Iterator[pa.RecordBatch]:
        for spans in repeated_strings(runs, length):
            yield _one_row(merged(spans))

    edges = exchange(docs.join(staged(needed, "open_runs"), "doc_id"), send_bytes, search,
                     _RUN | {"bytes": np.dtype(f"V{width}")}, _binary(_SPAN))
    return _by_document(settled.select(*_SPAN).union(edges), _SPAN, True)


def cut_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, and kept: the remaining bytes of every text."""
    docs = ids_and_texts(docs).withColumn("text", F.coalesce("text", F.lit("")))
    prints = docs.where(F.octet_length("text") >= length).select(
        "doc_id", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(length), "text").alias("b"))
    firsts = staged(prints.groupBy("a", "b").agg(F.min("doc_id").alias("first_id"),
                                                 F.count(F.lit(1)).alias("n")).where("n > 1"),
                    "equal_texts")
    copies = staged(prints.join(firsts, ["a", "b"]).where("doc_id > first_id")
                    .select("doc_id").distinct(), "copies")
    distinct = docs.join(copies, "doc_id", "left_anti")
    spans = staged(repeated_spans(distinct, length), "repeated_spans")
    marked = docs.join(spans.unionByName(copies.withColumns(
        {"first": F.lit(None).cast("binary"), "last": F.lit(b"all")})), "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                rows = []
                for doc_id, text, first, last in zip(*(part[c].to_pylist() for c in
                                                       ("doc_id", "text", "first", "last"))):
                    data = text.encode("utf-8", "surrogatepass")
                    if last == b"all":
                        rows.append((doc_id, len(data), len(data), 1, b""))
                        continue
                    first, last = (np.frombuffer(x or b"", np.int32).tolist() for x in (first, last))
                    kept = b"".join(data[a:b] for a, b in zip([0, *last], [*first, len(data)]))
                    rows.append((doc_id, len(data), len(data) - len(kept), len(first), kept))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return null_ids(marked.select("doc_id", "text", "first", "last").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def suffix_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without repeated 100-byte strings, as a SHA-256 digest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return cut_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                    F.sha2("kept", 256).alias("kept_sha256"))
