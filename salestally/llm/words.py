"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Texts are taken in blocks of about a megabyte, or one text if it is longer;
a word is known by its place and a 64-bit hash, so nothing is split into
Python strings. Memory is some fifty times the longest block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

#: Bytes that separate words: blank, and tab to carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: ASCII bytes other than letters and digits, which separate the words of licence texts.
NOT_ALPHANUMERIC = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

_ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


class Block(NamedTuple):
    """Consecutive texts: their ids, all bytes, and where each text starts (one more at the end)."""

    ids: np.ndarray
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words in text order: start and end byte, index of the text in its block, hash."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def text_blocks(batch: pa.RecordBatch, ids: str = "doc_id", text: str = "text",
                size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of ``batch`` in blocks of about ``size`` bytes; null counts as empty."""
    column = batch[text].cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    keys = batch[ids].cast(pa.int64()).to_numpy(zero_copy_only=False)
    first = 0
    while first < len(keys):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        last = min(last, len(keys))
        yield Block(keys[first:last], data[bounds[first]:bounds[last]],
                    bounds[first:last + 1] - bounds[first])
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(size + 1, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray,
                fold: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte span; with ``fold``, A-Z count as a-z."""
    size = max(BLOCK_BYTES, 1 << max(len(data), 1).bit_length())
    powers, inverse = _powers(size)
    values = np.arange(1, 257, dtype=np.uint64)
    if fold:
        values[65:91] = values[97:123]
    sums = np.zeros(len(data) + 1, np.uint64)
    terms = mix(values)[data]
    terms *= powers[:len(data)]
    np.cumsum(terms, out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start])


def find_words(block: Block, separators: np.ndarray = SPACES, fold: bool = True) -> Words:
    """All words of a block; no word spans two texts."""
    inside = np.zeros(len(block.data) + 1, bool)
    inside[:-1] = ~separators[block.data]
    starts, ends = inside.copy(), inside[:-1].copy()
    starts[1:] &= ~inside[:-1]
    ends &= ~inside[1:]
    filled = block.bounds[:-1][np.diff(block.bounds) > 0]  # where a text begins, a word may too
    starts[filled] = inside[filled]
    ends[filled[1:] - 1] = inside[filled[1:] - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    text = np.repeat(np.arange(len(block.ids)), np.diff(np.searchsorted(start, block.bounds)))
    return Words(start, end, text, span_hashes(block.data, start, end, fold))


def word_hashes(words: list[str]) -> np.ndarray:
    """The hashes that :func:`find_words` gives words."""
    ends = np.cumsum([0, *(len(w.encode()) for w in words)])
    return span_hashes(np.frombuffer("".join(words).encode(), np.uint8), ends[:-1], ends[1:], True)


def shingle_sets(words: Words, n_texts: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-word shingles of each text as sorted hashes, and the bounds of each text's.

    A text with words, but fewer than ``n``, has its whole word sequence as its one shingle.
    """
    first = np.searchsorted(words.text, np.arange(n_texts + 1))
    counts = np.diff(first)
    starts = len(words.hash) - n + 1
    shingles = np.zeros(max(starts, 0), np.uint64)
    for k in range(n if starts > 0 else 0):
        shingles = mix(shingles * np.uint64(_BASE) + words.hash[k:k + starts])
    sets = []
    for i in range(n_texts):
        if counts[i] >= n:
            sets.append(np.unique(shingles[first[i]:first[i + 1] - n + 1]))
        else:
            h = np.zeros(min(counts[i], 1), np.uint64)
            for k in range(first[i], first[i + 1]):
                h = mix(h * np.uint64(_BASE) + words.hash[k] + np.uint64(1))
            sets.append(h)
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), bounds


class Lexicon:
    """A fixed list of words, given by their hashes, to find them among many others.

    The first bits of a hash tell where it stands in the sorted list, but for a step or two.
    """

    def __init__(self, hashes: np.ndarray):
        order = np.argsort(hashes)
        self._hashes = np.append(hashes[order], np.uint64(_MASK))  # no search goes past the last one
        self._order = np.append(order, -1).astype(np.int32)
        bits = len(hashes).bit_length() + 1
        self._shift = np.uint64(64 - bits)
        self._first = np.searchsorted(hashes[order] >> self._shift, np.arange(1 << bits, dtype=np.uint64)).astype(np.int32)

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """For each hash its word's index in the list, or -1."""
        at = self._first[hashes >> self._shift]
        before = np.flatnonzero(self._hashes[at] < hashes)
        while len(before):
            at[before] += 1
            before = before[self._hashes[at[before]] < hashes[before]]
        return np.where(self._hashes[at] == hashes, self._order[at], np.int32(-1))


def split_words(text: str) -> list[str]:
    """Lower-case words of ASCII letters, digits and all characters beyond ASCII."""
    return _ALPHANUMERIC.findall(text.translate(_LOWER))
