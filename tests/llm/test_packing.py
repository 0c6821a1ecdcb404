"""Columns that travel between tasks as bytes, and the lists that words are looked up in."""

import time

import numpy as np

from salestally.llm.packing import from_bytes, pack, to_bytes, unpack
from salestally.llm.words import Lexicon


def _seconds(work):
    """The least processor time of several runs."""
    times = []
    for _ in range(7):
        start = time.process_time()
        work()
        times.append(time.process_time() - start)
    return min(times)


def test_packing_a_column_costs_little_more_than_reading_it_back():
    column = np.random.default_rng(1).integers(0, 1 << 62, 1 << 20)
    data = to_bytes(column)
    assert (from_bytes(data, np.int64) == column).all()
    assert _seconds(lambda: to_bytes(column)) < 4 * _seconds(lambda: from_bytes(data, np.int64))


def test_a_column_without_numbers_travels_without_bytes():
    keys = np.arange(9, dtype=np.uint64)
    batch = pack({"key": keys, "value": None}, keys % np.uint64(2), 2)
    assert batch["value"].null_count == 2
    got = unpack([batch], {"key": np.uint64, "value": np.float64})
    assert sorted(got["key"]) == list(range(9)) and np.isnan(got["value"]).all() and len(got["value"]) == 9


def test_a_lexicon_finds_its_words_and_no_others():
    rng = np.random.default_rng(2)
    for size in (0, 1, 2, 1000):
        hashes = rng.integers(0, 1 << 64, size, dtype=np.uint64)
        hashes[:2] = [0, (1 << 64) - 1][:size]
        asked = np.concatenate([hashes, rng.integers(1, (1 << 64) - 1, 500, dtype=np.uint64)])
        assert Lexicon(hashes).ids(asked).tolist() == [*range(size), *[-1] * 500]
