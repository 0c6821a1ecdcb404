"""A Katz backoff language model of the corpus, and each document's probability under it.

The model predicts a word from the one before. A pair that the training texts
hold n times has the Good-Turing discounted probability d(n) * n / count(first
word). What the discounts leave goes to all other words in proportion to their own
probabilities, with a weight per first word that makes everything add up to
exactly one. Words alone are discounted in the same way; the remainder is the
probability of an unknown word.

Counts cover every word and pair of every training text, in tables partitioned by
hash. A text's log probability is a sum over its words and pairs: each word adds its
own log probability and its weight as first word, and each pair seen in training adds
what it gains over these two. Every task holds the figures of the most frequent words
and pairs (``FREQUENT``), so no partition is asked for one of them by all documents.
Other words and pairs travel to the partition that has their terms, and the sums come
back, for one share of all keys after the other (``TURNS``). Neither number changes the scores,
only how the work is spread.

- A text's tokens are its words, lower-cased (A-Z), then one end mark; the end
  mark also stands before the first word. Null and empty texts are an end mark.
- Rows with the same doc_id are scored as one text's parts: their sums add up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salestally.llm.packing import (Columns, deal, dealt_schema, exchange, from_bytes, gather, n_buckets,
                                      to_bytes)
from salestally.llm.staging import ids_and_texts, null_ids, staged
from salestally.llm.words import Lexicon, find_words, mix, text_blocks

#: Words, and pairs, that every task holds; at most 65,535.
FREQUENT = 65_535
#: Counts above this aren't discounted.
LARGE_COUNT = 5

#: Tokens, or entries of a table, that are worked on at once; more if one block of texts has more.
PIECE_TOKENS = 1 << 18
#: Words are looked for in so many bytes of text at once, so that the arrays of each step fit a core's cache.
CACHED_BYTES = 1 << 17

#: Buckets of pairs and terms for each shuffle partition: together they outweigh the texts.
FINER = 4

#: Shares of all keys that are asked for one after the other. The questions outweigh the texts, so
#: only one share's lie on disk at a time; each share reads the texts again. A share needs fewer buckets.
TURNS = 3
FINER_IN_TURN = 2

END = np.uint64(0x5E17_E17D_0C00_0001)
#: A frequent word is coded as its number from 1, any other as its hash with these bits set.
#: Pairs of frequent words have keys below 2**32; keys of other pairs are even hashes.
RARE = np.uint64(1 << 63 | 1)
_COUNTS = {"key": np.uint64, "n": np.int64}
#: Pairs with their count; ``total`` is the second word's own count if it isn't frequent.
_PAIRS = {"first": np.uint64, "second": np.uint64, "n": np.int64, "total": np.int64}
#: What a key adds to a score. In questions, n is the document and the value isn't a number.
#: Keys 0 to 3 aren't words or pairs: the value adds to that column of the document's sums (see ``_SUMS``).
_TERMS = {"key": np.uint64, "n": np.int64, "value": np.float64}
_SUMS = {"doc": np.int64, "tokens": np.int32, "known": np.int32, "base": np.float64,
         "score": np.float64}


def text_tokens(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(word hash, doc_id) of every token of a batch, an end mark after each text, in pieces of whole texts."""
    tokens, docs, size = [], [], 0
    for block in text_blocks(batch, size=CACHED_BYTES):
        words = find_words(block)
        counts = np.bincount(words.text, minlength=len(block.ids)) + 1
        own = np.full(counts.sum(), END)
        own[np.arange(len(words.text)) + words.text] = words.hash
        tokens.append(own)
        docs.append(np.repeat(block.ids, counts))
        size += len(own)
        if size >= PIECE_TOKENS:
            yield np.concatenate(tokens), np.concatenate(docs)
            tokens, docs, size = [], [], 0
    if size:
        yield np.concatenate(tokens), np.concatenate(docs)


def _counted(keys: np.ndarray) -> Columns:
    keys, n = np.unique(keys, return_counts=True)
    return {"key": keys, "n": n}


def _add_up(counts: Columns) -> Columns:
    order = np.argsort(counts["key"])
    key = counts["key"][order]
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[:len(key)])
    return {"key": key[starts],
            "n": np.add.reduceat(counts["n"][order], starts) if len(starts) else counts["n"]}


def _packed(columns: Columns) -> Iterator[pa.RecordBatch]:
    """Rows that each hold a piece of all columns; see :func:`_unpacked`."""
    for start in range(0, len(next(iter(columns.values()))), PIECE_TOKENS):
        yield pa.RecordBatch.from_arrays(
            [pa.array([to_bytes(c[start:start + PIECE_TOKENS])], pa.binary()) for c in columns.values()],
            names=list(columns))


def _unpacked(batches: Iterator[pa.RecordBatch], types: dict[str, type]) -> Iterator[Columns]:
    for batch in batches:
        for i in range(len(batch)):
            yield {name: from_bytes(batch[name][i].as_py(), kind) for name, kind in types.items()}


def _schema(types: dict[str, type]) -> str:
    return ", ".join(f"{name} binary" for name in types)


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in ``docs``, in a partitioned table of ``_COUNTS``."""
    def send(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, Columns]]:
        pieces = [_counted(tokens) for tokens, _ in text_tokens(batch)]
        if pieces:
            counts = _add_up({name: np.concatenate([p[name] for p in pieces]) for name in _COUNTS})
            yield mix(counts["key"]), counts

    def receive(counts: Columns) -> Iterator[pa.RecordBatch]:
        yield from _packed(_add_up(counts))

    return staged(exchange(docs, send, receive, _COUNTS, _schema(_COUNTS)), "word_counts")


def counts_of_counts(table: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The counts that occur in ``table``, ascending, and how many keys have each."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in _unpacked(batches, {"n": np.int64}):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.unique(counts["n"], return_counts=True)],
                                             names=["n", "keys"])

    found = (table.mapInArrow(tally, "n long, keys long").groupBy("n")
             .agg(F.sum("keys").alias("keys")).orderBy("n").toPandas())
    return found["n"].to_numpy(np.int64), found["keys"].to_numpy(np.int64)


def discounts(seen: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Good-Turing factors for counts 0 to LARGE_COUNT, and 1 for all larger ones.

    ``keys[i]`` is the number of keys with count ``seen[i]``, ascending. Copied texts
    make some counts more frequent than lower ones, which the plain estimate can't take.
    So the numbers are smoothed first (simple Good-Turing): each is spread over the gap
    to its neighbours, and a line is fitted to their logarithms. On a line every factor
    lies between 0 and 1, whatever its slope. Equal counts alone have no slope; they get
    that of Zipf's law, -2.
    """
    slope = -2.0
    if len(seen) > 1:
        before = np.concatenate([[0], seen[:-1]])
        after = np.concatenate([seen[1:], [2 * seen[-1] - seen[-2]]])
        slope = np.polyfit(np.log(seen), np.log(2 * keys / (after - before)), 1)[0]
    power = slope + 1 if abs(slope + 1) > 1e-6 else 1e-6  # at 0 the factors are a limit
    r = np.arange(1, LARGE_COUNT + 1)
    rest = (LARGE_COUNT + 1) ** power
    factors = np.ones(LARGE_COUNT + 2)
    factors[1:-1] = (((r + 1) / r) ** power - rest) / (1 - rest)
    return factors


class Model(NamedTuple):
    """What every task holds: figures of the frequent words and pairs, and the discounts.

    ``count``, ``weight`` and ``scale`` have a value per frequent word, after one for none.
    """

    words: Lexicon
    n_train: int
    n_words: int
    word_discounts: np.ndarray
    pair_discounts: np.ndarray
    unknown: float
    count: np.ndarray
    weight: np.ndarray
    scale: np.ndarray
    pairs: Lexicon
    pair_gains: np.ndarray

    def word_scores(self, n: np.ndarray) -> np.ndarray:
        """log10 probability of words that occur ``n`` times, without looking at the word before."""
        p = self.word_discounts[np.minimum(n, LARGE_COUNT + 1)] * n / max(self.n_train, 1)
        return np.log10(np.where(n > 0, p, self.unknown))

    def base_scores(self, n: np.ndarray) -> np.ndarray:
        """log10 probability with half a count added to every word."""
        return np.log10((n + 0.5) / (self.n_train + 0.5 * (self.n_words + 1)))

    def discounted(self, n: np.ndarray) -> np.ndarray:
        """What is left of the counts ``n`` of pairs."""
        return self.pair_discounts[np.minimum(n, LARGE_COUNT + 1)] * n

    def second_scores(self, pairs: Columns) -> np.ndarray:
        """log10 probability of the second words of ``pairs`` by themselves."""
        held = pairs["second"] < RARE
        return self.word_scores(np.where(held, self.count[np.where(held, pairs["second"], 0).astype(int)],
                                         pairs["total"]))

    def backoff(self, count: np.ndarray, mass: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(scale, weight) of first words, from their count and the sums over the pairs they begin.

        ``mass`` adds up discounted counts, ``own`` the second words' own probabilities.
        Where no discount leaves anything, half a count is kept for other words.
        """
        scale = np.minimum(1, (count - 0.5) / mass)
        return scale, (1 - mass * scale / count) / np.maximum(1 - own, self.unknown)

    def gains(self, pairs: Columns) -> np.ndarray:
        """log10 of what ``pairs`` with a frequent first word gain over backing off."""
        first = pairs["first"].astype(int)
        return (np.log10(self.discounted(pairs["n"]) * self.scale[first] / self.count[first] / self.weight[first])
                - self.second_scores(pairs))


def coded(tokens: np.ndarray, words: Lexicon) -> np.ndarray:
    """The code of each word; see ``RARE``."""
    ids = words.ids(tokens)
    return np.where(ids >= 0, (ids + 1).astype(np.uint64), tokens | RARE)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One key per pair of coded words; see ``RARE``."""
    hashed = (mix(first * np.uint64(0x9E3779B97F4A7C15) + second) | RARE) ^ np.uint64(1)
    return np.where((first < RARE) & (second < RARE), first << np.uint64(16) | second, hashed)


def _frequent_pairs(keys: np.ndarray, n: np.ndarray) -> Columns:
    """Columns of pairs of frequent words, from their keys."""
    return {"first": keys >> np.uint64(16), "second": keys & np.uint64(0xFFFF), "n": n, "total": np.zeros_like(n)}


def _pairs(tokens: np.ndarray, words: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Codes of (word before, word) for every token."""
    codes = coded(tokens, words)
    return np.concatenate([coded(np.array([END]), words), codes[:-1]])[:len(codes)], codes


def _look_up(keys: np.ndarray, asked: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """For each key asked for its entry of each of ``values``, or 0; ``keys`` are sorted."""
    if not len(keys):
        return [np.zeros(len(asked), v.dtype) for v in values]
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return [np.where(keys[at] == asked, v[at], 0) for v in values]


def _beside(table: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of a packed table and those of ``docs``, to be sent to the same partitions."""
    texts = docs.select(*(F.lit(None).cast("binary").alias(c) for c in table.columns), "doc_id", "text")
    return table.select("*", F.lit(0).cast("long").alias("doc_id"), F.lit("").alias("text")).union(texts)


def most_frequent(table: DataFrame, types: dict[str, type], counts: Callable[[Columns], tuple],
                  seen: np.ndarray, keys: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys that occur most, ``k`` at most and the end mark among them, and how often each does.

    ``seen`` and ``keys`` are the table's :func:`counts_of_counts`; they tell from which count on all
    keys fit. So a task looks at one piece of the table at a time, and only what is held leaves it.
    ``counts`` reads keys and their counts from a piece.
    """
    fit = np.cumsum(keys[::-1]) < k  # one place is for the end mark
    least = int(seen[::-1][fit][-1]) if fit.any() else np.inf

    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, n in map(counts, _unpacked(batches, types)):
            best = (n >= least) | (key == END)
            yield pa.RecordBatch.from_arrays([pa.array(key[best].view(np.int64)), pa.array(n[best])],
                                             names=["key", "n"])

    found = table.mapInArrow(top, "key long, n long").toPandas()
    order = np.lexsort((found["key"], -found["n"]))
    return found["key"].to_numpy(np.int64)[order].view(np.uint64), found["n"].to_numpy(np.int64)[order]


def count_pairs(docs: DataFrame, word_counts: DataFrame, words: Lexicon, records: int) -> DataFrame:
    """How often each pair of words occurs in ``docs``: a partitioned table of ``_PAIRS``.

    A pair goes where the count of its second word is, or, if that word is
    frequent, to a partition of its own hash. There are at most ``records`` words and tokens.
    """
    types = {name: _PAIRS[name] for name in ("first", "second", "n")}

    def send(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, Columns]]:
        for counts in _unpacked([batch.filter(batch["key"].is_valid())], _COUNTS):
            codes = coded(counts["key"], words)
            rare = codes >= RARE
            yield mix(codes[rare]), {"first": np.zeros(rare.sum(), np.uint64), "second": codes[rare],
                                     "n": counts["n"][rare]}
        frequent = []
        for tokens, _ in text_tokens(batch.filter(batch["key"].is_null())):
            first, second = _pairs(tokens, words)
            keys = pair_keys(first, second)
            held = keys < RARE >> np.uint64(1)
            frequent.append(_counted(keys[np.flatnonzero(held)]))
            others = np.flatnonzero(~held)
            keys, at, n = np.unique(keys[others], return_index=True, return_counts=True)
            first, second = first[others[at]], second[others[at]]
            yield mix(np.where(second >= RARE, second, keys)), {"first": first, "second": second, "n": n}
        if frequent:
            counts = _add_up({name: np.concatenate([p[name] for p in frequent]) for name in _COUNTS})
            pairs = _frequent_pairs(counts["key"], counts["n"])
            yield mix(counts["key"]), {name: pairs[name] for name in types}

    def receive(sent: Columns) -> Iterator[pa.RecordBatch]:
        pair = sent["first"] > 0
        first, second, n = (sent[name][pair] for name in types)
        keys = pair_keys(first, second)
        order = np.argsort(keys)
        keys = keys[order]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
        if len(starts):
            at = order[starts]
            told = np.flatnonzero(~pair)
            told = told[np.argsort(sent["second"][told])]
            total, = _look_up(sent["second"][told], second[at], sent["n"][told])
            yield from _packed({"first": first[at], "second": second[at],
                                "n": np.add.reduceat(n[order], starts), "total": total})

    return staged(exchange(_beside(word_counts, docs), send, receive, types, _schema(_PAIRS), FINER, records),
                  "pair_counts")


def rare_terms(pairs: DataFrame, model: Model, n_pairs: int) -> DataFrame:
    """``_TERMS`` of all words that aren't frequent, and of those of the ``n_pairs`` pairs that they begin."""
    def send(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, Columns]]:
        for part in _unpacked([batch], _PAIRS):
            rare = part["first"] >= RARE
            yield mix(part["first"][rare]), {name: column[rare] for name, column in part.items()}

    def receive(part: Columns) -> Iterator[pa.RecordBatch]:
        order = np.argsort(part["first"])
        part = {name: column[order] for name, column in part.items()}
        first, n = part["first"], part["n"]
        starts = np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]])[:len(first)])
        if not len(starts):
            return
        second = model.second_scores(part)
        count = np.add.reduceat(n, starts)
        scale, weight = model.backoff(count, np.add.reduceat(model.discounted(n), starts),
                                      np.add.reduceat(10 ** second, starts))
        gain = np.log10(model.discounted(n) * np.repeat(scale / count / weight, np.diff([*starts, len(n)])))
        yield from _packed({
            "key": np.concatenate([first[starts], pair_keys(first, part["second"])]),
            "n": np.concatenate([count, n]),
            "value": np.concatenate([model.word_scores(count) + np.log10(weight), gain - second])})

    return staged(exchange(pairs, send, receive, _PAIRS, _schema(_TERMS), FINER, n_pairs), "rare_terms")


def train(docs: DataFrame, frequent: int = FREQUENT) -> tuple[Model, DataFrame]:
    """Count words and pairs of all of ``docs``: the model, and tables of what it doesn't hold.

    The second result has packed rows of ``_TERMS``, for words that aren't frequent and
    the pairs they begin, and of ``_PAIRS``, for :func:`score_texts`.
    """
    docs = ids_and_texts(docs)
    word_counts = count_words(docs)
    seen, keys = counts_of_counts(word_counts)
    n_train, n_words = int((seen * keys).sum()), int(keys.sum())

    hashes, count = most_frequent(word_counts, _COUNTS, lambda part: (part["key"], part["n"]), seen, keys, frequent)
    words, count = Lexicon(hashes), np.concatenate([[0], count])
    pairs = count_pairs(docs, word_counts, words, n_train + n_words)
    pair_counts = counts_of_counts(pairs)
    word_discounts = discounts(seen, keys)
    unknown = 1.0
    if n_train:
        taken = 1 - word_discounts[np.minimum(seen, LARGE_COUNT + 1)]
        unknown = float((taken * seen * keys).sum() / n_train) or 0.5 / n_train
    ones = np.ones(len(count))
    model = Model(words, n_train, n_words, word_discounts, discounts(*pair_counts), unknown,
                  count, ones, ones, Lexicon(np.zeros(0, np.uint64)), np.zeros(0))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _unpacked(batches, _PAIRS):
            part = {name: column[part["first"] < RARE] for name, column in part.items()}
            first = part["first"].astype(int)
            if not len(first):
                continue
            mass = np.bincount(first, model.discounted(part["n"]))
            own = np.bincount(first, 10 ** model.second_scores(part))
            full = np.flatnonzero(mass)
            yield pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array(mass[full]), pa.array(own[full])],
                                             names=["first", "mass", "own"])

    totals = (pairs.mapInArrow(sums, "first int, mass double, own double").groupBy("first")
              .agg(F.sum("mass").alias("mass"), F.sum("own").alias("own")).toPandas())
    first, scale, weight = totals["first"].to_numpy(int), ones.copy(), ones.copy()
    scale[first], weight[first] = model.backoff(count[first], totals["mass"].to_numpy(float),
                                                totals["own"].to_numpy(float))
    model = model._replace(scale=scale, weight=weight)

    def frequent_words(part: Columns) -> tuple[np.ndarray, np.ndarray]:
        found = pair_keys(part["first"], part["second"])
        held = found < RARE >> np.uint64(1)
        return found[held], part["n"][held]

    keys, n = most_frequent(pairs, _PAIRS, frequent_words, *pair_counts, frequent)
    model = model._replace(pairs=Lexicon(mix(keys)), pair_gains=model.gains(_frequent_pairs(keys, n)))

    return model, rare_terms(pairs, model, int(pair_counts[1].sum())).unionByName(pairs, allowMissingColumns=True)


def _frequent_terms(pairs: Columns, model: Model) -> Columns:
    """``_TERMS`` of those pairs whose first word is frequent.

    Gains of two frequent words are left at 0 and worked out where they are needed.
    """
    pairs = {name: column[pairs["first"] < RARE] for name, column in pairs.items()}
    value, rare = np.zeros(len(pairs["n"])), pairs["second"] >= RARE
    value[rare] = model.gains({name: column[rare] for name, column in pairs.items()})
    return {"key": pair_keys(pairs["first"], pairs["second"]), "n": pairs["n"], "value": value}


def score_texts(docs: DataFrame, model: Model, terms: DataFrame) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of every document."""
    docs = ids_and_texts(docs)
    shared, n_parts = docs.sparkSession.sparkContext.broadcast(model), n_buckets(docs)

    def share(part: Columns, turn: int) -> tuple[np.ndarray, Columns]:
        """The hashed keys of ``part`` whose turn it is, and their columns."""
        hashed = mix(part["key"])
        now = np.flatnonzero(hashed.astype(np.uint32) % np.uint32(TURNS) == turn)
        return hashed[now], {name: column[now] for name, column in part.items()}

    def send(batch: pa.RecordBatch, turn: int) -> Iterator[tuple[np.ndarray, Columns]]:
        model = shared.value
        for part in _unpacked([batch.filter(batch["key"].is_valid())], _TERMS):
            yield share(part, turn)
        for pairs in _unpacked([batch.filter(batch["first"].is_valid())], _PAIRS):
            yield share(_frequent_terms(pairs, model), turn)
        bases, scores = model.base_scores(model.count), model.word_scores(model.count) + np.log10(model.weight)
        for tokens, docs in text_tokens(batch.filter(batch["n"].is_null())):
            first, second = _pairs(tokens, model.words)
            text = np.cumsum(np.append(False, docs[1:] != docs[:-1]))
            hashed, asks = share({"key": pair_keys(first, second), "n": docs, "text": text}, turn)
            at = model.pairs.ids(hashed)
            held, asked = np.flatnonzero(at >= 0), np.flatnonzero(at < 0)
            sums = np.zeros((len(_SUMS) - 1, text[-1] + 1))
            sums[-1] = np.bincount(asks["text"][held], model.pair_gains[at[held]], sums.shape[1])
            yield hashed[asked], {"key": asks["key"][asked], "n": asks["n"][asked], "value": None}
            rare = np.flatnonzero(second >= RARE)
            hashed, asks = share({"key": second[rare], "n": docs[rare]}, turn)
            yield hashed, asks | {"value": None}
            if turn == 0:
                known = np.flatnonzero(second < RARE)
                word, where = second[known].astype(int), text[known]
                sums += [np.bincount(text), *(np.bincount(where, values, sums.shape[1])
                                              for values in (None, bases[word], scores[word]))]
            ids = docs[np.searchsorted(text, np.arange(sums.shape[1]))]
            yield (np.tile(mix(ids.view(np.uint64)), len(sums)),
                   {"key": np.repeat(np.arange(len(sums), dtype=np.uint64), len(ids)), "n": np.tile(ids, len(sums)),
                    "value": sums.ravel()})

    def add(sent: Columns) -> Iterator[pa.RecordBatch]:
        model, asks, own = shared.value, np.isnan(sent["value"]), sent["key"] < len(_SUMS) - 1
        told, summed = np.flatnonzero(~asks & ~own), {name: column[own] for name, column in sent.items()}
        yield _document_sums(n_parts, summed["n"], *(np.where(summed["key"] == i, summed["value"], 0)
                                                     for i in range(len(_SUMS) - 1)))
        table = Lexicon(mix(sent["key"][told]))
        count, value = (np.append(sent[name][told], 0) for name in ("n", "value"))  # the last ones are for unknown keys
        for start in range(0, len(sent["key"]), PIECE_TOKENS):
            piece = {name: column[start:start + PIECE_TOKENS] for name, column in sent.items()}
            asks = np.isnan(piece["value"])
            asked, doc = piece["key"][asks], piece["n"][asks]
            at = table.ids(mix(asked))
            n, score = count[at], value[at]
            word = asked & RARE == RARE
            score[word & (n == 0)] = np.log10(model.unknown)
            held = (asked < RARE >> np.uint64(1)) & (n > 0)
            score[held] = model.gains(_frequent_pairs(asked[held], n[held]))
            base = np.where(word, model.base_scores(np.where(word, n, 0)), 0)
            yield _document_sums(n_parts, doc, np.zeros(len(doc)), word & (n > 0), base, score)

    # A token asks for its word and its pair; the model has no more words and pairs than two for each of its tokens.
    n_tokens = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) / 2 + 2)).first()[0] or 0  # at most
    records = 2 * (int(n_tokens) + model.n_train) // TURNS

    def sums(turn: int) -> DataFrame:
        answers = exchange(_beside(terms, docs), partial(send, turn=turn), add, _TERMS, dealt_schema(_SUMS),
                           FINER_IN_TURN, records)
        return staged(_total(answers), "score_parts")

    parts = reduce(DataFrame.union, map(sums, range(TURNS)))
    return null_ids(parts.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in parts.columns[1:])))


def _document_sums(n_parts: int, doc: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
    """The sums of ``values`` by document, packed for :func:`_total`."""
    ids, where = np.unique(doc, return_inverse=True)
    sums = [ids, *(np.bincount(where, v, len(ids)) for v in values)]
    return deal(mix(ids.view(np.uint64)),
                {name: s.astype(kind) for s, (name, kind) in zip(sums, _SUMS.items())}, n_parts)


def _total(parts: DataFrame) -> DataFrame:
    def add(columns: Columns) -> Iterator[pa.RecordBatch]:
        ids, where = np.unique(columns["doc"], return_inverse=True)
        sums = [np.bincount(where, columns[name], len(ids)) for name in list(_SUMS)[1:]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array(sums[0].astype(np.int64)), pa.array(sums[1].astype(np.int64)),
             pa.array(sums[2]), pa.array(sums[3])],
            names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return gather(parts, add, _SUMS,
                  "doc_id long, n_tokens long, n_known long, base_score double, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five, by the checksum of its id; never without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 1, F.lit(False))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of every document under a model that a fifth of them didn't train."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model, terms = train(docs.where(~held_out(F.col("doc_id"))))
    return score_texts(docs, model, terms).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n_train).cast("long").alias("train_tokens"), "base_score", "score")
