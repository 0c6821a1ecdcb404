"""Finding licence notices in texts.

Short phrases that name a licence outright are found wherever their words stand
next to each other. Longer notices may be worded or broken a little differently, so they
are found by a positional index of their rare words: the words of a text that are rarest
among the notices vote for a notice and for the place where it would begin. Where
two votes agree within a few words, the text is compared with the whole notice;
it counts if enough of its words stand in place and its key phrase is there word for word.

Words consist of ASCII letters and digits and of all characters beyond ASCII;
case doesn't count. Null and empty texts have no words and no licence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from salestally.llm.staging import ids_and_texts, null_ids
from salestally.llm.words import NOT_ALPHANUMERIC, Lexicon, find_words, split_words, text_blocks, word_hashes

#: Phrases that name a licence, and its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


class Notice(NamedTuple):
    label: str
    text: str
    key_phrase: str


#: Customary notices of public licences, each with the words that must be there unchanged.
NOTICES = (
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
           "software and associated documentation files", "permission is hereby granted free of charge"),
    Notice("mit", "Released under the MIT License", "mit license"),
    Notice("apache-2", "Licensed under the Apache License, Version 2.0", "apache license version 2 0"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
           "permitted provided that the following conditions are met", "source and binary forms"),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
           "without fee is hereby granted", "with or without fee"),
    Notice("gpl-3", "This work is licensed under the GNU General Public License, version 3",
           "gnu general public license version 3"),
    Notice("gpl", "This program is free software: you can redistribute it and/or modify it under the terms "
           "of the GNU General Public License", "gnu general public license"),
    Notice("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
           "mozilla public license v 2 0"),
    Notice("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License",
           "creative commons attribution 4 0"),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc 4 0"),
    Notice("unlicense", "This is free and unencumbered software released into the public domain",
           "free and unencumbered software"),
)
#: A word is rare if at most this many notices have it.
RARE_IN = 3
#: Words by which parts of a notice may be shifted against each other.
DRIFT = 2
#: Share of a notice's words that must stand in place.
COVERAGE = 0.75


class NoticeIndex:
    """Postings (notice, position) of the rare words of all notices."""

    def __init__(self, notices: tuple[Notice, ...] = NOTICES, phrases: dict[str, str] = PHRASES):
        texts = [split_words(n.text) for n in notices]
        keys = [split_words(n.key_phrase) for n in notices]
        named = [split_words(p) for p in phrases]
        vocabulary = {w: i for i, w in enumerate(sorted({w for t in texts + keys + named for w in t}))}
        self.lexicon = Lexicon(word_hashes(list(vocabulary)))
        self.labels = [n.label for n in notices]
        self.texts, self.keys, self.phrases = (
            [np.array([vocabulary[w] for w in t]) for t in group] for group in (texts, keys, named))
        self.phrase_labels = list(phrases.values())
        frequency = Counter(w for t in texts for w in set(t))
        postings = sorted((vocabulary[w], n, at) for n, t in enumerate(texts) for at, w in enumerate(t)
                          if frequency[w] <= RARE_IN)
        term, self.notice, self.at = np.array(postings).T
        self.first = np.searchsorted(term, np.arange(len(vocabulary) + 1))

    def places(self, ids: np.ndarray, text: np.ndarray, phrase: np.ndarray) -> np.ndarray:
        """Words of a block at which ``phrase`` begins."""
        n = len(ids) - len(phrase) + 1
        if n <= 0:
            return np.zeros(0, np.int64)
        at = np.flatnonzero(ids[:n] == phrase[0])
        for k in range(1, len(phrase)):
            at = at[(ids[at + k] == phrase[k]) & (text[at + k] == text[at])]
        return at

    def candidates(self, ids: np.ndarray, text: np.ndarray) -> set[tuple[int, int, int]]:
        """(text, notice, first word) on which at least two rare words agree within the drift."""
        hits = np.flatnonzero(ids >= 0)
        counts = self.first[ids[hits] + 1] - self.first[ids[hits]]
        hits, counts = hits[counts > 0], counts[counts > 0]
        if not len(hits):
            return set()
        posting = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        posting += np.repeat(self.first[ids[hits]], counts)
        word = np.repeat(hits, counts)
        start, notice = word - self.at[posting], self.notice[posting]
        order = np.lexsort((start, notice, text[word]))
        start, notice, owner, word = start[order], notice[order], text[word][order], word[order]
        agree = np.flatnonzero((owner[1:] == owner[:-1]) & (notice[1:] == notice[:-1])
                               & (start[1:] - start[:-1] <= DRIFT) & (word[1:] != word[:-1]))
        return {(int(owner[i]), int(notice[i]), int(start[i])) for i in agree}

    def coverage(self, ids: np.ndarray, notice: int, start: int) -> float:
        """Share of the notice's words in place in a text, or 0 if its key phrase isn't there."""
        words, key = self.texts[notice], self.keys[notice]
        low = max(start - DRIFT, 0)
        near = ids[low:start + len(words) + 2 * DRIFT]
        if not len(self.places(near, np.zeros(len(near), int), key)):
            return 0.0
        found = sum(bool((ids[max(start + k - DRIFT, 0):max(start + k + DRIFT + 1, 0)] == w).any())
                    for k, w in enumerate(words))
        return found / len(words)


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licences of every text.

    Columns: doc_id, n_words, n_base (places of the naming phrases), first_word and
    last_word (the smallest and largest of them, or null), base_labels (their
    licences), labels (those and the licences whose notices were found), and score
    (share of the best notice or phrase that stands in the text; 0 without any).
    """
    index = NoticeIndex()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                words = find_words(block, NOT_ALPHANUMERIC)
                ids = index.lexicon.ids(words.hash)
                n = len(block.ids)
                first = np.searchsorted(words.text, np.arange(n + 1))
                places: dict[int, list[int]] = {}
                base: dict[int, set[str]] = {}
                for phrase, label in zip(index.phrases, index.phrase_labels):
                    for at in index.places(ids, words.text, phrase).tolist():
                        text = int(words.text[at])
                        places.setdefault(text, []).append(at - int(first[text]))
                        base.setdefault(text, set()).add(label)
                labels = {text: set(found) for text, found in base.items()}
                score = dict.fromkeys(base, 1.0)
                for text, notice, start in index.candidates(ids, words.text):
                    share = index.coverage(ids[first[text]:first[text + 1]], notice, start - int(first[text]))
                    if share >= COVERAGE:
                        labels.setdefault(text, set()).add(index.labels[notice])
                        score[text] = max(score.get(text, 0.0), share)
                join = lambda found: pa.array([",".join(sorted(found.get(i, ()))) for i in range(n)])
                yield pa.RecordBatch.from_arrays([
                    pa.array(block.ids), pa.array(np.diff(first)),
                    pa.array([len(places.get(i, ())) for i in range(n)], pa.int64()),
                    pa.array([min(places[i]) if i in places else None for i in range(n)], pa.int64()),
                    pa.array([max(places[i]) if i in places else None for i in range(n)], pa.int64()),
                    join(base), join(labels), pa.array([score.get(i, 0.0) for i in range(n)])],
                    names=["doc_id", "n_words", "n_base", "first_word", "last_word",
                           "base_labels", "labels", "score"])

    return null_ids(ids_and_texts(docs).mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
              "base_labels string, labels string, score double"))


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences of every document."""
    return scan_licences(spark.read.parquet(f"{tables_dir}/documents.parquet"))
