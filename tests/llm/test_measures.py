"""Operators that measure, find or weigh, against plain versions."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from salestally.llm import (decontamination, language_model, licence_scan, mixing, personal_data,
                            quality_rules, tagger)
from tests.llm.rows import SCHEMA, sentences, table, words

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_quality_measures_equal_plain_counts(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text")
    got = {r.doc_id: r.q for r in docs.select("doc_id", quality_rules.judge(docs.text).alias("q")).collect()}
    for doc_id, text in docs.collect():
        text = text or ""
        w = _WORD.findall(text)
        windows = Counter(zip(w, w[1:], w[2:]))
        repeated = {i + k for i, x in enumerate(zip(w, w[1:], w[2:])) if windows[x] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if _WORD.search(x)]
        want = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
                len(repeated), len(w) < 50 or 100 * len(repeated) > 50 * len(w))
        assert tuple(got[doc_id])[:6] == want


def test_rules_keep_prose_and_reject_junk(spark):
    prose = " ".join(f"the {words(4, i)} of {words(3, i + 99)} and" for i in range(20))
    junk = " ".join(w + "###" for w in prose.split())
    kept = quality_rules.keep_good(table(spark, [prose, junk, prose.replace(" ", " | "), "short", None]))
    assert [r.doc_id for r in kept.collect()] == [1]


def test_repeated_lines_weigh_by_their_length(spark):
    prose = " ".join(f"the {words(4, i)} of {words(3, i + 99)} and" for i in range(12))
    title, line = "News of the day", words(10, 500)
    texts = [f"{title}\n{prose}\n{title}", "\n".join([prose, *[line] * 9])]
    got = table(spark, texts).select("doc_id", quality_rules.judge(F.col("text")).alias("q")).orderBy("doc_id")
    assert [(r.q.base_failed, r.q.kept, r.q.dup_line_chars) for r in got.collect()] == [
        (False, True, 12), (False, False, 8 * len(line.replace(" ", "")))]


def _plain_model(texts):
    """P(word | word before) in plain Python, and the words it knows."""
    tokens = [[w.lower() for w in _WORD.findall(t or "")] + [None] for t in texts]
    words = Counter(w for t in tokens for w in t)
    pairs = Counter(p for t in tokens for p in zip([None, *t], t))

    def kept(counts):
        factors = language_model.discounts(*np.unique(list(counts.values()), return_counts=True))
        return {k: factors[min(n, language_model.LARGE_COUNT + 1)] * n for k, n in counts.items()}

    total, own, seen = sum(words.values()), kept(words), kept(pairs)
    unknown = 1 - sum(own.values()) / total
    after = defaultdict(list)
    for first, second in pairs:
        after[first].append(second)

    def probability(first, second):
        alone = own[second] / total if second in words else unknown
        if first not in words:
            return alone
        mass = sum(seen[first, w] for w in after[first])
        scale = min(1, (words[first] - 0.5) / mass)
        if (first, second) in pairs:
            return seen[first, second] * scale / words[first]
        return alone * (1 - mass * scale / words[first]) / (1 - sum(own[w] / total for w in after[first]))

    return probability, [*words, "never seen"]


def test_discounts_stay_good_turing_where_copies_make_a_count_frequent():
    seen = np.arange(1, 200)
    keys = 10_000_000 // seen ** 2
    keys[4] *= 2  # more keys with count 5 than with count 4
    assert np.allclose(language_model.discounts(seen, keys), [1, 0.4, 0.6, 0.7, 0.76, 0.8, 1], atol=0.01)


@pytest.mark.parametrize("seen, keys", [([1], [9]), ([7], [2]), ([1, 2], [4, 4]), ([1, 2], [4, 2]), ([2, 3, 9], [1, 5, 80])])
def test_discounts_are_valid_for_any_counts(seen, keys):
    factors = language_model.discounts(np.array(seen), np.array(keys))[1:-1]
    assert (factors > 0).all() and (factors < 1).all() and (np.diff(factors) > 0).all()


@pytest.mark.parametrize("frequent", [1, 12, language_model.FREQUENT])
def test_model_equals_a_plain_one_however_many_words_tasks_hold(spark, frequent):
    texts = [words(60, i % 7) + " " + words(15, i) for i in range(30)] + [None, "odd", "the the the"]
    probability, known = _plain_model(texts)
    for first in known[::9]:
        assert math.isclose(sum(probability(first, w) for w in known), 1, rel_tol=1e-9)
    asked = texts[:3] + [words(40, 77), "Quite new words, odd quite", "", None]
    model, terms = language_model.train(table(spark, texts), frequent)
    got = {r.doc_id: r for r in language_model.score_texts(table(spark, asked), model, terms).collect()}
    for i, text in enumerate(asked, 1):
        tokens = [w.lower() for w in _WORD.findall(text or "")] + [None]
        want = sum(math.log10(probability(*p)) for p in zip([None, *tokens], tokens))
        assert math.isclose(got[i].score, want, rel_tol=1e-9)
        assert (got[i].n_tokens, got[i].n_known) == (len(tokens), sum(w in known for w in tokens))


def test_a_small_model_stays_in_few_pieces_however_many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        _, terms = language_model.train(table(spark, [words(200, i) for i in range(20)]), 12)
        assert terms.count() == 2  # terms of rare words, and pairs
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_model_beats_half_counts_on_texts_it_has_not_seen(spark, sf001):
    got = language_model.language_model_scores(spark, sf001).where("held_out").agg(
        {"score": "sum", "base_score": "sum"}).first()
    assert got["sum(score)"] > got["sum(base_score)"]


def test_benchmark_items_are_found_in_long_texts_only_where_they_stand(spark):
    items = [(i, sentences(4, 100 + i)) for i in range(30)]
    docs = {1: f"{words(500, 1)} {items[3][1].lower()} {words(300, 2)}", 2: sentences(60, 7),
            3: items[5][1][:len(items[5][1]) // 3], 4: f"{items[8][1]} {items[9][1]}"}
    found = decontamination.find_leaks(table(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 3), (4, 8), (4, 9)}


def test_search_finds_every_item_above_its_threshold():
    items = [(i, words(12, i % 9) + " " + words(6, i)) for i in range(60)]
    index = decontamination.ItemIndex(items)
    for i in range(0, 60, 7):
        terms = np.unique(index.lexicon.ids(decontamination.word_hashes(items[i][1].split())))
        _, blocks = index.open_blocks(np.zeros(len(terms), int), terms)
        scores = defaultdict(float)
        for t in terms:
            for at in range(index.first[t], index.first[t + 1]):
                scores[int(index.item[at])] += index.impact[at]
        want = {k for k, s in scores.items() if s >= index.thresholds[k]}
        assert {k for k, _ in index.search(terms, blocks)} == want and want


def test_licences(spark):
    notice = ("Permission to use, copy, modify and distribute this software for any purpose with or without fee "
              "is hereby granted")
    texts = ["Code under the\nMIT-License, and under the MIT License again.", notice, "mit der und license",
             "Released under Apache License, version 2.0", None]
    got = [tuple(r)[1:7] for r in licence_scan.scan_licences(table(spark, texts)).orderBy("doc_id").collect()]
    assert got == [(11, 2, 1, 6, "mit", "mit"), (19, 0, None, None, "", "isc"), (4, 0, None, None, "", ""),
                   (7, 1, 2, 2, "apache-2", "apache-2"), (0, 0, None, None, "", "")]


# The addresses and numbers below are made up for the tests.
@pytest.mark.parametrize("text, want", [
    ("x a.b+c@d-e.fg.hi, y", [(2, 17, "email")]),
    ("a@b@c.de", [(2, 8, "email")]),
    ("a@b.cd@e.fg", [(0, 6, "email")]),
    ("10.0.0.255 10.0.0.256 1.2.3.4.5", [(0, 10, "ip"), (22, 29, "ip")]),
    ("4111 1111 1111 1111 é", [(0, 19, "card")]),
    ("4111 1111 1111 1112", []),
    ("+1 (988) 555-2485.", [(0, 17, "phone")]),
])
def test_patterns(text, want):
    assert personal_data.well_formed(text) == want


def test_tagger_gradients():
    rng, weights = np.random.default_rng(0), tagger.new_weights(5, 3, 4, 1)
    symbols, tags = rng.integers(0, 5, (7, 6)), rng.integers(0, 3, (7, 6))
    _, grads = tagger.gradients(weights, symbols, tags)
    for name, w in weights.items():
        at = tuple(rng.integers(0, k) for k in w.shape)
        ends = []
        for step in (1e-5, -2e-5):
            w[at] += step
            ends.append(tagger.gradients(weights, symbols, tags)[0])
        w[at] += 1e-5
        assert math.isclose((ends[0] - ends[1]) / 2e-5, grads[name][at], rel_tol=1e-4, abs_tol=1e-7)


def test_model_finds_what_patterns_find_in_texts_it_has_not_seen(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = personal_data.sample_texts(docs)
    weights = personal_data.learn(texts[::2])
    want = [{s for s in personal_data.well_formed(t)} for t in texts[1::2]]
    got = [set(s) for s in personal_data.model_spans(texts[1::2], weights)]
    assert sum(len(a & b) for a, b in zip(want, got)) >= 0.6 * sum(map(len, want)) > 0


def test_overlapping_spans_are_reconciled():
    spans = [(0, 10, "ip", 5), (8, 20, "ip", 4), (12, 20, "ip", 2), (12, 20, "ip", 2)]
    assert personal_data.reconcile(spans) == [(0, 10, "ip"), (12, 20, "ip")]


def test_sources_meet_their_targets(spark):
    rows = [(i, words(5 + i % 40, i), None, "abcd"[i % 10 // 3], None) for i in range(400)]
    rows += [(1000 + i, words(10, i), None, None, None) for i in range(5)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix_sources(docs, mixing.cycling_weights(docs)).collect()
    assert sorted(map(tuple, mixed)) == sorted(map(tuple, mixing.mix_sources(docs, mixing.cycling_weights(docs)).collect()))
    total = sum(r.size for r in mixed)
    sources = {r.source: (r.source_size, r.target) for r in mixed}
    assert math.isclose(sum(t for _, t in sources.values()), total)
    weights = dict(zip(["a", "b", "c", "d", None], [1, 2, 3, 1, 2]))
    level = {s: t / weights[s] for s, (size, t) in sources.items() if t < 3 * size - 1e-6}
    assert len(level) > 1 and math.isclose(min(level.values()), max(level.values()))
    for source, (size, target) in sources.items():
        taken = sum(r.taken for r in mixed if r.source == source)
        assert abs(taken - target) <= 1 and target <= 3 * size + 1e-6
    assert all(0 <= r.taken <= 3 * r.size for r in mixed)
    copies = mixing.repeat_documents(mixing.mix_sources(docs, mixing.cycling_weights(docs)), docs.columns).collect()
    times, texts = Counter(r.doc_id for r in copies), {r.doc_id: r.text for r in mixed}
    assert all(r.text == texts[r.doc_id] for r in copies)
    assert all(r.taken // r.size <= times[r.doc_id] <= -(-r.taken // r.size) for r in mixed)
    for source in sources:
        taken = [(r.taken, times[r.doc_id] * r.size) for r in mixed if r.source == source]
        assert sum(a != b for a, b in taken) <= 1


def test_sources_of_one_document_meet_their_targets_on_average(spark):
    rows = [(i, words(40, i), None, f"site {i}", None) for i in range(2000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = docs.selectExpr("*", "40L AS size", "50L AS taken")
    copies = mixing.repeat_documents(mixed, docs.columns).collect()
    assert {len(r.text.split()) for r in copies} == {40}
    assert abs(len(copies) - 2500) < 100


def test_base_score_and_held_out_texts_equal_a_plain_count(spark, sf001):
    texts = {r.doc_id: _WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), r.text or "")) + [None]
             for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 5 == 1}
    counts = Counter(w for i, t in texts.items() if i not in held for w in t)
    total = sum(counts.values())
    for r in language_model.language_model_scores(spark, sf001).collect():
        words_ = texts[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            r.doc_id in held, len(words_), sum(w in counts for w in words_), total)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words_)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
