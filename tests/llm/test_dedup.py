"""The deduplicating operators against plain versions and planted repeats."""

import hashlib
import random

import numpy as np

from salestally.llm import candidate_groups, line_dedup, similarity_join, substring_dedup, suffix_dedup
from salestally.llm.components import components
from tests.llm.rows import plain_groups, sentences, table, words


def test_repeated_lines_go_and_first_ones_stay(spark):
    shared = ["alpha one", "beta two", "gamma three", "delta four"]
    texts = {1: "\n".join(["start", *shared, "end"]), 2: "\n".join(["other", *shared, "rest"]),
             3: "\n".join(["alpha one", "beta two", "something"]), 4: "\n".join(shared[:2])}
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed_lines)
           for r in line_dedup.dedup_lines(table(spark, texts)).collect()}
    assert got == {1: (texts[1], 6, 0), 2: ("other\nrest", 6, 4), 3: (texts[3], 3, 0), 4: (texts[4], 2, 0)}


def test_repeated_passage_goes_from_the_middle_of_a_text(spark):
    passage = sentences(6, 5)
    texts = {1: f"{sentences(4, 1)} {passage} {sentences(4, 2)}", 2: f"{sentences(3, 3)} {passage} {sentences(3, 4)}",
             3: sentences(9, 6)}
    got = {r.doc_id: r.text for r in substring_dedup.dedup_passages(table(spark, texts)).collect()}
    assert got == {1: texts[1], 2: f"{sentences(3, 3)} {sentences(3, 4)}", 3: texts[3]}


def test_single_long_sentences_and_short_ends_of_passages_go(spark):
    long, end = words(20, 7).capitalize() + ".", "So it was."
    texts = {1: f"{sentences(3, 1)} {long} {end} {sentences(2, 2)}", 2: f"{sentences(2, 3)} {long} {sentences(2, 4)}",
             3: f"{sentences(2, 5)} {long} {end} {sentences(2, 6)}", 4: f"{sentences(2, 8)} {end}",
             5: words(40, 9), 6: words(40, 9)}
    got = {r.doc_id: r.text for r in substring_dedup.dedup_passages(table(spark, texts)).collect()}
    assert got == {1: texts[1], 2: f"{sentences(2, 3)} {sentences(2, 4)}", 3: f"{sentences(2, 5)} {sentences(2, 6)}",
                   4: texts[4], 5: texts[5], 6: ""}


def test_shortest_runs_cover_every_repeated_passage():
    rng = random.Random(2)
    for _ in range(200):
        both = [words(rng.randint(1, 9), rng.random()) + "." for _ in range(rng.randint(1, 12))]
        a, b = (" ".join([f"{side} x.", *both, f"{side} y."]) for side in ("left", "right"))
        seen = {digest for _, _, digest in substring_dedup.sentence_runs(a, 16)}
        gone = {p for start, end, digest in substring_dedup.sentence_runs(b, 16) if digest in seen
                for p in range(start, end)}
        whole = sum(len(s.split()) for s in both) >= 16
        assert gone == (set(range(len("right x. "), len(b) - len("right y."))) if whole else set())


def _plain_cut(texts: dict[int, str], length: int) -> dict[int, tuple]:
    seen, out = set(), {}
    for doc_id in sorted(texts):
        data = texts[doc_id].encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - length + 1):
            if data[p:p + length] in seen:
                gone[p:p + length] = True
            seen.add(data[p:p + length])
        spans = int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(data) else 0
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        out[doc_id] = (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_strings_equal_a_plain_search(spark):
    rng = random.Random(3)
    base = [sentences(8, i) for i in range(5)]
    texts = {0: "ab" * 200, 1: "é" * 150, 2: "x" * 99}
    for i in range(3, 40):
        a, b = rng.choice(base), rng.choice(base)
        cut, other = rng.randrange(len(a)), rng.randrange(len(b))
        texts[i] = a[:cut] + words(rng.randrange(4), i) + b[other:] + a[cut // 2:cut]
    texts[50] = texts[7]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
           for r in suffix_dedup.cut_repeats(table(spark, texts)).collect()}
    assert got == _plain_cut(texts, 100)


def test_previous_factors_are_the_longest():
    rng = np.random.default_rng(1)
    windows = rng.integers(0, 2, (300, 13)).astype(np.uint8)
    place = rng.permutation(300)
    got = suffix_dedup.previous_factors(windows, place)
    for i in range(300):
        earlier = windows[place < place[i]]
        same = np.cumprod(earlier == windows[i], 1).sum(1)
        assert got[i] == same.max(initial=0)


def test_similar_documents_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(candidate_groups, "BLOCK_SHINGLES", 500)  # so that a group takes several blocks
    rng = random.Random(5)
    texts = {0: "", 1: "a b", 2: "A b", 3: "a"}
    for i in range(10, 90):
        w = words(rng.choice([8, 20, 60]), i % 6).split()
        for _ in range(rng.choice([0, 0, 1, 2])):
            w[rng.randrange(len(w))] = words(1, i * 7)
        texts[i] = " ".join(w)
    for n, percent in ((3, 90), (5, 80)):
        got = {r.doc_id: (r.n_shingles, r.component_id)
               for r in similarity_join.near_duplicates(table(spark, texts), n, percent).collect()}
        assert got == plain_groups(texts, n, percent)


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(20, 40)] + [(3, 7)]
    got = {r.node: r.component
           for r in components(spark.createDataFrame(path + star, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 3 for i in (3, 7, *range(20, 40))}
