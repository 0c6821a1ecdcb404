"""Both joins of similar documents against a comparison of all pairs."""

import random

import pytest

from salestally.llm import candidate_groups, minhash_join, similarity_join
from salestally.llm.components import components
from tests.llm.rows import plain_groups, table, words

METHODS = {"bands": similarity_join.near_duplicates, "coordinates": minhash_join.near_duplicates}


def _edited(text: str, n: int, rng: random.Random) -> str:
    found = text.split()
    for i in rng.sample(range(len(found)), n):
        found[i] = words(1, rng.random())
    return " ".join(found)


@pytest.mark.parametrize("method", METHODS)
@pytest.mark.parametrize("n, percent", [(2, 80), (3, 90), (5, 80)])
def test_equals_a_comparison_of_all_pairs(spark, method, n, percent, monkeypatch):
    """Chains of small edits, pairs right at the threshold, common beginnings, and groups dealt into blocks."""
    monkeypatch.setattr(candidate_groups, "BLOCK_SHINGLES", 3000)
    rng = random.Random(n)
    texts = {1: "one", 2: "One", 3: "", 4: None, 5: words(n, 5), 6: words(n, 5), 7: words(40_000, 7)}
    for family in range(8):
        text = words(rng.choice([15, 60, 120, 200]), family)
        for i in range(12):
            texts[100 * (family + 1) + i] = text
            text = _edited(text, rng.randint(0, 3), rng)
    for i in range(30):  # 90 and 80 shared shingles of 100, and one less
        base, end = words(101 if i % 2 else 91, 1000 + i).split()[:79 + n + 10 * (i % 2)], n
        texts[2000 + 2 * i] = " ".join(base + words(10 if i % 3 else 11, 3000 + i).split())
        texts[2001 + 2 * i] = " ".join(base)
    opening = words(40, 77)
    texts |= {5000 + i: f"{opening} {words(40, 6000 + i)}" for i in range(60)}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in METHODS[method](table(spark, texts), n, percent).collect()}
    assert got == plain_groups(texts, n, percent)


def test_kept_is_one_of_each_component(spark):
    text = words(50, 1)
    rows = minhash_join.near_duplicates(table(spark, {3: text, 5: text, 7: words(9, 2), 8: None})).collect()
    assert {r.doc_id: r.kept for r in rows} == {3: True, 5: False, 7: True, 8: True}


def test_texts_from_one_template_form_no_group(spark):
    """Two words of forty differ between any two texts: too many for a link, too few to tell them apart by bands."""
    template = words(40, 1).split()
    texts = {}
    for i in range(1500):
        own = list(template)
        own[10], own[25] = f"name{i}", f"town{i}"
        texts[i] = " ".join(own)
    docs = candidate_groups.ids_and_texts(table(spark, texts))
    chained = components(similarity_join.candidate_links(docs, 3, 90, 8))
    assert chained.groupBy("component").count().agg({"count": "max"}).first()[0] > 500
    assert similarity_join.rare_groups(docs, chained, 3, 90).count() == 0


def test_only_first_shingles_of_near_copies_are_looked_up(spark, monkeypatch):
    rng, asked, links = random.Random(1), [], candidate_groups.first_links
    sets = [(i, [*rng.sample(range(100), 97), *range(1000 + 10 * i, 1003 + 10 * i)]) for i in range(60)]
    monkeypatch.setattr(candidate_groups, "first_links", lambda found: asked.append(found.count()) or links(found))
    found = candidate_groups.prefix_links(spark.createDataFrame(sets, "doc_id long, keys array<long>"), 80)
    assert {r.component for r in components(found).collect()} == {0}
    assert asked == [60 * 18]  # of 97 shared ones, 80 needed
