"""Small documents tables for the tests; all texts are made up."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: A word of every kind that prose has, for invented sentences.
_PARTS = "ba de fi go lu ma ne pi ro su ta vo zu ker lin mos".split()


def words(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(_PARTS, k=rng.randint(1, 4))) for _ in range(n))


def sentences(n: int, seed: int, joint: str = " ") -> str:
    rng = random.Random(seed)
    return joint.join(words(rng.randint(6, 14), seed * 1000 + i).capitalize() + "." for i in range(n))


def table(spark: SparkSession, texts: dict | list, source: str | None = "web") -> DataFrame:
    """One row per text; ids are the keys, or places from 1."""
    pairs = texts.items() if isinstance(texts, dict) else enumerate(texts, 1)
    return spark.createDataFrame([(i, t, "en", source, len(t or "")) for i, t in pairs], SCHEMA)


def odd_table(spark: SparkSession) -> DataFrame:
    """Null and empty texts, null ids, repeated rows, a very long text, and a name used by the operators."""
    text = sentences(6, 1, "\n")
    rows = [(1, text), (1, text), (2, text), (3, None), (4, ""), (5, " \n\t "), (None, text), (None, None),
            (6, words(30_000, 2)), (7, "one"), (8, "é" * 300), (9, "7" * 5000)]
    df = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA)
    return df.selectExpr("*", "1 AS covered", "'x' AS size", "2 AS target", "3 AS component", "4 AS first_id",
                         "5 AS key_a", "6 AS taken", "7 AS n_lines")


def plain_groups(texts: dict[int, str | None], n: int, percent: int) -> dict[int, tuple[int, int]]:
    """For each text its number of n-word shingles and the first text of its component, by comparing all pairs."""
    sets = {}
    for doc_id, text in texts.items():
        w = (text or "").lower().split()
        sets[doc_id] = set(zip(*(w[k:] for k in range(n)))) if len(w) >= n else {tuple(w)} if w else set()
    root = {i: i for i in sets}

    def find(i: int) -> int:
        return i if root[i] == i else find(root[i])

    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(s), find(i)) for i, s in sets.items()}
