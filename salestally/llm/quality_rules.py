"""Rules that tell prose from junk, as one Spark projection.

``RULES`` is the table of thresholds. :func:`judge` compiles it, with the
measures that it names, into a single column; no Python runs on the rows.

- Words are runs without white space; a null or empty text has none and fails.
- Repeated words are those inside a three-word window that occurs at least
  twice in the text.
- Repeated lines weigh by their characters, without white space: one short line that
  stands twice says little about a text of a few long lines.
- A rule fails if its measure is below ``low`` or above ``high``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salestally.llm.staging import let


class Rule(NamedTuple):
    """Bounds, both inclusive, for ``measure`` divided by ``per``."""

    measure: str
    per: str
    low: float
    high: float


RULES = (
    Rule("word_chars", "n_words", 2.0, 20.0),
    Rule("n_symbols", "n_words", 0.0, 0.1),
    Rule("n_stop_words", "n_words", 0.02, 0.9),
    Rule("dup_line_chars", "word_chars", 0.0, 0.3),
)
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Frequent function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = """
the be to of and that have with in is a for it on are was
der die das und ist von zu mit den ein eine nicht auf für sich des
le la les de et un une est que pour dans des du sur en
el los las y en que un una es por con para del se no
il lo gli di che e un una per con non sono del
o os as e um uma para com não do da em
het een van en dat niet met voor zijn op
""".split()

_SPACE = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur more than once.

    Windows are sorted by hash, so equal ones are neighbours; the cost stays
    n log n however long or repetitive the text is.
    """
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def windows(h: Column) -> Column:
        return F.sort_array(F.transform(
            F.sequence(F.lit(0), F.size(h) - 3),
            lambda i: F.struct(F.xxhash64(h[i], h[i + 1], h[i + 2]).alias("h"), i.alias("at"))))

    def repeated(s: Column) -> Column:
        same = F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda j:
                        (s[j].h == F.get(s, j - 1).h) | (s[j].h == F.get(s, j + 1).h))
        return F.sort_array(F.transform(same, lambda j: s[j]["at"]))

    covered = F.aggregate(
        let(let(hashes, windows), repeated),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, at: F.struct((a.n + 3 - F.greatest(a.end - at, F.lit(0))).alias("n"),
                               (at + 3).alias("end")))
    return F.when(F.size(words) < 3, 0).otherwise(covered.n)


def measure(text: Column) -> Column:
    """The counts that rules and callers use, as a struct of longs."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, _SPACE, "") != "")
    counts = {
        "word_chars": F.length(F.translate(text, _SPACE, "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, _SYMBOLS, "")),
    }
    by_word = let(words, lambda w: F.struct(
        F.size(w).alias("n_words"), _repeated_words(w).alias("n_repeat_words"),
        F.size(F.filter(w, lambda x: x.isin(STOP_WORDS))).alias("n_stop_words")))
    by_line = let(lines, lambda x: let(F.array_distinct(x), lambda d: F.struct(
        F.size(x).alias("n_lines"), (F.size(x) - F.size(d)).alias("n_dup_lines"),
        F.length(F.translate(F.array_join(d, ""), _SPACE, "")).alias("distinct_chars"))))
    return let(F.struct(by_word.alias("w"), by_line.alias("l"),
                        *[c.alias(n) for n, c in counts.items()]), lambda m: F.struct(*[
                            c.cast("long").alias(n) for n, c in (
                                ("n_words", m.w.n_words), ("word_chars", m.word_chars),
                                ("n_symbols", m.n_symbols), ("n_dup_lines", m.l.n_dup_lines),
                                ("n_repeat_words", m.w.n_repeat_words),
                                ("n_lines", m.l.n_lines), ("n_stop_words", m.w.n_stop_words),
                                ("dup_line_chars", m.word_chars - m.l.distinct_chars))]))


def judge(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The measures of ``text`` with base_failed and kept, as one struct.

    base_failed: fewer than 50 words, or more than half of them repeated.
    kept: neither that nor any rule fails.
    """
    def verdict(m: Column) -> Column:
        base = ((m.n_words < MIN_WORDS)
                | (100 * m.n_repeat_words > MAX_REPEATED_PERCENT * m.n_words))
        kept = ~base
        for rule in rules:
            kept = kept & (m[rule.measure] >= rule.low * m[rule.per]) & (
                m[rule.measure] <= rule.high * m[rule.per])
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        return F.struct(*[m[n].alias(n) for n in names], base.alias("base_failed"),
                        kept.alias("kept"), m.n_lines.alias("n_lines"),
                        m.n_stop_words.alias("n_stop_words"),
                        m.dup_line_chars.alias("dup_line_chars"))

    return let(measure(text), verdict)


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text passes; all columns stay as they are."""
    return docs.where(judge(F.col("text"), rules).kept)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return docs.select("doc_id", judge(F.col("text")).alias("q")).select("doc_id", "q.*")
