"""Every operator on odd rows and on an empty table."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salestally.llm import (decontamination, language_model, licence_scan, line_dedup, minhash_join, mixing,
                            personal_data, quality_rules, similarity_join, substring_dedup, suffix_dedup)
from tests.llm.rows import SCHEMA, odd_table, sentences, words


def _scored(docs):
    model, counts = language_model.train(docs)
    return language_model.score_texts(docs, model, counts)


SCHEMA_COLUMNS = [c.split()[0] for c in SCHEMA.split(", ")]
PROSE = " ".join(f"the {words(4, i)} of {words(3, i + 99)} and" for i in range(20))
ITEMS = [(1, sentences(3, 90)), (2, None), (None, ""), (3, "too short")]
#: Operators, and whether each returns one row per row.
OPERATORS = {
    "lines": (line_dedup.dedup_lines, True),
    "passages": (substring_dedup.dedup_passages, True),
    "strings": (suffix_dedup.cut_repeats, True),
    "similar": (similarity_join.near_duplicates, True),
    "near duplicates": (minhash_join.near_duplicates, True),
    "rules": (lambda d: d.select(quality_rules.judge(d.text).alias("q")), True),
    "licences": (licence_scan.scan_licences, True),
    "personal": (lambda d: personal_data.find_personal_data(d, personal_data.learn([], steps=1)), True),
    "mix": (lambda d: mixing.mix_sources(d, mixing.cycling_weights(d)), True),
    "model": (_scored, False),
    "leaks": (lambda d: decontamination.find_leaks(
        d, d.sparkSession.createDataFrame(ITEMS, "item_id long, text string")), False),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_no_rows(spark, name):
    operator, by_row = OPERATORS[name]
    docs = odd_table(spark)
    result = operator(docs).collect()
    assert not by_row or len(result) == docs.count()
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []


def test_pipeline_keeps_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= docs.count(), name


def _stage(spark, name, docs, folder):
    return dict(corpus_pipeline.STAGES)[name](spark, docs, folder)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_leave_other_columns_alone(spark, name, sf001):
    """Null ids, repeated rows, and columns with the names that the operators use for their own results."""
    extra = {c: f"{c} of the input" for c in ("size", "target", "taken", "source_size", "n_docs", "n_lines", "repetition",
                                              "n_removed_lines", "others", "leaked", "key_", "covered")}
    docs = odd_table(spark).select(*SCHEMA_COLUMNS).withColumns({c: F.lit(v) for c, v in extra.items()})
    docs = docs.withColumn("text", F.when(F.col("doc_id") == 6, PROSE).otherwise(F.col("text")))
    rows = _stage(spark, name, docs, sf001).collect()
    assert rows and all(r[c] == v for r in rows for c, v in extra.items())
    assert _stage(spark, name, docs.where("doc_id > 99"), sf001).collect() == []


def test_benchmark_items_go_also_without_an_id(spark):
    docs = spark.createDataFrame([(None, ITEMS[0][1]), (1, sentences(9, 5))], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert [r.doc_id for r in decontamination.drop_leaks(docs, items).collect()] == [1]
