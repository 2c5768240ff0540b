"""Stages of the corpus pipeline."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import prose


def test_texts_stay_if_no_document_names_a_language(spark):
    rows = [(1, prose(1), None), (2, "漢字", None), (3, "12 + 3", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert sorted((row.doc_id, row.lang) for row in kept) == [(1, None), (2, None)]


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    copied, other = prose("copied"), prose("other")
    rows = [(None, copied), (2, copied), (1, copied), (1, copied), (2, other), (None, prose("third")), (None, prose("third"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((row.doc_id or 0, row.text) for row in kept) == sorted([(1, copied), (2, other), (0, prose("third"))])


@pytest.fixture()
def tables(spark, scratch):
    """Documents made up for the test, with columns named like those of the operators, and a benchmark."""
    item = prose("item", 30)
    texts = {1: prose(1), 2: prose(1), 3: f"{prose(3, 20)} {item}", 4: "password = abcdefghijkl123 " + prose(4), 5: "12 + 3", 6: None, 7: prose(7)}
    rows = [(number, text, "en", "web", len(text or ""), 0.5, "kept", [1], 7, "k", True, ["x"]) for number, text in texts.items()]
    names = "doc_id long, text string, lang string, source string, n_chars long, score double, _found string, spans array<int>, n_words int, _key string, contaminated boolean, items array<string>"
    spark.createDataFrame([*rows, rows[-1]], names).write.parquet(scratch + "/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(scratch + "/benchmark.parquet")
    return scratch


def test_stages_act_and_leave_other_columns_alone(spark, tables):
    docs = spark.read.parquet(tables + "/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        found = stage(spark, docs, tables)
        assert found.schema.simpleString() == docs.schema.simpleString()
        found.write.parquet(path := os.path.join(tables, name.replace(" ", "-")))
        docs = spark.read.parquet(path)
        kept[name] = sorted(row.doc_id for row in docs.collect())
        assert docs.where("score != 0.5 or _found != 'kept' or spans[0] != 1 or n_words != 7 or _key != 'k' or not contaminated or items[0] != 'x'").isEmpty()
    assert list(kept.values()) == [[1, 2, 3, 4, 7, 7], [1, 3, 4, 7], [1, 4, 7], [1, 4, 7]]
    row = docs.where("doc_id = 4").head()
    assert row.text == "[secret] " + prose(4) and row.n_chars == len(row.text)
    assert docs.where("doc_id != 4").where(F.col("text").contains("[secret]")).isEmpty()


def test_the_whole_pipeline_ends_in_tokens(spark, tables):
    rows = {row.doc_id: row for row in corpus_pipeline.run(spark, tables).collect()}
    assert sorted(rows) == [1, 4, 7]
    assert all(row.n_tokens * 4 == len(row.token_ids) > 0 for row in rows.values())
