"""Stages of the corpus pipeline on small tables.  All texts are made up for the tests."""

import corpus_pipeline

from hoopline.llm import simhash


def _words(start):
    return " ".join(f"word{i}" for i in range(start, start + 40))


def test_one_document_of_each_group_stays(spark):
    rows = [(3, _words(0), "a"), (5, _words(0).upper(), "b"), (5, _words(100), "c"), (5, _words(100), "c"),
            (None, _words(100), "d"), (None, _words(200), "e"), (None, _words(200), "e"), (9, None, "f"), (8, "", "g"),
            (7, _words(300), None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _hash string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(3, _words(0), "a"), (5, _words(100), "c"), (None, _words(200), "e"), (8, "", "g"), (7, _words(300), None)], key=str)
    assert len({simhash.fingerprint(r["text"]) for r in kept.collect()}) == 5
    assert corpus_pipeline.keep_one_of_near_duplicates(spark, docs.where("doc_id < 0"), "").isEmpty()
