"""Toxicity scores on held-out texts and on odd ones.  The odd texts are made up for the tests."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoopline.llm import queries, toxicity


@pytest.fixture(scope="module")
def model(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    return queries.toxicity_model(spark.read.parquet(f"{source}/documents.parquet"), spark.read.parquet(f"{source}/labels.parquet"))


def test_most_held_out_texts_are_judged_right(spark, data_root, model):
    source = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{source}/labels.parquet").where("toxic is not null").where(queries.in_fold("doc_id", 3, 1))
    rows = (spark.read.parquet(f"{source}/documents.parquet").join(labels, "doc_id")
            .select("toxic", (toxicity.toxicity(model) >= toxicity.REJECT).alias("rejected")).collect())
    caught = [r["rejected"] for r in rows if r["toxic"]]
    blamed = [r["rejected"] for r in rows if not r["toxic"]]
    assert sum(caught) >= 0.7 * len(caught) and sum(blamed) <= 0.03 * len(blamed)


def test_odd_texts_have_scores(spark, model):
    texts = [None, "", " \n", "...", "é", "word " * 300_000, "x" * 200_000, "word"]
    df = spark.createDataFrame([(i, t, 9.0) for i, t in enumerate(texts)], "doc_id bigint, text string, score double")
    scores = {r["doc_id"]: r["s"] for r in df.select("doc_id", toxicity.toxicity(model).alias("s")).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    assert scores[0] == scores[1] == scores[2] == scores[3] < toxicity.REJECT
    assert df.where("doc_id < 0").select(toxicity.toxicity(model)).count() == 0
    assert df.select(toxicity.toxicity(None).alias("s")).distinct().collect()[0]["s"] == 0


def test_long_texts_are_scored_whole(model):
    rng = np.random.default_rng(1)
    buckets = np.stack([rng.integers(0, toxicity.BUCKETS, 150_000) + i * toxicity.BUCKETS for i in range(3)], axis=1)
    best = np.maximum(model.network.pooled(buckets)[0], 0)
    assert abs(model.network.logit(buckets) - float(best @ model.network.weights + model.network.bias)) < 1e-3


def test_a_fifth_of_each_label_is_held_out_at_every_size():
    for toxic, clean in ((2, 2), (7, 50), (400, 3000)):
        labels = np.repeat([1, 0], [toxic, clean])
        held = toxicity.held_out(labels)
        for label, count in ((1, toxic), (0, clean)):
            assert held[labels == label].sum() == -(-count // 5) and not held[labels == label].all()


def test_nothing_is_learnt_from_an_empty_table_or_one_label(spark):
    documents = spark.createDataFrame([(i, f"text {i}", "en") for i in range(9)], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, 0) for i in range(9)], "doc_id bigint, toxic int")
    assert toxicity.fit(documents, labels) is None
    assert toxicity.fit(documents.where("doc_id < 0"), labels) is None
    assert toxicity.fit(documents, labels.withColumn("toxic", F.expr("int(doc_id < 2)"))) is not None


def test_words_of_few_texts_in_a_large_table_are_learnt(spark):
    # Made-up words: each of 4000 occurs in six texts, those of even numbers in toxic ones.
    def word(n):
        return f"{n * 7919 % 100_003:05d}x"

    rows = [(i, f"{word(i % 4000)} filler{i // 4000}", None, int(i % 2 == 0)) for i in range(24_000)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int")
    model = toxicity.fit(df.drop("toxic"), df.select("doc_id", "toxic"))
    right = [(model.score(word(n))[0] >= toxicity.REJECT) == (n % 2 == 0) for n in range(0, 4000, 13)]
    assert sum(right) >= 0.95 * len(right)
