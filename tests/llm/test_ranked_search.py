"""Ranked search against scoring every document.  All texts are made up for the tests."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from compare import assert_same_rows
from hoopline.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(documents, items, k=10):
    counts = [(doc_id, Counter(_terms(text))) for doc_id, text in documents]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    docs, total = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, c in counts:
            m = 25 + 75 * sum(c.values()) * docs // total
            score = sum(math.floor(1000 * math.log((2 * docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in _terms(text) if t in c)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def test_numbers_survive_packing():
    values = np.array([0, 1, 127, 128, 16_383, 16_384, 2**21, 2**28, 2**31 - 1])
    data, ends = ranked_search.packed(values)
    assert ranked_search.unpacked(data).tolist() == values.tolist() and ends[-1] == len(data)


@pytest.mark.parametrize("sizes", [(1 << 22, 4096, 128), (300, 7, 2)])
def test_best_documents_equal_scoring_all(spark, monkeypatch, sizes):
    for name, value in zip(("SHARD_TERMS", "RANGE", "BLOCK"), sizes):
        monkeypatch.setattr(ranked_search, name, value)
    rng = random.Random(4)
    common, rare = list("abcdefgh"), [f"é{i}" for i in range(60)]
    documents = [(i, " ".join(rng.choices(common, k=rng.randrange(1, 40)) + rng.choices(rare, k=rng.randrange(4))).title())
                 for i in range(500)]
    documents += [(1000 + i, documents[i % 5][1]) for i in range(40)]  # equal scores
    documents += [(2000, None), (2001, ""), (2002, "-- !"), (2003, "a " * 150_000), (None, "a é1")]
    items = [(i, " ".join(rng.choices(common + rare, k=12))) for i in range(30)] + [
        (90, "a A, é1"), (91, None), (92, "never"), (93, ""), (94, "a " * 50)]
    schema = "doc_id bigint, text string"
    got = ranked_search.ranked(spark.createDataFrame(documents, schema),
                               spark.createDataFrame([*items, items[0]], "item_id bigint, text string"))
    assert sorted(map(tuple, got.collect())) == _plain(documents, items)


def test_nothing_to_search_gives_no_rows(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    some = spark.createDataFrame([(1, "a"), (2, "b")], "item_id bigint, text string")
    assert ranked_search.ranked(none, some).count() == 0
    assert ranked_search.ranked(some.withColumnRenamed("item_id", "doc_id"), some.limit(0)).count() == 0


def test_ranking_equals_sql(spark, data_root, corpus_sql):
    source = os.path.join(data_root, "sf0.01")
    got = ranked_search.ranked(spark.read.parquet(f"{source}/documents.parquet"), spark.read.parquet(f"{source}/benchmark.parquet"))
    assert_same_rows(got, corpus_sql(source, ranked_search.RANKING_SQL))
