"""The language model against the same model in plain loops, and its probabilities summed."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hoopline.llm import katz

TEXTS = ["a b a b c", "a b c a", "b b b a c d", None, "", "A\tb  c", "a b a b c", "x y a b", "c b a " * 40]
HELD = ["a b zz a", "c d a zz zz", "nothing known", None]


def _plain(train, texts):
    """Scores by the textbook, one token at a time; also returns the conditional probabilities."""
    def factors(counts):
        return katz.discounts(np.bincount([min(c, 99) for c in counts.values()], minlength=100)[:katz.CUTOFF + 2])

    single, pairs, histories = Counter(), Counter(), defaultdict(Counter)
    for text in train:
        last = None
        for t in katz.tokens(text):
            single[t] += 1
            pairs[last, t] += 1
            histories[last][t] += 1
            last = t
    total, one, two = sum(single.values()), factors(single), factors(pairs)

    def off(c, f):
        return c * (f[c] if c <= katz.CUTOFF else 1)

    mass = sum(off(c, one) for c in single.values())
    size = total + (mass >= total)

    def alone(t):
        return off(single[t], one) / size if t in single else 1 - mass / size

    def after(last, t):
        seen = histories.get(last, {})
        often, kept = sum(seen.values()), sum(off(c, two) for c in seen.values())
        often += kept >= often
        if t in seen:
            return off(seen[t], two) / often
        return alone(t) * ((1 - kept / often) / (1 - sum(map(alone, seen))) if seen else 1)

    out = []
    for text in texts:
        found = katz.tokens(text)
        out.append((len(found), sum(t in single for t in found), total,
                    sum(math.log10((single[t] + 1) / (total + len(single) + 1)) for t in found),
                    sum(math.log10(after(a, b)) for a, b in zip([None, *found], found))))
    return out, after, set(single), set(histories)


def _scored(spark, train, held, **sizes):
    rows = [(i, t, False) for i, t in enumerate(train)] + [(1000 + i, t, True) for i, t in enumerate(held)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, out boolean").repartition(3)
    got = {r["doc_id"]: tuple(r)[2:] for r in
           katz.score(df, F.col("doc_id") >= 1000, **sizes).collect()}
    return [got[r[0]] for r in rows]


@pytest.mark.parametrize("sizes", [{}, {"chunk_tokens": 25, "split_tokens": 20},
                                   {"chunk_tokens": 60, "split_tokens": 20, "repeated": 2}])
def test_scores_equal_plain_loops(spark, sizes):
    expected, after, words, histories = _plain(TEXTS, TEXTS + HELD)
    for got, want in zip(_scored(spark, TEXTS, HELD, **sizes), expected):
        assert got[:3] == want[:3]
        assert got[3:] == pytest.approx(want[3:], abs=1e-6)
    for history in [*histories, b"never seen"]:
        assert sum(after(history, w) for w in [*words, b"unknown"]) == pytest.approx(1)


def test_a_repeated_pair_is_sent_once():
    codes = np.array([0] * 5000 + [1])
    answer = {"places": katz.pack_rising(np.arange(2)), "numbers": katz.pack(np.arange(2)), "counts": katz.pack(np.array([5000, 1]))}
    chunk = pd.DataFrame({"chunk": ["0-0"], "held": [[False]], "lengths": [[5001]], "codes": [katz.pack(codes)], "answers": [[answer]]})
    sent = pd.concat(katz._dealt_tokens(8, 1000, katz.REPEATED)(iter([chunk])))
    assert sorted(x for doc in sent["doc"] for x in katz.unpack(doc)) == [-5000, 0, 0]


def test_a_bucket_gets_the_count_of_a_word_once():
    codes = np.tile(np.arange(100), 100)[np.random.default_rng(1).permutation(10_000)]
    answer = {"places": katz.pack_rising(np.arange(100)), "numbers": katz.pack(np.arange(100)), "counts": katz.pack(np.arange(100) + 7)}
    chunk = pd.DataFrame({"chunk": ["0-0"], "held": [[False]], "lengths": [[10_000]], "codes": [katz.pack(codes)], "answers": [[answer]]})
    sent = pd.concat(katz._dealt_tokens(8, 1000, katz.REPEATED)(iter([chunk])))
    assert all(len(katz.unpack(c)) == len(set(np.cumsum(katz.unpack(w)))) for c, w in zip(sent["count"], sent["word"]))


def test_frequent_histories_are_spread_over_the_buckets():
    """Words that each occur up to a million times fill no bucket far beyond the others."""
    often = np.full(400, 900_000)
    codes = np.random.default_rng(1).integers(0, 400, 200_000)
    answer = {"places": katz.pack_rising(np.arange(400)), "numbers": katz.pack(np.arange(400)), "counts": katz.pack(often)}
    chunk = pd.DataFrame({"chunk": ["0-0"], "held": [[False]], "lengths": [[200_000]], "codes": [katz.pack(codes)], "answers": [[answer]]})
    sent = pd.concat(katz._dealt_tokens(400, katz.SPLIT_TOKENS, katz.REPEATED)(iter([chunk])))
    sizes = [len(katz.unpack(d)) for d in sent["doc"]]
    assert max(sizes) < 2 * 200_000 / 400


def test_nothing_to_learn_from_and_no_rows(spark):
    for got in _scored(spark, [], HELD):
        assert got[1:3] == (0, 0) and got[4] == pytest.approx(0)
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert katz.score(empty, F.lit(False)).count() == 0
