"""Hard negatives against comparing every anchor with every row.  All vectors are made up for the tests."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from hoopline.llm import hard_negatives, queries


def _plain(rows):
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
            if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, own, label in rows:
        if anchor % 50:
            continue
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i, other == label) for i, v, other in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2]][:5]:
            fits = [s for s in scored if not s[2] and 50 * -score <= 100 * -s[0] <= 95 * -score][:3]
            out += [(anchor, positive, rank, s[1], -score, -s[0]) for rank, s in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("tile,at_once", [(8192, 4096), (64, 3)])
def test_windows_equal_all_pairs(spark, monkeypatch, tile, at_once):
    monkeypatch.setattr(hard_negatives, "TILE", tile)
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 0.3, (600, 20)) * np.linspace(2, 0.05, 20)
    vectors[100:140] = vectors[0]  # copies and ties
    vectors[140:150] = 0
    rows = [(i, v.tolist(), int(rng.integers(4))) for i, v in enumerate(vectors)]
    rows += [(1000, None, 1), (1050, [1.0] * 20, None), (1100, [math.nan] * 20, 1), (1150, [math.inf] + [0.0] * 19, 1),
             (1200, [None] + [1.0] * 19, 1), (1250, [0.5] * 7, 2), (1300, [], 2), (1350, [9.0] * 20, 77)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "vec_id bigint, embedding array<double>, label int, score int")
    got = hard_negatives.hard_negatives(df, F.col("vec_id") % 50 == 0, anchors_at_once=at_once)
    assert sorted((r["anchor_id"], r["positive_id"], r["rank"], r["negative_id"], r["positive_score"], r["negative_score"])
                  for r in got.collect()) == _plain(rows)


def test_a_tile_finds_every_pair_above_its_threshold():
    rng = np.random.default_rng(5)
    rows, anchors = (np.floor(rng.normal(0, 60, (n, 30)) * np.linspace(3, 0.1, 30)) for n in (400, 40))
    scores = anchors @ rows.T
    for share in (0.9, 0.5, 0.1, 0, -1):
        least = share * np.abs(scores).max(axis=1)
        a, r, found = hard_negatives.Tile(rows).above(anchors, least)
        assert set(zip(a.tolist(), r.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(scores >= least[:, None]))))
        assert (found == scores[a, r]).all()


def test_no_rows_give_no_negatives(spark):
    none = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(none, F.col("vec_id") % 50 == 0).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_mined_negatives_equal_sql(spark, data_root, corpus_sql, scale):
    source = os.path.join(data_root, scale)
    assert_same_rows(queries.mined_negatives(spark, source), corpus_sql(source, hard_negatives.HARD_NEGATIVES_SQL))
