"""Hard negatives for training embeddings: rows that score nearly as high as a positive but have another label.

All rows are compared with blocks of anchors, tile by tile.  A search starts
with a high threshold and lowers it until every window has its rows.  For a
threshold, an inverted index of a tile lists, per group of dimensions, only
the rows that need it: the last dimensions of a row are left out as far as
their norm alone cannot reach the threshold.  Partial scores are summed over
the lists, and rows are dropped once the norms of what remains cannot lift
them over the threshold.  Scores of what is left are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopline.session import fresh_path

STEP = 1 / 256  # a component counts in whole steps of this size
DIMS = 8  # dimensions that share one list of the index
TILE = 8192  # rows that are indexed together
ANCHORS = 4096  # about as many anchors are compared with all rows at a time
SOME = 256  # anchors whose scores are held in memory together
LOWERED = (0.5, 0.25, 0.125)  # shares of the highest possible score that a search tries as thresholds before taking any

HARD_NEGATIVES_SQL = """
WITH rows AS (
  SELECT vec_id, CASE WHEN vec_id % 7 = 0 THEN (label + 1) % 10 ELSE label END AS label,
         list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
  FROM embeddings WHERE label IS NOT NULL AND embedding IS NOT NULL
    AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
pairs AS (
  SELECT a.vec_id AS anchor_id, b.vec_id AS other_id, a.label = b.label AS alike,
         list_inner_product(a.v, b.v)::BIGINT AS score
  FROM rows a JOIN rows b ON a.vec_id % 50 = 0 AND a.vec_id <> b.vec_id),
positives AS (
  SELECT * FROM pairs WHERE alike
  QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, other_id) <= 5)
SELECT p.anchor_id, p.other_id AS positive_id,
       (row_number() OVER (PARTITION BY p.anchor_id, p.other_id ORDER BY n.score DESC, n.other_id))::INT AS rank,
       n.other_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN pairs n ON n.anchor_id = p.anchor_id AND NOT n.alike
  AND 50 * p.score <= 100 * n.score AND 100 * n.score <= 95 * p.score
QUALIFY rank <= 3
"""


def usable(rows: DataFrame) -> DataFrame:
    """The rows with a label and a vector of finite components."""
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~broken)


def steps(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors as a matrix of whole steps; shorter ones go on with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(vectors.flatten().to_numpy().astype(float) / STEP)
    return out


def _padded(matrix: np.ndarray, dims: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, dims - matrix.shape[1])))


def _norms_behind(matrix: np.ndarray) -> np.ndarray:
    """The norm of each row from every group of dimensions on; the last column is 0."""
    squares = np.add.reduceat(matrix ** 2, np.arange(0, matrix.shape[1], DIMS), axis=1)
    return np.sqrt(np.append(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1], np.zeros((len(matrix), 1)), axis=1))


class Tile:
    """Some rows, ready to be searched for all that score at least a threshold with an anchor.

    Scores are sums of whole numbers in doubles, exact below 2 ** 53.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors, self.norms = vectors, _norms_behind(vectors)
        self.longest = float(self.norms[:, 0].max(initial=0))

    def above(self, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(anchor, row, score) of every pair that scores at least the anchor's threshold."""
        norms = _norms_behind(anchors)
        # A row's last groups are not listed if even the least demanding anchor cannot be satisfied by them alone.
        ratio = np.min(least / np.maximum(norms[:, 0], 1e-9), initial=np.inf)
        listed = np.sum(self.norms[:, :-1] >= ratio * (1 - 1e-9), axis=1) if ratio > 0 else np.full(
            len(self.vectors), self.norms.shape[1] - 1)
        order = np.argsort(-listed, kind="stable")
        order = order[:np.count_nonzero(listed)]
        listed, sums = listed[order], np.zeros((len(anchors), len(order)))
        groups = int(listed.max(initial=0))
        for g in range(groups):
            own = slice(g * DIMS, (g + 1) * DIMS)
            count = int(np.searchsorted(-listed, -g))  # rows listed in more than g groups come first
            sums[:, :count] += anchors[:, own] @ self.vectors[order[:count], own].T
            if g + 1 == groups // 2:
                rest = norms[:, g + 1, None] * self.norms[order, g + 1]
                alive = (sums + rest >= least[:, None] - 0.5).any(axis=0)
                order, listed, sums = order[alive], listed[alive], sums[:, alive]
        rest = norms[:, listed] * self.norms[order, listed]
        a, r = np.nonzero(sums + rest >= least[:, None] - 0.5)
        scores = sums[a, r]
        for g in range(int(listed.min(initial=groups)), self.norms.shape[1] - 1):
            left = np.flatnonzero(listed[r] <= g)  # what the index left out
            own = slice(g * DIMS, (g + 1) * DIMS)
            scores[left] += np.einsum("ij,ij->i", anchors[a[left], own], self.vectors[order[r[left]], own])
        enough = scores >= least[a]
        return a[enough], order[r[enough]], scores[enough]


def first_of_each(group: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` highest scores of each group, equal ones by ascending id."""
    order = np.lexsort([ids, -scores, group])
    group = group[order]
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    return order[np.arange(len(group)) - np.repeat(starts, np.diff(np.append(starts, len(group)))) < k]


class Windows:
    """For each anchor, ranges of scores that are to be filled with the ``k`` best rows of the same or another label.

    ``lows`` and ``highs`` are (anchors, ranges).
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lows: np.ndarray, highs: np.ndarray,
                 k: int, alike: bool) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.lows, self.highs, self.k, self.alike = lows, highs, k, alike
        self.best = [np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)]  # range (over all anchors), score, id

    def _least(self, some: slice) -> np.ndarray:
        """Per range, the score from which on a row still counts: its lower end until it is full."""
        ranges, scores, _ = self.best
        full = np.bincount(ranges, minlength=self.lows.size) >= self.k
        worst = np.full(self.lows.size, np.inf)
        np.minimum.at(worst, ranges, scores)
        return np.where(full, worst, self.lows.ravel()).reshape(self.lows.shape)[some]

    def fill(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Takes the rows of a tile that belong to the best of a range."""
        dims = max(vectors.shape[1], self.vectors.shape[1])
        tile = Tile(_padded(vectors, dims))
        anchors = _padded(self.vectors, dims)
        found = [self.best]
        for low in range(0, len(anchors), SOME):
            some = slice(low, low + SOME)
            floor = self._least(some)
            lowest = floor.min(axis=1)
            highest = np.minimum(self.highs[some].max(axis=1), np.linalg.norm(anchors[some], axis=1) * tile.longest)
            open_ = np.flatnonzero(lowest <= highest)
            for share in (*LOWERED, None):
                least = lowest[open_] if share is None else np.maximum(lowest[open_], share * highest[open_])
                a, r, scores = tile.above(anchors[some][open_], least)
                a = open_[a]
                fits = ((labels[r] == self.labels[some][a]) == self.alike) & (ids[r] != self.ids[some][a])
                a, r, scores = a[fits], r[fits], scores[fits]
                pair, window = np.nonzero((scores[:, None] >= floor[a]) & (scores[:, None] <= self.highs[some][a]))
                ranges = (a[pair] + low) * self.lows.shape[1] + window
                counts = np.bincount(ranges - low * self.lows.shape[1], minlength=floor.size).reshape(floor.shape)
                at = np.full(len(floor), np.inf)
                at[open_] = least
                done = ((counts >= self.k) | (floor >= at[:, None])).all(axis=1)
                finished = done[a[pair]]
                found.append([ranges[finished], scores[pair][finished], ids[r[pair]][finished]])
                open_ = open_[~done[open_]]
                if not len(open_):
                    break
        ranges, scores, others = (np.concatenate(c) for c in zip(*found))
        kept = first_of_each(ranges, scores, others, self.k)
        self.best = [ranges[kept], scores[kept], others[kept]]


def _scan(rows: DataFrame, windows: Callable[[], Windows]) -> DataFrame:
    """The best rows of every range over all tiles of all tasks: ``range, vec_id, score, rank``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = windows()
        for batch in batches:
            for low in range(0, batch.num_rows, TILE):
                part = batch.slice(low, TILE)
                own.fill(part.column(0).to_numpy(), part.column(1).to_numpy(), steps(part.column(2)))
        ranges, scores, ids = own.best
        yield pa.RecordBatch.from_arrays([pa.array(ranges), pa.array(ids, pa.int64()), pa.array(scores.astype(np.int64))],
                                         names=["range", "vec_id", "score"])

    found = rows.select("vec_id", "label", "embedding").mapInArrow(run, "range bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("range").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order))


def _mined(spark: SparkSession, rows: DataFrame, anchors: pd.DataFrame, vectors: np.ndarray, positives: int,
           negatives: int) -> DataFrame:
    """The hard negatives of one block of anchors."""
    ids, labels = anchors["vec_id"].to_numpy(np.int64), anchors["label"].to_numpy()
    shared = spark.sparkContext.broadcast((ids, labels, vectors))
    whole = np.full((len(ids), 1), np.inf)
    near = (_scan(rows, lambda: Windows(*shared.value, -whole, whole, positives, True))
            .where(F.col("rank") <= positives).toPandas())  # bounded by the size of the block
    near["place"] = near["rank"] - 1
    lows, highs = np.full((len(ids), positives), np.inf), np.full((len(ids), positives), -np.inf)
    where = near["range"].to_numpy(), near["place"].to_numpy()
    score = near["score"].to_numpy()
    lows[where], highs[where] = -(-score // 2), 95 * score // 100
    limits = spark.sparkContext.broadcast((lows, highs))
    far = _scan(rows, lambda: Windows(*shared.value, *limits.value, negatives, False)).where(F.col("rank") <= negatives)
    named = spark.createDataFrame(pd.DataFrame({
        "range": near["range"] * positives + near["place"], "anchor_id": ids[near["range"]],
        "positive_id": near["vec_id"], "positive_score": near["score"]}),
        "range bigint, anchor_id bigint, positive_id bigint, positive_score bigint")
    return far.join(F.broadcast(named), "range").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   anchors_at_once: int = ANCHORS) -> DataFrame:
    """For each anchor and each of its best positives, the highest-scoring rows of other labels in their window.

    ``rows`` has ``vec_id, embedding, label``.  A score is the inner product
    in whole steps.  The positives of an anchor are the ``positives`` other
    rows of its label with the highest scores; the negatives of a positive
    score between 50 and 95 percent of it.  Equal scores are ordered by id.
    Rows without a label, or with a missing, partly missing or infinite
    vector, take no part.  A row is known by its id, so rows that repeat the
    anchor's id are not its positives.  Anchors without positives, and
    positives without negatives, give no rows.

    Anchors are taken to all rows in blocks of bounded size; the rows of each
    block are written before the next begins.
    """
    spark = rows.sparkSession
    rows = usable(rows)
    chosen = rows.where(is_anchor).select("vec_id", "label", "embedding")
    blocks = max(1, -(-chosen.count() // anchors_at_once))
    path = fresh_path(spark, "hard-negatives")
    for block in range(blocks):
        table = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).dropDuplicates(["vec_id"]).toArrow()
        _mined(spark, rows, table.drop(["embedding"]).to_pandas(), steps(table.column("embedding")), positives,
               negatives).write.parquet(f"{path}/block={block}")
    return spark.read.parquet(path).drop("block")
