"""The nearest neighbours of every point, exactly, without comparing all points.

Space is cut into cells of about equally many points.  Each point is first
compared with its own cell; the distance to the k-th neighbour found there
says which other cells could hold a nearer one, and only these are searched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopline.session import materialize

CELL = 4096  # about as many points in a cell,
CELLS = 4096  # unless that takes more cells than these
SAMPLE = 64  # points per cell that decide where space is cut; they are collected
TASK = 8192  # points that one task looks up in a cell


@dataclass(frozen=True)
class Cells:
    """Boxes that fill space: ``low`` and ``high`` are (cells, dimensions), the outer sides infinite."""

    low: np.ndarray
    high: np.ndarray

    @staticmethod
    def of(points: np.ndarray, count: int) -> Cells:
        """Halves the points along their widest dimension until there are ``count`` boxes or points no longer differ."""
        dims = points.shape[1]
        boxes = [(points, np.full(dims, -np.inf), np.full(dims, np.inf), count)]
        done = []
        while boxes:
            own, low, high, parts = boxes.pop()
            spread = np.ptp(own, axis=0) if len(own) else np.zeros(dims)
            if parts < 2 or not spread.any():
                done.append((low, high))
                continue
            axis = int(spread.argmax())
            cut = np.median(own[:, axis])
            if cut == own[:, axis].min():  # more than half of the points are lowest
                cut = own[own[:, axis] > cut, axis].min()
            left_high, right_low = high.copy(), low.copy()
            left_high[axis] = right_low[axis] = cut
            below = own[:, axis] < cut
            boxes += [(own[below], low, left_high, parts // 2), (own[~below], right_low, high, parts - parts // 2)]
        return Cells(*map(np.array, zip(*done)))

    def within(self, points: np.ndarray, radius: np.ndarray) -> list[np.ndarray]:
        """For each point, the cells that are no further away than its radius."""
        out = []
        for low in range(0, len(points), 256):
            p = points[low:low + 256, None]
            gaps = np.maximum(np.maximum(self.low - p, p - self.high), 0)
            near = (gaps ** 2).sum(axis=2) <= radius[low:low + 256, None] ** 2 * (1 + 1e-9)
            out += [np.flatnonzero(row) for row in near]
        return out

    def holding(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        return np.array([c[np.argmax(((self.low[c] <= p) & (p < self.high[c])).all(axis=1))]
                         for c, p in zip(self.within(points, np.zeros(len(points))), points)], np.int64)


def _nearest(asked: pd.DataFrame, points: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` points nearest to each of ``asked`` that have another owner."""
    there, out = np.stack(points["point"]) if len(points) else np.empty((0, 0)), []
    for low in range(0, len(asked), 512):
        some = asked.iloc[low:low + 512]
        here = np.stack(some["point"])
        squares = np.zeros((len(here), len(there)))
        for d in range(here.shape[1] if len(there) else 0):
            squares += (here[:, d, None] - there[None, :, d]) ** 2
        squares[some["owner"].to_numpy()[:, None] == points["owner"].to_numpy()[None, :]] = np.inf
        best = np.argsort(squares, axis=1, kind="stable")[:, :k]
        row, place = np.nonzero(np.isfinite(np.take_along_axis(squares, best, axis=1)))
        other = best[row, place]
        out.append(pd.DataFrame({
            "id": some["id"].to_numpy()[row], "other": points["id"].to_numpy()[other], "distance": np.sqrt(squares[row, other])}))
    return pd.concat(out) if out else pd.DataFrame({"id": [], "other": [], "distance": []})


def _looked_up(asked: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """``id, other, distance`` of the nearest points in the cell that each of ``asked`` is sent to."""
    parts = asked.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / TASK).cast("int").alias("parts"))
    sent = asked.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).drop("parts")
    copied = points.toDF(*points.columns).join(parts, "cell").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")

    def run(here: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        return _nearest(here, there, k)

    return sent.groupBy("cell", "part").cogroup(copied.groupBy("cell", "part")).applyInPandas(
        run, "id bigint, other bigint, distance double")


def nearest_neighbours(points: DataFrame, k: int, cell: int = CELL) -> DataFrame:
    """The ``k`` nearest points of other owners for every point of ``id bigint, owner bigint, point array<double>``.

    Ids are unique and points have the same length and no NULL.  Returns
    ``id, rank, other, distance``; fewer than ``k`` rows only if there are no
    more points of other owners.  Equal distances are ordered by id.

    Of points that are all equal, only as many are searched as any of them can
    need, so a value that very many share does not fill a cell.
    """
    points = materialize(points)
    dims = points.select(F.size("point")).first()
    if dims is None or dims[0] == 0:
        points = points.withColumn("point", F.array(F.lit(0.0)))
    count = points.count()
    wanted = min(CELLS, max(1, math.ceil(count / cell)))
    sample = points.sample(min(1.0, SAMPLE * wanted / max(count, 1)), seed=1).select("point").toPandas()["point"]
    cells = points.sparkSession.sparkContext.broadcast(
        Cells.of(np.stack(sample) if len(sample) else np.zeros((1, max(dims[0] if dims else 1, 1))), wanted))

    @F.pandas_udf("bigint")
    def cell_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(cells.value.holding(np.stack(batch)))

    @F.pandas_udf("array<bigint>")
    def others(frames: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for point, radius, own in frames:
            near = cells.value.within(np.stack(point), radius.to_numpy())
            yield pd.Series([c[c != o] for c, o in zip(near, own)])

    placed = materialize(points.withColumn("cell", cell_of("point")))
    same_owner = Window.partitionBy("point", "owner").orderBy("id")
    same_point = Window.partitionBy("point").orderBy("owner")
    searched = materialize(placed.withColumn("n", F.row_number().over(same_owner)).where(F.col("n") <= k)
                           .withColumn("n", F.dense_rank().over(same_point)).where(F.col("n") <= k + 1).drop("n"))
    first = materialize(_looked_up(placed, searched, k))
    reach = first.groupBy("id").agg(F.count(F.lit(1)).alias("found"), F.max("distance").alias("radius"))
    further = (placed.join(reach, "id", "left")
               .withColumn("radius", F.when(F.col("found") == k, F.col("radius")).otherwise(F.lit(float("inf"))))
               .withColumn("cell", F.explode(others("point", "radius", "cell"))).drop("found", "radius"))
    best = Window.partitionBy("id").orderBy("distance", "other")
    return (first.union(_looked_up(further, searched, k)).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("id", "rank", "other", "distance"))
