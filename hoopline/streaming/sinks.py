"""Streaming sinks with exactly-once results across restarts.

Each micro-batch writes its rows under its batch id and then lists what it
wrote.  A batch replayed after a failure writes another attempt with the same
rows, of which readers take one; an attempt stopped part-way is not listed
and never read.  So replays neither lose nor double anything.

Results that change per key (running aggregates, latest versions) use
:func:`write_changes`: a batch appends the changed key rows, and
:func:`read_latest` resolves, per key, the row of the highest batch.  Rows
that count once however often they arrive use :func:`write_new_rows`, and rows
that are only appended go to Spark's file sink (:func:`start_append`).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

LISTED_SCHEMA = "id bigint, place string"


def write_batch(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Writes the rows of a batch as a new attempt, lists it, and returns the rows as written."""
    spark, root, attempt = rows.sparkSession, path.rstrip("/"), f"batch={batch_id}/attempt={uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(f"{root}/{attempt}")
    # One small file, which appears as a whole or not at all.
    (spark.createDataFrame([(batch_id, attempt)], LISTED_SCHEMA).coalesce(1).write.mode("errorifexists")
     .json(f"{root}/_listed/{attempt}"))
    return spark.read.schema(rows.schema).parquet(f"{root}/{attempt}")


def earlier_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The rows of the batches before one, or of all, with their ``batch``; None if there are none."""
    root = path.rstrip("/")
    try:
        listed = spark.read.schema(LISTED_SCHEMA).option("recursiveFileLookup", True).json(f"{root}/_listed")
    except AnalysisException:
        return None
    if before is not None:
        listed = listed.where(F.col("id") < before)
    places = [r["place"] for r in listed.groupBy("id").agg(F.min("place").alias("place")).collect()]
    if not places:
        return None
    return spark.read.option("basePath", root).parquet(*[f"{root}/{p}" for p in places]).drop("attempt")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all batches, with their ``batch``."""
    rows = earlier_batches(spark, path)
    if rows is None:
        raise FileNotFoundError(f"no batch has been written to {path}")
    return rows


def write_changes(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends a batch's changed rows under its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)
    return write


def read_latest(spark: SparkSession, path: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """Per key, the row written by the highest batch; with a ``schema``, no rows if there was no batch."""
    df = read_batches(spark, path) if schema is None else earlier_batches(spark, path)
    if df is None:
        return spark.createDataFrame([], schema)
    values = [c for c in df.columns if c not in (*keys, "batch")]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def write_new_rows(batch: DataFrame, keys: list[str], path: str, batch_id: int) -> DataFrame:
    """Writes the distinct rows of a batch whose ``keys`` no earlier batch had; returns them as written.

    What has arrived is known from the files of the earlier batches, of which
    only the keys are read.  No task holds more of them than its share of a
    join, and they may be of any age.
    """
    rows = batch.repartition(*keys).distinct()
    earlier = earlier_batches(batch.sparkSession, path, before=batch_id)
    if earlier is not None:
        known = earlier.select(*[F.col(k).alias(f"known_{k}") for k in keys])
        rows = rows.join(known, reduce(and_, [F.col(k).eqNullSafe(F.col(f"known_{k}")) for k in keys]), "left_anti")
    return write_batch(rows, path, batch_id)


def run_available(query: StreamingQuery) -> None:
    """Waits for a query started with an ``availableNow`` trigger to finish, re-raising its error."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def start_batches(df: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True,
                  mode: str = "append") -> StreamingQuery:
    """Starts a query that hands every micro-batch and its id to ``write``."""
    writer = df.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def start_changes(df: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Starts an update-mode query whose changed rows go to :func:`write_changes`."""
    return start_batches(df, write_changes(path), checkpoint, available_now, "update")


def start_append(df: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Starts an append-mode query into a Parquet file sink, which another stream can read."""
    writer = df.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start(path)
