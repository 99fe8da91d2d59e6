"""Streaming sources: raw feeds arriving as Parquet files in a folder.

Files are taken oldest first, a bounded number per micro-batch, with the
declared layout of the feed (a stream cannot infer one).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopline.sources.tables import RAW_SCHEMAS


def feed_stream(spark: SparkSession, name: str, path: str, files_per_batch: int = 1) -> DataFrame:
    """A raw feed (``game_details``, ``games``, ``player_responses``) read as a stream of files."""
    return (spark.readStream.schema(RAW_SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", False).parquet(path))
