"""Exact duplicates in a growing corpus, found by a stream that remembers every text it has seen.

Texts are equal when nothing but ASCII white space tells them apart.  Arriving
documents are reduced to a digest and a locator (file and row) first.  Keyed
state on disk then holds, per digest, the row that stays: its digest, its id
and its locator.  The state never expires, so a copy is recognised however
much later it arrives.  Where a digest was hit, the texts themselves are read
again through their locators and compared byte by byte.

Everything runs as DataFrame expressions and Structured Streaming.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.session import fresh_path, written
from hoopline.streaming.sinks import read_latest, run_available, start_append, start_changes

# State lives in RocksDB; a batch saves what it changed, and no disk is reserved beforehand for each of the partitions.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# The rows of one group meet their group's facts in this many places, so that no task gets a very large group whole.
PARTS = 32
ARRIVED = "digest string, length int, doc_id bigint, file string, row bigint"

COPIES_SQL = r"""
WITH t AS (SELECT doc_id, coalesce(text, '') AS text, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
           FROM documents)
SELECT doc_id, first_value(doc_id) OVER w AS keep_id, count(*) OVER (PARTITION BY bare) AS group_size,
       row_number() OVER w = 1 AS kept, sha256(bare) AS text_sha256
FROM t WINDOW w AS (PARTITION BY bare ORDER BY length(text) DESC, doc_id)
"""


def bare(text: str) -> Column:
    """A text column without ASCII white space; a missing text counts as an empty one."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def sha256(text: Column) -> Column:
    """The SHA-256 of a text column in UTF-8, in hex."""
    return F.sha2(text, 256)


def _place() -> list[Column]:
    return [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]


def arrivals(documents: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """``digest, length, doc_id, file, row`` of documents that are read from files, as a stream or not."""
    return documents.select(digest(bare("text")).alias("digest"), F.length(F.coalesce("text", F.lit(""))).alias("length"),
                            "doc_id", *_place())


def _first() -> Column:
    """Orders the rows of a group: the longest original text, then the smallest id, missing ids last."""
    return F.struct((-F.col("length")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "file", "row")


def seen_digests(arrived: DataFrame) -> DataFrame:
    """Per digest, how many rows have it and which one stays: ``digest, size, first``."""
    return arrived.groupBy("digest").agg(F.count(F.lit(1)).alias("size"), F.min(_first()).alias("first"))


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    for name, value in STATE_ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def take_in(spark: SparkSession, path: str, folder: str, digest: Callable[[Column], Column] = sha256,
            files_per_batch: int = 10_000) -> None:
    """Takes in the documents (``doc_id, text``) under ``path`` that earlier calls with ``folder`` have not seen.

    ``folder`` keeps what was seen: the arrivals, the groups that each batch
    changed, and the checkpoints of both streams.  A call that was stopped
    part-way goes on where it was.
    """
    path = path.rstrip("/")
    pattern = f"{path[:-1]}[{path[-1]}]"  # a plain path would have to be a folder, a pattern also finds a single file
    stream = (spark.readStream.schema("doc_id bigint, text string").option("maxFilesPerTrigger", files_per_batch)
              .parquet(pattern))
    run_available(start_append(arrivals(stream, digest), f"{folder}/arrivals", f"{folder}/arrivals-checkpoint"))
    arrived = spark.readStream.schema(ARRIVED).parquet(f"{folder}/arrivals")
    with _state_on_disk(spark):
        changes = start_changes(seen_digests(arrived), f"{folder}/groups", f"{folder}/groups-checkpoint")
    run_available(changes)


def _arrived(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(ARRIVED).parquet(f"{folder}/arrivals")


def _part() -> Column:
    return F.pmod(F.xxhash64("file", "row"), F.lit(PARTS)).cast("int")


def _with_groups(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Joins rows with the ``size`` and ``first`` of their group; rows without one stand alone."""
    dealt = groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return (rows.withColumn("part", _part()).join(dealt, [*keys, "part"], "left").drop("part")
            .withColumn("size", F.coalesce("size", F.lit(1))).withColumn("first", F.coalesce("first", _first())))


def copies(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """The group of every document that :func:`take_in` has seen.

    Returns a row per document: ``doc_id, keep_id`` (the id of the row that
    stays), ``group_size``, ``kept`` and ``digest``.  Exactly one row of a
    group is kept, also where ids are repeated or missing (these come last);
    ties are settled by the place in the files.  Missing texts equal empty
    ones.  An empty table gives no rows, extra columns are not read.
    """
    arrived = _arrived(spark, folder)
    groups = read_latest(spark, f"{folder}/groups", ["digest"], "digest string, size bigint, first struct<doc_id: bigint>")
    repeated = written(groups.where("size > 1"), "repeated-texts")
    hits = arrived.join(repeated.select("digest"), "digest", "left_semi")
    texts = spark.read.schema("doc_id bigint, text string").parquet(path).select(bare("text").alias("bare"), *_place())
    found = hits.join(texts, ["file", "row"])
    # Equal texts have an equal smallest and largest one, so a task sends two texts of a digest at most.
    mixed = written(found.groupBy("digest").agg((F.min("bare") != F.max("bare")).alias("mixed")).where("mixed")
                    .select("digest"), "digests-of-different-texts")
    rows = _with_groups(arrived, repeated, ["digest"])
    if not mixed.isEmpty():  # different texts share a digest: these are grouped by the texts themselves
        apart = found.join(mixed, "digest", "left_semi")
        exact = apart.groupBy("digest", "bare").agg(F.count(F.lit(1)).alias("size"), F.min(_first()).alias("first"))
        rows = rows.join(mixed, "digest", "left_anti").unionByName(
            _with_groups(apart, exact, ["digest", "bare"]).select(rows.columns))
    stays = (F.col("first.file") == F.col("file")) & (F.col("first.row") == F.col("row"))
    return rows.select("doc_id", F.col("first.doc_id").alias("keep_id"), F.col("size").cast("bigint").alias("group_size"),
                       stays.alias("kept"), "digest")


def find_copies(spark: SparkSession, path: str) -> DataFrame:
    """:func:`copies` of one folder or file of documents, from an empty state."""
    folder = fresh_path(spark, "seen-texts")
    take_in(spark, path, folder)
    return copies(spark, path, folder)
