"""Finding and removing documents that contain passages of a benchmark.

The words of every benchmark item are cut into windows, which are broadcast
as a hash table.  Every document is scanned window by window; a window's
words are the key of the lookup, so a hit is verified by comparing the words.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
STRETCH = 8192  # windows that are listed at a time
# Windows of more text than this are joined by a shuffle instead of a broadcast.
BROADCAST_BYTES = 64 << 20


def words(text: str) -> Column:
    """The words of a text column: digits, ASCII letters in lower case and all characters beyond ASCII.

    A missing text has none.
    """
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _windows(size: int, most: int = (1 << 31) - 1) -> Column:
    """(start, window) of every ``size`` consecutive entries of the column ``words``, the first ``most`` of them."""
    starts = F.when(F.size("words") >= size, F.sequence(F.lit(1), F.least(F.size("words") - size + 1, F.lit(most)))).otherwise(
        F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(
        i.alias("start"), F.concat_ws(" ", F.slice("words", i, size)).alias("window")))


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """``window, length, items``: every window of the items with the sorted ids (as text) that hold it.

    An item shorter than a window is one window, one without words has none.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words("text").alias("words"))
    short = F.array(F.struct(F.lit(1).alias("start"), F.concat_ws(" ", "words").alias("window")))
    return (items.where(F.size("words") > 0)
            .select("item", F.least(F.size("words"), F.lit(size)).alias("length"),
                    F.explode(F.when(F.size("words") < size, short).otherwise(_windows(size))).alias("w"))
            .groupBy("w.window", "length").agg(F.array_sort(F.collect_set("item")).alias("items")))


def _covered(hits: Column) -> Column:
    """How many words lie in at least one of the (start, length) hits."""
    state = F.struct(F.lit(0).cast("bigint").alias("covered"), F.lit(0).cast("bigint").alias("end"))

    def step(acc: Column, hit: Column) -> Column:
        end = (hit["start"] + hit["length"]).cast("bigint")
        return F.struct((acc["covered"] + F.greatest(F.lit(0), end - F.greatest(acc["end"], hit["start"]))).alias("covered"),
                        F.greatest(acc["end"], end).alias("end"))

    return F.aggregate(F.array_sort(hits), state, step)["covered"]


def contamination(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """How much of every document occurs in the benchmark.

    Returns a row per row of ``documents`` (``doc_id, text``): ``doc_id``,
    ``text_hash``, ``n_words``, ``n_hit`` (words inside a benchmark window)
    and ``items`` (sorted ids, as text, of the items with windows in the
    document).  An item without an id counts for ``n_hit`` only.  Documents
    without words and empty benchmarks give rows without hits.
    """
    table = benchmark_windows(benchmark, size)
    facts = table.agg(F.collect_set("length").alias("lengths"),
                      F.sum(F.length("window") + F.aggregate("items", F.lit(0), lambda n, i: n + F.length(i))).alias("bytes")).first()
    if (facts["bytes"] or 0) <= BROADCAST_BYTES:
        table = F.broadcast(table)
    # Long texts are cut into stretches, so that the windows of a text are never in memory together.  What the rows of
    # the windows need is put beside the stretches, as they would otherwise carry all words of the text.
    lengths = sorted(facts["lengths"])
    parts = F.transform(F.sequence(F.lit(0), F.floor(F.greatest(F.size("words") - 1, F.lit(0)) / STRETCH).cast("int")), lambda i: F.struct(
        (i * STRETCH).alias("before"), F.size("words").alias("n_words"),
        F.slice("words", i * STRETCH + 1, STRETCH + max(lengths, default=1) - 1).alias("words")))
    # A document's first entry says how many words it has and matches nothing, so documents without hits stay.
    own = F.when(F.col("before") == 0, F.array(F.struct((-F.col("n_words")).alias("start"), F.concat(F.lit(" "), "text_hash").alias("window"))))
    windows = (documents.select("doc_id", F.xxhash64("text").alias("text_hash"), words("text").alias("words"))
               .select("doc_id", "text_hash", F.explode(parts).alias("p")).select("doc_id", "text_hash", "p.*")
               .select("doc_id", "text_hash", "before", F.explode(F.concat(
                   F.coalesce(own, F.array().cast("array<struct<start: int, window: string>>")), *[_windows(n, STRETCH) for n in lengths])).alias("w"))
               .select("doc_id", "text_hash", (F.col("w.start") + F.when(F.col("w.start") > 0, F.col("before")).otherwise(0)).alias("start"), "w.window"))
    hit = F.when(F.col("start") > 0, F.struct("start", "length"))
    return (windows.join(table, "window", "left").where("start <= 0 or length is not null")
            .groupBy("doc_id", "text_hash")
            .agg(F.count_if(F.col("start") <= 0).cast("int").alias("copies"), (-F.min("start")).alias("n_words"),
                 F.collect_set(hit).alias("hits"), F.flatten(F.collect_set("items")).alias("items"))
            .select("doc_id", "text_hash", F.col("n_words").cast("bigint").alias("n_words"),
                    _covered(F.col("hits")).alias("n_hit"), F.array_sort(F.array_distinct("items")).alias("items"),
                    F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
            .drop("copy"))


def without_contaminated(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """The rows of ``documents``, all columns kept, that share no window with the benchmark."""
    found = contamination(documents.select("doc_id", "text"), benchmark, size).where("n_hit > 0").select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    same = documents["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(documents["text"]) == found["_hash"])
    return documents.join(found, same, "left_anti")
