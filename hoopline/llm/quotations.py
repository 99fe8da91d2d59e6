"""Rebuilding conversations from messages that quote each other.

A reply repeats what it answers behind ``>`` marks, once more for every
level of reply.  Quoted passages are normalised, hashed and looked up among
the messages they come from, which gives every reply its parent.  Everything
runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopline.session import materialize

QUOTED = r"^\s?>"
ATTRIBUTION = r"^\s*(On|Am|Le|El) .*(wrote|schrieb|écrit|escribió)\s*:\s*$"


def _hash(lines: Column) -> Column:
    """A hash of lines in lower case with all white space runs made one; NULL if nothing is left."""
    text = F.trim(F.regexp_replace(F.lower(F.concat_ws(" ", lines)), r"\s+", " "))
    return F.when(text != "", F.xxhash64(text))


def _own(lines: Column) -> Column:
    """The lines that quote nothing, without those that only introduce a quotation."""
    return F.filter(lines, lambda x: ~x.rlike(QUOTED) & ~x.rlike(ATTRIBUTION))


def _range_of(value: Column, cuts: list, first: int = 0) -> Column:
    """The number of the range that a value lies in, found by halving; ``cuts`` are the sorted starts of all but the first."""
    if not cuts:
        return F.lit(first)
    half = len(cuts) // 2
    return (F.when(value < cuts[half], _range_of(value, cuts[:half], first))
            .otherwise(_range_of(value, cuts[half + 1:], first + half + 1)))


def _latest_originals(passages: DataFrame, ranges: int) -> DataFrame:
    """``message_id, rank, originals, parent_id`` of every quoted passage that an earlier message holds.

    ``parent_id`` is the latest such message and ``originals`` their number.
    Passages that very many messages share are cut into ranges of ids, and
    what lies before a range is added from the totals of the ranges.
    """
    shares = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(passages.approxQuantile("message_id", shares, 0.1 / ranges))) if shares else []
    place = ["rank", "key", "range"]
    dealt = (passages.withColumn("range", _range_of(F.col("message_id"), [int(c) for c in cuts]))
             .repartition(*place).distinct())
    original = F.when(~F.col("quoted"), F.col("message_id"))
    # A message is no original of its own quotations, which therefore come first.
    within = Window.partitionBy(*place).orderBy("message_id", F.desc("quoted")).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("rank", "key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = (dealt.groupBy(*place).agg(F.max(original).alias("last"), F.count(original).alias("n"))
              .select(*place, F.max("last").over(earlier).alias("last_before"), F.sum("n").over(earlier).alias("n_before"))
              .where("n_before > 0"))
    return (dealt.select("*", F.max(original).over(within).alias("last"), F.count(original).over(within).alias("n"))
            .where("quoted").join(before, place, "left")
            .select("message_id", "rank", (F.col("n") + F.coalesce("n_before", F.lit(0))).alias("originals"),
                    F.coalesce("last", "last_before").alias("parent_id"))
            .where("parent_id is not null"))


def quotation_links(messages: DataFrame, ranges: int = 64) -> DataFrame:
    """``message_id, parent_id`` of every reply whose quotation is found in an earlier message.

    What a reply quotes, with one level of marks taken off, is compared with
    whole messages, then its outermost level with the own words of messages,
    then with their single lines.  The first comparison that finds a message
    with a smaller id counts; of several such messages it is the latest.
    Among single lines the one that the fewest earlier messages hold decides.
    """
    lines = F.split(F.coalesce("text", F.lit("")), r"\r?\n")
    quoted = F.transform(F.filter(F.col("lines"), lambda x: x.rlike(QUOTED)), lambda x: F.regexp_replace(x, r"^\s?> ?", ""))
    cut = (messages.where("message_id is not null").select("message_id", lines.alias("lines"))
           .select("message_id", "lines", quoted.alias("quotation")))

    def keys(is_quoted: bool, whole: Column, own: Column) -> Column:
        def ranked(rank: int, key: Column) -> Column:
            return F.struct(F.lit(rank).alias("rank"), key.alias("key"), F.lit(is_quoted).alias("quoted"))

        return F.concat(F.array(ranked(0, _hash(F.filter(whole, lambda x: ~x.rlike(ATTRIBUTION)))), ranked(1, _hash(own))),
                        F.transform(own, lambda x: ranked(2, _hash(F.array(x)))))

    found = F.concat(keys(False, F.col("lines"), _own(F.col("lines"))),
                     F.when(F.size("quotation") > 0, keys(True, F.col("quotation"), _own(F.col("quotation"))))
                     .otherwise(F.array()))
    passages = materialize(cut.select("message_id", F.explode(F.filter(found, lambda k: k["key"].isNotNull())).alias("k"))
                           .select("message_id", "k.*"))
    best = F.min(F.struct("rank", "originals", (-F.col("parent_id")).alias("latest"), "parent_id"))
    return (_latest_originals(passages, ranges).groupBy("message_id").agg(best.alias("m"))
            .select("message_id", "m.parent_id"))


def reply_depths(links: DataFrame) -> DataFrame:
    """``message_id, conversation_id, depth`` of every message with a parent.

    Each message jumps to its ancestor's ancestor until all have reached the
    first message of their conversation, which takes a number of rounds that
    grows with the logarithm of the longest chain of replies.  Those that have
    reached it take no part in further rounds.
    """
    on_way = materialize(links.select("message_id", F.col("parent_id").alias("top"), F.lit(1).cast("bigint").alias("depth")))
    arrived = on_way.limit(0)
    while True:
        above = arrived.union(on_way).select(F.col("message_id").alias("top"), F.col("top").alias("higher"), F.col("depth").alias("more"))
        jumps = materialize(on_way.join(above, "top", "left").select(
            "message_id", F.coalesce("higher", "top").alias("top"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("higher").isNotNull().alias("moved")))
        arrived = arrived.union(jumps.where("not moved").drop("moved"))
        on_way = jumps.where("moved").drop("moved")
        if on_way.isEmpty():
            return arrived.select("message_id", F.col("top").alias("conversation_id"), "depth")


def conversations(messages: DataFrame) -> DataFrame:
    """Messages without their quotations, in reply order within conversations.

    ``messages`` has ``message_id`` (ascending in time), ``role`` and
    ``text``.  Returns ``conversation_id`` (the id of its first message),
    ``depth`` (0 for the first message, 1 for answers to it, and so on),
    ``message_id, parent_id, role, text``, sorted by the first three.  A
    message whose quotation matches nothing, or that has no id or text,
    starts a conversation of its own; repeated rows are all returned.
    """
    links = materialize(quotation_links(messages))
    placed = links.join(reply_depths(links), "message_id")
    own = F.trim(F.concat_ws("\n", _own(F.split(F.coalesce("text", F.lit("")), r"\r?\n"))))
    return (messages.select("message_id", "role", own.alias("text")).join(placed, "message_id", "left")
            .select(F.coalesce("conversation_id", "message_id").alias("conversation_id"),
                    F.coalesce("depth", F.lit(0)).alias("depth"), "message_id", "parent_id", "role", "text")
            .orderBy("conversation_id", "depth", "message_id"))
