"""Near-duplicate texts by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.llm.texts import per_text
from hoopline.operators.graph import connected_components
from hoopline.session import materialize

BITS = 64
TILE = 512
BLOCK = 16_384  # fingerprints that one task compares with each other, or with as many others


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text: each bit is the majority of that bit over the hashes of its word shingles.

    Words are what white space separates, with A-Z lower-cased; repeated
    shingles count each time.  A text of fewer words is one shingle, one
    without words has the fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    joined, hashed = b" ".join, xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    for low in range(0, count, 65_536):
        some = [hashed(joined(words[i:i + shingle]), 42) for i in range(low, min(count, low + 65_536))]
        bits = np.unpackbits(np.array(some, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes())


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` of every whole text, the fingerprint as a signed 64-bit integer."""
    find = per_text(lambda: lambda text: (_signed(fingerprint(text, shingle)),), "fingerprint bigint")
    return documents.select("doc_id", find("text").alias("f")).select("doc_id", "f.fingerprint")


def _roots(values: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the index of one that it is linked to over links among ``values``.

    Compares tiles of fingerprints, ordered by their number of one bits,
    with exclusive-or and bit counts.  Tiles whose numbers of one bits are
    further apart than the radius cannot hold a link and are skipped.
    """
    ones = np.bitwise_count(values)
    order = np.argsort(ones, kind="stable")
    values, ones = values[order], ones[order].astype(np.int64)
    root = np.arange(len(values))
    for a in range(0, len(values), TILE):
        for b in range(a, len(values), TILE):
            if ones[b] - ones[min(a + TILE, len(values)) - 1] > radius:
                break
            close = np.bitwise_count(values[a:a + TILE, None] ^ values[None, b:b + TILE]) <= radius
            left, right = np.nonzero(close)
            left, right = left + a, right + b
            while True:  # hang the larger root of each link under the smaller one
                x, y = root[left], root[right]
                apart = x != y
                if not apart.any():
                    break
                np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
                while (root[root] != root).any():
                    root = root[root]
    out = np.empty_like(root)
    out[order] = order[root]
    return out


def linked_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links that connect all fingerprints that differ in at most ``radius`` bits.

    ``distinct`` has one row per ``fingerprint``.  Cut into ``radius + 1``
    stretches of bits, two such fingerprints agree in at least one stretch,
    so only those that share one are compared.  A stretch that more than a
    block of fingerprints share is dealt out to a task for every two of its
    blocks.  Returns ``a, b``, enough links to connect what belongs together,
    not every pair.
    """
    cuts = [BITS * i // (radius + 1) for i in range(radius + 2)]
    stretch = F.explode(F.array(*[
        F.struct(F.lit(i).alias("part"),
                 F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1 if high - low < BITS else -1))
                 .alias("bits"))
        for i, (low, high) in enumerate(zip(cuts, cuts[1:]))]))
    keyed = distinct.select("fingerprint", stretch.alias("s")).select("fingerprint", "s.*")
    sizes = (keyed.groupBy("part", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
             .select("part", "bits", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    tasks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (keyed.join(sizes, ["part", "bits"]).withColumn("own", own).withColumn("other", tasks)
             .groupBy("part", "bits", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))
             .agg(F.collect_list("fingerprint").alias("members")))

    def link(members: np.ndarray) -> tuple[list[int], list[int]]:
        values = np.asarray(members, np.int64)
        root = _roots(values.view(np.uint64), radius)
        moved = root != np.arange(len(values))
        return values[moved].tolist(), values[root[moved]].tolist()

    found = per_text(lambda: link, "a array<bigint>, b array<bigint>")
    return (dealt.select(found("members").alias("f"))
            .select(F.explode(F.arrays_zip("f.a", "f.b")).alias("l")).select("l.a", "l.b"))


def near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Groups texts whose fingerprints are linked, directly or over others.

    Returns ``doc_id, fingerprint, component_id`` for every row of
    ``documents`` (``doc_id, text``); ``component_id`` is the smallest
    ``doc_id`` of the group, NULL only if none of its rows has one.  Missing
    texts have the fingerprint 0, as those without words, and are linked
    like any other.
    """
    found = materialize(fingerprints(documents, shingle))
    distinct = materialize(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    links = linked_fingerprints(distinct.select("fingerprint"), radius)
    groups = materialize(connected_components(links, "a", "b"))
    named = (distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint")
             .groupBy("component").agg(F.min("first_id").alias("component_id")))
    linked = groups.join(named, "component").select(F.col("node").alias("fingerprint"), "component_id")
    ids = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    return found.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")
