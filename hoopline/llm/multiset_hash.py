"""Document fingerprints that do not depend on the order of paragraphs and can be added up.

A fingerprint is a sum of wide vectors, one per paragraph, modulo powers of
two.  The vector has two parts.  ``EXACT`` lanes of 64 bits come from a
cryptographic hash of the paragraph: equal sums mean equal paragraphs.
``LIKE`` lanes of 32 bits count hashed stretches of the paragraph with a
random sign: the angle between two sums tells how much text they share.
Adding or subtracting a paragraph's vector inserts or deletes the paragraph.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXACT = 8
LIKE = 128
STRETCH = 8  # bytes
FACTORS = np.array([pow(0x9E3779B97F4A7C15, i, 1 << 64) for i in range(1, STRETCH + 1)], np.uint64)

Fingerprint = tuple[np.ndarray, np.ndarray]


def paragraphs(text: str) -> list[bytes]:
    """The lines of a text.  Line ends belong to no paragraph, empty lines are paragraphs too."""
    return text.encode("utf-8", "replace").split(b"\n") if text else []


def of_paragraphs(parts: list[bytes]) -> Fingerprint:
    """The sum of the vectors of paragraphs."""
    digests = b"".join(hashlib.blake2b(p, digest_size=8 * EXACT).digest() for p in parts)
    exact = np.frombuffer(digests, "<u8").reshape(-1, EXACT).sum(axis=0, dtype=np.uint64)
    like = np.zeros(LIKE, np.int64)
    # A zero-padded gap between paragraphs keeps stretches apart; those of the gaps count as the paragraphs' ends.
    data = np.frombuffer((bytes(STRETCH - 1)).join([b"", *parts, b""]), np.uint8)
    for low in range(0, len(data) - STRETCH + 1, 1 << 20):
        part = data[low:low + (1 << 20) + STRETCH - 1].astype(np.uint64)
        mixed = part[:len(part) - STRETCH + 1] * FACTORS[0]
        for i in range(1, STRETCH):
            mixed += part[i:len(part) - STRETCH + 1 + i] * FACTORS[i]
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        lanes = np.bincount((mixed >> np.uint64(56)).astype(np.intp), minlength=2 * LIKE)
        like += lanes[:LIKE] - lanes[LIKE:]
    return exact, like.astype(np.uint32)


def of_text(text: str) -> Fingerprint:
    """The fingerprint of a text."""
    return of_paragraphs(paragraphs(text))


def add(a: Fingerprint, b: Fingerprint) -> Fingerprint:
    """The fingerprint of the paragraphs of both."""
    return a[0] + b[0], a[1] + b[1]


def subtract(a: Fingerprint, b: Fingerprint) -> Fingerprint:
    """The fingerprint of the paragraphs of ``a`` without those of ``b``."""
    return a[0] - b[0], a[1] - b[1]


def likeness(a: Fingerprint, b: Fingerprint) -> float:
    """How much text two fingerprints share: 1 for equal ones, near 0 for unrelated ones."""
    if (a[0] == b[0]).all():
        return 1.0
    x, y = a[1].view(np.int32).astype(float), b[1].view(np.int32).astype(float)
    size = float(np.sqrt((x @ x) * (y @ y)))
    return min(1.0, max(0.0, float(x @ y) / size)) if size else 0.0


def as_bytes(a: Fingerprint) -> bytes:
    """A fingerprint as bytes."""
    return a[0].astype("<u8").tobytes() + a[1].astype("<u4").tobytes()


def from_bytes(data: bytes) -> Fingerprint:
    """A fingerprint from its bytes."""
    return np.frombuffer(data[:8 * EXACT], "<u8"), np.frombuffer(data[8 * EXACT:], "<u4")


def with_next(documents: DataFrame, *also: str, block_chars: int = 64_000_000) -> DataFrame:
    """Joins each document with the text of the next one in descending ``doc_id``, after the last the first.

    Documents are cut into ranges of ids with about ``block_chars``
    characters each; the first document of a range is also given to the range
    before it, so every range finds its pairs alone.  Ties and missing ids
    (which come last) are ordered by text, and a missing text is an empty one.
    A table of one document pairs it with itself, an empty one gives no rows.
    Returns ``doc_id, text, next_text`` and the columns ``also``, each with
    the next document's value in ``next_<column>``.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *also)
    blocks = max(2, -(-(rows.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars))
    cuts = documents.select("doc_id").dropna().approxQuantile("doc_id", [i / blocks for i in range(1, blocks)], 0.2 / blocks)
    ranges = Bucketizer(inputCol="id", outputCol="range", splits=[-math.inf, *sorted({*cuts} or {0.0}), math.inf])
    ranged = ranges.transform(rows.select("*", F.coalesce(F.col("doc_id").cast("double"), F.lit(-math.inf)).alias("id"),
                                          F.xxhash64("text").alias("text_hash")))
    # One small row per range: its first document, and the range before it (the last one's, for the very first).
    falling = Window.orderBy(F.desc("range"))
    firsts = (ranged.groupBy("range").agg(F.max(F.struct("doc_id", "text_hash")).alias("first"))
              .select("first", F.coalesce(F.lag("range").over(falling), F.min("range").over(Window.partitionBy())).alias("to")))
    first = ranged["doc_id"].eqNullSafe(F.col("first.doc_id")) & (ranged["text_hash"] == F.col("first.text_hash"))
    own, lent = _place("range", False), _place("to", True)
    placed = ranged.join(F.broadcast(firsts), first, "left").select(
        "doc_id", "text", "text_hash", *also,
        F.explode(F.when(F.col("to").isNull(), F.array(own)).otherwise(F.array(own, lent))).alias("at"))
    order = Window.partitionBy("at.range").orderBy("at.lent", F.desc_nulls_last("doc_id"), F.desc("text_hash"))
    following = {f"next_{c}": F.lead(c).over(order) for c in ("text", *also)}
    return placed.withColumns(following).where("not at.lent").select("doc_id", "text", *also, *following)


def _place(range_column: str, lent: bool) -> Column:
    return F.struct(F.col(range_column).alias("range"), F.lit(lent).alias("lent"))
