"""Ranked search of whole texts by words, with an inverted index of compressed blocks.

The index is cut into shards of documents.  A shard holds, per term, the
documents with it in blocks of ``BLOCK``; what a block can add to a score at
most is known without decompressing it.  A search goes through a shard in
ranges of documents (Block-Max MaxScore): terms whose bounds could not lift a
document into the best ones even together are not essential, and are looked
up only for documents that the others have found, in blocks whose maximum
still matters.  The best documents of all shards are merged.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopline.session import written

BLOCK = 128
RANGE = 4096  # documents that are scored together
SHARD_TERMS = 1 << 22  # a shard is full with these many terms, repeats counted,
SHARD_DOCUMENTS = 1 << 16  # or these many documents
ITEMS = 512  # about as many queries are searched for at a time
# Letters and digits, A-Z in lower case, and all bytes of characters beyond ASCII; anything else separates terms.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()

INDEX = ("shard bigint, term string, df bigint, last array<int>, most array<int>, shortest array<int>, ends array<int>, "
         "data binary, ids array<bigint>, lengths array<int>")

RANKING_SQL = r"""
WITH words AS (
  SELECT 'd' AS side, doc_id AS id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
    'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents
  UNION ALL
  SELECT 'q', item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
    'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) FROM benchmark),
tf AS (SELECT side, id, term, count(*) AS tf FROM words GROUP BY ALL),
lengths AS (SELECT id, sum(tf)::BIGINT AS n FROM tf WHERE side = 'd' GROUP BY id),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM lengths),
weights AS (SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
            FROM tf, totals WHERE side = 'd' GROUP BY term, docs),
scores AS (
  SELECT q.id AS item_id, d.id AS doc_id,
         sum(q.tf * w * ((1000000000 * d.tf) // (1000 * d.tf + 8 * (25 + (75 * n * docs) // terms))))::BIGINT AS score
  FROM tf q JOIN tf d ON q.side = 'q' AND d.side = 'd' AND q.term = d.term
  JOIN weights ON weights.term = d.term JOIN lengths ON lengths.id = d.id, totals GROUP BY 1, 2)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def terms(text: str) -> Column:
    """The terms of a text column, in order.  A missing text has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), "")


def packed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers as bytes of seven bits each, the last byte of a number below 128, and where each number ends."""
    sizes = np.ones(len(values), np.int64)
    for bits in (7, 14, 21, 28):
        sizes += values >> bits > 0
    ends = np.cumsum(sizes)
    out = np.empty(int(ends[-1]) if len(ends) else 0, np.uint8)
    for i in range(int(sizes.max(initial=0))):
        some = sizes > i
        out[(ends - sizes)[some] + i] = (values[some] >> 7 * i & 127) | np.where(sizes[some] > i + 1, 128, 0)
    return out, ends


def unpacked(data: np.ndarray) -> np.ndarray:
    """The numbers that :func:`packed` made bytes of."""
    starts = np.concatenate([[0], np.flatnonzero(data < 128)[:-1] + 1])
    places = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * places, starts)


@dataclass
class _Shard:
    """Documents on their way into the index."""

    numbers: defaultdict = field(default_factory=defaultdict)
    ids: list[int | None] = field(default_factory=list)
    found: list[np.ndarray] = field(default_factory=list)
    size: int = 0

    def __post_init__(self) -> None:
        self.numbers.default_factory = self.numbers.__len__

    def add(self, doc_id: int | None, text: bytes | None) -> None:
        words = (text or b"").translate(TERM_BYTES).split()
        self.ids.append(doc_id)
        self.found.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
        self.size += len(words)

    def full(self) -> bool:
        return self.size >= SHARD_TERMS or len(self.ids) == SHARD_DOCUMENTS

    def rows(self, shard: int) -> Iterator[pa.RecordBatch]:
        """A row with the ids and lengths of the documents, then one per term."""
        lengths = np.array([len(f) for f in self.found], np.int32)
        yield _batch({"shard": pa.array([shard]), "ids": pa.array([self.ids], pa.list_(pa.int64())),
                      "lengths": pa.array([lengths], pa.list_(pa.int32()))})
        if not self.size:
            return
        keys, tf = np.unique(np.concatenate(self.found) * SHARD_DOCUMENTS + np.repeat(np.arange(len(lengths)), lengths),
                             return_counts=True)
        term, doc = keys // SHARD_DOCUMENTS, keys % SHARD_DOCUMENTS
        df = np.bincount(term)
        first = np.cumsum(df) - df
        heads = np.flatnonzero((np.arange(len(term)) - first[term]) % BLOCK == 0)
        gaps = np.diff(doc, prepend=0)
        gaps[heads] = doc[heads]
        data, ends = packed(np.stack([gaps, tf], axis=1).ravel())
        tails = np.append(heads[1:], len(term)) - 1
        block_ends = ends[2 * tails + 1]
        cuts = np.append(np.searchsorted(heads, first), len(heads))  # which blocks belong to a term
        term_ends = block_ends[cuts[1:] - 1]
        offsets = np.concatenate([[0], term_ends])

        def lists(values: np.ndarray) -> pa.Array:
            return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values, pa.int32()))

        yield _batch({
            "shard": pa.array(np.full(len(df), shard)), "term": pa.array([w.decode() for w in self.numbers]),
            "df": pa.array(df), "last": lists(doc[tails]), "most": lists(np.maximum.reduceat(tf, heads)),
            "shortest": lists(np.minimum.reduceat(lengths[doc], heads)),
            "ends": lists(block_ends - np.repeat(offsets[:-1], np.diff(cuts))),
            "data": pa.Array.from_buffers(pa.binary(), len(df), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])})


TYPES = {"shard": pa.int64(), "term": pa.string(), "df": pa.int64(), "last": pa.list_(pa.int32()), "most": pa.list_(pa.int32()),
         "shortest": pa.list_(pa.int32()), "ends": pa.list_(pa.int32()), "data": pa.binary(), "ids": pa.list_(pa.int64()),
         "lengths": pa.list_(pa.int32())}


def _batch(columns: dict[str, pa.Array]) -> pa.RecordBatch:
    rows = len(columns["shard"])
    return pa.RecordBatch.from_arrays(
        [columns[n].cast(t) if n in columns else pa.nulls(rows, t) for n, t in TYPES.items()], names=list(TYPES))


def index(documents: DataFrame) -> DataFrame:
    """The inverted index of all whole texts of ``documents`` (``doc_id, text``).

    Per shard, one row without a term has the ids and lengths (in terms) of
    its documents, and a row per term has their blocks: the last document, the
    most occurrences and the shortest document of each, and where it ends in
    ``data``.  Documents are numbered within their shard.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number = _Shard(), TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                shard.add(doc_id, text.as_py())
                if shard.full():
                    yield from shard.rows(number)
                    shard, number = _Shard(), number + 1
        if shard.ids:
            yield from shard.rows(number)

    return documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(build, INDEX)


@dataclass
class _Postings:
    """The blocks of one term in one shard; a block is decompressed when it is first needed."""

    weight: int
    row: dict
    norms: np.ndarray  # by document
    bounds: np.ndarray  # the most that each block can add
    blocks: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def block(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents of a block and what the term adds to each."""
        if i not in self.blocks:
            ends = self.row["ends"]
            data = np.frombuffer(self.row["data"], np.uint8)[ends[i - 1] if i else 0:ends[i]]
            gaps, tf = unpacked(data).reshape(-1, 2).T
            docs = np.cumsum(gaps)
            self.blocks[i] = docs, self.weight * share(tf, self.norms[docs])
        return self.blocks[i]

    def some(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Several blocks, in order, as one."""
        docs, adds = zip(*map(self.block, blocks.tolist()))
        return np.concatenate(docs), np.concatenate(adds)


def norm(lengths: np.ndarray, documents: int, total: int) -> np.ndarray:
    """How much a document's length weakens its terms: 100 for one of average length."""
    return 25 + 75 * np.asarray(lengths, np.int64) * documents // max(total, 1)


def share(tf: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """What a term of weight 1 adds to a document that has it ``tf`` times."""
    tf = np.asarray(tf, np.int64)
    return 1_000_000_000 * tf // (1000 * tf + 8 * norms)


def best_of_shard(lists: list[tuple[int, _Postings]], documents: int, k: int, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents of a shard with the highest scores above 0, equal ones by ``order``, and their scores.

    ``lists`` has the postings of the terms and how often the query repeats each.
    """
    lists = sorted(lists, key=lambda p: p[0] * int(p[1].bounds.max()))
    tops = [times * int(p.bounds.max()) for times, p in lists]
    together = np.cumsum(tops)  # what a term and all below it can add
    best, scores, least = np.empty(0, np.int64), np.empty(0, np.int64), 1
    for low in range(0, documents, RANGE):
        high = min(low + RANGE, documents)
        essential = int(np.searchsorted(together, least))
        sums = np.zeros(high - low, np.int64)
        for times, p in lists[essential:]:
            a, b = np.searchsorted(p.row["last"], [low, high - 1])
            for i in range(a, min(b + 1, len(p.bounds))):
                docs, adds = p.block(i)
                x, y = np.searchsorted(docs, [low, high])
                sums[docs[x:y] - low] += times * adds[x:y]
        found = np.flatnonzero(sums)
        sums, found = sums[found], found + low
        for j in range(essential - 1, -1, -1):
            times, p = lists[j]
            rest = int(together[j - 1]) if j else 0
            at = np.searchsorted(p.row["last"], found)
            block_most = np.append(p.bounds, 0)[at]
            alive = sums + times * block_most + rest >= least
            found, sums, at = found[alive], sums[alive], at[alive]
            needed = np.unique(at[at < len(p.bounds)])
            if len(needed):
                docs, adds = p.some(needed)
                places = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                sums = sums + np.where(docs[places] == found, times * adds[places], 0)
        alive = sums >= least
        best, scores = np.concatenate([best, found[alive]]), np.concatenate([scores, sums[alive]])
        first = np.lexsort([order[best], -scores])[:k]
        best, scores = best[first], scores[first]
        if len(best) == k:
            least = max(1, int(scores[-1]))
    return best, scores


def search(built: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of an :func:`index` for every row of ``items`` (``item_id, text``).

    Returns ``item_id, rank, doc_id, score`` for scores above 0, equal scores
    by ascending ``doc_id`` (missing ids last).  Repeated rows of ``items``
    count once; different texts under one id are each ranked on their own.
    An item without a term that occurs has no rows, an empty index gives none.
    ``built`` is read several times and should be a written table.
    """
    facts = built.where("term is null").agg(
        F.sum(F.size(F.filter("lengths", lambda n: n > 0))).alias("documents"),
        F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, n: a + n)).alias("terms")).first()
    documents, total = facts["documents"] or 0, facts["terms"] or 0
    asked = items.select("item_id", F.xxhash64("text").alias("text_hash"), terms("text").alias("terms")).distinct()
    groups = max(1, -(-asked.count() // ITEMS))
    # Both small tables are written, so that Spark knows their size and leaves the postings where they are if it can.
    uses = written(
        asked.select(F.struct("item_id", "text_hash").alias("item"), F.explode("terms").alias("term"))
        .groupBy(F.pmod(F.xxhash64("item"), F.lit(groups)).cast("int").alias("group"), "term", "item")
        .agg(F.count(F.lit(1)).alias("times"))
        .groupBy("group", "term").agg(F.collect_list(F.struct("item.*", "times")).alias("uses")), "query-terms")
    everywhere = (built.join(uses.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("df").alias("df"))
                  .select("term", F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("df") + 1))).alias("weight")))
    postings = built.drop("ids", "lengths").join(written(uses.join(everywhere, "term"), "weighted-terms"), "term")
    heads = built.where("term is null").select("shard", "ids", "lengths", F.explode(
        F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        head = next(r for r in rows if r["term"] is None)
        norms = norm(head["lengths"], documents, total)
        order = np.argsort(np.argsort([(1 << 63) - 1 if i is None else i for i in head["ids"]], kind="stable"))
        wanted = defaultdict(list)
        for row in rows:
            if row["term"] is not None:
                row["last"] = np.array(row["last"])
                bounds = row["weight"] * share(row["most"], norm(row["shortest"], documents, total))
                postings = _Postings(row["weight"], row, norms, bounds)
                for use in row["uses"]:
                    wanted[use["item_id"], use["text_hash"]].append((use["times"], postings))
        out = [(*item, head["ids"][doc], score) for item, lists in wanted.items()
               for doc, score in zip(*(x.tolist() for x in best_of_shard(lists, len(norms), k, order)))]
        return pa.table([pa.array(c, pa.int64()) for c in zip(*out)] if out else [pa.array([], pa.int64())] * 4,
                        names=["item_id", "text_hash", "doc_id", "score"])

    found = (postings.unionByName(heads, allowMissingColumns=True).groupBy("group", "shard")
             .applyInArrow(run, "item_id bigint, text_hash bigint, doc_id bigint, score bigint"))
    order = Window.partitionBy("item_id", "text_hash").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def ranked(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """:func:`search` over all ``documents``, whose index is written to the shared folder first."""
    return search(written(index(documents), "search-index"), items, k)
