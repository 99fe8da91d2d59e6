"""A word-pair language model with Katz backoff, counted and evaluated on the cluster.

Texts are kept as chunks of many tokens, each a row with packed
arrays.  Chunks send their distinct words to buckets of words, which count
them over the corpus and answer with numbers and counts.  Then every token is
sent, with the word before it, to the bucket of that history.  These buckets
are the model's table: each holds whole histories, so it can discount their
counts by Good-Turing, work out backoff weights that make the probabilities
of every history sum to 1, and score the tokens it was sent.  Histories too
frequent for one bucket are split by the following word, and their sums are
added up before the weights are worked out.  A pair that a chunk repeats many
times is sent once, with its count; its probability is sent back to the chunk.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.session import materialize

CHUNK_TOKENS = 700_000
SPLIT_TOKENS = 100_000  # a history that occurs more often is split
REPEATED = 32  # a pair that occurs as often in a chunk is sent once
CUTOFF = 5  # higher counts are not discounted
END = b""  # no word is empty
START = -1
GATHERED = 2_000_000  # texts whose sums a task holds at a time
FINE = 1e8  # sums of logarithms travel as whole multiples of 1 / FINE


def pack(values: np.ndarray) -> bytes:
    """An array of integers, compressed byte by byte."""
    planes = np.ascontiguousarray(values.astype("<i8")).view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    """The integers of ``pack``."""
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def pack_rising(values: np.ndarray) -> bytes:
    """An array that mostly rises in small steps, packed as its steps."""
    return pack(np.diff(values, prepend=0))


def tokens(text: str | None) -> list[bytes]:
    """The words between white space, A-Z in lower case, and one end."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def discounts(of_counts: np.ndarray) -> np.ndarray:
    """Good-Turing factors for the counts 0 to CUTOFF, from the number of types with each count (to CUTOFF + 1).

    Where too few types make a factor useless, half a count is taken off.
    """
    counts, n = np.arange(1, CUTOFF + 1), of_counts.astype(float)
    factors = 1 - 0.5 / counts
    if (n[1:CUTOFF + 2] > 0).all():
        above = (CUTOFF + 1) * n[CUTOFF + 1] / n[1]
        turing = ((counts + 1) * n[2:] / n[1:-1] / counts - above) / (1 - above) if above < 1 else factors
        factors = np.where((turing > 0) & (turing < 1), turing, factors)
    return np.concatenate([[0.0], factors])


def _discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * np.where(counts <= CUTOFF, factors[np.minimum(counts, CUTOFF)], 1.0)


def _chunks(chunk_tokens: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, made = TaskContext.get().partitionId(), 0

        def empty() -> tuple:
            index: defaultdict[bytes, int] = defaultdict()
            index.default_factory = index.__len__
            return index, array("q"), [], [], []

        def row(index, codes, ids, held, lengths) -> pd.DataFrame:
            words = np.array([xxhash.xxh64_intdigest(w) for w in index], np.uint64).view(np.int64)
            coded = np.frombuffer(codes, np.int64)
            learnt = np.bincount(coded[np.repeat(~np.array(held), lengths)], minlength=len(words))
            return pd.DataFrame({"chunk": [f"{part}-{made}"], "doc_ids": [ids], "held": [held], "lengths": [lengths],
                                 "codes": [pack(coded)], "words": [pack(words)], "learnt": [pack(learnt)]})

        index, codes, ids, held, lengths = empty()
        for batch in batches:
            for doc_id, text, out in zip(batch["doc_id"], batch["text"], batch["held_out"]):
                found = tokens(text)
                codes.extend(map(index.__getitem__, found))
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                held.append(bool(out))
                lengths.append(len(found))
                if len(codes) >= chunk_tokens:
                    yield row(index, codes, ids, held, lengths)
                    made += 1
                    index, codes, ids, held, lengths = empty()
        if ids:
            yield row(index, codes, ids, held, lengths)
    return cut


def _dealt_words(buckets: int):
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk, packed, counts in zip(batch["chunk"], batch["words"], batch["learnt"]):
                words, counts = unpack(packed), unpack(counts)
                to = words.view(np.uint64) % np.uint64(buckets)
                order = np.argsort(to, kind="stable")
                cuts = np.searchsorted(to[order], np.arange(buckets + 1))
                rows = [(chunk, b, pack_rising(order[i:j]), pack(words[order[i:j]]), pack(counts[order[i:j]]))
                        for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if j > i]
                yield pd.DataFrame(rows, columns=["chunk", "bucket", "places", "words", "learnt"])
    return deal


def _counted_words(buckets: int):
    def count(group: pd.DataFrame) -> pd.DataFrame:
        words = [unpack(w) for w in group["words"]]
        known, inverse = np.unique(np.concatenate(words), return_inverse=True)
        counts = np.bincount(inverse, np.concatenate([unpack(c) for c in group["learnt"]])).astype(np.int64)
        cuts = np.cumsum([len(w) for w in words])[:-1]
        # Frequent words get small numbers, so that counts fall as numbers rise and both pack well.
        rank = np.empty_like(known)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(known))
        numbers = rank[inverse] * buckets + int(group["bucket"].iloc[0])
        types = np.bincount(np.minimum(counts, CUTOFF + 2), minlength=CUTOFF + 3)
        seen, kept = counts[counts > CUTOFF].sum(), counts.sum()
        first = [[int(x) for x in (*types, seen, kept)]] + [None] * (len(words) - 1)
        return pd.DataFrame({"chunk": group["chunk"], "places": group["places"], "totals": first,
                             "numbers": [pack(x) for x in np.split(numbers, cuts)],
                             "counts": [pack(x) for x in np.split(counts[inverse], cuts)]})
    return count


# What a bucket gets of a chunk.  ``count`` has an entry per different word, in the order of their numbers.  ``doc`` is
# twice the text's place in the chunk, plus 1 if it is held out; for a repeated pair it is -1 less the number of times to
# learn from.  One bucket also gets, for the way back, what single words say about the chunk's texts and where its
# repeated pairs stand.
SENT = ["history", "word", "count", "doc", "split", "single"]


def _dealt_tokens(buckets: int, split_tokens: int, repeated: int):
    """Sends each token, with its history, to a bucket; ``sent`` is packed by column."""
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                codes = unpack(r.codes)
                numbers, counts = np.zeros((2, codes.max() + 1), np.int64)
                for a in r.answers:
                    own = np.cumsum(unpack(a["places"]))
                    numbers[own], counts[own] = unpack(a["numbers"]), unpack(a["counts"])
                lengths = np.asarray(r.lengths)
                word, count = numbers[codes], counts[codes]
                first = np.cumsum(lengths) - lengths
                history, often = np.roll(word, 1), np.roll(count, 1)
                # The start of a text is as frequent as its end.
                history[first], often[first] = START, count[first + lengths - 1]
                doc = np.repeat(np.arange(len(lengths)) * 2 + np.asarray(r.held), lengths)
                parts = np.where(history == START, 16, 1) + often // split_tokens
                to = (history * 0x9E3779B1 + word % parts * 0x85EBCA6B >> 7) % buckets
                order = np.lexsort((word, history, to))
                h, w, doc = history[order], word[order], doc[order]
                new = np.append(True, (h[1:] != h[:-1]) | (w[1:] != w[:-1]))
                pair = np.cumsum(new) - 1
                many = (np.bincount(pair) >= repeated)[pair]
                # Where repeated pairs stand: their number in this order and the text, and how often.
                stands, times = np.unique((np.cumsum(new & many)[many] - 1) * len(lengths) + doc[many] // 2, return_counts=True)
                doc = np.where(many, -1 - np.bincount(pair, doc % 2 == 0).astype(np.int64)[pair], doc)
                sent = ~many | new
                order, doc = order[sent], doc[sent]
                cuts = np.searchsorted(to[order], np.arange(buckets + 1))
                rows = []
                for b, (i, j) in enumerate(zip(cuts, cuts[1:])):
                    if j > i:
                        own = order[i:j]
                        different = own[np.unique(word[own], return_index=True)[1]]
                        rows.append((r.chunk, b, pack_rising(history[own]), pack_rising(word[own]), pack_rising(count[different]),
                                     pack(doc[i:j]), pack(parts[own] > 1), None))
                known = np.add.reduceat(count > 0, first, dtype=np.int64)
                single = np.add.reduceat(np.log10(count + 1), first)
                back = xxhash.xxh64_intdigest(r.chunk) % len(rows)
                rows[back] = (*rows[back][:-1], pack(np.concatenate([
                    known, np.rint(single * FINE).astype(np.int64), np.diff(stands, prepend=0), times])))
                yield pd.DataFrame(rows, columns=["chunk", "bucket", *SENT])
    return deal


def _pairs(rows: pd.DataFrame) -> tuple[np.ndarray, ...]:
    """For what was sent to a bucket: their pair; for its pairs: history, count, the word's count and if the history is split."""
    words = [np.cumsum(unpack(x)) for x in rows["word"]]
    known, at = np.unique(np.concatenate([np.unique(w) for w in words]), return_index=True)
    count = np.concatenate([np.cumsum(unpack(x)) for x in rows["count"]])[at]
    word, history = np.concatenate(words), np.concatenate([np.cumsum(unpack(x)) for x in rows["history"]])
    doc, split = (np.concatenate([unpack(x) for x in rows[c]]) for c in ("doc", "split"))
    del words
    order = np.lexsort((word, history))
    h, w = history[order], word[order]
    new = np.append(True, (h[1:] != h[:-1]) | (w[1:] != w[:-1]))
    del h, w
    pair = np.empty(len(order), np.int64)
    pair[order] = np.cumsum(new) - 1
    heads = order[new]
    learnt = np.where(doc < 0, -1 - doc, doc % 2 == 0)
    own = count[np.searchsorted(known, word[heads])]
    return pair, doc, history[heads], np.bincount(pair, learnt).astype(np.int64), own, split[heads] > 0


def _sums(pairs: np.ndarray, counts: np.ndarray, unigram: np.ndarray) -> np.ndarray:
    """By history number: pairs with each count up to CUTOFF, tokens beyond, all tokens, and the words' own probability."""
    size = pairs[-1] + 1 if len(pairs) else 0
    seen = counts > 0
    return np.stack([*(np.bincount(pairs, counts == i, size) for i in range(1, CUTOFF + 1)),
                     np.bincount(pairs, counts * (counts > CUTOFF), size), np.bincount(pairs, counts, size),
                     np.bincount(pairs, unigram * seen, size)], axis=1)


class _Unigrams:
    """The discounted probabilities of single words; what is left over belongs to all unknown words together."""

    def __init__(self, types: np.ndarray, beyond: int, total: int):
        self.factors = discounts(types)
        mass = (self.factors * np.arange(CUTOFF + 1) * types[:CUTOFF + 1]).sum() + beyond
        self.total = total + (mass >= total)
        self.unknown = 1 - mass / self.total

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, _discounted(counts, self.factors) / self.total, self.unknown)


def score(documents: DataFrame, held_out: Column, chunk_tokens: int = CHUNK_TOKENS,
          split_tokens: int = SPLIT_TOKENS, repeated: int = REPEATED) -> DataFrame:
    """Scores every whole text with a model learnt from those that are not held out.

    Returns a row per row of ``documents`` (``doc_id, text``): ``doc_id,
    held_out, n_tokens, n_known`` (tokens that the model knows),
    ``train_tokens``, ``base_score`` (single words with one added to each
    count) and ``score`` (the model), both log10.  A missing text is an empty
    one, which is one token: its end.  Without texts to learn from every
    token is unknown.  ``chunk_tokens`` bounds what one row holds beyond a
    single text, ``split_tokens`` is how often a history may occur unsplit,
    and pairs that a chunk has ``repeated`` times or more are sent once.
    """
    chunks = materialize(documents.select("doc_id", "text", held_out.alias("held_out")).mapInPandas(
        _chunks(chunk_tokens), "chunk string, doc_ids array<bigint>, held array<boolean>, lengths array<int>, "
                 "codes binary, words binary, learnt binary"))
    buckets = max(8, chunks.count())
    answers = materialize(
        chunks.select("chunk", "words", "learnt")
        .mapInPandas(_dealt_words(buckets), "chunk string, bucket int, places binary, words binary, learnt binary")
        .groupBy("bucket").applyInPandas(_counted_words(buckets), "chunk string, places binary, totals array<bigint>, "
                                                                  "numbers binary, counts binary"))
    totals = np.array(answers.where("totals is not null").agg(
        *[F.coalesce(F.sum(F.col("totals")[i]), F.lit(0)) for i in range(CUTOFF + 5)]).first(), np.int64)
    types, beyond, total = totals[:CUTOFF + 2], int(totals[-2]), int(totals[-1])
    distinct = int(totals[1:CUTOFF + 3].sum())
    unigrams = _Unigrams(types, beyond, total)

    answered = chunks.drop("doc_ids", "words", "learnt").join(answers.groupBy("chunk").agg(F.collect_list(F.struct("places", "numbers", "counts")).alias("answers")), "chunk")
    packed = ", ".join(f"{c} binary" for c in SENT)
    sent = answered.select("chunk", "held", "lengths", "codes", "answers").mapInPandas(
        _dealt_tokens(buckets, split_tokens, repeated), f"chunk string, bucket int, {packed}")
    table = (sent.groupBy("bucket").agg(F.collect_list(F.struct("chunk", *SENT)).alias("sent"))
             .persist(StorageLevel.MEMORY_AND_DISK))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in batch["sent"]:
                _, _, history, counts, own, split = _pairs(pd.DataFrame(list(rows)))
                found = np.bincount(np.minimum(counts, CUTOFF + 2), minlength=CUTOFF + 3)[:CUTOFF + 2]
                yield pd.DataFrame({"history": [None], "sums": [[float(x) for x in found]]})
                names, number = np.unique(history[split], return_inverse=True)
                if len(names):
                    yield pd.DataFrame({"history": names, "sums": _sums(number, counts[split], unigrams(own[split])).tolist()})

    facts = (table.mapInPandas(counted, "history bigint, sums array<double>")
             .select("history", F.posexplode("sums").alias("i", "x")).groupBy("history", "i").agg(F.sum("x").alias("x"))
             .groupBy("history").agg(F.array_sort(F.collect_list(F.struct("i", "x"))).alias("sums")).collect())
    by_history = {r["history"]: np.array([s["x"] for s in r["sums"]]) for r in facts}
    factors = discounts(by_history.pop(None, np.zeros(CUTOFF + 2)))
    split_names = np.array(sorted(by_history), np.int64)
    split_sums = np.array([by_history[h] for h in split_names.tolist()]).reshape(-1, CUTOFF + 3)

    def ready(sums: dict[str, np.ndarray]) -> pd.DataFrame:
        return pd.DataFrame({"chunk": list(sums), "sums": [pack(np.rint(x * FINE).astype(np.int64)) for x in sums.values()],
                             "single": [None] * len(sums), "bucket": [None] * len(sums), "repeated": [None] * len(sums)})

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gathered: dict[str, np.ndarray] = {}  # by chunk, what the task's buckets add to the score of each text
        for batch in batches:
            for bucket, rows in zip(batch["bucket"], batch["sent"]):
                rows, answers = pd.DataFrame(list(rows)), []
                pair, doc, history, counts, own, split = _pairs(rows)
                single = unigrams(own)
                names, number = np.unique(history, return_inverse=True)
                sums = _sums(number, counts, single)
                shared = np.isin(names, split_names)
                sums[shared] = split_sums[np.searchsorted(split_names, names[shared])]
                seen_mass = sums[:, :CUTOFF] @ (factors[1:] * np.arange(1, CUTOFF + 1)) + sums[:, CUTOFF]
                often = sums[:, CUTOFF + 1] + (seen_mass >= sums[:, CUTOFF + 1])  # leave something for unseen words
                backoff = (1 - seen_mass / often) / (1 - sums[:, CUTOFF + 2])
                found = np.log10(np.where(counts > 0, _discounted(counts, factors) / often[number], backoff[number] * single))
                cuts = np.cumsum([len(unpack(d)) for d in rows["doc"]])[:-1]
                for chunk, alone, docs, values in zip(rows["chunk"], rows["single"], np.split(doc, cuts),
                                                      np.split(found[pair], cuts)):
                    many = docs < 0
                    back = pack(np.rint(values[many] * FINE).astype(np.int64)) if many.any() else None
                    if back is not None or alone is not None:
                        answers.append((chunk, None, alone, bucket, back))
                    sums = np.bincount(docs[~many] // 2, values[~many])
                    if chunk in gathered:
                        few, many = sorted((gathered[chunk], sums), key=len)
                        many[:len(few)] += few
                        sums = many
                    gathered[chunk] = sums
                if answers:
                    yield pd.DataFrame(answers, columns=["chunk", "sums", "single", "bucket", "repeated"])
                if sum(map(len, gathered.values())) > GATHERED:
                    yield ready(gathered)
                    gathered = {}
        if gathered:
            yield ready(gathered)

    def finished(key: tuple, own: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
        lengths, scores = np.asarray(own["lengths"].iloc[0], np.int64), np.zeros(len(own["lengths"].iloc[0]))
        for sums in map(unpack, parts["sums"].dropna()):
            scores[:len(sums)] += sums / FINE
        known, single, rest = np.split(unpack(parts["single"].dropna().iloc[0]), [len(lengths), 2 * len(lengths)])
        if len(rest):
            steps, times = np.split(rest, 2)
            number, doc = np.divmod(np.cumsum(steps), len(lengths))
            values = np.concatenate([unpack(x) for x in parts.sort_values("bucket")["repeated"].dropna()])
            scores += np.bincount(doc, values[number] * times, len(lengths)) / FINE
        return pd.DataFrame({
            "doc_id": pd.array(own["doc_ids"].iloc[0], "Int64"), "held_out": own["held"].iloc[0], "n_tokens": lengths,
            "n_known": known, "train_tokens": total,
            "base_score": single / FINE - lengths * np.log10(total + distinct + 1), "score": scores})

    named = chunks.select("chunk", "doc_ids", "held", "lengths")
    return named.groupBy("chunk").cogroup(table.mapInPandas(
        scored, "chunk string, sums binary, single binary, bucket int, repeated binary")
        .groupBy("chunk")).applyInPandas(
        finished, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
                  "base_score double, score double")
