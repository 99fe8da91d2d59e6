"""Scoring texts for toxicity with a small convolutional network, trained on all partitions of the labelled texts.

Words are hashed to embeddings.  Filters over one, two and three
neighbouring words slide over the whole text, the strongest answer of each
filter is kept, and a logistic layer weighs them.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from copy import deepcopy
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.llm.language_id import LanguageMeans, LanguageModel
from hoopline.llm.texts import per_text
from hoopline.session import written

BUCKETS = 1 << 16
DIMS = 8
WIDTHS = (1, 2, 3)
FILTERS = 12
REJECT = 0.7
STEM = 5
# Texts are held out by cells of their hashes, whose number does not grow with the table.
CELLS = 1 << 14
TEXTS_PER_TASK = 2000
# ASCII characters that are neither letters nor digits become blanks.
BLANKED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def word_buckets(text: str | None) -> np.ndarray:
    """Three embedding rows per word: two from a hash of the word, one from its first letters.

    With more than one row per word, a rare word that shares one row with
    another is still told from it.  A text without words has one empty word.
    """
    words = (text or "").lower().encode("utf-8", "replace").translate(BLANKED).split() or [b""]
    whole = np.fromiter(map(crc32, words), np.uint32, len(words)).astype(np.int64)
    stem = np.fromiter(map(crc32, [w[:STEM] for w in words]), np.uint32, len(words)).astype(np.int64)
    return np.stack([whole % BUCKETS, BUCKETS + (whole >> 16), 2 * BUCKETS + stem % BUCKETS], axis=1).astype(np.int32)


def _sigmoid(x: float | np.ndarray) -> float | np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class Network:
    """Embeddings, filters by width (width, dims, filters), and the weights and bias of the last layer."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float

    def pooled(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The strongest answer of each filter, where it is, and the embedded words (padded by two)."""
        words = np.zeros((len(buckets) + max(WIDTHS) - 1, DIMS), np.float32)
        words[:len(buckets)] = sum(self.embeddings[column] for column in buckets.T)
        best, at = [], []
        for width, kernel in zip(WIDTHS, self.filters):
            answers = sum(words[i:i + len(buckets)] @ kernel[i] for i in range(width))
            where = answers.argmax(axis=0)
            at.append(where)
            best.append(answers[where, np.arange(FILTERS)])
        return np.concatenate(best), np.concatenate(at), words

    def logit(self, buckets: np.ndarray) -> float:
        """The log odds of label 1, in stretches of the text so that memory stays small."""
        best, longest = np.full(FILTERS * len(WIDTHS), -np.inf, np.float32), max(WIDTHS)
        every = np.concatenate([kernel[i] for kernel in self.filters for i in range(len(kernel))], axis=1)
        for low in range(0, len(buckets), 1 << 16):
            part = buckets[low:low + (1 << 16) + longest - 1]
            words = np.zeros((len(part) + longest - 1, DIMS), np.float32)
            words[:len(part)] = sum(self.embeddings[column] for column in part.T)
            answers = every.T @ words.T  # a row for each filter and place in it
            starts = len(part) if low + len(part) == len(buckets) else 1 << 16
            row = 0
            for n, width in enumerate(WIDTHS):
                total = answers[row:row + FILTERS, :starts]
                for i in range(1, width):
                    total = total + answers[row + i * FILTERS:row + (i + 1) * FILTERS, i:i + starts]
                best[n * FILTERS:(n + 1) * FILTERS] = np.maximum(best[n * FILTERS:(n + 1) * FILTERS], total.max(axis=1))
                row += width * FILTERS
        return float(np.maximum(best, 0) @ self.weights + self.bias)


def first_embeddings(counts: np.ndarray, texts: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Small random embeddings whose first entry says how strongly a word goes with label 1.

    ``counts`` has the texts of each label with each embedding row, ``texts`` all texts of each label.
    """
    totals = texts[:, None] + 2.0
    rates = (counts + 0.5 * totals / totals.sum()) / totals
    embeddings = rng.normal(0, 0.02, (3 * BUCKETS, DIMS))
    # Words of few documents say little, whatever the rates are.
    embeddings[:, 0] = np.log(rates[1] / rates[0]) * np.minimum(1, counts.sum(axis=0) / 4) / 3
    return embeddings.astype(np.float32)


@dataclass
class Training:
    """A network on its way, with the squared slopes so far of its embeddings, filters, weights and bias."""

    network: Network
    seen: list[np.ndarray]

    @classmethod
    def begin(cls, embeddings: np.ndarray, rng: np.random.Generator) -> Training:
        net = Network(embeddings, [rng.normal(0, 0.2, (w, DIMS, FILTERS)).astype(np.float32) for w in WIDTHS],
                      np.full(FILTERS * len(WIDTHS), 0.3, np.float32), -2.0)
        for kernel in net.filters:
            kernel[0, 0] = np.abs(kernel[0, 0]) + 0.5
        return cls(net, [np.full_like(x, 1e-3) for x in (embeddings[:, :1], *net.filters, net.weights, np.zeros(1))])

    def arrays(self) -> list[np.ndarray]:
        """All that training changes; the first two have a row per embedding."""
        net = self.network
        return [net.embeddings, *self.seen, *net.filters, net.weights, np.array([net.bias])]

    def moved(self, steps: list[np.ndarray]) -> Training:
        """The training after a step in each of :meth:`arrays`."""
        new = [(x + step).astype(x.dtype) for x, step in zip(self.arrays(), steps)]
        seen, filters = new[1:1 + len(self.seen)], new[1 + len(self.seen):-2]
        return Training(Network(new[0], filters, new[-2], float(new[-1][0])), seen)

    def learn(self, texts: list[np.ndarray], labels: np.ndarray, share: float, rate: float = 0.03) -> None:
        """One pass of AdaGrad over single texts; ``share`` have label 1, which is weighted up to half of the total."""
        net, seen = self.network, self.seen
        for text, label in zip(texts, labels):
            best, at, words = net.pooled(text)
            active = np.maximum(best, 0)
            error = float(_sigmoid(active @ net.weights + net.bias) - label)
            if abs(error) < 1e-3:
                continue
            error *= 0.5 / max(share if label else 1 - share, 1e-6)
            back = error * net.weights * (best > 0)
            slope = error * active
            seen[-2] += slope ** 2
            net.weights -= rate * slope / np.sqrt(seen[-2])
            seen[-1] += error ** 2
            net.bias -= rate * error / float(np.sqrt(seen[-1][0]))
            for n, (width, kernel) in enumerate(zip(WIDTHS, net.filters)):
                own = slice(n * FILTERS, (n + 1) * FILTERS)
                for j in range(width):
                    places = at[own] + j
                    slope = words[places].T * back[own]
                    towards = (kernel[j] * back[own]).T
                    seen[1 + n][j] += slope ** 2
                    kernel[j] -= rate * slope / np.sqrt(seen[1 + n][j])
                    real = places < len(text)
                    for rows in text[places[real]].T:
                        np.add.at(seen[0], rows, (towards[real] ** 2).mean(axis=1, keepdims=True))
                        np.subtract.at(net.embeddings, rows, rate * towards[real] / np.sqrt(seen[0][rows]))


@dataclass(frozen=True)
class ToxicityModel:
    """A network, and per language the logit from which on a text is rejected."""

    network: Network
    languages: LanguageModel
    cuts: dict[str, float]
    default_cut: float

    def score(self, text: str | None) -> tuple[float]:
        """0 to 1; REJECT lies where the cut of the text's language does."""
        cut = self.cuts.get(self.languages.predict(text)[0], self.default_cut) if len(self.cuts) > 1 else self.default_cut
        return (float(_sigmoid(self.network.logit(word_buckets(text)) - cut + np.log(REJECT / (1 - REJECT)))),)


def best_cut(logits: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the widest gap among the cuts with the fewest errors, from the texts of each label at each logit."""
    order = np.argsort(logits)
    logits, clean, toxic = logits[order], clean[order], toxic[order]
    errors = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum(clean[::-1])[::-1], [0]])
    edges = np.concatenate([[logits[0] - 2], logits, [logits[-1] + 2]])
    gaps = np.where(errors == errors.min(), np.diff(edges), -1)
    at = int(gaps.argmax())
    return float((edges[at] + edges[at + 1]) / 2)


def labelled_sample(documents: DataFrame, labels: DataFrame, max_rows: int | None = None) -> DataFrame:
    """The different labelled texts, or about ``max_rows`` of them, half with label 1 if there are so many.

    Texts are chosen by their hash.  For a sample only hashes are joined and
    counted, so no text moves that is not in it.  Returns ``hash, toxic, text, lang``.
    """
    texts = documents.select("doc_id", "text", "lang", F.xxhash64("text").alias("hash"))
    chosen = (texts.select("doc_id", "hash").join(labels.where("toxic in (0, 1)").select("doc_id", "toxic"), "doc_id")
              .groupBy("hash", F.col("toxic").cast("int").alias("toxic")).agg(F.min("doc_id").alias("doc_id")))
    if max_rows is not None:
        counts = {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()}
        place = F.col("hash") / F.lit(2.0 ** 64) + 0.5  # evenly spread from 0 to 1
        chosen = F.broadcast(chosen.where(place <= F.when(F.col("toxic") == 1, max_rows / 2 / counts.get(1, 1))
                                          .otherwise(max_rows / 2 / counts.get(0, 1))))
    return texts.join(chosen, ["doc_id", "hash"]).dropDuplicates(["doc_id", "hash", "toxic"]).drop("doc_id")


def held_out(labels: np.ndarray, share: int = 5) -> np.ndarray:
    """Marks one in ``share`` of the entries of each label, the first of each among them."""
    place = np.empty(len(labels), np.int64)
    for label in np.unique(labels):
        place[labels == label] = np.arange(np.count_nonzero(labels == label))
    return place % share == 0


def summed(rows: DataFrame, work: Callable[[Iterator[pd.DataFrame]], list[np.ndarray]]) -> list[np.ndarray]:
    """Adds up the arrays that ``work`` makes of each partition."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"arrays": [pickle.dumps(work(batches))]})

    made = rows.mapInPandas(run, "arrays binary").rdd.map(lambda r: pickle.loads(r["arrays"]))
    return made.treeReduce(lambda a, b: [x + y for x, y in zip(a, b)])


def word_statistics(rows: DataFrame, held: np.ndarray, names: list[str]) -> tuple[np.ndarray, LanguageModel]:
    """In how many texts of each label each embedding row occurs, and a model of the languages ``names``."""
    def work(batches: Iterator[pd.DataFrame]) -> list[np.ndarray]:
        counts, means = np.zeros((2, 3 * BUCKETS), np.int64), LanguageMeans(names)
        for batch in batches:
            for text, lang, toxic, cell in zip(batch["text"], batch["lang"], batch["toxic"], batch["cell"]):
                if not held[toxic, cell]:
                    counts[toxic][np.unique(word_buckets(text))] += 1
                means.add(text, lang)
        return [counts, *means.arrays()]

    counts, *means = summed(rows, work)
    return counts, LanguageMeans.model(names, *means)


def train_on_all(rows: DataFrame, held: np.ndarray, share: float, start: Training) -> Training:
    """One pass over all texts that are not held out.

    Every partition goes on from ``start``, and their steps are averaged: those
    of an embedding over the partitions that have changed it.
    """
    shared = rows.sparkSession.sparkContext.broadcast(start)

    def work(batches: Iterator[pd.DataFrame]) -> list[np.ndarray]:
        before, own = shared.value.arrays(), deepcopy(shared.value)
        for batch in batches:
            batch = batch[~held[batch["toxic"], batch["cell"]]]
            own.learn(map(word_buckets, batch["text"]), batch["toxic"], share)
        steps = [np.subtract(new, old, dtype=np.float64) for new, old in zip(own.arrays(), before)]
        return [steps[1].any(axis=1, keepdims=True).astype(np.int64), np.array([int(steps[-1].any())]), *steps]

    by_row, by_partition, *steps = summed(rows, work)
    return start.moved([step / np.maximum(1, by_row if i < 2 else by_partition) for i, step in enumerate(steps)])


def held_out_logits(rows: DataFrame, held: np.ndarray, network: Network) -> pd.DataFrame:
    """``lang, logit, clean, toxic``: how many held-out texts of each label have a logit, to a thousandth."""
    shared = rows.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[held[batch["toxic"], batch["cell"]]]
            logits = [round(shared.value.logit(word_buckets(t)), 3) for t in batch["text"]]
            yield pd.DataFrame({"lang": batch["lang"], "toxic": batch["toxic"], "logit": np.array(logits, float)})

    found = rows.mapInPandas(run, "lang string, toxic int, logit double").groupBy("lang", "logit").agg(
        F.count_if(F.col("toxic") == 0).alias("clean"), F.count_if(F.col("toxic") == 1).alias("toxic"))
    return found.toPandas()


def fit(documents: DataFrame, labels: DataFrame, start_rows: int = 2000, passes: int = 2, least_of_label: int = 5,
        seed: int = 7) -> ToxicityModel | None:
    """Learns from all texts of ``doc_id, text, lang`` that have a label in ``doc_id, toxic``.

    Words are counted and languages learnt over all of them.  The network takes
    its first steps on about ``start_rows`` texts, so that the partitions begin alike, and then
    makes ``passes`` over all texts.  A fifth of the texts of each label sets
    the cuts and is never trained on.  Languages with fewer than ``least_of_label`` such texts
    of either label use the cut of all languages.  None without two different texts of each label.
    """
    cell = F.pmod("hash", F.lit(CELLS)).cast("int").alias("cell")
    rows = written(labelled_sample(documents, labels), "labelled-texts").select("text", "lang", "toxic", cell)
    cells = rows.groupBy("toxic", "cell").count().orderBy("toxic", "cell").toPandas()
    if min(np.bincount(cells["toxic"], minlength=2)) < 2:
        return None
    held = np.zeros((2, CELLS), bool)
    held[cells["toxic"], cells["cell"]] = held_out(cells["toxic"].to_numpy())
    trained = cells[~held[cells["toxic"], cells["cell"]]]
    texts = np.bincount(trained["toxic"], trained["count"], minlength=2)
    share, rng = texts[1] / texts.sum(), np.random.default_rng(seed)
    rows = rows.coalesce(max(1, int(texts.sum()) // TEXTS_PER_TASK))

    names = sorted(r["lang"] for r in rows.select("lang").distinct().collect() if r["lang"])
    counts, languages = word_statistics(rows, held, names)
    training = Training.begin(first_embeddings(counts, texts, rng), rng)
    first = sorted((r["hash"], r["toxic"], r["text"]) for r in labelled_sample(documents, labels, start_rows).collect())
    first = [(word_buckets(text), toxic) for key, toxic, text in first if not held[toxic, key % CELLS]]
    for _ in range(2):
        order = rng.permutation(len(first))
        training.learn([first[i][0] for i in order], [first[i][1] for i in order], np.mean([toxic for _, toxic in first]))
    for _ in range(passes):
        training = train_on_all(rows, held, share, training)

    found = held_out_logits(rows, held, training.network)
    cuts = {lang: best_cut(*own[["logit", "clean", "toxic"]].to_numpy().T) for lang, own in found.groupby("lang")
            if lang and min(own["clean"].sum(), own["toxic"].sum()) >= least_of_label}
    return ToxicityModel(training.network, languages, cuts, best_cut(*found[["logit", "clean", "toxic"]].to_numpy().T))


def toxicity(model: ToxicityModel | None, text: str = "text") -> Column:
    """The score of a text column, 0 to 1, from REJECT on to be rejected.  Without a model it is 0."""
    if model is None:
        return F.lit(0.0)
    shared = SparkSession.active().sparkContext.broadcast(model)
    return per_text(lambda: shared.value.score, "score double")(text)["score"]
