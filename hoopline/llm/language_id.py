"""Naming the language of texts by the nearest of several centroids per language."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopline.llm.texts import per_text

SLOTS = 1 << 13
UNKNOWN = "und"
MIX = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)


@cache
def _letters() -> np.ndarray:
    """Every code point that is a letter, and a blank in place of all others."""
    return np.fromiter((c if chr(c).isalpha() else 32 for c in range(0x110000)), np.uint32, 0x110000)


def gram_counts(text: str | None) -> np.ndarray | None:
    """How often each hashed sequence of one to three letters occurs; None for a text without letters.

    Everything between letters counts as one blank.
    """
    codes = _letters()[np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "replace"), np.uint32)]
    codes = codes[np.append((codes[1:] != 32) | (codes[:-1] != 32), True)]
    if len(codes) < 2:
        return None
    counts = np.zeros(SLOTS)
    mixed = np.zeros(len(codes), np.uint32)
    for size in range(3):
        mixed = mixed[:len(codes) - size] * MIX[1] + codes[size:] * MIX[0] + MIX[2]
        counts += np.bincount((mixed ^ mixed >> np.uint32(15)) * MIX[1] >> np.uint32(19), minlength=SLOTS)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def vector(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """The TF-IDF vector of length 1; roots of the counts keep repeated lines from ruling it."""
    return _unit(np.sqrt(counts) * idf)


def clusters(rows: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of unit vectors by cosine k-means, and the least usual cosine of the members of each.

    Starts from the mean and then always the vector furthest from the chosen ones.
    """
    chosen = [_unit(rows.mean(axis=0))]
    while len(chosen) < min(k, len(rows)):
        chosen.append(rows[np.argmin((rows @ np.array(chosen).T).max(axis=1))])
    centroids = np.array(chosen)
    for _ in range(rounds):
        nearest = (rows @ centroids.T).argmax(axis=1)
        centroids = np.array([_unit(rows[nearest == i].mean(axis=0)) if (nearest == i).any() else c
                              for i, c in enumerate(centroids)])
    cosines = rows @ centroids.T
    nearest = cosines.argmax(axis=1)
    limits = np.array([np.quantile(cosines[nearest == i, i], 0.01) if (nearest == i).any() else 1.0
                       for i in range(len(centroids))])
    return centroids, limits


@dataclass(frozen=True)
class LanguageModel:
    """Centroids with their languages, the cosines below which they reject a text, and the weights of grams."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    limits: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The nearest language, the cosine to its centroid, and whether that is too far off to trust."""
        counts = gram_counts(text)
        if counts is None or not self.languages:
            return UNKNOWN, 0.0, True
        cosines = self.centroids @ vector(counts, self.idf)
        best = int(cosines.argmax())
        return self.languages[best], float(min(1.0, max(0.0, cosines[best]))), bool(cosines[best] < self.limits[best])


def idf_of(documents_with: np.ndarray, total: int) -> np.ndarray:
    """Weights that fall with the number of documents that hold a gram."""
    return np.log((total + 1) / (documents_with + 1)) + 0.05


def fit_in_memory(texts: list[str], languages: list[str], k: int = 4) -> LanguageModel:
    """A model from a bounded number of texts."""
    counted = [(lang, c) for lang, t in zip(languages, texts) if lang and (c := gram_counts(t)) is not None]
    idf = idf_of(sum((c > 0 for _, c in counted), np.zeros(SLOTS)), len(counted))
    fitted = [(lang, *clusters(np.array([vector(c, idf) for l, c in counted if l == lang]), k))
              for lang in sorted({lang for lang, _ in counted})]
    return _model(idf, fitted)


class LanguageMeans:
    """Sums over any number of texts, taken in parts, that give a model with one centroid per language."""

    def __init__(self, names: list[str]):
        self.at = {name: i for i, name in enumerate(names)}
        self.sums, self.held, self.total = np.zeros((len(names), SLOTS)), np.zeros(SLOTS), np.zeros(1)

    def add(self, text: str | None, lang: str | None) -> None:
        """Adds a text, unless it has no letters or is in none of the languages."""
        if lang in self.at and (counts := gram_counts(text)) is not None:
            self.sums[self.at[lang]] += vector(counts, np.ones(SLOTS))
            self.held += counts > 0
            self.total += 1

    def arrays(self) -> list[np.ndarray]:
        """What is to be added up over all parts."""
        return [self.sums, self.held, self.total]

    @staticmethod
    def model(names: list[str], sums: np.ndarray, held: np.ndarray, total: np.ndarray) -> LanguageModel:
        """The model of the added sums.  It trusts every text."""
        idf = idf_of(held, int(total[0]))
        return LanguageModel(idf, names, _unit(sums * idf), np.zeros(len(names)))


def _model(idf: np.ndarray, fitted: list[tuple[str, np.ndarray, np.ndarray]]) -> LanguageModel:
    names = [lang for lang, centroids, _ in fitted for _ in centroids]
    return LanguageModel(idf, names, np.concatenate([c for _, c, _ in fitted]) if fitted else np.zeros((0, SLOTS)),
                         np.concatenate([x for _, _, x in fitted]) if fitted else np.zeros(0))


def _document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held, total = np.zeros(SLOTS, np.int64), 0
    for batch in batches:
        for text in batch["text"]:
            counts = gram_counts(text)
            if counts is not None:
                held += counts > 0
                total += 1
    yield pd.DataFrame({"slot": np.arange(SLOTS + 1), "n": np.append(held, total)})


def sampled(rows: DataFrame, per_language: int) -> DataFrame:
    """Up to ``per_language`` different texts of each language in ``text, lang``, those with the lowest hashes.

    Hashes are spread evenly, so counting the texts of a language tells below
    which hash the lowest ones lie; only the few below it are put in order.
    """
    hashed = rows.withColumn("hash", F.xxhash64("text"))
    by_hash = Window.partitionBy("lang").orderBy("hash")
    counts = hashed.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts"))
    place = F.col("hash") / F.lit(2.0 ** 64) + 0.5  # evenly spread from 0 to 1
    likely = hashed.select("lang", "hash").join(counts, "lang").where(place <= (1.5 * per_language + 100) / F.col("texts"))
    lowest = (likely.select("lang", "hash").distinct().withColumn("rank", F.row_number().over(by_hash))
              .where(F.col("rank") <= per_language).drop("rank"))
    return (hashed.join(F.broadcast(lowest), ["lang", "hash"], "left_semi").dropDuplicates(["lang", "hash"])
            .select("text", "lang"))


def fit(training: DataFrame, k: int = 4, per_language: int = 1000) -> LanguageModel:
    """Learns from ``text, lang``; rows without a language are left out.

    The weights of grams come from all rows, the ``k`` centroids of a
    language from up to ``per_language`` of its different texts, chosen by a hash.
    """
    rows = training.where("lang is not null").select("text", "lang")
    held = np.zeros(SLOTS + 1)
    for slot, n in (rows.mapInPandas(_document_frequencies, "slot int, n bigint")
                    .groupBy("slot").agg(F.sum("n")).collect()):
        held[slot] = n
    idf = idf_of(held[:-1], int(held[-1]))

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        rows = [vector(c, idf) for t in group["text"] if (c := gram_counts(t)) is not None]
        if not rows:
            return pd.DataFrame({"lang": [], "centroid": [], "least": []})
        found, limits = clusters(np.array(rows), k)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": [c.tobytes() for c in found], "least": limits})

    fitted = sampled(rows, per_language).groupBy("lang").applyInPandas(centroids, "lang string, centroid binary, least double").collect()
    return _model(idf, [(r["lang"], np.frombuffer(r["centroid"])[None], np.array([r["least"]]))
                        for r in sorted(fitted, key=lambda r: (r["lang"], bytes(r["centroid"])))])


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text of ``documents`` (``doc_id, text``).

    Returns ``doc_id, lang_pred, score, rejected``: the language of the
    nearest centroid, the cosine to it, and whether the text is further from
    it than nearly all texts it was made from.  Texts that are missing or
    without a letter, and all texts if the model knows no language, are
    ``und``, with score 0, and rejected.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    run: Callable = per_text(lambda: shared.value.predict, "lang_pred string, score double, rejected boolean")
    return documents.select("doc_id", run("text").alias("p")).select("doc_id", "p.*")
