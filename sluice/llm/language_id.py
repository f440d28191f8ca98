"""Language of a text: cosine to several clustered centroids per language.

Texts become TF-IDF vectors of hashed two- and three-letter sequences. The labelled sample of each
language is clustered, so that one language may have several kinds of text. A text takes the
language of the nearest centroid and is rejected when even that one is far away.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BINS = 1 << 13
CLUSTERS = 4
#: Labelled documents per language that a model is fitted on, at most.
SAMPLE_PER_LANGUAGE = 400
#: A text is rejected when its cosine is under this share of what the lower 1 % of the sample reach.
REJECT_SHARE = 0.5
#: Texts with fewer distinct letter sequences reach lower cosines; the bar falls with the root of their number.
FULL_GRAMS = 200

_LETTER = regex.compile(r"\p{L}")
#: Letter classes: 0 for anything between words, 1-26 for a-z, 27-58 for bytes of other scripts
#: (the fifth bit is dropped, which makes upper and lower case of accented Latin letters one class).
_CLASS = np.zeros(256, np.uint32)
_CLASS[ord("a") : ord("z") + 1] = _CLASS[ord("A") : ord("Z") + 1] = np.arange(1, 27)
_CLASS[128:] = 27 + (np.arange(128, 256) & 31)


def gram_frequencies(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bins that a text's letter sequences fall into, and the damped count of each."""
    c = _CLASS[data]
    c = c[np.append(True, (c[1:] > 0) | (c[:-1] > 0))] if len(c) else c
    c = np.concatenate([[0], c, [0]]).astype(np.uint32)
    two = c[:-1] * 64 + c[1:]
    three = two[:-1] * 64 + c[2:] + 4096
    grams = np.concatenate([two[two > 0], three[three > 4096]])
    counts = np.bincount((grams * np.uint32(2654435761)) >> np.uint32(19), minlength=BINS)
    bins = np.flatnonzero(counts)
    return bins, np.log1p(counts[bins]).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """``centroids`` holds unit vectors, one row each, of the language in ``languages``."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    floor: float

    def nearest(self, data: np.ndarray) -> tuple[str, float, bool]:
        """The nearest language, its cosine and whether even that is too far away."""
        bins, tf = gram_frequencies(data)
        x = tf * self.idf[bins]
        size = float(np.sqrt(x @ x))
        if not size or not self.languages:
            return UNKNOWN, 0.0, True
        near = self.centroids[:, bins] @ x / size
        k = int(near.argmax())
        bar = self.floor * min(1.0, (len(bins) / FULL_GRAMS) ** 0.5)
        return self.languages[k], min(1.0, max(0.0, float(near[k]))), bool(near[k] < bar)


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, clusters: int = CLUSTERS) -> LanguageModel:
    """A model of the languages in ``labelled`` (``doc_id``, ``text``, ``lang``).

    It is fitted on at most ``per_language`` documents of each language, those with the smallest
    hashes of ``doc_id``. Rows without a language or a letter don't count.
    """
    known = labelled.filter("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return LanguageModel([], np.zeros((0, BINS), np.float32), np.ones(BINS, np.float32), 0.0)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    near = F.lit(False)
    for lang, n in counts.items():
        near = near | ((F.col("lang") == lang) & (place <= 2 * per_language / n + 50 / n))
    rows = sorted((r["place"], r["doc_id"], r["lang"], r["text"]) for r in known.filter(near).withColumn("place", place).toLocalIterator())
    vectors, langs, taken = [], [], dict.fromkeys(counts, 0)
    for _, _, lang, text in rows:
        if taken[lang] < per_language and _LETTER.search(text):
            taken[lang] += 1
            bins, tf = gram_frequencies(np.frombuffer(text.encode(), np.uint8))
            vectors.append((bins, tf))
            langs.append(lang)
    x = np.zeros((len(vectors), BINS), np.float32)
    for row, (bins, tf) in zip(x, vectors, strict=True):
        row[bins] = tf
    idf = (np.log((1 + len(x)) / (1 + (x > 0).sum(0))) + 0.1).astype(np.float32)
    x *= idf
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
    own = np.array(langs)
    names, centroids = [], []
    for lang in sorted(set(langs)):
        for c in _cluster(x[own == lang], clusters):
            names.append(lang)
            centroids.append(c)
    if not names:
        return LanguageModel([], np.zeros((0, BINS), np.float32), idf, 0.0)
    c = np.array(centroids, np.float32)
    return LanguageModel(names, c, idf, float(REJECT_SHARE * np.quantile((x @ c.T).max(1), 0.01)))


def _cluster(x: np.ndarray, k: int, rounds: int = 12) -> list[np.ndarray]:
    """Unit centroids of the unit rows of ``x`` by spherical k-means, started far apart."""
    centres = [x.mean(0)]
    while len(centres) < min(k, len(x)):
        centres.append(x[int((x @ np.array(centres).T).max(1).argmin())])
    c = np.array(centres)
    for _ in range(rounds):
        c /= np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-9)
        own = (x @ c.T).argmax(1)
        c = np.array([x[own == i].mean(0) if (own == i).any() else c[i] for i in range(len(c))])
    return list(c / np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-9))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (cosine, 0 to 1) and ``lang_rejected``.

    Only ``text`` is looked at. A text that is null or has no letter is ``und`` with score 0 and
    rejected; so is every text when the model knows no language. Other columns stay as they are,
    but columns of the three new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # languages x clusters x BINS floats

    @F.pandas_udf("struct<lang_pred string, score double, lang_rejected boolean>")
    def predict(texts):
        import pandas as pd

        return pd.DataFrame(_predictions(texts, shared.value), columns=["lang_pred", "score", "lang_rejected"])

    out = docs.drop("lang_pred", "score", "lang_rejected")
    name = "_language" + "_" * max((len(c) for c in out.columns), default=0)
    return out.withColumn(name, predict(F.col("text").cast("string"))).select("*", f"{name}.*").drop(name)


def _predictions(texts, model: LanguageModel) -> list[tuple[str, float, bool]]:
    out = []
    for text in texts:
        if text is None or not _LETTER.search(text):
            out.append((UNKNOWN, 0.0, True))
            continue
        out.append(model.nearest(np.frombuffer(text.encode(), np.uint8)))
    return out
