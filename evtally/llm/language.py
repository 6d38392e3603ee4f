"""Language identification by the nearest of several centroids per language.

A text is a vector of character trigrams: ``log(1 + count) * idf``, scaled to
length 1.  Each language is represented by a few centroids, found by
spherical k-means over its labelled texts, so that differing kinds of text in
one language (prose, tables, shouting) each have one close by.  A text gets
the language of the centroid with the largest cosine.  Texts that are farther
from it than nearly all labelled texts of that language and of like length are
rejected.  That distance is measured on texts, and on beginnings of them of every
length, that the centroids compared with them were not fitted on.

Defined cases: a null text or one without a letter is ``und`` with score 0
and rejected.  Without labelled texts every text is ``und``.  Equal cosines go
to the language first in code-point order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evtally.llm.batches import small_batches
from evtally.llm.grams import gram_buckets, letter_codes

UNDETERMINED = "und"
BITS = 14
#: Lengths in characters of the beginnings that stand for short texts.
BEGINNINGS = (6, 12, 25, 50, 100, 200, 400, 800)


@dataclass
class LanguageModel:
    """Centroids (rows of length 1) with their languages, the weight of each
    trigram bucket, and the least accepted cosine for each centroid by binary
    logarithm of the number of distinct trigrams."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    floors: np.ndarray


def _sparse(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    counts = np.bincount(gram_buckets(letter_codes(text), 3, BITS), minlength=1 << BITS)
    seen = np.flatnonzero(counts)
    return seen, np.log1p(counts[seen])


def _scaled(rows: pd.DataFrame, idf: np.ndarray) -> np.ndarray:
    """The weighted vectors of sampled texts, each of length 1, as rows of a matrix."""
    x = np.zeros((len(rows), len(idf)), np.float32)
    for i, (at, value) in enumerate(zip(rows["at"], rows["value"], strict=True)):
        x[i, at] = value * idf[at]
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)
    return x


def _size_class(n_grams: int) -> int:
    return int(n_grams).bit_length()


def _clusters(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; starts from rows that are far from each other.

    Centres of less than 2% of the rows are left out: one odd or mislabelled
    text is no kind of its own."""
    centres = [x.mean(axis=0)]
    while len(centres) < min(k, len(x)):
        near = np.max(x @ np.array(centres).T, axis=1)
        centres.append(x[int(np.argmin(near))])
    c = np.array(centres)
    for _ in range(rounds):
        own = np.argmax(x @ c.T, axis=1)
        c = np.array([x[own == j].mean(axis=0) if (own == j).any() else c[j] for j in range(len(c))])
        c /= np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-12)
    size = np.bincount(np.argmax(x @ c.T, axis=1), minlength=len(c))
    return c[size >= min(0.02 * len(x), size.max())]


def _floors(cosines: np.ndarray, size_class: np.ndarray, quantile: float, least: int = 20) -> np.ndarray:
    """The cosine that all but a share of ``quantile`` reach, by size class.

    Classes with few texts take the next smaller one's, as longer texts are nearer.
    """
    floors = np.zeros(40)
    for b in range(40):
        like = cosines[np.abs(size_class - b) <= 1]
        floors[b] = np.quantile(like, quantile) if len(like) >= least else floors[max(0, b - 1)]
    return floors


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    key: str = "doc_id",
    per_language: int = 300,
    centroids: int = 4,
    rejected: float = 0.01,
) -> LanguageModel:
    """Learn the centroids from rows with text and language.

    The fit uses a sample of about ``per_language`` texts of each language,
    chosen by a hash of ``key``; nothing else of the corpus reaches the
    driver.  About a share of ``rejected`` of the texts in a learned language are
    taken for another one.
    """
    small_batches(docs.sparkSession)
    labelled = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(
        F.col(key).alias("key"), F.col(language).cast("string").alias("language"), F.col(text).alias("text")
    )
    counts = {r["language"]: r["n"] for r in labelled.groupBy("language").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return LanguageModel([], np.zeros((0, 1 << BITS), np.float32), np.ones(1 << BITS, np.float32), np.zeros((0, 40)))
    place = F.pmod(F.xxhash64(F.lit("language sample"), "key"), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*[F.lit(v) for name, n in counts.items() for v in (name, min(1.0, per_language / n))])

    def vectors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for k, name, value in zip(frame["key"], frame["language"], frame["text"], strict=True):
                rows += [(k, name, n, *_sparse(value[:n] if n else value)) for n in (0, *BEGINNINGS) if n < len(value)]
            yield pd.DataFrame(rows, columns=["key", "language", "cut", "at", "value"])

    key_type = labelled.schema["key"].dataType.simpleString()
    sampled = labelled.where(place < share[F.col("language")])
    rows = sampled.mapInPandas(vectors, f"key {key_type}, language string, cut int, at array<int>, value array<float>").toPandas()
    rows = rows[rows["at"].map(len) > 0].sort_values(["language", "key", "cut"], kind="stable")
    cuts, rows = rows[rows["cut"] > 0], rows[rows["cut"] == 0]
    texts_with = np.zeros(1 << BITS, np.int64)
    for at in rows["at"]:
        texts_with[at] += 1
    idf = (np.log((1 + len(rows)) / (1 + texts_with)) + 1).astype(np.float32)
    names: list[str] = []
    found: list[np.ndarray] = []
    floors: list[np.ndarray] = []
    own = rows["language"].to_numpy()
    for name in sorted(set(own)):
        mine = _scaled(rows[own == name], idf)  # one language at a time is held as a full matrix
        c = _clusters(mine, centroids)
        found.append(c)
        names += [name] * len(c)
        # Every text is compared with centroids of the other half.
        half = dict(zip(rows["key"][own == name], np.arange(len(mine)) % 2, strict=True))
        others = [_clusters(mine[1 - f :: 2], centroids) if len(mine) > 1 else c for f in (0, 1)]
        cosines, sizes = [], []
        for part in (rows[own == name], cuts[cuts["language"] == name]):
            for k, at, value in zip(part["key"], part["at"], part["value"], strict=True):
                v = value * idf[at]
                cosines.append((others[half.get(k, 0)][:, at] @ v).max() / np.linalg.norm(v))
                sizes.append(_size_class(len(at)))
        floors += [_floors(np.array(cosines), np.array(sizes), rejected)] * len(c)
    model = np.concatenate(found) if found else np.zeros((0, 1 << BITS), np.float32)
    return LanguageModel(names, model.astype(np.float32), idf, np.array(floors).reshape(-1, 40))


def identify_language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``language``, ``score`` (the cosine, 0 to 1) and
    ``accepted`` for each text, from the whole text."""

    @F.pandas_udf("language string, score double, accepted boolean")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for value in batch:
                at, weight = _sparse(value)
                if not len(at) or not model.languages:
                    out.append((UNDETERMINED, 0.0, False))
                    continue
                v = weight * model.idf[at]
                cosines = model.centroids[:, at] @ v / np.linalg.norm(v)
                best = int(np.argmax(cosines))
                score = float(min(1.0, max(0.0, cosines[best])))
                out.append((model.languages[best], score, bool(score > 0 and score >= model.floors[best, _size_class(len(at))])))
            yield pd.DataFrame(out, columns=["language", "score", "accepted"])

    # Spark repeats a deterministic function for every use of its result, each time in
    # one more Python process.  This way it runs once for each text.
    return nearest.asNondeterministic()(text)
