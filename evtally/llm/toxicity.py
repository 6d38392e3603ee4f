"""Toxicity by a linear classifier over character n-grams, each scaled by its
naive Bayes log-count ratio.

Whether an n-gram of four or five characters occurs in a text is one feature.
Its ratio, the logarithm of how much more often toxic texts have it than
others, scales it before logistic regression learns the weights.  Only n-grams
whose ratio is several standard errors from zero take part, so that long texts
don't gather noise.  The whole text is scored.

Defined cases: null and empty texts get the score of a text without any such
n-gram.  Without labelled texts of both kinds, every text gets the share of
toxic labels (0 without labels).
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
from evtally.sources.storage import materialize

BITS = 22
LENGTHS = (4, 5)


@dataclass
class ToxicityModel:
    """Buckets of the n-grams that take part, their weights, and the bias."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def _buckets(text: str | None) -> np.ndarray:
    codes = letter_codes(text)
    return np.concatenate([gram_buckets(codes, n, BITS) for n in LENGTHS])


def _table(buckets: np.ndarray) -> np.ndarray:
    """For each bucket, its feature number from 1, or 0."""
    table = np.zeros(1 << BITS, np.int32)
    table[buckets] = np.arange(1, len(buckets) + 1)
    return table


def _present(text: str | None, table: np.ndarray) -> np.ndarray:
    found = table[_buckets(text)]
    return np.unique(found[found > 0]) - 1


def _regression(rows: list[np.ndarray], y: np.ndarray, scale: np.ndarray, penalty: float, rounds: int) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient descent; ``rows`` hold the
    features that each text has."""
    at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    feature = np.concatenate(rows) if len(at) else np.empty(0, np.int64)
    value = scale[feature]
    w, b = np.zeros(len(scale)), float(np.log(y.mean() / (1 - y.mean())))
    squares = np.bincount(at, weights=value**2, minlength=len(rows))
    step = 4.0 / (1.0 + squares.mean() * 4 + penalty)
    ahead, ahead_b = w.copy(), b
    for k in range(rounds):
        z = np.bincount(at, weights=value * ahead[feature], minlength=len(rows)) + ahead_b
        error = 1 / (1 + np.exp(-np.clip(z, -40, 40))) - y
        new = ahead - step * (np.bincount(feature, weights=value * error[at], minlength=len(w)) / len(y) + penalty * ahead)
        new_b = ahead_b - step * error.mean()
        pull = k / (k + 3)
        ahead, ahead_b = new + pull * (new - w), new_b + pull * (new_b - b)
        w, b = new, new_b
    return w * scale, b


def fit_toxicity_model(
    labelled: DataFrame,
    text: str = "text",
    label: str = "toxic",
    key: str = "doc_id",
    max_documents: int = 8000,
    least_z: float = 4.0,
    max_features: int = 20000,
    penalty: float = 1e-4,
) -> ToxicityModel:
    """Learn from texts labelled 0 or 1.

    The fit uses a sample of about ``max_documents`` texts, chosen by a hash
    of ``key``; copies of one text count once.  N-gram counts are summed by
    Spark; the driver gets the ``max_features`` clearest n-grams at most and
    which of them each sampled text has.
    """
    small_batches(labelled.sparkSession)
    rows = labelled.where(F.col(text).isNotNull() & F.col(label).isin(0, 1)).select(
        F.col(key).alias("key"), F.col(label).cast("int").alias("label"), F.col(text).alias("text")
    )
    n = labelled.where(F.col(label).isin(0, 1)).count()
    place = F.pmod(F.xxhash64(F.lit("toxicity sample"), "key"), F.lit(1 << 30)) / float(1 << 30)
    sample = materialize(
        rows.where(place < min(1.0, max_documents / max(n, 1))).dropDuplicates(["text", "label"]).repartition(8, "key"), "toxicity_sample"
    )
    totals = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, other = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not other:
        bias = 40.0 if toxic else -40.0
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), bias)

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, 1 << BITS), np.int32)
        for frame in frames:
            for value, y in zip(frame["text"], frame["label"], strict=True):
                sums[y][np.unique(_buckets(value))] += 1
        seen = np.flatnonzero(sums.any(axis=0))
        yield pd.DataFrame({"bucket": seen, "other": sums[0][seen], "toxic": sums[1][seen]})

    p, q = F.sum("toxic"), F.sum("other")
    ratio = F.log(((p + 0.5) / (toxic + 1.0)) / ((q + 0.5) / (other + 1.0)))
    # The likelihood-ratio statistic: against the split that chance would give.
    share = toxic / (toxic + other)
    strays = p * F.log(F.greatest(p, F.lit(1)) / ((p + q) * share)) + q * F.log(F.greatest(q, F.lit(1)) / ((p + q) * (1 - share)))
    z = F.sqrt(F.greatest(2 * strays, F.lit(0.0)))
    clear = (
        sample.select("text", "label")
        .mapInPandas(counted, "bucket bigint, other bigint, toxic bigint")
        .groupBy("bucket")
        .agg(ratio.alias("ratio"), z.alias("z"))
        .where(F.col("z") >= least_z)
        .orderBy(F.col("z").desc(), "bucket")
        .limit(max_features)
        .collect()
    )
    buckets = np.array([r["bucket"] for r in clear], np.int64)
    scale = np.array([r["ratio"] for r in clear], np.float64)

    def having(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = _table(buckets)
        for frame in frames:
            yield pd.DataFrame({"key": frame["key"], "label": frame["label"], "features": [_present(t, table) for t in frame["text"]]})

    key_type = sample.schema["key"].dataType.simpleString()
    texts = sorted(sample.mapInPandas(having, f"key {key_type}, label int, features array<bigint>").collect(), key=lambda r: r["key"])
    weights, bias = _regression([np.array(r["features"], np.int64) for r in texts], np.array([r["label"] for r in texts], np.float64), scale, penalty, 400)
    return ToxicityModel(buckets, weights, bias)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The probability, 0 to 1, that a text is toxic, from the whole text."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = _table(model.buckets)
        for batch in batches:
            z = np.array([model.weights[_present(t, table)].sum() for t in batch], np.float64) + model.bias
            yield pd.Series(1 / (1 + np.exp(-np.clip(z, -40, 40))))

    return score(text)
