"""Toxicity scores from a linear classifier over character n-grams with naive Bayes scaling
(Wang and Manning, 2012).

A feature is the presence of a character n-gram (three to five characters, lower case,
hashed) in the whole text, scaled by the log-count ratio of the n-gram between toxic and
other training documents. A logistic regression over the scaled features gives the score.
The ratios keep what is common to both classes near zero, so length hardly moves a score.

Training reads a bounded sample of the labelled documents, ``TRAINING_DOCUMENTS`` of each
class at most, chosen by a hash of the id. It runs in one task; the model is an array of
fixed size.

Odd input: a NULL or empty text gets the score of a text without features; without labelled
documents of both classes every score is the known class (0.5 if there is none).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 20
TRAINING_DOCUMENTS = 3000
_ORDERS = (3, 4, 5)
_MIX = np.uint32(0x9E3779B1)


def features(text: str | None) -> np.ndarray:
    """Distinct hashed n-grams of the text, white space collapsed and its ends marked."""
    points = np.frombuffer(f" {' '.join((text or '').lower().split())} ".encode("utf-32-le"), dtype="<u4")
    rolled, found = points, []
    for n in range(2, _ORDERS[-1] + 1):
        if len(points) < n:
            break
        rolled = rolled[:-1] * _MIX + points[n - 1 :] + np.uint32(n)
        if n in _ORDERS:
            found.append((rolled ^ rolled >> np.uint32(15)) * _MIX >> np.uint32(12))
    if not found:
        return np.empty(0, np.int32)
    grams = np.concatenate(found).astype(np.int32)
    # The last writer of a bucket names it: distinct values without sorting.
    place = np.arange(len(grams), dtype=np.int32)
    _LAST[grams] = place
    return grams[_LAST[grams] == place]


_LAST = np.zeros(BUCKETS, dtype=np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        margin = float(self.weights[features(text)].sum(dtype=np.float64)) + self.intercept
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def fit(texts: list[str | None], toxic: np.ndarray, rounds: int = 600, penalty: float = 1e-6) -> ToxicityModel:
    """Logistic regression on presence times log-count ratio, classes weighted equally, by
    accelerated gradient descent."""
    toxic = toxic.astype(bool)
    if toxic.all() or not toxic.any():
        share = float(toxic.mean()) if len(toxic) else 0.5  # one class, or none
        return ToxicityModel(np.zeros(BUCKETS, np.float32), float(np.log((share + 1e-6) / (1 - share + 1e-6))))
    rows = [features(t) for t in texts]
    seen = np.zeros((2, BUCKETS), np.int32)
    for row, label in zip(rows, toxic.astype(int), strict=True):
        seen[label, row] += 1
    share = [(seen[c] + 1) / (n + 2) for c, n in ((1, toxic.sum()), (0, (~toxic).sum()))]
    ratio = np.log(share[0] / share[1])
    # Rare n-grams say little, and small ratios would scale to next to nothing.
    ratio[(seen.sum(axis=0) < 3) | (np.abs(ratio) <= 1)] = 0
    rows = [row[ratio[row] != 0] for row in rows]
    row_of = np.repeat(np.arange(len(rows), dtype=np.int32), [len(row) for row in rows])
    grams = np.concatenate(rows)
    x = ratio[grams]
    weight = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    norm = np.bincount(row_of, weights=x * x, minlength=len(toxic))
    step = 4 / max(float(np.quantile(norm, 0.99)), 1.0)
    w, bias = np.zeros(BUCKETS), 0.0
    last_w, last_bias = w, bias
    for k in range(rounds):
        momentum = k / (k + 3)
        at_w, at_bias = w + momentum * (w - last_w), bias + momentum * (bias - last_bias)
        margin = np.bincount(row_of, weights=x * at_w[grams], minlength=len(toxic)) + at_bias
        error = weight * (1 / (1 + np.exp(-np.clip(margin, -500, 500))) - toxic)
        last_w, last_bias = w, bias
        w = at_w - step * (np.bincount(grams, weights=x * error[row_of], minlength=BUCKETS) + penalty * at_w)
        bias = at_bias - step * error.sum()
    margin = np.bincount(row_of, weights=x * w[grams], minlength=len(toxic))
    return ToxicityModel((w * ratio).astype(np.float32), -_best_cut(margin, toxic))


def _best_cut(margin: np.ndarray, toxic: np.ndarray) -> float:
    """Margin with the fewest training errors, in the middle of the widest such gap; a missed
    toxic document counts as two errors."""
    order = np.argsort(margin, kind="stable")
    value, label = margin[order], toxic[order]
    errors = 2 * np.cumsum(label)[:-1] + (~label).sum() - np.cumsum(~label)[:-1]
    gap = np.where(errors == errors.min(), np.diff(value), -1)
    at = int(gap.argmax())
    return float(value[at] + value[at + 1]) / 2


def _fit_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = pd.concat([pd.DataFrame({"text": pd.Series(dtype=object), "toxic": pd.Series(dtype=bool)}), *batches])
    model = fit(rows["text"].tolist(), rows["toxic"].to_numpy(dtype=bool))
    yield pd.DataFrame({"weights": [model.weights.tobytes()], "intercept": [model.intercept]})


def train_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, key: str = "doc_id", text: str = "text", label: str = "toxic", documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fits on up to ``documents`` labelled documents of each class among the ``usable``
    labels (a condition on their columns)."""
    rows = labels.filter(usable & F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("toxic"))
    chosen = [rows.filter(F.col("toxic") == c).orderBy(F.xxhash64("_key"), "_key").limit(documents) for c in (0, 1)]
    # At most twice ``documents`` ids: small enough to send everywhere, so texts stay put.
    sample = F.broadcast(chosen[0].unionByName(chosen[1]).groupBy("_key").agg(F.max("toxic").alias("toxic")))
    found = docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(sample, "_key")
    # All tasks look for the sample; only the documents found go to the one that fits.
    row = found.select("text", (F.col("toxic") == 1).alias("toxic")).repartition(1).mapInPandas(_fit_rows, "weights binary, intercept double").first()
    if row is None:  # no labelled document, so no task to fit in
        return fit([], np.empty(0, bool))
    return ToxicityModel(np.frombuffer(row["weights"], dtype=np.float32), row["intercept"])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", out: str = "toxicity") -> DataFrame:
    """``docs`` with the score of the whole text as ``out``, 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype=float)

    return docs.withColumn(out, score(F.col(text)))
