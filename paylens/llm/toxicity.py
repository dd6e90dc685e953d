"""Toxicity scores from a linear classifier on character n-grams.

The presence of each hashed n-gram is scaled by its naive Bayes log-count ratio
(how much commoner it is in toxic training texts), and a logistic regression
weighs the scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.labels import training_texts
from paylens.llm.storage import stored
from paylens.llm.words import BASE, CHUNK_CHARS, code_points

BITS = 18
SIZES = (3, 4, 5)
SPREAD = np.uint64(0xBF58476D1CE4E5B9)


def ngrams(text: str) -> np.ndarray:
    """Hashed character n-grams of the whole text in lower case, with repeats."""
    out = []
    points = code_points(f" {text.lower()} ").astype(np.uint64)
    for first in range(0, len(points), CHUNK_CHARS):
        part = points[first:first + CHUNK_CHARS + max(SIZES) - 1]
        total = np.zeros(len(part), np.uint64)
        for n in range(1, max(SIZES) + 1):
            total = total[:len(part) - n + 1] * BASE + part[n - 1:] + np.uint64(1)
            if n in SIZES:
                own = total[:CHUNK_CHARS]
                out.append(((own + np.uint64(n)) * SPREAD >> np.uint64(64 - BITS)).astype(np.uint32))
    return np.concatenate(out) if out else np.empty(0, np.uint32)


@dataclass
class ToxicityModel:
    """``weights`` per hashed n-gram and the intercept ``bias``."""

    weights: np.ndarray
    bias: float

    def score(self, texts: Iterator[str | None]) -> list[float]:
        """Probability of each text being toxic; an empty one gets the intercept's."""
        out, last = [], np.zeros(1 << BITS, np.int64)
        for text in texts:
            grams = ngrams(text or "")
            place = np.arange(len(grams))
            last[grams] = place
            once = grams[last[grams] == place]  # each n-gram counts once
            total = float(self.weights[once].sum(dtype=np.float64)) + self.bias
            out.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
        return out


def fit(features: list[np.ndarray], labels: np.ndarray, ratio: np.ndarray, bias: float,
        rounds: int = 150, penalty: float = 1e-3) -> ToxicityModel:
    """Logistic regression on the distinct n-grams of each text, each scaled by its ratio."""
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    used, column = np.unique(np.concatenate([*features, np.empty(0, np.int64)]).astype(np.int64),
                             return_inverse=True)
    scale = ratio[used]
    value = scale[column]
    # Accelerated gradient descent on the penalised logistic loss.
    weights, step = np.zeros(len(used)), np.zeros(len(used))
    curve = np.bincount(row, value ** 2, len(labels)).max(initial=1) / 4 + penalty
    for k in range(rounds):
        ahead = weights + step * k / (k + 3)
        margin = np.bincount(row, value * ahead[column], len(labels)) + bias
        wrong = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels
        slope = np.bincount(column, value * wrong[row], len(used)) / len(labels) + penalty * ahead
        new = ahead - slope / curve * np.sqrt(len(labels))
        step, weights = new - weights, new
        bias -= float(wrong.mean())
    out = np.zeros(1 << BITS, np.float32)
    out[used] = weights * scale
    return ToxicityModel(out, bias)


def train(docs: DataFrame, labels: DataFrame, most: int = 6000, label: str = "toxic",
          key: str = "doc_id", text: str = "text", least_texts: int = 5, least_ratio: float = 0.7
          ) -> ToxicityModel:
    """Fit on at most ``most`` labelled documents.

    N-grams are counted on the executors.  Only those in ``least_texts`` texts or
    more, and with a log-count ratio of at least ``least_ratio`` either way, get a
    weight and reach the driver.  With one label only, every text scores that
    label's smoothed share.
    """
    @F.pandas_udf("array<int>")
    def distinct_ngrams(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: np.unique(ngrams(t)).astype(np.int32))

    rows = stored(training_texts(docs, labels, label, most, key, text).select(
        distinct_ngrams("text").alias("grams"), "label"), "ngrams")
    total, toxic = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    share = (toxic + 0.5) / (total + 1)
    bias = float(np.log(share / (1 - share)))
    ratio = np.zeros(1 << BITS)
    if not 0 < toxic < total:
        return ToxicityModel(ratio.astype(np.float32), bias)
    log_ratio = F.log((F.col("t") + 1) / (toxic + 2) / (F.col("n") - F.col("t") + 1)
                      * (total - toxic + 2))
    for gram, value in (rows.select("label", F.explode("grams").alias("gram")).groupBy("gram")
                        .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("t"))
                        .where(F.col("n") >= least_texts).select("gram", log_ratio.alias("r"))
                        .where(F.abs("r") >= least_ratio).toLocalIterator()):
        ratio[gram] = value

    @F.pandas_udf("binary")
    def telling(grams: pd.Series) -> pd.Series:
        return grams.map(lambda g: g[ratio[g] != 0].astype(np.int32).tobytes())

    found = rows.select(telling("grams").alias("grams"), "label").collect()
    return fit([np.frombuffer(r.grams, np.int32) for r in found],
               np.array([r.label for r in found], float), ratio, bias)


def toxicity_score(model: ToxicityModel, text: str | Column = "text") -> Column:
    """Probability that a text is toxic; null and empty texts get a score too."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts), dtype="float64")
    return score(text)
