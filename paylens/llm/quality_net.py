"""Quality probabilities from random-indexing word vectors and a small neural network.

Each word has a fixed sparse vector of signs, drawn from its hash.  The sum of
its neighbours' vectors over the whole corpus is its context vector: words used
alike end up close.  A document is pooled to the mean and spread of its words'
context vectors; a two-layer network maps these to a probability, calibrated by
a temperature.
Words are hashed into a fixed number of buckets, so no part of the model grows
with the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.labels import training_texts
from paylens.llm.words import LETTERS_AND_SYMBOLS, chunks, word_hashes

BUCKET_BITS = 14
DIMENSIONS = 32
INPUTS = 2 * DIMENSIONS
SIGNS = 2
REACH = 2
BLOCKS = 16


def _buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words, begins = word_hashes(texts, LETTERS_AND_SYMBOLS)
    return (words >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), words, begins


def context_sums(texts: Iterator[str | None]) -> np.ndarray:
    """Per bucket, the summed sign vectors of words up to ``REACH`` places away."""
    size = (1 << BUCKET_BITS) * DIMENSIONS
    total = np.zeros(size)
    for part in chunks(texts):
        bucket, words, begins = _buckets(part)
        text = np.repeat(np.arange(len(part)), np.diff(begins))
        for k in range(SIGNS):
            bits = (words >> np.uint64(12 * k)).astype(np.int64)
            place, sign = bits % DIMENSIONS, (bits // DIMENSIONS % 2) * 2.0 - 1
            for gap in range(1, REACH + 1):
                same = text[gap:] == text[:-gap]
                for own, other in ((bucket[gap:], slice(None, -gap)),
                                   (bucket[:-gap], slice(gap, None))):
                    total += np.bincount(own * DIMENSIONS + place[other], sign[other] * same, size)
    return total.reshape(-1, DIMENSIONS)


def word_vectors(df: DataFrame, text: str = "text") -> np.ndarray:
    """Context vectors of all buckets, summed over every text and scaled to unit length.

    Each task sends one block of fixed size per ``1 / BLOCKS`` of the buckets; blocks are
    added up on the executors, so only the finished matrix reaches the driver.
    """
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum((context_sums(b["text"]) for b in batches),
                    np.zeros((1 << BUCKET_BITS, DIMENSIONS)))
        yield pd.DataFrame({"block": range(BLOCKS), "sums": [
            b.astype(np.float32).tobytes() for b in np.split(total, BLOCKS)]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(s, np.float32).astype(float) for s in rows["sums"])
        return pd.DataFrame({"block": rows["block"][:1], "sums": [total.tobytes()]})

    schema = "block int, sums binary"
    found = df.select(F.col(text).cast("string").alias("text")).mapInPandas(partial, schema)
    # Two levels, so that no task adds more than about the square root of all partial sums.
    few = found.groupBy("block", (F.rand(0) * 8).cast("int")).applyInPandas(
        lambda rows: add(rows).assign(sums=lambda d: [
            np.frombuffer(s).astype(np.float32).tobytes() for s in d["sums"]]), schema)
    rows = few.groupBy("block").applyInPandas(add, schema).orderBy("block").collect()
    if not rows:
        return np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    sums = np.concatenate([np.frombuffer(r.sums) for r in rows]).reshape(-1, DIMENSIONS)
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)).astype(np.float32)


def pooled(vectors: np.ndarray, texts: Iterator[str | None]) -> np.ndarray:
    """Mean and standard deviation of each text's word vectors; zeros without words."""
    out = []
    for part in chunks(texts):
        bucket, _, begins = _buckets(part)
        own, count = vectors[bucket], np.diff(begins)
        found = np.zeros((len(part), INPUTS))
        some = count > 0
        if some.any():
            n = count[some, None]
            mean = np.add.reduceat(own, begins[:-1][some]) / n
            square = np.add.reduceat(own * own, begins[:-1][some]) / n
            found[some] = np.hstack([mean, np.sqrt(np.maximum(square - mean * mean, 0))])
        out.append(found)
    return np.concatenate(out) if out else np.zeros((0, INPUTS))


@dataclass
class QualityModel:
    """Word vectors, the two layers, the inputs' centre and scale, and the temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def _logits(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b, c, d = self.layers
        hidden = np.tanh(x @ a + b)
        return hidden, hidden @ c + d[0]

    def score(self, texts: Iterator[str | None]) -> np.ndarray:
        x = (pooled(self.vectors, texts) - self.centre) / self.scale
        return 1 / (1 + np.exp(-np.clip(self._logits(x)[1] / self.temperature, -30, 30)))


def fit(vectors: np.ndarray, x: np.ndarray, y: np.ndarray, hidden: int = 16, rounds: int = 600,
        rate: float = 0.01, penalty: float = 1e-3) -> QualityModel:
    """Train on four fifths of the rows; the rest sets the temperature.

    Without rows of both labels every text scores the smoothed share of label 1.
    """
    random = np.random.default_rng(7)
    share = (y.sum() + 0.5) / (len(y) + 1)
    layers = [random.normal(0, INPUTS ** -0.5, (INPUTS, hidden)), np.zeros(hidden),
              np.zeros(hidden), np.array([np.log(share / (1 - share))])]
    model = QualityModel(vectors, np.zeros(INPUTS), np.ones(INPUTS), layers)
    if len(set(y.tolist())) < 2:
        return model
    model.centre, model.scale = x.mean(0), x.std(0) + 1e-6
    x = (x - model.centre) / model.scale
    aside = np.arange(len(y)) % 5 == 4
    first, second = ([np.zeros_like(p) for p in layers] for _ in range(2))
    for k in range(1, rounds + 1):  # Adam on the mean logistic loss
        a, out = model._logits(x[~aside])
        wrong = (1 / (1 + np.exp(-np.clip(out, -30, 30))) - y[~aside]) / len(out)
        back = wrong[:, None] * layers[2] * (1 - a ** 2)
        slopes = [x[~aside].T @ back + penalty * layers[0], back.sum(0),
                  a.T @ wrong + penalty * layers[2], wrong.sum(keepdims=True)]
        for p, g, m, v in zip(layers, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= rate * (m / (1 - 0.9 ** k)) / (np.sqrt(v / (1 - 0.999 ** k)) + 1e-8)
    if aside.any():
        out, truth = model._logits(x[aside])[1], y[aside]
        model.temperature = float(min(np.geomspace(0.25, 8, 60), key=lambda t: np.mean(
            np.logaddexp(0, out / t) - truth * out / t)))
    return model


def train(docs: DataFrame, labels: DataFrame, most: int = 20_000, label: str = "quality",
          key: str = "doc_id", text: str = "text") -> QualityModel:
    """Word vectors from all documents, the network from at most ``most`` labelled ones."""
    vectors = word_vectors(docs, text)

    @F.pandas_udf("array<double>")
    def pool(texts: pd.Series) -> pd.Series:
        return pd.Series(list(pooled(vectors, texts)))

    rows = training_texts(docs, labels, label, most, key, text).select(
        pool("text").alias("x"), "label").collect()
    return fit(vectors, np.array([r.x for r in rows]).reshape(-1, INPUTS),
               np.array([r.label for r in rows], float))


def quality_score(model: QualityModel, text: str | Column = "text") -> Column:
    """Probability that a text is good; null and empty texts get a score too."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts), dtype="float64")
    return score(text)
