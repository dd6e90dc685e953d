"""Language identification with error-correcting output codes.

Every language has a codeword.  A naive Bayes classifier on character n-grams
predicts each bit, and the language whose codeword loses least against the
predictions wins.  A bit counts for a language as far as it was right about that
language's training texts, so a few wrong bits don't change the answer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.storage import attach, stored
from paylens.llm.words import BASE, CHUNK_CHARS, code_points

FOLDS, TEST_FOLD = 4, 2
BITS = 16
SIZES = (2, 3, 4)
SPREAD = np.uint64(0xBF58476D1CE4E5B9)
UNKNOWN = "und"


def in_test_fold(key: str = "doc_id") -> Column:
    """True for the fold that is never trained on: ``crc32`` of the key's text modulo 4 is 2."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % FOLDS == TEST_FOLD, F.lit(False))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str) -> np.ndarray:
    """Hashed character n-grams of the whole text in lower case, with repeats.

    Everything between letters counts as one space; a text without letters has none.
    """
    points = code_points(f" {text.lower()} ")
    letter = _letters()[points]
    if not letter.any():
        return np.empty(0, np.uint16)
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    kept[0] = True
    points = np.where(letter, points, 32)[kept].astype(np.uint64)
    out = []
    for first in range(0, len(points), CHUNK_CHARS):
        part = points[first:first + CHUNK_CHARS + max(SIZES) - 1]
        total = np.zeros(len(part), np.uint64)
        for n in range(1, max(SIZES) + 1):
            total = total[:max(len(part) - n + 1, 0)] * BASE + part[n - 1:] + np.uint64(1)
            if n in SIZES:
                out.append((total[:CHUNK_CHARS] * SPREAD >> np.uint64(64 - BITS)).astype(np.uint16))
    return np.concatenate(out)


def codewords(languages: int, seed: int = 1) -> np.ndarray:
    """A row of -1 and 1 for each language, far from every other row.

    Up to five languages get every way to split them in two.  More get ten bits
    for each doubling of their number: the widest apart of many random codes.
    """
    if languages <= 5:
        splits = np.arange(1, 1 << max(languages - 1, 0))
        return np.where(splits >> np.arange(languages)[:, None] & 1, 1, -1).astype(np.float64)
    pick = np.random.default_rng(seed)
    best, far = None, -1
    for _ in range(200):
        code = pick.choice([-1.0, 1.0], (languages, math.ceil(10 * math.log2(languages))))
        code[0, np.abs(code.sum(axis=0)) == languages] *= -1  # every bit must split them
        alike = code @ code.T
        np.fill_diagonal(alike, -np.inf)
        apart = (code.shape[1] - alike.max()) / 2
        if apart > far:
            best, far = code, apart
    return best


@dataclass
class LanguageModel:
    """``weights`` per n-gram and bit; ``trust`` per language and bit, summing to 1 for each language."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray
    spread: np.ndarray

    def margins(self, text: str) -> np.ndarray | None:
        """What each bit's classifier says of a text, as a mean over its n-grams."""
        found = ngrams(text)
        if not len(found):
            return None
        total = np.zeros(self.weights.shape[1])
        for first in range(0, len(found), CHUNK_CHARS):
            total += self.weights[found[first:first + CHUNK_CHARS]].sum(axis=0, dtype=np.float64)
        return total / len(found)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with the smallest loss, and its share among all languages."""
        margins = self.margins(text or "") if self.languages else None
        if margins is None:
            return UNKNOWN, 0.0
        agree = np.clip(self.code * (margins / self.spread), -3, 3)
        loss = (self.trust * np.exp(-agree)).sum(axis=1)
        share = np.exp(4 * (loss.min() - loss))
        return self.languages[int(loss.argmin())], float(1 / share.sum())


def _counted(sample: DataFrame) -> DataFrame:
    """``lang, gram, n`` of the sampled texts, added up within each task first."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                own = held.setdefault(lang, np.zeros(1 << BITS, np.int64))
                own += np.bincount(ngrams(text), minlength=1 << BITS)
        for lang, own in held.items():
            gram = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "gram": gram, "n": own[gram]})

    return sample.mapInPandas(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"))


def train(docs: DataFrame, each: int = 2000, key: str = "doc_id", text: str = "text",
          label: str = "lang") -> LanguageModel:
    """Learn every language of ``docs`` outside the test fold from about ``each`` of its texts.

    A text is in the sample when its key hashes low enough, so the sample is the
    same at every run.  Rows without key, text or language are not used.
    ``weights`` takes about 2 MB on the driver for four languages and 20 MB for
    two hundred, the n-gram counts half a megabyte for each language.
    """
    rows = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull() & F.col(label).isNotNull()
                      & ~in_test_fold(key)).select(
        F.col(label).cast("string").alias("lang"), F.col(text).cast("string").alias("text"),
        F.pmod(F.xxhash64(key), F.lit(1 << 40)).alias("draw"))
    shares = stored(rows.groupBy("lang").agg((each / F.count(F.lit(1)) * (1 << 40)).alias("below")),
                    "languages")
    sample = stored(attach(rows, shares, ["lang"], "inner").where("draw < below")
                    .select("lang", "text"), "sample")
    counts = _counted(sample).toPandas()
    languages = sorted(counts["lang"].unique())
    code = codewords(len(languages))
    share = np.full((len(languages), 1 << BITS), 0.5)
    place = {lang: i for i, lang in enumerate(languages)}
    share[counts["lang"].map(place).to_numpy(int), counts["gram"].to_numpy(int)] += counts["n"]
    share /= share.sum(axis=1, keepdims=True)
    yes = code > 0
    weights = np.stack([np.log(share[y].mean(axis=0) / share[~y].mean(axis=0)) for y in yes.T]
                       or [np.zeros(1 << BITS)], axis=1).astype(np.float32)
    if not code.shape[1]:  # one language or none: nothing to tell apart
        code = np.ones((len(languages), 1))
    model = LanguageModel(languages, code, weights, np.ones_like(code), np.ones(code.shape[1]))

    def test(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(lang, m) for lang, t in zip(batch["lang"], batch["text"])
                     if (m := model.margins(t)) is not None]
            yield pd.DataFrame([(place[lang], bit, int(value * code[place[lang], bit] > 0), abs(value))
                                for lang, m in found for bit, value in enumerate(m.tolist())],
                               columns=["lang", "bit", "right", "size"])

    tested = (sample.mapInPandas(test, "lang int, bit int, right int, size double")
              .groupBy("lang", "bit").agg(F.avg("right").alias("right"), F.avg("size").alias("size"))
              .toPandas())
    trust, size = np.zeros_like(code), np.zeros_like(code)
    trust[tested["lang"], tested["bit"]] = tested["right"]
    size[tested["lang"], tested["bit"]] = tested["size"]
    model.trust = (trust + 0.01) / (trust + 0.01).sum(axis=1, keepdims=True)
    model.spread = size.mean(axis=0) + 1e-9 if languages else model.spread
    return model


def language(model: LanguageModel, text: str | Column = "text", unsure: float = 0.6) -> Column:
    """``struct<lang, score, ambiguous>`` of each whole text.

    ``lang`` is ``und`` with score 0 for texts that are null or have no letter.
    A score below ``unsure`` flags a text as ambiguous: another language's
    codeword is almost as near.
    """
    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])
        return found.assign(ambiguous=found["score"] < unsure)
    return predicted(text)
