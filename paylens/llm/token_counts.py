"""Token counts of whole texts, without keeping the tokens."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.storage import chunks_of

BATCH_BYTES = 1 << 18
CACHED_PIECES = 1_000_000
#: Letters and digits, then ASCII punctuation but for the apostrophe, up to the end.
WORD_AND_TAIL = re.compile(r"([^\W_]+)([!-&(-/:-@\[-`{-~]*)")
#: A published split pattern that drops white space and keeps words and punctuation apart.
APART = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


@lru_cache(maxsize=2)
def _counter(definition: str) -> TextCounter:
    steps = (json.loads(definition).get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    apart = steps[0].get("pattern") == {"Regex": APART} and steps[0].get("invert")
    return (PieceCounter if apart else TextCounter)(definition)


class TextCounter:
    """Counts tokens of whole texts, many to a call, for any tokenizer."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def count(self, texts: list[str | None]) -> list[int]:
        """Token counts of texts, encoded in batches of about BATCH_BYTES."""
        out: list[int] = []
        sizes = np.cumsum([len(t or "") for t in texts])
        while len(out) < len(texts):
            a = len(out)
            b = max(a + 1, int(np.searchsorted(sizes, (sizes[a - 1] if a else 0) + BATCH_BYTES)))
            batch = [t or "" for t in texts[a:b]]
            out += map(len, self.tokenizer.encode_batch(batch, add_special_tokens=False))
        return out


def stands_alone(word: str) -> bool:
    """Whether a word stays one of letters and digits in lower case, in every Unicode version."""
    return word.isascii() or (max(word) < "\u0250" and word.lower().isalnum())


class PieceCounter(TextCounter):
    """Counts tokens of texts cut at spaces and line feeds, for tokenizers that split by ``APART``.

    No token reaches over white space or from a word into punctuation, so the
    count of a text is the sum over its pieces, and a long text needs no more
    memory than its parts.  Each distinct piece is encoded once, many to a
    string: calls to the tokenizer are balanced by size.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self.known: dict[str, int] = {"": 0}

    def learn(self, pieces: list[str]) -> None:
        """Count the tokens of new pieces, laid side by side in strings of about BATCH_BYTES."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = np.cumsum(sizes + 1) - sizes - 1
        cuts = np.searchsorted(starts, np.arange(0, starts[-1] + BATCH_BYTES + 1, BATCH_BYTES))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if a < b:
                found = self.tokenizer.encode(" ".join(pieces[a:b]), add_special_tokens=False)
                begins = np.fromiter((o[0] for o in found.offsets), np.int64, len(found))
                owner = np.searchsorted(starts[a:b] - starts[a], begins, "right") - 1
                self.known.update(zip(pieces[a:b],
                                      np.bincount(owner, minlength=b - a).tolist()))

    def count(self, texts: list[str | None]) -> list[int]:
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > CACHED_PIECES:
            self.known = {"": 0}
        new = set().union(*split).difference(self.known)
        # A word and the punctuation after it are tokens apart.  ASCII case makes no difference.
        parts = {p: (m[1].lower() if m[1].isascii() else m[1], m[2])
                 for p in new if (m := WORD_AND_TAIL.fullmatch(p)) and stands_alone(m[1])}
        words = (new.difference(parts).union(*parts.values())).difference(self.known)
        if words:
            self.learn(sorted(words))
        self.known.update((p, self.known[w] + self.known[t]) for p, (w, t) in parts.items())
        return [sum(map(self.known.__getitem__, own)) for own in split]


def token_counts(df: DataFrame, tokenizer_file: str, limit: int = 2048,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_bytes, n_tokens, over_limit`` for every row.

    ``tokenizer_file`` is a definition for the ``tokenizers`` library; special
    strings inside texts count as their tokens and none are added.  A null text
    counts as empty, a null key is kept, other columns are dropped.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition)
        for whole in batches:
            for batch in chunks_of(whole):
                texts = batch.column(1)
                size = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
                tokens = pa.array(counter.count(texts.to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0), size, tokens],
                                                 [key, "n_bytes", "n_tokens"])

    rows = df.select(F.col(key), F.col(text).cast("string").alias("text"))
    kind = df.schema[key].dataType.simpleString()
    return (rows.mapInArrow(count, f"`{key}` {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
