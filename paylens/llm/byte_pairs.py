"""Byte-level byte-pair encoding and decoding, as recursive queries per partition.

Each task keeps an in-memory DuckDB connection with two tables: the vocabulary
and the merge table derived from it.  Distinct pieces of text become
token-position rows.  A recursive query contracts, in every piece at once, the
leftmost pair of lowest rank until no pair is left; an ordered aggregation turns
ids back into bytes.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.storage import chunks_of, release_memory

#: The published split pattern of the GPT-2 family of vocabularies.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
ROWS_A_QUERY = 100_000
CACHED_CHARS = 3_000_000
PART_CHARS = 1 << 20
LONG_PIECE = 256
#: A space between other characters.  No match of the pattern reaches over it from the left.
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")

MERGE_TABLE_SQL = """
CREATE TABLE merges AS
SELECT a.id AS l, b.id AS r, v.id AS m
FROM (SELECT *, unnest(range(2, length(hex), 2)) AS cut FROM vocabulary) v
JOIN vocabulary a ON a.hex = left(v.hex, v.cut)
JOIN vocabulary b ON b.hex = substr(v.hex, v.cut + 1)
"""

# w piece, p position, t token; best packs the merged id and the position of a
# piece's leftmost pair of lowest rank.  Rows stay sorted by (w, p): the
# connection has one thread and keeps insertion order, and `disorder` proves it.
ENCODE_SQL = """
WITH RECURSIVE step AS (
  SELECT 0 AS k, w, p, t FROM pieces
  UNION ALL
  SELECT k, w, p, CASE WHEN p = best % 4096 THEN (best // 4096)::INT ELSE t END
  FROM (
    SELECT s.k + 1 AS k, s.w, s.p, s.t, b.best, s.before
    FROM (SELECT *, CASE WHEN lag(w) OVER () = w THEN
                      CASE WHEN lag(p) OVER () < p THEN lag(p) OVER ()
                           ELSE error('token rows lost their order') END
                    END AS before FROM step) s
    JOIN (SELECT w, min(g.m::BIGINT * 4096 + p) AS best
          FROM (SELECT w, p, t, lead(t) OVER () AS next, lead(w) OVER () AS next_w FROM step) a
          JOIN merges g ON g.l = a.t AND g.r = a.next
          WHERE next_w = w GROUP BY w) b ON b.w = s.w)
  WHERE before IS DISTINCT FROM best % 4096
)
SELECT w, list(t ORDER BY p) AS ids
FROM step JOIN (SELECT w, max(k) AS k FROM step GROUP BY w) USING (w, k)
GROUP BY w ORDER BY w
"""

# The aggregation follows the order of the subquery, as its one thread keeps it.
DECODE_SQL = """
SELECT w, unhex(string_agg(hex, '')) AS bytes, min(t) FILTER (hex IS NULL) AS unknown
FROM (SELECT w, t, hex FROM (FROM tokens ORDER BY w, p) LEFT JOIN vocabulary ON id = t)
GROUP BY w ORDER BY w
"""


def _rows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group number and position of each element of groups laid end to end."""
    group = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    return group, (np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                   ).astype(np.int32)


class BytePairCodec:
    """Encoder and decoder of one vocabulary; keeps what it has learned between calls."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        import duckdb
        import regex

        pairs = [line.split() for line in ranks.splitlines() if line.strip()]
        tokens = [base64.b64decode(a) for a, _ in pairs]
        ids = [int(b) for _, b in pairs]
        self.split = regex.compile(pattern)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "350MB"})
        self.db.execute("SET disabled_optimizers = 'join_order,build_side_probe_side'")
        self._put("vocabulary", {"hex": [t.hex().upper() for t in tokens],
                                 "id": pa.array(ids, pa.int32())})
        self.db.execute(MERGE_TABLE_SQL)
        single = {t: i for t, i in zip(tokens, ids) if len(t) == 1}
        self.of_byte = np.array([single[bytes([b])] for b in range(256)], np.int32)
        self.pair_ranks: dict[tuple[int, int], int] = {}
        self.forget()

    def forget(self) -> None:
        """Drop what was learned from texts."""
        #: Ids of the pieces met lately, and of those met before them.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.held = 0

    def _put(self, name: str, columns: dict) -> None:
        arrow_rows = pa.table(columns)
        self.db.register("arrow_rows", arrow_rows)
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM arrow_rows")
        self.db.unregister("arrow_rows")

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces that the split pattern has already separated, 32 bits each."""
        raw = [p.encode("utf-8", "surrogatepass") for p in pieces]
        out = [self._encode_long(b) if len(b) > LONG_PIECE else b"" for b in raw]
        short = [i for i, b in enumerate(raw) if len(b) <= LONG_PIECE]
        sizes = np.array([len(raw[i]) for i in short], np.int64)
        ends = np.cumsum(sizes)
        first = 0
        while first < len(short):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + ROWS_A_QUERY, "right")))
            group, place = _rows(sizes[first:last])
            joined = b"".join(raw[i] for i in short[first:last])
            self._put("pieces", {"w": group, "p": place,
                                 "t": self.of_byte[np.frombuffer(joined, np.uint8)]})
            found = self.db.sql(ENCODE_SQL).to_arrow_table()
            ids = found["ids"].combine_chunks()
            flat, cuts = ids.values.to_numpy().astype("<u4").tobytes(), 4 * ids.offsets.to_numpy()
            for w, a, b in zip(found["w"].to_pylist(), cuts[:-1].tolist(), cuts[1:].tolist()):
                out[short[first + w]] = flat[a:b]
            first = last
        return out

    def _encode_long(self, raw: bytes) -> bytes:
        """The same contraction for a very long piece, with a heap of its pairs."""
        if not self.pair_ranks:
            self.pair_ranks = {(a, b): m for a, b, m in
                               self.db.sql("SELECT l, r, m FROM merges").fetchall()}
        ids = self.of_byte[np.frombuffer(raw, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        rank = self.pair_ranks.get
        heap = [(m, i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:]))
                if (m := rank((a, b))) is not None]
        heapq.heapify(heap)
        while heap:
            merged, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = merged, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for x in (before[i], i):
                if x >= 0 and after[x] < len(ids):
                    pair = ids[x], ids[after[x]]
                    if (m := rank(pair)) is not None:
                        heapq.heappush(heap, (m, x, *pair))
        return np.array([t for t in ids if t >= 0], "<u4").tobytes()

    def _learn(self, pieces: set[str]) -> None:
        """Make sure that ``known`` has the ids of all ``pieces``.

        When it is full it becomes ``older``, from which pieces that come up again
        are taken back: common ones are encoded once, rare ones forgotten.
        """
        if self.held > CACHED_CHARS:
            self.known, self.older, self.held = {}, self.known, 0
        missing = pieces.difference(self.known)
        back = missing.intersection(self.older)
        new = list(missing.difference(back) if back else missing)
        self.known.update(zip(back, map(self.older.__getitem__, back)))
        self.known.update(zip(new, self.encode_pieces(new)))
        self.held += sum(map(len, missing)) + 8 * len(missing)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        out: list[list[bytes]] = [[] for _ in texts]

        def encode_parts(parts: list[tuple[int, str]]) -> None:
            split = [(i, self.split.findall(part)) for i, part in parts]
            self._learn(set().union(*(pieces for _, pieces in split)))
            for i, pieces in split:
                out[i].append(b"".join(map(self.known.__getitem__, pieces)))

        parts, size = [], 0
        for i, text in enumerate(texts):
            for part in text_parts(text or ""):
                parts.append((i, part))
                size += len(part)
                if size >= PART_CHARS:
                    encode_parts(parts)
                    parts, size = [], 0
        encode_parts(parts)
        return [b"".join(own) for own in out]

    def decode(self, sequences: list[np.ndarray]) -> list[bytes]:
        """Bytes of each sequence of ids; an unknown id is an error."""
        out: list[list[bytes]] = [[] for _ in sequences]

        def decode_parts(parts: list[tuple[int, np.ndarray]]) -> None:
            group, place = _rows(np.array([len(ids) for _, ids in parts]))
            self._put("tokens", {"w": group, "p": place, "t": np.concatenate(
                [ids for _, ids in parts]).astype(np.int64)})
            found = self.db.sql(DECODE_SQL).to_arrow_table()
            unknown = found["unknown"].drop_null()
            if len(unknown):
                raise ValueError(f"token {unknown[0]} is not in the vocabulary")
            for (i, _), decoded in zip(parts, found["bytes"].to_pylist()):
                out[i].append(decoded)

        parts, size = [], 0
        for i, ids in enumerate(sequences):
            for first in range(0, len(ids), ROWS_A_QUERY):
                parts.append((i, ids[first:first + ROWS_A_QUERY]))
                size += len(parts[-1][1])
                if size >= ROWS_A_QUERY:
                    decode_parts(parts)
                    parts, size = [], 0
        if parts:
            decode_parts(parts)
        return [b"".join(own) for own in out]


def text_parts(text: str, most: int = PART_CHARS) -> Iterator[str]:
    """A text in parts of about ``most`` characters, which can be encoded apart."""
    first = 0
    while len(text) - first > most and (cut := SAFE_CUT.search(text, first + most)):
        yield text[first:cut.start()]
        first = cut.start()
    yield text[first:]


@lru_cache(maxsize=1)
def _codec(ranks: bytes, pattern: str) -> BytePairCodec:
    return BytePairCodec(ranks, pattern)


def _rank_file(path: str | None) -> bytes:
    """The vocabulary's rank file; by default byte_bpe_50k.tiktoken in TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"],
                                     "byte_bpe_50k.tiktoken")).read_bytes()


def encode_texts(df: DataFrame, rank_file: str | None = None, pattern: str = SPLIT_PATTERN,
                 key: str = "doc_id", text: str = "text", keep_learned: bool = True) -> DataFrame:
    """``key, ids, n_tokens, decoded``: the token ids of each whole text, and their bytes.

    Ids are little-endian unsigned 32-bit integers in one binary value, which
    ``numpy.frombuffer`` reads.  ``decoded`` is what the ids stand for, so a
    caller can verify the round trip.  Special tokens are never produced.  A
    null text counts as empty; other columns are dropped.  A Python worker keeps
    the pieces it has learned for its next task, about 80 MB at most; without
    ``keep_learned`` it leaves that memory to other stages.
    """
    ranks = _rank_file(rank_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks, pattern)
        for batch in batches:
            for part in chunks_of(batch, 1 << 21):
                ids = codec.encode(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()),
                     pa.array([len(i) // 4 for i in ids], pa.int64()),
                     pa.array(codec.decode([np.frombuffer(i, "<u4") for i in ids]), pa.binary())],
                    [key, "ids", "n_tokens", "decoded"])
        if not keep_learned:
            codec.forget()
        release_memory()

    kind = df.schema[key].dataType.simpleString()
    return df.select(F.col(key), F.col(text).cast("string").alias("text")).mapInArrow(
        encode, f"`{key}` {kind}, ids binary, n_tokens long, decoded binary")


def decode_ids(df: DataFrame, rank_file: str | None = None, key: str = "doc_id",
               ids: str = "ids") -> DataFrame:
    """``key, decoded`` for rows whose ``ids`` is an array of token ids or such a binary value.

    A null value decodes to no bytes; an id outside the vocabulary is an error.
    """
    ranks = _rank_file(rank_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks, SPLIT_PATTERN)
        for batch in batches:
            rows = [np.frombuffer(v, "<u4") if isinstance(v, bytes) else np.array(v or [], np.int64)
                    for v in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(codec.decode(rows), pa.binary())], [key, "decoded"])

    kind = df.schema[key].dataType.simpleString()
    return df.select(F.col(key), F.col(ids).alias("ids")).mapInArrow(
        decode, f"`{key}` {kind}, decoded binary")
