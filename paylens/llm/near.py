"""Near-duplicate join: documents whose sets of word shingles are similar.

1. Equal texts form one class.  MinHash bands of each class bring possible
   partners together in buckets; buckets that begin near each other form groups.
2. Within a group, blocks of bounded size are compared pair by pair.  MinHash
   values are compared a few at a time, and a pair is dropped once the posterior
   probability that it reaches the threshold falls below a tolerance.  The
   similarity of the rest is computed exactly.
3. Blocks report links per text and one edge per linked text, never pairs, so
   the output stays linear however many near copies a group holds.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.storage import attach, chunks_of, stored
from paylens.llm.words import chunks, mixed, shingles, word_hashes

BANDS, ROWS = 28, 5
STEP = 20
BLOCK_TEXTS = 256
BLOCK_SHINGLES = 1_000_000
EDGES_A_TASK = 100_000
_HASHES = BANDS * ROWS
_FACTORS = mixed(np.arange(1, _HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_OFFSETS = mixed(np.arange(1001, _HASHES + 1001, dtype=np.uint64))


def minhash(found: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the shingles."""
    least = np.full(_HASHES, np.iinfo(np.uint64).max, np.uint64)
    for first in range(0, len(found), 2048):
        part = found[None, first:first + 2048] * _FACTORS[:, None] + _OFFSETS[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return least


def _texts(values: list[str | None]) -> Iterator[tuple[bytes, np.ndarray]]:
    """Digest of the word sequence and the shingles of each text."""
    for part in chunks(values):
        words, begins = word_hashes(part)
        for a, b in zip(begins[:-1], begins[1:]):
            own = words[a:b]
            yield hashlib.blake2b(own.tobytes(), digest_size=16).digest(), own


def signatures(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``id, digest, n, bands`` for every row; texts without words have no bands."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in chunks_of(whole):
                rows = []
                for digest, words in _texts(batch.column(1).to_pylist()):
                    found = shingles(words)
                    total = np.zeros(BANDS, np.uint64)
                    if len(found):
                        for column in minhash(found).reshape(BANDS, ROWS).T:
                            total = mixed(total + column)
                    rows.append((digest, len(found),
                                 total.view(np.int64).tolist() if len(found) else []))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(c, t) for c, t in zip(
                        zip(*rows), (pa.binary(), pa.int64(), pa.list_(pa.int64()))))],
                    ["id", "digest", "n", "bands"])

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text")
                       ).mapInArrow(sign, "id long, digest binary, n long, bands array<long>")


def components(edges: DataFrame) -> DataFrame:
    """``id, root``: the smallest id that each node is connected to.

    Alternates two steps that hang every node on the smallest neighbour it knows
    of, among larger and among smaller neighbours, until nothing moves.  The
    number of steps grows with the logarithm of the longest path.
    """
    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())

    def pair(a: str, b: str) -> Column:
        return F.struct(F.col(a).alias("a"), F.col(b).alias("b"))

    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "edges")
    before, now = None, state(edges)
    while before != now:
        tasks = math.ceil((now[0] + 1) / EDGES_A_TASK)  # steps never add edges
        both = edges.select(F.inline(F.array(pair("a", "b"), pair("b", "a"))))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = stored(both.join(least, "a").where("b > a")
                       .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
                       .coalesce(tasks), "edges")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(large.join(least, "a")
                       .select(F.inline(F.array(pair("a", "m"), pair("b", "m")))).where("a <> b")
                       .distinct().coalesce(tasks), "edges")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))


@lru_cache
def least_matches(threshold: float, tolerance: float) -> list[int]:
    """For each number of compared hashes, the fewest matches that keep a pair.

    With a uniform prior, the similarity after ``m`` of ``n`` matches has a beta
    posterior, and its upper tail at the threshold is a binomial sum.
    """
    out = []
    for n in range(STEP, _HASHES + 1, STEP):
        tail, m = 0.0, -1
        while tail < tolerance:
            m += 1
            tail += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray], threshold: float,
                  tolerance: float, wanted: np.ndarray) -> np.ndarray:
    """Which ``wanted`` pairs of ``left`` and ``right`` reach the threshold, as a matrix of booleans."""
    a, b = (np.array([minhash(s) for s in side]) for side in (left, right))
    i, j = np.nonzero(wanted)
    equal = np.zeros(len(i), np.int64)
    for k, least in enumerate(least_matches(threshold, tolerance)):
        part = slice(k * STEP, (k + 1) * STEP)
        for column in range(part.start, part.stop):
            equal += a[i, column] == b[j, column]
        alive = equal >= least
        i, j, equal = i[alive], j[alive], equal[alive]
    out = np.zeros((len(a), len(b)), bool)
    if len(i):
        rows, columns = np.unique(i), np.unique(j)
        own = [left[x] for x in rows] + [right[x] for x in columns]
        sizes = np.array([len(s) for s in own])
        _, code, times = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
        shared = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[code]
        owner = np.repeat(np.arange(len(own)), sizes)
        order = np.argsort(shared, kind="stable")
        shared, owner = shared[order], owner[order]
        both = np.zeros((len(rows), len(columns)), np.float64)
        for first in range(0, int(times.size and shared.max(initial=-1)) + 1, 4096):
            a, b = np.searchsorted(shared, [first, first + 4096])
            held = np.zeros((len(own), 4096), np.float32)
            held[owner[a:b], shared[a:b] - first] = 1
            both += held[:len(rows)] @ held[len(rows):].T
        union = sizes[:len(rows), None] + sizes[None, len(rows):] - both
        x, y = np.searchsorted(rows, i), np.searchsorted(columns, j)
        good = both[x, y] >= threshold * union[x, y] - 1e-9
        out[i[good], j[good]] = True
    return out


def first_meetings(groups: list[np.ndarray], group: int, cut: int) -> np.ndarray:
    """Which of the first ``cut`` texts and the others share no group before this one."""
    names, code = np.unique(np.concatenate(groups), return_inverse=True)
    member = np.zeros((len(groups), len(names)), np.float32)
    member[np.repeat(np.arange(len(groups)), [len(g) for g in groups]), code] = 1
    member = member[:, names < group]
    return member[:cut] @ member[cut:].T == 0


def _links(rows: pd.DataFrame, threshold: float, tolerance: float) -> pd.DataFrame:
    """Links of each text between two blocks (or within one), and its smallest linked id."""
    rows = rows.drop_duplicates(["block", "id"]).sort_values(["block", "id"])
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    cut = int((rows["block"] == rows["block"].iloc[0]).sum())
    inner = rows["left"].iloc[0] == rows["right"].iloc[0]
    if not inner and cut == len(rows):
        return pd.DataFrame({"id": [], "links": [], "root": []}).astype("int64")
    n, linked = len(rows), np.zeros((len(rows), len(rows)), bool)
    groups, group = rows["own"].tolist(), int(rows["group"].iloc[0])
    if inner:
        wanted = np.triu(first_meetings(groups * 2, group, n), 1)
        linked[:] = similar_pairs(sets, sets, threshold, tolerance, wanted)
    else:
        wanted = first_meetings(groups, group, cut)
        linked[:cut, cut:] = similar_pairs(sets[:cut], sets[cut:], threshold, tolerance, wanted)
    linked |= linked.T
    ids, root = rows["id"].to_numpy(), np.arange(n)
    by_id = np.argsort(np.argsort(ids))
    root = by_id.copy()
    while True:
        new = np.minimum(root, np.where(linked, root[None, :], n).min(axis=1))
        if (new == root).all():
            break
        root = new
    found = linked.any(axis=1)
    return pd.DataFrame({"id": ids[found], "links": (linked @ rows["copies"].to_numpy())[found],
                         "root": np.sort(ids)[root[found]]})


def candidate_groups(classes: DataFrame) -> DataFrame:
    """``id, group``: texts that share a bucket share a group; a text may be in several.

    A bucket's group is the smallest id that meets the bucket's first text
    anywhere.  The buckets of one set of copies so fall together, while chains of
    texts that merely resemble their neighbours stay in small groups.
    """
    banded = classes.select("id", F.posexplode("bands").alias("band", "bucket"))
    buckets = stored(banded.groupBy("band", "bucket").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("size")).where("size > 1")
        .drop("size"), "buckets")
    shared = stored(attach(banded, buckets, ["band", "bucket"], "inner").select("id", "first").distinct(),
                    "shared")
    homes = stored(shared.groupBy("id").agg(F.min("first").alias("group"))
                   .withColumnRenamed("id", "first"), "homes")
    return stored(attach(shared, homes, ["first"], "inner").select("id", "group").distinct(), "groups")


def near_duplicates(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-6,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, class_id, n_links, copy_of`` for every row.

    Two documents are linked when the Jaccard similarity of their sets of
    five-word shingles is at least ``threshold``; a shorter text is one shingle.
    ``class_id`` is the smallest key that a document is linked to, directly or
    over others, ``n_links`` the number of documents linked to it directly, and
    ``copy_of`` the smallest key with the same words.  Texts without words, and
    rows without a key, are linked to nothing.  At a similarity of exactly 0.8
    the bands miss one pair in 60,000; higher ones practically none.
    """
    signed = stored(signatures(docs, key, text), "signatures")
    classes = stored(
        signed.where("n > 0 AND id IS NOT NULL").groupBy("digest")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("n").alias("n"),
             F.first("bands").alias("bands")), "classes")
    groups = candidate_groups(classes)
    parts = stored(groups.join(classes.select("id", "n"), "id").groupBy("group").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("parts")),
        "parts")
    member = stored(attach(groups, parts, ["group"], "inner").groupBy("id").agg(
        F.collect_list(F.struct("group", "parts")).alias("groups"))
        .join(classes.select("id", "digest", "copies"), "id"), "members")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in chunks_of(whole):
                found = [shingles(words).tobytes() if digest == own else None
                         for (digest, words), own in zip(_texts(batch.column("text").to_pylist()),
                                                         batch.column("digest").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c) for c in ("id", "copies", "groups")]
                    + [pa.array(found, pa.binary())], ["id", "copies", "groups", "shingles"])

    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    block = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    blocks = (attach(texts, member, ["id"], "inner")
              .mapInArrow(cut, "id long, copies long, groups array<struct<group: long, parts: int>>, "
                               "shingles binary").where("shingles IS NOT NULL")
              .select("id", "copies", "shingles", F.col("groups.group").alias("own"), F.inline("groups"))
              .withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .withColumn("left", F.least("block", "other"))
              .withColumn("right", F.greatest("block", "other")))
    found = stored(blocks.groupBy("group", "left", "right").applyInPandas(
        lambda rows: _links(rows, threshold, tolerance), "id long, links long, root long"), "links")
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    linked = stored(
        classes.select("digest", "id", "copies").join(links, "id", "left").join(roots, "id", "left")
        .where("copies > 1 OR links IS NOT NULL")
        .select("digest", F.col("id").alias("copy_of"), F.coalesce("root", "id").alias("class_id"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "linked")
    own = F.col("id").isNotNull()
    return attach(signed.select("id", "digest"), linked, ["digest"]).select(
        F.col("id").alias(key), F.when(own, F.coalesce("class_id", "id")).alias("class_id"),
        F.when(own, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        F.when(own, F.coalesce("copy_of", "id")).alias("copy_of"))
