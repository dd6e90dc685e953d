"""How filters overlap: what each one removes in every order in which they can be applied.

A document's failures form a mask of one bit per filter.  Per part of the corpus
the masks are counted, and the counts make a decision diagram: a level per
filter, two branches per node, and on each node the documents below it.
Swapping adjacent levels leads from one order of the filters to the next; the
path on which everything passes then shows what every step keeps and removes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.storage import attach, chunks_of, stored

FILTERS = "ABCDE"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"


def text_failures(text: bytes, chars: int) -> int:
    """Failures of one text by its own rules, as a mask; ``text`` is UTF-8 of ``chars`` characters.

    Words stand between ASCII white space.  Bit 0: under 200 words.  Bit 1:
    fewer distinct words than half of all.  Bit 2: over 2% capitals A-Z.
    Bit 3: holds any of ``#$%&*|``.
    """
    words = text.split()  # bytes are split at ASCII white space only
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return ((len(words) < 200)
            | (100 * len(set(words)) < 50 * len(words)) << 1
            | (100 * capitals > 2 * chars) << 2
            | any(s in text for s in SYMBOLS) << 3)


def failure_masks(docs: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source"
                  ) -> DataFrame:
    """``id, part, fails``: the failure mask of every document; bit 4 marks a repeated text.

    A text is repeated when a smaller key has the same one.  A null text counts
    as empty and a null part as an empty name; a row without a key neither is
    a repetition nor makes others one.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in chunks_of(whole):
                texts = batch.column(2)
                raw = texts.cast(pa.binary()).to_pylist()
                fails = [text_failures(t, n) for t, n in zip(raw, pc.utf8_length(texts).to_pylist())]
                same = [hashlib.blake2b(t, digest_size=16).digest() for t in raw]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(fails, pa.int32()),
                     pa.array(same, pa.binary())], ["id", "part", "fails", "digest"])

    def filled(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit(""))

    kind = docs.schema[key].dataType.simpleString()
    judged = stored(docs.select(F.col(key).alias("id"), filled(part).alias("part"),
                                filled(text).alias("text"))
                    .mapInArrow(judge, f"id {kind}, part string, fails int, digest binary"), "failures")
    first = stored(judged.groupBy("digest").agg(F.min("id").alias("first"), F.count("id").alias("n"))
                   .where("n > 1").drop("n"), "copied-texts")
    repeated = F.coalesce(F.col("id") > F.col("first"), F.lit(False)).cast("int")
    return attach(judged, first, ["digest"]).select(
        "id", "part", (F.col("fails") + 16 * repeated).alias("fails"))


class Node:
    """A node of the diagram: what lies below it, and the branches on passing and on failing."""

    __slots__ = ("weight", "passed", "failed")

    def __init__(self, passed: Node, failed: Node):
        self.weight = passed.weight + failed.weight
        self.passed, self.failed = passed, failed


class Leaf:
    __slots__ = ("weight",)

    def __init__(self, weight: np.ndarray):
        self.weight = weight


class FailureDiagram:
    """A count-weighted decision diagram of failure masks.

    ``counts`` has a row of counts for each mask, the first filter being the
    lowest bit.  Every path visits every level; equal nodes of a level are shared.
    """

    def __init__(self, counts: np.ndarray, filters: str = FILTERS):
        self.order = list(filters)
        leaves: dict[bytes, Leaf] = {}
        nodes = [leaves.setdefault(row.tobytes(), Leaf(row)) for row in counts]
        self.levels: list[list[Node]] = []
        for level in range(len(filters) - 1, -1, -1):  # the last filter, the highest bit, is lowest
            shared: dict[tuple[int, int], Node] = {}
            half = 1 << level
            nodes = [self._shared(shared, nodes[i], nodes[i + half]) for i in range(half)]
            self.levels.insert(0, list(shared.values()))
        self.root = nodes[0]

    @staticmethod
    def _shared(known: dict[tuple[int, int], Node], passed: Node, failed: Node) -> Node:
        pair = id(passed), id(failed)
        if pair not in known:
            known[pair] = Node(passed, failed)
        return known[pair]

    def swap(self, level: int) -> None:
        """Exchange the filters of a level and the next; nodes above and below stay as they are."""
        shared: dict[tuple[int, int], Node] = {}
        for node in self.levels[level]:
            x, y = node.passed, node.failed
            node.passed = self._shared(shared, x.passed, y.passed)
            node.failed = self._shared(shared, x.failed, y.failed)
        self.levels[level + 1] = list(shared.values())
        self.order[level:level + 2] = self.order[level + 1], self.order[level]

    def steps(self) -> list[tuple[str, np.ndarray, np.ndarray]]:
        """``filter, kept, removed`` of each step in the present order."""
        out, node = [], self.root
        for name in self.order:
            out.append((name, node.passed.weight, node.failed.weight))
            node = node.passed
        return out


def adjacent_swaps(n: int) -> Iterator[int]:
    """Positions whose swaps, one after another, lead through all orders of ``n`` things."""
    if n > 1:
        down = True
        for inner in [*adjacent_swaps(n - 1), None]:
            yield from range(n - 2, -1, -1) if down else range(n - 1)
            if inner is not None:
                yield inner + down  # the last thing now stands before or behind the others
            down = not down


REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
          "unique_fails long, good_lost long, toxic_lost long, shapley long")


def order_report(counts: pd.DataFrame, filters: str = FILTERS) -> pd.DataFrame:
    """A row for each order of the filters and each step, from the mask counts of one part."""
    weights = np.zeros((1 << len(filters), 3), np.int64)
    weights[counts["fails"].to_numpy()] = counts[["n", "good", "toxic"]]
    diagram = FailureDiagram(weights, filters)
    runs = {"".join(diagram.order): diagram.steps()}
    for level in adjacent_swaps(len(filters)):
        diagram.swap(level)
        runs["".join(diagram.order)] = diagram.steps()
    removed = {f: [int(r[0]) for steps in runs.values() for name, _, r in steps if name == f]
               for f in filters}
    fails = {steps[0][0]: int(steps[0][2][0]) for steps in runs.values()}
    alone = {steps[-1][0]: int(steps[-1][2][0]) for steps in runs.values()}
    return pd.DataFrame(
        [(counts["part"].iloc[0], order, step, kept[0], lost[0], fails[name] - lost[0], alone[name],
          lost[1], lost[2], sum(removed[name]))
         for order, steps in sorted(runs.items())
         for step, (name, kept, lost) in enumerate(steps, 1)],
        columns=[c.split()[0] for c in REPORT.split(", ")])


def audit_filters(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  part: str = "source") -> DataFrame:
    """What each filter removes, per part of the corpus, order of the filters and step.

    ``kept`` and ``removed`` count documents after and in the step.
    ``redundant`` fail its filter but went earlier, ``unique_fails`` fail no
    other filter; ``good_lost`` and ``toxic_lost`` are removed documents with
    label ``quality`` or ``toxic`` 1.  ``shapley`` is what the filter removes
    summed over all orders: divided by their number, its fair share.

    Only mask counts are gathered, at most 32 rows for each part.  Repeated
    rows count each; without documents there are no rows.
    """
    marks = stored(labels.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"),
        F.max((F.col("toxic") == 1).cast("int")).alias("toxic")), "marks")
    counts = (attach(failure_masks(docs, key, text, part), marks, ["id"]).groupBy("part", "fails")
              .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                   F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
    return counts.groupBy("part").applyInPandas(lambda rows: order_report(rows), REPORT)
