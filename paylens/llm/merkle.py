"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are leaves of one tree per group (such as a language), ordered by key; up to
eight neighbours make a parent.  The groups' roots make the tree above them.
Trees are built in aligned blocks of 8**4 nodes, so a task holds one block, and
what blocks return is the next layer.

A changed leaf makes a new version of its block's tree, which copies the nodes
above the leaf and shares all others.  The version goes on through the upper
layers with the digests that stand beside its block.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.storage import attach, stored
from paylens.operators.ordering import number_rows

SPAN = 8
SMALL = 20_000  # rows of a few kilobytes at most that may be broadcast


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row: per value its UTF-8 length, a colon and the text; ``-`` for null."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(framed, columns)), 256)


def joint_digest(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


@dataclass(frozen=True, slots=True)
class Node:
    """A node that never changes; versions of a tree share their common nodes."""

    digest: str
    children: tuple[Node, ...] = ()

    def replaced(self, path: list[int], digest: str) -> Node:
        """The tree with another digest at the leaf that ``path`` leads to."""
        if not path:
            return Node(digest)
        k = path[0]
        children = (*self.children[:k], self.children[k].replaced(path[1:], digest),
                    *self.children[k + 1:])
        return Node(joint_digest(*(c.digest for c in children)), children)

    def beside(self, path: list[int]) -> tuple[list[str], list[str]]:
        """What stands left and right of the path at each level, from the leaf up."""
        left, right, node = [], [], self
        for k in path:
            left.append("".join(c.digest for c in node.children[:k]))
            right.append("".join(c.digest for c in node.children[k + 1:]))
            node = node.children[k]
        return left[::-1], right[::-1]


def grow(digests: list[str], size: int, levels: int) -> tuple[Node, int]:
    """The tree over a block and its height; ``size`` is the number of nodes in the whole layer.

    A layer of one block is joined until one node is left, a block of a larger
    layer ``levels`` times, as often as a full one.
    """
    nodes, height = [Node(d) for d in digests], 0
    while len(nodes) > 1 if size <= SPAN ** levels else height < levels:
        runs = [tuple(nodes[i:i + SPAN]) for i in range(0, len(nodes), SPAN)]
        nodes = [Node(joint_digest(*(n.digest for n in run)), run) for run in runs]
        height += 1
    return nodes[0], height


def path_to(place: int, height: int) -> list[int]:
    """Which child to take at each level of a block's tree to reach a place."""
    return [place // SPAN ** level % SPAN for level in range(height - 1, -1, -1)]


def _block(levels: int) -> Column:
    return F.floor(F.col("place") / SPAN ** levels).alias("block")


def block_roots(nodes: DataFrame, levels: int) -> DataFrame:
    """The next layer of ``tree, size, place, digest``: a node for each block."""
    def root(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        size, place = int(rows["size"].iloc[0]), int(rows["place"].iloc[0])
        return pd.DataFrame({
            "tree": rows["tree"].iloc[:1], "size": [math.ceil(size / SPAN ** levels)],
            "place": [place // SPAN ** levels],
            "digest": [grow(rows["digest"].tolist(), size, levels)[0].digest]})

    return stored(nodes.select("tree", "size", "place", "digest").groupBy("tree", _block(levels))
                  .applyInPandas(root, "tree long, size long, place long, digest string"), "layer")


def rooted(nodes: DataFrame, most: int, levels: int) -> DataFrame:
    """``tree, place, root, left, right`` of a layer whose trees have at most ``most`` nodes.

    ``left`` and ``right`` are what stands beside a node and its ancestors.
    """
    if most <= 1:
        none = F.array().cast("array<string>")
        return nodes.select("tree", "place", F.col("digest").alias("root"), none.alias("left"),
                            none.alias("right"))

    def place_nodes(rows: pd.DataFrame, parent: pd.DataFrame) -> pd.DataFrame:
        rows, above = rows.sort_values("place"), parent.iloc[0]
        tree, height = grow(rows["digest"].tolist(), int(rows["size"].iloc[0]), levels)
        beside = [tree.beside(path_to(p, height)) for p in rows["place"]]
        return pd.DataFrame({
            "tree": rows["tree"], "place": rows["place"], "root": above["root"],
            "left": [[*b[0], *above["left"]] for b in beside],
            "right": [[*b[1], *above["right"]] for b in beside]})

    upper = rooted(block_roots(nodes, levels), math.ceil(most / SPAN ** levels), levels)
    return stored(nodes.groupBy("tree", _block(levels)).cogroup(
        upper.groupBy("tree", F.col("place").alias("block"))).applyInPandas(
        place_nodes, "tree long, place long, root string, left array<string>, right array<string>"),
        "placed")


def manifest(docs: DataFrame, columns: list[str], key: str = "doc_id", group: str = "lang",
             found: dict[str, Column] | None = None, levels: int = 4) -> DataFrame:
    """``key, leaf, subroot, root, left, right, folded_root, verified`` for every row.

    ``leaf`` is the digest of the row's ``columns``, ``subroot`` that of its
    group and ``root`` that of the dataset.  ``left`` and ``right`` prove the
    leaf: put between them level by level, it hashes to the root.  ``found``
    gives columns as they are found later; ``folded_root`` follows from the row
    with these and the recorded proof, and ``verified`` tells whether it is the
    root.

    Within a group rows are ordered by key, nulls first, then by digest, so that
    repeated rows give the same tree at every run.  Groups are ordered by name,
    null first.  A task builds ``levels`` levels of a tree at once.
    """
    now = found or {}
    leaves = stored(docs.select(
        F.col(key).alias("key"), F.col(group).cast("string").alias("name"),
        row_digest([F.col(c) for c in columns]).alias("digest"),
        row_digest([now.get(c, F.col(c)) for c in columns]).alias("found"),
        F.monotonically_increasing_id().alias("row")), "leaves")
    ordered = stored(number_rows(leaves, ["name", "key", "digest", "row"]), "ordered")
    groups = stored(ordered.groupBy("name").agg(
        F.min("row_no").alias("tree"), F.count(F.lit(1)).alias("size")), "groups")
    count, most = groups.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()
    # A group is named by its first row's number, which no null can hide from a join.
    same = ordered["name"].eqNullSafe(groups["name"])
    leaves = ordered.join(F.broadcast(groups) if count <= SMALL else groups, same).select(
        "tree", "size", (F.col("row_no") - F.col("tree")).alias("place"),
        F.col("key").cast("string").alias("key"), "digest", "found")

    blocks = rooted(block_roots(leaves, levels), math.ceil(most / SPAN ** levels), levels)
    subroots = stored(
        number_rows(blocks.where("place = 0").select(F.col("tree").alias("own"), "root"), ["own"], "no")
        .select(F.lit(0).cast("long").alias("tree"), F.lit(count).cast("long").alias("size"),
                (F.col("no") - 1).alias("place"), F.col("root").alias("digest"), "own"), "subroots")
    own = subroots.select("place", "own", "digest")
    top = stored(rooted(subroots, count, levels).join(own, "place").select(
        F.col("own").alias("tree"), F.col("digest").alias("subroot"), F.col("root").alias("top"),
        F.col("left").alias("top_left"), F.col("right").alias("top_right")), "top")
    above = attach(blocks, top, ["tree"], "inner", SMALL).select(
        "tree", F.col("place").alias("block"), "subroot", F.col("top").alias("root"),
        F.concat("left", "top_left").alias("left"), F.concat("right", "top_right").alias("right"))

    def versions(rows: pd.DataFrame, parent: pd.DataFrame) -> pd.DataFrame:
        rows, up = rows.sort_values("place"), parent.iloc[0]
        tree, height = grow(rows["digest"].tolist(), int(rows["size"].iloc[0]), levels)
        left, right, folded = [], [], []
        for place, digest in zip(rows["place"], rows["found"]):
            path = path_to(place, height)
            below = tree.beside(path)
            left.append([*below[0], *up["left"]])
            right.append([*below[1], *up["right"]])
            now = tree.replaced(path, digest).digest
            for a, b in zip(up["left"], up["right"]):
                now = joint_digest(a, now, b)
            folded.append(now)
        return pd.DataFrame({"key": rows["key"], "leaf": rows["digest"], "subroot": up["subroot"],
                             "root": up["root"], "left": left, "right": right, "folded_root": folded})

    return leaves.groupBy("tree", _block(levels)).cogroup(above.groupBy("tree", "block")).applyInPandas(
        versions, "key string, leaf string, subroot string, root string, left array<string>, "
                  "right array<string>, folded_root string").select(
        F.col("key").cast(docs.schema[key].dataType).alias(key), "leaf", "subroot", "root", "left",
        "right", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
