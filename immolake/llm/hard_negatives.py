"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive.

Scores are inner products of whole-numbered vectors, so they are exact.  The rows
are sorted into a tree: each node has several split points, a row goes to the
nearest one, and each split point stores the range of its distances to the rows
below every sibling.  A window of scores is a ring around the anchor; a sibling
whose range misses the ring, seen from any split point, is left out.  The leaves
that remain are compared exhaustively, in blocks.

Split points come from a bounded sample; the ranges cover every row, so the tree
decides how much is compared and never what is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immolake.llm.common import Scratch, broadcast_small

STEPS = 256
POSITIVES = 5
NEGATIVES = 5
# A negative scores at least this share, in percent, of its positive.
LEAST_PERCENT = 80
FIT_ROWS = 4096
SPLITS = 8
LEAF_ROWS = 4096
# Numbers in a block of rows or of anchors that meet in a task.
BLOCK_VALUES = 2_000_000


@dataclass
class Node:
    """Split points, what lies below each (a node, or ~leaf), and the extent of the rows there."""

    points: np.ndarray
    below: list[int]
    nearest: np.ndarray  # by split point and sibling: distances from the point to the sibling's rows
    farthest: np.ndarray
    shortest: np.ndarray  # by sibling: squared lengths of its rows
    longest: np.ndarray


@dataclass
class Tree:
    nodes: list[Node]
    leaves: int


def _distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(np.square(rows - p).sum(axis=1)) for p in points], axis=1)


def grow(sample: np.ndarray, total: int) -> Tree:
    """A tree over ``sample`` whose leaves would hold about ``LEAF_ROWS`` of ``total`` rows."""
    tree = Tree([], 0)

    def place(part: np.ndarray) -> int:
        points = part[:1]
        if len(part) * total > LEAF_ROWS * len(sample) and len(part) >= 4 * SPLITS:
            # each further point is the one farthest from those before it
            away = _distances(part, points)[:, 0]
            while len(points) < SPLITS and away.max() > 0:
                points = np.vstack([points, part[away.argmax()]])
                away = np.minimum(away, _distances(part, points[-1:])[:, 0])
        if len(points) < 2:
            tree.leaves += 1
            return ~(tree.leaves - 1)
        at, n = len(tree.nodes), len(points)
        tree.nodes.append(Node(points, [], np.full((n, n), np.inf), np.full((n, n), -np.inf), np.full(n, np.inf), np.full(n, -np.inf)))
        nearest = _distances(part, points).argmin(axis=1)
        tree.nodes[at].below = [place(part[nearest == k]) for k in range(n)]
        return at

    place(sample)
    return tree


def descend(tree: Tree, rows: np.ndarray, measure: bool = False) -> np.ndarray:
    """The leaf of each row; with ``measure`` the nodes' extents grow to cover the rows."""
    leaf = np.zeros(len(rows), dtype=np.int64)
    open_ = [(0, np.arange(len(rows)))] if tree.nodes else []
    while open_:
        at, members = open_.pop()
        node = tree.nodes[at]
        distances = _distances(rows[members], node.points)
        nearest = distances.argmin(axis=1)
        for k, below in enumerate(node.below):
            there = nearest == k
            if not there.any():
                continue
            if measure:
                node.nearest[:, k] = np.minimum(node.nearest[:, k], distances[there].min(axis=0))
                node.farthest[:, k] = np.maximum(node.farthest[:, k], distances[there].max(axis=0))
                lengths = np.square(rows[members[there]]).sum(axis=1)
                node.shortest[k] = min(node.shortest[k], lengths.min())
                node.longest[k] = max(node.longest[k], lengths.max())
            if below < 0:
                leaf[members[there]] = ~below
            else:
                open_.append((below, members[there]))
    return leaf


def reachable(tree: Tree, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether each leaf can hold a row that scores from ``low`` to ``high`` with each anchor."""
    reached = np.zeros((len(anchors), tree.leaves), dtype=bool)
    if not tree.nodes:
        reached[:] = True
        return reached
    lengths = np.square(anchors).sum(axis=1)
    open_ = [(0, np.arange(len(anchors)))]
    while open_:
        at, members = open_.pop()
        node = tree.nodes[at]
        distance = _distances(anchors[members], node.points)[:, :, None]
        length = lengths[members, None]
        # squared distance = both squared lengths less twice the score; the margin covers rounding
        margin = 1e-6 * (1 + length + np.abs(node.longest))
        outer = length + node.longest - 2 * low[members, None] + margin
        inner = length + node.shortest - 2 * high[members, None] - margin
        ring = np.sqrt(np.maximum(outer, 0))[:, None, :]
        hole = np.sqrt(np.maximum(inner, 0))[:, None, :]
        slack = 1e-6 * (1 + distance)
        meets = ((distance - ring <= node.farthest + slack) & (distance + ring >= node.nearest - slack)
                 & (distance + node.farthest >= hole - slack)).all(axis=1) & (outer >= 0)
        for k, below in enumerate(node.below):
            there = members[meets[:, k]]
            if below < 0:
                reached[there, ~below] = True
            elif len(there):
                open_.append((below, there))
    return reached


def matrix(vectors, width: int) -> np.ndarray:
    """The vectors as rows, shorter ones followed by zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def _products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point while every sum is below 2**53, else in whole numbers."""
    if np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * rows.shape[1] < 2**53:
        return (anchors @ rows.T).astype(np.int64)
    return anchors.astype(np.int64) @ rows.astype(np.int64).T


def _best(scores: np.ndarray, ids: np.ndarray, among: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores among the marked ones, ties by smaller id."""
    at = np.flatnonzero(among)
    if len(at) > n:
        least = np.partition(scores[at], len(at) - n)[len(at) - n]
        at = at[scores[at] >= least]
    return at[np.lexsort((ids[at], -scores[at]))][:n]


def _wanted(label: int, anchor: int, asked: np.ndarray | None, scores: np.ndarray, ids: np.ndarray,
            labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For an anchor, what it asks for and the places of the best answers: positives, or negatives for each score in ``asked``."""
    if asked is None:
        yield 0, _best(scores, ids, (labels == label) & (ids != anchor), POSITIVES)
        return
    other = labels != label
    for k, positive in enumerate(asked):
        inside = other & (100 * scores >= LEAST_PERCENT * positive) & (scores <= positive)
        yield k, _best(scores, ids, inside, NEGATIVES)


def _asks(tree: Tree, blocks: np.ndarray, sample: tuple, width: int, anchor_blocks: int):
    """A row for each block of rows that can hold an answer for an anchor.

    The answers within the sample bound what the others must reach.
    """
    ids, labels, vectors = sample

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.iloc[at:at + 1024]
                anchors = matrix(part["vector"].tolist(), width)
                scores = _products(anchors, vectors)
                reached = np.zeros((len(part), tree.leaves), dtype=bool)
                owner, low, high = [], [], []
                for r, (anchor, label, asked) in enumerate(zip(part["vec_id"], part["label"], part["asked"])):
                    for k, best in _wanted(label, anchor, asked, scores[r], ids, labels):
                        full = len(best) == (POSITIVES if asked is None else NEGATIVES)
                        owner.append(r)
                        low.append(scores[r][best[-1]] if full else -np.inf if asked is None else LEAST_PERCENT / 100 * asked[k])
                        high.append(np.inf if asked is None else asked[k])
                if owner:
                    found = reachable(tree, anchors[owner], np.array(low, dtype=float), np.array(high, dtype=float))
                    np.logical_or.at(reached, np.array(owner), found)
                row, leaf = np.nonzero(reached)
                row, leaf = np.repeat(row, blocks[leaf]), np.repeat(leaf, blocks[leaf])
                first = np.r_[True, (row[1:] != row[:-1]) | (leaf[1:] != leaf[:-1])] if len(row) else np.empty(0, bool)
                count = np.arange(len(row))
                block = count - np.maximum.accumulate(np.where(first, count, 0)) if len(row) else count
                out = part.iloc[row].reset_index(drop=True)
                out["leaf"], out["block"] = leaf, block
                out["turn"] = out["vec_id"] % anchor_blocks
                yield out
    return run


def _answer(width: int):
    """Best answers of one block of rows for the anchors that ask it."""
    def run(asks: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asks) and len(rows):
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            vectors = matrix(rows["vector"].tolist(), width)
            chunk = max(1, BLOCK_VALUES // len(rows))
            for at in range(0, len(asks), chunk):
                part = asks.iloc[at:at + chunk]
                scores = _products(matrix(part["vector"].tolist(), width), vectors)
                for r, (anchor, label, asked) in enumerate(zip(part["vec_id"], part["label"], part["asked"])):
                    for k, best in _wanted(label, anchor, asked, scores[r], ids, labels):
                        out += [(anchor, k, ids[b], scores[r][b]) for b in best]
        return pd.DataFrame(out, columns=["anchor_id", "place", "vec_id", "score"]).astype("int64")
    return run


class Index:
    """The tree over all rows, which stay in a written table by leaf and block."""

    def __init__(self, scratch: Scratch, rows: DataFrame):
        self.scratch = scratch
        spark = scratch.spark
        size = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
        self.total, self.width = size[0], max(1, size[1] or 1)
        chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ROWS).collect()
        width = self.width
        self.sample = (np.array([r.vec_id for r in chosen], dtype=np.int64), np.array([r.label for r in chosen], dtype=np.int64),
                       matrix([r.vector for r in chosen], width))
        self.tree = tree = grow(self.sample[2], self.total)

        def leaves(batches):
            for batch in batches:
                batch["leaf"] = descend(tree, matrix(batch["vector"].tolist(), width))
                yield batch

        def extents(batches):
            for batch in batches:
                descend(tree, matrix(batch["vector"].tolist(), width), measure=True)
            yield pd.DataFrame([(at, i, k, node.nearest[i, k], node.farthest[i, k], node.shortest[k], node.longest[k])
                                for at, node in enumerate(tree.nodes) for i in range(len(node.points)) for k in range(len(node.points))],
                               columns=["node", "point", "sibling", "nearest", "farthest", "shortest", "longest"])

        placed = scratch.keep(rows.mapInPandas(leaves, "vec_id long, label long, vector array<double>, leaf long"), "leaves")
        measured = placed.select("vector").mapInPandas(
            extents, "node int, point int, sibling int, nearest double, farthest double, shortest double, longest double")
        # as many rows as the tree has pairs of siblings
        for r in measured.groupBy("node", "point", "sibling").agg(
                F.min("nearest").alias("nearest"), F.max("farthest").alias("farthest"), F.min("shortest").alias("shortest"),
                F.max("longest").alias("longest")).collect():
            node = tree.nodes[r.node]
            node.nearest[r.point, r.sibling], node.farthest[r.point, r.sibling] = r.nearest, r.farthest
            node.shortest[r.sibling], node.longest[r.sibling] = r.shortest, r.longest
        self.blocks = np.ones(tree.leaves, dtype=np.int64)
        for r in placed.groupBy("leaf").count().collect():
            self.blocks[r.leaf] = -(-r["count"] * self.width // BLOCK_VALUES)
        sizes = F.element_at(F.lit(self.blocks.tolist()), (F.col("leaf") + 1).cast("int"))
        self.rows = placed.withColumn("block", F.pmod(F.xxhash64("vec_id"), sizes))

    def search(self, anchors: DataFrame) -> DataFrame:
        """(anchor_id, place, vec_id, score, rank): the best answers for ``anchors`` (vec_id, label, vector, asked)."""
        n = anchors.count()
        asks = self.scratch.keep(anchors.select("vec_id", "label", "vector", "asked").mapInPandas(
            _asks(self.tree, self.blocks, self.sample, self.width, max(1, -(-n * self.width // BLOCK_VALUES))),
            "vec_id long, label long, vector array<double>, asked array<long>, leaf long, block long, turn long"), "asks")
        tile = ["leaf", "block", "turn"]
        met = self.scratch.keep(asks.select(*tile).distinct(), "tiles")
        rows = self.rows.join(broadcast_small(met), ["leaf", "block"])
        found = asks.groupBy(*tile).cogroup(rows.groupBy(*tile)).applyInPandas(
            _answer(self.width), "anchor_id long, place long, vec_id long, score long")
        best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
        return (found.withColumn("rank", F.row_number().over(best))
                .where(F.col("rank") <= max(POSITIVES, NEGATIVES)))


def whole_steps(vector: Column) -> Column:
    """Each component in whole steps of 1/``STEPS``, rounded down."""
    return F.transform(vector.cast("array<double>"), lambda x: F.floor(x * STEPS).cast("double"))


def mine(vectors: DataFrame, anchors: Column) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from ``vectors`` (vec_id, embedding, label).

    Rows for which ``anchors`` holds are anchors.  Their positives are the
    ``POSITIVES`` rows of the same label with the highest scores, and each positive
    has up to ``NEGATIVES`` rows of other labels that score at most as high as it and
    at least ``LEAST_PERCENT`` as high, the highest first; ties go to the smaller
    vec_id.  Rows with a null vec_id, label or vector, or with a null or non-finite
    component, take no part.  Of rows with the same vec_id the smallest counts.  A
    shorter vector is read as if followed by zeros.  Scores must fit a long.  An empty
    table gives an empty one; other columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession, "hard-negatives")
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & good)
    rows = scratch.keep(
        known.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.struct(F.xxhash64("label").alias("label"), whole_steps(F.col("embedding")).alias("vector"))).alias("r"))
        .select("vec_id", "r.*"), "rows")
    index = Index(scratch, rows)
    asking = rows.where(anchors)
    found = scratch.keep(index.search(asking.withColumn("asked", F.lit(None).cast("array<long>"))), "positives")
    positives = found.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives"))
    asked = scratch.keep(asking.join(positives, F.col("vec_id") == F.col("anchor_id"))
                         .withColumn("asked", F.transform("positives", lambda p: p["score"])), "asked")
    negatives = index.search(asked).withColumnRenamed("vec_id", "negative_id").withColumnRenamed("score", "negative_score")
    positive = F.get("positives", F.col("place").cast("int"))
    return (negatives.join(asked.select("anchor_id", "positives"), "anchor_id")
            .select("anchor_id", positive["vec_id"].alias("positive_id"), F.col("rank").cast("int").alias("rank"), "negative_id",
                    positive["score"].alias("positive_score"), "negative_score"))
