"""Regression trees on tables of any size.

The features become bin numbers once, so a block of rows is a small array of bytes.
A node of many rows is split by sums per feature and bin, which Spark adds up over all
blocks.  The rows of a smaller node come together in one task, which grows the rest
of that branch.  All trees of a group grow in the same passes over the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil, factorial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.session import shared_dir

BINS = 64
BLOCK_ROWS = 50_000
# Rows sorted together to find the bins, and about how many values of a feature the driver gets for that.
SORTED_ROWS, RANKED_VALUES = 200_000, 100_000
# Nodes of more rows are split by sums over all blocks, others in one task.
BRANCH_ROWS = 100_000
# Trees that grow in the same passes.
GROUP_TREES = 25
# Boosting stages between two kept copies of the residuals.
KEPT_STAGES = 10
# Nodes times features whose sums are handled together in one task.
CACHED_SUMS = 1_000
# Smaller reductions of the squared error are rounding.
MIN_GAIN = 1e-9

# Rows with a bin above ``cut`` go to the child after ``left``.  A leaf is its own left child.
NODE = np.dtype([("feature", "i8"), ("cut", "i8"), ("left", "i8"), ("value", "f8"), ("gain", "f8")])
SPLIT = np.dtype([("feature", "i8"), ("cut", "i8"), ("gain", "f8"), ("weight", "f8", 2), ("total", "f8", 2)])
# How often a row is drawn into a bootstrap sample, for each of 65,536 equally likely numbers.
DRAWS = np.searchsorted(np.cumsum([np.exp(-1) / factorial(k) for k in range(9)]), (np.arange(65_536) + 0.5) / 65_536).astype("u1")


def leaves(first: int, values: np.ndarray) -> np.ndarray:
    nodes = np.zeros(len(values), NODE)
    nodes["cut"], nodes["left"], nodes["value"] = BINS, first + np.arange(len(values)), values
    return nodes


def node_sums(x: np.ndarray, at: np.ndarray, weight: np.ndarray, y: np.ndarray, nodes: int) -> np.ndarray:
    """Weight and weighted target by feature, node and bin."""
    first, weighted = at * BINS, weight * y
    sums = np.empty((len(x), 2, nodes, BINS))
    for bins, (weights, totals) in zip(x, sums):
        cell = first + bins
        weights[:] = np.bincount(cell, weight, nodes * BINS).reshape(nodes, BINS)
        totals[:] = np.bincount(cell, weighted, nodes * BINS).reshape(nodes, BINS)
    return sums


def best_splits(sums: np.ndarray) -> np.ndarray:
    """Per node the split that reduces the squared error most."""
    below = sums.cumsum(axis=3)
    whole = below[..., -1:]
    above = whole - below
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = below[:, 1] ** 2 / below[:, 0] + above[:, 1] ** 2 / above[:, 0] - whole[:, 1] ** 2 / whole[:, 0]
    gain[(below[:, 0] == 0) | (above[:, 0] == 0)] = 0
    gain = gain.transpose(1, 0, 2).reshape(sums.shape[2], -1)
    nodes, best = np.arange(len(gain)), gain.argmax(axis=1)
    found = np.empty(len(gain), SPLIT)
    found["feature"], found["cut"] = np.divmod(best, BINS)
    found["gain"] = gain[nodes, best]
    for name, kind in (("weight", 0), ("total", 1)):
        found[name] = np.stack([s[found["feature"], kind, nodes, found["cut"]] for s in (below, above)], axis=1)
    return found


def find_splits(x: np.ndarray, at: np.ndarray, weight: np.ndarray, y: np.ndarray, nodes: int) -> np.ndarray:
    """``best_splits`` of these rows, a few features at a time, so that the sums stay in the processor's cache."""
    best, step = None, max(1, CACHED_SUMS // nodes)
    for first in range(0, len(x), step):
        found = best_splits(node_sums(x[first:first + step], at, weight, y, nodes))
        found["feature"] += first
        best = found if best is None else np.where(found["gain"] > best["gain"], found, best)
    return best


def split(tree: np.ndarray, at: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tree with the nodes ``at`` split where that gains anything, the new nodes and their weights."""
    good = found["gain"] > MIN_GAIN
    at, found = at[good], found[good]
    new = len(tree) + np.arange(2 * len(at))
    for name in ("feature", "cut", "gain"):
        tree[name][at] = found[name]
    tree["left"][at] = new[::2]
    weight = found["weight"].ravel()
    return np.concatenate([tree, leaves(len(tree), found["total"].ravel() / weight)]), new, weight


def descend(tree: np.ndarray, x: np.ndarray, levels: int) -> np.ndarray:
    """The node that each row reaches after so many levels."""
    n = x.shape[1]
    at, rows, bins = np.zeros(n, "i8"), np.arange(n), x.ravel()
    place, cut, left = tree["feature"] * n, tree["cut"].copy(), tree["left"].copy()
    for _ in range(levels):
        at = left[at] + (bins[place[at] + rows] > cut[at])
    return at


def grow_branch(x: np.ndarray, weight: np.ndarray, y: np.ndarray, levels: int) -> np.ndarray:
    """A whole tree from rows that fit in one task."""
    tree, open_, at = leaves(0, np.array([weight @ y / weight.sum()])), np.array([0]), np.zeros(len(y), "i8")
    for _ in range(levels):
        parents = open_
        tree, new, heavy = split(tree, parents, find_splits(x, at, weight, y, len(parents)))
        open_ = new[heavy > 1]
        if not len(open_):
            break
        node = parents[at]
        node = tree["left"][node] + (x[tree["feature"][node], np.arange(len(node))] > tree["cut"][node])
        place = np.full(len(tree), -1)
        place[open_] = np.arange(len(open_))
        at = place[node]
        keep = np.flatnonzero(at >= 0)
        if len(keep) < len(at):
            x, at, weight, y = x[:, keep], at[keep], weight[keep], y[keep]
    return tree


def open_rows(block: tuple, number: int, tree: np.ndarray, open_: np.ndarray, levels: int, seed: int | None) -> tuple:
    """Bins, place in ``open_``, weight and target of the block's rows that lie in open nodes of a tree."""
    name, x, y = block
    place = np.full(len(tree), -1)
    place[open_] = np.arange(len(open_))
    at = place[descend(tree, x, levels)]
    if seed is None:
        weight = np.ones(len(y))
    else:
        weight = DRAWS[np.random.default_rng([seed, number, name]).integers(0, len(DRAWS), len(y), dtype="u2")].astype("f8")
    keep = np.flatnonzero((at >= 0) & (weight > 0))
    return (x, at, weight, y) if len(keep) == len(y) else (x[:, keep], at[keep], weight[keep], y[keep])


def block_sums(state: dict, levels: int, seed: int | None, block: tuple) -> Iterator[tuple]:
    for number, (tree, open_) in state.items():
        yield number, node_sums(*open_rows(block, number, tree, open_, levels, seed), len(open_))


def branch_rows(state: dict, levels: int, seed: int | None, block: tuple) -> Iterator[tuple]:
    for number, (tree, open_) in state.items():
        x, at, weight, y = open_rows(block, number, tree, open_, levels, seed)
        order = np.argsort(at, kind="stable")
        ends = np.cumsum(np.bincount(at, minlength=len(open_)))
        for node, rows in zip(open_.tolist(), np.split(order, ends[:-1])):
            if len(rows):
                yield (number, node), (x[:, rows], weight[rows].astype("u1"), y[rows])


def finish_branch(levels: dict, branch: tuple) -> tuple:
    key, pieces = branch
    x, weight, y = zip(*pieces)
    return key, grow_branch(np.concatenate(x, axis=1), np.concatenate(weight).astype("f8"), np.concatenate(y), levels[key])


def grow_trees(blocks: RDD, n: int, numbers: range, depth: int, seed: int | None = None, branch: int = BRANCH_ROWS) -> list[np.ndarray]:
    """One tree per number, each on its own bootstrap sample, or on every row once without ``seed``."""
    cores = blocks.context.defaultParallelism
    trees = {t: leaves(0, np.zeros(1)) for t in numbers}
    wide = {t: np.array([0]) for t in numbers} if n > branch else {}
    narrow = {} if wide else {(t, 0): (depth, n) for t in numbers}
    for level in range(depth):
        if not wide:
            break
        state = {t: (trees[t], open_) for t, open_ in wide.items()}
        found = (blocks.flatMap(partial(block_sums, state, level, seed)).reduceByKey(np.add, min(cores, len(state)))
                 .mapValues(best_splits).collect())
        wide, left = {}, depth - level - 1
        for t, splits in found:
            trees[t], new, weight = split(trees[t], state[t][1], splits)
            if left and (weight > branch).any():
                wide[t] = new[weight > branch]
            narrow.update({(t, k): (left, w) for k, w in zip(new.tolist(), weight.tolist()) if left and 1 < w <= branch})
    if narrow:
        state = {t: (trees[t], np.array([k for s, k in narrow if s == t])) for t in {t for t, _ in narrow}}
        parts = max(min(cores, len(narrow)), ceil(sum(w for _, w in narrow.values()) / 1_000_000))
        grown = (blocks.flatMap(partial(branch_rows, state, depth, seed)).groupByKey(parts)
                 .map(partial(finish_branch, {key: levels for key, (levels, _) in narrow.items()})).collect())
        parts_of = {t: [tree] for t, tree in trees.items()}
        sizes = {t: len(tree) for t, tree in trees.items()}
        for (t, node), branch_ in grown:
            trees[t]["value"][node] = branch_[0]["value"]
            if len(branch_) > 1:
                branch_["left"] += sizes[t] - 1
                trees[t][node] = branch_[0]
                parts_of[t].append(branch_[1:])
                sizes[t] += len(branch_) - 1
        trees = {t: np.concatenate(p) for t, p in parts_of.items()}
    return [trees[t] for t in numbers]


def columns(x: pa.Array, features: int) -> np.ndarray:
    """Values by feature and row; ``x`` has an array of features per row."""
    return x.flatten().to_numpy(zero_copy_only=False).reshape(-1, features).T


def to_bins(x: pa.Array, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, values).astype("u1") for e, values in zip(edges, columns(x, len(edges)))])


def bin_edges(arrays: DataFrame, features: int, n: int) -> list[np.ndarray]:
    """Places between the bins of each feature: a bin for each of up to ``BINS`` values, else bins of about as many rows.

    Every part of the table is sorted and gives each ``step``-th value, and all its values if they are few.
    """
    step = max(1, n // RANKED_VALUES)

    def ranks(batches):
        part = []
        for batch in batches:
            part.append(columns(batch.column(0), features))
            if sum(p.shape[1] for p in part) >= SORTED_ROWS:
                yield summary(part)
                part = []
        if part:
            yield summary(part)

    def summary(part):
        ordered = np.sort(np.concatenate(part, axis=1), axis=1)
        few = [np.unique(values) for values in ordered]
        return pa.RecordBatch.from_pydict({"feature": pa.array(range(features), pa.int32()), "ranked": [values[step // 2::step].tobytes() for values in ordered],
                                           "few": [values[:BINS + 1].tobytes() for values in few]})

    ranked, few = [[] for _ in range(features)], [[] for _ in range(features)]
    for row in arrays.select("x").mapInArrow(ranks, "feature int, ranked binary, few binary").collect():
        ranked[row.feature].append(np.frombuffer(row.ranked))
        few[row.feature].append(np.frombuffer(row.few))
    edges = []
    for every, values in zip(ranked, map(np.unique, map(np.concatenate, few))):
        if len(values) > BINS:
            every = np.sort(np.concatenate(every))
            edges.append(np.unique(every[np.arange(1, BINS) * len(every) // BINS]))
        else:
            edges.append((values[1:] + values[:-1]) / 2)
    return edges


class TreeModel:
    """Adds up trees, each with its weight, from the value ``start``."""

    def __init__(self, trees: list[np.ndarray], weights: list[float], edges: list[np.ndarray], depth: int,
                 start: float = 0.0, bounds: tuple[float, float] = (-np.inf, np.inf)):
        self.trees, self.treeWeights, self.edges, self.depth, self.start, self.bounds = trees, weights, edges, depth, start, bounds

    @property
    def featureImportances(self) -> DenseVector:
        """Each tree's reduction of the squared error by feature, all trees counting the same; the sum is 1."""
        total = np.zeros(len(self.edges))
        for tree in self.trees:
            gains = np.bincount(tree["feature"], tree["gain"], len(self.edges))
            total += gains / (gains.sum() or 1)
        return Vectors.dense(total / (total.sum() or 1))

    def transform(self, df: DataFrame) -> DataFrame:
        trees, weights, edges, depth, start, bounds = self.trees, self.treeWeights, self.edges, self.depth, self.start, self.bounds

        @F.arrow_udf("double")
        def predicted(x: pa.Array) -> pa.Array:
            bins = to_bins(x, edges)
            total = np.full(bins.shape[1], start)
            for tree, weight in zip(trees, weights):
                total += weight * tree["value"][descend(tree, bins, depth)]
            return pa.array(np.clip(total, *bounds))

        return df.withColumn("prediction", predicted(vector_to_array("features")))


class Blocks:
    """Rows with a vector ``features`` and a target, binned and stored in the shared folder."""

    def __init__(self, rows: DataFrame, features: list[str], target: str):
        shared_dir(rows.sparkSession)
        stats = rows.agg(F.count(target).alias("n"), F.avg(target).alias("mean"), F.min(target).alias("low"), F.max(target).alias("high")).collect()[0]
        if not stats["n"]:
            raise ValueError("no training rows")
        self.n, self.mean, self.bounds = stats["n"], float(stats["mean"]), (float(stats["low"]), float(stats["high"]))
        arrays = rows.select(vector_to_array("features").alias("x"), F.col(target).cast("double").alias("y"))
        self.edges = edges = bin_edges(arrays, len(features), self.n)
        mean = self.mean

        def pack(batches):
            part, bins, targets, count = TaskContext.get().partitionId(), [], [], 0
            for batch in batches:
                bins.append(to_bins(batch.column(0), edges))
                targets.append(batch.column(1).to_numpy(zero_copy_only=False) - mean)
                if sum(map(len, targets)) >= BLOCK_ROWS:
                    yield block(part, count, bins, targets)
                    bins, targets, count = [], [], count + 1
            if targets:
                yield block(part, count, bins, targets)

        def block(part, count, bins, targets):
            return pa.RecordBatch.from_pydict({"name": [(part << 32) + count], "x": [np.concatenate(bins, axis=1).tobytes()],
                                               "y": [np.concatenate(targets).astype("f8").tobytes()]})

        parts = min(rows.sparkSession.sparkContext.defaultParallelism, ceil(self.n / 20_000))
        stored = arrays.repartition(parts).mapInArrow(pack, "name long, x binary, y binary").checkpoint()
        wide = len(features)
        self.rdd = stored.rdd.map(lambda r: (r.name, np.frombuffer(r.x, "u1").reshape(wide, -1), np.frombuffer(r.y)))
        # kept as arrays, which each pass reads much faster than rows
        self.rdd.persist(StorageLevel.MEMORY_AND_DISK)


def forest(rows: DataFrame, features: list[str], target: str, trees: int, depth: int, seed: int) -> TreeModel:
    """The mean of trees on bootstrap samples, every feature considered at each split."""
    blocks = Blocks(rows, features, target)
    grown = []
    for first in range(0, trees, GROUP_TREES):
        grown += grow_trees(blocks.rdd, blocks.n, range(first, min(trees, first + GROUP_TREES)), depth, seed)
    blocks.rdd.unpersist()
    return TreeModel(grown, [1 / trees] * trees, blocks.edges, depth, blocks.mean, blocks.bounds)


def take_away(tree: np.ndarray, depth: int, rate: float, block: tuple) -> tuple:
    name, x, y = block
    return name, x, y - rate * tree["value"][descend(tree, x, depth)]


def boosted(rows: DataFrame, features: list[str], target: str, stages: int, depth: int, rate: float) -> tuple[TreeModel, float]:
    """Trees that each fit what the ones before left over of the target less its mean, and that mean."""
    blocks = Blocks(rows, features, target)
    branch = BRANCH_ROWS if blocks.n <= BRANCH_ROWS else 0
    trees, left_over, kept = [], blocks.rdd, blocks.rdd
    for stage in range(1, stages + 1):
        trees += grow_trees(left_over, blocks.n, range(1), depth, branch=branch)
        left_over = left_over.map(partial(take_away, trees[-1], depth, rate))
        if stage % KEPT_STAGES == 0 and stage < stages:
            left_over.persist(StorageLevel.MEMORY_AND_DISK).count()
            kept.unpersist()
            kept = left_over
    kept.unpersist()
    return TreeModel(trees, [rate] * stages, blocks.edges, depth), blocks.mean
