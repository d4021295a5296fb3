"""Near-duplicate embeddings by cosine, with 8-bit products and proven error bounds.

Unit vectors are rounded to 8-bit steps.  The product of two rounded vectors
differs from their cosine by at most a bound that follows from each vector's own
rounding error, so only pairs whose product plus bound reaches the threshold are
computed again in double precision.  Blocks of vectors are stored once and
multiplied tile by tile; a tile reports one row per vector, never its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.llm.common import Scratch, connected_components, local_components, read_table

BLOCK_VECTORS = 4096
# Links found by a task are joined whenever they reach this many rows.
HELD_ROWS = 1_000_000
STEPS = 127


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole steps of each vector, the size of a step, and the length of the rounding error.

    The steps are kept as float32: sums of products of 8-bit numbers are exact
    there for up to 1,024 dimensions, and matrix products run at full speed.
    """
    scale = np.abs(unit).max(axis=1, keepdims=True) / STEPS
    steps = np.rint(unit / scale)
    # the last term covers the rounding of this very subtraction and of the scaling
    error = np.linalg.norm(unit - steps * scale, axis=1) + 1e-12
    return steps.astype(np.float32), scale[:, 0], error


def linked_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` (unit vectors, double precision) with cosine >= ``threshold``.

    With u = u' + e and v = v' + f, u.v = u'.v' + e.v + u'.f, and |u'| <= 1 + |e|, so
    the rounded product is off by at most |e| + (1 + |e|) |f|.
    """
    steps_a, scale_a, error_a = quantise(a)
    steps_b, scale_b, error_b = quantise(b)
    worst = error_b.max()
    # per row of a, the smallest product in steps of any pair that could be linked
    bound = (threshold - error_a - (1 + error_a) * worst) / scale_a
    x, y = [], []
    for at in range(0, len(a), 256):
        product = (steps_a[at:at + 256] @ steps_b.T) * scale_b.astype(np.float32)
        # float32 scaling is off by less than one part in a million
        i, j = np.nonzero(product >= (bound[at:at + 256, None] - 2e-6 / scale_a[at:at + 256, None]).astype(np.float32))
        i += at
        for k in range(0, len(i), 262_144):
            p, q = i[k:k + 262_144], j[k:k + 262_144]
            sure = np.einsum("ij,ij->i", a[p], b[q]) >= threshold
            x.append(p[sure])
            y.append(q[sure])
    return (np.concatenate(x), np.concatenate(y)) if x else (np.empty(0, int), np.empty(0, int))


def _vector(values) -> np.ndarray | None:
    """The vector with length 1; None without a direction: null, empty, zero or with null or non-finite components."""
    v = None if values is None else np.array(values, dtype=float)
    if v is None or not len(v) or not np.isfinite(v).all() or not v.any():
        return None
    v = v / np.abs(v).max()  # very small and very large components keep their precision
    return v / np.linalg.norm(v)


def _directions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The number of components of each vector and a digest of its direction."""
    for batch in batches:
        units = [_vector(v) for v in batch["embedding"]]
        yield pd.DataFrame({
            "vec_id": batch["vec_id"],
            "n": [0 if u is None else len(u) for u in units],
            # adding zero turns -0.0 into 0.0
            "same": [None if u is None else hashlib.sha256((u + 0.0).tobytes()).digest() for u in units]})


def _pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """A block of vectors as one row."""
    units = np.stack([_vector(v) for v in rows["embedding"]])
    return pd.DataFrame({"block": [key[0]], "last": [rows["last"].iat[0]], "ids": [rows["vec_id"].to_numpy("int64").tobytes()],
                         "copies": [rows["copies"].to_numpy("int64").tobytes()], "units": [units.tobytes()]})


def _joined(parts: list[pd.DataFrame]) -> pd.DataFrame:
    """One row for each vector of ``parts`` (vec_id, n_links, least): all its links and the smallest vector joined to it."""
    rows = pd.concat(parts, ignore_index=True)
    nodes, place = np.unique(np.concatenate([rows["vec_id"], rows["least"]]), return_inverse=True)
    label = nodes[local_components(len(nodes), place[:len(rows)], place[len(rows):])]
    links = np.zeros(len(nodes), dtype="int64")
    np.add.at(links, place[:len(rows)], rows["n_links"].to_numpy())
    return pd.DataFrame({"vec_id": nodes, "n_links": links, "least": label})


def _tile(a: np.ndarray, b: np.ndarray, ids: np.ndarray, copies: np.ndarray, same: bool, threshold: float) -> pd.DataFrame:
    """Per linked vector of two blocks, or of one with itself: its links there and the smallest vector joined to it.

    ``ids`` and ``copies`` are those of ``a``, then those of ``b`` unless it is the ``same`` block.
    """
    i, j = linked_pairs(a, b, threshold)
    if same:
        i, j = i[i != j], j[i != j]
        links = np.bincount(i, weights=copies[j], minlength=len(ids))
    else:
        j = j + len(a)
        links = (np.bincount(i, weights=copies[j], minlength=len(ids))
                 + np.bincount(j, weights=copies[i], minlength=len(ids)))
    order = np.argsort(ids, kind="stable")
    rank = np.empty(len(ids), dtype=int)
    rank[order] = np.arange(len(ids))
    label = ids[order][local_components(len(ids), rank[i], rank[j])][rank]
    linked = links > 0
    return pd.DataFrame({"vec_id": ids[linked], "n_links": links[linked].astype("int64"), "least": label[linked]})


def _compare(threshold: float) -> Callable:
    """Compares the two blocks of every row; the tiles of a task report each vector about once."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[pd.DataFrame] = []
        held = limit = 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, copies = np.frombuffer(row.ids, "int64"), np.frombuffer(row.copies, "int64")
                a = np.frombuffer(row.units).reshape(len(ids), -1)
                same = row.block == row.other_block
                b = a
                if not same:
                    other = np.frombuffer(row.other_ids, "int64")
                    b = np.frombuffer(row.other_units).reshape(len(other), -1)
                    ids = np.concatenate([ids, other])
                    copies = np.concatenate([copies, np.frombuffer(row.other_copies, "int64")])
                found.append(_tile(a, b, ids, copies, same, threshold))
                held += len(found[-1])
                if held > max(HELD_ROWS, 2 * limit):
                    found = [_joined(found)]
                    held = limit = len(found[0])
        if held:
            yield _joined(found)
    return run


def block_pairs(packed: DataFrame) -> DataFrame:
    """Every block beside each from itself to the last of its dimension.

    A join on an order needs no shuffle: tasks read the blocks where they are
    stored, and no vector is written once for each block that it meets.
    """
    others = packed.select(*[F.col(c).alias(f"other_{c}") for c in ("block", "ids", "copies", "units")])
    return packed.join(others, F.col("other_block").between(F.col("block"), F.col("last")))


def similar_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    Two vectors are linked when their cosine in double precision is at least
    ``threshold``; ``component_id`` is the smallest vec_id reachable by links.
    Vectors that are null, empty, zero or hold null or non-finite components are
    linked with nothing, like rows without a vec_id.  Vectors of different length
    are never linked.  Equal vectors are compared once and counted each.
    """
    scratch = Scratch(vectors.sparkSession, "similar-vectors")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    known = scratch.keep(rows.where("vec_id is not null").mapInPandas(_directions, "vec_id long, n long, same binary"),
                         "directions").where("same is not null")
    counts = known.groupBy("same").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    classes = scratch.keep(known.join(counts, "same").drop("same"), "classes")
    singles = classes.where("vec_id = first_id").drop("first_id").dropDuplicates(["vec_id"])

    # about BLOCK_VECTORS vectors of one dimension in a block, numbered from n * 2**40
    sizes = scratch.keep(singles.groupBy("n").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("long").alias("blocks")), "sizes")
    start = F.col("n") * 2**40
    blocks = singles.join(F.broadcast(sizes), "n").select(
        "vec_id", "copies", (start + F.pmod(F.xxhash64("vec_id"), F.col("blocks"))).alias("block"),
        (start + F.col("blocks") - 1).alias("last"))
    n_blocks = sizes.agg(F.sum("blocks")).first()[0] or 1
    packed = scratch.keep(
        rows.where("embedding is not null").join(blocks, "vec_id").dropDuplicates(["vec_id"]).repartition(n_blocks, "block")
        .groupBy("block").applyInPandas(_pack, "block long, last long, ids binary, copies binary, units binary"), "blocks")
    found = scratch.keep(block_pairs(packed).mapInPandas(_compare(threshold), "vec_id long, n_links long, least long"), "links")
    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(scratch, found.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))

    ends = (classes.join(links.withColumnRenamed("vec_id", "first_id"), "first_id", "left")
            .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
            .groupBy("vec_id").agg(F.max(F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                   F.min(F.coalesce("component", "first_id")).alias("component_id")))
    return (rows.select("vec_id").join(ends, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True))))


def group_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9, whatever their labels."""
    return similar_vectors(read_table(spark, sf_dir, "embeddings"))
