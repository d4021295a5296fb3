"""Shared pieces of the text operators: reading columns, tables in the shared
folder, connected components and the dealing of large groups over many tasks."""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.session import shared_dir

# Written tables are broadcast up to this many rows of about 100 bytes.
BROADCAST_ROWS = 500_000


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


class Scratch:
    """Parquet tables of one job below the shared folder.

    A written table cuts lineage and survives lost executors.  ``drop`` removes
    a table of this object that no later step reads.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{shared_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"
        self._n = 0
        self._tables: list[tuple[DataFrame, str]] = []

    def path(self, name: str) -> str:
        self._n += 1
        return f"{self.root}/{self._n:03d}-{name}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it as read back."""
        path = self.path(name)
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self._tables.append((out, path))
        return out

    def drop(self, df: DataFrame) -> None:
        for path in [p for table, p in self._tables if table is df]:
            target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
        self._tables = [t for t in self._tables if t[0] is not df]


def broadcast_small(df: DataFrame, size: Column | None = None) -> DataFrame:
    """``df``, a written table, to every task if it is small; else the planner shuffles both sides.

    ``size`` says how many rows a row of ``df`` counts for.
    """
    total = df.agg(F.sum(F.lit(1) if size is None else size)).first()[0] or 0
    return F.broadcast(df) if total <= BROADCAST_ROWS else df


def connected_components(scratch: Scratch, edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its
    smallest node.

    Alternates large-star and small-star steps: every node hands its neighbours
    its smallest neighbour until all edges point to the component's minimum.  A
    hub with millions of edges is reduced by partial aggregation and joined with
    a skew-splittable join.  Only two totals per step reach the driver.
    """
    a, b = F.col("a"), F.col("b")
    now = scratch.keep(edges.where(a != b)
                       .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "edges")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if state == before or not state[0]:
            break
        before = state
        both = now.select("a", "b").unionByName(now.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (both.join(least, "a").where(b > a)
                 .select(b.alias("a"), F.least(F.col("a"), F.col("m")).alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct(F.col("a").alias("a"), F.col("m").alias("b")),
                              F.struct(b.alias("a"), F.col("m").alias("b")))).alias("e")).select("e.a", "e.b")
        after = scratch.keep(small.where(a != b).distinct(), "edges")
        scratch.drop(now)
        now = after
    return (now.select(a.alias("node"), b.alias("component"))
            .unionByName(now.select(b.alias("node"), b.alias("component"))).distinct())


def deal_cells(df: DataFrame, group: str, size: str, member: str, block: int) -> DataFrame:
    """Deal groups over tasks so that every two members of a group meet in a cell.

    A group of ``size`` rows is cut into blocks of about ``block`` rows by a hash
    of ``member``; each row goes to one cell for every pairing of its block with a
    block of the group.  Adds ``cell``; a group of at most ``block`` rows is one cell.
    """
    blocks = F.ceil(F.col(size) / block).cast("int")
    own = F.pmod(F.xxhash64(F.col(member)), blocks).cast("int")
    return (df.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("cell", F.xxhash64(F.col(group), F.least("_own", "_other"), F.greatest("_own", "_other")))
            .drop("_own", "_other"))


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest reachable index for each of ``n`` local nodes under the edges (a, b)."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
        open_ = label[a] != label[b]
        a, b = a[open_], b[open_]
    return label


def sorted_groups(batches, key: str, least_rows: int = 4096):
    """Whole groups from pandas batches sorted by ``key``, several small ones at a time."""
    held: list[pd.DataFrame] = []
    rows = 0
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        rows += len(batch)
        if rows < least_rows or held[0][key].iat[0] == batch[key].iat[-1]:
            continue
        full = pd.concat(held, ignore_index=True)
        keys = full[key].to_numpy()
        cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1
        yield full.iloc[:cut]
        held, rows = [full.iloc[cut:].reset_index(drop=True)], len(full) - cut
    if rows:
        yield pd.concat(held, ignore_index=True)
