"""Near-duplicate documents: a chosen-path set similarity join on word shingles.

Every document is a set of word shingles.  Its sketch holds the smallest shingle
hash under each of ``SKETCH`` hash functions, so two sketches agree in about the
share of shingles that the sets have in common.  A tree sorts documents into
nodes: each node looks at one sketch place, chosen by the node's path, and sends
documents on by their value there.  Alike documents stay together with high
probability.  Nodes small enough are compared exhaustively, larger ones branch
again, and independent trees make up for pairs that one tree parts.

Sketch matches only gather documents into candidate groups.  Links are confirmed
on the full shingle sets within those groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.llm.common import Scratch, broadcast_small, connected_components, deal_cells, local_components, read_table

SKETCH = 128
TREES = 10
DEPTH = 4
# Nodes of at most this many documents are compared; larger ones branch, down to DEPTH.
NODE_DOCS = 512
# Documents of a large group are dealt over cells in blocks of this many.
BLOCK_DOCS = 128
# A sketch's agreement strays from the true similarity by sqrt(s(1-s)/SKETCH): 0.03 at 0.85.
SKETCH_SLACK = 0.11

_MIX = np.random.default_rng(20240229)
FACTORS = _MIX.integers(1, 2**63, SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
ROOTS = _MIX.integers(1, 2**63, TREES, dtype=np.uint64)
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased.  A text of fewer words is one shingle; one without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, dtype=np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, found), dtype=np.uint64, count=len(found))
    n = max(1, len(h) - words + 1)
    rolled = np.full(n, min(words, len(h)), dtype=np.uint64)
    for k in range(min(words, len(h))):
        rolled = _mixed(rolled * GOLDEN + h[k:k + n])
    return np.unique(rolled)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """For each hash function the smallest value over the set."""
    least = np.full(SKETCH, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 256):
        np.minimum(least, (shingles[at:at + 256, None] * FACTORS).min(axis=0), out=least)
    return least


def tree_paths(least: np.ndarray) -> np.ndarray:
    """Node of the document at each depth of each tree, as TREES x DEPTH keys."""
    node, path = ROOTS.copy(), np.empty((TREES, DEPTH), dtype=np.uint64)
    for depth in range(DEPTH):
        place = (node >> np.uint64(40)) % np.uint64(SKETCH)
        node = _mixed(node * GOLDEN + least[place.astype(int)] + place)
        path[:, depth] = node
    return path


def _sketches(words: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                rows = []
                for doc_id, text in zip(part["doc_id"], part["text"]):
                    s = shingle_set(text, words)
                    if not len(s):
                        rows.append((doc_id, 0, None, None, None))
                        continue
                    least = sketch(s)
                    short = _mixed(least).astype(np.uint8)
                    rows.append((doc_id, len(s), xxhash.xxh3_128_digest(s.tobytes()), short.tobytes(),
                                 tree_paths(least).view(np.int64).ravel()))
                yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_id", "sketch", "path"])
    return run


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whole cells from rows sorted by cell, several at a time."""
    held: list[pd.DataFrame] = []
    rows = 0
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        rows += len(batch)
        if rows < 4096 or held[0]["cell"].iat[0] == batch["cell"].iat[-1]:
            continue
        full = pd.concat(held, ignore_index=True)
        cells = full["cell"].to_numpy()
        cut = int(np.flatnonzero(cells != cells[-1])[-1]) + 1
        yield full.iloc[:cut]
        held, rows = [full.iloc[cut:].reset_index(drop=True)], len(full) - cut
    if rows:
        yield pd.concat(held, ignore_index=True)


def alike(cells: np.ndarray, sketches: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of rows in the same cell whose sketches agree in at least that share: rows, rows, shares.

    Compares each row with the one ``step`` rows further on, for every step that stays in a cell.
    """
    found: list[tuple] = []
    at = np.arange(len(cells))
    step = 1
    while True:
        at = at[at + step < len(cells)]
        at = at[cells[at] == cells[at + step]]
        if not len(at):
            break
        for k in range(0, len(at), 65_536):
            left = at[k:k + 65_536]
            share = (sketches[left] == sketches[left + step]).mean(axis=1)
            hit = share >= least
            found.append((left[hit], left[hit] + step, share[hit]))
        step += 1
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (at, at, at.astype(float))


def _group_alike(least: float) -> Callable:
    """A row (a, b) for each document and the first document of its local candidate group."""
    def run(batches):
        for part in _runs(batches):
            ids = part["doc_id"].to_numpy()
            sketches = np.frombuffer(b"".join(part["sketch"]), dtype=np.uint8).reshape(-1, SKETCH)
            a, b, _ = alike(part["cell"].to_numpy(), sketches, least)
            label = local_components(len(ids), a, b)
            linked = np.flatnonzero(label != np.arange(len(ids)))
            yield pd.DataFrame({"a": ids[linked], "b": ids[label[linked]]})
    return run


def _confirm(words: int, percent: int, least: float) -> Callable:
    """A row (a, b) for links confirmed on full sets; enough of them to join all that the cell joins."""
    def run(batches):
        for part in _runs(batches):
            ids, texts = part["doc_id"].to_numpy(), part["text"].tolist()
            sketches = np.frombuffer(b"".join(part["sketch"]), dtype=np.uint8).reshape(-1, SKETCH)
            a, b, share = alike(part["cell"].to_numpy(), sketches, least)
            sets: dict[int, np.ndarray] = {}
            head = list(range(len(ids)))
            links = []

            def top(x: int) -> int:
                while head[x] != x:
                    head[x] = head[head[x]]
                    x = head[x]
                return x

            for k in np.argsort(-share, kind="stable"):
                x, y = int(a[k]), int(b[k])
                if top(x) == top(y):
                    continue
                for z in (x, y):
                    if z not in sets:
                        sets[z] = shingle_set(texts[z], words)
                both = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                if 100 * both >= percent * (len(sets[x]) + len(sets[y]) - both):
                    head[top(x)] = top(y)
                    links.append((ids[x], ids[y]))
            yield pd.DataFrame(links, columns=["a", "b"]).astype("int64")
    return run


def _leaves(scratch: Scratch, documents: DataFrame) -> DataFrame:
    """(doc_id, node, n_docs): each document's node in each tree, the first on its path that is small enough, or the last.

    Nodes that hold one document have nothing to compare and are left out.
    """
    steps = documents.select("doc_id", F.posexplode("path").alias("at", "node"))
    large = scratch.keep(steps.groupBy("node").agg(F.count("*").alias("n_docs")).where(F.col("n_docs") > NODE_DOCS), "large-nodes")
    settled = F.col("n_docs").isNull() | (F.col("at") % DEPTH == DEPTH - 1)
    leaves = scratch.keep(
        steps.join(broadcast_small(large), "node", "left").groupBy("doc_id", F.floor(F.col("at") / DEPTH).alias("tree"))
        .agg(F.min(F.when(settled, F.struct("at", "node", "n_docs"))).alias("leaf")).select("doc_id", "leaf.node", "leaf.n_docs"), "leaves")
    small = leaves.where("n_docs is null").drop("n_docs")
    shared = small.groupBy("node").agg(F.count("*").alias("n_docs")).where("n_docs > 1")
    return leaves.where("n_docs is not null").unionByName(small.join(shared, "node"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Documents are linked when 100 * shared shingles >= ``percent`` * all their
    shingles; ``component_id`` is the smallest doc_id reachable by links and
    ``kept`` marks it.  Null, empty and blank texts are linked with nothing, and
    so are rows without a doc_id.  Repeated rows get the same answer.  Other
    columns are ignored.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    least = percent / 100 - SKETCH_SLACK
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = scratch.keep(rows.mapInPandas(
        _sketches(words), "doc_id long, n_shingles long, set_id binary, sketch binary, path array<long>"), "sketches")

    # documents with equal sets are one from here on
    known = sketches.where("set_id is not null and doc_id is not null")
    same = known.groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    classes = scratch.keep(known.select("doc_id", "set_id").join(same, "set_id").select("doc_id", "first_id"),
                           "classes")
    counts = scratch.keep(sketches.select("doc_id", "n_shingles"), "counts")
    single = classes.where("doc_id = first_id").select("doc_id").distinct()
    distinct = scratch.keep(known.join(single, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(
        "doc_id", "sketch", "path"), "distinct")
    scratch.drop(sketches)

    leaves = _leaves(scratch, distinct)
    cells = deal_cells(leaves, "node", "n_docs", "doc_id", NODE_DOCS)
    dealt = (cells.join(distinct.select("doc_id", "sketch"), "doc_id").select("cell", "doc_id", "sketch")
             .repartition("cell").sortWithinPartitions("cell"))
    groups = connected_components(scratch, dealt.mapInPandas(_group_alike(least), "a long, b long"))

    groups = scratch.keep(groups, "groups")
    sizes = groups.groupBy("component").agg(F.count("*").alias("n_docs"))
    members = scratch.keep(groups.join(sizes, "component").select(F.col("node").alias("doc_id"), "component", "n_docs"), "members")
    texts = rows.join(broadcast_small(members), "doc_id").join(distinct.select("doc_id", "sketch"), "doc_id")
    dealt = (deal_cells(texts, "component", "n_docs", "doc_id", BLOCK_DOCS).select("cell", "doc_id", "sketch", "text")
             .repartition("cell").sortWithinPartitions("cell"))
    found = connected_components(scratch, dealt.mapInPandas(_confirm(words, percent, least), "a long, b long"))

    ends = (classes.join(found, F.col("first_id") == F.col("node"), "left")
            .groupBy("doc_id").agg(F.min(F.coalesce("component", "first_id")).alias("component_id")))
    return (counts.join(ends, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True))))


def group_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), words=3, percent=85)
