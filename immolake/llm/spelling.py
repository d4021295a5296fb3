"""Spelling variants of the words of a corpus, grouped under their most common form.

Two words are near when one inserted, deleted or replaced character turns one into
the other: then their common prefix and common suffix together are as long as the
longer word less one.  Such an edit leaves the first or the second half of the
word whole, so words meet by their halves.  The words of a half are laid out as
padded matrices of code points and compared in tiles, block against block; a tile
reports one row for each word, never its pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immolake.llm.common import Scratch, broadcast_small, sorted_groups

LETTERS = "a-zÀ-ÿ"
LEAST_LETTERS = 5
LEAST_COUNT = 3
# A word is a variant of a near one that is at least this many times as common.
MORE_COMMON = 2
# Words of a half are compared in blocks of this many words and at most this many letters.
BLOCK_WORDS = 512
BLOCK_LETTERS = 4_000_000
# Different words that a task counts before it hands them on.
HELD_WORDS = 200_000


def _frame(counts: Counter) -> pd.DataFrame:
    return pd.DataFrame({"word": pd.Series(list(counts), dtype=object), "n": np.array(list(counts.values()), dtype=np.int64)})


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    run = re.compile(f"[{LETTERS}]{{{LEAST_LETTERS},}}")
    held: Counter = Counter()
    for batch in batches:
        for text in batch["text"]:
            if text:
                # lower() of bytes changes A-Z alone
                held.update(run.findall(text.encode("utf-8", "replace").lower().decode()))
            if len(held) >= HELD_WORDS:
                yield _frame(held)
                held = Counter()
    yield _frame(held)


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) for each run of Latin letters in ``text``, A-Z lower-cased, that is long and frequent enough.

    Null and empty texts have no words.  Repeated rows count each time.  Other columns are ignored.
    """
    return (docs.select("text").mapInPandas(_counts, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT))


def _halves(words: DataFrame) -> DataFrame:
    """A row for each half by which a word can meet a near one.

    ``short`` is the length of the shorter word of the pair, so a word takes part
    as the shorter and as the longer one.
    """
    def half(short: Column, first: bool) -> Column:
        size = F.floor(short / 2).cast("int")
        part = F.substring("word", F.lit(1), size) if first else F.right("word", (short - size).cast("int"))
        return F.struct(short.cast("int").alias("short"), F.lit(first).alias("first_half"), part.alias("half"))

    length = F.char_length("word")
    keys = F.array(*[half(s, first) for s in (length, length - 1) for first in (True, False)])
    return words.select("word", "n", F.explode(keys).alias("k")).select("word", "n", "k.*")


def _tiles(halves: DataFrame) -> DataFrame:
    """The words of each half in blocks, one copy of a word for every block that it meets; ``tile`` names the meeting."""
    key = ["short", "first_half", "half"]
    sizes = (halves.groupBy(*key).agg(F.count("*").alias("words")).where("words > 1")
             .withColumn("blocks", F.ceil(F.col("words") * F.greatest(
                 F.lit(1 / BLOCK_WORDS), F.col("short") / BLOCK_LETTERS)).cast("int")))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    dealt = (halves.join(sizes, key).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    return dealt.select("word", "n", "short", "first_half", F.xxhash64(*key, low, high).alias("tile"),
                        F.when(low == high, F.lit(-1)).otherwise(F.col("own")).alias("block"))


def code_points(words: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The words' code points, padded to ``width``, read forwards and read backwards."""
    forwards = np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width)
    backwards = np.array([w[::-1] for w in words], dtype=f"U{width}").view(np.uint32).reshape(len(words), width)
    if forwards.max(initial=0) < 256:
        return forwards.astype(np.uint8), backwards.astype(np.uint8)
    return forwards, backwards


def near_rows(forwards: np.ndarray, backwards: np.ndarray, length: np.ndarray, i: np.ndarray,
              j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether one edit turns word ``i`` into ``j``, different words, for arrays of rows; and their common prefix."""
    prefix = (forwards[i] != forwards[j]).argmax(axis=1)
    suffix = (backwards[i] != backwards[j]).argmax(axis=1)
    return prefix + suffix >= np.maximum(length[i], length[j]) - 1, prefix


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(word, n_near, form_n, form): for each word of a tile its near words there and the most common of them."""
    for part in sorted_groups(batches, "tile"):
        for short, rows in part.groupby("short", sort=False):
            words, n = rows["word"].tolist(), rows["n"].to_numpy()
            tile, block, first_half = (rows[c].to_numpy() for c in ("tile", "block", "first_half"))
            length = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
            forwards, backwards = code_points(words, int(short) + 1)
            order = np.array(sorted(range(len(words)), key=lambda k: (-n[k], words[k])), dtype=np.int64)
            rank = np.empty(len(words), dtype=np.int64)
            rank[order] = np.arange(len(words))
            n_near = np.zeros(len(words), dtype=np.int64)
            best = np.full(len(words), len(words), dtype=np.int64)
            chunk = max(1, BLOCK_LETTERS // (int(short) + 1))
            at, step = np.arange(len(words)), 1
            while True:  # one diagonal of all tiles at a time
                at = at[at + step < len(words)]
                at = at[tile[at] == tile[at + step]]
                if not len(at):
                    break
                meet = at[((block[at] == -1) | (block[at] != block[at + step]))
                          & (np.minimum(length[at], length[at + step]) == short)]
                for k in range(0, len(meet), chunk):
                    i = meet[k:k + chunk]
                    near, prefix = near_rows(forwards, backwards, length, i, i + step)
                    # words that share both halves' keys meet twice and count by the first half
                    i = i[near & (first_half[i] | (prefix < short // 2))]
                    for a, b in ((i, i + step), (i + step, i)):
                        np.add.at(n_near, a, 1)
                        np.minimum.at(best, a, rank[b])
                step += 1
            found = np.flatnonzero(n_near)
            form = order[best[found]]
            named = np.array(words, dtype=object)
            yield pd.DataFrame({"word": named[found], "n_near": n_near[found], "form_n": n[form], "form": named[form]},
                               dtype=object)


def _roots(scratch: Scratch, forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): the last form of each chain.

    Each step doubles the part of the chain that is known.  A form is more common
    than its word by a factor, so chains are short and never closed.
    """
    now = scratch.keep(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        after = scratch.keep(now.join(broadcast_small(ahead, 1 + F.octet_length("root") / 50), "root", "left")
                             .select("word", F.coalesce("further", "root").alias("root"),
                                     F.col("further").isNotNull().alias("moved")), "roots")
        scratch.drop(now)
        now = after
        if now.where("moved").isEmpty():
            return now.select("word", "root")


def group_variants(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for ``words`` (word, n), each word once.

    ``n_near`` counts the words one edit away.  ``form`` is the most common of them,
    the first in code-point order where several are, if it is ``MORE_COMMON`` times as
    common as the word, and ``form_n`` its count; otherwise both are null.  ``root`` is
    the end of the chain of forms, the word itself if it has none.  An empty table
    gives an empty one.  Words need at least two letters; other columns are ignored.
    """
    scratch = Scratch(words.sparkSession, "spelling")
    known = scratch.keep(words.select("word", F.col("n").cast("long").alias("n")), "words")
    tiles = _tiles(_halves(known)).repartition("tile").sortWithinPartitions("tile")
    found = (tiles.mapInPandas(_compare, "word string, n_near long, form_n long, form string").groupBy("word")
             .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")))
    common = -F.col("best.less") >= MORE_COMMON * F.col("n")
    near = scratch.keep(known.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.form")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n")), "near-words")
    roots = _roots(scratch, near.where("form is not null"))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
