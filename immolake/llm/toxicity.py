"""Toxic passages by maximum-scoring segments.

A token's score is the logarithm of how much likelier it is in toxic documents
than in others, with counts smoothed by Dirichlet priors towards the whole
corpus.  Starts of words are scored like words, so that a rare form of a toxic
word gets the score of its relatives.  One pass over a text finds all its maximal
segments of high total score.  Segment scores of plain text follow an
extreme-value law; how unlikely a document's segments are by that law gives the
document's score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.llm.common import Scratch, read_table

WORD = re.compile(r"\w+")
START_CHARS = (4, 5, 6, 7)
# Labelled documents that the model is fitted on: those with the smallest hashes.
FIT_DOCUMENTS = 20_000
PRIOR = 10.0
# Words and starts in fewer documents, or with a lower score, count as plain text.
LEAST_DOCUMENTS, LEAST_SCORE = 4, 3.0
MOST_SCORE = 8.0
THRESHOLD = 0.7
# A passage is toxic if plain text has fewer segments like it than this, on average.
SIGNIFICANT = 0.05


@dataclass
class ToxicModel:
    """Scores of marked words and word starts, the score of all other words, and the
    extreme-value and calibration constants.

    By the extreme-value law, plain text of n words has about density * n * exp(-decay * s)
    segments that score s or more."""

    words: dict[str, float]
    starts: dict[str, float]
    plain: float
    decay: float
    weight: float
    shift: float
    density: float = 1.0

    def chance(self, score: float, n_words: int) -> float:
        """How many segments of that score or more plain text of ``n_words`` has on average."""
        return self.density * n_words * math.exp(-self.decay * score)

    def __post_init__(self):
        self.heads = {s[:START_CHARS[0]] for s in self.starts}


def tokens(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def segments(scores: list[tuple[int, float]], plain: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first word, last word, score), in one pass.

    ``scores`` has the marked words as (place, score); all words between them
    score ``plain``, below zero, so only marked words can start or end a segment.
    """
    # each entry: sum before it, sum at its end, first and last word, last entry with a lower sum before it
    stack: list[tuple[float, float, int, int, int]] = []
    final: list[tuple[int, int, float]] = []
    total, at = 0.0, 0
    for place, score in scores:
        total += plain * (place - at)
        before, total, at = total, total + score, place + 1
        if score <= 0:
            continue
        low, high, first, last = before, total, place, place
        while True:
            # the last entry that began below this one
            k = len(stack) - 1
            while k >= 0 and stack[k][0] >= low:
                k = stack[k][4]
            if k < 0:
                # no later segment can join these any more
                final += [(a, b, end - start) for start, end, a, b, _ in stack]
                stack = []
            if k < 0 or stack[k][1] >= high:
                break
            low, first = stack[k][0], stack[k][2]
            del stack[k:]
        stack.append((low, high, first, last, k))
    return final + [(a, b, end - start) for start, end, a, b, _ in stack]


def marked(words: list[str], model: ToxicModel) -> list[tuple[int, float]]:
    """Place and score of the words that are listed, or else begin with a listed start."""
    known, starts, heads, found = model.words, model.starts, model.heads, []
    for k, w in enumerate(words):
        score = known.get(w)
        if score is None and w[:START_CHARS[0]] in heads:
            score = max((starts[w[:n]] for n in START_CHARS if w[:n] in starts), default=None)
        if score is not None:
            found.append((k, score))
    return found


def surprise(found: list[tuple[int, int, float]], n_words: int, model: ToxicModel) -> float:
    """How unlikely the segments are in plain text, as a sum of -log P.

    P is the chance that plain text of that length has any segment of the same score
    or more.  Weak segments, which long texts gather by the dozen, add next to nothing.
    """
    return sum(-math.log(-math.expm1(-max(model.chance(score, n_words), 1e-300))) for _, _, score in found)


def decay_of(scores: np.ndarray, shares: np.ndarray, most: float = 5.0) -> float:
    """The positive solution of sum(shares * exp(decay * scores)) = 1, for words that score below zero on average.

    Where they don't, long segments are no surprise and the smallest decay is returned.
    """
    low, high = 1e-3, most
    for _ in range(60):
        middle = (low + high) / 2
        if shares @ np.exp(middle * scores) < 1:
            low = middle
        else:
            high = middle
    return low


def probability(total: float, model: ToxicModel) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, model.weight * total + model.shift))))


def _labelled(docs: DataFrame, labels: DataFrame, label: str, most: int, *columns: str) -> DataFrame:
    """Up to ``most`` labelled texts: those with the smallest hashes of their doc_id."""
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label is not null and doc_id is not null")
    chosen = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text", *columns).join(chosen, "doc_id")


def fit_model(docs: DataFrame, labels: DataFrame, most: int = FIT_DOCUMENTS) -> ToxicModel:
    """Learn from ``labels`` (doc_id, toxic) and the texts of ``docs``, at most ``most`` of them.

    Words are counted by Spark; only those with evidence, whose number the bound
    on documents limits, come to the driver.
    """
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(w, y) for text, y in zip(batch["text"], batch["label"]) for w in set(tokens(text))]
            yield pd.DataFrame(rows, columns=["word", "toxic"])

    scratch = Scratch(docs.sparkSession, "toxicity")
    sample = scratch.keep(_labelled(docs, labels, "toxic", most), "sample")
    n_toxic, n = sample.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    if not n_toxic or n_toxic == n:
        return ToxicModel({}, {}, -1.0, 1.0, 1.0, 30.0 if n_toxic else -30.0)
    n_clean = n - n_toxic
    counts = scratch.keep(sample.mapInPandas(found, "word string, toxic long").groupBy("word").agg(
        F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")), "words")

    def score(t, c):
        """Log ratio of the rates in toxic and other documents, each with PRIOR documents at the common rate."""
        prior = PRIOR * (t + c) / n
        ratio = F.log((t + prior) / (n_toxic + PRIOR)) - F.log((c + prior) / (n_clean + PRIOR))
        return F.greatest(F.lit(-MOST_SCORE), F.least(ratio, F.lit(MOST_SCORE)))

    counts = counts.withColumn("score", score(F.col("t"), F.col("c")))
    enough = F.col("t") + F.col("c") >= LEAST_DOCUMENTS
    begins = F.array_distinct(F.array(*[F.substring("word", 1, k) for k in START_CHARS]))
    starts = (counts.where(F.length("word") >= START_CHARS[0]).select("word", "t", "c", F.explode(begins).alias("start"))
              .groupBy("start").agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
              .where(enough).select("start", score(F.col("t"), F.col("c")).alias("score")).where(F.col("score") >= LEAST_SCORE))
    marks = starts.toPandas()
    # words with evidence of their own, and plain words with a toxic start
    heads = starts.select(F.substring("start", 1, START_CHARS[0]).alias("head")).distinct()
    listed = (counts.where(enough).join(heads, F.substring("word", 1, START_CHARS[0]) == F.col("head"), "left")
              .where((F.col("score") >= LEAST_SCORE) | F.col("head").isNotNull()).select("word", "score").toPandas())
    model = ToxicModel(dict(listed.itertuples(index=False, name=None)), dict(marks.itertuples(index=False, name=None)),
                       -1.0, 1.0, 1.0, 0.0)

    model.decay, model.density = chance_law(sample.where("label = 0"), model)

    def surprises(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            split = [tokens(t) for t in batch["text"]]
            yield pd.DataFrame({"x": [surprise(segments(marked(w, model), model.plain), len(w), model) for w in split],
                                "y": batch["label"]})

    seen = sample.mapInPandas(surprises, "x double, y long").toPandas()
    model.weight, model.shift = calibrate(seen["x"].to_numpy(), seen["y"].to_numpy())
    return model


def chance_law(plain: DataFrame, model: ToxicModel) -> tuple[float, float]:
    """Decay and density of chance segments, from the words and segments of ``plain`` (text).

    The decay follows from how often each score occurs; the density makes the law
    give as many segments as there are.  Spark counts both by score.
    """
    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = tokens(text)
                found = marked(words, model)
                rows.append((False, model.plain, len(words) - len(found)))
                rows += [(False, round(s, 1), 1) for _, s in found]
                rows += [(True, round(s, 1), 1) for _, _, s in segments(found, model.plain)]
            yield pd.DataFrame(rows, columns=["segment", "score", "n"])

    seen = (plain.select("text").mapInPandas(scores, "segment boolean, score double, n long")
            .groupBy("segment", "score").agg(F.sum("n").alias("n")).toPandas())
    words, found = seen[~seen["segment"]], seen[seen["segment"]]
    n_words = int(words["n"].sum())
    # one more word of the highest score stands for those that this text happens not to have
    score = np.append(words["score"].to_numpy(dtype=float), MOST_SCORE)
    count = np.append(words["n"].to_numpy(dtype=float), 1.0)
    decay = decay_of(score, count / count.sum())
    # marked words score LEAST_SCORE or more, and so do the segments that they begin
    n_segments = int(found.loc[found["score"] >= LEAST_SCORE, "n"].sum()) + 1
    return decay, n_segments / (n_words + 1) * math.exp(decay * LEAST_SCORE)


def calibrate(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Weight and shift of a logistic curve through (x, y), lightly held towards zero."""
    design = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        slope = design.T @ (p - y) + 1e-3 * w
        curve = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        w -= step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
    return float(w[0]), float(w[1])


def score_texts(docs: DataFrame, model: ToxicModel, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, score, predicted, passages) for every row of ``docs``.

    ``passages`` lists the segments that plain text of that length has with a chance
    below ``SIGNIFICANT``, as first word, last word and score.  Null
    and empty texts have none and get the score of plain text.  Repeated rows are
    scored each; other columns are ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = tokens(text)
                found = segments(marked(words, model), model.plain)
                score = probability(surprise(found, len(words), model), model)
                rows.append((doc_id, score, int(score >= threshold),
                             [{"first": a, "last": b, "score": s} for a, b, s in found
                              if model.chance(s, len(words)) < SIGNIFICANT]))
            yield pd.DataFrame(rows, columns=["doc_id", "score", "predicted", "passages"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        run, "doc_id long, score double, predicted int, passages array<struct<first: long, last: long, score: double>>")


def held_out(folds: int, fold: int):
    """Whether the crc32 of the doc_id, as text, falls into that fold."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def fit(spark: SparkSession, sf_dir: str) -> ToxicModel:
    """The model of the labelled documents outside the held-out third."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out(3, 1))
    return fit_model(read_table(spark, sf_dir, "documents"), labels)


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document."""
    scored = score_texts(read_table(spark, sf_dir, "documents"), fit(spark, sf_dir))
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", "predicted", "passages")
