"""Text quality from a linear-chain conditional random field over lines.

Every line is good or bad.  A line's own features and those of its neighbours
speak for either, and neighbouring lines tend to be of the same kind.  The
forward-backward pass gives each line's probability of being good; their mean,
weighted by length, makes the document's score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.llm.common import read_table
from immolake.llm.toxicity import _labelled, calibrate, held_out

FIT_DOCUMENTS = 4_000
THRESHOLD = 0.3
# Strength of the pull of all weights towards zero.
HOLD = 1.0
CAPITALS = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
SIGNS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,'\"-()")


def line_features(line: str) -> list[float]:
    """Shares of capitals, digits, signs and repeated words, each also as a yes or no, word length and line length."""
    b = line.encode("utf-8", "replace")
    words = b.split()
    size = max(1, len(b) - len(words) + 1)
    capitals = (len(b) - len(b.translate(None, CAPITALS))) / size
    digits = (len(b) - len(b.translate(None, DIGITS))) / size
    signs = (len(b) - len(b.translate(None, SIGNS))) / size
    repeated = 1 - len(set(words)) / max(1, len(words))
    return [capitals, digits, signs, repeated, float(capitals > 0.4), float(digits > 0.2), float(signs > 0.08),
            float(repeated > 0.6), min(1.0, size / max(1, len(words)) / 20), math.log1p(len(words)) / 8]


OWN = len(line_features(""))


def with_neighbours(own: np.ndarray) -> np.ndarray:
    """A line's features, those of the lines before and after it, and a constant."""
    none = np.zeros((1, own.shape[1]))
    before, after = np.vstack([none, own])[:len(own)], np.vstack([own, none])[1:]
    return np.hstack([own, before, after, np.ones((len(own), 1))])


@dataclass
class QualityModel:
    """Log odds of a good line by its features, log weight of two lines of the same kind, calibration."""

    lines: np.ndarray
    same: float
    weight: float
    shift: float


def marginals(odds: np.ndarray, same: float) -> np.ndarray:
    """Probability of each line being good, by the forward-backward pass."""
    stay = 1 / (1 + math.exp(-same))
    unary = (1 / (1 + np.exp(-np.clip(odds, -30, 30)))).tolist()
    ahead, p = [], 0.5
    for u in unary:
        good, bad = (p * stay + (1 - p) * (1 - stay)) * u, (p * (1 - stay) + (1 - p) * stay) * (1 - u)
        p = good / (good + bad)
        ahead.append(p)
    out, back = np.empty(len(unary)), 0.5
    for k in range(len(unary) - 1, -1, -1):
        good, bad = ahead[k] * back, (1 - ahead[k]) * (1 - back)
        out[k] = good / (good + bad)
        u = unary[k]
        good, bad = back * u, (1 - back) * (1 - u)
        good, bad = good * stay + bad * (1 - stay), good * (1 - stay) + bad * stay
        back = good / (good + bad)
    return out


def chains(odds: np.ndarray, sizes: np.ndarray, same: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over many texts at once, whose lines follow each other in ``odds``.

    Returns each line's probability of being good, that of being of the same kind as
    the line before it (1 for a first line), and the logarithm of each text's normaliser.
    """
    order = np.argsort(-sizes, kind="stable")
    starts = (np.cumsum(sizes) - sizes)[order]
    # lines at the same place of all texts that are long enough
    steps = [starts[:n] + k for k, n in enumerate(np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left"))]
    stay = 1 / (1 + math.exp(-same))
    u = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    ahead, good_line, alike = np.empty(len(u)), np.empty(len(u)), np.ones(len(u))
    total = np.zeros(len(sizes))
    p = np.full(len(sizes), 0.5)
    for at in steps:
        p = p[:len(at)]
        good = (p * stay + (1 - p) * (1 - stay)) * u[at]
        bad = (p * (1 - stay) + (1 - p) * stay) * (1 - u[at])
        total[:len(at)] += np.log(good + bad)
        ahead[at] = p = good / (good + bad)
    back = np.empty(0)
    for k in range(len(steps) - 1, -1, -1):
        at = steps[k]
        back = np.append(back, np.full(len(at) - len(back), 0.5))
        good, bad = ahead[at] * back, (1 - ahead[at]) * (1 - back)
        good_line[at] = good / (good + bad)
        good, bad = back * u[at], (1 - back) * (1 - u[at])
        if k:
            before = ahead[at - 1]
            equal = (before * good + (1 - before) * bad) * stay
            alike[at] = equal / (equal + (before * bad + (1 - before) * good) * (1 - stay))
        good, bad = good * stay + bad * (1 - stay), good * (1 - stay) + bad * stay
        back = good / (good + bad)
    normaliser = np.empty(len(sizes))
    normaliser[order] = total
    return good_line, alike, normaliser


def likelihood(w: np.ndarray, x: np.ndarray, y: np.ndarray, sizes: np.ndarray) -> tuple[float, np.ndarray]:
    """Log likelihood of the line labels ``y`` under the chain, and its slope in the weights.

    ``w`` has the weights of the columns of ``x`` and, last, that of two neighbours of the same kind.
    """
    odds, same = x @ w[:-1], w[-1]
    good, alike, normaliser = chains(odds, sizes, same)
    first = np.zeros(len(y), dtype=bool)
    first[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
    equal = np.append(True, y[1:] == y[:-1]) | first
    clipped = np.clip(odds, -30, 30)
    own = -np.logaddexp(0, np.where(y > 0, -clipped, clipped)).sum()
    pairs = -np.logaddexp(0, np.where(equal, -same, same))[~first].sum()
    value = own + pairs + math.log(0.5) * (sizes > 0).sum() - normaliser.sum()
    return value, np.append(x.T @ (y - good), (equal.astype(float) - alike).sum())


def fit_chain(w: np.ndarray, x: np.ndarray, y: np.ndarray, sizes: np.ndarray, steps: int = 40) -> np.ndarray:
    """Weights of lines and of neighbours that together make the labels likeliest, lightly held towards zero.

    Climbs by quasi-Newton steps (BFGS), each shortened until the likelihood grows.
    """
    def held(w: np.ndarray) -> tuple[float, np.ndarray]:
        value, slope = likelihood(w, x, y, sizes)
        return value - HOLD * (w @ w) / 2, slope - HOLD * w

    p = 1 / (1 + np.exp(-np.clip(x @ w[:-1], -30, 30)))
    curve = HOLD * np.eye(len(w))
    curve[:-1, :-1] += (x * (p * (1 - p))[:, None]).T @ x
    curve[-1, -1] += len(y) / 4
    inverse = np.linalg.inv(curve)
    value, slope = held(w)
    for _ in range(steps):
        step = inverse @ slope
        step *= min(1.0, 5 / (np.abs(step).max() + 1e-12))
        gain = slope @ step
        for _ in range(20):
            new_value, new_slope = held(w + step)
            if new_value >= value + 1e-4 * gain:
                break
            step, gain = step / 2, gain / 2
        else:
            break
        change = slope - new_slope
        w, slope, grown, value = w + step, new_slope, new_value - value, new_value
        if (scale := change @ step) > 1e-10:
            turn = np.eye(len(w)) - np.outer(step, change) / scale
            inverse = turn @ inverse @ turn.T + np.outer(step, step) / scale
        if grown < 1e-6 * len(y):
            break
    return w


def line_marginals(text: str | None, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Probability of being good and length of each line that isn't blank."""
    lines = [x for x in (text or "").split("\n") if x.strip()]
    if not lines:
        return np.empty(0), np.empty(0)
    x = with_neighbours(np.array([line_features(x) for x in lines]))
    return marginals(x @ model.lines, model.same), np.array([len(x) for x in lines], dtype=float)


def good_share(text: str | None, model: QualityModel) -> float:
    """Length-weighted mean of the lines' probabilities; 0 for a text without lines."""
    good, size = line_marginals(text, model)
    return float(good @ size / size.sum()) if len(good) else 0.0


def _logistic(x: np.ndarray, y: np.ndarray, size: np.ndarray, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression on (x, y), rows weighted by ``size``."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (size * (p - y)) + 0.1 * w
        curve = (x * (size * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w -= step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
    return w


def fit_model(docs: DataFrame, labels: DataFrame, most: int = FIT_DOCUMENTS, rounds: int = 3) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality) and the texts of ``docs``, at most ``most`` of them.

    Only documents are labelled.  Lines start with their document's label and are
    first told apart one by one.  In each round the lines of bad documents that look
    good change sides, and the chain is fitted to the new labels as a whole.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, label in zip(batch["text"], batch["label"]):
                lines = [x for x in (text or "").split("\n") if x.strip()]
                own = np.array([line_features(x) for x in lines], dtype="f4").reshape(-1, OWN)
                rows.append((label, own.tobytes(), np.array([len(x) for x in lines], dtype="f4").tobytes()))
            yield pd.DataFrame(rows, columns=["label", "own", "size"])

    found = _labelled(docs, labels, "quality", most).select("text", "label").mapInPandas(
        run, "label int, own binary, size binary").toPandas()
    y = found["label"].to_numpy(dtype=float)
    if not len(y) or y.min() == y.max():
        return QualityModel(np.zeros(3 * OWN + 1), 0.0, 0.0, 30.0 if len(y) and y[0] else -30.0)
    x = [with_neighbours(np.frombuffer(o, dtype="f4").reshape(-1, OWN).astype(float)) for o in found["own"]]
    size = [np.frombuffer(s, dtype="f4").astype(float) for s in found["size"]]
    sizes = np.array([len(v) for v in x])
    every, weight = np.vstack(x), np.sqrt(np.concatenate(size))
    weight /= weight.mean()
    line_label = np.repeat(y, sizes)
    of_bad = line_label == 0
    w = np.append(_logistic(every, line_label, weight), 0.0)
    for _ in range(rounds):
        good = chains(every @ w[:-1], sizes, w[-1])[0]
        line_label = np.where(of_bad & (good > 0.5), 1.0, line_label)
        w = fit_chain(w, every, line_label, sizes)
    good = chains(every @ w[:-1], sizes, w[-1])[0]
    model, ends = QualityModel(w[:-1], float(w[-1]), 1.0, 0.0), np.cumsum(sizes)[:-1]
    share = np.array([g @ s / s.sum() if len(s) else 0.0 for g, s in zip(np.split(good, ends), size)])
    model.weight, model.shift = calibrate(share, y)
    return model


def score_texts(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, score, predicted) for every row of ``docs``, from the whole text.

    Null, empty and blank texts count as having no good line.  Repeated rows are
    scored each; other columns are ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            share = np.array([good_share(text, model) for text in batch["text"]])
            score = 1 / (1 + np.exp(-np.clip(model.weight * share + model.shift, -30, 30)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": score, "predicted": (score >= threshold).astype("i4")})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        run, "doc_id long, score double, predicted int")


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the documents is held out from fitting."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_model(docs, read_table(spark, sf_dir, "labels").where(~held_out(5, 0)))
    return score_texts(docs, model).select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted")
