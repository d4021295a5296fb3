"""Language identification in two steps: the family, then the language within it.

Families are groups of languages with similar letter patterns, found from the
labelled texts.  Linear support vector machines, each between two languages or
two families, vote: first for the family, then for a language of that family.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.llm.common import read_table
from immolake.llm.toxicity import held_out

FEATURES = 4096
# Labelled documents per language that the machines are fitted on, about.
FIT_DOCUMENTS = 500
# ASCII characters that aren't letters separate words.
BLANKS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
NO_LETTERS = "und"


def features(text: str | None) -> np.ndarray | None:
    """Square roots of the counts of letter pairs and triples, hashed and of unit length; None without letters."""
    if not text or not any(map(str.isalpha, text)):
        return None
    b = np.frombuffer((" ".join(text.lower().encode("utf-8", "replace").translate(BLANKS).decode("utf-8").split())
                       .join("  ")).encode(), dtype=np.uint8).astype(np.uint32)
    counts = np.zeros(FEATURES)
    for at in range(0, len(b), 1 << 20):
        part = b[at:at + (1 << 20) + 2]
        pairs = part[:-1] * np.uint32(257) + part[1:]
        triples = pairs[:-1] * np.uint32(65_599) + part[2:] * np.uint32(2_654_435_761)
        for grams in (pairs * np.uint32(2_246_822_519), triples ^ (triples >> np.uint32(15))):
            counts += np.bincount((grams * np.uint32(2_654_435_761)) >> np.uint32(20), minlength=FEATURES)
    counts = np.sqrt(counts)
    return counts / np.linalg.norm(counts)


def fit_machine(a: np.ndarray, b: np.ndarray, cost: float = 10.0, steps: int = 300) -> np.ndarray:
    """Weights (the last is the shift) of the machine that is positive for ``a`` and negative for ``b``.

    Minimises the squared hinge loss by accelerated gradient steps; both sides weigh the same.
    """
    x = np.vstack([a, b])
    x = np.hstack([x, np.ones((len(x), 1))])
    y = np.r_[np.ones(len(a)), -np.ones(len(b))]
    weight = cost * np.r_[np.full(len(a), 0.5 / len(a)), np.full(len(b), 0.5 / len(b))]
    w = ahead = np.zeros(x.shape[1])
    rate = 1 / (1 + 4 * cost)
    for k in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (ahead - 2 * x.T @ (weight * slack * y))
        ahead = new + k / (k + 3) * (new - w)
        w = new
    return w


@dataclass
class Choice:
    """One-versus-one machines among ``names``."""

    names: list[str]
    machines: dict[tuple[int, int], np.ndarray]

    @classmethod
    def fit(cls, groups: dict[str, np.ndarray]) -> Choice:
        names = sorted(groups)
        return cls(names, {(i, j): fit_machine(groups[names[i]], groups[names[j]])
                           for i, j in combinations(range(len(names)), 2)})

    def pick(self, x: np.ndarray) -> tuple[str, float]:
        """The name with the most support, and how sure its weakest comparison is."""
        if len(self.names) == 1:
            return self.names[0], 1.0
        wins = np.zeros((len(self.names), len(self.names)))
        for (i, j), w in self.machines.items():
            wins[i, j] = 1 / (1 + np.exp(-4 * np.clip(x @ w[:-1] + w[-1], -7, 7)))
            wins[j, i] = 1 - wins[i, j]
        np.fill_diagonal(wins, 1)
        best = int(np.argmax(((wins > 0.5).sum(axis=1) + wins.mean(axis=1))))
        return self.names[best], float(wins[best].min())


@dataclass
class LanguageModel:
    families: Choice
    languages: dict[str, Choice]

    def predict(self, text: str | None) -> tuple[str, float]:
        x = features(text)
        if x is None or not self.languages:
            return NO_LETTERS, 0.0
        family, sure = self.families.pick(x)
        language, surer = self.languages[family].pick(x)
        return language, sure * surer


def families(centres: np.ndarray) -> np.ndarray:
    """Family number of each language, the number of its first member.

    The two most alike families become one, by the mean over their members, while
    they are more alike than languages are on average.  At least two families remain.
    """
    unit = centres / np.linalg.norm(centres, axis=1, keepdims=True)
    alike = unit @ unit.T
    groups = [[k] for k in range(len(unit))]
    usual = alike[np.triu_indices(len(unit), 1)].mean() if len(unit) > 1 else 1.0
    while len(groups) > 2:
        likeness, i, j = max((alike[np.ix_(a, b)].mean(), i, j) for i, a in enumerate(groups) for j, b in enumerate(groups[:i]))
        if likeness <= usual:
            break
        groups[j] += groups.pop(i)
    family = np.empty(len(unit), dtype=int)
    for group in groups:
        family[group] = min(group)
    return family


def fit_model(docs: DataFrame, per_language: int = FIT_DOCUMENTS) -> LanguageModel:
    """Learn from text and lang of ``docs``, about ``per_language`` documents of each language.

    The sample is a share of each language's documents by the hash of their doc_id.
    """
    known = docs.select("doc_id", "text", "lang").where("lang is not null and doc_id is not null")
    shares = known.groupBy("lang").agg((F.lit(per_language) / F.count("*")).alias("share"))
    sample = known.join(shares, "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(lang, x.astype("f4").tobytes()) for lang, text in zip(batch["lang"], batch["text"])
                    if (x := features(text)) is not None]
            yield pd.DataFrame(rows, columns=["lang", "x"])

    found = sample.select("lang", "text").mapInPandas(run, "lang string, x binary").toPandas()
    groups = {lang: np.stack([np.frombuffer(x, dtype="f4") for x in part]).astype(float)
              for lang, part in found.groupby("lang")["x"]}
    if not groups:
        return LanguageModel(Choice([], {}), {})
    names = sorted(groups)
    family = families(np.stack([groups[n].mean(axis=0) for n in names]))
    members = {names[f]: {n: groups[n] for n, g in zip(names, family) if g == f} for f in sorted(set(family.tolist()))}
    return LanguageModel(Choice.fit({f: np.vstack(list(m.values())) for f, m in members.items()}),
                         {f: Choice.fit(m) for f, m in members.items()})


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``, from the whole text.

    Texts that are null or have no letter get ``und`` and score 0.  Repeated rows
    are predicted each; other columns are ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.predict(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [f[0] for f in found],
                                "score": [f[1] for f in found]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        run, "doc_id long, lang_pred string, score double")


def identify_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out from fitting."""
    docs = read_table(spark, sf_dir, "documents")
    found = identify(docs, fit_model(docs.where(~held_out(5, 0))))
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")
