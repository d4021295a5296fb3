"""Held-out accuracy of the fitted models, and texts they must stand."""

import itertools
import math
import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from immolake.llm import language, quality, toxicity


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def accuracy(scored, labels, label):
    both = scored.where("held_out").join(labels, "doc_id").where(f"{label} is not null")
    return both.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]


def test_toxicity_on_held_out_documents(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    assert accuracy(toxicity.score_documents(spark, folder), labels, "toxic") > 0.96


def test_quality_on_held_out_documents(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    assert accuracy(quality.score_documents(spark, folder), labels, "quality") > 0.97


def test_language_on_held_out_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    both = language.identify_documents(spark, folder).where("held_out").join(docs, "doc_id")
    assert both.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.99


def test_segments_join_over_short_gaps_only():
    assert toxicity.segments([(2, 5.0), (4, 5.0), (40, 4.0)], -1.0) == [(2, 4, 9.0), (40, 40, 4.0)]
    assert toxicity.segments([(0, -3.0)], -1.0) == []


def all_segments(scores, first=0):
    """The best range of all, then the same to its left and right."""
    ranges = [(sum(scores[i:j]), i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
    best, i, j = max(ranges, default=(0, 0, 0))
    if best <= 0:
        return []
    return all_segments(scores[:i], first) + [(first + i, first + j - 1)] + all_segments(scores[j:], first + j)


def test_segments_match_all_ranges():
    r = random.Random(3)
    for _ in range(300):
        marked = {k: r.uniform(-3, 6) for k in range(r.randint(0, 24)) if r.random() < 0.6}
        scores = [marked.get(k, -1.0) for k in range(24)]
        assert [s[:2] for s in toxicity.segments(sorted(marked.items()), -1.0)] == all_segments(scores)


def test_many_segments_take_linear_time():
    """Separate marked words, each segment beginning below all before it; a quadratic scan would take minutes."""
    start = time.process_time()
    assert len(toxicity.segments([(9 * k, 5.0) for k in range(300_000)], -1.0)) == 300_000
    assert time.process_time() - start < 20


def test_chance_segments_follow_the_fitted_law(spark):
    """Made-up plain text of independent words, one in fifty of them marked."""
    r = random.Random(11)
    model = toxicity.ToxicModel({"bad": 4.0, "worse": 6.0}, {}, -1.0, 1.0, 1.0, 0.0)
    def text(n):
        return " ".join(r.choices(["plain", "bad", "worse"], [0.98, 0.015, 0.005], k=n))
    docs = spark.createDataFrame([(text(2_000),) for _ in range(200)], "text string")
    model.decay, model.density = toxicity.chance_law(docs, model)
    assert abs(0.98 * np.exp(-model.decay) + 0.015 * np.exp(4 * model.decay) + 0.005 * np.exp(6 * model.decay) - 1) < 3e-2
    found = [s for _ in range(100) for _, _, s in toxicity.segments(toxicity.marked(text(2_000).split(), model), -1.0)]
    for score in (6, 10, 14):
        expected = 100 * model.chance(score, 2_000)
        assert expected / 3 < sum(s >= score for s in found) < expected * 3
    # a clean text stays unsuspicious however long it is
    words = text(300_000).split()
    assert toxicity.surprise(toxicity.segments(toxicity.marked(words, model), -1.0), len(words), model) < 15


def test_chain_matches_all_labellings():
    r = np.random.default_rng(2)
    x, w, sizes = r.normal(size=(9, 3)), r.normal(size=4), np.array([4, 0, 1, 4])
    y = np.array([1, 1, 0, 1, 0, 1, 0, 0, 0.])
    good, alike, _ = quality.chains(x @ w[:-1], sizes, w[-1])
    total, at = 0.0, 0
    for n in sizes:
        odds, weights = x[at:at + n] @ w[:-1], {}
        for ways in itertools.product((0, 1), repeat=int(n)):
            kind = np.array(ways)
            weights[ways] = math.exp(odds @ kind + w[-1] * (kind[1:] == kind[:-1]).sum()) if n else 1.0
        z = sum(weights.values())
        for k in range(n):
            assert good[at + k] == pytest.approx(sum(v for ways, v in weights.items() if ways[k]) / z)
            if k:
                assert alike[at + k] == pytest.approx(sum(v for ways, v in weights.items() if ways[k] == ways[k - 1]) / z)
        if n:
            assert good[at:at + n] == pytest.approx(quality.marginals(odds, w[-1]))
        total += math.log(weights[tuple(int(v) for v in y[at:at + n])] / z)
        at += n
    value, slope = quality.likelihood(w, x, y, sizes)
    assert value == pytest.approx(total)
    for k in range(4):
        step = np.eye(4)[k] * 1e-5
        rise = quality.likelihood(w + step, x, y, sizes)[0] - quality.likelihood(w - step, x, y, sizes)[0]
        assert slope[k] == pytest.approx(rise / 2e-5, abs=1e-4)
    best = quality.fit_chain(np.zeros(4), x, y, sizes)
    assert np.abs(quality.likelihood(best, x, y, sizes)[1] - quality.HOLD * best).max() < 1e-2


def test_languages_fall_into_two_families_at_least():
    centres = np.eye(5)[:, :5] * 0.1 + 1
    assert len(set(language.families(centres))) == 2
    alike = np.array([[1, 0.1, 0], [1, 0, 0.1], [0, 1, 1], [0.1, 1, 1]])
    assert language.families(alike).tolist() == [0, 0, 2, 2]
    assert language.families(np.ones((1, 3))).tolist() == [0]


def test_numbers_in_other_forms_are_no_letters():
    assert all(language.features(t) is None for t in ("½", "x²"[1:], "①", "Ⅷ", "12 !"))
    assert language.features("é") is not None


def test_quality_is_learned_beside_texts_without_lines(spark):
    """Made-up labelled texts, some of them null, empty or blank."""
    texts = [None, "", "\n \n"] * 3 + ["a calm line of words\nand another one"] * 20 + ["$$ 77 ## 99 !!\n%% 12 ## 34"] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.select("doc_id", F.coalesce(F.col("text").startswith("a calm"), F.lit(False)).cast("int").alias("quality"))
    scored = quality.score_texts(docs, quality.fit_model(docs, labels)).join(labels, "doc_id")
    assert scored.where("predicted = quality").count() == len(texts)


def test_odd_texts_get_a_result(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "123 !!"), (4, "word " * 50_000), (None, "text")],
                                 "doc_id long, text string")
    model = toxicity.ToxicModel({"bad": 8.0}, {}, -1.0, 1.0, 1.0, -3.0)
    assert toxicity.score_texts(docs, model).where("predicted = 0").count() == 5
    flat = quality.QualityModel(quality.np.zeros(3 * quality.OWN + 1), 0.0, 1.0, 0.0)
    assert quality.score_texts(docs, flat).where("score between 0 and 1").count() == 5
    labelled = docs.withColumn("lang", F.lit("en"))
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, language.fit_model(labelled)).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "en", None: "en"}
