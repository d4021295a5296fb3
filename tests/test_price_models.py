"""Boosting stages, cross-validation and fair rents."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from immolake.operators import models, rents
from immolake.plans import model_jobs


@pytest.fixture(scope="module")
def clean(spark, root):
    return spark.read.parquet(f"{root}/clean_ads.parquet").checkpoint()


def test_every_stage_has_the_same_weight_and_fits_what_is_left(spark):
    """Made-up prices that depend on one feature in a step: each stage takes a tenth of the step away."""
    rows = spark.createDataFrame([(f"l{k}", float(k % 10), 1.0 if k % 10 < 5 else 3.0) for k in range(200)], "lien string, x double, log_prix double")
    for stages in (1, 12):
        boosted = models.gradient_boosting(rows, ["x"], stages, 3, 0.1)
        assert list(boosted.model.treeWeights) == pytest.approx([0.1] * stages) and boosted.mean == 2.0
        found = {r.actual: r.prediction for r in models.predict(boosted, rows, ["x"]).distinct().collect()}
        left = 0.9 ** stages
        assert found == pytest.approx({1.0: 1 + left, 3.0: 3 - left})


def test_cross_validation_ranks_models_that_see_more(spark, root):
    rows = model_jobs._rows(spark, root)
    scores = {name: (r2, mae) for name, r2, mae in models.cross_validate(rows, model_jobs.FEATURES, k=2, trees=5, stages=15)}
    assert scores["baseline_median"][0] <= 0.01
    assert min(scores["random_forest"][0], scores["gradient_boosting"][0]) > scores["baseline_median"][0]
    assert min(scores["random_forest"][1], scores["gradient_boosting"][1]) < scores["baseline_median"][1]


def test_fair_rents_beat_the_median_and_ignore_the_own_price(spark, clean):
    found = {r.id: r for r in rents.fair_rents(clean).collect()}
    wanted = {r.id for r in rents.rent_rows(clean).collect()}
    assert set(found) == wanted and all(r.fair_prix > 0 for r in found.values())
    prices = np.array([r.prix for r in found.values()])
    fair = np.array([r.fair_prix for r in found.values()])
    error, plain = (np.abs(np.log1p(prices) - np.log1p(x)).mean() for x in (fair, np.median(prices)))
    assert error < 0.6 * plain
    assert all(math.isclose(r.gap_pct, 100 * (r.prix - r.fair_prix) / r.fair_prix) for r in found.values())
    one = sorted(found)[7]
    dearer = clean.withColumn("prix", F.when(F.col("id") == one, F.col("prix") * 9).otherwise(F.col("prix")))
    again = {r.id: r for r in rents.fair_rents(dearer).collect()}
    assert again[one].fair_prix == found[one].fair_prix and again[one].prix == 9 * found[one].prix


def test_fair_rents_of_few_listings(spark, clean):
    rents_only = clean.where("prix_type = 'mensuel' and prix > 0").orderBy("id")
    for n in (0, 1, 12):
        found = rents.fair_rents(rents_only.limit(n)).collect()
        assert len(found) == n and all(r.fair_prix is None if n == 1 else r.fair_prix > 0 for r in found)
