"""Model jobs over the model-ready rows derived from ``clean_ads``."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.config import DEFAULT
from immolake.operators import analytics as A
from immolake.operators import models as M
from immolake.operators import rents as R
from immolake.session import shared_dir
from immolake.sources.tables import table

FEATURES = list(DEFAULT.model_features)


def _rows(spark: SparkSession, root: str) -> DataFrame:
    """Model-ready rows, checkpointed to the shared folder: tree training reads
    its input many times, and the rows' lineage (features, medians, city
    encoding) would otherwise be recomputed on every pass."""
    shared_dir(spark)
    rows, _ = A.ml_dataset(table(spark, root, "clean_ads"))
    return rows.checkpoint(eager=True)


def _split(spark: SparkSession, root: str, seed: int = DEFAULT.seed) -> DataFrame:
    return M.split_folds(_rows(spark, root), seed)


def train_test_split(spark: SparkSession, root: str, seed: int = DEFAULT.seed) -> DataFrame:
    """Reproducible 80/20 train/test assignment of the model rows."""
    return _split(spark, root, seed).select("lien", "fold")


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Z-scores of the twelve features with the training rows' statistics."""
    return M.standard_scale(_split(spark, root), FEATURES)


def _train_test(spark: SparkSession, root: str):
    df = _split(spark, root)
    return df.where(F.col("fold") == "train"), df.where(F.col("fold") == "test")


def baseline_median(spark: SparkSession, root: str) -> DataFrame:
    """Every test listing predicted at the training median log price."""
    train, test = _train_test(spark, root)
    return M.median_baseline(train, test).select("lien", F.col("log_prix").alias("actual"), "prediction")


def ridge_price_model(spark: SparkSession, root: str, alpha: float = 1.0) -> DataFrame:
    """Ridge regression of log price on the unscaled features: one row per term."""
    model = M.ridge(_rows(spark, root), FEATURES, alpha)
    terms = [(f, float(c)) for f, c in zip(FEATURES, model.coefficients.toArray())]
    terms.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(terms, "term string, coef double")


def random_forest_price_model(spark: SparkSession, root: str) -> DataFrame:
    """100-tree random forest scored on the test rows."""
    train, test = _train_test(spark, root)
    return M.predict(M.random_forest(train, FEATURES, 100), test, FEATURES)


def gradient_boosting_price_model(spark: SparkSession, root: str) -> DataFrame:
    """100 boosting stages of depth-3 trees, learning rate 0.1, scored on test rows."""
    train, test = _train_test(spark, root)
    return M.predict(M.gradient_boosting(train, FEATURES, 100, 3, 0.1), test, FEATURES)


def cross_validate_models(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold R-squared and MAE of the four price models, ranked by R-squared."""
    res = M.cross_validate(_rows(spark, root), FEATURES)
    ranked = sorted(res, key=lambda r: (-(r[1] if r[1] is not None else -math.inf), r[0]))
    out = [(name, r2, mae, (math.exp(mae) - 1) if mae is not None else None, i + 1)
           for i, (name, r2, mae) in enumerate(ranked)]
    return spark.createDataFrame(out, "model string, r2 double, mae double, mae_ratio double, rank int")


def estimate_fair_rents(spark: SparkSession, root: str) -> DataFrame:
    """The monthly rent each listing should have by the other listings, the most underpriced first."""
    return R.fair_rents(table(spark, root, "clean_ads"))


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Impurity importances of a 200-tree forest fitted on all model rows."""
    model = M.random_forest(_rows(spark, root), FEATURES, 200)
    imp = model.featureImportances.toArray()
    rows = sorted(((f, float(v)) for f, v in zip(FEATURES, imp)), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(rows)],
                                 "feature string, importance double, rank int")
