"""Streaming results against batch computations, the HTML parser on odd
markup, and model invariants."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from immolake.plans import model_jobs as MJ
from immolake.plans import stream_jobs as S


def _split_landing(spark, root, folder, parts=4):
    """Write raw_ads as several files in seq order, so the stream sees several batches."""
    raw = spark.read.parquet(f"{root}/raw_ads.parquet")
    bounds = raw.agg(F.min("seq"), F.max("seq")).collect()[0]
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    for i in range(parts):
        raw.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step)) \
            .coalesce(1).write.parquet(f"{folder}/part{i}")
    return raw


def _as_set(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_stream_staging_independent_of_batches(spark, root, tmp_path):
    landing = tmp_path / "landing"
    raw = _split_landing(spark, root, str(landing))
    split = S.run_staging_stream(spark, str(landing) + "/*", str(tmp_path / "w1"), files_per_trigger=1)
    whole = S.stream_stage_raw_ads(spark, root, str(tmp_path / "w2"))
    cols = ["lien", "seq", "prix", "prix_type", "run_id"]
    assert _as_set(split, cols) == _as_set(whole, cols)
    good = raw.where(F.col("error").isNull() & F.col("lien").isNotNull() & (F.trim("lien") != ""))
    expect = good.groupBy("lien").agg(F.max("seq").alias("seq"))
    assert _as_set(whole, ["lien", "seq"]) == _as_set(expect, ["lien", "seq"])
    # Restart from the same checkpoint: nothing new, same table.
    again = S.stream_stage_raw_ads(spark, root, str(tmp_path / "w2"))
    assert _as_set(again, cols) == _as_set(whole, cols)


def test_stream_city_counts_independent_of_batches(spark, root, tmp_path):
    landing = tmp_path / "landing"
    _split_landing(spark, root, str(landing))
    split, late = S.run_city_counts(spark, str(landing) + "/*", str(tmp_path / "w1"), files_per_trigger=1)
    whole = S.stream_city_daily_counts(spark, root, str(tmp_path / "w2"))
    cols = ["day", "city_key", "listings"]
    assert _as_set(split, cols) == _as_set(whole, cols)
    assert late.agg(F.sum("late_rows")).collect()[0][0] > 0


def test_split_is_stable_and_near_twenty_percent(spark):
    df = spark.range(20000).select(F.concat(F.lit("https://x/"), F.col("id").cast("string")).alias("lien"))
    from immolake.operators.models import split_folds
    a = split_folds(df, 42)
    share = a.where(F.col("fold") == "test").count() / 20000
    assert abs(share - 0.2) < 0.01
    b = split_folds(df.repartition(7), 42)
    assert _as_set(a, ["lien", "fold"]) == _as_set(b, ["lien", "fold"])


def test_ridge_matches_closed_form(spark, root):
    rows = MJ._rows(spark, root)
    pdf = rows.select(*MJ.FEATURES, "log_prix").toPandas()
    X = pdf[MJ.FEATURES].to_numpy(float)
    y = pdf["log_prix"].to_numpy(float)
    Xc, yc = X - X.mean(0), y - y.mean()
    w = np.linalg.solve(Xc.T @ Xc + 1.0 * np.eye(X.shape[1]), Xc.T @ yc)
    b = y.mean() - X.mean(0) @ w
    got = {r["term"]: r["coef"] for r in MJ.ridge_price_model(spark, root).collect()}
    for f, wf in zip(MJ.FEATURES, w):
        assert got[f] == pytest.approx(wf, rel=1e-3, abs=1e-5)
    assert got["intercept"] == pytest.approx(b, rel=1e-4, abs=1e-5)


def _r2(df):
    p = df.toPandas()
    sse = ((p["actual"] - p["prediction"]) ** 2).sum()
    sst = ((p["actual"] - p["actual"].mean()) ** 2).sum()
    return 1 - sse / sst


def test_boosting_beats_baseline(spark, root):
    base = _r2(MJ.baseline_median(spark, root))
    assert _r2(MJ.gradient_boosting_price_model(spark, root)) > base


def test_forest_beats_baseline_and_stays_in_range(spark, root):
    base = MJ.baseline_median(spark, root)
    pred = MJ.random_forest_price_model(spark, root)
    assert _r2(pred) > _r2(base)
    train = MJ._split(spark, root).where(F.col("fold") == "train").agg(F.min("log_prix"), F.max("log_prix")).collect()[0]
    r = pred.agg(F.min("prediction"), F.max("prediction")).collect()[0]
    assert train[0] - 1e-9 <= r[0] and r[1] <= train[1] + 1e-9


def test_importances_sum_to_one(spark, root):
    rows = MJ.feature_importance(spark, root).collect()
    assert len(rows) == 12 and math.isclose(sum(r["importance"] for r in rows), 1.0, rel_tol=1e-9)
    assert [r["rank"] for r in rows] == list(range(1, 13))


def test_streams_match_sql(spark, root, tmp_path):
    from helpers import assert_same, duck
    con = duck(root)
    assert_same(S.stream_stage_raw_ads(spark, root, str(tmp_path / "a")), con, S.STREAM_STAGE_RAW_ADS_SQL)
    assert_same(S.stream_city_daily_counts(spark, root, str(tmp_path / "b")), con, S.STREAM_CITY_DAILY_COUNTS_SQL)
