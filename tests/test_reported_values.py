"""Values of profiles, exports and rebuilt records against pandas and NumPy."""

import datetime as dt
import glob

import numpy as np
import pytest
from pyspark.sql import functions as F

from immolake.operators import analytics, ranks
from immolake.plans import clean_jobs, load_jobs, model_jobs


def test_percentiles_by_rank_match_numpy(spark):
    """Made-up values: nearly all different, one very common, a short column and an empty one."""
    r = np.random.default_rng(4)
    a = np.where(r.random(5000) < 0.3, 7.5, r.normal(size=5000) * 100)
    rows = [(float(x), float(k) if k < 3 else None, None) for k, x in enumerate(a)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    shares = (0.0, 0.01, 0.25, 0.5, 0.9, 1.0)
    found = {x.column_name: (x.n, x["at"]) for x in ranks.ranked_percentiles(df, ["a", "b", "c"], shares, ranges=7).collect()}
    assert found.keys() == {"a", "b"} and found["a"][0] == 5000 and found["b"][0] == 3
    assert found["a"][1] == pytest.approx(np.quantile(a, shares)) and found["b"][1] == pytest.approx(np.quantile([0, 1, 2], shares))


def test_no_task_sorts_all_values(spark):
    df = spark.range(20_000).select((F.col("id") * 1.5).alias("x"))
    dealt = ranks.column_values(df, ["x"]).repartitionByRange(8, "column_name", "value")
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 5000
    assert ranks.ranked_percentiles(df, ["x"], (0.5,), ranges=8).first()["at"] == [19_999 * 1.5 / 2]


def test_medians_count_each_value_first(spark, root):
    """A group reaches the task of its median as one row for each distinct value."""
    dash = analytics.dashboard_rows(spark.read.parquet(f"{root}/clean_ads.parquet"))
    for df, key in ((analytics.kpi_summary(dash), "prix"), (analytics.property_type_stats(dash), "property_type")):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert "percentile(prix" in plan and "_times" in plan and "median(" not in plan, key


def test_density_grid_matches_numpy(spark, root):
    rows = spark.read.parquet(f"{root}/clean_ads.parquet").where("surface_m2 > 0 and prix > 0 and not isnan(prix)").toPandas()
    counts, _, _ = np.histogram2d(rows.surface_m2, rows.prix, bins=40)
    found = clean_jobs.density_grid(spark, root).collect()
    assert {(r.sx, r.py): r.n for r in found} == {(i + 1, j + 1): int(counts[i, j]) for i, j in zip(*np.nonzero(counts))}


def test_feature_quality_matches_pandas(spark, root):
    rows = clean_jobs._feature_rows(spark, root).toPandas()
    found = {r.feature: r for r in clean_jobs.feature_quality(spark, root).collect()}
    assert len(found) == 14
    for name, r in found.items():
        assert r.null_pct == round(100 * rows[name].isna().mean(), 1) and r.usable == (r.null_pct <= 50)
        if name in ("ville", "region_label", "categorie_prix"):
            assert r.corr_target is None
        elif rows[name].nunique() > 1:
            assert r.corr_target == pytest.approx(rows[name].astype(float).corr(rows.log_prix))


def test_scaled_features_use_training_rows(spark, root):
    long = model_jobs.standard_scale(spark, root).toPandas()
    assert long.groupby("feature").size().nunique() == 1 and long.feature.nunique() == 12
    for _, rows in long.groupby("feature"):
        train = rows.x[rows.fold == "train"].to_numpy()
        assert rows.z.to_numpy() == pytest.approx((rows.x.to_numpy() - train.mean()) / (train.std() or 1.0), abs=1e-9)


def test_model_ready_file(spark, root, tmp_path):
    written = load_jobs.export_ml_ready(spark, root, str(tmp_path)).toPandas().sort_values("lien")
    rows = clean_jobs.ml_dataset(spark, root).toPandas().sort_values("lien")
    assert list(written.columns) == [*rows.columns, "prix"]
    for name in rows.columns[1:]:
        assert written[name].to_numpy() == pytest.approx(rows[name].to_numpy())
    assert np.log1p(written.prix.to_numpy()) == pytest.approx(written.log_prix.to_numpy())
    assert open(glob.glob(f"{tmp_path}/ml_ready.csv/part-*.csv")[0]).readline().strip() == ",".join(written.columns)


def test_dashboard_files(spark, root, tmp_path):
    counts = {r.extract: r.rows_written for r in load_jobs.export_dashboard_files(spark, root, str(tmp_path)).collect()}
    read = {name: spark.read.option("header", True).csv(f"{tmp_path}/{name}.csv") for name in counts}
    kpi = clean_jobs.kpi_summary(spark, root).first()
    assert {r.metric: r.value for r in read["kpi_metrics"].collect()} == {k: str(v) for k, v in kpi.asDict().items()}
    assert counts["listings"] == kpi.listings and not {"id", "titre", "loaded_at"} & set(read["listings"].columns)
    for name, job in (("city_stats", clean_jobs.city_stats), ("band_by_city", clean_jobs.band_by_city),
                      ("property_type_stats", clean_jobs.property_type_stats)):
        want = {tuple(None if x is None else str(x) for x in r) for r in job(spark, root).collect()}
        assert {tuple(r) for r in read[name].collect()} == want and counts[name] == len(want)

