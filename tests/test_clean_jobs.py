"""Clean-table jobs against their SQL statements at sf0.01."""

import pytest
from helpers import assert_same

from immolake.plans import clean_jobs as C

CASES = [
    ("kpi_summary", C.kpi_summary, C.KPI_SUMMARY_SQL),
    ("city_stats", C.city_stats, C.CITY_STATS_SQL),
    ("median_m2_by_city", C.median_m2_by_city, C.MEDIAN_M2_BY_CITY_SQL),
    ("property_type_stats", C.property_type_stats, C.PROPERTY_TYPE_STATS_SQL),
    ("band_by_city", C.band_by_city, C.BAND_BY_CITY_SQL),
    ("collection_rate", C.collection_rate, C.COLLECTION_RATE_SQL),
    ("analysis_base", C.analysis_base, C.ANALYSIS_BASE_SQL),
    ("numeric_features", C.numeric_features, C.NUMERIC_FEATURES_SQL),
    ("title_flags", C.title_flags, C.TITLE_FLAGS_SQL),
    ("property_type", C.property_type, C.PROPERTY_TYPE_SQL),
    ("ordinal_encode", C.ordinal_encode, C.ORDINAL_ENCODE_SQL),
    ("target_encode", C.target_encode, C.TARGET_ENCODE_SQL),
    ("fill_rates", C.fill_rates, C.FILL_RATES_SQL),
    ("surface_coverage", C.surface_coverage, C.SURFACE_COVERAGE_SQL),
    ("describe_numeric", C.describe_numeric, C.DESCRIBE_NUMERIC_SQL),
    ("value_counts", C.value_counts, C.VALUE_COUNTS_SQL),
    ("top_prices", C.top_prices, C.TOP_PRICES_SQL),
    ("find_duplicates", C.find_duplicates, C.FIND_DUPLICATES_SQL),
    ("business_rules", C.business_rules, C.BUSINESS_RULES_SQL),
    ("listings_full", C.listings_full, C.LISTINGS_FULL_SQL),
    ("price_by_city", C.price_by_city, C.PRICE_BY_CITY_SQL),
    ("price_by_district", C.price_by_district, C.PRICE_BY_DISTRICT_SQL),
    ("conform_legacy_rows", C.conform_legacy_rows, C.CONFORM_LEGACY_ROWS_SQL),
    ("null_profile", C.null_profile, C.NULL_PROFILE_SQL),
    ("consistency_checks", C.consistency_checks, C.CONSISTENCY_CHECKS_SQL),
    ("iqr_outliers", C.iqr_outliers, C.IQR_OUTLIERS_SQL),
    ("box_stats", C.box_stats, C.BOX_STATS_SQL),
    ("skewness", C.skewness, C.SKEWNESS_SQL),
    ("histogram", C.histogram, C.HISTOGRAM_SQL),
    ("ml_dataset", C.ml_dataset, C.ML_DATASET_SQL),
    ("correlation_matrix", C.correlation_matrix, C.CORRELATION_MATRIX_SQL),
    ("target_correlation", C.target_correlation, C.TARGET_CORRELATION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, con, name, job, sql):
    assert_same(job(spark, root), con, sql)


def test_cumulative_listings_is_a_numbering(spark, root):
    rows = C.cumulative_listings(spark, root).collect()
    nums = sorted(r["listing_num"] for r in rows)
    assert nums == list(range(1, len(rows) + 1))
    ordered = sorted(rows, key=lambda r: r["listing_num"])
    ts = [r["scraped_at"] for r in ordered]
    seen_null = False
    for a, b in zip(ts, ts[1:]):
        if a is None:
            seen_null = True
        assert not (seen_null and b is not None)
        if a is not None and b is not None:
            assert a <= b


def test_correlations_match_pandas(spark, root):
    import numpy as np
    df = C._feature_rows(spark, root)
    pdf = df.select(*C._CORR_COLS).toPandas().astype(float)
    want = pdf.corr(method="pearson", min_periods=2)
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in C.correlation_matrix(spark, root).collect()}
    assert len(got) == 81
    for a in C._CORR_COLS:
        for b in C._CORR_COLS:
            w = want.loc[a, b]
            if np.isnan(w):
                assert got[(a, b)] is None
            else:
                assert abs(got[(a, b)] - w) < 1e-9, (a, b)


def test_skewness_matches_pandas(spark, root):
    import numpy as np
    pdf = spark.read.parquet(f"{root}/clean_ads.parquet").select("prix", "surface_m2", "prix_par_m2").toPandas()
    got = {r["column_name"]: r for r in C.skewness(spark, root).collect()}
    for c in ("prix", "surface_m2", "prix_par_m2"):
        x = pdf[c].dropna()
        assert got[c]["n"] == len(x)
        assert abs(got[c]["skew"] - x.skew()) < 1e-9
        lx = np.log1p(x[x > -1])
        assert abs(got[c]["skew_log"] - lx.skew()) < 1e-9


def test_approx_quantiles_within_rank_bound(spark, root):
    import numpy as np
    pdf = spark.read.parquet(f"{root}/clean_ads.parquet").select("ville", "prix").toPandas().dropna()
    for r in C.approx_price_quantiles_by_city(spark, root).collect():
        x = np.sort(pdf.loc[pdf.ville == r["ville"], "prix"].to_numpy())
        n = len(x)
        assert r["n"] == n and r["p10"] <= r["p50"] <= r["p90"]
        for q, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            ranks = np.nonzero(x == v)[0] + 1
            assert len(ranks) and min(abs(ranks - q * n)) <= 0.01 * n + 1


def test_approx_distinct_links_close_to_exact(spark, root):
    from pyspark.sql import functions as F
    from immolake.functions.text import strip_ws
    from immolake.plans import raw_jobs as R
    raw = spark.read.parquet(f"{root}/raw_ads.parquet").dropDuplicates(["seq"])
    raw = raw.where(F.col("error").isNull() & F.col("lien").isNotNull() & (strip_ws("lien") != ""))
    exact = {r[0]: (r[1], r[2]) for r in raw.groupBy(F.coalesce(F.lower(strip_ws("ville")), F.lit("")))
             .agg(F.count(F.lit(1)), F.count_distinct("lien")).collect()}
    got = R.approx_distinct_links_by_city(spark, root).collect()
    ok = sum(1 for r in got if abs(r["links"] - exact[r["city_key"]][1]) <= 0.05 * exact[r["city_key"]][1])
    assert ok >= 0.95 * len(got)
    assert all(r["rows"] == exact[r["city_key"]][0] and r["links"] >= 1 for r in got)


def test_feature_store_matches_sql(spark, root, con, tmp_path):
    from immolake.plans.load_jobs import load_feature_store
    assert_same(load_feature_store(spark, root, str(tmp_path / "wh")), con, C.LOAD_FEATURE_STORE_SQL)
