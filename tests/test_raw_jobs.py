"""Raw-record jobs against their SQL statements at sf0.01."""

import pytest
from helpers import assert_same

from immolake.plans import raw_jobs as R

CASES = [
    ("parse_amounts", R.parse_amounts, R.PARSE_AMOUNTS_SQL),
    ("parse_counts", R.parse_counts, R.PARSE_COUNTS_SQL),
    ("standardize_city", R.standardize_city, R.STANDARDIZE_CITY_SQL),
    ("normalize_district", R.normalize_district, R.NORMALIZE_DISTRICT_SQL),
    ("normalize_floor", R.normalize_floor, R.NORMALIZE_FLOOR_SQL),
    ("flag_daily_rentals", R.flag_daily_rentals, R.FLAG_DAILY_RENTALS_SQL),
    ("price_band", R.price_band, R.PRICE_BAND_SQL),
    ("enrich_geography", R.enrich_geography, R.ENRICH_GEOGRAPHY_SQL),
    ("price_per_m2", R.price_per_m2, R.PRICE_PER_M2_SQL),
    ("price_type_mix", R.price_type_mix, R.PRICE_TYPE_MIX_SQL),
    ("dedup_latest", R.dedup_latest, R.DEDUP_LATEST_SQL),
    ("repeat_links_across_runs", R.repeat_links_across_runs, R.REPEAT_LINKS_ACROSS_RUNS_SQL),
    ("run_quality_trend", R.run_quality_trend, R.RUN_QUALITY_TREND_SQL),
    ("coerce_raw", R.coerce_raw, R.COERCE_RAW_SQL),
    ("impute_exploratory", R.impute_exploratory, R.IMPUTE_EXPLORATORY_SQL),
    ("exploratory_box_stats", R.exploratory_box_stats, R.EXPLORATORY_BOX_STATS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, con, name, job, sql):
    assert_same(job(spark, root), con, sql)


def test_staged_rows_match_sql(spark, root, con):
    from immolake.plans.load_jobs import stage_raw_batch
    df = stage_raw_batch(spark, root)
    assert "loaded_at" in df.columns
    assert_same(df.drop("loaded_at"), con, R.STAGED_ROWS_SQL)


def test_impute_counts_matches_sql(spark, root, con):
    assert_same(R.impute_counts(spark, root), con, R.IMPUTE_COUNTS_SQL)


def test_trim_quantiles_matches_sql(spark, root, con):
    assert_same(R.trim_quantiles(spark, root), con, R.TRIM_QUANTILES_SQL)
