"""Plan checks: every job outside the page parser runs as JVM expressions."""

import pytest

from immolake.plans import clean_jobs as C
from immolake.plans import raw_jobs as R

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "MapInArrow",
                "FlatMapGroupsInPandas")

JOBS = [R.parse_amounts, R.parse_counts, R.standardize_city, R.normalize_district, R.normalize_floor,
        R.flag_daily_rentals, R.price_band, R.enrich_geography, R.price_per_m2, R.coerce_raw,
        R.price_type_mix, R.run_quality_trend, R.dedup_latest, R.repeat_links_across_runs,
        R.approx_distinct_links_by_city, C.kpi_summary, C.city_stats, C.median_m2_by_city,
        C.property_type_stats, C.band_by_city, C.collection_rate, C.numeric_features, C.title_flags,
        C.property_type, C.ordinal_encode, C.target_encode, C.fill_rates, C.null_profile, C.describe_numeric,
        C.skewness, C.value_counts, C.top_prices, C.box_stats, C.density_grid, C.correlation_matrix,
        C.find_duplicates, C.business_rules, C.consistency_checks, C.listings_full, C.price_by_city,
        C.price_by_district, C.conform_legacy_rows]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, root, job):
    plan = job(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert not [n for n in PYTHON_NODES if n in plan]


def test_scan_prunes_columns_and_pushes_filters(spark, root):
    plan = C.price_by_city(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(prix_type), Not(EqualTo(prix_type,journalier_suspect))]" in plan
    assert "ReadSchema: struct<prix:double,prix_type:string,ville:string,prix_par_m2:double,region_label:string>" in plan


def test_pick_per_link_is_an_aggregate_not_a_window(spark, root):
    plan = R.dedup_latest(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "max_by" in plan
