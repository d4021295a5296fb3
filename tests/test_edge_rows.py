"""Rows that once made jobs fail or lose data, and tables without any row."""

import datetime as dt
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from immolake.plans import clean_jobs as C
from immolake.plans import load_jobs as L
from immolake.plans import raw_jobs as R
from immolake.plans import stream_jobs as S


@pytest.fixture()
def clean(spark, root):
    return spark.read.parquet(f"{root}/clean_ads.parquet")


def save(df, folder, name):
    df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", [C.business_rules, C.business_rule_rows, C.scorecard, C.kpi_summary, C.feature_quality])
@pytest.mark.parametrize("rows", ["surface of 0", "none"])
def test_zero_surface_and_empty_table(spark, clean, tmp_path, job, rows):
    df = clean.limit(20).withColumn("surface_m2", F.lit(0.0)) if rows == "surface of 0" else clean.limit(0)
    out = job(spark, save(df, tmp_path, "clean_ads")).collect()
    if job is C.business_rules:
        assert {r.rule: r.violations for r in out}["surface_positive"] == (20 if rows == "surface of 0" else 0)
        assert len(out) == 11
    if job is C.kpi_summary:
        assert len(out) == 1


def test_views_keep_each_rows_region(spark, clean, tmp_path):
    one = clean.where("prix_type = 'mensuel' and prix is not null and scraped_at is not null").limit(6)
    df = one.withColumn("ville", F.lit("Rabat")).withColumn("quartier", F.lit("Agdal")) \
        .withColumn("region_label", F.concat(F.lit("R"), (F.col("id") % 2).cast("string")))
    folder = save(df, tmp_path, "clean_ads")
    want = {(r.lien, r.region_label) for r in spark.read.parquet(f"{folder}/clean_ads.parquet").collect()}
    assert {(r.lien, r.region_label) for r in C.listings_full(spark, folder).collect()} == want
    wh = L._warehouse(spark, str(tmp_path / "warehouse"), "views")
    L.load_star(spark, wh, spark.read.parquet(f"{folder}/clean_ads.parquet"))
    stored = L.views(wh.fact.read(), wh.dim_location.read(), wh.dim_characteristics.read(), wh.dim_date.read())
    assert {(r.lien, r.region_label) for r in stored["listings_full"].collect()} == want


def test_streams_read_folder_tables_in_any_order(spark, root, tmp_path):
    raw = spark.read.parquet(f"{root}/raw_ads.parquet")
    days = [r[0] for r in raw.select("snapshot_date").distinct().orderBy(F.desc("snapshot_date")).collect()]
    folder = tmp_path / "tables"
    for day in days:  # the oldest run lands last
        raw.where(F.col("snapshot_date") == F.lit(day)).coalesce(1).write.mode("append").parquet(f"{folder}/raw_ads.parquet")
    table = f"{folder}/raw_ads.parquet"

    def counts(path, work, files=None):
        return {tuple(r) for r in S.run_city_counts(spark, path, str(tmp_path / work), files)[0].collect()}

    want = counts(f"{root}/raw_ads.parquet", "whole")
    assert want and counts(table, "one", 1) == want and counts(table, "all") == want
    staged = {r.lien: r.seq for r in S.run_staging_stream(spark, table, str(tmp_path / "staged"), 1).collect()}
    good = raw.where("error is null and lien is not null and trim(lien) <> ''")
    assert staged == {r.lien: r.m for r in good.groupBy("lien").agg(F.max("seq").alias("m")).collect()}


def test_replay_goes_on_after_a_refused_run(spark, root, tmp_path, monkeypatch):
    loaded = []

    def load(spark_, root_, wh, rid, as_of):
        if rid == runs[1]:
            raise L.GateError("raw", "rows", "too few")
        loaded.append(rid)
        wh.clean.upsert(spark.createDataFrame([(rid,)], "lien string"), "lien")

    runs = L.runs_in_order(spark.read.parquet(f"{root}/raw_ads.parquet"))[:3]
    monkeypatch.setattr(L, "load_batch", load)
    monkeypatch.setattr(L, "runs_in_order", lambda raw: runs)
    for _ in range(2):
        out = L.replay_runs_in_order(spark, root, str(tmp_path / "replay"))
        assert {r.lien for r in out.collect()} == {runs[0], runs[2]}
    refused = L.refused_runs(L._warehouse(spark, str(tmp_path / "replay"), "replay")).read().collect()
    assert [r.run_id for r in refused] == [runs[1]] and "too few" in refused[0].reason
    assert loaded == [runs[0], runs[2]] * 2


def test_conformed_table_is_written(spark, root, tmp_path):
    out = C.conform_legacy_rows(spark, root, str(tmp_path / "conformed"))
    assert out.count() == spark.read.parquet(str(tmp_path / "conformed" / "version=1")).count() > 0


def test_price_history(spark, root):
    raw = spark.read.parquet(f"{root}/raw_ads.parquet").where("error is null and trim(lien) <> ''").toPandas()
    seen = defaultdict(set)
    for r in raw.itertuples():
        digits = "".join(str(int(c)) for c in (r.prix or "") if c.isdigit())
        if digits:
            seen[r.lien, int(digits)].add((r.snapshot_date, r.run_id))
    got = R.price_history_by_link(spark, root).collect()
    assert {(r.lien, r.prix): (r.first_run_id, r.first_date, r.last_run_id, r.last_date, r.runs) for r in got} == {
        k: (min(v)[1], min(v)[0], max(v)[1], max(v)[0], len({x[1] for x in v})) for k, v in seen.items()}


def test_district_price_index(spark, root):
    fields = {"ville": R.standardize_city, "quartier": R.normalize_district, "prix_type": R.flag_daily_rentals,
              "amounts": R.parse_amounts, "m2": R.price_per_m2}
    rows = spark.read.parquet(f"{root}/raw_ads.parquet").where("error is null and trim(lien) <> ''") \
        .select("seq", "lien", "snapshot_date").distinct()
    for job in fields.values():
        rows = rows.join(job(spark, root), "seq")
    best = {}
    for r in rows.collect():
        if (r.prix_type == "mensuel" and r.prix is not None and r.prix <= 150000 and r.surface and 0 < r.surface <= 800
                and r.quartier and r.ville not in ("", "Cours Et Formations", "Stages")):
            key = (r.lien, r.snapshot_date.replace(day=1))
            if key not in best or (r.snapshot_date, r.seq) > best[key][0]:
                best[key] = ((r.snapshot_date, r.seq), r)
    groups = defaultdict(list)
    for (_, month), (_, r) in best.items():
        groups[r.ville, r.quartier, month].append(r.prix_par_m2)
    got = {(r.ville, r.quartier, r.month): (r.listings, r.median_prix_m2)
           for r in R.district_price_index(spark, root).collect()}
    assert got.keys() == groups.keys()
    assert all(got[k] == (len(v), pytest.approx(statistics.median(v))) for k, v in groups.items())
