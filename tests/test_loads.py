"""Gates, upserts and the star schema: whole-batch rejection, stable ids,
idempotent reloads, refresh on update."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from immolake.operators import staging
from immolake.operators.quality import GateError, evaluate, gate
from immolake.plans import load_jobs as L
from immolake.sources.tables import CLEAN_SCHEMA

TS = dt.datetime(2026, 5, 2, 10, 47, 41)


def _clean_row(lien, prix=1000.0, surface=50.0, titre="Original", scraped=TS, ville="Casablanca"):
    return (1, titre, prix, "mensuel", ville, "Maarif", surface, 2, 1, "3", lien, scraped, prix / surface,
            "Très Bas", "Casablanca-Settat", True, TS)


def _clean(spark, rows):
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


def _bronze(spark, n, prix_filled, error_rows=0):
    rows = []
    for i in range(n):
        rows.append((i, "r1", dt.date(2026, 5, 2), "Appartement", "4 500 DH" if i < prix_filled else "", "mensuel",
                     "Casablanca", "Maarif", "80", "2", "1", "3", "", f"https://www.annonces-immo.example/{i}.htm",
                     "2026-05-02T10:47:41", "timeout" if i < error_rows else None))
    from immolake.sources.tables import BRONZE_SCHEMA
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


@pytest.mark.parametrize("n,ok", [(4, False), (5, True)])
def test_bronze_min_records(spark, n, ok):
    rows = evaluate(_bronze(spark, n, n), "t", staging.staging_gate_rules())
    assert {r[1]: r[7] for r in rows}["min_records"] is ok


@pytest.mark.parametrize("filled,ok", [(4, False), (5, True)])
def test_bronze_price_fill_threshold(spark, filled, ok):
    rows = evaluate(_bronze(spark, 10, filled), "t", staging.staging_gate_rules())
    assert {r[1]: r[7] for r in rows}["prix_fill_rate"] is ok
    if not ok:
        with pytest.raises(GateError):
            gate(rows)


def test_staging_drops_errors_and_keeps_first_per_link(spark):
    df = _bronze(spark, 10, 10, error_rows=2)
    dup = df.where(F.col("seq") == 5).withColumn("seq", F.lit(50).cast("long")).withColumn("prix", F.lit("9 DH"))
    staged = staging.stage_rows(df.unionByName(dup), "2026-05-02 12:00:00")
    rows = {r["lien"]: r for r in staged.collect()}
    assert len(rows) == 8
    assert rows["https://www.annonces-immo.example/5.htm"]["seq"] == 5


def test_star_update_refreshes_and_reload_is_idempotent(spark, tmp_path):
    wh = L.Warehouse(spark, str(tmp_path / "wh"))
    lien = "https://www.annonces-immo.example/1.htm"
    L.load_star(spark, wh, _clean(spark, [_clean_row(lien)]))
    L.load_star(spark, wh, _clean(spark, [_clean_row(lien, 1200.0, 60.0, "Updated")]))
    rows = wh.fact.read().collect()
    assert len(rows) == 1 and rows[0]["prix"] == 1200.0 and rows[0]["surface_m2"] == 60.0
    assert rows[0]["titre"] == "Updated"
    before = sorted(map(tuple, wh.fact.read().collect()))
    L.load_star(spark, wh, _clean(spark, [_clean_row(lien, 1200.0, 60.0, "Updated")]))
    assert sorted(map(tuple, wh.fact.read().collect())) == before
    assert wh.dim_location.read().count() == 1


def test_staging_rerun_leaves_rows_unchanged(spark, root, tmp_path):
    wh = str(tmp_path / "wh")
    a = L.stage_raw_batch(spark, root, warehouse=wh, load_time="2026-06-01 00:00:00")
    first = sorted(map(tuple, a.collect()))
    b = L.stage_raw_batch(spark, root, warehouse=wh, load_time="2026-06-01 00:00:00")
    assert sorted(map(tuple, b.collect())) == first


def test_rule_counts_per_suite(spark, root):
    from immolake.plans import load_jobs as LJ
    raw = LJ.validate_raw_batch(spark, root).where("severity IN ('hard', 'soft')")
    sev = {r["severity"]: r["count"] for r in raw.groupBy("severity").count().collect()}
    assert sev == {"hard": 4, "soft": 8}
    clean = LJ.validate_clean(spark, root).where("rule <> 'summary_drop_rate'")
    sev = {r["severity"]: r["count"] for r in clean.groupBy("severity").count().collect()}
    assert sev["hard"] == 8 and sev["soft"] + sev.get("info", 0) == 8
    assert LJ.expect_raw(spark, root).count() == 15 and LJ.expect_clean(spark, root).count() == 25


def test_runs_loaded_together_end_like_runs_loaded_in_turn(spark, root, tmp_path, monkeypatch):
    """Made-up runs: two good ones that share links, and one refused at each gate."""
    from immolake.sources.tables import BRONZE_SCHEMA

    def run(name, day, links, prix, error=None):
        return [(1000 * day + i, name, dt.date(2026, 5, day), "Appartement", prix.format(i), "mensuel", "Rabat", "Agdal", "80", "2", "1", "3",
                 "", f"https://www.annonces-immo.example/{i}.htm", "2026-05-02T10:47:41", error) for i in links]

    rows = (run("b", 1, range(8), "4 5{:02d} DH") + run("a", 2, range(5, 12), "6 0{:02d} DH") + run("no-prices", 3, range(6), "")
            + run("all-failed", 4, range(6), "4 000 DH", "timeout") + run("all-cheap", 5, range(6), "5 DH"))
    tables = tmp_path / "tables"
    spark.createDataFrame(rows + rows[:3], BRONZE_SCHEMA).write.parquet(f"{tables}/raw_ads.parquet")
    for name in ("city_aliases", "city_regions"):
        (tables / f"{name}.parquet").symlink_to(f"{root}/{name}.parquet")

    def replay(folder):
        wh = L.Warehouse(spark, str(tmp_path / folder))
        L.replay_runs_in_order(spark, str(tables), wh.path, "2026-06-01 00:00:00")
        stored = (wh.clean, wh.dim_location, wh.dim_characteristics, wh.dim_date, wh.fact, wh.features, wh.quarantine, L.refused_runs(wh))
        return wh.clean.latest_version(), [sorted(map(repr, t.read().select(*sorted(t.read().columns)).collect())) for t in stored]

    with monkeypatch.context() as m:
        m.setattr(L, "FEW_RUNS", 5)
        in_turn = replay("in-turn")[1]
    monkeypatch.setattr(L, "load_batch", None)  # five runs take one load, not one each
    version, together = replay("together")
    assert together == in_turn and len(together[0]) == 12 and len(together[-1]) == 3
    assert replay("together") == (version, together)
