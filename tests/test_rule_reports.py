"""Every rule of the raw, staging and clean reports, and the scorecard: made-up rows that break one rule at a time."""

import datetime as dt

import pytest

from immolake.operators import staging
from immolake.operators.quality import evaluate
from immolake.plans import clean_jobs
from immolake.sources.tables import BRONZE_SCHEMA, CLEAN_SCHEMA

SITE = "https://www.annonces-immo.example/"
NOW = "2026-06-01 00:00:00"
DAY = dt.datetime(2026, 5, 2, 10)


def raw_rows(n=10, **changes):
    """Good raw records; ``changes`` replaces a field in the first ones by the listed values."""
    rows = []
    for k in range(n):
        row = dict(seq=k, run_id="r", snapshot_date=DAY.date(), titre="Appartement", prix="4 500 DH", prix_type="mensuel", ville="Rabat",
                   quartier="Agdal", surface="80", nb_chambres="2", nb_salles_bain="1", etage="3", annee_construction="",
                   lien=f"{SITE}{k}.htm", scraped_at="2026-05-02T10:47:41", error=None)
        rows.append(row | {f: v[k] for f, v in changes.items() if k < len(v)})
    return [tuple(r[f] for f in BRONZE_SCHEMA.fieldNames()) for r in rows]


def failed(rows):
    return {r[1]: r[4] for r in rows if not r[7]}


@pytest.mark.parametrize("changes,want", [
    ({}, {}),
    ({"prix": [""] * 5}, {}),
    ({"prix": ["", " ", None, " ", "", ""]}, {"prix_fill_rate": 6}),
    ({"ville": ["STAGES", "stages ", "Cours et formations", "", None, " "]}, {"ville_fill_rate": 6, "artefact_villes": 1}),
    ({"error": ["timeout", None, ""]}, {"no_error_field": 2}),
    ({"prix": ["about 4 500", "4 500 EUR", "4 500 dh", "4500"]}, {"prix_format": 2}),
    ({"prix_type": ["weekly", "journalier", "inconnu", ""]}, {"prix_type_values": 1}),
    ({"lien": ["http://elsewhere.example/1.htm"]}, {"lien_format": 1}),
    ({"lien": [f"{SITE}x.htm"] * 3}, {"lien_uniqueness": 1}),
    ({"scraped_at": ["2026-05-02", "2099-01-01T00:00:00", "2026-13-02T00:00:00", None]}, {"scraped_at_format": 4}),
    ({"etage": [""] * 7, "surface": [None] * 7}, {"soft_fill_rates": 1}),
])
def test_raw_rules(spark, changes, want):
    df = spark.createDataFrame(raw_rows(**changes), BRONZE_SCHEMA)
    assert failed(evaluate(df, "bronze", staging.bronze_rules(df, as_of=NOW))) == want


def test_raw_rules_on_missing_columns_and_few_rows(spark):
    df = spark.createDataFrame(raw_rows(4), BRONZE_SCHEMA)
    assert failed(evaluate(df, "bronze", staging.bronze_rules(df, as_of=NOW))) == {"min_records": 1}
    assert "min_records" not in failed(evaluate(df, "bronze", staging.bronze_rules(df, as_of=NOW, incremental=True)))
    assert failed(evaluate(df.drop("titre"), "bronze", staging.bronze_rules(df.drop("titre"), as_of=NOW)))["required_keys"] == 1


@pytest.mark.parametrize("n,changes,want", [
    (3, {}, {}),
    (2, {}, {"min_rows": 1}),
    (10, {"prix": [None] * 5}, {}),
    (10, {"prix": [None] * 6}, {"prix_fill": 6}),
    (10, {"prix": [None], "ville": [None], "surface": [None], "lien": [None]}, {"no_all_null_rows": 1, "lien_format": 1}),
    (10, {"ville": ["COURS ET FORMATIONS"]}, {"artefact_villes": 1}),
])
def test_staging_rules(spark, n, changes, want):
    df = spark.createDataFrame(raw_rows(n, **changes), BRONZE_SCHEMA)
    assert failed(evaluate(df, "pre_clean", staging.pre_clean_rules(columns=set(df.columns)))) == want
    assert failed(evaluate(df.drop("prix"), "pre_clean", staging.pre_clean_rules(columns=set(df.columns) - {"prix"})))["required_columns"] == 1


def clean_row(k, **changes):
    row = dict(id=k, titre="Appartement", prix=4000.0 + k, prix_type="mensuel", ville="Rabat", quartier="Agdal", surface_m2=80.0,
               nb_chambres=2, nb_salles_bain=1, etage="3", lien=f"{SITE}{k}.htm", scraped_at=DAY, prix_par_m2=round((4000.0 + k) / 80, 2),
               categorie_prix="Bas", region_label="Rabat-Salé-Kénitra", is_grande_ville=True, loaded_at=DAY) | changes
    return tuple(row[f] for f in CLEAN_SCHEMA.fieldNames())


@pytest.mark.parametrize("changes,want", [
    ({}, {}),
    ({"prix": None}, {"no_null_prix": 1}),
    ({"ville": " ", "is_grande_ville": False}, {"ville_present": 1}),
    ({"prix": -1.0, "prix_par_m2": -0.01}, {"prix_positive": 1}),
    ({"surface_m2": 0.0}, {"surface_positive": 1}),
    ({"nb_chambres": 21}, {"nb_chambres_range": 1}),
    ({"prix_par_m2": 9.0}, {"prix_par_m2_consistent": 1}),
    ({"lien": f"{SITE}1.htm"}, {"duplicate_liens": 2}),
    ({"region_label": "Souss-Massa"}, {"region": 1}),
    ({"is_grande_ville": False}, {"major_flag": 1}),
])
def test_scorecard(spark, tmp_path, changes, want):
    rows = [clean_row(0, **changes)] + [clean_row(k) for k in range(1, 6)]
    spark.createDataFrame(rows, CLEAN_SCHEMA).write.parquet(str(tmp_path / "clean_ads.parquet"))
    found = clean_jobs.scorecard(spark, str(tmp_path)).collect()
    assert len(found) == 19
    assert {r.check: r.detail for r in found if not r.passed} == {k: f"{n} failing rows" for k, n in want.items()}
