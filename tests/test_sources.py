"""Readers and writers: bronze JSON, newest snapshot, silver CSV round trip."""

import datetime as dt
import json

from pyspark.sql import functions as F
from immolake.sources.tables import latest_snapshot, read_bronze_json

# Made-up raw records for the test.
RECORDS = [
    {"titre": "Appartement 2 chambres à louer", "prix": "4 500 DH", "prix_type": "mensuel", "ville": "Casablanca",
     "quartier": "Maarif", "surface": "80", "nb_chambres": "2", "nb_salles_bain": "1", "etage": "3",
     "annee_construction": "2010", "lien": f"https://www.annonces-immo.example/{i}.htm",
     "scraped_at": "2026-05-02T10:47:41", "error": None, "extra_key": "ignored"}
    for i in range(3)
]


def test_bronze_json_array_and_lines(spark, tmp_path):
    arr = tmp_path / "array"
    arr.mkdir()
    (arr / "run.json").write_text(json.dumps(RECORDS, ensure_ascii=False), encoding="utf-8")
    lines = tmp_path / "lines"
    lines.mkdir()
    (lines / "run.json").write_text("\n".join(json.dumps(r, ensure_ascii=False) for r in RECORDS), encoding="utf-8")
    a = read_bronze_json(spark, str(arr), multiline=True)
    b = read_bronze_json(spark, str(lines), multiline=False)
    cols = ["lien", "prix", "titre", "scraped_at"]
    assert sorted(map(tuple, a.select(cols).collect())) == sorted(map(tuple, b.select(cols).collect()))
    assert a.count() == 3 and "extra_key" not in a.columns
    assert a.where(F.col("prix") == "4 500 DH").count() == 3


def test_latest_snapshot_picks_greatest_date_then_run(spark):
    df = spark.createDataFrame(
        [(dt.date(2026, 5, 1), "b", 1), (dt.date(2026, 5, 2), "a", 2), (dt.date(2026, 5, 2), "c", 3),
         (dt.date(2026, 5, 2), "c", 4)], "snapshot_date date, run_id string, seq long")
    assert sorted(r["seq"] for r in latest_snapshot(df).collect()) == [3, 4]
