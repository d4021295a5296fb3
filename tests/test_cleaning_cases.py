"""Boundary cases of the column rules and the cleaning filters on small built rows."""

from pyspark.sql import functions as F

from immolake.functions import text as X
from immolake.operators.lookup import attach_city
from immolake.sources.tables import table


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_number(spark):
    vals = ["4 500 DH", "4 500 DH", "4 500 Dhs", "12500DH", "80,5 m²", "1,287,000", "N/A", "", None,
            "٤٥٠٠ DH", "4.850 DH", "-12"]
    assert _one_col(spark, vals, X.parse_number) == [4500, 4500, 4500, 12500, 80.5, 1.287, None, None, None,
                                                     4500, 4.85, 12]


def test_parse_count(spark):
    assert _one_col(spark, ["0", "2.9", "40000", "2 chambres", "", "32767", "32768"], X.parse_count) == \
        [None, 2, None, 2, None, 32767, None]


def test_title_case(spark):
    assert _one_col(spark, ["sidi-yahya", "CASABLANCA", "l'oasis", "3ème", "طنجة"], X.title_case) == \
        ["Sidi-Yahya", "Casablanca", "L'Oasis", "3Ème", "طنجة"]


def test_standardize_city_uses_aliases(spark, root):
    df = spark.createDataFrame([(1, "طنجة"), (2, "مراكش"), (3, " casa "), (4, "sidi-yahya"), (5, None), (6, "\t")],
                               "seq long, ville string")
    out = attach_city(df, table(spark, root, "city_aliases"), "ville", "v").orderBy("seq")
    assert [r["v"] for r in out.collect()] == ["Tanger", "Marrakech", "Casablanca", "Sidi-Yahya", "", ""]


def test_normalize_district(spark):
    vals = ["centre", "Toute la ville", "route DE la corniche", "  maarif  ", "LA  gironde", None, "Non précisé"]
    assert _one_col(spark, vals, X.normalize_district) == \
        ["Centre Ville", "", "Route de la Corniche", "Maarif", "La Gironde", "", ""]


def test_floor_level(spark):
    vals = ["0", "1", "3ème", "RDC", "Rez de chaussée", "rez-de-chaussée", "99", "", None, "Non précisé", "50"]
    assert _one_col(spark, vals, X.floor_level) == [0, 1, 3, None, 0, 0, None, None, None, None, 50]


def test_daily_rental_flag(spark):
    df = spark.createDataFrame(
        [("Casablanca", 500.0, "mensuel"), ("Casablanca", 1000.0, "mensuel"), ("Martil", 300.0, "mensuel"),
         ("Martil", 600.0, "mensuel"), ("Rabat", None, "mensuel"), ("Rabat", 100.0, "journalier")],
        "v string, p double, t string")
    got = [r[0] for r in df.select(X.flag_daily("p", "t", "v")).collect()]
    assert got == ["journalier_suspect", "mensuel", "journalier_suspect", "mensuel", "mensuel", "journalier"]


def test_price_band(spark):
    df = spark.createDataFrame(
        [(2999.0, "mensuel"), (3000.0, "mensuel"), (25000.0, "mensuel"), (500.0, "journalier"),
         (5000.0, "inconnu"), (None, "mensuel"), (900.0, "journalier_suspect"), (2_000_000.0, "")],
        "p double, t string")
    got = [r[0] for r in df.select(X.price_band("p", "t")).collect()]
    assert got == ["Très Bas", "Bas", "Luxe", "Moyen", "Bas", "Inconnu", "Très Bas", "Luxe"]


def _staged(spark, rows):
    cols = ["seq", "run_id", "lien", "prix", "prix_type", "ville", "quartier", "surface", "nb_chambres",
            "nb_salles_bain", "etage", "scraped_at"]
    return spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c == 'seq' else 'string'}" for c in cols))


def _row(i, prix="5000", surface="80", etage="2", ville="Casablanca", ptype="mensuel", ch="2", sb="1"):
    return (i, "r1", f"https://www.annonces-immo.example/a/{i}.htm", prix, ptype, ville, "Maarif", surface, ch, sb,
            etage, "2026-05-02T10:47:41")


def test_price_per_m2_half_even(spark):
    df = spark.createDataFrame([(1.015 * 100, 100.0), (5000.0, 80.0), (100.0, 0.0), (None, 10.0)], "p double, s double")
    got = [r[0] for r in df.select(X.price_per_m2("p", "s")).collect()]
    assert got[1] == 62.5 and got[2] is None and got[3] is None


def test_timestamps_ignore_the_session_zone(spark):
    df = spark.createDataFrame([("2026-03-08T02:30:00",), ("2026-03-08 04:00:00+01:00",), ("2026-02-30 10:00:00",),
                                ("2026-05-02",), ("not a timestamp",)], "v string")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in df.select(X.parse_iso_ntz("v", date_only=True)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    import datetime as dt
    assert got == [dt.datetime(2026, 3, 8, 2, 30), dt.datetime(2026, 3, 8, 4, 0), None, dt.datetime(2026, 5, 2),
                   None]
