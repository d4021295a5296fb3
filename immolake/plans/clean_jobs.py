"""Jobs over the clean listing table (``clean_ads``): dashboards, profiles,
features, quality reports and the BI views.

Each job takes ``(spark, root)`` and returns a DataFrame; ``*_SQL`` constants
state the same result in DuckDB SQL over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.config import DEFAULT
from immolake.operators import analytics as A
from immolake.operators import warehouse as W
from immolake.session import fresh_dir
from immolake.sources.snapshots import VersionedTable
from immolake.sources.tables import table
from immolake.sql_text import D_STRIP


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "clean_ads")


def _dash(spark: SparkSession, root: str) -> DataFrame:
    return A.dashboard_rows(_clean(spark, root))


_NN = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END"
_CLEAN_NN = f"""(SELECT * REPLACE ({_NN.format(c='prix')} AS prix, {_NN.format(c='surface_m2')} AS surface_m2,
  {_NN.format(c='prix_par_m2')} AS prix_par_m2) FROM clean_ads)"""
_DASH = f"""(SELECT * FROM {_CLEAN_NN} WHERE prix IS NOT NULL
  AND (ville IS NULL OR ville NOT IN ('COURS ET FORMATIONS', 'Cours Et Formations')))"""
_BASE = f"""(SELECT * FROM {_CLEAN_NN} WHERE ville IS NULL OR upper({D_STRIP.format(c='ville')})
  NOT IN ('COURS ET FORMATIONS', 'STAGES'))"""


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures of the priced clean listings."""
    return A.kpi_summary(_dash(spark, root))


KPI_SUMMARY_SQL = f"""
SELECT count(*) AS listings, count(DISTINCT ville) AS cities, round_even(avg(prix), 0) AS avg_prix,
  round_even(median(prix), 0) AS median_prix, round_even(avg(surface_m2) * 10, 0) / 10 AS avg_surface,
  round_even(avg(prix_par_m2) * 10, 0) / 10 AS avg_prix_m2,
  round_even(100.0 * count(*) FILTER (WHERE is_grande_ville) / count(is_grande_ville), 0) AS pct_grande_ville,
  round_even(100.0 * count(surface_m2) / count(*), 0) AS pct_surface, min(prix) AS prix_min, max(prix) AS prix_max
FROM {_DASH}
"""


def city_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per city price statistics of the priced listings, by median descending."""
    return A.city_stats(_dash(spark, root))


CITY_STATS_SQL = f"""
SELECT ville, count(*) AS listings, round_even(median(prix), 0) AS median_prix, round_even(avg(prix), 0) AS mean_prix,
  round_even(min(prix), 0) AS min_prix, round_even(max(prix), 0) AS max_prix,
  round_even(avg(surface_m2), 0) AS mean_surface, round_even(avg(prix_par_m2), 0) AS mean_prix_m2
FROM {_DASH} WHERE ville IS NOT NULL GROUP BY ville
"""


def median_m2_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Median price per m² by city, highest first."""
    return A.median_m2_by_city(_dash(spark, root))


MEDIAN_M2_BY_CITY_SQL = f"""
SELECT ville, count(*) AS n, median(prix_par_m2) AS median_prix_m2 FROM {_DASH}
WHERE ville IS NOT NULL AND prix_par_m2 IS NOT NULL AND surface_m2 IS NOT NULL GROUP BY ville
"""


def property_type_stats(spark: SparkSession, root: str) -> DataFrame:
    """Listing count, share, median price and mean surface per property type."""
    return A.property_type_stats(_dash(spark, root))


_PTYPE = """CASE WHEN titre IS NULL THEN 'Autre'
  WHEN regexp_matches(lower(titre), 'bureau|local|plateau|commercial|professionnel|immeuble') THEN 'Bureau / Commercial'
  WHEN contains(lower(titre), 'villa') OR contains(lower(titre), 'riad') THEN 'Villa / Riad'
  WHEN contains(lower(titre), 'studio') THEN 'Studio' WHEN contains(lower(titre), 'appart') THEN 'Appartement'
  ELSE 'Autre' END"""

PROPERTY_TYPE_STATS_SQL = f"""
SELECT property_type, count(*) AS listings, 100.0 * count(*) / sum(count(*)) OVER () AS share,
  round_even(median(prix), 0) AS median_prix, round_even(avg(surface_m2), 0) AS mean_surface
FROM (SELECT *, {_PTYPE} AS property_type FROM {_DASH}) GROUP BY property_type
"""


def band_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Priced listings per city and price band."""
    return A.band_by_city(_dash(spark, root))


BAND_BY_CITY_SQL = f"""
SELECT ville, categorie_prix, count(*) AS n FROM {_DASH}
WHERE ville IS NOT NULL AND categorie_prix IS NOT NULL GROUP BY ALL
"""


def collection_rate(spark: SparkSession, root: str) -> DataFrame:
    """First and last scrape, minutes between them and listings per minute."""
    return A.collection_rate(_dash(spark, root))


COLLECTION_RATE_SQL = f"""
SELECT first_scrape, last_scrape, minutes, CASE WHEN minutes <> 0 THEN n / minutes END AS per_minute FROM (
  SELECT min(scraped_at) AS first_scrape, max(scraped_at) AS last_scrape,
    (epoch_us(max(scraped_at)) - epoch_us(min(scraped_at))) / 60e6 AS minutes, count(*) AS n FROM {_DASH})
WHERE first_scrape IS NOT NULL
"""


def cumulative_listings(spark: SparkSession, root: str) -> DataFrame:
    """Running listing number in scrape-time order."""
    return A.cumulative_listings(_dash(spark, root))


def analysis_base(spark: SparkSession, root: str, need_price: bool = True) -> DataFrame:
    """Clean rows without artefact cities and, by default, with a price."""
    return W.current_schema(A.analysis_base(_clean(spark, root), need_price))


ANALYSIS_BASE_SQL = f"SELECT * FROM {_BASE} WHERE prix IS NOT NULL"


def numeric_features(spark: SparkSession, root: str) -> DataFrame:
    """Log price and surface, total rooms, surface flag, price per bedroom, major-city flag."""
    df = A.numeric_features(A.analysis_base(_clean(spark, root), need_price=False))
    return df.select("id", "log_prix", "log_surface", "total_rooms", "has_surface", "prix_par_chambre", "grande_ville")


NUMERIC_FEATURES_SQL = f"""
SELECT id, CASE WHEN prix > -1 THEN ln(1 + prix) END AS log_prix,
  CASE WHEN surface_m2 > -1 THEN ln(1 + surface_m2) END AS log_surface,
  CAST(coalesce(nb_chambres, 0) + coalesce(nb_salles_bain, 0) AS INTEGER) AS total_rooms,
  CASE WHEN surface_m2 IS NOT NULL THEN 1 ELSE 0 END AS has_surface,
  CASE WHEN nb_chambres > 0 THEN prix / nb_chambres END AS prix_par_chambre,
  CAST(is_grande_ville AS INTEGER) AS grande_ville
FROM {_BASE}
"""


def title_flags(spark: SparkSession, root: str) -> DataFrame:
    """Furnished and office flags from each title."""
    return A.title_flags(_clean(spark, root)).select("id", "is_meuble", "is_bureau")


TITLE_FLAGS_SQL = """
SELECT id, CASE WHEN contains(lower(titre), 'meubl') THEN 1 ELSE 0 END AS is_meuble,
  CASE WHEN regexp_matches(lower(titre), 'bureau|local|plateau|commercial|professionnel') THEN 1 ELSE 0 END AS is_bureau
FROM clean_ads
"""


def property_type(spark: SparkSession, root: str) -> DataFrame:
    """Property type of each listing from its title."""
    return _clean(spark, root).select("id", A.property_type("titre").alias("property_type"))


PROPERTY_TYPE_SQL = f"SELECT id, {_PTYPE} AS property_type FROM clean_ads"


def ordinal_encode(spark: SparkSession, root: str) -> DataFrame:
    """Price band and price type as ordered integers."""
    return A.ordinal_encode(_clean(spark, root)).select("id", "categorie_prix_enc", "prix_type_enc")


ORDINAL_ENCODE_SQL = """
SELECT id, CAST(CASE categorie_prix WHEN 'Très Bas' THEN 0 WHEN 'Bas' THEN 1 WHEN 'Moyen' THEN 2 WHEN 'Élevé' THEN 3
  WHEN 'Luxe' THEN 4 WHEN 'Inconnu' THEN -1 END AS INTEGER) AS categorie_prix_enc,
  CAST(CASE prix_type WHEN 'journalier' THEN 0 WHEN 'mensuel' THEN 1 WHEN 'inconnu' THEN -1 END AS INTEGER) AS prix_type_enc
FROM clean_ads
"""


def target_encode(spark: SparkSession, root: str) -> DataFrame:
    """City encoded by its median log price."""
    df = A.numeric_features(A.analysis_base(_clean(spark, root), need_price=True))
    return A.target_encode(df).select("id", "ville", "ville_target_enc")


TARGET_ENCODE_SQL = f"""
WITH b AS (SELECT id, ville, CASE WHEN prix > -1 THEN ln(1 + prix) END AS lp FROM {_BASE} WHERE prix IS NOT NULL)
SELECT b.id, b.ville, m.enc AS ville_target_enc FROM b
LEFT JOIN (SELECT ville, median(lp) AS enc FROM b WHERE ville IS NOT NULL AND lp IS NOT NULL GROUP BY ville) m
  ON m.ville = b.ville
"""


def ml_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Model-ready rows: twelve median-filled features and the log-price target."""
    rows, _ = A.ml_dataset(_clean(spark, root))
    return rows


def ml_fill_report(spark: SparkSession, root: str) -> DataFrame:
    """Per model feature: nulls filled and the median used."""
    _, report = A.ml_dataset(_clean(spark, root))
    return report


_FILL_COLS = ("prix", "prix_type", "surface_m2", "nb_chambres", "nb_salles_bain", "etage", "ville", "quartier",
              "prix_par_m2", "categorie_prix", "region_label", "is_grande_ville")


def fill_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per column fill report of the clean listings."""
    return A.fill_rates(_clean(spark, root), _FILL_COLS)


FILL_RATES_SQL = "WITH c AS (SELECT * FROM " + _CLEAN_NN + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS filled, count(*) - count({c}) AS missing, "
    f"CAST(floor(100.0 * count({c}) / count(*)) AS INTEGER) AS pct, "
    f"CASE WHEN floor(100.0 * count({c}) / count(*)) >= 80 THEN 'ok' "
    f"WHEN floor(100.0 * count({c}) / count(*)) >= 40 THEN 'warn' ELSE 'bad' END AS status FROM c HAVING count(*) > 0"
    for c in _FILL_COLS)


def surface_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of listings with a surface and with a price per m²."""
    return A.surface_coverage(_clean(spark, root))


SURFACE_COVERAGE_SQL = f"""
WITH c AS (SELECT count(*) AS n, count(surface_m2) AS s, count(prix_par_m2) AS p FROM {_CLEAN_NN}),
l AS (SELECT 'surface_m2' AS metric, CASE WHEN n > 0 THEN 100.0 * s / n END AS pct FROM c
      UNION ALL SELECT 'prix_par_m2', CASE WHEN n > 0 THEN 100.0 * p / n END FROM c)
SELECT metric, pct, CASE WHEN pct >= 60 THEN 'ok' WHEN pct >= 30 THEN 'warn' ELSE 'bad' END AS status FROM l
"""


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing-value percentage of every clean column, largest first."""
    return A.null_profile(_clean(spark, root))


def missing_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per-row missing flags of every clean column."""
    return A.missing_flags(_clean(spark, root))


_DESCRIBE_COLS = ("prix", "surface_m2", "prix_par_m2", "nb_chambres", "nb_salles_bain")


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of the numeric columns."""
    return A.describe_numeric(_clean(spark, root), _DESCRIBE_COLS)


DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM {_CLEAN_NN}"
    for c in _DESCRIBE_COLS)


def skewness(spark: SparkSession, root: str) -> DataFrame:
    """Bias-corrected skewness before and after log(1+x)."""
    return A.skewness(_clean(spark, root))


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequencies of city, region, band and type, and the ten commonest districts."""
    return A.value_counts(_clean(spark, root))


VALUE_COUNTS_SQL = """
WITH l AS (
  SELECT 'ville' AS dimension, ville AS value FROM clean_ads UNION ALL
  SELECT 'region_label', region_label FROM clean_ads UNION ALL
  SELECT 'categorie_prix', categorie_prix FROM clean_ads UNION ALL
  SELECT 'prix_type', prix_type FROM clean_ads UNION ALL
  SELECT 'quartier', quartier FROM clean_ads WHERE quartier <> ''),
c AS (SELECT dimension, value, count(*) AS n FROM l WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY dimension ORDER BY n DESC, value) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE dimension <> 'quartier' OR rank <= 10
"""


def top_prices(spark: SparkSession, root: str) -> DataFrame:
    """The five most expensive listings."""
    return A.top_prices(_clean(spark, root))


TOP_PRICES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY prix DESC, lien) AS INTEGER) AS rank, lien, titre, ville, prix, prix_type,
  surface_m2 FROM {_CLEAN_NN} WHERE prix IS NOT NULL ORDER BY prix DESC, lien LIMIT 5
"""


def histogram(spark: SparkSession, root: str, column: str = "prix", bins: int = 20) -> DataFrame:
    """Equal-width histogram of a listing column (default: price, 20 bins)."""
    return A.histogram(_clean(spark, root), column, bins)


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of price per city."""
    return A.box_stats(_clean(spark, root))


def density_grid(spark: SparkSession, root: str) -> DataFrame:
    """Listings per cell of a 40 x 40 surface-price grid."""
    return A.density_grid(_clean(spark, root))


_CORR_COLS = ["log_prix", "surface_m2", "nb_chambres", "nb_salles_bain", "total_rooms", "prix_par_m2",
              "is_meuble", "is_bureau", "is_grande_ville"]
_TARGET_FEATURES = ["surface_m2", "log_surface", "nb_chambres", "nb_salles_bain", "total_rooms", "prix_par_m2",
                    "prix_par_chambre", "is_meuble", "is_bureau", "is_grande_ville", "has_surface"]


def _feature_rows(spark: SparkSession, root: str) -> DataFrame:
    df = A.title_flags(A.numeric_features(A.analysis_base(_clean(spark, root), need_price=False)))
    return df.withColumn("is_grande_ville", F.col("grande_ville"))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations of nine listing features, pairwise complete."""
    return A.correlation_matrix(_feature_rows(spark, root), _CORR_COLS)


def target_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of eleven features with log price, strongest first."""
    return A.target_correlation(_feature_rows(spark, root), _TARGET_FEATURES)


def feature_quality(spark: SparkSession, root: str) -> DataFrame:
    """Missing share, correlation with log price and usability per candidate feature."""
    df = _feature_rows(spark, root)
    corr = A.target_correlation(df, _TARGET_FEATURES).select("feature", F.col("corr").alias("corr_target"))
    feats = _TARGET_FEATURES + ["ville", "region_label", "categorie_prix"]
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(f).isNull()).alias(f) for f in feats])
    stack = ", ".join(f"'{f}', `{f}`" for f in feats)
    long = agg.selectExpr("_rows", f"stack({len(feats)}, {stack}) as (feature, n)")
    q = long.select("feature", A.round_even(F.try_divide(100.0 * F.col("n"), F.col("_rows")), 1).alias("null_pct"))
    return q.join(corr, "feature", "left").select("feature", "null_pct", "corr_target",
                                                 (F.col("null_pct") <= 50).alias("usable"))


def find_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Rows sharing their link or their (city, price, surface) triple."""
    return A.find_duplicates(_clean(spark, root))


FIND_DUPLICATES_SQL = f"""
WITH c AS (SELECT * FROM {_CLEAN_NN})
SELECT 'lien' AS rule, id, group_rows, group_rows - 1 AS surplus FROM
  (SELECT id, count(*) OVER (PARTITION BY lien) AS group_rows FROM c) WHERE group_rows >= 2
UNION ALL
SELECT 'ville_prix_surface', id, group_rows, group_rows - 1 FROM
  (SELECT id, count(*) OVER (PARTITION BY ville, prix, surface_m2) AS group_rows FROM c) WHERE group_rows >= 2
"""


def business_rules(spark: SparkSession, root: str) -> DataFrame:
    """Violations of each of the eleven business rules."""
    counts, _ = A.business_rules(_clean(spark, root))
    return counts


def business_rule_rows(spark: SparkSession, root: str) -> DataFrame:
    """Offending rows, one per row and violated rule."""
    _, rows = A.business_rules(_clean(spark, root))
    return rows


BUSINESS_RULES_SQL = f"""
WITH c AS (SELECT * FROM {_CLEAN_NN})
SELECT 'prix_positive' AS rule, count(*) FILTER (WHERE prix <= 0) AS violations FROM c UNION ALL
SELECT 'prix_mensuel_max', count(*) FILTER (WHERE prix_type = 'mensuel' AND prix > 500000) FROM c UNION ALL
SELECT 'surface_positive', count(*) FILTER (WHERE surface_m2 <= 0) FROM c UNION ALL
SELECT 'surface_max', count(*) FILTER (WHERE surface_m2 > 5000) FROM c UNION ALL
SELECT 'nb_chambres_range', count(*) FILTER (WHERE NOT nb_chambres BETWEEN 1 AND 20) FROM c UNION ALL
SELECT 'nb_salles_bain_range', count(*) FILTER (WHERE NOT nb_salles_bain BETWEEN 1 AND 10) FROM c UNION ALL
SELECT 'prix_type_valid', count(*) FILTER (WHERE prix_type IS NULL OR prix_type NOT IN ('mensuel', 'journalier', 'inconnu')) FROM c UNION ALL
SELECT 'categorie_valid', count(*) FILTER (WHERE categorie_prix NOT IN ('Très Bas', 'Bas', 'Moyen', 'Élevé', 'Luxe', 'Inconnu')) FROM c UNION ALL
SELECT 'lien_prefix', count(*) FILTER (WHERE lien IS NULL OR NOT starts_with(lien, '{DEFAULT.site_prefix}')) FROM c UNION ALL
SELECT 'ville_present', count(*) FILTER (WHERE ville IS NULL OR {D_STRIP.format(c='ville')} = '') FROM c UNION ALL
SELECT 'prix_par_m2_consistent', count(*) FILTER (WHERE abs(prix / surface_m2 - prix_par_m2) > 1) FROM c
"""


def consistency_checks(spark: SparkSession, root: str, as_of: str = "2026-07-01 00:00:00") -> DataFrame:
    """Region of the main cities, major-city flag and future timestamps."""
    return A.consistency_checks(_clean(spark, root), as_of)


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Interquartile fences and outlier counts of price, surface and price per m²."""
    report, _ = A.iqr_outliers(_clean(spark, root))
    return report


def iqr_outlier_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows outside the interquartile fences, one per row and column."""
    _, rows = A.iqr_outliers(_clean(spark, root))
    return rows


def approx_price_quantiles_by_city(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate price deciles per city (Greenwald-Khanna sketch, rank error 1/accuracy)."""
    df = A.no_nan(_clean(spark, root)).where(F.col("prix").isNotNull())
    q = F.percentile_approx("prix", [0.1, 0.5, 0.9], accuracy)
    return df.groupBy("ville").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "ville", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


# ---------------------------------------------------------------- warehouse views


def star(clean: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(fact, location, characteristics, date) of a clean table."""
    return W.fact_listing(clean), W.dim_location(clean), W.dim_characteristics(clean), W.dim_date(clean)


def listings_full(spark: SparkSession, root: str) -> DataFrame:
    """The star schema's wide listing view, daily-rental suspects excluded."""
    return W.listings_full(*star(_clean(spark, root)))


LISTINGS_FULL_SQL = f"""
SELECT lien, ville, quartier, quartier <> '' AS quartier_known, region_label, is_grande_ville,
  CAST(nb_chambres AS BIGINT) AS nb_chambres, CAST(nb_salles_bain AS BIGINT) AS nb_salles_bain,
  CASE WHEN regexp_full_match(etage, '[0-9]+') THEN etage ELSE '' END AS etage,
  CAST(scraped_at AS DATE) AS date_jour, CAST(year(scraped_at) AS INTEGER) AS annee,
  CAST(quarter(scraped_at) AS INTEGER) AS trimestre, CAST(month(scraped_at) AS INTEGER) AS mois,
  titre, prix, prix_type, surface_m2, prix_par_m2, categorie_prix
FROM {_CLEAN_NN} WHERE prix_type IS NOT NULL AND prix_type <> 'journalier_suspect'
"""


def price_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Average, minimum and maximum price and average price per m² per city,
    region and price type, daily-rental suspects excluded."""
    return W.price_by_city(_clean(spark, root))


def _duck_rounded_mean(c: str) -> str:
    cents = f"CAST(round(CAST({c} AS DECIMAL(18,2)) * 100) AS HUGEINT)"
    s, n = f"sum({cents})", f"count({cents})"
    q = f"((abs({s}) * 2 + {n} * 100) // ({n} * 200))"
    return f"CAST(CASE WHEN {n} > 0 THEN CASE WHEN {s} < 0 THEN -{q} ELSE {q} END END AS DECIMAL(20,0))"


PRICE_BY_CITY_SQL = f"""
SELECT ville, region_label, prix_type, count(*) AS nb_annonces, {_duck_rounded_mean('prix')} AS prix_moyen,
  {_duck_rounded_mean('prix_par_m2')} AS prix_m2_moyen, min(prix) AS prix_min, max(prix) AS prix_max
FROM {_CLEAN_NN} WHERE prix IS NOT NULL AND prix_type IS NOT NULL AND prix_type <> 'journalier_suspect'
GROUP BY ville, region_label, prix_type
"""


def price_by_district(spark: SparkSession, root: str) -> DataFrame:
    """Price statistics per city, known district, region and price type (groups of 3+)."""
    return W.price_by_district(_clean(spark, root))


PRICE_BY_DISTRICT_SQL = f"""
SELECT ville, quartier, region_label, prix_type, count(*) AS nb_annonces, {_duck_rounded_mean('prix')} AS prix_moyen,
  {_duck_rounded_mean('prix_par_m2')} AS prix_m2_moyen, min(prix) AS prix_min, max(prix) AS prix_max
FROM {_CLEAN_NN} WHERE prix IS NOT NULL AND prix_type IS NOT NULL AND prix_type <> 'journalier_suspect'
  AND quartier <> ''
GROUP BY ville, quartier, region_label, prix_type HAVING count(*) >= 3
"""


def conform_legacy_rows(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Older-schema clean rows brought to the current schema, combined with the clean
    table and written as the next version of the table at ``target``."""
    legacy = W.conform_legacy(table(spark, root, "legacy_ads"))
    conformed = VersionedTable(spark, target or fresh_dir(spark, "clean_conformed"))
    conformed.write(W.current_schema(_clean(spark, root)).unionByName(legacy))
    return conformed.read()


CONFORM_LEGACY_ROWS_SQL = f"""
SELECT id, titre, prix, prix_type, ville, quartier, surface_m2, nb_chambres, nb_salles_bain, etage, lien, scraped_at,
  prix_par_m2, categorie_prix, region_label, is_grande_ville, loaded_at FROM {_CLEAN_NN}
UNION ALL
SELECT id, titre, {_NN.format(c='prix')}, 'mensuel', ville, quartier, {_NN.format(c='surface_m2')}, nb_chambres,
  nb_salles_bain, etage, lien, scraped_at, {_NN.format(c='prix_par_m2')}, categorie_prix, 'Autre', false, loaded_at
FROM legacy_ads
"""


def scorecard(spark: SparkSession, root: str, as_of: str = "2026-07-01 00:00:00") -> DataFrame:
    """One pass/fail table of seventeen silver checks, plus missing and extra columns.

    Required-null checks, the eleven business rules, duplicate links, region and
    major-city consistency are all ``count_if`` terms of one aggregate.
    """
    from immolake.config import CLEAN_COLUMNS
    clean = _clean(spark, root)
    df = A.no_nan(clean)
    checks = [(f"no_null_{c}", F.col(c).isNull()) for c in ("prix", "ville", "lien")]
    checks += A.business_rule_exprs()
    checks += [(n, e) for n, e in A.consistency_exprs(as_of) if n in ("region", "major_flag")]
    agg = df.agg(*[F.count_if(e).alias(n) for n, e in checks])
    dups = df.where(F.col("lien").isNotNull()).groupBy("lien").count().where("count > 1") \
        .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("duplicate_liens"))
    wide = A.attach_stats(agg, dups)
    names = [n for n, _ in checks] + ["duplicate_liens"]
    stack = ", ".join(f"'{n}', CAST(`{n}` AS BIGINT)" for n in names)
    long = wide.selectExpr(f"stack({len(names)}, {stack}) as (check, failures)")
    rows = long.select("check", (F.col("failures") == 0).alias("passed"),
                       F.concat(F.col("failures").cast("string"), F.lit(" failing rows")).alias("detail"))
    expected = [n for n, _ in CLEAN_COLUMNS]
    missing = [c for c in expected if c not in clean.columns]
    extra = [c for c in clean.columns if c not in expected]
    schema_rows = spark.createDataFrame(
        [("missing_columns", not missing, ", ".join(missing) or "none"),
         ("extra_columns", not extra, ", ".join(extra) or "none")], "check string, passed boolean, detail string")
    return rows.unionByName(schema_rows)


def _null_profile_sql() -> str:
    from immolake.config import CLEAN_COLUMNS
    parts = []
    for name, dtype in CLEAN_COLUMNS:
        miss = f"{name} IS NULL" + (f" OR isnan({name})" if dtype == "double" else "")
        parts.append(f"SELECT '{name}' AS column_name, 100.0 * count(*) FILTER (WHERE {miss}) / count(*) AS null_pct "
                     f"FROM clean_ads HAVING count(*) > 0")
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()

_MAJOR = ", ".join(f"'{c}'" for c in DEFAULT.major_cities)
_REGION_BAD = " OR ".join(f"(ville = '{c}' AND (region_label IS NULL OR region_label <> '{r}'))"
                          for c, r in DEFAULT.main_city_regions)

CONSISTENCY_CHECKS_SQL = f"""
SELECT 'region' AS "check", count(*) FILTER (WHERE {_REGION_BAD}) AS errors FROM clean_ads UNION ALL
SELECT 'major_flag', count(*) FILTER (WHERE (ville IN ({_MAJOR}) AND is_grande_ville = false)
  OR (ville IS NOT NULL AND ville NOT IN ({_MAJOR}) AND is_grande_ville = true)) FROM clean_ads UNION ALL
SELECT 'future', count(*) FILTER (WHERE scraped_at > TIMESTAMP '2026-07-01 00:00:00') FROM clean_ads
"""

IQR_OUTLIERS_SQL = "WITH c AS (SELECT * FROM " + _CLEAN_NN + "), t AS (SELECT count(*) AS rows FROM c)\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{x}' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi, "
        f"(SELECT count(*) FROM c WHERE {x} < q1 - 1.5 * (q3 - q1) OR {x} > q3 + 1.5 * (q3 - q1)) AS outliers, "
        f"100.0 * (SELECT count(*) FROM c WHERE {x} < q1 - 1.5 * (q3 - q1) OR {x} > q3 + 1.5 * (q3 - q1)) "
        f"/ (SELECT rows FROM t) AS pct "
        f"FROM (SELECT quantile_cont({x}, 0.25) AS q1, quantile_cont({x}, 0.75) AS q3, count({x}) AS n FROM c) "
        f"WHERE n >= 4"
        for x in ("prix", "surface_m2", "prix_par_m2"))

BOX_STATS_SQL = f"""
WITH b AS (SELECT * FROM {_CLEAN_NN} WHERE prix IS NOT NULL AND (ville IS NULL OR upper({D_STRIP.format(c='ville')})
  NOT IN ('COURS ET FORMATIONS', 'STAGES'))),
q AS (SELECT ville, count(*) AS n, quantile_cont(prix, 0.25) AS q1, quantile_cont(prix, 0.5) AS median,
  quantile_cont(prix, 0.75) AS q3 FROM b GROUP BY ville),
w AS (SELECT q.ville, any_value(n) AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
  min(prix) FILTER (WHERE prix >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
  max(prix) FILTER (WHERE prix <= q3 + 1.5 * (q3 - q1)) AS whisker_hi
  FROM q JOIN b ON b.ville IS NOT DISTINCT FROM q.ville GROUP BY q.ville)
SELECT w.ville, any_value(w.n) AS n, any_value(w.q1) AS q1, any_value(w.median) AS median, any_value(w.q3) AS q3,
  any_value(whisker_lo) AS whisker_lo, any_value(whisker_hi) AS whisker_hi,
  count(*) FILTER (WHERE b.prix < whisker_lo OR b.prix > whisker_hi) AS outliers
FROM w JOIN b ON b.ville IS NOT DISTINCT FROM w.ville GROUP BY w.ville
"""

SKEWNESS_SQL = "WITH c AS (SELECT * FROM " + _CLEAN_NN + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{x}' AS column_name, count({x}) AS n, "
    f"CASE WHEN count({x}) >= 3 AND stddev_samp({x}) > 0 THEN skewness({x}) END AS skew, "
    f"(SELECT CASE WHEN count(l) >= 3 AND stddev_samp(l) > 0 THEN skewness(l) END "
    f"FROM (SELECT ln(1 + {x}) AS l FROM c WHERE {x} > -1)) AS skew_log FROM c"
    for x in ("prix", "surface_m2", "prix_par_m2"))

HISTOGRAM_SQL = f"""
WITH v AS (SELECT prix AS x FROM {_CLEAN_NN} WHERE prix IS NOT NULL),
s AS (SELECT min(x) AS lo, (max(x) - min(x)) / 20 AS w FROM v),
r AS (SELECT v.x, s.lo, s.w, least(greatest(CAST(floor((v.x - s.lo) / s.w) AS BIGINT) + 1, 1), 20) AS b0 FROM v, s
      WHERE s.w > 0),
bn AS (SELECT CASE WHEN x < lo + (b0 - 1) * w THEN b0 - 1 WHEN x >= lo + b0 * w AND b0 < 20 THEN b0 + 1 ELSE b0 END AS b
       FROM r UNION ALL SELECT 1 FROM v, s WHERE s.w = 0),
c AS (SELECT b, count(*) AS n FROM bn GROUP BY b)
SELECT CAST(g.i AS INTEGER) AS bin, s.lo + (g.i - 1) * s.w AS lo, s.lo + g.i * s.w AS hi, coalesce(c.n, 0) AS n
FROM range(1, 21) g(i) CROSS JOIN s LEFT JOIN c ON c.b = g.i WHERE s.lo IS NOT NULL
"""


_ML_FEATURES = ("log_surface", "surface_m2", "nb_chambres", "nb_salles_bain", "total_rooms", "is_meuble", "is_bureau",
                "is_grande_ville", "has_surface", "ville_target_enc", "categorie_prix_enc", "prix_type_enc")

ML_DATASET_SQL = f"""
WITH b AS (SELECT * FROM {_BASE} WHERE prix IS NOT NULL),
f AS (SELECT lien, ville, CASE WHEN prix > -1 THEN ln(1 + prix) END AS log_prix,
  CAST(CASE WHEN surface_m2 > -1 THEN ln(1 + surface_m2) END AS DOUBLE) AS log_surface,
  CAST(surface_m2 AS DOUBLE) AS surface_m2, CAST(nb_chambres AS DOUBLE) AS nb_chambres,
  CAST(nb_salles_bain AS DOUBLE) AS nb_salles_bain,
  CAST(coalesce(nb_chambres, 0) + coalesce(nb_salles_bain, 0) AS DOUBLE) AS total_rooms,
  CASE WHEN contains(lower(titre), 'meubl') THEN 1.0 ELSE 0.0 END AS is_meuble,
  CASE WHEN regexp_matches(lower(titre), 'bureau|local|plateau|commercial|professionnel') THEN 1.0 ELSE 0.0 END AS is_bureau,
  CAST(CAST(is_grande_ville AS INTEGER) AS DOUBLE) AS is_grande_ville,
  CASE WHEN surface_m2 IS NOT NULL THEN 1.0 ELSE 0.0 END AS has_surface,
  CAST(CASE categorie_prix WHEN 'Très Bas' THEN 0 WHEN 'Bas' THEN 1 WHEN 'Moyen' THEN 2 WHEN 'Élevé' THEN 3
    WHEN 'Luxe' THEN 4 WHEN 'Inconnu' THEN -1 END AS DOUBLE) AS categorie_prix_enc,
  CAST(CASE prix_type WHEN 'journalier' THEN 0 WHEN 'mensuel' THEN 1 WHEN 'inconnu' THEN -1 END AS DOUBLE) AS prix_type_enc
  FROM b),
t AS (SELECT ville, median(log_prix) AS enc FROM f WHERE ville IS NOT NULL AND log_prix IS NOT NULL GROUP BY ville),
g AS (SELECT f.*, t.enc AS ville_target_enc FROM f LEFT JOIN t ON t.ville = f.ville),
m AS (SELECT {", ".join(f"median({c}) AS m_{c}" for c in _ML_FEATURES)} FROM g),
z AS (SELECT lien, {", ".join(f"coalesce({c}, m_{c}) AS {c}" for c in _ML_FEATURES)}, log_prix FROM g, m)
SELECT * FROM z WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _ML_FEATURES + ("log_prix",))}
"""


LOAD_FEATURE_STORE_SQL = f"""
SELECT lien, titre, prix, prix_type, ville, quartier, surface_m2, nb_chambres, nb_salles_bain, etage, scraped_at,
  prix_par_m2, categorie_prix FROM {_CLEAN_NN}
"""

_FEATURE_ROWS = f"""(SELECT CASE WHEN prix > -1 THEN ln(1 + prix) END AS log_prix,
  CASE WHEN surface_m2 > -1 THEN ln(1 + surface_m2) END AS log_surface, surface_m2, nb_chambres, nb_salles_bain,
  CAST(coalesce(nb_chambres, 0) + coalesce(nb_salles_bain, 0) AS INTEGER) AS total_rooms, prix_par_m2,
  CASE WHEN nb_chambres > 0 THEN prix / nb_chambres END AS prix_par_chambre,
  CASE WHEN contains(lower(titre), 'meubl') THEN 1 ELSE 0 END AS is_meuble,
  CASE WHEN regexp_matches(lower(titre), 'bureau|local|plateau|commercial|professionnel') THEN 1 ELSE 0 END AS is_bureau,
  CAST(is_grande_ville AS INTEGER) AS is_grande_ville,
  CASE WHEN surface_m2 IS NOT NULL THEN 1 ELSE 0 END AS has_surface FROM {_BASE})"""


def _duck_corr(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    cond = (f"count(*) FILTER (WHERE {both}) >= 2 AND stddev_samp({a}) FILTER (WHERE {both}) > 0 "
            f"AND stddev_samp({b}) FILTER (WHERE {both}) > 0")
    value = "1.0" if a == b else f"corr({a}, {b}) FILTER (WHERE {both})"
    return f"CASE WHEN {cond} THEN {value} END"


CORRELATION_MATRIX_SQL = "WITH f AS " + _FEATURE_ROWS + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_duck_corr(a, b)} AS corr FROM f"
    for a in _CORR_COLS for b in _CORR_COLS)

TARGET_CORRELATION_SQL = "WITH f AS " + _FEATURE_ROWS + ",\nc AS (" + "\nUNION ALL\n".join(
    f"SELECT '{x}' AS feature, {_duck_corr(x, 'log_prix')} AS corr FROM f" for x in _TARGET_FEATURES) + """)
SELECT feature, corr, CAST(row_number() OVER (ORDER BY abs(corr) DESC NULLS LAST, feature) AS INTEGER) AS rank FROM c
"""
