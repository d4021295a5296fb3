"""Jobs over the raw listing records (``raw_ads``).

Each job takes ``(spark, root)``, where ``root`` is the folder holding the
tables, and returns a DataFrame.  The ``*_SQL`` constants state the same result
in DuckDB SQL over views named like the tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.config import DEFAULT, MarketConfig
from immolake.functions import text as X
from immolake.operators import cleaning, staging
from immolake.operators.analytics import attach_stats, column_medians, percentiles
from immolake.operators.lookup import attach_city, attach_region
from immolake.operators.ranks import box_numbers
from immolake.sources.tables import distinct_seq, raw_ads, table
from immolake.sql_text import (
    ASCII_LIT, D_CITY_KEY, D_COUNT, D_NUM, D_STRIP, DIGITS_LIT, duck_district, duck_floor_level, duck_title,
)


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return distinct_seq(raw_ads(spark, root))


def _raw_cols(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """The named raw columns once per ``seq`` (see :func:`per_record`)."""
    return per_record(raw_ads(spark, root).select("seq", *cols))


def per_record(df: DataFrame) -> DataFrame:
    """One output row per arrival number.

    Rows equal in ``seq`` are writer retries with identical fields, so their
    computed outputs are identical too: de-duplicating the (narrow) output is a
    hash aggregate on fixed-width columns instead of a sort over raw text.
    """
    return df.distinct()


def parse_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Price and surface text parsed into numbers, one row per record."""
    return per_record(raw_ads(spark, root).select("seq", X.parse_number("prix").alias("prix"),
                                                   X.parse_number("surface").alias("surface")))


PARSE_AMOUNTS_SQL = f"""
SELECT DISTINCT ON (seq) seq, {D_NUM.format(c='prix')} AS prix, {D_NUM.format(c='surface')} AS surface
FROM raw_ads
"""


def parse_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bedroom and bathroom counts as whole numbers within 1..32767."""
    return per_record(raw_ads(spark, root).select("seq", X.parse_count("nb_chambres").alias("nb_chambres"),
                                                   X.parse_count("nb_salles_bain").alias("nb_salles_bain")))


PARSE_COUNTS_SQL = f"""
SELECT DISTINCT ON (seq) seq, {D_COUNT.format(c='nb_chambres')} AS nb_chambres,
       {D_COUNT.format(c='nb_salles_bain')} AS nb_salles_bain
FROM raw_ads
"""


def _with_city(spark: SparkSession, root: str, df: DataFrame) -> DataFrame:
    return attach_city(df, table(spark, root, "city_aliases"), "ville", "_ville")


def standardize_city(spark: SparkSession, root: str) -> DataFrame:
    """Canonical city per record: alias table first, else Python-style title case."""
    return per_record(_with_city(spark, root, raw_ads(spark, root)).select("seq", F.col("_ville").alias("ville")))


_CITY_SQL = f"""
CASE WHEN r.ville IS NULL THEN '' ELSE coalesce(a.ville, {duck_title(D_STRIP.format(c='r.ville'))}) END
"""

STANDARDIZE_CITY_SQL = f"""
SELECT r.seq, {_CITY_SQL} AS ville
FROM (SELECT DISTINCT ON (seq) * FROM raw_ads) r
LEFT JOIN city_aliases a ON a.alias = {D_CITY_KEY.format(c='r.ville')}
"""


def normalize_district(spark: SparkSession, root: str) -> DataFrame:
    """District per record: placeholders empty, centre unified, French title case."""
    return per_record(raw_ads(spark, root).select("seq", X.normalize_district("quartier").alias("quartier")))


NORMALIZE_DISTRICT_SQL = f"""
SELECT DISTINCT ON (seq) seq, {duck_district('quartier')} AS quartier FROM raw_ads
"""


def normalize_floor(spark: SparkSession, root: str) -> DataFrame:
    """Floor level per record: ground floor 0, up to 50, else unknown."""
    return per_record(raw_ads(spark, root).select("seq", X.floor_level("etage").alias("etage_level")))


NORMALIZE_FLOOR_SQL = f"""
SELECT DISTINCT ON (seq) seq, {duck_floor_level('etage')} AS etage_level FROM raw_ads
"""


def _typed(spark: SparkSession, root: str, cfg: MarketConfig = DEFAULT) -> DataFrame:
    df = _with_city(spark, root, raw_ads(spark, root))
    df = df.withColumn("_prix_num", X.parse_number("prix"))
    return df.withColumn("_ptype", X.flag_daily(F.col("_prix_num"), X.default_price_type("prix_type", cfg),
                                                F.col("_ville"), cfg))


def flag_daily_rentals(spark: SparkSession, root: str) -> DataFrame:
    """Monthly rents implausibly cheap for their city become suspected daily rentals."""
    return per_record(_typed(spark, root).select("seq", F.col("_ptype").alias("prix_type")))


def _major_list(cfg: MarketConfig = DEFAULT) -> str:
    return ", ".join("'" + c + "'" for c in cfg.major_cities)


_FLAG_SQL = f"""
CASE WHEN coalesce(r.prix_type, 'mensuel') = 'mensuel' AND {D_NUM.format(c='r.prix')} IS NOT NULL
      AND {D_NUM.format(c='r.prix')} < CASE WHEN ({_CITY_SQL}) IN ({_major_list()}) THEN 1000 ELSE 400 END
     THEN 'journalier_suspect' ELSE coalesce(r.prix_type, 'mensuel') END
"""

FLAG_DAILY_RENTALS_SQL = f"""
SELECT r.seq, {_FLAG_SQL} AS prix_type
FROM (SELECT DISTINCT ON (seq) * FROM raw_ads) r
LEFT JOIN city_aliases a ON a.alias = {D_CITY_KEY.format(c='r.ville')}
"""


def price_band(spark: SparkSession, root: str) -> DataFrame:
    """Price band per record on the daily, monthly or sale scale."""
    return per_record(_typed(spark, root).select("seq", X.price_band("_prix_num", "_ptype").alias("categorie_prix")))


def _duck_bands(p: str, bands, top: str) -> str:
    parts = " ".join(f"WHEN {p} < {b} THEN '{lab}'" for b, lab in bands)
    return f"CASE {parts} ELSE '{top}' END"


PRICE_BAND_SQL = f"""
WITH t AS (
  SELECT r.seq, {D_NUM.format(c='r.prix')} AS p, {_FLAG_SQL} AS ty
  FROM (SELECT DISTINCT ON (seq) * FROM raw_ads) r
  LEFT JOIN city_aliases a ON a.alias = {D_CITY_KEY.format(c='r.ville')})
SELECT seq, CASE WHEN p IS NULL THEN 'Inconnu'
  WHEN ty = 'journalier' THEN {_duck_bands('p', DEFAULT.daily_bands, 'Luxe')}
  WHEN ty IN ('mensuel', 'journalier_suspect') THEN {_duck_bands('p', DEFAULT.monthly_bands, 'Luxe')}
  ELSE {_duck_bands('p', DEFAULT.sale_bands, 'Luxe')} END AS categorie_prix
FROM t
"""


def enrich_geography(spark: SparkSession, root: str) -> DataFrame:
    """Region label and major-city flag of each record's canonical city."""
    df = _with_city(spark, root, raw_ads(spark, root))
    df = attach_region(df, table(spark, root, "city_regions"), "_ville")
    return per_record(df.select("seq", F.col("_ville").alias("ville"), "region_label", "is_grande_ville"))


ENRICH_GEOGRAPHY_SQL = f"""
WITH t AS (
  SELECT r.seq, {_CITY_SQL} AS ville
  FROM (SELECT DISTINCT ON (seq) * FROM raw_ads) r
  LEFT JOIN city_aliases a ON a.alias = {D_CITY_KEY.format(c='r.ville')})
SELECT t.seq, t.ville, coalesce(g.region_label, 'Autre') AS region_label,
       coalesce(g.is_grande_ville, false) AS is_grande_ville
FROM t LEFT JOIN city_regions g ON g.ville = t.ville
"""


def price_per_m2(spark: SparkSession, root: str) -> DataFrame:
    """Price per square metre of each record, two places, ties to even."""
    df = raw_ads(spark, root)
    return per_record(df.select("seq", X.price_per_m2(X.parse_number("prix"), X.parse_number("surface"))
                                 .alias("prix_par_m2")))


PRICE_PER_M2_SQL = f"""
WITH t AS (SELECT DISTINCT ON (seq) seq, {D_NUM.format(c='prix')} AS p, {D_NUM.format(c='surface')} AS s FROM raw_ads)
SELECT seq, CASE WHEN p IS NOT NULL AND s > 0 THEN round_even((p / s) * 100, 0) / 100 END AS prix_par_m2 FROM t
"""


# ---------------------------------------------------------------- staging and cleaning


def staged_run(spark: SparkSession, root: str, run_id: str | None = None,
               load_time: str | None = None, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """The rows staging keeps for one run (default: the newest run), after the
    hard bronze gate; see :func:`immolake.plans.load_jobs.stage_raw_batch`.

    The result is checkpointed to the shared folder: the cleaning statistics
    (medians, two percentile trims) each read it, and without the cut every one
    of them would redo the scan and both shuffles of the staging pick.
    """
    from immolake.operators.quality import evaluate, gate
    from immolake.session import shared_dir
    raw = raw_ads(spark, root)
    run_id = run_id or staging.newest_run(raw)
    run = staging.run_rows(raw, run_id)
    gate(evaluate(run, "stage_gate", staging.staging_gate_rules(cfg)))
    shared_dir(spark)
    return staging.stage_rows(run, load_time, cfg).checkpoint(eager=True)


def _cleaning_input(spark: SparkSession, root: str, run_id: str | None, cfg: MarketConfig) -> DataFrame:
    staged = staged_run(spark, root, run_id, cfg=cfg)
    parsed = cleaning.parse_fields(staged, table(spark, root, "city_aliases"), cfg)
    return cleaning.price_city_filter(parsed, cfg)


def impute_counts(spark: SparkSession, root: str, run_id: str | None = None,
                  cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Floor, bedrooms and bathrooms of one run's kept rows, gaps filled with the
    run's truncated median."""
    kept = cleaning.impute_counts(_cleaning_input(spark, root, run_id, cfg), cfg)
    return kept.select("seq", X.floor_label("_etage_level", cfg).alias("etage"),
                       F.col("_ch").alias("nb_chambres"), F.col("_sb").alias("nb_salles_bain"))


def trim_quantiles(spark: SparkSession, root: str, run_id: str | None = None,
                   cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Records of one run that survive the surface cap and the 1st-99th
    percentile trims of price and then surface."""
    kept = cleaning.cap_surface(_cleaning_input(spark, root, run_id, cfg), cfg)
    return cleaning.trim_quantiles(kept, cfg).select("seq", "run_id")


# ---------------------------------------------------------------- exploration of raw records


def coerce_raw(spark: SparkSession, root: str) -> DataFrame:
    """Quick typing for exploration: digits-only price, whole-number fields,
    normalised price type."""
    df = _raw(spark, root)
    digits = F.regexp_replace(X.ascii_digits(F.col("prix")), r"[^0-9]", "")

    def whole(c):
        t = X.strip_ws(c)
        return F.when(t.rlike(r"^[+-]?[0-9]+(\.0*)?$") , F.regexp_extract(t, r"^([+-]?[0-9]+)", 1).try_cast("bigint"))

    pt = F.lower(X.strip_ws("prix_type"))
    return df.select(
        "seq", "run_id", "lien", "ville", "quartier",
        F.when(digits != "", digits.try_cast("bigint")).alias("prix"),
        F.when(pt.isin("journalier", "mensuel", "inconnu"), pt).alias("prix_type"),
        whole("surface").alias("surface"), whole("nb_chambres").alias("nb_chambres"),
        whole("nb_salles_bain").alias("nb_salles_bain"), whole("etage").alias("etage"),
        whole("annee_construction").alias("annee_construction"))


def impute_exploratory(spark: SparkSession, root: str) -> DataFrame:
    """Median fill of surface and room counts, most frequent floor, on typed raw records."""
    df = coerce_raw(spark, root)
    columns = ["surface", "nb_chambres", "nb_salles_bain"]
    meds = column_medians(df, columns).toDF("m_s", "m_c", "m_b")
    j = attach_stats(attach_stats(df, meds), df.agg(F.mode("etage", True).alias("m_e")))
    return j.select(
        "seq",
        F.coalesce(F.col("surface").cast("double"), "m_s").alias("surface"),
        F.coalesce(F.col("nb_chambres").cast("double"), "m_c").alias("nb_chambres"),
        F.coalesce(F.col("nb_salles_bain").cast("double"), "m_b").alias("nb_salles_bain"),
        F.coalesce("etage", "m_e").alias("etage"))


def exploratory_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of surface and bedrooms after the exploratory gap filling."""
    return box_numbers(impute_exploratory(spark, root), ("surface", "nb_chambres"))


def price_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per run: monthly, daily and all other price types."""
    t = F.col("prix_type")
    return _raw_cols(spark, root, "run_id", "prix_type").groupBy("run_id").agg(
        F.count_if(t == "mensuel").alias("mensuel"),
        F.count_if(t == "journalier").alias("journalier"),
        F.count_if(t.isNull() | ~t.isin("mensuel", "journalier")).alias("autres"))


PRICE_TYPE_MIX_SQL = """
SELECT run_id, count(*) FILTER (WHERE prix_type = 'mensuel') AS mensuel,
       count(*) FILTER (WHERE prix_type = 'journalier') AS journalier,
       count(*) FILTER (WHERE prix_type IS NULL OR prix_type NOT IN ('mensuel', 'journalier')) AS autres
FROM (SELECT DISTINCT ON (seq) * FROM raw_ads) GROUP BY run_id
"""


def run_quality_trend(spark: SparkSession, root: str, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Per crawl run: counts, failures, repeated links, artefacts and fill rates."""
    df = _raw_cols(spark, root, "run_id", "snapshot_date", "error", "lien", "prix", "ville", "quartier", "surface",
                   "nb_chambres", "etage")
    lien_counts = (df.where(~X.is_blank("lien")).groupBy("run_id", "lien").count()
                   .groupBy("run_id").agg(F.count_if(F.col("count") > 1).alias("repeated_links")))

    def fill(c):
        return (F.count_if(~X.is_blank(c)) / F.count(F.lit(1))).alias(f"fill_{c}")

    base = df.groupBy("run_id").agg(
        F.max("snapshot_date").alias("snapshot_date"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("error").isNotNull()).alias("errors"),
        F.count_if(X.is_artefact_upper("ville", cfg)).alias("artefacts"),
        *[fill(c) for c in ("prix", "ville", "quartier", "surface", "nb_chambres", "etage")])
    return base.join(lien_counts, "run_id", "left").select(
        "run_id", "snapshot_date", "records", "errors",
        F.coalesce("repeated_links", F.lit(0)).cast("bigint").alias("repeated_links"), "artefacts",
        "fill_prix", "fill_ville", "fill_quartier", "fill_surface", "fill_nb_chambres", "fill_etage")


def dedup_latest(spark: SparkSession, root: str) -> DataFrame:
    """Newest raw record per link across all runs (by snapshot date, then seq)."""
    # copies of a record are equal, so the pick needs no de-duplication before it
    df = raw_ads(spark, root).where(F.col("lien").isNotNull())
    fields = ["seq", "run_id", "snapshot_date", "titre", "prix", "prix_type", "ville", "quartier",
              "surface", "nb_chambres", "nb_salles_bain", "etage", "annee_construction", "scraped_at", "error"]
    return (df.groupBy("lien").agg(F.max_by(F.struct(*fields), F.struct("snapshot_date", "seq")).alias("r"))
            .select("lien", *[F.col(f"r.{f}").alias(f) for f in fields]))


DEDUP_LATEST_SQL = """
SELECT lien, seq, run_id, snapshot_date, titre, prix, prix_type, ville, quartier, surface, nb_chambres,
       nb_salles_bain, etage, annee_construction, scraped_at, error
FROM (SELECT DISTINCT ON (seq) * FROM raw_ads) WHERE lien IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lien ORDER BY snapshot_date DESC, seq DESC) = 1
"""


def repeat_links_across_runs(spark: SparkSession, root: str) -> DataFrame:
    """Listings seen in two or more runs, with how their raw price text changed."""
    df = _raw_cols(spark, root, "run_id", "lien", "prix", "error").where(F.col("error").isNull() & ~X.is_blank("lien"))
    return (df.groupBy("lien").agg(
        F.count_distinct("run_id").alias("runs"), F.count(F.lit(1)).alias("rows"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.min_by("prix", "seq").alias("first_prix"), F.max_by("prix", "seq").alias("last_prix"),
        F.count_distinct("prix").alias("prix_values"))
        .where(F.col("runs") >= 2))


REPEAT_LINKS_ACROSS_RUNS_SQL = f"""
SELECT lien, count(DISTINCT run_id) AS runs, count(*) AS rows, min(seq) AS first_seq, max(seq) AS last_seq,
       arg_min_null(prix, seq) AS first_prix, arg_max_null(prix, seq) AS last_prix, count(DISTINCT prix) AS prix_values
FROM (SELECT DISTINCT ON (seq) * FROM raw_ads)
WHERE error IS NULL AND lien IS NOT NULL AND {D_STRIP.format(c='lien')} <> ''
GROUP BY lien HAVING count(DISTINCT run_id) >= 2
"""


def approx_distinct_links_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct links per raw city spelling (HyperLogLog++, 1% error)."""
    df = _raw_cols(spark, root, "ville", "lien", "error").where(F.col("error").isNull() & ~X.is_blank("lien"))
    key = F.coalesce(F.lower(X.strip_ws("ville")), F.lit(""))
    return df.groupBy(key.alias("city_key")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.greatest(F.approx_count_distinct("lien", 0.01), F.lit(1)).cast("double").alias("links"))


_NEWEST_RUN = "(SELECT run_id FROM raw_ads ORDER BY snapshot_date DESC, run_id DESC LIMIT 1)"

# Staged rows of the newest run without the load time, which is the clock.
STAGED_ROWS_SQL = f"""
SELECT lien, titre, prix, coalesce(prix_type, 'mensuel') AS prix_type, ville, quartier, surface, nb_chambres,
  nb_salles_bain, etage, scraped_at, run_id, seq
FROM (SELECT DISTINCT ON (seq) * FROM raw_ads WHERE run_id = {_NEWEST_RUN})
WHERE error IS NULL AND lien IS NOT NULL AND {D_STRIP.format(c='lien')} <> ''
QUALIFY row_number() OVER (PARTITION BY lien ORDER BY seq) = 1
"""

_KEPT_SQL = f"""
WITH s AS ({STAGED_ROWS_SQL}),
t AS (
  SELECT r.*, {D_NUM.format(c='r.prix')} AS p, {D_NUM.format(c='r.surface')} AS sf, {_CITY_SQL} AS v,
    {duck_floor_level('r.etage')} AS lvl, {D_COUNT.format(c='r.nb_chambres')} AS ch,
    {D_COUNT.format(c='r.nb_salles_bain')} AS sb
  FROM s r LEFT JOIN city_aliases a ON a.alias = {D_CITY_KEY.format(c='r.ville')}),
f AS (
  SELECT *, CASE WHEN coalesce(prix_type, 'mensuel') = 'mensuel' AND p IS NOT NULL
    AND p < CASE WHEN v IN ({_major_list()}) THEN 1000 ELSE 400 END THEN 'journalier_suspect'
    ELSE coalesce(prix_type, 'mensuel') END AS ty FROM t),
k AS (
  SELECT * FROM f WHERE p >= 200 AND NOT (ty = 'mensuel' AND p > 150000) AND v <> ''
    AND v NOT IN ('Cours Et Formations', 'COURS ET FORMATIONS', 'cours et formations', 'STAGES', 'Stages')),
m AS (SELECT coalesce(CAST(floor(median(lvl)) AS INTEGER), 1) AS ml, coalesce(CAST(floor(median(ch)) AS INTEGER), 1) AS mc,
       coalesce(CAST(floor(median(sb)) AS INTEGER), 1) AS mb FROM k),
i AS (SELECT k.*, coalesce(lvl, ml) AS lvl_f, coalesce(ch, mc) AS ch_f, coalesce(sb, mb) AS sb_f FROM k, m)
"""

IMPUTE_COUNTS_SQL = _KEPT_SQL + """
SELECT seq, CASE WHEN lvl_f = 0 THEN 'Non précisé' ELSE CAST(lvl_f AS VARCHAR) END AS etage,
  ch_f AS nb_chambres, sb_f AS nb_salles_bain FROM i
"""

TRIM_QUANTILES_SQL = _KEPT_SQL + """,
c AS (SELECT * FROM i WHERE sf IS NULL OR sf <= 800),
qp AS (SELECT count(p) AS n, round(quantile_cont(p, 0.01), 6) AS lo, round(quantile_cont(p, 0.99), 6) AS hi FROM c),
a AS (SELECT c.* FROM c, qp WHERE qp.n < 30 OR c.p IS NULL OR c.p BETWEEN qp.lo AND qp.hi),
qs AS (SELECT count(sf) AS n, round(quantile_cont(sf, 0.01), 6) AS lo, round(quantile_cont(sf, 0.99), 6) AS hi FROM a)
SELECT a.seq, a.run_id FROM a, qs WHERE qs.n < 30 OR a.sf IS NULL OR a.sf BETWEEN qs.lo AND qs.hi
"""


def _duck_filled(c: str) -> str:
    return f"count(*) FILTER (WHERE {c} IS NOT NULL AND {D_STRIP.format(c=c)} <> '') / count(*)"


RUN_QUALITY_TREND_SQL = f"""
WITH r AS (SELECT DISTINCT ON (seq) * FROM raw_ads),
rep AS (SELECT run_id, count(*) AS repeated_links FROM (
  SELECT run_id, lien FROM r WHERE lien IS NOT NULL AND {D_STRIP.format(c='lien')} <> ''
  GROUP BY run_id, lien HAVING count(*) > 1) GROUP BY run_id)
SELECT r.run_id, max(snapshot_date) AS snapshot_date, count(*) AS records,
  count(*) FILTER (WHERE error IS NOT NULL) AS errors, coalesce(any_value(rep.repeated_links), 0) AS repeated_links,
  count(*) FILTER (WHERE upper({D_STRIP.format(c='ville')}) IN ('COURS ET FORMATIONS', 'STAGES')) AS artefacts,
  {_duck_filled('prix')} AS fill_prix, {_duck_filled('ville')} AS fill_ville,
  {_duck_filled('quartier')} AS fill_quartier, {_duck_filled('surface')} AS fill_surface,
  {_duck_filled('nb_chambres')} AS fill_nb_chambres, {_duck_filled('etage')} AS fill_etage
FROM r LEFT JOIN rep ON rep.run_id = r.run_id GROUP BY r.run_id
"""


def _duck_whole(c: str) -> str:
    t = D_STRIP.format(c=c)
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.0*)?') "
            f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS BIGINT) END")


_COERCE_SELECT = f"""
SELECT DISTINCT ON (seq) seq, run_id, lien, ville, quartier,
  TRY_CAST(nullif(regexp_replace(translate(prix, {DIGITS_LIT}, {ASCII_LIT}), '[^0-9]', '', 'g'), '') AS BIGINT) AS prix,
  CASE WHEN lower({D_STRIP.format(c='prix_type')}) IN ('journalier', 'mensuel', 'inconnu')
       THEN lower({D_STRIP.format(c='prix_type')}) END AS prix_type,
  {_duck_whole('surface')} AS surface, {_duck_whole('nb_chambres')} AS nb_chambres,
  {_duck_whole('nb_salles_bain')} AS nb_salles_bain, {_duck_whole('etage')} AS etage,
  {_duck_whole('annee_construction')} AS annee_construction
FROM raw_ads
"""

COERCE_RAW_SQL = _COERCE_SELECT

IMPUTE_EXPLORATORY_SQL = f"""
WITH c AS ({_COERCE_SELECT}),
m AS (SELECT median(surface) AS ms, median(nb_chambres) AS mc, median(nb_salles_bain) AS mb FROM c),
e AS (SELECT etage AS me FROM c WHERE etage IS NOT NULL GROUP BY etage ORDER BY count(*) DESC, etage LIMIT 1)
SELECT seq, coalesce(CAST(surface AS DOUBLE), ms) AS surface, coalesce(CAST(nb_chambres AS DOUBLE), mc) AS nb_chambres,
  coalesce(CAST(nb_salles_bain AS DOUBLE), mb) AS nb_salles_bain, coalesce(etage, (SELECT me FROM e)) AS etage
FROM c, m
"""


EXPLORATORY_BOX_STATS_SQL = f"""
WITH i AS ({IMPUTE_EXPLORATORY_SQL}), v AS (
  SELECT 'surface' AS column_name, surface AS x FROM i UNION ALL SELECT 'nb_chambres', nb_chambres FROM i),
q AS (SELECT column_name, count(x) AS n, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3
      FROM v GROUP BY column_name HAVING count(x) > 0),
w AS (SELECT column_name, min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lo, max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS hi
      FROM v JOIN q USING (column_name) GROUP BY column_name)
SELECT column_name, n, q1, median, q3, lo AS whisker_lo, hi AS whisker_hi,
  (SELECT count(*) FROM v WHERE v.column_name = q.column_name AND (x < lo OR x > hi)) AS outliers FROM q JOIN w USING (column_name)
"""


def _linked(df: DataFrame) -> DataFrame:
    """Records without an error that name their listing."""
    return df.where(F.col("error").isNull() & ~X.is_blank("lien"))


def price_history_by_link(spark: SparkSession, root: str) -> DataFrame:
    """Each price a listing was seen with, and the first and last run that saw it.

    Every way of writing a price counts as the same price.  A price that comes
    back after another keeps one row."""
    digits = F.regexp_replace(X.ascii_digits(F.col("prix")), r"[^0-9]", "")
    rows = _linked(raw_ads(spark, root)).select(
        "lien", F.when(digits != "", digits.try_cast("bigint")).alias("prix"), "run_id", "snapshot_date")
    # one row per run first: the hot listing shrinks before it is ordered
    runs = rows.where(F.col("prix").isNotNull()).distinct()
    run = F.struct("snapshot_date", "run_id")
    return (runs.groupBy("lien", "prix").agg(F.min(run).alias("first"), F.max(run).alias("last"),
                                             F.count_distinct("run_id").alias("runs"))
            .select("lien", "prix", F.col("first.run_id").alias("first_run_id"),
                    F.col("first.snapshot_date").alias("first_date"), F.col("last.run_id").alias("last_run_id"),
                    F.col("last.snapshot_date").alias("last_date"), "runs"))


def district_price_index(spark: SparkSession, root: str, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Median monthly rent per m² by city, district and snapshot month.

    A listing counts once a month, with its newest plausible record; daily
    rentals, implausible prices and surfaces, and unknown districts stay out."""
    rows = _linked(_typed(spark, root, cfg)).select(
        "lien", F.trunc("snapshot_date", "month").alias("month"), "snapshot_date", "seq",
        F.col("_ville").alias("ville"), X.normalize_district("quartier").alias("quartier"),
        F.col("_ptype").alias("prix_type"), F.col("_prix_num").alias("prix"), X.parse_number("surface").alias("surface"))
    kept = rows.where((F.col("prix_type") == "mensuel") & (F.col("prix") <= cfg.max_monthly_price)
                      & (F.col("surface") > 0) & (F.col("surface") <= cfg.max_surface) & (F.col("quartier") != "")
                      & ~F.col("ville").isin("", "Cours Et Formations", "Stages"))
    value = F.struct("ville", "quartier", X.price_per_m2(F.col("prix"), F.col("surface")).alias("prix_par_m2"))
    newest = (kept.groupBy("lien", "month").agg(F.max_by(value, F.struct("snapshot_date", "seq")).alias("r"))
              .select("month", "r.*"))
    return percentiles(newest, "prix_par_m2", 0.5, "median_prix_m2", "ville", "quartier", "month", count="listings") \
        .select("ville", "quartier", "month", "listings", "median_prix_m2")
