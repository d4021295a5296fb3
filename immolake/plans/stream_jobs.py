"""Streaming jobs over ``raw_ads``, run to completion with an available-now trigger."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.session import fresh_dir
from immolake.sql_text import D_STRIP
from immolake.streaming import staging_stream as S


def run_staging_stream(spark: SparkSession, folder: str, work: str,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Stage every raw record that has landed in ``folder``; rerunning with the
    same ``work`` folder resumes from its checkpoint."""
    stream = S.raw_stream(spark, folder, files_per_trigger)
    table, qs = S.start_staging(stream, os.path.join(work, "staged"), os.path.join(work, "_checkpoint"),
                                os.path.join(work, "quarantine"))
    for q in qs:
        q.awaitTermination()
    out = table.read()
    if out is None:
        return spark.createDataFrame([], "lien string, " + ", ".join(
            f"{f} {'bigint' if f == 'seq' else 'string'}" for f in S.STAGED_FIELDS))
    return out.select("lien", *S.STAGED_FIELDS)


def stream_stage_raw_ads(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Latest error-free record per listing link, staged by a restartable stream."""
    return run_staging_stream(spark, os.path.join(root, "raw_ads.parquet"), work or fresh_dir(spark, "stream_stage"))


def run_city_counts(spark: SparkSession, folder: str, work: str,
                    files_per_trigger: int | None = None, max_late_days: int = 2) -> tuple[DataFrame, DataFrame]:
    """(per day and city distinct listings, late-row report) of a landing folder."""
    stream = S.raw_stream(spark, folder, files_per_trigger)
    sink, late = os.path.join(work, "triples"), os.path.join(work, "late")
    for q in S.start_city_counts(stream, sink, late, os.path.join(work, "_checkpoint"), max_late_days):
        q.awaitTermination()
    counts = S.city_counts(spark, sink)
    report = spark.read.parquet(late).groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("late_rows"))
    return counts, report


def stream_city_daily_counts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Distinct listings per scrape day and raw city spelling, late rows dropped."""
    counts, _ = run_city_counts(spark, os.path.join(root, "raw_ads.parquet"), work or fresh_dir(spark, "stream_city"))
    return counts


# The final tables of the two streams, stated as batch SQL over the same records.
_STRIP_LIEN, _STRIP_VILLE = D_STRIP.format(c="lien"), D_STRIP.format(c="ville")

STREAM_STAGE_RAW_ADS_SQL = f"""
SELECT lien, titre, prix, coalesce(prix_type, 'mensuel') AS prix_type, ville, quartier, surface, nb_chambres,
  nb_salles_bain, etage, scraped_at, run_id, seq
FROM (SELECT DISTINCT ON (seq) * FROM raw_ads)
WHERE error IS NULL AND lien IS NOT NULL AND {_STRIP_LIEN} <> ''
QUALIFY row_number() OVER (PARTITION BY lien ORDER BY seq DESC) = 1
"""

STREAM_CITY_DAILY_COUNTS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (seq) * FROM raw_ads
           WHERE error IS NULL AND lien IS NOT NULL AND {_STRIP_LIEN} <> ''
             AND regexp_full_match(substring(scraped_at, 1, 19), '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}')),
e AS (SELECT *, CAST(try_strptime(replace(substring(scraped_at, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS DATE) AS day
      FROM r)
SELECT day, coalesce(lower({_STRIP_VILLE}), '') AS city_key, count(DISTINCT lien) AS listings
FROM e WHERE day IS NOT NULL AND date_diff('day', day, snapshot_date) <= 2
GROUP BY ALL
"""
