"""Fair rents: what each listing should cost, judged by listings that aren't itself.

Listings are dealt into folds by id.  The rent of a fold is estimated by a model,
and by typical rents of cities and districts, that were drawn from the other folds
only, so no listing's own price can reach its estimate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.config import DEFAULT, MarketConfig
from immolake.operators import analytics as A
from immolake.operators.lookup import broadcast_if_small
from immolake.operators.models import TARGET, assemble, hash_bucket, ridge
from immolake.session import shared_dir

FOLDS = 5
FEATURES = ["area_level", "log_surface", "has_surface", "nb_chambres", "nb_salles_bain", "is_meuble", "is_bureau"]
# Listings that a city or district needs for a level of its own.
LEAST_CITY, LEAST_DISTRICT = 5, 15
# With fewer listings in the other folds, their median stands for a model.
LEAST_MODEL_ROWS = 50


def rent_rows(clean: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Monthly rents with the attributes that an estimate may use."""
    base = A.analysis_base(clean, True, cfg).where((F.col("prix_type") == cfg.default_price_type) & (F.col("prix") > 0))
    attributes = A.title_flags(A.numeric_features(base), cfg)
    return attributes.select(
        "id", "lien", "prix", "ville", "quartier", F.col("log_prix").alias(TARGET), "log_surface", "has_surface",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("nb_chambres", "nb_salles_bain")], "is_meuble", "is_bureau")


def _described(rows: DataFrame, others: DataFrame) -> DataFrame:
    """``rows`` with the typical rent of their district, else city, and gaps filled, all as ``others`` have it."""
    typical = others.agg(F.median(TARGET).alias("_all"), F.median("log_surface").alias("_surface"),
                         F.min(TARGET).alias("_lowest"), F.max(TARGET).alias("_highest"), F.count(F.lit(1)).alias("_others"))
    city = A.percentiles(others, TARGET, 0.5, "_city", "ville", count="_n").where(F.col("_n") >= LEAST_CITY).drop("_n")
    district = (A.percentiles(others.where("quartier <> ''"), TARGET, 0.5, "_district", "ville", "quartier", count="_n")
                .where(F.col("_n") >= LEAST_DISTRICT).drop("_n"))
    joined = (A.attach_stats(rows, typical).join(broadcast_if_small(city), "ville", "left")
              .join(broadcast_if_small(district), ["ville", "quartier"], "left"))
    return (joined.withColumn("area_level", F.coalesce("_district", "_city", "_all"))
            .withColumn("log_surface", F.coalesce("log_surface", "_surface", F.lit(0.0))))


def fair_rents(clean: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """(id, lien, prix, fair_prix, gap_pct) for every monthly rent of ``clean``, the most underpriced first.

    ``gap_pct`` is the distance of the price from its estimate in percent.  Estimates
    stay within the rents that the other folds hold.  With few listings they are the
    others' median; a listing without any others has none.
    """
    shared_dir(clean.sparkSession)
    rows = rent_rows(clean, cfg).withColumn("fold", hash_bucket("id", cfg.seed, FOLDS)).checkpoint()
    sizes = {r["fold"]: r["count"] for r in rows.groupBy("fold").count().collect()}
    estimated = []
    for fold in sorted(sizes):
        others = rows.where(F.col("fold") != fold)
        asked = _described(rows.where(F.col("fold") == fold), others)
        if sum(sizes.values()) - sizes[fold] >= LEAST_MODEL_ROWS:
            model = ridge(_described(others, others), FEATURES)
            asked = model.transform(assemble(asked, FEATURES))
        else:
            asked = asked.withColumn("prediction", F.col("_all"))
        level = F.when(F.col("_others") > 0, F.least(F.greatest("prediction", "_lowest"), "_highest"))
        estimated.append(asked.select("id", "lien", "prix", F.greatest(F.round(F.expm1(level), 2), F.lit(0.01)).alias("fair_prix"),
                                      F.col("_others")))
    if not estimated:
        return rows.select("id", "lien", "prix", F.lit(None).cast("double").alias("fair_prix"), F.lit(None).cast("double").alias("gap_pct"))
    fair = F.when(F.col("_others") > 0, F.col("fair_prix"))
    return (reduce(DataFrame.unionByName, estimated).withColumn("fair_prix", fair).drop("_others")
            .withColumn("gap_pct", 100 * (F.col("prix") - F.col("fair_prix")) / F.col("fair_prix")).orderBy("gap_pct"))
