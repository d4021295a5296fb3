"""Joins against small reference tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reference tables (aliases, regions, dimensions of one batch) are broadcast when
# the optimizer's size estimate is at most this many bytes; larger or unknown
# ones are left to the planner, which shuffles or (with adaptive execution)
# switches to a broadcast once the real size is known.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` (no job runs)."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when its estimated size is proven below ``max_bytes``,
    else ``df`` unchanged."""
    n = estimated_bytes(df)
    return F.broadcast(df) if n is not None and n <= max_bytes else df


def attach_city(df: DataFrame, aliases: DataFrame, source: str = "ville", out: str = "ville",
                checked: bool = True) -> DataFrame:
    """Standardise ``source`` into ``out`` through the alias table."""
    from immolake.functions.text import city_key, standardize_city
    al = aliases.select(F.col("alias").alias("_alias"), F.col("ville").alias("_alias_ville"))
    al = broadcast_if_small(al) if checked else al
    j = df.withColumn("_ck", city_key(source)).join(al, F.col("_ck") == F.col("_alias"), "left")
    return j.withColumn(out, standardize_city(F.col(source), F.col("_alias_ville"))) \
        .drop("_ck", "_alias", "_alias_ville")


def attach_region(df: DataFrame, regions: DataFrame, city: str = "ville",
                  default_region: str = "Autre", checked: bool = True) -> DataFrame:
    """Region label and major-city flag by exact city match."""
    rg = regions.select(F.col("ville").alias("_rg_ville"), F.col("region_label").alias("_rg_label"),
                        F.col("is_grande_ville").alias("_rg_flag"))
    rg = broadcast_if_small(rg) if checked else rg
    cols = [c for c in df.columns if c not in ("region_label", "is_grande_ville")]
    j = df.select(*cols).join(rg, F.col(city) == F.col("_rg_ville"), "left")
    return (j.withColumn("region_label", F.coalesce(F.col("_rg_label"), F.lit(default_region)))
            .withColumn("is_grande_ville", F.coalesce(F.col("_rg_flag"), F.lit(False)))
            .drop("_rg_ville", "_rg_label", "_rg_flag"))


def known_subset(big: DataFrame, small_keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``big`` whose ``key`` occurs in ``small_keys``.

    A semi join with the small side as the build side: the big table is
    scanned once and never shuffled when the keys fit a broadcast.
    """
    keys = broadcast_if_small(small_keys.select(key).where(F.col(key).isNotNull()).distinct())
    return big.join(keys, key, "left_semi")
