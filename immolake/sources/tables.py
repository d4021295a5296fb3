"""Readers for the listing tables and the bronze files.

Tables are Parquet: ``<root>/<name>.parquet`` for the shipped tables, or a
versioned snapshot folder written by :mod:`immolake.sources.snapshots`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BRONZE_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("run_id", T.StringType()),
     T.StructField("snapshot_date", T.DateType())]
    + [T.StructField(n, T.StringType()) for n in (
        "titre", "prix", "prix_type", "ville", "quartier", "surface", "nb_chambres",
        "nb_salles_bain", "etage", "annee_construction", "lien", "scraped_at", "error")]
)

CLEAN_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("titre", T.StringType()),
    T.StructField("prix", T.DoubleType()), T.StructField("prix_type", T.StringType()),
    T.StructField("ville", T.StringType()), T.StructField("quartier", T.StringType()),
    T.StructField("surface_m2", T.DoubleType()), T.StructField("nb_chambres", T.IntegerType()),
    T.StructField("nb_salles_bain", T.IntegerType()), T.StructField("etage", T.StringType()),
    T.StructField("lien", T.StringType()), T.StructField("scraped_at", T.TimestampNTZType()),
    T.StructField("prix_par_m2", T.DoubleType()), T.StructField("categorie_prix", T.StringType()),
    T.StructField("region_label", T.StringType()), T.StructField("is_grande_ville", T.BooleanType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A shipped table ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def raw_ads(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "raw_ads")


def distinct_seq(raw: DataFrame) -> DataFrame:
    """Raw records once per arrival number: rows equal in ``seq`` are writer retries."""
    return raw.dropDuplicates(["seq"])


def read_bronze_json(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Bronze records written as a JSON array per file (``multiline``) or JSON Lines.

    Every field is read as text against a declared schema; ``snapshot_date`` and
    ``run_id`` come from the ``key=value`` folders when present.
    """
    fields = [f for f in BRONZE_SCHEMA.fields if f.name not in ("snapshot_date", "run_id")]
    reader = spark.read.schema(T.StructType(fields)).option("multiLine", multiline)
    return reader.json(path)


def read_bronze_snapshot(spark: SparkSession, path: str, run_id: str | None = None) -> DataFrame:
    """Bronze records of one run below ``path``, by default the newest.

    ``path`` holds JSON Lines in ``snapshot_date=/run_id=`` folders; only the run's own folder is read.
    """
    records = spark.read.schema(BRONZE_SCHEMA).json(path)
    return latest_snapshot(records) if run_id is None else records.where(F.col("run_id") == run_id)


def latest_snapshot(df: DataFrame, date_col: str = "snapshot_date", run_col: str = "run_id") -> DataFrame:
    """Rows of the newest snapshot, the greatest (date, run) pair.

    Expressed as a semi join against a one-row aggregate, so the choice stays a
    plan (partition pruning applies when the folders are partitioned).
    """
    newest = df.agg(F.max(F.struct(F.col(date_col), F.col(run_col))).alias("m")) \
        .select(F.col(f"m.{date_col}").alias("_d"), F.col(f"m.{run_col}").alias("_r"))
    return df.join(F.broadcast(newest), (df[date_col] == newest["_d"]) & (df[run_col] == newest["_r"]),
                   "left_semi")


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """A silver CSV snapshot with a header, read against the clean schema."""
    return (spark.read.schema(CLEAN_SCHEMA).option("header", True).option("multiLine", True)
            .option("escape", '"').csv(path))
