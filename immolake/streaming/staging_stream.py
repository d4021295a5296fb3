"""Continuous staging of raw records and per-day distinct listing counts.

Both streams read raw records from a landing folder of Parquet files and keep
their progress in a checkpoint below the cluster's shared folder, so a restart
resumes where the previous run stopped and never counts a record twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.functions import text as X
from immolake.sources.snapshots import VersionedTable
from immolake.sources.tables import BRONZE_SCHEMA

STAGED_FIELDS = ("titre", "prix", "prix_type", "ville", "quartier", "surface", "nb_chambres", "nb_salles_bain",
                 "etage", "scraped_at", "run_id", "seq")


def raw_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw records arriving as Parquet files in the folder or pattern ``path``, or those of the single file ``path``."""
    r = spark.readStream.schema(BRONZE_SCHEMA)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    # a stream takes a single file only from a pattern; this one matches the path alone
    path = path.rstrip("/")
    return r.parquet(path if set(path) & set("*?[{") else f"{path[:-1]}[{path[-1]}]")


def _good(df: DataFrame):
    return F.col("error").isNull() & ~X.is_blank("lien")


def start_staging(stream: DataFrame, table_path: str, checkpoint: str, quarantine_path: str):
    """Start the two queries of the staging stream and return them.

    Each micro-batch is reduced to the record with the greatest ``seq`` per link
    and merged with the table's record of that link, so the stream keeps no state
    of its own and the result doesn't depend on how records arrive.  Failed and
    unlinked records go to a quarantine folder.
    """
    spark = stream.sparkSession
    good = stream.where(_good(stream))
    table = VersionedTable(spark, table_path)

    def newest(rows: DataFrame) -> DataFrame:
        best = rows.groupBy("lien").agg(F.max_by(F.struct(*STAGED_FIELDS), F.col("seq")).alias("r"))
        return best.select("lien", *[F.col(f"r.{f}").alias(f) for f in STAGED_FIELDS])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = newest(batch.withColumn("prix_type", X.default_price_type("prix_type")))
        current = table.read()
        if current is not None:
            rows = newest(rows.unionByName(current.join(rows.select("lien"), "lien", "left_semi").select(*rows.columns)))
        table.upsert(rows, "lien")

    q1 = (good.writeStream.foreachBatch(upsert)
          .option("checkpointLocation", os.path.join(checkpoint, "staged")).trigger(availableNow=True).start())
    q2 = (stream.where(~_good(stream)).writeStream.format("parquet").option("path", quarantine_path)
          .option("checkpointLocation", os.path.join(checkpoint, "quarantine")).trigger(availableNow=True).start())
    return table, (q1, q2)


def city_day_rows(stream: DataFrame, max_late_days: int = 2) -> tuple[DataFrame, DataFrame]:
    """(on-time rows, late rows) with their event day and city key.

    The event time is the first 19 characters of ``scraped_at`` ('T' or space
    between date and time).  A row is late when its event day is more than
    ``max_late_days`` before the day it arrived (``snapshot_date``).
    """
    ev = X.parse_iso_ntz(F.substring("scraped_at", 1, 19))
    base = (stream.where(_good(stream))
            .withColumn("event_time", ev).where(F.col("event_time").isNotNull())
            .withColumn("day", F.to_date("event_time"))
            .withColumn("city_key", F.coalesce(F.lower(X.strip_ws("ville")), F.lit(""))))
    late = F.datediff(F.col("snapshot_date"), F.col("day")) > max_late_days
    return base.where(~late), base.where(late)


def start_city_counts(stream: DataFrame, sink: str, late_sink: str, checkpoint: str, max_late_days: int = 2):
    """Distinct (day, city, link) triples and the late rows, both as file sinks.

    The stream keeps no state: whether a row is late depends on the row alone, and
    the final distinct count removes repeated triples.  So runs may land in any order.
    """
    on_time, late = city_day_rows(stream, max_late_days)
    triples = on_time.select("day", "city_key", "lien")
    q1 = (triples.writeStream.format("parquet").option("path", sink)
          .option("checkpointLocation", os.path.join(checkpoint, "triples")).trigger(availableNow=True).start())
    q2 = (late.select("seq", "run_id", "snapshot_date", "day", "city_key", "lien").writeStream.format("parquet")
          .option("path", late_sink).option("checkpointLocation", os.path.join(checkpoint, "late"))
          .trigger(availableNow=True).start())
    return q1, q2


def city_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Final per (day, city) distinct listing counts from the triple sink.

    Repeated triples (a batch replayed across a restart) count once."""
    t = spark.read.parquet(sink)
    return t.groupBy("day", "city_key").agg(F.count_distinct("lien").alias("listings"))
