"""Hot keys: one link or one timestamp holding a third of all rows."""

import datetime as dt

from pyspark.sql import functions as F

from immolake.operators import analytics as A
from immolake.operators import staging

N = 30_000


def _rows(spark):
    # Made-up records for the test: every third row belongs to one sponsored link
    # and carries the same scrape time.
    df = spark.range(N).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") % 3 == 0, F.lit("https://www.annonces-immo.example/sponsored.htm"))
        .otherwise(F.concat(F.lit("https://www.annonces-immo.example/"), F.col("id").cast("string"), F.lit(".htm")))
        .alias("lien"),
        F.when(F.col("id") % 3 == 0, F.lit(dt.datetime(2026, 5, 2, 10, 0, 0)))
        .otherwise(F.lit(dt.datetime(2026, 5, 1)) + F.make_interval(secs=F.col("id").cast("int")))
        .cast("timestamp_ntz").alias("scraped_at"),
        F.lit("r1").alias("run_id"))
    for c in staging.RAW_TEXT_FIELDS:
        if c != "scraped_at":
            df = df.withColumn(c, F.col("seq").cast("string"))
    return df.withColumn("scraped_at", F.col("scraped_at").cast("string"))


def test_pick_per_link_with_a_hot_link(spark):
    picked = staging.pick_per_link(_rows(spark))
    assert picked.count() == N - N // 3 + 1
    hot = picked.where(F.col("lien").endswith("sponsored.htm")).collect()
    assert len(hot) == 1 and hot[0]["seq"] == 0
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "partial_min_by" in plan


def test_numbering_spreads_a_hot_timestamp(spark):
    # Links are unique in the clean table; a third of them share one scrape time.
    df = _rows(spark).select(F.concat(F.col("lien"), F.lit("#"), F.col("seq").cast("string")).alias("lien"),
                             F.col("scraped_at").cast("timestamp_ntz").alias("scraped_at"))
    order = [F.col("scraped_at").asc_nulls_last(), F.xxhash64("lien").asc(), F.col("lien").asc()]
    parts = df.repartitionByRange(8, *order).groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert max(r["count"] for r in parts) < N / 4
    numbered = A.global_numbering(df, order, partitions=8)
    nums = [r["listing_num"] for r in numbered.select("listing_num").collect()]
    assert sorted(nums) == list(range(1, N + 1))
    rows = numbered.orderBy("listing_num").select("scraped_at").collect()
    assert all(a["scraped_at"] <= b["scraped_at"] for a, b in zip(rows, rows[1:]))
