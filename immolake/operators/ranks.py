"""Exact percentiles of columns in which nearly every value differs.

Values are sorted across tasks by ranges.  The number of values in each range
tells which ranges hold the wanted ranks, and only those are numbered, so no task
sees more than its range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immolake.session import fresh_dir


def column_values(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """(column_name, value) for each non-null value of ``columns``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull())


def ranked_percentiles(df: DataFrame, columns: tuple[str, ...] | list[str], shares: tuple[float, ...],
                       ranges: int | None = None) -> DataFrame:
    """(column_name, n, at): the number of values of each column and its percentiles, one for each of ``shares``.

    Linear interpolation between order statistics; null values don't count, and a
    column without values gives no row.
    """
    spark = df.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    counts = column_values(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("times"))
    # stored, so that the totals and the values come from the same ranges
    stored = fresh_dir(spark, "ranges")
    sorted_ = counts.repartitionByRange(ranges, "column_name", "value").withColumn("range", F.spark_partition_id())
    sorted_.write.parquet(stored)
    dealt = spark.read.schema(sorted_.schema).parquet(stored)
    column = Window.partitionBy("column_name")
    # one row for each range and column from here on
    totals = dealt.groupBy("column_name", "range").agg(F.sum("times").alias("inside"))
    placed = totals.select("column_name", "range", "inside", F.sum("inside").over(column).alias("n"),
                           (F.sum("inside").over(column.orderBy("range")) - F.col("inside")).alias("before"))
    wanted = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), (F.lit(s) * (F.col("n") - 1)).alias("position"))
                                 for i, s in enumerate(shares)]))
    ranks = (placed.select("*", wanted.alias("w")).select("column_name", "range", "inside", "before", "n", "w.*")
             .select("*", F.explode(F.array_distinct(F.array(F.floor("position"), F.ceil("position")))).alias("rank"))
             .where((F.col("rank") >= F.col("before")) & (F.col("rank") < F.col("before") + F.col("inside"))))
    ranks = F.broadcast(ranks.drop("inside"))
    hit = dealt.join(F.broadcast(ranks.select("column_name", "range").distinct()), ["column_name", "range"])
    up_to = F.sum("times").over(Window.partitionBy("column_name", "range").orderBy("value"))
    found = (hit.withColumn("up_to", up_to).join(ranks, ["column_name", "range"])
             .where((F.col("rank") - F.col("before") < F.col("up_to"))
                    & (F.col("rank") - F.col("before") >= F.col("up_to") - F.col("times"))))
    low, high, position = F.min("value"), F.max("value"), F.first("position")
    between = F.when(low == high, low).otherwise((F.ceil(position) - position) * low + (position - F.floor(position)) * high)
    each = found.groupBy("column_name", "i").agg(between.alias("value"), F.first("n").alias("n"))
    return each.groupBy("column_name").agg(
        F.first("n").alias("n"), F.transform(F.array_sort(F.collect_list(F.struct("i", "value"))), lambda v: v["value"]).alias("at"))


def as_row(percentiles: DataFrame, columns: tuple[str, ...] | list[str], suffix: str = "__q") -> DataFrame:
    """The percentiles as one row with a column for each of ``columns``; null where there are none."""
    return percentiles.agg(*[F.max(F.when(F.col("column_name") == c, F.col("at"))).alias(f"{c}{suffix}") for c in columns])


def box_numbers(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """(column_name, n, q1, median, q3, whisker_lo, whisker_hi, outliers) for each column with values.

    Whiskers reach the last values within one and a half interquartile ranges of the
    box.  What lies beyond them lies beyond those fences too, so one pass counts it.
    """
    at = F.broadcast(ranked_percentiles(df, columns, (0.25, 0.5, 0.75)).select(
        "column_name", *[F.get("at", i).alias(q) for i, q in enumerate(("q1", "median", "q3"))]))
    value, reach = F.col("value"), 1.5 * (F.col("q3") - F.col("q1"))
    low, high = value >= F.col("q1") - reach, value <= F.col("q3") + reach
    return column_values(df, columns).join(at, "column_name").groupBy("column_name", "q1", "median", "q3").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.when(low, value)).alias("whisker_lo"), F.max(F.when(high, value)).alias("whisker_hi"),
        F.count_if(~(low & high)).alias("outliers")).select(
        "column_name", "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "outliers")
