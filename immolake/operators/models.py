"""Price models on the model-ready rows.

Folds come from a hash of the listing link and a seed, so a link's fold never
depends on the other rows, the partitioning or the run.  Only fitted model
statistics (coefficients, importances, fold scores) reach the driver.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.config import DEFAULT
from immolake.operators.analytics import attach_stats, percentiles
from immolake.operators.trees import TreeModel, boosted, forest

TARGET = "log_prix"


def hash_bucket(key: str, seed: int, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(buckets))


def split_folds(rows: DataFrame, seed: int = DEFAULT.seed, test_pct: int = 20) -> DataFrame:
    """Fold ``test`` for about ``test_pct``% of links, else ``train``."""
    return rows.withColumn("fold", F.when(hash_bucket("lien", seed, 10_000) < test_pct * 100, "test")
                           .otherwise("train"))


def standard_scale(rows: DataFrame, features: list[str]) -> DataFrame:
    """Long form (lien, feature, fold, x, z); z uses the train rows' mean
    and population deviation (a zero deviation counts as 1)."""
    stack = ", ".join(f"'{f}', CAST(`{f}` AS DOUBLE)" for f in features)
    long = rows.selectExpr("lien", "fold", f"stack({len(features)}, {stack}) as (feature, x)")
    stats = (long.where(F.col("fold") == "train").groupBy("feature")
             .agg(F.avg("x").alias("_m"), F.stddev_pop("x").alias("_d")))
    d = F.when((F.col("_d") == 0) | F.col("_d").isNull(), F.lit(1.0)).otherwise(F.col("_d"))
    return (long.join(F.broadcast(stats), "feature", "left")
            .select("lien", "feature", "fold", "x", ((F.col("x") - F.col("_m")) / d).alias("z")))


def assemble(rows: DataFrame, features: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(rows)


def median_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    """Every prediction is the training median of the target."""
    med = percentiles(train, TARGET, 0.5, "prediction", count="_n")
    if not med.collect()[0]["_n"]:
        raise ValueError("baseline model: no training rows")
    return attach_stats(test, med.select("prediction"))


def ridge(train: DataFrame, features: list[str], alpha: float = 1.0):
    """Minimises ``sum (y - b - x.w)^2 + alpha * |w|^2`` on unscaled features.

    MLlib minimises ``1/(2n) sum (...)^2 + regParam/2 |w|^2`` with the label
    scaled by its deviation, so ``regParam = alpha * sd(y) / n`` gives the
    same minimiser.
    """
    st = train.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(TARGET).alias("sd")).collect()[0]
    n, sd = int(st["n"]), float(st["sd"] or 0.0)
    reg = alpha * (sd if sd > 0 else 1.0) / max(n, 1)
    lr = LinearRegression(featuresCol="features", labelCol=TARGET, regParam=reg, elasticNetParam=0.0,
                          standardization=False, solver="normal", fitIntercept=True)
    return lr.fit(assemble(train, features))


def random_forest(train: DataFrame, features: list[str], trees: int = 100, seed: int = DEFAULT.seed,
                  max_depth: int = 12) -> TreeModel:
    """Bootstrap forest, every feature considered at each split."""
    return forest(assemble(train, features), features, TARGET, trees, max_depth, seed)


class MeanOffsetModel:
    """A boosted model fitted to the target minus the training mean."""

    def __init__(self, model: TreeModel, mean: float):
        self.model, self.mean = model, mean

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(df).withColumn("prediction", F.col("prediction") + F.lit(self.mean))


def gradient_boosting(train: DataFrame, features: list[str], stages: int = 100, depth: int = 3,
                      rate: float = 0.1) -> MeanOffsetModel:
    """Squared-error boosting from the training mean, every stage with the weight ``rate``."""
    return MeanOffsetModel(*boosted(assemble(train, features), features, TARGET, stages, depth, rate))


def predict(model, test: DataFrame, features: list[str]) -> DataFrame:
    return model.transform(assemble(test, features)).select("lien", F.col(TARGET).alias("actual"), "prediction")


def scores(pred: DataFrame) -> tuple[float | None, float | None]:
    """R-squared and mean absolute error of ``(actual, prediction)`` rows."""
    r = pred.agg(F.sum((F.col("actual") - F.col("prediction")) ** 2).alias("sse"),
                 F.var_pop("actual").alias("v"), F.count(F.lit(1)).alias("n"),
                 F.avg(F.abs(F.col("actual") - F.col("prediction"))).alias("mae")).collect()[0]
    if not r["n"]:
        return None, None
    sst = (r["v"] or 0.0) * r["n"]
    r2 = 1 - r["sse"] / sst if sst > 0 else None
    return r2, r["mae"]


def cross_validate(rows: DataFrame, features: list[str], k: int = 5, seed: int = DEFAULT.seed,
                   trees: int = 100, stages: int = 100, parallel: int = 5) -> list[tuple]:
    """Per model, the mean fold R-squared (3 places) and MAE (4 places).

    Folds are a hash of the link (seed + 1), independent of the train/test
    split.  The twenty fits are independent Spark jobs, submitted from
    ``parallel`` driver threads so small folds keep every executor busy.
    """
    from concurrent.futures import ThreadPoolExecutor

    df = rows.withColumn("_fold", hash_bucket("lien", seed + 1, k)).persist()
    fits = {
        "baseline_median": lambda tr, te: median_baseline(tr, te).select(
            "lien", F.col(TARGET).alias("actual"), "prediction"),
        "ridge": lambda tr, te: predict(ridge(tr, features), te, features),
        "random_forest": lambda tr, te: predict(random_forest(tr, features, trees, seed), te, features),
        "gradient_boosting": lambda tr, te: predict(gradient_boosting(tr, features, stages), te, features),
    }

    def one(task):
        name, f = task
        tr, te = df.where(F.col("_fold") != f), df.where(F.col("_fold") == f)
        return name, scores(fits[name](tr, te))

    tasks = [(name, f) for name in fits for f in range(k)]
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        results = list(pool.map(one, tasks))
    out = []
    for name in fits:
        r2s = [r[0] for n, r in results if n == name and r[0] is not None]
        maes = [r[1] for n, r in results if n == name and r[1] is not None]
        r2 = round(sum(r2s) / len(r2s), 3) if r2s else None
        mae = round(sum(maes) / len(maes), 4) if maes else None
        out.append((name, r2, mae))
    df.unpersist()
    return out
