"""Dashboard aggregates, profiles and features over the clean listing table.

Global statistics (medians, min/max, quartiles) are one-row aggregates joined
back through :func:`attach_stats`, a broadcast equi-join on a constant key, so
plans stay lazy and nothing but the final answers reaches the driver.  Per-group
statistics are hash aggregates joined back on the group key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immolake.config import DEFAULT, MarketConfig
from immolake.functions import text as X
from immolake.operators.lookup import broadcast_if_small
from immolake.operators.ranks import as_row, column_values, ranked_percentiles

DOUBLE_COLS = ("prix", "surface_m2", "prix_par_m2")


def attach_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate ``stats`` to every row of ``df``."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(stats.withColumn("_one", F.lit(1))), "_one") \
        .drop("_one")


def no_nan(df: DataFrame, cols=DOUBLE_COLS) -> DataFrame:
    """NaN (written by an older loader) read as null."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: X.nan_to_null(c) for c in present})


def analysis_base(clean: DataFrame, need_price: bool = True, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Rows analyses start from: no artefact city (null kept), optionally a price."""
    df = no_nan(clean)
    keep = F.col("ville").isNull() | ~X.is_artefact_upper("ville", cfg)
    if need_price:
        keep = keep & F.col("prix").isNotNull()
    return df.where(keep)


def dashboard_rows(clean: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Priced rows of the dashboards; suspects and every price type included."""
    df = no_nan(clean)
    v = F.col("ville")
    return df.where(F.col("prix").isNotNull() & (v.isNull() | ~v.isin(*cfg.dashboard_artefact_cities)))


def round_even(c: Column, places: int = 0) -> Column:
    """Half-even rounding the way NumPy does it: ``rint(x * 10**p) / 10**p``."""
    if places == 0:
        return F.rint(c)
    f = 10.0 ** places
    return F.rint(c * f) / f


def percentiles(df: DataFrame, column: str, at, out: str, *keys: str, count: str | None = None) -> DataFrame:
    """Exact percentiles of the non-null values of ``column`` per ``keys``.

    Rows are counted per value first, so that a large group reaches its last task
    as one row per distinct value, not as a table of values from every map task.
    ``at`` is a share or a list of shares; ``count`` names a column for the values counted.
    """
    shares = F.array(*[F.lit(float(p)) for p in at]) if isinstance(at, (list, tuple)) else F.lit(float(at))
    counts = df.where(F.col(column).isNotNull()).groupBy(*keys, column).agg(F.count(F.lit(1)).alias("_times"))
    more = [F.sum("_times").alias(count)] if count else []
    return counts.groupBy(*keys).agg(F.percentile(column, shares, F.col("_times")).alias(out), *more)


def column_medians(df: DataFrame, columns, prefix: str = "") -> DataFrame:
    """One row with the median of each of ``columns``, which have few distinct values; see :func:`percentiles`."""
    medians = percentiles(column_values(df, columns), "value", 0.5, "_median", "column_name")
    return medians.agg(*[F.max(F.when(F.col("column_name") == c, F.col("_median"))).alias(f"{prefix}{c}") for c in columns])


# ---------------------------------------------------------------- dashboard


def kpi_summary(dash: DataFrame) -> DataFrame:
    flag = F.col("is_grande_ville")
    figures = dash.agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("ville").alias("cities"),
        round_even(F.avg("prix")).alias("avg_prix"),
        round_even(F.avg("surface_m2"), 1).alias("avg_surface"),
        round_even(F.avg("prix_par_m2"), 1).alias("avg_prix_m2"),
        round_even(F.try_divide(100.0 * F.count_if(flag), F.count(flag))).alias("pct_grande_ville"),
        round_even(F.try_divide(100.0 * F.count("surface_m2"), F.count(F.lit(1)))).alias("pct_surface"),
        F.min("prix").alias("prix_min"), F.max("prix").alias("prix_max"))
    median = percentiles(dash, "prix", 0.5, "_median").select(round_even(F.col("_median")).alias("median_prix"))
    return attach_stats(figures, median).select(
        "listings", "cities", "avg_prix", "median_prix", "avg_surface", "avg_prix_m2", "pct_grande_ville", "pct_surface",
        "prix_min", "prix_max")


def city_stats(dash: DataFrame) -> DataFrame:
    named = dash.where(F.col("ville").isNotNull())
    medians = percentiles(named, "prix", 0.5, "_median", "ville")
    return (named.groupBy("ville").agg(
        F.count(F.lit(1)).alias("listings"),
        round_even(F.avg("prix")).alias("mean_prix"),
        round_even(F.min("prix")).alias("min_prix"),
        round_even(F.max("prix")).alias("max_prix"),
        round_even(F.avg("surface_m2")).alias("mean_surface"),
        round_even(F.avg("prix_par_m2")).alias("mean_prix_m2"))
        .join(medians, "ville", "left")
        .select("ville", "listings", round_even(F.col("_median")).alias("median_prix"), "mean_prix", "min_prix",
                "max_prix", "mean_surface", "mean_prix_m2")
        .orderBy(F.desc("median_prix"), "ville"))


def median_m2_by_city(dash: DataFrame) -> DataFrame:
    rows = dash.where(F.col("ville").isNotNull() & F.col("prix_par_m2").isNotNull() & F.col("surface_m2").isNotNull())
    return (percentiles(rows, "prix_par_m2", 0.5, "median_prix_m2", "ville", count="n")
            .select("ville", "n", "median_prix_m2")
            .orderBy(F.desc("median_prix_m2"), "ville"))


def property_type(titre: Column | str, cfg: MarketConfig = DEFAULT) -> Column:
    """Ordered keyword rules on the lower-cased title."""
    t = F.lower(X.col_(titre))
    office = X.contains_any(t, cfg.office_words + ("immeuble",))
    return (F.when(t.isNull(), F.lit("Autre"))
            .when(office, F.lit("Bureau / Commercial"))
            .when(t.contains("villa") | t.contains("riad"), F.lit("Villa / Riad"))
            .when(t.contains("studio"), F.lit("Studio"))
            .when(t.contains("appart"), F.lit("Appartement"))
            .otherwise(F.lit("Autre")))


def property_type_stats(dash: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    typed = dash.select(property_type("titre", cfg).alias("property_type"), "prix", "surface_m2")
    medians = percentiles(typed, "prix", 0.5, "_median", "property_type").select(
        "property_type", round_even(F.col("_median")).alias("median_prix"))
    # at most five types
    per = typed.groupBy("property_type").agg(
        F.count(F.lit(1)).alias("listings"), round_even(F.avg("surface_m2")).alias("mean_surface")).join(
        F.broadcast(medians), "property_type", "left")
    # At most five rows here, so one window over the aggregate is cheap.
    total = F.sum("listings").over(Window.partitionBy(F.lit(1)))
    return (per.withColumn("share", 100.0 * F.col("listings") / total)
            .select("property_type", "listings", "share", "median_prix", "mean_surface")
            .orderBy(F.desc("listings"), "property_type"))


def band_by_city(dash: DataFrame) -> DataFrame:
    return (dash.where(F.col("ville").isNotNull() & F.col("categorie_prix").isNotNull())
            .groupBy("ville", "categorie_prix").agg(F.count(F.lit(1)).alias("n")))


def collection_rate(dash: DataFrame) -> DataFrame:
    agg = dash.agg(F.min("scraped_at").alias("first_scrape"), F.max("scraped_at").alias("last_scrape"),
                   F.count(F.lit(1)).alias("_rows"))
    # Zone-less difference: no daylight-saving hour is gained or lost.
    agg = agg.withColumn("minutes", F.timestamp_diff("MICROSECOND", "first_scrape", "last_scrape") / 60e6)
    return agg.where(F.col("first_scrape").isNotNull()).select(
        "first_scrape", "last_scrape", F.col("minutes").cast("double").alias("minutes"),
        F.when(F.col("minutes") != 0, F.col("_rows") / F.col("minutes")).alias("per_minute"))


def global_numbering(df: DataFrame, order: list[Column], out: str = "listing_num",
                     partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in a total order without a single-task sort.

    Range partitioning sorts across tasks; each row's number is its position in
    its partition plus the row count of all earlier partitions (a table of one
    row per partition).  The sorted, numbered-by-partition frame is
    checkpointed so that the counts and the positions come from the same
    partitioning even if a task is retried.  ``order`` must be a total order.
    """
    from immolake.session import shared_dir
    shared_dir(df.sparkSession)
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    s = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
         .withColumn("_pid", F.spark_partition_id())
         .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    s = s.checkpoint(eager=True)
    counts = s.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per partition: a window over it is tiny.
    offsets = counts.withColumn(
        "_off", F.sum("_cnt").over(Window.partitionBy(F.lit(1)).orderBy("_pid")
                                   .rowsBetween(Window.unboundedPreceding, -1)))
    return (s.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
            .withColumn(out, F.coalesce("_off", F.lit(0)) + F.col("_pos") + 1)
            .drop("_pid", "_pos", "_off"))


def cumulative_listings(dash: DataFrame) -> DataFrame:
    """Running listing number in scrape-time order, null times last; equal
    times are ordered by a hash of the link so that a hot instant still spreads
    over many tasks."""
    base = dash.select("lien", "scraped_at")
    order = [F.col("scraped_at").asc_nulls_last(), F.xxhash64("lien").asc(), F.col("lien").asc()]
    return global_numbering(base, order).select("lien", "scraped_at", "listing_num")


# ---------------------------------------------------------------- features


def numeric_features(df: DataFrame) -> DataFrame:
    """Numeric model features added to ``df``."""
    def log1p_(c):
        return F.when(F.col(c) > -1, F.log1p(c))
    return df.withColumns({
        "log_prix": log1p_("prix"),
        "log_surface": log1p_("surface_m2"),
        "total_rooms": (F.coalesce("nb_chambres", F.lit(0)) + F.coalesce("nb_salles_bain", F.lit(0))).cast("int"),
        "has_surface": F.when(F.col("surface_m2").isNotNull(), 1).otherwise(0),
        "prix_par_chambre": F.when(F.col("nb_chambres") > 0, F.col("prix") / F.col("nb_chambres")),
        "grande_ville": F.col("is_grande_ville").cast("int"),
    })


def title_flags(df: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Furnished and office flags from the lower-cased title."""
    t = F.lower(F.col("titre"))
    return df.withColumns({
        "is_meuble": F.when(t.contains(cfg.furnished_word), 1).otherwise(0),
        "is_bureau": F.when(X.contains_any(t, cfg.office_words), 1).otherwise(0),
    })


def ordinal_encode(df: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Price band 0..4 (Inconnu -1) and price type (journalier 0, mensuel 1, inconnu -1)."""
    band = None
    for i, lab in enumerate(cfg.band_order):
        band = F.when(F.col("categorie_prix") == lab, i) if band is None else band.when(F.col("categorie_prix") == lab, i)
    band = band.when(F.col("categorie_prix") == cfg.unknown_band, -1)
    pt = F.col("prix_type")
    ptype = F.when(pt == "journalier", 0).when(pt == "mensuel", 1).when(pt == "inconnu", -1)
    return df.withColumns({"categorie_prix_enc": band.cast("int"), "prix_type_enc": ptype.cast("int")})


def target_encode(df: DataFrame) -> DataFrame:
    """Median log price of the row's city (null city: null)."""
    med = percentiles(df.where(F.col("ville").isNotNull()), "log_prix", 0.5, "ville_target_enc", "ville")
    return df.join(broadcast_if_small(med), "ville", "left")


def model_frame(clean: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Analysis rows with every model feature (before the median fill)."""
    df = analysis_base(clean, True, cfg)
    df = target_encode(ordinal_encode(title_flags(numeric_features(df), cfg), cfg))
    return df.withColumn("is_grande_ville", F.col("grande_ville"))


def ml_dataset(clean: DataFrame, cfg: MarketConfig = DEFAULT, with_prix: bool = False) -> tuple[DataFrame, DataFrame]:
    """The twelve features as doubles with nulls filled by the feature
    median, the target, rows with remaining gaps dropped.

    Returns ``(rows, fill_report)``; the report has one row per feature with the
    number of nulls filled and the median used.
    """
    feats = list(cfg.model_features)
    df = model_frame(clean, cfg).select("lien", *[F.col(f).cast("double").alias(f) for f in feats],
                                        F.col("log_prix").cast("double"), "prix")
    meds = attach_stats(df.agg(*[F.count_if(F.col(f).isNull()).alias(f"_n_{f}") for f in feats]),
                        column_medians(df, feats, "_m_"))
    j = attach_stats(df, meds.select(*[f"_m_{f}" for f in feats]))
    filled = j.select("lien", *[F.coalesce(F.col(f), F.col(f"_m_{f}")).alias(f) for f in feats], "log_prix", "prix")
    rows = filled.dropna(subset=feats + ["log_prix"])
    if not with_prix:
        rows = rows.drop("prix")
    stack = ", ".join(f"'{f}', `_n_{f}`, `_m_{f}`" for f in feats)
    report = meds.selectExpr(f"stack({len(feats)}, {stack}) as (feature, nulls_filled, median_used)")
    return rows, report


# ---------------------------------------------------------------- profiles


def fill_rates(clean: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    df = no_nan(clean)
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = agg.selectExpr("_rows", f"stack({len(columns)}, {stack}) as (column_name, filled)")
    pct = F.floor(100.0 * F.col("filled") / F.col("_rows")).cast("int")
    return (long.where(F.col("_rows") > 0)
            .select("column_name", F.col("filled").cast("bigint").alias("filled"),
                    (F.col("_rows") - F.col("filled")).cast("bigint").alias("missing"), pct.alias("pct"))
            .withColumn("status", F.when(F.col("pct") >= 80, "ok").when(F.col("pct") >= 40, "warn").otherwise("bad")))


def surface_coverage(clean: DataFrame) -> DataFrame:
    df = no_nan(clean)
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), F.count("surface_m2").alias("s"), F.count("prix_par_m2").alias("p"))
    long = agg.selectExpr("_rows", "stack(2, 'surface_m2', s, 'prix_par_m2', p) as (metric, n)")
    pct = F.when(F.col("_rows") > 0, 100.0 * F.col("n") / F.col("_rows"))
    return long.select("metric", pct.alias("pct")).withColumn(
        "status", F.when(F.col("pct") >= 60, "ok").when(F.col("pct") >= 30, "warn").otherwise("bad"))


def missing(c: str, dtype: str) -> Column:
    if dtype in ("double", "float"):
        return F.col(c).isNull() | F.isnan(c)
    return F.col(c).isNull()


def null_profile(clean: DataFrame) -> DataFrame:
    types = dict(clean.dtypes)
    agg = clean.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(missing(c, types[c])).alias(c) for c in clean.columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in clean.columns)
    long = agg.selectExpr("_rows", f"stack({len(clean.columns)}, {stack}) as (column_name, n)")
    return (long.where(F.col("_rows") > 0)
            .select("column_name", (100.0 * F.col("n") / F.col("_rows")).alias("null_pct"))
            .orderBy(F.desc("null_pct"), "column_name"))


def missing_flags(clean: DataFrame) -> DataFrame:
    """Side output of the null profile: one boolean per column and row."""
    types = dict(clean.dtypes)
    key = [c for c in ("id", "lien") if c in clean.columns]
    return clean.select(*key, *[missing(c, types[c]).alias(f"{c}_missing") for c in clean.columns])


def describe_numeric(clean: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    df = no_nan(clean)
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__std"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    agg = attach_stats(df.agg(*aggs), as_row(ranked_percentiles(df, columns, (0.25, 0.5, 0.75)), columns))
    stack = ", ".join(
        f"'{c}', `{c}__n`, `{c}__mean`, `{c}__std`, `{c}__min`, `{c}__q`[0], `{c}__q`[1], `{c}__q`[2], `{c}__max`"
        for c in columns)
    return agg.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, n, mean, std, min, q25, q50, q75, max)")


def _adjusted_skew(x: Column) -> tuple[Column, Column]:
    n = F.count(x)
    sd = F.stddev_samp(x)
    g1 = F.skewness(x)
    skew = F.when((n >= 3) & (sd > 0), g1 * F.sqrt(n * (n - 1)) / (n - 2))
    return n, skew


def skewness(clean: DataFrame, columns: tuple[str, ...] = DOUBLE_COLS) -> DataFrame:
    df = no_nan(clean)
    aggs = []
    for c in columns:
        n, s = _adjusted_skew(F.col(c))
        _, sl = _adjusted_skew(F.when(F.col(c) > -1, F.log1p(c)))
        aggs += [n.alias(f"{c}__n"), s.alias(f"{c}__s"), sl.alias(f"{c}__l")]
    stack = ", ".join(f"'{c}', `{c}__n`, `{c}__s`, `{c}__l`" for c in columns)
    return df.agg(*aggs).selectExpr(f"stack({len(columns)}, {stack}) as (column_name, n, skew, skew_log)")


def value_counts(clean: DataFrame, top_districts: int = 10) -> DataFrame:
    """Frequencies of city, region, band and price type, ranked, plus the most
    common districts.

    The four small dimensions (their distinct values are bounded by geography
    and the band and type lists) are ranked with a window per dimension over
    the counts.  Districts are not bounded, so they go through a distributed
    top-k (per-partition top rows, then a small merge) instead.
    """
    dims = ("ville", "region_label", "categorie_prix", "prix_type")
    stack = ", ".join(f"'{d}', `{d}`" for d in dims)
    long = clean.selectExpr(f"stack({len(dims)}, {stack}) as (dimension, value)").where(F.col("value").isNotNull())
    counts = long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.withColumn("rank", F.row_number().over(
        Window.partitionBy("dimension").orderBy(F.desc("n"), F.asc("value"))).cast("int"))
    districts = (clean.where(F.col("quartier").isNotNull() & (F.col("quartier") != ""))
                 .groupBy(F.col("quartier").alias("value")).agg(F.count(F.lit(1)).alias("n"))
                 .orderBy(F.desc("n"), F.asc("value")).limit(top_districts))
    # At most ``top_districts`` rows remain: numbering them is cheap.
    top = districts.select(F.lit("quartier").alias("dimension"), "value", "n", F.row_number().over(
        Window.partitionBy(F.lit(1)).orderBy(F.desc("n"), F.asc("value"))).cast("int").alias("rank"))
    return ranked.unionByName(top)


def top_prices(clean: DataFrame, k: int = 5) -> DataFrame:
    df = no_nan(clean).where(F.col("prix").isNotNull())
    top = df.orderBy(F.desc("prix"), F.asc("lien")).limit(k)
    # ``k`` rows only: numbering them with one window is cheap.
    return top.select(F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(F.desc("prix"), F.asc("lien")))
                      .cast("int").alias("rank"), "lien", "titre", "ville", "prix", "prix_type", "surface_m2")


def _bin(x: Column, lo: Column, width: Column, bins: int) -> Column:
    """Equal-width bin 1..bins of ``x``; edges are ``lo + (i-1) * width`` and the
    maximum falls in the last bin (NumPy's rule, edge corrections included)."""
    raw = F.floor((x - lo) / width) + 1
    b = F.least(F.greatest(raw, F.lit(1)), F.lit(bins))
    b = F.when(x < lo + (b - 1) * width, b - 1).when((x >= lo + b * width) & (b < bins), b + 1).otherwise(b)
    b = F.least(F.greatest(b, F.lit(1)), F.lit(bins))
    return F.when(width > 0, b).otherwise(F.lit(1)).cast("int")


def histogram(clean: DataFrame, column: str = "prix", bins: int = 20) -> DataFrame:
    spark = clean.sparkSession
    df = no_nan(clean, (column,)).select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    stats = df.agg(F.min("x").alias("_lo"), F.max("x").alias("_hi"))
    stats = stats.withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    binned = attach_stats(df, stats).select(_bin(F.col("x"), F.col("_lo"), F.col("_w"), bins).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = attach_stats(spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")),
                        stats.where(F.col("_lo").isNotNull()))
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lo"),
                    (F.col("_lo") + F.col("bin") * F.col("_w")).alias("hi"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def box_stats(clean: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    df = no_nan(clean).where(F.col("prix").isNotNull() & (F.col("ville").isNull() | ~X.is_artefact_upper("ville", cfg)))
    # few prices differ, so both steps read one small table of counts
    counts = df.groupBy("ville", "prix").agg(F.count(F.lit(1)).alias("times"))
    q = counts.groupBy("ville").agg(F.percentile("prix", F.array(*map(F.lit, (0.25, 0.5, 0.75))), F.col("times")).alias("_q"))
    q = q.select(F.col("ville").alias("_v"), F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3"))
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    low, high = F.col("prix") >= F.col("q1") - reach, F.col("prix") <= F.col("q3") + reach
    # what lies beyond the whiskers lies beyond these fences too
    return (counts.join(q, counts["ville"].eqNullSafe(q["_v"])).groupBy("ville", "q1", "median", "q3").agg(
        F.sum("times").alias("n"), F.min(F.when(low, F.col("prix"))).alias("whisker_lo"),
        F.max(F.when(high, F.col("prix"))).alias("whisker_hi"), F.sum(F.when(~(low & high), F.col("times")).otherwise(0)).alias("outliers"))
        .select("ville", "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "outliers")
        .orderBy(F.desc("median"), F.asc_nulls_first("ville")))


def density_grid(clean: DataFrame, size: int = 40) -> DataFrame:
    df = no_nan(clean).where((F.col("surface_m2") > 0) & (F.col("prix") > 0)).select("surface_m2", "prix")
    stats = df.agg(F.min("surface_m2").alias("_sl"), ((F.max("surface_m2") - F.min("surface_m2")) / size).alias("_sw"),
                   F.min("prix").alias("_pl"), ((F.max("prix") - F.min("prix")) / size).alias("_pw"))
    j = attach_stats(df, stats)
    cells = j.select(_bin(F.col("surface_m2"), F.col("_sl"), F.col("_sw"), size).alias("sx"),
                     _bin(F.col("prix"), F.col("_pl"), F.col("_pw"), size).alias("py"))
    return cells.groupBy("sx", "py").agg(F.count(F.lit(1)).alias("n"))


def pair_correlations(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Pearson correlation of each (a, b) pair on its pairwise-complete rows.

    Every row is expanded into one (a, b, x, y) record per pair and grouped by
    pair, so each task combines its rows map-side into one small buffer per
    pair.  Null when fewer than two complete rows or either side is constant.
    """
    spark = df.sparkSession
    arr = F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(a).cast("double").alias("x"),
                             F.col(b).cast("double").alias("y")) for a, b in pairs])
    long = df.select(F.inline(arr)).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    g = long.groupBy("col_a", "col_b").agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp("x").alias("_sx"), F.stddev_samp("y").alias("_sy"),
        F.covar_samp("x", "y").alias("_c"))
    defined = (F.col("_n") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    value = F.when(defined & (F.col("col_a") == F.col("col_b")), F.lit(1.0)).when(
        defined, F.try_divide(F.col("_c"), F.col("_sx") * F.col("_sy")))
    grid = spark.createDataFrame(pairs, "col_a string, col_b string")
    return grid.join(g, ["col_a", "col_b"], "left").select("col_a", "col_b", value.alias("corr"))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """All ordered pairs of ``columns``; each unordered pair is computed once."""
    half = pair_correlations(df, [(a, b) for i, a in enumerate(columns) for b in columns[i:]])
    ways = F.array_distinct(F.array(F.struct("col_a", "col_b"), F.struct(F.col("col_b").alias("col_a"),
                                                                         F.col("col_a").alias("col_b"))))
    return half.select(F.explode(ways).alias("p"), "corr").select("p.col_a", "p.col_b", "corr")


def target_correlation(df: DataFrame, features: list[str], target: str = "log_prix") -> DataFrame:
    long = pair_correlations(df, [(f, target) for f in features]).select(F.col("col_a").alias("feature"), "corr")
    # One row per feature: a window over the small result.
    return long.withColumn("rank", F.row_number().over(
        Window.partitionBy(F.lit(1)).orderBy(F.abs("corr").desc_nulls_last(), "feature")).cast("int"))


def find_duplicates(clean: DataFrame) -> DataFrame:
    """Rows sharing a link, or a (city, price, surface) triple with nulls equal.
    Group sizes are hash aggregates joined back, never a window per key."""
    df = no_nan(clean)
    out = []
    for rule, keys in (("lien", ["lien"]), ("ville_prix_surface", ["ville", "prix", "surface_m2"])):
        groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_rows")).where(F.col("group_rows") >= 2)
        g = groups.select(*[F.col(k).alias(f"_g_{k}") for k in keys], "group_rows")
        cond = None
        for k in keys:
            e = df[k].eqNullSafe(g[f"_g_{k}"])
            cond = e if cond is None else cond & e
        out.append(df.join(g, cond).select(F.lit(rule).alias("rule"), "id", "group_rows",
                                           (F.col("group_rows") - 1).alias("surplus")))
    return out[0].unionByName(out[1])


def business_rule_exprs(cfg: MarketConfig = DEFAULT) -> list[tuple[str, Column]]:
    """The eleven rules, each as a 'row violates' predicate (null operands do not violate).

    A surface of 0 violates ``surface_positive``; it has no price per m² to be inconsistent with."""
    p, s, t = F.col("prix"), F.col("surface_m2"), F.col("prix_type")
    ch, sb, lien, v = F.col("nb_chambres"), F.col("nb_salles_bain"), F.col("lien"), F.col("ville")

    def nz(e):
        return F.coalesce(e, F.lit(False))

    return [
        ("prix_positive", nz(p <= 0)),
        ("prix_mensuel_max", nz((t == "mensuel") & (p > 500000))),
        ("surface_positive", nz(s <= 0)),
        ("surface_max", nz(s > 5000)),
        ("nb_chambres_range", nz(~ch.between(1, 20))),
        ("nb_salles_bain_range", nz(~sb.between(1, 10))),
        ("prix_type_valid", t.isNull() | ~t.isin(*cfg.basic_price_types)),
        ("categorie_valid", nz(~F.col("categorie_prix").isin(*cfg.band_order, cfg.unknown_band))),
        ("lien_prefix", lien.isNull() | ~lien.startswith(cfg.site_prefix)),
        ("ville_present", X.is_blank(v)),
        ("prix_par_m2_consistent", nz(F.abs(F.try_divide(p, s) - F.col("prix_par_m2")) > 1)),
    ]


def business_rules(clean: DataFrame, cfg: MarketConfig = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Violations per rule, and the offending rows (one row per row and rule)."""
    df = no_nan(clean)
    rules = business_rule_exprs(cfg)
    agg = df.agg(*[F.count_if(e).alias(n) for n, e in rules])
    stack = ", ".join(f"'{n}', `{n}`" for n, _ in rules)
    counts = agg.selectExpr(f"stack({len(rules)}, {stack}) as (rule, violations)")
    failed = F.filter(F.array(*[F.when(e, F.lit(n)) for n, e in rules]), lambda x: x.isNotNull())
    rows = df.withColumn("_failed", failed).where(F.size("_failed") > 0) \
        .select(F.explode("_failed").alias("rule"), *df.columns)
    return counts, rows


def consistency_exprs(as_of: str, cfg: MarketConfig = DEFAULT) -> list[tuple[str, Column]]:
    v, r, g = F.col("ville"), F.col("region_label"), F.col("is_grande_ville")
    region_bad = None
    for city, label in cfg.main_city_regions:
        e = (v == city) & (r.isNull() | (r != label))
        region_bad = e if region_bad is None else region_bad | e
    major = v.isin(*cfg.major_cities)
    flag_bad = (major & (g == F.lit(False))) | (v.isNotNull() & ~major & (g == F.lit(True)))
    future = F.col("scraped_at") > F.lit(as_of).cast("timestamp_ntz")
    return [("region", F.coalesce(region_bad, F.lit(False))), ("major_flag", F.coalesce(flag_bad, F.lit(False))),
            ("future", F.coalesce(future, F.lit(False)))]


def consistency_checks(clean: DataFrame, as_of: str = "2026-07-01 00:00:00", cfg: MarketConfig = DEFAULT) -> DataFrame:
    checks = consistency_exprs(as_of, cfg)
    agg = clean.agg(*[F.count_if(e).alias(n) for n, e in checks])
    stack = ", ".join(f"'{n}', `{n}`" for n, _ in checks)
    return agg.selectExpr(f"stack({len(checks)}, {stack}) as (check, errors)")


def iqr_outliers(clean: DataFrame, columns: tuple[str, ...] = DOUBLE_COLS) -> tuple[DataFrame, DataFrame]:
    """Fences and outlier counts per column, and the outlier rows."""
    df = no_nan(clean)
    qs = attach_stats(df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(f"{c}__n") for c in columns]),
                      as_row(ranked_percentiles(df, columns, (0.25, 0.75)), columns))
    fences = {}
    for c in columns:
        q1, q3 = F.col(f"{c}__q")[0], F.col(f"{c}__q")[1]
        fences[f"{c}__lo"] = q1 - 1.5 * (q3 - q1)
        fences[f"{c}__hi"] = q3 + 1.5 * (q3 - q1)
    qs = qs.withColumns(fences)
    j = attach_stats(df, qs)
    out_expr = {c: (F.col(c) < F.col(f"{c}__lo")) | (F.col(c) > F.col(f"{c}__hi")) for c in columns}
    counts = j.agg(*[F.count_if(out_expr[c]).alias(f"{c}__out") for c in columns])
    stats = attach_stats(qs, counts)
    stack = ", ".join(
        f"'{c}', `{c}__n`, `{c}__q`[0], `{c}__q`[1], `{c}__lo`, `{c}__hi`, `{c}__out`, _rows" for c in columns)
    long = stats.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, n, q1, q3, lo, hi, outliers, rows)")
    report = long.where(F.col("n") >= 4).select(
        "column_name", "q1", "q3", "lo", "hi", F.col("outliers").cast("bigint"),
        (100.0 * F.col("outliers") / F.col("rows")).alias("pct"))
    rows = j.select(F.explode(F.filter(F.array(*[F.when(out_expr[c], F.lit(c)) for c in columns]),
                                       lambda x: x.isNotNull())).alias("column_name"), *df.columns)
    return report, rows
