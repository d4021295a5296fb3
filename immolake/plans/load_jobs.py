"""Batch loads: raw run -> staging -> clean table -> star schema and feature store.

Every layer is a :class:`~immolake.sources.snapshots.VersionedTable` below one
warehouse folder, so a failed gate or a stopped job never leaves a half-written
table: readers see the previous complete version.  Gates run before the writes
they protect.  A job without an explicit ``warehouse`` gets a fresh one below
the cluster's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.config import CLEAN_COLUMNS, DEFAULT, MarketConfig
from immolake.operators import analytics as A
from immolake.operators import cleaning, runs, staging, suites
from immolake.operators import warehouse as W
from immolake.operators.quality import GateError, evaluate, evaluate_by, gate, refused_groups, report
from immolake.session import fresh_dir, shared_dir
from immolake.operators.lookup import known_subset
from immolake.sources.snapshots import VersionedTable, attempt_folder, read_text, write_snapshot, write_text
from immolake.sources.tables import raw_ads, read_bronze_snapshot, table


# A load of many runs together takes about as long as this many loads of one run.
FEW_RUNS = 3


class Warehouse:
    """Folder layout of one listing warehouse."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.staging = VersionedTable(spark, os.path.join(path, "staging"), ("run_id",))
        self.quarantine = VersionedTable(spark, os.path.join(path, "quarantine"), ("run_id",))
        self.clean = VersionedTable(spark, os.path.join(path, "clean"))
        self.dim_location = VersionedTable(spark, os.path.join(path, "star", "dim_localisation"))
        self.dim_characteristics = VersionedTable(spark, os.path.join(path, "star", "dim_caracteristiques"))
        self.dim_date = VersionedTable(spark, os.path.join(path, "star", "dim_temps"))
        self.fact = VersionedTable(spark, os.path.join(path, "star", "fact_annonce"))
        self.features = VersionedTable(spark, os.path.join(path, "feature_store"))
        self.snapshots = os.path.join(path, "snapshots")

    def save_report(self, rows: list[tuple], suite: str, run_id: str) -> str:
        """Keep a rule report (one row per rule) beside the data it gated."""
        return self.save_reports(report(self.spark, rows).coalesce(1), suite, run_id)

    def save_reports(self, checked: DataFrame, suite: str, name: str) -> str:
        folder = attempt_folder(os.path.join(self.path, "reports", suite), None, name)
        checked.write.mode("errorifexists").parquet(folder)
        return folder

    def clean_state(self, base: DataFrame | None = None) -> DataFrame | None:
        """Current clean table: the newest version, else ``base``."""
        cur = self.clean.read()
        return cur if cur is not None else base


def _warehouse(spark: SparkSession, warehouse: str | None, name: str) -> Warehouse:
    return Warehouse(spark, warehouse or fresh_dir(spark, name))


def _now_text() -> str:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).strftime("%Y-%m-%d %H:%M:%S")


# ---------------------------------------------------------------- staging


def raw_run(spark: SparkSession, root: str, run_id: str | None = None) -> tuple[str, DataFrame]:
    raw = raw_ads(spark, root)
    rid = run_id or staging.newest_run(raw)
    return rid, staging.run_rows(raw, rid)


def validate_raw_batch(spark: SparkSession, root: str, run_id: str | None = None,
                       incremental: bool = False, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Bronze rule report of one raw run (default: the newest): four hard and
    eight soft rules, then the totals of valid and failed records."""
    rid, run = raw_run(spark, root, run_id)
    rows = evaluate(run, "bronze", staging.bronze_rules(run, cfg, incremental=incremental))
    tot = run.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("error").isNotNull()).alias("e")).collect()[0]
    n, e = int(tot["n"]), int(tot["e"])
    rows += [("bronze", "total_records", "info", n, 0, float(n), None, True),
             ("bronze", "valid_records", "info", n, 0, float(n - e), None, True),
             ("bronze", "error_records", "info", n, e, float(e), None, True)]
    return report(spark, rows).withColumn("run_id", F.lit(rid))


def expect_raw(spark: SparkSession, root: str, run_id: str | None = None, max_rows: int = 10_000,
               cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Warning-only expectation suite on a raw run; never stops a load."""
    rid, run = raw_run(spark, root, run_id)
    return report(spark, evaluate(run, "expect_raw", suites.bronze_expectations(run, cfg, max_rows))) \
        .withColumn("run_id", F.lit(rid))


def stage_run(spark: SparkSession, root: str, wh: Warehouse, run_id: str | None = None,
              load_time: str | None = None, cfg: MarketConfig = DEFAULT) -> tuple[str, DataFrame, DataFrame]:
    """:func:`stage_records` for one run of the raw table, by default the newest."""
    rid, run = raw_run(spark, root, run_id)
    return stage_records(spark, wh, rid, run, load_time, cfg)


def stage_records(spark: SparkSession, wh: Warehouse, rid: str, run: DataFrame, load_time: str | None = None,
                  cfg: MarketConfig = DEFAULT) -> tuple[str, DataFrame, DataFrame]:
    """Bronze gate, quarantine, first record per link, upsert into staging.

    Returns ``(run_id, staged rows of the run, rule report)``.  Nothing is
    written when a hard rule fails.
    """
    # The run feeds the rule suites, the quarantine and the staging pick: scan and
    # de-duplicate it once (recomputed from the scan if an executor is lost).
    run = run.persist()
    try:
        rows = evaluate(run, "bronze", staging.bronze_rules(run, cfg, incremental=False))
        gate(rows)
        wh.save_report(rows, "bronze", rid)
        wh.save_report(evaluate(run, "expect_raw", suites.bronze_expectations(run, cfg)), "expect_raw", rid)
        load_time = load_time or _now_text()
        staged = staging.stage_rows(run, load_time, cfg)
        wh.quarantine.write(_quarantine_state(wh, run, rid))
        wh.staging.upsert(staged, "lien")
    finally:
        run.unpersist()
    out = wh.staging.read().where(F.col("run_id") == rid)
    return rid, out.select(*staged.columns), report(spark, rows)


def _quarantine_state(wh: Warehouse, run: DataFrame, rid: str) -> DataFrame:
    q = staging.quarantine(run)
    cur = wh.quarantine.read()
    if cur is None:
        return q
    return cur.where(F.col("run_id") != rid).unionByName(q)


def stage_raw_batch(spark: SparkSession, root: str, run_id: str | None = None, warehouse: str | None = None,
                    load_time: str | None = None) -> DataFrame:
    """Validate one raw run, drop failed and repeated records, and upsert the
    rest into staging keyed by listing link; returns the run's staged rows."""
    wh = _warehouse(spark, warehouse, "stage")
    _, out, _ = stage_run(spark, root, wh, run_id, load_time)
    return out


def validate_staging(spark: SparkSession, root: str, run_id: str | None = None,
                     cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Pre-clean rule report on one staged run: rule, severity, failed, passed."""
    from immolake.plans.raw_jobs import staged_run
    staged = staged_run(spark, root, run_id, cfg=cfg)
    rows = evaluate(staged, "pre_clean", staging.pre_clean_rules(cfg, set(staged.columns)))
    return report(spark, rows).select("rule", "severity", F.col("n_failed").alias("failed"), "passed")


# ---------------------------------------------------------------- cleaning


def _assign_ids(batch: DataFrame, state: DataFrame | None) -> DataFrame:
    """Known links keep their id; new links get a stable id from the link."""
    new_id = F.xxhash64("lien").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    if state is None:
        return batch.withColumn("id", new_id)
    known = known_subset(state.select("lien", F.col("id").alias("_old_id")), batch, "lien")
    return batch.join(known, "lien", "left").withColumn("id", F.coalesce("_old_id", new_id)).drop("_old_id")


def clean_run(spark: SparkSession, root: str, wh: Warehouse, run_id: str | None = None,
              as_of: str | None = None, base_clean: DataFrame | None = None,
              cfg: MarketConfig = DEFAULT, write: bool = True,
              records: DataFrame | None = None) -> tuple[DataFrame, list, str | None]:
    """Stage then clean one run; gate, snapshot and upsert into the clean table.

    The run is ``run_id`` of the raw table, or ``records``, the bronze records of
    that run from elsewhere.  Listings that come out as they are stored stay untouched
    in that case.  Returns the cleaned batch (the 17 clean columns), the rule reports
    and the silver snapshot folder.
    """
    as_of = as_of or _now_text()
    if records is None:
        rid, staged, _ = stage_run(spark, root, wh, run_id, as_of, cfg)
    else:
        rid, staged, _ = stage_records(spark, wh, run_id, records, as_of, cfg)
    pre = evaluate(staged, "pre_clean", staging.pre_clean_rules(cfg, set(staged.columns)))
    gate(pre)
    n_staging = staged.count()
    cleaned = cleaning.clean_listings(staged, table(spark, root, "city_aliases"),
                                      table(spark, root, "city_regions"), as_of, cfg)
    state = wh.clean_state(base_clean)
    batch = _assign_ids(cleaned, state).withColumn("loaded_at", F.lit(as_of).cast("timestamp_ntz"))
    # Cut the long cleaning lineage once: the gate, the reports and the writes
    # below then plan and read a short plan (checkpoint files in the shared folder).
    shared_dir(spark)
    batch = batch.select(*[F.col(n).cast(t).alias(n) for n, t in CLEAN_COLUMNS]).checkpoint(eager=True)
    post = evaluate(batch, "post_clean", suites.post_clean_rules(batch, n_staging, as_of, cfg))
    gate(post)
    folder = None
    if write:
        wh.save_report(pre + post, "clean", rid)
        wh.save_report(evaluate(batch, "expect_clean", suites.silver_expectations(batch, cfg)), "expect_clean", rid)
        day = dt.date.fromisoformat(as_of[:10])
        folder = attempt_folder(os.path.join(wh.snapshots, "silver"), day, rid)
        write_snapshot(batch, folder, "clean")
        changed = batch if records is None or state is None else changed_listings(batch, state)
        if state is None:
            wh.clean.write(batch)
        elif records is None or not changed.isEmpty():
            wh.clean.write(W.current_schema(state).join(changed.select("lien"), "lien", "left_anti").unionByName(changed))
        # The written snapshot is the batch from now on.
        batch = spark.read.parquet(os.path.join(folder, "clean.parquet"))
    return batch, pre + post, folder


def changed_listings(batch: DataFrame, state: DataFrame) -> DataFrame:
    """Rows of ``batch`` that are new or differ from their listing in ``state`` in anything but the load time."""
    same = None
    for name in batch.columns:
        if name != "loaded_at":
            equal = F.col(f"b.{name}").eqNullSafe(F.col(f"s.{name}")) if name != "lien" else F.col("b.lien") == F.col("s.lien")
            same = equal if same is None else same & equal
    return batch.alias("b").join(W.current_schema(state).alias("s"), same, "left_anti")


def load_pages_to_clean(spark: SparkSession, root: str, warehouse: str | None = None, as_of: str | None = None) -> DataFrame:
    """Load the stored listing pages into the clean table; returns the listings of this load.

    The pages' records are saved as a dated JSON snapshot, numbered in the order they
    were fetched, and that snapshot is staged, cleaned and upserted behind the same
    gates as a crawl run.  Loading the same pages again changes no listing.
    """
    from immolake.plans.page_jobs import usable_records
    wh = _warehouse(spark, warehouse, "pages")
    as_of = as_of or _now_text()
    run_id = f"pages-{uuid.uuid4()}"
    # scraped_at is ISO text, so its order is that of time
    numbered = A.global_numbering(usable_records(table(spark, root, "ad_pages")), [F.col("scraped_at"), F.col("page_id")], "seq")
    bronze = os.path.join(wh.path, "bronze")
    (numbered.drop("page_id").withColumn("snapshot_date", F.lit(as_of[:10])).withColumn("run_id", F.lit(run_id))
     .write.mode("append").partitionBy("snapshot_date", "run_id").json(bronze))
    records = read_bronze_snapshot(spark, bronze, run_id)
    batch, _, _ = clean_run(spark, root, wh, run_id, as_of, records=records)
    return batch.drop("id", "loaded_at")


def clean_staged_run(spark: SparkSession, root: str, run_id: str | None = None, warehouse: str | None = None,
                     as_of: str | None = None) -> DataFrame:
    """Clean one staged run into typed silver listings and upsert them into the
    clean table (which starts as ``clean_ads``); returns the cleaned batch."""
    wh = _warehouse(spark, warehouse, "clean")
    batch, _, _ = clean_run(spark, root, wh, run_id, as_of, base_clean=table(spark, root, "clean_ads"))
    return batch


def validate_clean(spark: SparkSession, root: str, run_id: str | None = None, as_of: str | None = None,
                   cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Post-clean rule report of one run's cleaned batch against its staged row
    count, with the drop rate to three places; writes nothing."""
    from immolake.plans.raw_jobs import staged_run
    as_of = as_of or _now_text()
    staged = staged_run(spark, root, run_id, as_of, cfg)
    n_staging = staged.count()
    cleaned = cleaning.clean_listings(staged, table(spark, root, "city_aliases"),
                                      table(spark, root, "city_regions"), as_of, cfg).checkpoint()
    rows = evaluate(cleaned, "post_clean", suites.post_clean_rules(cleaned, n_staging, as_of, cfg))
    n = cleaned.count()
    drop = round(1 - n / max(n_staging, 1), 3)
    rows.append(("post_clean", "summary_drop_rate", "info", n_staging, n_staging - n, drop, None, True))
    return report(spark, rows)


def expect_clean(spark: SparkSession, root: str, run_id: str | None = None, as_of: str | None = None,
                 max_rows: int = 100_000, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Warning-only expectation suite on a run's cleaned batch."""
    from immolake.plans.raw_jobs import staged_run
    as_of = as_of or _now_text()
    staged = staged_run(spark, root, run_id, as_of, cfg)
    cleaned = cleaning.clean_listings(staged, table(spark, root, "city_aliases"),
                                      table(spark, root, "city_regions"), as_of, cfg).checkpoint()
    return report(spark, evaluate(cleaned, "expect_clean", suites.silver_expectations(cleaned, cfg, max_rows)))


# ---------------------------------------------------------------- gold layers


def load_star(spark: SparkSession, wh: Warehouse, clean: DataFrame, listings: DataFrame | None = None) -> dict[str, int]:
    """Dimensions first, then the fact, then the orphan check.

    ``clean`` may hold a listing in several states; ``listings`` then has each one's last.

    The whole batch is rejected (nothing written) if any row lacks a link or a
    scrape time.  Dimension ids are content hashes, so reloading the same
    input writes the same rows.
    """
    W.check_batch(clean)
    loc, car, dates = W.dim_location(clean), W.dim_characteristics(clean), W.dim_date(clean)
    for tbl, dim, key in ((wh.dim_location, loc, "id_localisation"),
                          (wh.dim_characteristics, car, "id_caracteristiques"),
                          (wh.dim_date, dates, "id_temps")):
        tbl.upsert(dim, key)
    wh.fact.upsert(W.fact_listing(clean if listings is None else listings), "lien")
    fact = wh.fact.read()
    bad = W.orphans(fact, wh.dim_location.read(), wh.dim_characteristics.read(), wh.dim_date.read())
    if any(bad.values()):
        raise W.LoadRejected(f"orphan fact keys: {bad}")
    return bad


def load_star_schema(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load ``clean_ads`` into the star schema and export the three BI views;
    returns the fact table."""
    wh = _warehouse(spark, warehouse, "star")
    clean = table(spark, root, "clean_ads")
    load_star(spark, wh, clean)
    export_views(spark, wh)
    return wh.fact.read().select(*W.FACT_COLUMNS)


def load_features(wh: Warehouse, clean: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Feature-store upsert of a clean batch and a dated snapshot of the batch."""
    rows = W.feature_rows(clean)
    wh.features.upsert(rows, "lien")
    write_snapshot(rows, attempt_folder(os.path.join(wh.snapshots, "gold_ml"), day), "features")
    return rows


def load_feature_store(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Upsert every clean listing into the feature store; returns the store."""
    wh = _warehouse(spark, warehouse, "features")
    load_features(wh, table(spark, root, "clean_ads"))
    return wh.features.read().select(*W.FEATURE_COLUMNS)


def views(fact: DataFrame, loc: DataFrame, car: DataFrame, dates: DataFrame) -> dict[str, DataFrame]:
    """The three BI views over the stored star schema."""
    full = W.listings_full(fact, loc, car, dates)
    wide = fact.join(loc.select("id_localisation", "ville", "quartier"), "id_localisation", "left")
    return {"listings_full": full, "price_by_city": W.price_by_city(wide),
            "price_by_district": W.price_by_district(wide)}


def export_views(spark: SparkSession, wh: Warehouse, day: dt.date | None = None) -> DataFrame:
    """Dated CSV and Parquet snapshots of the non-empty views; fail if all are empty."""
    v = views(wh.fact.read(), wh.dim_location.read(), wh.dim_characteristics.read(), wh.dim_date.read())
    folder = attempt_folder(os.path.join(wh.snapshots, "gold_bi"), day)
    out = []
    shared_dir(spark)
    for name, df in v.items():
        df = df.checkpoint()
        n = df.count()
        if n:
            write_snapshot(df, folder, name)
        out.append((name, n, n > 0))
    if not any(w for _, _, w in out):
        raise W.LoadRejected("every BI view is empty; nothing exported")
    return spark.createDataFrame(out, "view string, rows_written bigint, written boolean")


def export_bi_views(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load ``clean_ads`` into the star schema and snapshot the three views."""
    wh = _warehouse(spark, warehouse, "bi")
    load_star(spark, wh, table(spark, root, "clean_ads"))
    return export_views(spark, wh)


def export_ml_ready(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the model-ready rows with ``prix`` as CSV with a header; returns
    the rows read back from the file."""
    rows, _ = A.ml_dataset(table(spark, root, "clean_ads"), with_prix=True)
    path = os.path.join(out_dir or fresh_dir(spark, "ml_ready"), "ml_ready.csv")
    rows.write.mode("errorifexists").option("header", True).csv(path)
    return spark.read.schema(rows.schema).option("header", True).csv(path)


def export_dashboard_files(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the five dashboard extracts as CSV and list what was written."""
    clean = table(spark, root, "clean_ads")
    dash = A.dashboard_rows(clean)
    kpi = A.kpi_summary(dash)
    metrics = kpi.selectExpr("stack(10, " + ", ".join(
        f"'{c}', CAST({c} AS STRING)" for c in kpi.columns) + ") as (metric, value)")
    extracts = {
        "listings": dash.drop("id", "titre", "loaded_at"),
        "city_stats": A.city_stats(dash),
        "band_by_city": A.band_by_city(dash),
        "property_type_stats": A.property_type_stats(dash),
        "kpi_metrics": metrics,
    }
    folder = out_dir or fresh_dir(spark, "dashboard")
    out = []
    for name, df in extracts.items():
        df.write.mode("errorifexists").option("header", True).csv(os.path.join(folder, f"{name}.csv"))
        out.append((name, spark.read.option("header", True).csv(os.path.join(folder, f"{name}.csv")).count()))
    return spark.createDataFrame(out, "extract string, rows_written bigint")


# ---------------------------------------------------------------- whole batches


def _progress_path(wh: Warehouse, rid: str) -> str:
    return os.path.join(wh.path, "_progress", f"{rid}.txt")


def _progress(spark: SparkSession, wh: Warehouse, rid: str):
    """The finished steps of a load with their results, and a function that adds one."""
    prog = _progress_path(wh, rid)
    done = dict(line.split("=", 1) for line in (read_text(spark, prog) or "").splitlines() if "=" in line)

    def mark(step, value="done"):
        done[step] = value
        write_text(spark, prog, "\n".join(f"{k}={v}" for k, v in sorted(done.items())))

    return done, mark


def _clear_staging(wh: Warehouse) -> None:
    try:
        rows = wh.staging.read()
        if rows is not None:
            wh.staging.write(rows.limit(0))
    except Exception as exc:  # clearing staging is not fatal
        print(f"staging not cleared: {exc}")


def load_batch(spark: SparkSession, root: str, wh: Warehouse, run_id: str | None = None,
               as_of: str | None = None, base_clean: DataFrame | None = None,
               cfg: MarketConfig = DEFAULT) -> list[tuple]:
    """One run from raw records to gold, resumable.

    Steps: stage and clean (gated), star schema and BI exports, feature store,
    then staging is cleared.  Each finished step is recorded in a progress file;
    a rerun after a stop skips finished steps and reads the cleaned batch back
    from its silver snapshot.
    """
    as_of = as_of or _now_text()
    rid = run_id or staging.newest_run(raw_ads(spark, root))
    done, mark = _progress(spark, wh, rid)
    day = dt.date.fromisoformat(as_of[:10])
    if "clean" not in done:
        _, _, folder = clean_run(spark, root, wh, rid, as_of, base_clean, cfg)
        mark("clean", folder)
    batch = spark.read.parquet(os.path.join(done["clean"], "clean.parquet"))
    n = batch.count()
    if n == 0:
        raise W.LoadRejected(f"run {rid}: the cleaned batch is empty")
    if "star" not in done:
        load_star(spark, wh, batch)
        export_views(spark, wh, day)
        mark("star")
    if "features" not in done:
        load_features(wh, batch, day)
        mark("features")
    if "reset" not in done:
        _clear_staging(wh)
        mark("reset")
    return [(rid, "clean", n), (rid, "fact", wh.fact.read().count()), (rid, "feature_store", wh.features.read().count())]


def load_batch_end_to_end(spark: SparkSession, root: str, run_id: str | None = None, warehouse: str | None = None,
                          as_of: str | None = None) -> DataFrame:
    """Run the newest (or given) raw run through every layer; returns the row
    counts of each layer after the load."""
    wh = _warehouse(spark, warehouse, "batch")
    rows = load_batch(spark, root, wh, run_id, as_of, base_clean=table(spark, root, "clean_ads"))
    return spark.createDataFrame(rows, "run_id string, layer string, rows bigint")


def runs_in_order(raw: DataFrame) -> list[str]:
    """Run ids by (snapshot_date, run_id); one row per run reaches the driver."""
    return [r["run_id"] for r in raw.groupBy("run_id").agg(F.max("snapshot_date").alias("d"))
            .orderBy("d", "run_id").collect()]


def clean_runs(spark: SparkSession, root: str, wh: Warehouse, run_ids: list[str], as_of: str,
               cfg: MarketConfig = DEFAULT) -> str:
    """Stage and clean many runs in one pass, each by its own figures; returns the folder of their silver snapshot.

    Every run meets the gates, reports and quarantine of :func:`clean_run`.  Runs that a gate
    refuses go to ``refused_runs``.  The clean table gets each link as its last run in the
    order of ``run_ids`` has it, which is what loading the runs one after the other leaves.
    """
    shared_dir(spark)
    n = len(run_ids)

    def without(rows, refused):
        return rows.join(F.broadcast(refused) if n <= cleaning.BROADCAST_RUNS else refused, "run_id", "left_anti")

    def gated(rows, among, suite, rules):
        checked = evaluate_by(rows, "run_id", suite, rules).checkpoint()
        return checked, refused_groups(checked, among, "run_id", suite, rules).checkpoint()

    order = spark.createDataFrame(list(enumerate(run_ids)), "turn long, run_id string")
    records = (cleaning.join_run_stats(raw_ads(spark, root), order, runs=n).where("turn is not null").drop("turn")
               .dropDuplicates(["run_id", "seq"]).checkpoint())
    bronze, refused = gated(records, order, "bronze", staging.bronze_rules(records, cfg))
    records, left = without(records, refused), without(order, refused)
    wh.save_reports(bronze, "bronze", "runs")
    wh.save_reports(evaluate_by(records, "run_id", "expect_raw", suites.bronze_expectations(records, cfg)), "expect_raw", "runs")
    # sorted by run, so that a task writes files for few of them
    kept_aside = staging.quarantine(records).repartitionByRange("run_id", "seq")
    known = wh.quarantine.read()
    wh.quarantine.write(kept_aside if known is None else without(known, order.select("run_id")).unionByName(kept_aside))

    staged = staging.stage_rows(records, as_of, cfg, keys=("run_id", "lien")).checkpoint()
    pre, unfit = gated(staged, left, "pre_clean", staging.pre_clean_rules(cfg, set(staged.columns)))
    staged, left, refused = without(staged, unfit), without(left, unfit), refused.unionByName(unfit)
    cleaned = runs.clean_staged(staged, table(spark, root, "city_aliases"), table(spark, root, "city_regions"), as_of, cfg, n)
    state = wh.clean_state()
    batch = _assign_ids(cleaned, state).withColumn("loaded_at", F.lit(as_of).cast("timestamp_ntz"))
    sizes = staged.groupBy("run_id").agg(F.count(F.lit(1)).alias("staged"))
    batch = cleaning.join_run_stats(batch.select("run_id", *[F.col(c).cast(t).alias(c) for c, t in CLEAN_COLUMNS]), sizes, runs=n).checkpoint()
    post, unfit = gated(batch, left, "post_clean", suites.post_clean_rules(batch, F.max("staged"), as_of, cfg))
    batch, refused = without(batch, unfit).drop("staged"), refused.unionByName(unfit)
    wh.save_reports(pre.unionByName(post), "clean", "runs")
    wh.save_reports(evaluate_by(batch, "run_id", "expect_clean", suites.silver_expectations(batch, cfg)), "expect_clean", "runs")

    folder = attempt_folder(os.path.join(wh.snapshots, "silver"), dt.date.fromisoformat(as_of[:10]), "runs")
    write_snapshot(batch, folder, "clean")
    listings = last_states(spark.read.parquet(os.path.join(folder, "clean.parquet")), run_ids)
    if not batch.isEmpty():
        wh.clean.write(listings if state is None else
                       W.current_schema(state).join(listings.select("lien"), "lien", "left_anti").unionByName(listings))
    if not refused.isEmpty():
        refused_runs(wh).upsert(refused, "run_id")
    return folder


def last_states(batch: DataFrame, run_ids: list[str]) -> DataFrame:
    """Each listing of ``batch`` once, as the last of the runs that have it left it."""
    order = batch.sparkSession.createDataFrame(list(enumerate(run_ids)), "turn long, run_id string")
    fields = tuple(c for c, _ in CLEAN_COLUMNS)
    return staging.pick_per_link(cleaning.join_run_stats(batch, order, runs=len(run_ids)), "turn", False, fields).select(*fields)


def load_runs(spark: SparkSession, root: str, wh: Warehouse, run_ids: list[str], as_of: str | None = None,
              cfg: MarketConfig = DEFAULT) -> None:
    """:func:`load_batch` for many runs together, in the order of ``run_ids``.

    The tables end as if the runs had been loaded one by one.  Snapshots, reports and view
    exports are written once for all of them, with the run in a column.  A rerun with the
    same runs skips finished steps.
    """
    as_of = as_of or _now_text()
    done, mark = _progress(spark, wh, "runs-" + hashlib.sha256("\n".join(run_ids).encode()).hexdigest()[:16])
    day = dt.date.fromisoformat(as_of[:10])
    if "clean" not in done:
        mark("clean", clean_runs(spark, root, wh, run_ids, as_of, cfg))
    batch = spark.read.parquet(os.path.join(done["clean"], "clean.parquet"))
    if not batch.isEmpty():
        shared_dir(spark)
        listings = last_states(batch, run_ids).checkpoint()
        if "star" not in done:
            load_star(spark, wh, batch, listings)
            export_views(spark, wh, day)
            mark("star")
        if "features" not in done:
            load_features(wh, listings, day)
            mark("features")
    if "reset" not in done:
        _clear_staging(wh)
        loaded_runs(wh).upsert(spark.createDataFrame([(r,) for r in run_ids], "run_id string"), "run_id")
        mark("reset")


def replay_runs_in_order(spark: SparkSession, root: str, warehouse: str | None = None,
                         as_of: str | None = None) -> DataFrame:
    """Rebuild the clean table and star schema from every raw run in run order,
    each against the state the previous one left.

    More than a few runs are loaded together, with the same result.  A run that a gate
    refuses is recorded in the table ``refused_runs`` with the reason, and the replay goes
    on.  A rerun skips finished and refused runs.  Returns the final clean table."""
    wh = _warehouse(spark, warehouse, "replay")
    refused = refused_runs(wh)
    known = {r["run_id"] for t in (refused, loaded_runs(wh)) if (rows := t.read()) is not None for r in rows.collect()}
    waiting = [rid for rid in runs_in_order(raw_ads(spark, root)) if rid not in known]
    if len(waiting) > FEW_RUNS:
        waiting = [rid for rid in waiting if "reset" not in _progress(spark, wh, rid)[0]]
    if len(waiting) > FEW_RUNS:
        load_runs(spark, root, wh, waiting, as_of)
        waiting = []
    for rid in waiting:
        try:
            load_batch(spark, root, wh, rid, as_of)
        except (GateError, W.LoadRejected) as exc:
            refused.upsert(spark.createDataFrame([(rid, str(exc))], "run_id string, reason string"), "run_id")
    clean = wh.clean.read()
    if clean is None:
        raise W.LoadRejected("every run was refused")
    return clean


def loaded_runs(wh: Warehouse) -> VersionedTable:
    """The runs that a load of many runs into ``wh`` has dealt with: one row per run."""
    return VersionedTable(wh.clean.spark, wh.clean.path.rstrip("/") + "_loaded_runs")


def refused_runs(wh: Warehouse) -> VersionedTable:
    """The runs that a replay into ``wh`` refused, with the reason: one row per run."""
    return VersionedTable(wh.clean.spark, wh.clean.path.rstrip("/") + "_refused_runs")
