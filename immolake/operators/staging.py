"""Raw records to staging: run selection, the bronze rules, and the per-link pick.

The pick per listing link is a hash aggregate (``min_by`` / ``max_by``) rather
than a window: one hot link (a sponsored listing can be a tenth of all rows) is
then combined map-side instead of being sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immolake.config import DEFAULT, MarketConfig
from immolake.functions import text as X
from immolake.operators.quality import Rule

RAW_TEXT_FIELDS = ("titre", "prix", "prix_type", "ville", "quartier", "surface", "nb_chambres",
                   "nb_salles_bain", "etage", "scraped_at")


def utc_now_text() -> str:
    """The current UTC time as zone-less ISO text (the clock of a load)."""
    import datetime as dt
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).strftime("%Y-%m-%d %H:%M:%S")


def newest_run(raw: DataFrame) -> str | None:
    """The run with the greatest (snapshot_date, run_id)."""
    row = raw.agg(F.max(F.struct("snapshot_date", "run_id")).alias("m")).collect()[0]["m"]
    return None if row is None else row["run_id"]


def run_rows(raw: DataFrame, run_id: str) -> DataFrame:
    """One run's records, once per ``seq`` (equal ``seq`` rows are retries)."""
    return raw.where(F.col("run_id") == run_id).dropDuplicates(["seq"])


def blank_link(c: Column | str = "lien") -> Column:
    return X.is_blank(c)


def bronze_rules(df: DataFrame, cfg: MarketConfig = DEFAULT, as_of: str | None = None,
                 incremental: bool = False) -> list[Rule]:
    """Four hard and eight soft rules on a raw run."""
    cols = set(df.columns)

    def c(name):
        return F.col(name) if name in cols else F.lit(None).cast("string")

    prix, ville, lien, ts = c("prix"), c("ville"), c("lien"), c("scraped_at")
    good_city = ~X.is_blank(ville) & ~X.is_artefact_upper(ville, cfg)
    ts_val = X.parse_iso_ntz(ts)
    now = F.lit(as_of or utc_now_text()).cast("timestamp_ntz")
    rules = []
    if not incremental:
        rules.append(Rule("min_records", "hard", kind="count", min_rows=5))
    rules += [
        Rule("required_keys", "hard", kind="columns", columns=("titre", "prix", "ville", "lien", "scraped_at")),
        Rule("prix_fill_rate", "hard", failed=X.is_blank(prix), min_ratio=0.5),
        Rule("ville_fill_rate", "hard", failed=~good_city, min_ratio=0.5),
        Rule("no_error_field", "soft", failed=c("error").isNotNull()),
        Rule("prix_format", "soft", checked=~X.is_blank(prix),
             failed=~prix.rlike(r"(?iU)^[\d \s]+(?:\s*DH)?$")),
        Rule("prix_type_values", "soft", checked=~X.is_blank(c("prix_type")),
             failed=~c("prix_type").isin(*cfg.price_types)),
        Rule("lien_format", "soft", failed=X.is_blank(lien) | ~lien.startswith(cfg.site_prefix)),
        Rule("lien_uniqueness", "soft", kind="dup", key="lien") if "lien" in cols else
        Rule("lien_uniqueness", "soft", kind="columns", columns=("lien",)),
        Rule("scraped_at_format", "soft",
             failed=X.is_blank(ts) | ~ts.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}")
             | ts_val.isNull() | (ts_val > now)),
        Rule("artefact_villes", "soft", failed=X.strip_ws(ville).isin(*cfg.clean_artefact_cities)),
    ]
    # One rule over the six secondary fields: the number of them filled in under 40% of records.
    under = None
    for f in ("quartier", "surface", "nb_chambres", "nb_salles_bain", "etage", "prix_type"):
        low = F.when(F.count_if(~X.is_blank(c(f))) < 0.4 * F.count(F.lit(1)), 1).otherwise(0)
        under = low if under is None else under + low
    rules.append(Rule("soft_fill_rates", "soft", kind="ratio", value=under, max_value=0))
    return rules


def staging_gate_rules(cfg: MarketConfig = DEFAULT) -> list[Rule]:
    """The three hard rules that stop a raw run before anything is staged."""
    good_city = ~X.is_blank("ville") & ~X.is_artefact_upper("ville", cfg)
    return [
        Rule("min_records", "hard", kind="count", min_rows=5),
        Rule("prix_fill_rate", "hard", failed=X.is_blank("prix"), min_ratio=0.5),
        Rule("ville_fill_rate", "hard", failed=~good_city, min_ratio=0.5),
    ]


def quarantine(df: DataFrame) -> DataFrame:
    """Rows kept aside: a failed fetch or no usable link."""
    return df.where(F.col("error").isNotNull() | blank_link())


def pick_per_link(df: DataFrame, order: str = "seq", first: bool = True,
                  fields: tuple[str, ...] = RAW_TEXT_FIELDS + ("run_id", "seq"),
                  keys: tuple[str, ...] = ("lien",)) -> DataFrame:
    """One row per ``lien`` (or per ``keys``): the row with the smallest (or greatest) ``order``."""
    pick = F.min_by if first else F.max_by
    rec = F.struct(*[F.col(f) for f in fields if f not in keys])
    return df.groupBy(*keys).agg(pick(rec, F.col(order)).alias("_r")).select(*keys, "_r.*")


def stage_rows(run: DataFrame, load_time: str | None = None, cfg: MarketConfig = DEFAULT,
               keys: tuple[str, ...] = ("lien",)) -> DataFrame:
    """Staging projection: drop failed and unlinked records, keep the first
    record per link (or per ``keys``), default the price type, stamp the load time."""
    good = run.where(F.col("error").isNull() & ~blank_link())
    picked = pick_per_link(good, keys=keys)
    lt = F.lit(load_time).cast("timestamp_ntz") if load_time else F.localtimestamp()
    return picked.select(
        "lien", "titre", "prix", X.default_price_type("prix_type", cfg).alias("prix_type"),
        "ville", "quartier", "surface", "nb_chambres", "nb_salles_bain", "etage", "scraped_at",
        "run_id", "seq", lt.alias("loaded_at"))


def pre_clean_rules(cfg: MarketConfig = DEFAULT, columns: set[str] | None = None) -> list[Rule]:
    """Three hard and three soft rules on a staged run."""
    cols = columns or set()

    def c(name):
        return F.col(name) if name in cols else F.lit(None).cast("string")

    return [
        Rule("min_rows", "hard", kind="count", min_rows=3),
        Rule("required_columns", "hard", kind="columns", columns=("prix", "ville", "lien")),
        Rule("prix_fill", "hard", failed=c("prix").isNull(), min_ratio=0.5),
        Rule("no_all_null_rows", "soft", failed=F.coalesce(c("prix"), c("ville"), c("surface"), c("lien")).isNull()),
        Rule("lien_format", "soft", failed=c("lien").isNull() | ~c("lien").startswith(cfg.site_prefix)),
        Rule("artefact_villes", "soft", failed=c("ville").isin(*cfg.suite_artefact_cities)),
    ]


def dedup_last(df: DataFrame, order: str = "seq") -> DataFrame:
    """The last row per ``lien`` in arrival order (null links form one group)."""
    if order not in df.columns:
        return df
    fields = tuple(c for c in df.columns if c != "lien")
    return pick_per_link(df, order, first=False, fields=fields).select(*df.columns)
