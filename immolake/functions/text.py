"""Column expressions for raw listing text.

Everything here is a native Spark expression (no Python UDF), so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from immolake.config import ASCII_DIGITS, DEFAULT, UNICODE_DIGITS, WHITESPACE, MarketConfig

# Cased letters: upper, lower and title case.  Used to mimic Python's str.title().
_CASED = r"[\p{Lu}\p{Ll}\p{Lt}]"
_TITLE_SPLIT = rf"(?<!{_CASED})(?={_CASED})"
# A run of white space, as Python's str.split() sees it.
WS_RUN = "[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in WHITESPACE) + "]+"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Trim every Unicode white-space character at both ends (``str.strip``)."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """Null, or nothing but white space."""
    c = col_(c)
    return c.isNull() | (strip_ws(c) == "")


def ascii_digits(c: Column | str) -> Column:
    """Replace digits of any script by their ASCII value."""
    return F.translate(col_(c), UNICODE_DIGITS, ASCII_DIGITS)


def parse_number(c: Column | str) -> Column:
    """First unsigned decimal in a price or surface text.

    Spaces, U+00A0 and U+202F are removed, commas become dots, digits of any
    script count; ``4 500 DH`` -> 4500, ``80,5 m²`` -> 80.5, ``1,287,000`` -> 1.287.
    """
    s = F.translate(col_(c), "," + UNICODE_DIGITS + " \u00a0\u202f", "." + ASCII_DIGITS)
    m = F.regexp_extract(s, r"([0-9]+(?:\.[0-9]+)?)", 1)
    return F.when(m != "", m.try_cast("double"))


def parse_count(c: Column | str, max_value: int = DEFAULT.count_max) -> Column:
    """Whole count from text: the parsed number truncated, kept within 1..max_value."""
    n = parse_number(c)
    return F.when((n >= 1) & (n < max_value + 1), F.floor(n).cast("int"))


def title_case(c: Column | str) -> Column:
    """Python-style title case: a cased letter after a non-cased character is
    upper-cased, every other cased letter lower-cased (``sidi-yahya`` -> ``Sidi-Yahya``)."""
    parts = F.split(F.lower(col_(c)), _TITLE_SPLIT)
    cap = F.transform(parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.array_join(cap, "")


def capitalize(c: Column) -> Column:
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def standardize_city(ville: Column | str, alias_ville: Column | str) -> Column:
    """Canonical city: the alias match if any, else the trimmed text title-cased.

    ``alias_ville`` is the city found by joining ``lower(strip(ville))`` to the
    alias table; a null ``ville`` gives empty text.
    """
    v = col_(ville)
    return F.when(v.isNull(), F.lit("")).otherwise(
        F.coalesce(col_(alias_ville), title_case(strip_ws(v))))


def city_key(ville: Column | str) -> Column:
    """Alias lookup key: trimmed and lower-cased."""
    return F.lower(strip_ws(col_(ville)))


def normalize_district(c: Column | str, cfg: MarketConfig = DEFAULT) -> Column:
    """Placeholders -> '', centre spellings -> 'Centre Ville', else French title
    case with the particles kept lower-case unless first."""
    t = strip_ws(col_(c))
    low = F.lower(t)
    words = F.split(t, WS_RUN)
    particles = F.array(*[F.lit(p) for p in cfg.particles])

    def fix(w, i):
        return F.when((i == 0) | ~F.array_contains(particles, F.lower(w)), capitalize(w)).otherwise(F.lower(w))

    titled = F.array_join(F.transform(words, fix), " ")
    return (F.when(t.isNull(), F.lit(""))
            .when(low.isin(*cfg.district_placeholders), F.lit(""))
            .when(low.isin(*cfg.centre_aliases), F.lit(cfg.centre_label))
            .when(t == "", F.lit(""))
            .otherwise(titled))


def floor_level(c: Column | str, cfg: MarketConfig = DEFAULT) -> Column:
    """Floor number: ground floor 0, the first integer when at most 50, else null."""
    t = strip_ws(col_(c))
    low = F.lower(t)
    digits = F.regexp_extract(ascii_digits(t), r"([0-9]+)", 1)
    num = F.when(digits != "", digits.try_cast("double"))
    return (F.when(t.isNull() | t.isin(*cfg.floor_unknown), F.lit(None).cast("int"))
            .when(low.contains("rez") | (low == "0"), F.lit(0))
            .when(num <= cfg.floor_max, num.cast("int")))


def floor_label(level: Column | str, cfg: MarketConfig = DEFAULT) -> Column:
    """Stored floor text: 'Non précisé' for level 0, else its digits."""
    lv = col_(level)
    return F.when(lv == 0, F.lit(cfg.floor_ground_label)).otherwise(lv.cast("string"))


def default_price_type(c: Column | str, cfg: MarketConfig = DEFAULT) -> Column:
    return F.coalesce(col_(c), F.lit(cfg.default_price_type))


def flag_daily(price: Column | str, ptype: Column | str, city: Column | str,
               cfg: MarketConfig = DEFAULT) -> Column:
    """Monthly price below the city's threshold becomes 'journalier_suspect'."""
    p, t, v = col_(price), col_(ptype), col_(city)
    threshold = F.when(v.isin(*cfg.major_cities), F.lit(cfg.daily_threshold_major)) \
        .otherwise(F.lit(cfg.daily_threshold_other))
    return F.when((t == cfg.default_price_type) & p.isNotNull() & (p < threshold),
                  F.lit(cfg.suspect_type)).otherwise(t)


def _band_chain(p: Column, bands, top: str) -> Column:
    expr = None
    for bound, label in bands:
        expr = F.when(p < bound, F.lit(label)) if expr is None else expr.when(p < bound, F.lit(label))
    return expr.otherwise(F.lit(top))


def price_band(price: Column | str, ptype: Column | str, cfg: MarketConfig = DEFAULT) -> Column:
    """Band on the daily, monthly or sale scale according to the price type."""
    p, t = col_(price), col_(ptype)
    return (F.when(p.isNull(), F.lit(cfg.unknown_band))
            .when(t == "journalier", _band_chain(p, cfg.daily_bands, cfg.top_band))
            .when(t.isin("mensuel", cfg.suspect_type), _band_chain(p, cfg.monthly_bands, cfg.top_band))
            .otherwise(_band_chain(p, cfg.sale_bands, cfg.top_band)))


def price_per_m2(price: Column | str, surface: Column | str) -> Column:
    """Price over surface to two places, ties to even; null unless surface > 0."""
    p, s = col_(price), col_(surface)
    return F.when(p.isNotNull() & (s > 0), F.rint((p / s) * 100) / 100)


def nan_to_null(c: Column | str) -> Column:
    c = col_(c)
    return F.when(~F.isnan(c), c)


def contains_any(c: Column, words) -> Column:
    """Substring match against any of ``words``."""
    out = None
    for w in words:
        e = c.contains(w)
        out = e if out is None else (out | e)
    return out



def is_artefact_upper(ville: Column | str, cfg: MarketConfig = DEFAULT) -> Column:
    """Trimmed, upper-cased city is one of the scraper artefacts."""
    return F.upper(strip_ws(col_(ville))).isin(*cfg.upper_artefact_cities)


_ISO = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})"
_ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})"


def parse_iso_ntz(c: Column | str, date_only: bool = False) -> Column:
    """Zone-less timestamp from ISO text ``yyyy-MM-dd[T ]HH:mm:ss`` (anything
    after the seconds, such as an offset, is ignored); invalid dates give null.

    Built from the text's fields, so the session time zone never shifts a
    wall-clock time (no daylight-saving gaps).  With ``date_only`` a bare date
    reads as midnight.
    """
    t = strip_ws(col_(c))
    parts = [F.regexp_extract(t, _ISO, i).try_cast("int") for i in range(1, 7)]
    ts = F.try_make_timestamp_ntz(*parts)
    if date_only:
        d = [F.regexp_extract(t, _ISO_DATE, i).try_cast("int") for i in range(1, 4)]
        ts = F.coalesce(ts, F.try_make_timestamp_ntz(*d, F.lit(0), F.lit(0), F.lit(0)))
    return ts
