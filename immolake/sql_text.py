"""DuckDB spellings of the text rules, for the SQL statements that state a
job's result independently of Spark.  Templates take the column as ``{c}``."""

from __future__ import annotations

from immolake.config import ASCII_DIGITS, DEFAULT, UNICODE_DIGITS, WHITESPACE


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


WS_LIT = _lit(WHITESPACE)
DIGITS_LIT = _lit(UNICODE_DIGITS)
ASCII_LIT = _lit(ASCII_DIGITS)
# A run of white space, as Python's str.split() sees it.
WS_RUN = "[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in WHITESPACE) + "]+"

D_STRIP = "trim({c}, " + WS_LIT + ")"
D_CITY_KEY = "lower(trim({c}, " + WS_LIT + "))"

_D_NUM_TEXT = ("regexp_extract(translate({c}, " + _lit(",") + " || " + DIGITS_LIT + " || " + _lit("\u0020\u00a0\u202f")
               + ", " + _lit(".") + " || " + ASCII_LIT + "), '([0-9]+(?:\\.[0-9]+)?)', 1)")
D_NUM = "(CASE WHEN " + _D_NUM_TEXT + " <> '' THEN TRY_CAST(" + _D_NUM_TEXT + " AS DOUBLE) END)"
D_COUNT = "(CASE WHEN " + D_NUM + " >= 1 AND " + D_NUM + " < 32768 THEN CAST(floor(" + D_NUM + ") AS INTEGER) END)"

_CASED = "'[\\p{Lu}\\p{Ll}\\p{Lt}]'"


def duck_title(expr: str) -> str:
    """Python-style title case of ``expr``."""
    s = f"({expr})"
    return (f"array_to_string(list_transform(range(1, length({s}) + 1), lambda i: "
            f"CASE WHEN regexp_matches(substring({s}, i, 1), {_CASED}) AND "
            f"(i = 1 OR NOT regexp_matches(substring({s}, i - 1, 1), {_CASED})) "
            f"THEN upper(substring({s}, i, 1)) ELSE lower(substring({s}, i, 1)) END), '')")


def _in(values) -> str:
    return "(" + ", ".join(_lit(v) for v in values) + ")"


def duck_district(c: str) -> str:
    t = D_STRIP.format(c=c)
    low = f"lower({t})"
    words = f"regexp_split_to_array({t}, '{WS_RUN}')"
    return (f"(CASE WHEN {c} IS NULL THEN '' WHEN {low} IN {_in(DEFAULT.district_placeholders)} THEN '' "
            f"WHEN {low} IN {_in(DEFAULT.centre_aliases)} THEN 'Centre Ville' WHEN {t} = '' THEN '' "
            f"ELSE array_to_string(list_transform({words}, lambda w, i: CASE WHEN i = 1 OR lower(w) NOT IN "
            f"{_in(DEFAULT.particles)} THEN upper(w[1]) || lower(w[2:]) ELSE lower(w) END), ' ') END)")


def duck_floor_level(c: str) -> str:
    t = D_STRIP.format(c=c)
    d = f"regexp_extract(translate({t}, {DIGITS_LIT}, {ASCII_LIT}), '([0-9]+)', 1)"
    return (f"(CASE WHEN {t} IS NULL OR {t} IN {_in(DEFAULT.floor_unknown)} THEN NULL "
            f"WHEN contains(lower({t}), 'rez') OR lower({t}) = '0' THEN 0 "
            f"WHEN {d} <> '' AND TRY_CAST({d} AS DOUBLE) <= 50 THEN CAST({d} AS INTEGER) END)")
