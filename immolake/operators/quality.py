"""Data-quality suites compiled into one aggregate pass.

A suite is a list of rules.  Row rules become ``count_if`` expressions of one
``agg`` over the batch, so a suite costs one scan whatever its size; schema
rules look at ``df.columns`` only.  The report has one row per rule:
``(suite, rule, severity, n_checked, n_failed, observed, threshold, passed)``.
A gate raises on the first failed hard rule in declared order; soft, warning and
info rules only report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMA = T.StructType([
    T.StructField("suite", T.StringType()), T.StructField("rule", T.StringType()),
    T.StructField("severity", T.StringType()), T.StructField("n_checked", T.LongType()),
    T.StructField("n_failed", T.LongType()), T.StructField("observed", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()), T.StructField("passed", T.BooleanType()),
])


class GateError(RuntimeError):
    """A hard data-quality rule failed; nothing downstream may be written."""

    def __init__(self, suite: str, rule: str, detail: str):
        super().__init__(f"{suite}: hard rule {rule} failed ({detail})")
        self.suite, self.rule, self.detail = suite, rule, detail


@dataclass(frozen=True)
class Rule:
    """One check.

    kind ``rows``: ``failed`` marks a failing row among rows where ``checked``
    holds (all rows by default).  It passes when the share of good checked rows
    is at least ``min_ratio`` (equality passes), or, with no ratio, when nothing
    failed.  An empty check passes.
    kind ``count``: passes when ``min_rows <= rows <= max_rows``.
    kind ``columns``: passes when every column in ``columns`` exists
    (``n_failed`` counts the missing ones); with ``absent=True`` it passes when
    not all of them exist.
    kind ``ratio``: ``value`` is an aggregate expression compared to ``max_value``.
    kind ``dup``: counts rows (``count_rows``) or keys sharing a non-null,
    non-blank ``key`` value; with ``blank_keys`` blank text counts as a value too.
    """

    name: str
    severity: str
    kind: str = "rows"
    failed: Column | None = None
    checked: Column | None = None
    min_ratio: float | None = None
    min_rows: int | None = None
    max_rows: int | None = None
    columns: tuple[str, ...] = ()
    absent: bool = False
    key: str | None = None
    count_rows: bool = False
    blank_keys: bool = False
    value: Column | None = None
    max_value: float | None = None


def _has_key(rule: Rule) -> Column:
    k = F.col(rule.key)
    return k.isNotNull() if rule.blank_keys else k.isNotNull() & (F.trim(k) != "")


def evaluate(df: DataFrame, suite: str, rules: list[Rule]) -> list[tuple]:
    """Evaluate ``rules`` on ``df`` with one aggregate (plus one keyed count per
    uniqueness rule) and return the report rows."""
    cols = set(df.columns)
    aggs: list[Column] = [F.count(F.lit(1)).alias("__rows")]
    for i, r in enumerate(rules):
        if r.kind == "rows":
            chk = r.checked if r.checked is not None else F.lit(True)
            aggs.append(F.count_if(chk & F.coalesce(r.failed, F.lit(False))).alias(f"f{i}"))
            aggs.append(F.count_if(chk).alias(f"c{i}"))
        elif r.kind == "ratio":
            aggs.append(r.value.alias(f"v{i}"))
    row = df.agg(*aggs).collect()[0]
    n = int(row["__rows"])
    out = []
    for i, r in enumerate(rules):
        if r.kind == "rows":
            failed, checked = int(row[f"f{i}"]), int(row[f"c{i}"])
            ratio = (checked - failed) / checked if checked else 1.0
            passed = ratio >= r.min_ratio if r.min_ratio is not None else failed == 0
            out.append((suite, r.name, r.severity, checked, failed, ratio,
                        float(r.min_ratio) if r.min_ratio is not None else None, passed))
        elif r.kind == "count":
            ok = (r.min_rows is None or n >= r.min_rows) and (r.max_rows is None or n <= r.max_rows)
            out.append((suite, r.name, r.severity, n, 0 if ok else 1, float(n),
                        float(r.min_rows) if r.min_rows is not None else None, ok))
        elif r.kind == "columns":
            missing = [c for c in r.columns if c not in cols]
            if r.absent:
                ok = len(missing) > 0
                out.append((suite, r.name, r.severity, len(r.columns), 0 if ok else 1, None, None, ok))
            else:
                out.append((suite, r.name, r.severity, len(r.columns), len(missing), None, None,
                            not missing))
        elif r.kind == "ratio":
            v = row[f"v{i}"]
            v = float(v) if v is not None else None
            ok = v is None or r.max_value is None or v <= r.max_value
            out.append((suite, r.name, r.severity, n, 0 if ok else 1, v,
                        float(r.max_value) if r.max_value is not None else None, ok))
        elif r.kind == "dup":
            keyed = df.where(_has_key(r)).groupBy(r.key).count().where("count > 1")
            agg = keyed.agg(F.count(F.lit(1)).alias("keys"), F.sum("count").alias("rows")).collect()[0]
            bad = int((agg["rows"] if r.count_rows else agg["keys"]) or 0)
            out.append((suite, r.name, r.severity, n, bad, float(bad), 0.0, bad == 0))
    return out


def _verdict(i: int, r: Rule, cols: set[str]) -> list[Column]:
    """Rows checked, rows failed, observed value, threshold and result of a rule, from the group's aggregates."""
    n, none = F.col("__rows"), F.lit(None).cast("double")
    if r.kind == "rows":
        failed, checked = F.col(f"f{i}"), F.col(f"c{i}")
        ratio = F.when(checked > 0, (checked - failed) / checked).otherwise(1.0)
        passed = failed == 0 if r.min_ratio is None else ratio >= r.min_ratio
        return [checked, failed, ratio, F.lit(r.min_ratio).cast("double"), passed]
    if r.kind == "count":
        passed = (n >= (r.min_rows or 0)) & (F.lit(r.max_rows is None) | (n <= F.lit(r.max_rows)))
        return [n, F.when(passed, 0).otherwise(1), n.cast("double"), F.lit(r.min_rows).cast("double"), F.coalesce(passed, F.lit(True))]
    if r.kind == "columns":
        missing = sum(c not in cols for c in r.columns)
        passed = missing > 0 if r.absent else missing == 0
        return [F.lit(len(r.columns)), F.lit(int(not passed) if r.absent else missing), none, none, F.lit(passed)]
    if r.kind == "ratio":
        value = F.col(f"v{i}").cast("double")
        passed = F.lit(True) if r.max_value is None else F.coalesce(value <= r.max_value, F.lit(True))
        return [n, F.when(passed, 0).otherwise(1), value, F.lit(r.max_value).cast("double"), passed]
    repeated = F.coalesce(F.col(f"d{i}"), F.lit(0))
    return [n, repeated, repeated.cast("double"), F.lit(0.0), repeated == 0]


def evaluate_by(df: DataFrame, by: str, suite: str, rules: list[Rule]) -> DataFrame:
    """The report of :func:`evaluate` for every group of ``df``: one row per value of ``by`` and rule.

    All groups are checked in one aggregate, plus one keyed count for each
    uniqueness rule; nothing reaches the driver.  A group needs at least one row.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, r in enumerate(rules):
        if r.kind == "rows":
            checked = r.checked if r.checked is not None else F.lit(True)
            aggs += [F.count_if(checked & F.coalesce(r.failed, F.lit(False))).alias(f"f{i}"), F.count_if(checked).alias(f"c{i}")]
        elif r.kind == "ratio":
            aggs.append(r.value.alias(f"v{i}"))
    groups = df.groupBy(by).agg(*aggs)
    for i, r in enumerate(rules):
        if r.kind == "dup":
            keyed = df.where(_has_key(r)).groupBy(by, r.key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
            counted = F.sum("_n") if r.count_rows else F.count(F.lit(1))
            groups = groups.join(keyed.groupBy(by).agg(counted.alias(f"d{i}")), by, "left")
    names = [f.name for f in REPORT_SCHEMA]
    types = [f.dataType for f in REPORT_SCHEMA]
    results = F.array(*[F.struct(*[v.cast(t).alias(n) for v, n, t in zip(
        [F.lit(suite), F.lit(r.name), F.lit(r.severity), *_verdict(i, r, set(df.columns))], names, types)])
        for i, r in enumerate(rules)])
    return groups.select(by, F.explode(results).alias("r")).select(by, "r.*")


def refused_groups(checked: DataFrame, groups: DataFrame, by: str, suite: str, rules: list[Rule]) -> DataFrame:
    """(``by``, reason) for every one of ``groups`` that :func:`gate` would refuse, with the wording of its error.

    ``checked`` is the report of :func:`evaluate_by` on their rows.  A group without any
    row isn't in it and fails the first rule, which asks for rows in every suite with a gate.
    """
    turn = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.name, i)])[F.col("rule")]
    reason = F.format_string("%s: hard rule %s failed (%d failed of %d checked)", "suite", "rule", "n_failed", "n_checked")
    failed = checked.where("severity = 'hard' and not passed").groupBy(by).agg(F.min_by(reason, turn).alias("reason"))
    absent = groups.select(by).join(checked.select(by).distinct(), by, "left_anti")
    return failed.unionByName(absent.withColumn("reason", F.lit(str(GateError(suite, rules[0].name, "1 failed of 0 checked")))))


def report(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """The rule report as a DataFrame (one row per rule, so always small)."""
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def gate(rows: list[tuple]) -> None:
    """Raise on the first failed hard rule, in declared order."""
    for suite, rule, severity, checked, failed, observed, threshold, passed in rows:
        if severity == "hard" and not passed:
            raise GateError(suite, rule, f"{failed} failed of {checked} checked")
