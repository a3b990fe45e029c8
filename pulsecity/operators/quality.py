"""Declarative data-quality checks over DataFrames.

A check names the rows that break a rule.  Row rules (a predicate per row) are
counted together in a single aggregation with ``count_if``, so a report over many
checks scans its input once; set-based rules (uniqueness, references, id gaps)
are their own small jobs.  A rule whose predicate is NULL for a row does not fail
that row, as in SQL ``WHERE NOT (rule)``; add an explicit not-null check for that.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


ERROR = "error"
WARN = "warn"


class QualityFailure(RuntimeError):
    """Raised by :func:`enforce` when an error-severity check has failing rows."""


@dataclass(frozen=True)
class Check:
    """One named rule.  Exactly one of ``fails`` (row predicate) or ``failing`` is set.

    ``fails`` marks a failing row; ``failing`` maps the input to its failing rows.
    ``where`` restricts the rows the rule applies to.
    """

    name: str
    severity: str = ERROR
    fails: Column | None = None
    failing: Callable[[DataFrame], DataFrame] | None = field(default=None, compare=False)
    where: Column | None = None

    def rows(self, df: DataFrame) -> DataFrame:
        scoped = df.filter(self.where) if self.where is not None else df
        if self.fails is not None:
            return scoped.filter(F.coalesce(self.fails, F.lit(False)))
        return self.failing(scoped)


def _violated(rule: Column) -> Column:
    return F.coalesce(~rule, F.lit(False))


def not_null(col: str, severity: str = ERROR, name: str | None = None) -> Check:
    return Check(name or f"{col}_not_null", severity, fails=F.col(col).isNull())


def in_set(col: str, values: Sequence, severity: str = ERROR, negate: bool = False,
           name: str | None = None) -> Check:
    member = F.col(col).isin(*values)
    return Check(name or f"{col}_in_set", severity, fails=_violated(~member if negate else member))


def between(col: str, lo, hi, severity: str = ERROR, allow_null: bool = True,
            name: str | None = None) -> Check:
    ok = F.col(col).between(lo, hi)
    if allow_null:
        ok = F.col(col).isNull() | ok
    return Check(name or f"{col}_range", severity, fails=_violated(ok))


def length_equals(col: str, n: int, severity: str = ERROR, name: str | None = None) -> Check:
    return Check(name or f"{col}_length", severity, fails=_violated(F.length(col) == n))


def matches(col: str, patterns: Sequence[str], severity: str = ERROR, whole: bool = True,
            name: str | None = None) -> Check:
    """Value matches any of ``patterns`` (anchored to the whole value when ``whole``)."""
    alts = [rf"^(?:{p})\z" if whole else p for p in patterns]
    ok = F.lit(False)
    for p in alts:
        ok = ok | F.col(col).rlike(p)
    return Check(name or f"{col}_format", severity, fails=_violated(ok))


def column_order(a: Column, b: Column, name: str, severity: str = ERROR, or_equal: bool = False) -> Check:
    """``a > b`` (or ``a >= b``) on every row."""
    return Check(name, severity, fails=_violated(a >= b if or_equal else a > b))


def holds(rule: Column, name: str, severity: str = ERROR) -> Check:
    return Check(name, severity, fails=_violated(rule))


def unique(cols: Sequence[str], severity: str = ERROR, name: str | None = None) -> Check:
    """No key combination appears twice; failing rows are every row of a repeated key."""
    cols = list(cols)

    def failing(df: DataFrame) -> DataFrame:
        repeated = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
                    .filter(F.col("_n") > 1).drop("_n"))
        return df.join(repeated, [df[c].eqNullSafe(repeated[c]) for c in cols], "left_semi")

    return Check(name or "_".join(cols) + "_unique", severity, failing=failing)


def references(col: str, parent: DataFrame, key: str, severity: str = ERROR,
               name: str | None = None) -> Check:
    """Every non-NULL value of ``col`` is a ``key`` of ``parent``."""
    keys = parent.select(F.col(key).alias("_ref")).filter(F.col("_ref").isNotNull()).distinct()

    def failing(df: DataFrame) -> DataFrame:
        present = df.filter(F.col(col).isNotNull())
        return present.join(keys, present[col] == keys["_ref"], "left_anti")

    return Check(name or f"{col}_references", severity, failing=failing)


def no_id_gaps(col: str, severity: str = ERROR, name: str | None = None) -> Check:
    """Ids (numeric text or numbers) whose predecessor is missing, the smallest id excepted."""

    def failing(df: DataFrame) -> DataFrame:
        ids = df.select(F.col(col).cast("long").alias("_id")).filter(F.col("_id").isNotNull()).distinct()
        prev = ids.select((F.col("_id") + 1).alias("_id"))
        lowest = ids.agg(F.min("_id")).scalar()
        gaps = ids.join(prev, "_id", "left_anti").filter(F.col("_id") != lowest)
        return df.join(gaps.select("_id"), F.col(col).cast("long") == F.col("_id"), "left_semi")

    return Check(name or f"{col}_no_gaps", severity, failing=failing)


def quality_report(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """One row per check: ``check, severity, failing, status`` (pass / warn / fail).

    All row-predicate checks are counted in one pass over ``df``.
    """
    spark = df.sparkSession
    row_checks = [c for c in checks if c.fails is not None]
    counts: dict[str, int] = {}
    if row_checks:
        aggs = []
        for c in row_checks:
            cond = F.coalesce(c.fails, F.lit(False))
            if c.where is not None:
                cond = cond & F.coalesce(c.where, F.lit(False))
            aggs.append(F.count_if(cond).alias(c.name))
        counts.update(df.agg(*aggs).first().asDict())
    parts = [spark.createDataFrame([(c.name, c.severity, int(counts[c.name]))],
                                   "check string, severity string, failing bigint") for c in row_checks]
    for c in checks:
        if c.fails is None:
            parts.append(c.rows(df).agg(F.count(F.lit(1)).alias("failing"))
                         .select(F.lit(c.name).alias("check"), F.lit(c.severity).alias("severity"),
                                 "failing"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    status = (F.when(F.col("failing") == 0, "pass")
              .when(F.col("severity") == WARN, "warn").otherwise("fail"))
    return out.withColumn("status", status).select("check", "severity", "failing", "status")


def store_failing_rows(df: DataFrame, checks: Sequence[Check], path: str) -> None:
    """Write each check's failing rows under ``path/check=<name>`` (same columns as ``df``).

    ``path`` is a folder of this run alone.  Row rules are written in one pass over ``df``, a row
    once for each rule that it breaks; set-based rules are small jobs of their own.
    """
    root = path.rstrip("/")
    row_checks = [c for c in checks if c.fails is not None]
    if row_checks:
        broken = F.array(*[F.when(c.fails if c.where is None else c.fails & c.where, c.name) for c in row_checks])
        (df.withColumn("check", F.explode(F.filter(broken, lambda name: name.isNotNull())))
         .write.mode("append").partitionBy("check").parquet(root))
    for c in checks:
        if c.fails is None:
            c.rows(df).write.mode("append").parquet(f"{root}/check={c.name}")


def enforce(report: DataFrame) -> DataFrame:
    """Raise :class:`QualityFailure` when the report has a failed error check; else return it."""
    failed = [r["check"] for r in report.filter(F.col("status") == "fail").select("check").collect()]
    if failed:
        raise QualityFailure("failed checks: " + ", ".join(sorted(failed)))
    return report


def freshness(newest: Column, now: Column, warn_hours: float, error_hours: float) -> tuple[Column, Column]:
    """Age in hours of the newest load and its status against the two thresholds."""
    age = (F.unix_micros(now) - F.unix_micros(newest)) / F.lit(3_600_000_000.0)
    status = (F.when(age > error_hours, "error").when(age > warn_hours, "warn").otherwise("pass"))
    return age, status
