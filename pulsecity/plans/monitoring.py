"""Data-quality report on cleaned readings and freshness of the landed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsecity.functions.timecols import file_load_time, from_local
from pulsecity.operators import quality as Q
from pulsecity.plans.readings import CLEAN_READINGS_SQL, PLATE_PLACEHOLDER, SKEW_LIMIT_S, run_clean_readings
from pulsecity.plans.registry import RADAR_REGISTRY_CLEAN_SQL, radar_registry_clean
from pulsecity.session import scratch_path
from pulsecity.sources.tables import load

# Mercosur and old-style plates: three letters, a digit, a letter or digit, two digits.
PLATE_PATTERN = "[A-Z]{3}[0-9][A-Z0-9][0-9]{2}"
SPEED_RANGE = (0, 300)

FRESHNESS_NOW_UTC = "2024-02-01 00:00:00"
FRESHNESS_WARN_HOURS = 6
FRESHNESS_ERROR_HOURS = 24


def readings_checks(registry: DataFrame) -> list[Q.Check]:
    """The declared checks of the cleaned readings table."""
    return [
        Q.not_null("datahora", Q.ERROR),
        Q.not_null("placa", Q.ERROR),
        Q.holds(F.col("placa").isin(PLATE_PLACEHOLDER) | F.col("placa").rlike(rf"^{PLATE_PATTERN}\z"),
                "placa_format", Q.ERROR),
        Q.between("velocidade", *SPEED_RANGE, severity=Q.WARN, name="velocidade_range"),
        Q.column_order(F.col("datahora_captura"),
                       F.col("datahora") - F.expr(f"INTERVAL {SKEW_LIMIT_S} SECONDS"),
                       "arrival_order", Q.ERROR),
        Q.references("codcet", registry, "codcet", Q.WARN, name="codcet_in_registry"),
    ]


def readings_quality_report(clean: DataFrame, registry: DataFrame,
                            failing_rows_path: str | None = None) -> DataFrame:
    """One status row per check; failing rows are stored when a path is given."""
    checks = readings_checks(registry)
    if failing_rows_path:
        Q.store_failing_rows(clean, checks, failing_rows_path)
    return Q.quality_report(clean, checks)


def _newest(df: DataFrame, name: str, load_time) -> DataFrame:
    return df.agg(F.max(load_time).alias("newest")).select(F.lit(name).alias("table_name"), "newest")


def feed_load_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest load instant per landed feed; local wall-clock stamps are converted first."""
    parts = [
        _newest(load(spark, data_dir, "plate_readings"), "plate_readings", F.col("datahora_captura")),
        _newest(load(spark, data_dir, "complaint_feed"), "complaint_feed",
                from_local(file_load_time(F.col("file_name")))),
        _newest(load(spark, data_dir, "gunfire_incidents"), "gunfire_incidents",
                from_local(F.col("timestamp_insercao"))),
        _newest(load(spark, data_dir, "service_tickets"), "service_tickets",
                from_local(F.col("data_inicio"))),
        _newest(load(spark, data_dir, "media_items"), "media_items", F.col("timestamp_insercao")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_freshness(newest: DataFrame, now_utc: str = FRESHNESS_NOW_UTC,
                    warn_hours: float = FRESHNESS_WARN_HOURS,
                    error_hours: float = FRESHNESS_ERROR_HOURS) -> DataFrame:
    age, status = Q.freshness(F.col("newest"), F.to_timestamp(F.lit(now_utc)), warn_hours, error_hours)
    return newest.select("table_name", "newest", age.alias("age_hours"), status.alias("status"))


def check_readings(spark: SparkSession, data_dir: str, failing_rows_path: str | None = None,
                   enforce: bool = True) -> DataFrame:
    """Check the stored cleaned readings; a failed error check fails the job unless ``enforce`` is off.

    Failing rows of every check are written under ``failing_rows_path`` either way.
    """
    clean = run_clean_readings(spark, data_dir)
    registry = radar_registry_clean(load(spark, data_dir, "radar_registry"))
    path = failing_rows_path or scratch_path(spark, "readings_quality_failures")
    report = readings_quality_report(clean, registry, path).checkpoint()
    return Q.enforce(report) if enforce else report


def run_readings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status of every check, also when some fail."""
    return check_readings(spark, data_dir, enforce=False)


def run_table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_freshness(feed_load_times(spark, data_dir))


# --------------------------------------------------------------------------- reference SQL

READINGS_QUALITY_REPORT_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}), reg AS ({RADAR_REGISTRY_CLEAN_SQL}),
counts AS (
  SELECT 'datahora_not_null' AS "check", 'error' AS severity,
         count(*) FILTER (WHERE datahora IS NULL) AS failing FROM clean
  UNION ALL SELECT 'placa_not_null', 'error', count(*) FILTER (WHERE placa IS NULL) FROM clean
  UNION ALL SELECT 'placa_format', 'error',
         count(*) FILTER (WHERE NOT (placa = '-------'
                                    OR regexp_full_match(placa, '[A-Z]{{3}}[0-9][A-Z0-9][0-9]{{2}}'))) FROM clean
  UNION ALL SELECT 'velocidade_range', 'warn',
         count(*) FILTER (WHERE NOT (velocidade IS NULL OR velocidade BETWEEN 0 AND 300)) FROM clean
  UNION ALL SELECT 'arrival_order', 'error',
         count(*) FILTER (WHERE NOT (datahora_captura > datahora - INTERVAL 300 SECOND)) FROM clean
  UNION ALL SELECT 'codcet_in_registry', 'warn',
         count(*) FILTER (WHERE codcet IS NOT NULL
                          AND codcet NOT IN (SELECT codcet FROM reg WHERE codcet IS NOT NULL)) FROM clean
)
SELECT "check", severity, failing,
       CASE WHEN failing = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM counts
"""

TABLE_FRESHNESS_SQL = """
WITH newest AS (
  SELECT 'plate_readings' AS table_name, max(datahora_captura) AS newest FROM plate_readings
  UNION ALL SELECT 'complaint_feed',
         max(strptime(substr(file_name, 1, 22), '%Y%m%d_%H%M%S_%f') AT TIME ZONE 'America/Sao_Paulo')
         FROM complaint_feed
  UNION ALL SELECT 'gunfire_incidents', max(timestamp_insercao AT TIME ZONE 'America/Sao_Paulo')
         FROM gunfire_incidents
  UNION ALL SELECT 'service_tickets', max(data_inicio AT TIME ZONE 'America/Sao_Paulo') FROM service_tickets
  UNION ALL SELECT 'media_items', max(timestamp_insercao) FROM media_items
), aged AS (
  SELECT table_name, newest,
         (epoch_us(TIMESTAMPTZ '2024-02-01 00:00:00+00') - epoch_us(newest)) / 3600000000.0 AS age_hours
  FROM newest
)
SELECT table_name, newest, age_hours,
       CASE WHEN age_hours > 24 THEN 'error' WHEN age_hours > 6 THEN 'warn' ELSE 'pass' END AS status
FROM aged
"""
