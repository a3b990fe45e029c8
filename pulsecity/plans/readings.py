"""Plate-reading products: cleaning, flow, latency, outages and neighbours.

All products start from :func:`clean_readings`, a lazy view over the raw feed.  They
group by device, operator and local day or hour, so every heavy step is a partial
aggregate (map-side combine) and one very busy device never has to be sorted
inside a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsecity.functions.text import trim_ws
from pulsecity.functions.timecols import (from_local, hours_between, local_date,
                                          seconds_between, to_local)
from pulsecity.operators.dedup import first_per_key, latest_per_key
from pulsecity.operators.incremental import read_or_none, since_watermark
from pulsecity.operators.joins import date_spine
from pulsecity.session import LOCAL_TZ, scratch_path
from pulsecity.sources.tables import load, read_back, write_table

# Plates that test devices send instead of a real reading.
BLOCKED_PLATES = ("P0L1C14", "POL1C14")
# A reading may be stamped at most this many seconds after it arrived.
SKEW_LIMIT_S = 300
# Stored plate for a reading whose plate could not be read.
PLATE_PLACEHOLDER = "-------"

READING_KEY = ["datahora", "placa", "camera_numero"]
CLEAN_COLUMNS = ["datahora_captura", "placa", "tipoveiculo", "velocidade", "datahora",
                 "camera_numero", "codcet", "camera_latitude", "camera_longitude", "empresa"]

# Fixed periods of the metric tables, as in the city's reporting calendar.
FLOW_START_UTC = "2024-01-01 03:00:00"
INACTIVITY_START = "2024-01-01"
INACTIVITY_END = "2024-01-31"
REPORT_NOW_UTC = "2024-02-01 00:00:00"


# --------------------------------------------------------------------------- cleaning

def filter_valid_readings(raw: DataFrame, blocked=BLOCKED_PLATES,
                          skew_s: int = SKEW_LIMIT_S) -> DataFrame:
    """Keep readings that can be trusted.

    * arrival minus event time, in whole seconds, is above ``-skew_s`` (NULL fails);
    * the device id is present and has no ASCII letter;
    * a device id of ``''`` or ``'0'`` needs two non-zero coordinates;
    * the plate is present, not a blocked test plate, and has 0 or 7 characters.
    """
    cam = F.col("camera_numero")
    placa = F.col("placa")
    delay = seconds_between(F.col("datahora"), F.col("datahora_captura"))
    ok = ((delay > -skew_s)
          & cam.isNotNull() & ~cam.rlike("[A-Za-z]")
          & (~cam.isin("", "0") | ((F.col("camera_latitude") != 0) & (F.col("camera_longitude") != 0)))
          & placa.isNotNull() & ~placa.isin(*blocked) & F.length(placa).isin(0, 7))
    return raw.filter(ok)


def vehicle_type_lookup(types: DataFrame) -> DataFrame:
    """Vehicle-type map keyed by trimmed, upper-cased raw text."""
    return (types.select(F.upper(trim_ws(F.col("raw"))).alias("_vt_key"), "normalized")
            .groupBy("_vt_key").agg(F.min("normalized").alias("_vt_norm")))


def alias_pairs(aliases: DataFrame) -> DataFrame:
    """Distinct (codcet, camera_numero) pairs of the alias table, unchanged."""
    return aliases.select("codcet", "camera_numero").distinct()


def padded_code(cam) -> F.Column:
    """A 9- or 10-digit id left-padded to the 10-character device code, else NULL."""
    return F.when(cam.rlike(r"^[0-9]{9,10}\z"), F.lpad(cam, 10, "0"))


def resolve_device_id(df: DataFrame, aliases: DataFrame, with_rule: bool = False) -> DataFrame:
    """Add ``codcet``: the alias code(s) of ``camera_numero``, else its padded form, else NULL.

    A legacy number with several alias codes yields one row per code.
    """
    pairs = alias_pairs(aliases).withColumnRenamed("codcet", "_alias")
    out = df.join(pairs, "camera_numero", "left")
    padded = padded_code(F.col("camera_numero"))
    out = out.withColumn("codcet", F.coalesce(F.col("_alias"), padded))
    if with_rule:
        out = out.withColumn("rule", F.when(F.col("_alias").isNotNull(), "alias")
                             .when(padded.isNotNull(), "padded").otherwise("none"))
    return out.drop("_alias")


def normalize_readings(df: DataFrame, types: DataFrame) -> DataFrame:
    """Placeholder for unread plates, southern/western coordinates, mapped vehicle type."""
    vt = vehicle_type_lookup(types)
    out = (df.withColumn("_vt_key", F.upper(trim_ws(F.col("tipoveiculo"))))
           .join(vt, "_vt_key", "left"))
    return (out
            .withColumn("placa", F.when(F.col("placa") == "", F.lit(PLATE_PLACEHOLDER))
                        .otherwise(F.col("placa")))
            .withColumn("camera_latitude", -F.abs(F.col("camera_latitude")))
            .withColumn("camera_longitude", -F.abs(F.col("camera_longitude")))
            .withColumn("tipoveiculo", F.col("_vt_norm"))
            .drop("_vt_key", "_vt_norm"))


def drop_quarantined(df: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Remove readings of devices under quarantine (by code, or by raw id when unresolved)."""
    codes = (quarantine.select(F.col("codigo_equipamento").alias("_q")).distinct())
    key = F.coalesce(F.col("codcet"), F.col("camera_numero"))
    return df.join(codes, key == F.col("_q"), "left_anti")


def clean_readings(raw: DataFrame, types: DataFrame, aliases: DataFrame,
                   quarantine: DataFrame) -> DataFrame:
    """Valid, de-duplicated readings with normalised fields and resolved device code.

    Re-sent readings (same time, plate and device) keep the latest arrival.
    """
    valid = filter_valid_readings(raw.select(*[c for c in CLEAN_COLUMNS if c != "codcet"]))
    latest = latest_per_key(valid, READING_KEY, ["datahora_captura"])
    out = resolve_device_id(normalize_readings(latest, types), aliases)
    return drop_quarantined(out, quarantine).select(*CLEAN_COLUMNS)


def load_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_readings(load(spark, data_dir, "plate_readings"),
                          load(spark, data_dir, "vehicle_types"),
                          load(spark, data_dir, "device_aliases"),
                          load(spark, data_dir, "quarantine_devices"))


def device_id_resolution(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every raw device id with its current code, the rule used and its raw row count."""
    counts = (raw.filter(F.col("camera_numero").isNotNull())
              .groupBy("camera_numero").agg(F.count(F.lit(1)).alias("readings")))
    return resolve_device_id(counts, aliases, with_rule=True) \
        .select("camera_numero", "codcet", "rule", "readings")


# --------------------------------------------------------------------------- metrics

def daily_flow(clean: DataFrame, start_utc: str = FLOW_START_UTC, tz: str = LOCAL_TZ) -> DataFrame:
    """Readings, zero-speed readings and last arrival per operator, device and local day."""
    return (clean.filter(F.col("datahora") >= F.to_timestamp(F.lit(start_utc)))
            .withColumn("date", local_date(F.col("datahora"), tz))
            .groupBy("empresa", "codcet", "date")
            .agg(F.count(F.lit(1)).alias("total_leituras"),
                 F.count_if(F.col("velocidade") == 0).alias("total_velocidade_zero"),
                 F.max("datahora_captura").alias("max_datahora_captura"))
            .select("codcet", "empresa", "date", "total_leituras", "total_velocidade_zero",
                    "max_datahora_captura"))


def daily_measurements(clean: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Readings per local day, operator and device over the whole feed.

    The local date keeps the name ``datahora`` of the table it replaces; grouping is on
    the date itself, never on the instant.  A NULL device code forms its own group.
    """
    return (clean.withColumn("_day", local_date(F.col("datahora"), tz))
            .groupBy("_day", "empresa", "codcet")
            .agg(F.count(F.lit(1)).alias("medicoes"))
            .select(F.col("_day").alias("datahora"), "empresa", "codcet", "medicoes"))


def latency_rows(clean: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Distinct non-negative delays from 2024 on, with the local hour they fall in."""
    return (clean.filter((F.year("datahora") >= 2024)
                         & (F.col("datahora_captura") >= F.col("datahora")))
            .select("empresa",
                    F.date_trunc("hour", to_local(F.col("datahora"), tz))
                    .cast("timestamp_ntz").alias("data"),
                    "datahora_captura", "datahora",
                    seconds_between(F.col("datahora"), F.col("datahora_captura"))
                    .alias("latencia_segundos"))
            .distinct())


def latency_base(clean: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Latency rows with the run's greatest arrival on every row (a scalar subquery)."""
    rows = latency_rows(clean, tz)
    high = rows.agg(F.max("datahora_captura")).scalar()
    return rows.withColumn("max_datahora_captura", high)


PERCENTILES = (0.5, 0.75, 0.95, 0.99)


def hourly_latency_percentiles(base: DataFrame) -> DataFrame:
    """Exact interpolated delay percentiles per operator and local hour, one row per group."""
    p = F.percentile(F.col("latencia_segundos").cast("double"), F.array(*[F.lit(x) for x in PERCENTILES]))
    return (base.groupBy("empresa", "data").agg(p.alias("_p"))
            .select("empresa", "data", *[F.col("_p")[i].alias(f"p{int(x * 100)}")
                                          for i, x in enumerate(PERCENTILES)]))


def device_liveness(clean: DataFrame, now_utc: str = REPORT_NOW_UTC, hours: int = 24) -> DataFrame:
    """First and last reading, total and a recent-activity flag per device code."""
    now = F.to_timestamp(F.lit(now_utc))
    return (clean.filter(F.col("codcet").isNotNull()).groupBy("codcet")
            .agg(F.min("datahora").alias("first_reading"),
                 F.max("datahora").alias("last_reading"),
                 F.count(F.lit(1)).alias("total_readings"),
                 F.max("datahora_captura").alias("last_arrival"))
            .withColumn("active", F.col("last_reading") >= now - F.expr(f"INTERVAL {hours} HOURS")))


def device_latency_summary(clean: DataFrame) -> DataFrame:
    """Readings, exact mean and approximate median delay per operator and device."""
    delay = seconds_between(F.col("datahora"), F.col("datahora_captura"))
    return (clean.filter(F.col("datahora_captura") >= F.col("datahora"))
            .withColumn("_d", delay)
            .groupBy("empresa", "codcet")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg("_d").alias("avg_delay"),
                 F.percentile_approx("_d", 0.5).cast("bigint").alias("median_delay")))


# --------------------------------------------------------------------------- gaps

def _hour_buckets(readings: DataFrame, device: list[str], tz: str) -> DataFrame:
    """Per device, local date and UTC hour: first and last reading time.

    A bucket spans at most one real hour and never crosses local midnight, so the
    gap between two readings of the same bucket is under an hour.
    """
    return (readings
            .withColumn("date", local_date(F.col("datahora"), tz))
            .withColumn("_hour", F.date_trunc("hour", F.col("datahora")))
            .groupBy(*device, "date", "_hour")
            .agg(F.min("datahora").alias("_first"), F.max("datahora").alias("_last")))


def device_inactivity(clean: DataFrame, start: str = INACTIVITY_START, end: str = INACTIVITY_END,
                      tz: str = LOCAL_TZ) -> DataFrame:
    """Outage flags and delay statistics per device and local day.

    The gap of a reading is the whole hours to the device's next reading (its last
    reading runs to the next local midnight); gaps are summed on the reading's own
    day.  Within an hour bucket consecutive gaps truncate to zero hours, so only the
    last reading of each bucket contributes: the sum is computed from bucket
    aggregates plus a window over the (few) buckets of each device, never from a
    per-device sort of raw rows.
    """
    device = ["codcet", "empresa"]
    located = clean.filter(F.col("codcet").isNotNull())
    devices = located.groupBy(*device).agg(F.max("datahora_captura").alias("max_datahora_captura"))

    s, e = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    timely = (located.filter(F.col("datahora_captura") >= F.col("datahora"))
              .withColumn("date", local_date(F.col("datahora"), tz))
              .filter((F.col("date") >= s) & (F.col("date") <= e)))

    buckets = _hour_buckets(timely.drop("date"), device, tz)
    w = Window.partitionBy(*device).orderBy("date", "_hour")
    midnight = from_local(F.date_add(F.col("date"), 1).cast("timestamp_ntz"), tz)
    nxt = F.coalesce(F.lead("_first").over(w), midnight)
    gaps = (buckets.withColumn("_gap", hours_between(F.col("_last"), nxt))
            .groupBy(*device, "date").agg(F.sum("_gap").alias("_hours")))

    delay = seconds_between(F.col("datahora"), F.col("datahora_captura"))
    lat = (timely.withColumn("_d", delay).groupBy(*device, "date")
           .agg(F.avg("_d").alias("avg_latency"),
                F.percentile_approx("_d", 0.5).cast("bigint").alias("median_latency")))

    h = F.col("_hours")
    flag = lambda cond: F.coalesce(cond.cast("int"), F.lit(0))
    return (date_spine(devices, start, end)
            .join(gaps, device + ["date"], "left")
            .join(lat, device + ["date"], "left")
            .select("codcet", "date", "empresa",
                    flag(h > 1).alias("flag_1h"), flag(h > 3).alias("flag_3h"),
                    flag(h > 6).alias("flag_6h"), flag(h > 12).alias("flag_12h"),
                    flag(h >= 24).alias("flag_24h"),
                    F.coalesce("avg_latency", F.lit(0.0)).alias("avg_latency"),
                    F.coalesce("median_latency", F.lit(0).cast("bigint")).alias("median_latency"),
                    "max_datahora_captura"))


def previous_next(clean: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Previous and next reading time of every reading; silent days get a midnight row.

    Readings are ordered by time within small (device, minute) buckets; the first
    and last reading of a bucket take their outer neighbour from a window over the
    bucket aggregates.  A device sending a tenth of all rows thus sorts one minute of
    its readings per window partition, never an hour or a day of them.  From the first to
    the last day of all readings, a device's day without readings gets a row at local
    midnight whose previous reading is the last one before that day and whose next
    reading is the first one after it.
    """
    device = ["codcet", "empresa"]
    rows = (clean.filter(F.col("codcet").isNotNull())
            .select(*device, "datahora")
            .withColumn("date", local_date(F.col("datahora"), tz))
            .withColumn("_minute", F.date_trunc("minute", F.col("datahora"))))

    # Neighbours, days and the calendar all start from these, so they are computed once.
    minutes = (rows.groupBy(*device, "date", "_minute")
               .agg(F.min("datahora").alias("_first"), F.max("datahora").alias("_last"))).checkpoint()
    wb = Window.partitionBy(*device).orderBy("date", "_minute")
    buckets = minutes.select(*device, "date", "_minute",
                             F.lag("_last").over(wb).alias("_prev_bucket"),
                             F.lead("_first").over(wb).alias("_next_bucket"))

    wr = Window.partitionBy(*device, "date", "_minute").orderBy("datahora")
    readings = (rows.withColumn("_p", F.lag("datahora").over(wr))
                .withColumn("_n", F.lead("datahora").over(wr))
                .join(buckets, device + ["date", "_minute"])
                .select(*device, "date", "datahora",
                        F.coalesce("_p", "_prev_bucket").alias("ultima_leitura_anterior"),
                        F.coalesce("_n", "_next_bucket").alias("proxima_leitura_futura"),
                        F.lit(True).alias("leitura")))

    days = minutes.groupBy(*device, "date").agg(F.min("_first").alias("_dmin"), F.max("_last").alias("_dmax"))
    first, last = days.agg(F.min("date")).scalar(), days.agg(F.max("date")).scalar()
    spine = days.select(*device).distinct().withColumn("date", F.explode(F.sequence(first, last)))
    wd = Window.partitionBy(*device).orderBy("date")
    silent = (spine.join(days, device + ["date"], "left")
              .withColumn("_before", F.last("_dmax", ignorenulls=True)
                          .over(wd.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("_after", F.first("_dmin", ignorenulls=True)
                          .over(wd.rowsBetween(1, Window.unboundedFollowing)))
              .filter(F.col("_dmin").isNull())
              .select(*device, "date",
                      from_local(F.col("date").cast("timestamp_ntz"), tz).alias("datahora"),
                      F.col("_before").alias("ultima_leitura_anterior"),
                      F.col("_after").alias("proxima_leitura_futura"),
                      F.lit(False).alias("leitura")))
    return readings.unionByName(silent)


# --------------------------------------------------------------------------- both networks

RADAR_NETWORK = "radar"
LPR_NETWORK = "lpr"
ALL_READINGS_COLUMNS = ["datahora_captura", "placa", "tipoveiculo", "velocidade", "datahora",
                        "camera_numero", "id_ponto_coleta", "camera_latitude", "camera_longitude",
                        "localidade", "district", "sentido", "empresa", "rede"]


def radar_network_readings(raw: DataFrame, types: DataFrame, aliases: DataFrame,
                           quarantine: DataFrame) -> DataFrame:
    """Radar readings: as :func:`clean_readings`, but re-sends are judged per operator too."""
    valid = filter_valid_readings(raw.select(*[c for c in CLEAN_COLUMNS if c != "codcet"]))
    latest = latest_per_key(valid, READING_KEY + ["empresa"], ["datahora_captura"])
    out = resolve_device_id(normalize_readings(latest, types), aliases)
    return drop_quarantined(out, quarantine).select(
        *[c for c in CLEAN_COLUMNS if c not in ("camera_numero", "codcet")],
        F.coalesce("codcet", "camera_numero").alias("device"), F.lit(RADAR_NETWORK).alias("rede"))


def lpr_network_readings(raw: DataFrame, blocked=BLOCKED_PLATES, skew_s: int = SKEW_LIMIT_S) -> DataFrame:
    """Plate-reader readings: only the clock-skew and blocked-plate filters, newest re-send."""
    delay = seconds_between(F.col("datahora"), F.col("datahora_captura"))
    valid = raw.filter((delay > -skew_s) & ~F.col("placa").isin(*blocked))
    latest = latest_per_key(valid.select(*[c for c in CLEAN_COLUMNS if c != "codcet"]),
                            READING_KEY, ["datahora_captura"])
    return latest.select(*[c for c in CLEAN_COLUMNS if c not in ("camera_numero", "codcet")],
                         F.col("camera_numero").alias("device"), F.lit(LPR_NETWORK).alias("rede"))


def all_readings(radar: DataFrame, lpr: DataFrame | None, bridge: DataFrame,
                 site_rows: DataFrame) -> DataFrame:
    """Both networks in one table with the attributes of each device's collection site.

    ``bridge`` maps device code to site id (with the site key), ``site_rows`` holds one row
    per site.  Site coordinates win over the ones a reading carries.  Readings of a
    device without a site are kept, with NULL site attributes.  The site dimension is
    registry-sized, so Spark can join it without shuffling the readings.
    """
    feed = radar if lpr is None else radar.unionByName(lpr)
    dim = (bridge.join(site_rows.withColumnRenamed("origem", "_o"),
                       [bridge["origem"].eqNullSafe(F.col("_o")),
                        bridge["codigo_ponto_coleta"].eqNullSafe(site_rows["codigo_ponto_coleta"]),
                        bridge["sentido"].eqNullSafe(site_rows["sentido"])])
           .select(bridge["codcet"].alias("device"), bridge["origem"].alias("rede"), "id_ponto_coleta",
                   site_rows["latitude"].alias("_site_lat"), site_rows["longitude"].alias("_site_lon"),
                   site_rows["local"].alias("localidade"), site_rows["district"].alias("district"),
                   bridge["sentido"].alias("sentido")))
    # A device listed at several sites counts at one, so that no reading is repeated.
    dim = first_per_key(dim, ["device", "rede"], ["id_ponto_coleta"])
    out = feed.join(dim, ["device", "rede"], "left")
    return out.select(
        "datahora_captura", "placa", "tipoveiculo", "velocidade", "datahora",
        F.col("device").alias("camera_numero"), "id_ponto_coleta",
        F.coalesce("_site_lat", "camera_latitude").alias("camera_latitude"),
        F.coalesce("_site_lon", "camera_longitude").alias("camera_longitude"),
        "localidade", "district", "sentido", "empresa", "rede")


# --------------------------------------------------------------------------- incremental latency

def append_latency_base(spark: SparkSession, clean: DataFrame, target: str, tz: str = LOCAL_TZ) -> DataFrame:
    """One rerunnable run: latency rows of readings that arrived after the stored mark.

    The mark is the target's greatest ``datahora_captura`` (strictly greater is new); a
    missing or empty target takes everything.  Rows at or below the mark that arrive
    late are not added.  Returns the stored table.
    """
    stored = read_or_none(spark, target)
    fresh = since_watermark(clean, stored, "datahora_captura")
    base = latency_base(fresh, tz)
    write_table(base.withColumn("dia", F.to_date("data")), target, partition_by=["dia"],
                sort_by=["empresa", "data"], mode="append")
    return read_back(spark, target, base)


# --------------------------------------------------------------------------- jobs

def run_clean_readings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clean the raw feed and store it partitioned by local date of the reading."""
    df = load_clean_readings(spark, data_dir)
    path = out or scratch_path(spark, "clean_readings")
    write_table(df.withColumn("dia", local_date(F.col("datahora"))), path,
                partition_by=["dia"], sort_by=["codcet", "datahora"])
    return read_back(spark, path, df)


def run_device_id_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_id_resolution(load(spark, data_dir, "plate_readings"),
                                load(spark, data_dir, "device_aliases"))


def run_daily_flow(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Daily flow per operator, device and local day, stored partitioned by date."""
    df = daily_flow(load_clean_readings(spark, data_dir))
    path = out or scratch_path(spark, "daily_flow")
    write_table(df, path, partition_by=["date"], sort_by=["codcet"])
    return read_back(spark, path, df)


def run_daily_measurements(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Readings per local day, operator and device, stored partitioned by day."""
    df = daily_measurements(load_clean_readings(spark, data_dir))
    path = out or scratch_path(spark, "daily_measurements")
    write_table(df.withColumn("dia", F.col("datahora")), path, partition_by=["dia"],
                sort_by=["empresa", "codcet"])
    return read_back(spark, path, df)


def run_latency_base(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Latency base stored partitioned by local day of its hour."""
    df = latency_base(load_clean_readings(spark, data_dir))
    path = out or scratch_path(spark, "latency_base")
    write_table(df.withColumn("dia", F.to_date("data")), path, partition_by=["dia"],
                sort_by=["empresa", "data"])
    return read_back(spark, path, df)


INCREMENTAL_FIRST_CUT_UTC = "2024-01-16 00:00:00"


def run_latency_base_incremental(spark: SparkSession, data_dir: str, target: str | None = None,
                                 first_cut_utc: str = INCREMENTAL_FIRST_CUT_UTC) -> DataFrame:
    """Two runs into one target: readings that arrived before the cut, then all of them."""
    clean = load_clean_readings(spark, data_dir)
    path = target or scratch_path(spark, "latency_base_incremental")
    append_latency_base(spark, clean.filter(F.col("datahora_captura") < F.to_timestamp(F.lit(first_cut_utc))),
                        path)
    return append_latency_base(spark, clean, path)


def run_hourly_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_latency_percentiles(latency_rows(load_clean_readings(spark, data_dir)))


def run_device_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_inactivity(run_clean_readings(spark, data_dir))


def run_previous_next(spark: SparkSession, data_dir: str) -> DataFrame:
    return previous_next(run_clean_readings(spark, data_dir))


def run_device_liveness(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_liveness(load_clean_readings(spark, data_dir))


def run_device_latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_latency_summary(load_clean_readings(spark, data_dir))


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the landed tables (registered as views under their own
# names) that state what the products above return; the tests compare both.

CLEAN_READINGS_SQL = r"""
WITH valid AS (
  SELECT datahora_captura, placa, tipoveiculo, velocidade, datahora, camera_numero,
         camera_latitude, camera_longitude, empresa
  FROM plate_readings
  WHERE trunc((epoch_us(datahora_captura) - epoch_us(datahora)) / 1e6) > -300
    AND camera_numero IS NOT NULL AND NOT regexp_matches(camera_numero, '[A-Za-z]')
    AND (camera_numero NOT IN ('', '0') OR (camera_latitude <> 0 AND camera_longitude <> 0))
    AND placa IS NOT NULL AND placa NOT IN ('P0L1C14', 'POL1C14') AND length(placa) IN (0, 7)
), latest AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY datahora, placa, camera_numero
                             ORDER BY datahora_captura DESC, tipoveiculo DESC NULLS LAST,
                                      velocidade DESC NULLS LAST, camera_latitude DESC NULLS LAST,
                                      camera_longitude DESC NULLS LAST, empresa DESC NULLS LAST) = 1
), vt AS (
  SELECT upper(regexp_replace(raw, '^\s+|\s+$', '', 'g')) AS k, min(normalized) AS n
  FROM vehicle_types GROUP BY 1
), al AS (
  SELECT DISTINCT codcet, camera_numero FROM device_aliases
), res AS (
  SELECT l.datahora_captura,
         CASE WHEN l.placa = '' THEN '-------' ELSE l.placa END AS placa,
         vt.n AS tipoveiculo, l.velocidade, l.datahora, l.camera_numero,
         coalesce(al.codcet, CASE WHEN regexp_full_match(l.camera_numero, '[0-9]{9,10}')
                                  THEN lpad(l.camera_numero, 10, '0') END) AS codcet,
         -abs(l.camera_latitude) AS camera_latitude, -abs(l.camera_longitude) AS camera_longitude,
         l.empresa
  FROM latest l
  LEFT JOIN vt ON vt.k = upper(regexp_replace(l.tipoveiculo, '^\s+|\s+$', '', 'g'))
  LEFT JOIN al ON al.camera_numero = l.camera_numero
)
SELECT * FROM res
WHERE coalesce(codcet, camera_numero) NOT IN (SELECT codigo_equipamento FROM quarantine_devices)
"""

DEVICE_ID_RESOLUTION_SQL = r"""
WITH ids AS (
  SELECT camera_numero, count(*) AS readings FROM plate_readings
  WHERE camera_numero IS NOT NULL GROUP BY 1
), al AS (SELECT DISTINCT codcet, camera_numero FROM device_aliases)
SELECT ids.camera_numero,
       coalesce(al.codcet, CASE WHEN regexp_full_match(ids.camera_numero, '[0-9]{9,10}')
                                THEN lpad(ids.camera_numero, 10, '0') END) AS codcet,
       CASE WHEN al.codcet IS NOT NULL THEN 'alias'
            WHEN regexp_full_match(ids.camera_numero, '[0-9]{9,10}') THEN 'padded'
            ELSE 'none' END AS rule,
       ids.readings
FROM ids LEFT JOIN al ON al.camera_numero = ids.camera_numero
"""

DAILY_FLOW_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL})
SELECT codcet, empresa, CAST(timezone('America/Sao_Paulo', datahora) AS DATE) AS date,
       count(*) AS total_leituras, count(*) FILTER (WHERE velocidade = 0) AS total_velocidade_zero,
       max(datahora_captura) AS max_datahora_captura
FROM clean WHERE datahora >= TIMESTAMPTZ '2024-01-01 03:00:00+00'
GROUP BY 1, 2, 3
"""

DAILY_MEASUREMENTS_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL})
SELECT CAST(timezone('America/Sao_Paulo', datahora) AS DATE) AS datahora, empresa, codcet,
       count(*) AS medicoes
FROM clean
GROUP BY 1, 2, 3
"""

LATENCY_ROWS_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL})
SELECT DISTINCT empresa, date_trunc('hour', timezone('America/Sao_Paulo', datahora)) AS data,
       datahora_captura, datahora,
       CAST(trunc((epoch_us(datahora_captura) - epoch_us(datahora)) / 1e6) AS BIGINT) AS latencia_segundos
FROM clean
WHERE year(timezone('UTC', datahora)) >= 2024 AND datahora_captura >= datahora
"""

LATENCY_BASE_SQL = f"""
WITH r AS ({LATENCY_ROWS_SQL})
SELECT *, max(datahora_captura) OVER () AS max_datahora_captura FROM r
"""

HOURLY_LATENCY_PERCENTILES_SQL = f"""
WITH r AS ({LATENCY_ROWS_SQL})
SELECT empresa, data,
       quantile_cont(latencia_segundos, 0.5) AS p50, quantile_cont(latencia_segundos, 0.75) AS p75,
       quantile_cont(latencia_segundos, 0.95) AS p95, quantile_cont(latencia_segundos, 0.99) AS p99
FROM r GROUP BY 1, 2
"""

DEVICE_LIVENESS_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL})
SELECT codcet, min(datahora) AS first_reading, max(datahora) AS last_reading,
       count(*) AS total_readings, max(datahora_captura) AS last_arrival,
       max(datahora) >= TIMESTAMPTZ '2024-02-01 00:00:00+00' - INTERVAL 24 HOUR AS active
FROM clean WHERE codcet IS NOT NULL GROUP BY 1
"""

DEVICE_INACTIVITY_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}),
devices AS (
  SELECT codcet, empresa, max(datahora_captura) AS max_datahora_captura
  FROM clean WHERE codcet IS NOT NULL GROUP BY 1, 2
), spine AS (
  SELECT d.*, CAST(g.day AS DATE) AS date FROM devices d,
  generate_series(DATE '2024-01-01', DATE '2024-01-31', INTERVAL 1 DAY) AS g(day)
), timely AS (
  SELECT codcet, empresa, datahora, datahora_captura,
         CAST(timezone('America/Sao_Paulo', datahora) AS DATE) AS date
  FROM clean
  WHERE codcet IS NOT NULL AND datahora_captura >= datahora
    AND CAST(timezone('America/Sao_Paulo', datahora) AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
), gaps AS (
  SELECT codcet, empresa, date,
         CAST(trunc((epoch_us(coalesce(
             lead(datahora) OVER (PARTITION BY codcet, empresa ORDER BY date, datahora),
             timezone('America/Sao_Paulo', CAST(date + 1 AS TIMESTAMP)))) - epoch_us(datahora)) / 3.6e9)
              AS BIGINT) AS h
  FROM timely
), daily AS (SELECT codcet, empresa, date, sum(h) AS hours FROM gaps GROUP BY 1, 2, 3),
lat AS (
  SELECT codcet, empresa, date,
         avg(trunc((epoch_us(datahora_captura) - epoch_us(datahora)) / 1e6)) AS avg_latency,
         CAST(quantile_disc(trunc((epoch_us(datahora_captura) - epoch_us(datahora)) / 1e6), 0.5) AS BIGINT) AS median_latency
  FROM timely GROUP BY 1, 2, 3
)
SELECT s.codcet, s.date, s.empresa,
       CAST(coalesce(d.hours > 1, false) AS INT) AS flag_1h,
       CAST(coalesce(d.hours > 3, false) AS INT) AS flag_3h,
       CAST(coalesce(d.hours > 6, false) AS INT) AS flag_6h,
       CAST(coalesce(d.hours > 12, false) AS INT) AS flag_12h,
       CAST(coalesce(d.hours >= 24, false) AS INT) AS flag_24h,
       coalesce(l.avg_latency, 0) AS avg_latency, coalesce(l.median_latency, 0) AS median_latency,
       s.max_datahora_captura
FROM spine s
LEFT JOIN daily d USING (codcet, empresa, date)
LEFT JOIN lat l USING (codcet, empresa, date)
"""

DEVICE_LATENCY_SUMMARY_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL})
SELECT empresa, codcet, count(*) AS readings,
       avg(trunc((epoch_us(datahora_captura) - epoch_us(datahora)) / 1e6)) AS avg_delay,
       CAST(quantile_disc(trunc((epoch_us(datahora_captura) - epoch_us(datahora)) / 1e6), 0.5) AS BIGINT) AS median_delay
FROM clean WHERE datahora_captura >= datahora GROUP BY 1, 2
"""

_LATENCY_SELECT = """
SELECT DISTINCT empresa, date_trunc('hour', timezone('America/Sao_Paulo', datahora)) AS data,
       datahora_captura, datahora,
       CAST(trunc((epoch_us(datahora_captura) - epoch_us(datahora)) / 1e6) AS BIGINT) AS latencia_segundos
FROM clean
WHERE year(timezone('UTC', datahora)) >= 2024 AND datahora_captura >= datahora"""

LATENCY_BASE_INCREMENTAL_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}),
first_rows AS ({_LATENCY_SELECT} AND datahora_captura < TIMESTAMPTZ '2024-01-16 00:00:00+00'),
second_rows AS ({_LATENCY_SELECT}
  AND datahora_captura > coalesce((SELECT max(datahora_captura) FROM first_rows), TIMESTAMPTZ '-infinity'))
SELECT *, max(datahora_captura) OVER () AS max_datahora_captura FROM first_rows
UNION
SELECT *, max(datahora_captura) OVER () AS max_datahora_captura FROM second_rows
"""
