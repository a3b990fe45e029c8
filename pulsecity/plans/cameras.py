"""Lists of the other camera systems: plate-reader lanes and all video cameras."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsecity.functions.text import blank_to_null, squish, strip_accents, strip_all_ws, trim_ws
from pulsecity.operators.dedup import latest_per_key
from pulsecity.operators.spatial import assign_region
from pulsecity.plans.registry import cameras_clean, plain_decimal
from pulsecity.sources.tables import load, load_list

TRIAL_LANE = "lpr-poc"
OWNED_MODELS = ("FIXA", "PTZ", "PANORÂMICA")
STREAM_ROOT = "rtsp://vms.invalid/"
VMS_NOW_UTC = "2024-02-01 00:00:00"
VMS_MAX_AGE_DAYS = 45

_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
_IPV4 = rf"^({_OCTET}\.){{3}}{_OCTET}\z"


def _place(c: Column) -> Column:
    return blank_to_null(squish(F.upper(strip_accents(c))))


def lpr_lanes_clean(lanes: DataFrame, districts: DataFrame) -> DataFrame:
    """Current row per plate-reader lane; site code, street and direction come from its label.

    A label reads ``CODE - NAME | street | SENTIDO direction | FAIXA n``.
    """
    label = F.col("capture_place_description")
    trial = F.coalesce(F.lower(label).contains(TRIAL_LANE), F.lit(False))
    current = latest_per_key(lanes.filter(~trial), ["lane_code"], ["created_at"])
    parts = F.split(label, r"\|")
    way = F.upper("direction")
    rows = current.select(
        F.col("lane_code").alias("id_camera"),
        blank_to_null(strip_all_ws(F.substring_index(parts[0], "-", 1))).alias("codigo_ponto_coleta"),
        blank_to_null(trim_ws(parts[0])).alias("nome"),
        _place(F.get(parts, F.lit(1))).alias("local"),
        _place(F.regexp_extract(label, r"SENTIDO ([^|]*)", 1)).alias("sentido"),
        F.when(way == "ENTRANCE", "ENTRADA").when(way == "EXIT", "SAÍDA").when(way == "INTERNAL", "INTERNA")
        .alias("direcao"),
        F.col("status").alias("ativo"), "latitude", "longitude")
    return assign_region(rows, "latitude", "longitude", districts, "geometry", "nome", "district")


def _whole_number(c: Column) -> Column:
    """Digits without leading zeros, NULL for anything else."""
    t = trim_ws(c)
    return F.when(t.rlike(r"^[0-9]+\z"), F.regexp_replace(t, r"^0+(?=[0-9])", ""))


def mutual_latest(entries: DataFrame, left: str, right: str, order: str) -> DataFrame:
    """Entries that are the latest both for their ``left`` and for their ``right`` value."""
    newest = lambda key: F.max(order).over(Window.partitionBy(key))
    return (entries.withColumn("_l", newest(left)).withColumn("_r", newest(right))
            .filter((F.col(order) == F.col("_l")) & (F.col(order) == F.col("_r"))).drop("_l", "_r"))


def owned_cameras(owned: DataFrame, entries: DataFrame, now_utc: str = VMS_NOW_UTC,
                  max_age_days: int = VMS_MAX_AGE_DAYS) -> DataFrame:
    """The city's own cameras that are well described and listed in the video system."""
    current = latest_per_key(owned, ["mascara"], ["updated_at"])
    good = (current.withColumn("_lat", plain_decimal(F.col("latitude")))
            .withColumn("_lon", plain_decimal(F.col("longitude")))
            .filter(F.col("mascara").rlike(r"^[0-9]{7}\z") & F.col("ip_da_camera").rlike(_IPV4)
                    & F.col("modelo").isin(*OWNED_MODELS) & (F.col("vms_ou_sentry") == "VMS")
                    & F.col("_lat").isNotNull() & F.col("_lon").isNotNull()))
    since = F.to_timestamp(F.lit(now_utc)) - F.make_dt_interval(days=F.lit(max_age_days))
    live = (mutual_latest(entries.filter(F.col("timestamp_insercao") >= since), "entity_id", "codigo_camera",
                          "timestamp_insercao")
            .groupBy(F.col("codigo_camera").alias("mascara")).agg(F.min("entity_id").alias("entity_id")))
    return good.join(live, "mascara").select(
        F.col("mascara").alias("codigo"), F.col("endereco").alias("nome"), F.lit(None).cast("string").alias("zona"),
        F.col("_lat").alias("latitude"), F.col("_lon").alias("longitude"),
        F.concat(F.lit(STREAM_ROOT), "entity_id").alias("stream_url"), F.lit("vms").alias("sistema"),
        F.lit(False).alias("interna"))


def video_cameras(city: DataFrame, indoor: DataFrame, own: DataFrame) -> DataFrame:
    """City cameras with a position and the city's own cameras, one row per camera."""
    inside = indoor.select(_whole_number(F.col("codigo")).alias("_n"), F.lit(True).alias("_in")).distinct()
    placed = city.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).dropDuplicates(["codigo"])
    rows = placed.withColumn("_n", _whole_number(F.col("codigo"))).join(inside, "_n", "left").select(
        "codigo", "nome", "zona", "latitude", "longitude", "stream_url", F.lit("cidade").alias("sistema"),
        F.coalesce("_in", F.lit(False)).alias("interna"))
    return rows.unionByName(own)


# --------------------------------------------------------------------------- jobs

def run_lpr_lanes_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return lpr_lanes_clean(load_list(spark, data_dir, "city_lists", "lpr_lanes"), load(spark, data_dir, "districts"))


def run_video_cameras(spark: SparkSession, data_dir: str) -> DataFrame:
    lists = lambda name: load_list(spark, data_dir, "city_lists", name)
    return video_cameras(cameras_clean(load(spark, data_dir, "city_cameras")), lists("indoor_cameras"),
                         owned_cameras(lists("owned_cameras"), lists("vms_cameras")))


# --------------------------------------------------------------------------- reference SQL

VIDEO_CAMERAS_SQL = r"""
WITH owned AS (
  SELECT unnest(owned_cameras) FROM city_lists WHERE owned_cameras IS NOT NULL
), own AS (
  SELECT * FROM owned QUALIFY row_number() OVER (PARTITION BY mascara ORDER BY updated_at DESC NULLS LAST) = 1
), vms AS (
  SELECT unnest(vms_cameras) FROM city_lists WHERE vms_cameras IS NOT NULL
), live AS (
  SELECT codigo_camera, min(entity_id) AS entity_id
  FROM (SELECT * FROM vms WHERE timestamp_insercao >= TIMESTAMPTZ '2023-12-18 00:00:00+00'
        QUALIFY rank() OVER (PARTITION BY entity_id ORDER BY timestamp_insercao DESC) = 1
            AND rank() OVER (PARTITION BY codigo_camera ORDER BY timestamp_insercao DESC) = 1)
  GROUP BY 1
)
SELECT mascara AS codigo, endereco AS nome, NULL AS zona, TRY_CAST(latitude AS DOUBLE) AS latitude,
       TRY_CAST(longitude AS DOUBLE) AS longitude, 'rtsp://vms.invalid/' || entity_id AS stream_url,
       'vms' AS sistema, false AS interna
FROM own JOIN live ON codigo_camera = mascara
WHERE regexp_full_match(mascara, '[0-9]{7}') AND modelo IN ('FIXA', 'PTZ', 'PANORÂMICA') AND vms_ou_sentry = 'VMS'
  AND regexp_full_match(ip_da_camera, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
  AND list_max([CAST(o AS INTEGER) FOR o IN string_split(ip_da_camera, '.')]) <= 255
  AND TRY_CAST(latitude AS DOUBLE) IS NOT NULL AND TRY_CAST(longitude AS DOUBLE) IS NOT NULL
"""
