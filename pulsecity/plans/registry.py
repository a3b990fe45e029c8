"""Device registry products: radars, cameras, collection sites and their links.

Registries are small next to the readings, but every step is still a join or an
aggregate that Spark distributes; readings are always aggregated per device
before they meet a registry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsecity.functions.text import blank_to_null, squish, strip_accents, strip_all_ws, trim_ws
from pulsecity.operators.dedup import latest_per_key
from pulsecity.operators.incremental import only_new, read_or_none
from pulsecity.operators.spatial import assign_region, nearest
from pulsecity.plans import readings as R
from pulsecity.plans.readings import REPORT_NOW_UTC, load_clean_readings
from pulsecity.session import scratch_path
from pulsecity.sources.tables import load, write_table

# Contracts numbered below this carry devices that never send readings.
MIN_CONTRACT = 48
SITE_ID_WIDTH = 7
NEAREST_K = 5
NEAREST_MAX_M = 100_000.0
RADAR_ORIGIN = "radar"

_PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def plain_decimal(c, pattern: str = _PLAIN_DECIMAL):
    """Trimmed text as a double, NULL unless it matches the number pattern."""
    t = trim_ws(c)
    return F.when(t.rlike(pattern), t.cast("double"))


def _flag(c):
    t = F.lower(trim_ws(c))
    return F.when(t == "true", True).when(t == "false", False)


def _iso_date(c):
    t = trim_ws(c)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(t, "yyyy-MM-dd"))


def _label(c):
    return squish(F.upper(c))


# --------------------------------------------------------------------------- radars

def radar_registry_clean(raw: DataFrame, min_contract: int = MIN_CONTRACT) -> DataFrame:
    """Typed, trimmed and upper-cased radar list, limited to current contracts."""
    code = trim_ws(F.col("codCET"))
    contract = F.substring(code, 1, 3)
    return (raw.filter(contract.try_cast("int") >= min_contract)
            .select(F.upper(strip_all_ws(F.col("locequiP45"))).alias("codigo_ponto_coleta"),
                    contract.alias("codigo_contrato"),
                    code.alias("codcet"),
                    _label(F.col("locequip")).alias("local"),
                    _label(F.col("bairro")).alias("bairro"),
                    plain_decimal(F.col("latitude")).alias("latitude"),
                    plain_decimal(F.col("longitude")).alias("longitude"),
                    _label(F.col("logradouro")).alias("logradouro"),
                    _label(F.col("sentido")).alias("sentido"),
                    _flag(F.col("suspenso")).alias("suspenso"),
                    F.upper(trim_ws(F.col("status"))).alias("status"),
                    _iso_date(F.col("inicioOperacao")).alias("inicio_operacao"),
                    _iso_date(F.col("fimContrato")).alias("fim_contrato"),
                    _label(F.col("empresa")).alias("empresa")))


def device_alias_map(aliases: DataFrame) -> DataFrame:
    """Distinct legacy-number to device-code pairs."""
    return aliases.select("codcet", "camera_numero").distinct()


def devices_with_districts(radars: DataFrame, districts: DataFrame) -> DataFrame:
    """Plate-reading devices with accent-folded labels and the district they lie in."""
    folded = radars.distinct()
    for c in ("local", "bairro", "logradouro", "sentido"):
        folded = folded.withColumn(c, strip_accents(F.col(c)))
    located = assign_region(folded, "latitude", "longitude", districts, "geometry", "nome", "district")
    return located.select("codcet", "codigo_ponto_coleta", F.lit(RADAR_ORIGIN).alias("origem"),
                          "local", "bairro", "logradouro", "sentido", "latitude", "longitude",
                          "status", "district")


def load_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return devices_with_districts(radar_registry_clean(load(spark, data_dir, "radar_registry")),
                                  load(spark, data_dir, "districts"))


# --------------------------------------------------------------------------- sites

SITE_KEY = ["origem_equipamento", "codigo_ponto_coleta", "sentido"]


def site_keys(devices: DataFrame) -> DataFrame:
    return (devices.filter(F.col("codigo_ponto_coleta").isNotNull())
            .select(F.col("origem").alias("origem_equipamento"), "codigo_ponto_coleta", "sentido")
            .distinct())


def assign_stable_ids(keys: DataFrame, key_cols: list[str], existing: DataFrame | None,
                      id_col: str, width: int = SITE_ID_WIDTH, buckets: int = 64) -> DataFrame:
    """Give new keys ids max+1, max+2, ... in hash order; ids of known keys never change.

    Numbering is spread over hash buckets: a row number inside each bucket plus the
    bucket's offset (a running sum over the per-bucket counts), so no single task
    orders all keys.  Raises ``ValueError`` if an id would need more than ``width`` digits.
    """
    fp = F.xxhash64(*[F.coalesce(F.col(c), F.lit("\u0000")) for c in key_cols])
    if existing is None:
        existing = keys.sparkSession.createDataFrame(
            [], f"{id_col} string, " + ", ".join(f"{c} string" for c in key_cols))
    known = existing.select(id_col, *key_cols)
    cond = [keys[c].eqNullSafe(known[c]) for c in key_cols]
    new = keys.join(known, cond, "left_anti").withColumn("_fp", fp) \
        .withColumn("_b", F.pmod(F.col("_fp"), F.lit(buckets)))
    base = known.agg(F.max(F.col(id_col).cast("long"))).first()[0] or 0
    counts = new.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    if base + total >= 10 ** width:
        raise ValueError(f"{id_col}: {base + total} needs more than {width} digits")
    offsets = counts.withColumn(
        "_off", F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)))
    ordered = Window.partitionBy("_b").orderBy("_fp", *key_cols)
    # One offset row per hash bucket: at most ``buckets`` rows, so the broadcast is bounded.
    numbered = (new.join(F.broadcast(offsets), "_b")
                .withColumn("_id", F.lit(base) + F.coalesce(F.col("_off"), F.lit(0))
                            + F.row_number().over(ordered))
                .select(F.lpad(F.col("_id").cast("string"), width, "0").alias(id_col), *key_cols))
    return known.unionByName(numbered)


def site_ids(devices: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Stable seven-digit site ids, merging new site keys into an existing map."""
    return assign_stable_ids(site_keys(devices), SITE_KEY, existing, "id_ponto_coleta")


def sites(devices: DataFrame) -> DataFrame:
    """One row per site: place and district of its highest device code, mean position."""
    pick = F.max(F.struct("codcet", "local", "district"))
    return (devices.filter(F.col("codigo_ponto_coleta").isNotNull())
            .groupBy("origem", "codigo_ponto_coleta", "sentido")
            .agg(pick.alias("_top"),
                 F.round(F.avg("latitude"), 6).alias("latitude"),
                 F.round(F.avg("longitude"), 6).alias("longitude"),
                 F.coalesce(F.bool_or(F.col("status") == "ATIVO"), F.lit(False)).alias("ativo"),
                 F.count_distinct("codcet").alias("devices"))
            .select("origem", "codigo_ponto_coleta", "sentido", F.col("_top.local").alias("local"),
                    F.col("_top.district").alias("district"), "latitude", "longitude", "ativo", "devices"))


def device_sites(devices: DataFrame, ids: DataFrame) -> DataFrame:
    """Device code to stable site id, joined on the full site key."""
    links = (devices.filter(F.col("codigo_ponto_coleta").isNotNull())
             .select("codcet", "origem", "codigo_ponto_coleta", "sentido").distinct())
    cond = [links["origem"].eqNullSafe(ids["origem_equipamento"]),
            links["codigo_ponto_coleta"].eqNullSafe(ids["codigo_ponto_coleta"]),
            links["sentido"].eqNullSafe(ids["sentido"])]
    return links.join(ids, cond).select(
        links["codcet"], ids["id_ponto_coleta"], links["origem"], links["codigo_ponto_coleta"],
        links["sentido"])


def site_activity(ids: DataFrame, bridge: DataFrame, clean: DataFrame,
                  now_utc: str = REPORT_NOW_UTC, hours: int = 24) -> DataFrame:
    """Last reading, total readings and a recent-activity flag per site (all sites kept)."""
    per_device = (clean.filter(F.col("codcet").isNotNull()).groupBy("codcet")
                  .agg(F.max("datahora").alias("_last"), F.count(F.lit(1)).alias("_n")))
    per_site = (bridge.join(per_device, "codcet")
                .groupBy("id_ponto_coleta")
                .agg(F.max("_last").alias("ultima_leitura"), F.sum("_n").alias("total_leituras")))
    now = F.to_timestamp(F.lit(now_utc))
    return (ids.join(per_site, "id_ponto_coleta", "left")
            .select("id_ponto_coleta", F.col("origem_equipamento").alias("origem"),
                    "codigo_ponto_coleta", "sentido", "ultima_leitura",
                    F.coalesce("total_leituras", F.lit(0)).cast("bigint").alias("total_leituras"),
                    F.coalesce(F.col("ultima_leitura") >= now - F.expr(f"INTERVAL {hours} HOURS"),
                               F.lit(False)).alias("ativo_24h")))


def id_gaps(ids: DataFrame, id_col: str = "id_ponto_coleta") -> DataFrame:
    """Ids, other than the smallest, whose predecessor is missing."""
    nums = ids.select(id_col, F.col(id_col).cast("long").alias("_n"))
    smallest = nums.agg(F.min("_n")).scalar()
    prev = nums.select((F.col("_n") + 1).alias("_n"))
    return (nums.filter(F.col("_n") != smallest).join(prev, "_n", "left_anti")
            .select(id_col))


# --------------------------------------------------------------------------- cameras

def cameras_clean(raw: DataFrame) -> DataFrame:
    """Typed city cameras; coordinates stored times 10,000 are scaled back."""
    lat = plain_decimal(F.col("Latitude"), _NUMBER)
    lon = plain_decimal(F.col("Longitude"), _NUMBER)
    url = blank_to_null(trim_ws(F.col("Streamming")))
    return raw.select(
        trim_ws(F.col("CameraCode")).alias("codigo"),
        blank_to_null(squish(F.col("CameraName"))).alias("nome"),
        trim_ws(F.col("CameraZone")).alias("zona"),
        F.when(F.abs(lat) > 90, lat / 10000).otherwise(lat).alias("latitude"),
        F.when(F.abs(lon) > 180, lon / 10000).otherwise(lon).alias("longitude"),
        url.alias("stream_url"),
        url.isNotNull().alias("has_stream"))


def radar_points(radars: DataFrame) -> DataFrame:
    """One point per radar code (coordinates of one of its rows when repeated)."""
    return (radars.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .groupBy("codcet").agg(F.min(F.struct("latitude", "longitude")).alias("_p"))
            .select("codcet", F.col("_p.latitude").alias("latitude"), F.col("_p.longitude").alias("longitude")))


def radar_nearest_cameras(radars: DataFrame, cameras: DataFrame,
                          k: int = NEAREST_K, max_m: float = NEAREST_MAX_M) -> DataFrame:
    """Five nearest cameras within 100 km of each radar; unnamed cameras dropped after ranking."""
    near = nearest(radar_points(radars), ["codcet"], "latitude", "longitude",
                   cameras, "codigo", "latitude", "longitude", k=k, max_m=max_m, right_cols=["nome"])
    return near.filter(F.col("nome").isNotNull()).select(
        "codcet", F.col("codigo").alias("codigo_camera"), F.col("nome").alias("nome_camera"),
        "rank", "distance_m")


def site_nearest_cameras(site_rows: DataFrame, cameras: DataFrame,
                         k: int = NEAREST_K, max_m: float = NEAREST_MAX_M) -> DataFrame:
    """Five nearest named cameras within 100 km of each site."""
    named = cameras.filter(F.col("nome").isNotNull())
    near = nearest(site_rows, ["origem", "codigo_ponto_coleta", "sentido"], "latitude", "longitude",
                   named, "codigo", "latitude", "longitude", k=k, max_m=max_m)
    return near.select("origem", "codigo_ponto_coleta", "sentido",
                       F.col("codigo").alias("codigo_camera"), "rank", "distance_m")


def device_registry_reconcile(radars: DataFrame, clean: DataFrame) -> DataFrame:
    """Registry devices merged with observed ones; registry coordinates win."""
    reg = (radars.groupBy("codcet")
           .agg(F.max(F.struct((F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("f"),
                               "latitude", "longitude")).alias("_p"))
           .select("codcet", F.col("_p.latitude").alias("_rlat"), F.col("_p.longitude").alias("_rlon"),
                   F.lit(True).alias("in_registry")))
    seen = latest_per_key(clean.filter(F.col("codcet").isNotNull())
                          .select("codcet", "datahora", "datahora_captura", "camera_latitude", "camera_longitude"),
                          ["codcet"], ["datahora", "datahora_captura"])
    obs = seen.select("codcet", F.col("camera_latitude").alias("_olat"),
                      F.col("camera_longitude").alias("_olon"), F.lit(True).alias("observed"))
    return (reg.join(obs, "codcet", "full")
            .select("codcet", F.coalesce("_rlat", "_olat").alias("latitude"),
                    F.coalesce("_rlon", "_olon").alias("longitude"),
                    F.coalesce("in_registry", F.lit(False)).alias("in_registry"),
                    F.coalesce("observed", F.lit(False)).alias("observed")))


def registry_reference_check(clean: DataFrame, radars: DataFrame) -> DataFrame:
    """Device codes seen in readings but missing from the registry, with their counts."""
    counts = (clean.filter(F.col("codcet").isNotNull()).groupBy("codcet")
              .agg(F.count(F.lit(1)).alias("readings")))
    return counts.join(radars.select("codcet").distinct(), "codcet", "left_anti")


# --------------------------------------------------------------------------- jobs

def run_radar_registry_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return radar_registry_clean(load(spark, data_dir, "radar_registry"))


def run_device_alias_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_alias_map(load(spark, data_dir, "device_aliases"))


def run_devices_with_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_devices(spark, data_dir)


SITE_IDS_SCHEMA = "id_ponto_coleta string, origem_equipamento string, codigo_ponto_coleta string, sentido string"


def extend_site_ids(spark: SparkSession, devices: DataFrame, path: str) -> DataFrame:
    """Append ids of new sites to the map stored at ``path``; rows already there are never rewritten."""
    existing = read_or_none(spark, path, SITE_IDS_SCHEMA)
    write_table(only_new(site_ids(devices, existing), existing, ["id_ponto_coleta"]), path, mode="append")
    return spark.read.schema(SITE_IDS_SCHEMA).parquet(path)


def run_site_ids(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Build the stored site id map, or extend it in place, and return it."""
    return extend_site_ids(spark, load_devices(spark, data_dir), target or scratch_path(spark, "site_ids"))


def _stored_site_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_site_ids(spark, data_dir)


def run_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return sites(load_devices(spark, data_dir))


def run_device_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_sites(load_devices(spark, data_dir), _stored_site_ids(spark, data_dir))


def run_site_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = _stored_site_ids(spark, data_dir)
    bridge = device_sites(load_devices(spark, data_dir), ids)
    return site_activity(ids, bridge, load_clean_readings(spark, data_dir))


def run_site_id_gap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return id_gaps(_stored_site_ids(spark, data_dir))


def run_cameras_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cameras_clean(load(spark, data_dir, "city_cameras"))


def run_radar_nearest_cameras(spark: SparkSession, data_dir: str) -> DataFrame:
    return radar_nearest_cameras(radar_registry_clean(load(spark, data_dir, "radar_registry")),
                                 cameras_clean(load(spark, data_dir, "city_cameras")))


def run_site_nearest_cameras(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_nearest_cameras(sites(load_devices(spark, data_dir)),
                                cameras_clean(load(spark, data_dir, "city_cameras")))


def run_device_registry_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_registry_reconcile(radar_registry_clean(load(spark, data_dir, "radar_registry")),
                                     load_clean_readings(spark, data_dir))


def run_registry_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry_reference_check(load_clean_readings(spark, data_dir),
                                    radar_registry_clean(load(spark, data_dir, "radar_registry")))


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the landed tables that state what the products return.

_TRIM = r"regexp_replace({}, '^\s+|\s+$', '', 'g')"
_SQUISH_UPPER = r"regexp_replace(regexp_replace(upper({}), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')"


def _t(c: str) -> str:
    return _TRIM.format(c)


def _su(c: str) -> str:
    return _SQUISH_UPPER.format(c)


RADAR_REGISTRY_CLEAN_SQL = f"""
SELECT upper(regexp_replace(locequiP45, '\\s+', '', 'g')) AS codigo_ponto_coleta,
       left({_t('codCET')}, 3) AS codigo_contrato,
       {_t('codCET')} AS codcet,
       {_su('locequip')} AS local, {_su('bairro')} AS bairro,
       CASE WHEN regexp_full_match({_t('latitude')}, '[+-]?[0-9]+(\\.[0-9]+)?')
            THEN CAST({_t('latitude')} AS DOUBLE) END AS latitude,
       CASE WHEN regexp_full_match({_t('longitude')}, '[+-]?[0-9]+(\\.[0-9]+)?')
            THEN CAST({_t('longitude')} AS DOUBLE) END AS longitude,
       {_su('logradouro')} AS logradouro, {_su('sentido')} AS sentido,
       CASE lower({_t('suspenso')}) WHEN 'true' THEN true WHEN 'false' THEN false END AS suspenso,
       upper({_t('status')}) AS status,
       CASE WHEN regexp_full_match({_t('inicioOperacao')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN try_cast({_t('inicioOperacao')} AS DATE) END AS inicio_operacao,
       CASE WHEN regexp_full_match({_t('fimContrato')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN try_cast({_t('fimContrato')} AS DATE) END AS fim_contrato,
       {_su('empresa')} AS empresa
FROM radar_registry
WHERE try_cast(left({_t('codCET')}, 3) AS INTEGER) >= 48
"""

DEVICE_ALIAS_MAP_SQL = "SELECT DISTINCT codcet, camera_numero FROM device_aliases"

CAMERAS_CLEAN_SQL = f"""
WITH t AS (
  SELECT {_t('CameraCode')} AS codigo,
         nullif(regexp_replace({_t('CameraName')}, '\\s+', ' ', 'g'), '') AS nome,
         {_t('CameraZone')} AS zona,
         CASE WHEN regexp_full_match({_t('Latitude')}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST({_t('Latitude')} AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match({_t('Longitude')}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST({_t('Longitude')} AS DOUBLE) END AS lon,
         nullif({_t('Streamming')}, '') AS stream_url
  FROM city_cameras
)
SELECT codigo, nome, zona,
       CASE WHEN abs(lat) > 90 THEN lat / 10000 ELSE lat END AS latitude,
       CASE WHEN abs(lon) > 180 THEN lon / 10000 ELSE lon END AS longitude,
       stream_url, stream_url IS NOT NULL AS has_stream
FROM t
"""

_HAVERSINE = ("2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
              "cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))")

RADAR_NEAREST_CAMERAS_SQL = f"""
WITH radars AS ({RADAR_REGISTRY_CLEAN_SQL}),
pts AS (
  SELECT codcet, min((latitude, longitude)) AS p FROM radars
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1
), cams AS (SELECT * FROM ({CAMERAS_CLEAN_SQL}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (
  SELECT pts.codcet, cams.codigo, cams.nome,
         {_HAVERSINE.format(lat1='pts.p[1]', lon1='pts.p[2]', lat2='cams.latitude', lon2='cams.longitude')} AS d
  FROM pts, cams
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY codcet ORDER BY d, codigo) AS rank
  FROM pairs WHERE d <= 100000
)
SELECT codcet, codigo AS codigo_camera, nome AS nome_camera, CAST(rank AS INT) AS rank, d AS distance_m
FROM ranked WHERE rank <= 5 AND nome IS NOT NULL
"""

REGISTRY_REFERENCE_CHECK_SQL = f"""
WITH clean AS ({R.CLEAN_READINGS_SQL}), radars AS ({RADAR_REGISTRY_CLEAN_SQL})
SELECT codcet, count(*) AS readings
FROM clean
WHERE codcet IS NOT NULL AND NOT EXISTS (SELECT 1 FROM radars WHERE radars.codcet = clean.codcet)
GROUP BY codcet
"""
