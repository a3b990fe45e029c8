"""Vehicle products: readings of both networks, licence registry and travel times between sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsecity.operators.dedup import latest_per_key
from pulsecity.plans import readings as R
from pulsecity.plans.cameras import run_lpr_lanes_clean
from pulsecity.plans.readings import PLATE_PLACEHOLDER, load_clean_readings
from pulsecity.plans.registry import device_sites, extend_site_ids, load_devices, sites
from pulsecity.session import scratch_path
from pulsecity.sources.tables import load, load_list, read_back, write_table

REGISTRY_COLUMNS = ["placa", "modo", "ano_fabricacao", "carroceria", "nome_chassi", "tipo_combustivel",
                    "tipo_veiculo", "datetime_ultima_atualizacao"]
MAX_TRIP_S = 7200


def vehicle_registry(licences: DataFrame) -> DataFrame:
    """Newest licence row per plate, whichever register it stands in."""
    return latest_per_key(licences.select(*REGISTRY_COLUMNS), ["placa"], ["datetime_ultima_atualizacao"])


def device_site_codes(devices: DataFrame) -> DataFrame:
    """One site code per device: the least one when the device is listed at several."""
    return (devices.filter(F.col("codigo_ponto_coleta").isNotNull())
            .groupBy("codcet").agg(F.min("codigo_ponto_coleta").alias("site")))


def site_trips(clean: DataFrame, site_codes: DataFrame, max_s: int = MAX_TRIP_S) -> DataFrame:
    """One row per trip: a plate read at one site and next at another within ``max_s`` seconds.

    A plate's readings are ordered inside time slots of ``max_s`` seconds, not all together, so a
    plate with very many readings is split over tasks.  Each reading also enters the next slot,
    where it can only be the earlier end of a trip.
    """
    micros = max_s * 1_000_000
    seen = (clean.filter((F.col("placa") != PLATE_PLACEHOLDER) & F.col("codcet").isNotNull())
            .join(site_codes, "codcet").select("placa", F.unix_micros("datahora").alias("_t"), "site"))
    slot = F.floor(F.col("_t") / micros)
    slots = seen.withColumn("_slot", F.explode(F.array(slot, slot + 1)))
    order = Window.partitionBy("placa", "_slot").orderBy("_t", "site")
    return (slots.withColumn("_from", F.lag("site").over(order)).withColumn("_before", F.lag("_t").over(order))
            .filter((slot == F.col("_slot")) & (F.col("_from") != F.col("site"))
                    & (F.col("_t") - F.col("_before") <= micros))
            .select(F.col("_from").alias("origem"), F.col("site").alias("destino"),
                    ((F.col("_t") - F.col("_before")) / 1e6).alias("seconds")))


def site_travel_times(trips: DataFrame) -> DataFrame:
    """Trips and exact median travel time per ordered pair of sites.

    Trips are first counted per pair and whole second.  Only the seconds that hold the middle
    trips are then sorted, so no task sorts all trips of a busy pair.
    """
    pair = ["origem", "destino"]
    second = F.floor("seconds")
    # The counts and the join need the same rows, so the trips are found and shuffled once for both.  Without the
    # filter Spark adds it for the join alone, and the two no longer share their input.
    binned = trips.filter(second.isNotNull()).repartition(*pair, second).withColumn("_bin", second)
    counts = binned.groupBy(*pair, "_bin").agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*pair)
    upto = whole.orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = (counts.withColumn("viagens", F.sum("_n").over(whole))
              .withColumn("_upto", F.sum("_n").over(upto)).withColumn("_before", F.col("_upto") - F.col("_n"))
              .withColumn("_lo", F.floor((F.col("viagens") + 1) / 2))
              .withColumn("_hi", F.floor(F.col("viagens") / 2) + 1)
              .filter((F.col("_before") < F.col("_hi")) & (F.col("_upto") >= F.col("_lo")))
              .select(*pair, "_bin", "viagens", "_before", "_lo", "_hi"))
    rank = F.col("_before") + F.row_number().over(Window.partitionBy(*pair, "_bin").orderBy("seconds"))
    return (binned.join(middle, [*pair, "_bin"]).withColumn("_rank", rank)
            .filter(F.col("_rank").between(F.col("_lo"), F.col("_hi")))
            .groupBy(*pair, "viagens").agg(F.avg("seconds").alias("mediana_s")))


def lanes_as_devices(lanes: DataFrame) -> DataFrame:
    """Plate-reader lanes with the columns of the device list."""
    none = F.lit(None).cast("string")
    return lanes.select(F.col("id_camera").alias("codcet"), "codigo_ponto_coleta",
                        F.lit(R.LPR_NETWORK).alias("origem"), "local", none.alias("bairro"), none.alias("logradouro"),
                        "sentido", "latitude", "longitude",
                        F.when(F.col("ativo"), "ATIVO").otherwise("INATIVO").alias("status"), "district")


# --------------------------------------------------------------------------- jobs

def run_all_readings(spark: SparkSession, data_dir: str, site_map: str | None = None) -> DataFrame:
    """Readings of the radar and plate-reader networks with the attributes of their sites."""
    table = lambda name: load(spark, data_dir, name)
    radar = R.radar_network_readings(table("plate_readings"), table("vehicle_types"), table("device_aliases"),
                                     table("quarantine_devices"))
    # The second network names no operator.
    lpr = R.lpr_network_readings(table("lpr_readings").withColumn("empresa", F.lit(None).cast("string")))
    devices = load_devices(spark, data_dir).unionByName(lanes_as_devices(run_lpr_lanes_clean(spark, data_dir)))
    ids = extend_site_ids(spark, devices, site_map or scratch_path(spark, "site_ids"))
    return R.all_readings(radar, lpr, device_sites(devices, ids), sites(devices))



def run_vehicle_registry(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the registry partitioned by day of last update and return it."""
    registry = vehicle_registry(load_list(spark, data_dir, "city_records", "vehicle_licences"))
    table = registry.withColumn("dia", F.to_date("datetime_ultima_atualizacao"))
    path = out or scratch_path(spark, "vehicle_registry")
    write_table(table, path, partition_by=["dia"])
    return read_back(spark, path, table).drop("dia")


def run_site_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_travel_times(site_trips(load_clean_readings(spark, data_dir),
                                        device_site_codes(load_devices(spark, data_dir))))


# --------------------------------------------------------------------------- reference SQL

VEHICLE_REGISTRY_SQL = """
WITH l AS (SELECT unnest(vehicle_licences) FROM city_records WHERE vehicle_licences IS NOT NULL)
SELECT placa, modo, ano_fabricacao, carroceria, nome_chassi, tipo_combustivel, tipo_veiculo,
       datetime_ultima_atualizacao
FROM l
QUALIFY row_number() OVER (PARTITION BY placa ORDER BY datetime_ultima_atualizacao DESC NULLS LAST,
    modo DESC NULLS LAST, ano_fabricacao DESC NULLS LAST, carroceria DESC NULLS LAST, nome_chassi DESC NULLS LAST,
    tipo_combustivel DESC NULLS LAST, tipo_veiculo DESC NULLS LAST) = 1
"""
