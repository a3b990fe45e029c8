"""Licence registry and travel times between sites."""

import datetime as dt
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from pulsecity.plans import vehicles as V
from pulsecity.plans.readings import load_clean_readings
from pulsecity.plans.registry import load_devices
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_registry_matches_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(V.run_vehicle_registry(spark, data_dir), V.VEHICLE_REGISTRY_SQL, data_dir)


def _by_hand(readings, site_of):
    """Walk each plate's readings in order."""
    plates = defaultdict(set)
    for plate, when, device in readings:
        if plate is not None and plate != "-------" and device in site_of:
            plates[plate].add((when, site_of[device]))
    trips = defaultdict(list)
    for seen in plates.values():
        seen = sorted(seen)
        for (t0, a), (t1, b) in zip(seen, seen[1:]):
            if a != b and t1 - t0 <= dt.timedelta(hours=2):
                trips[a, b].append((t1 - t0).total_seconds())
    return {pair: (len(s), round(median(s), 6)) for pair, s in trips.items()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_travel_times_equal_a_walk_over_each_plate(spark, request, which):
    data_dir = request.getfixturevalue(which)
    site_of = {}
    for r in load_devices(spark, data_dir).collect():
        if r.codigo_ponto_coleta is not None:
            site_of[r.codcet] = min(site_of.get(r.codcet, r.codigo_ponto_coleta), r.codigo_ponto_coleta)
    readings = load_clean_readings(spark, data_dir).select("placa", "datahora", "codcet").collect()
    got = {(r.origem, r.destino): (r.viagens, round(r.mediana_s, 6))
           for r in V.run_site_travel_times(spark, data_dir).collect()}
    assert got == _by_hand(readings, site_of) and got


def test_trips_at_slot_edges_ties_and_repeats(spark):
    start = dt.datetime(2024, 1, 1, 23, 0)
    at = lambda s: start + dt.timedelta(seconds=s)
    rows = [("AAA1A11", at(0), "a"), ("AAA1A11", at(0), "a"), ("AAA1A11", at(7200), "b"),  # exactly two hours
            ("AAA1A11", at(7200), "a"),                                                    # same time: a comes first
            ("BBB2B22", at(0), "a"), ("BBB2B22", at(7200.5), "b"),                         # just too late
            ("-------", at(0), "a"), ("-------", at(60), "b"),
            ("CCC3C33", at(0), "a"), ("CCC3C33", at(10.25), "b"), (None, None, "a")]
    clean = spark.createDataFrame(rows, "placa string, datahora timestamp, codcet string")
    sites = spark.createDataFrame([("a", "A"), ("b", "B")], "codcet string, site string")
    got = V.site_travel_times(V.site_trips(clean, sites)).collect()
    assert [(r.origem, r.destino, r.viagens, r.mediana_s) for r in got] == [("A", "B", 2, 5.125)]


def test_trips_are_found_once_for_counts_and_medians(spark):
    rows = [(f"AAA{i % 9}A11", dt.datetime(2024, 1, 1, 8, i), "ab"[i % 2]) for i in range(60)]
    clean = spark.createDataFrame(rows, "placa string, datahora timestamp, codcet string")
    sites = spark.createDataFrame([("a", "A"), ("b", "B")], "codcet string, site string")
    out = V.site_travel_times(V.site_trips(clean, sites))
    assert sum(r.viagens for r in out.collect()) == 51
    final, _, _ = out._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")
    assert final.count("Window [lag(") == 1


def test_all_readings_keep_every_reading_once(spark, sf001):
    out = V.run_all_readings(spark, sf001)
    rows = {(r.rede, r.sited): r["count"]
            for r in out.groupBy("rede", F.col("id_ponto_coleta").isNotNull().alias("sited")).count().collect()}
    assert rows["radar", True] and rows["lpr", True]
    assert out.filter(F.col("camera_numero").isNull()).count() <= rows.get(("radar", False), 0)
    con = duck(sf001)
    lpr, = con.execute("SELECT count(*) FROM (SELECT DISTINCT datahora, placa, camera_numero FROM lpr_readings "
                       "WHERE datahora_captura > datahora - INTERVAL 300 SECOND "
                       "AND placa NOT IN ('P0L1C14', 'POL1C14'))").fetchone()
    assert sum(n for (net, _), n in rows.items() if net == "lpr") == lpr
