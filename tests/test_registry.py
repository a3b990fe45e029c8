import math

import pytest

from pulsecity.plans import readings as R
from pulsecity.plans import registry as G
from tests.oracle import assert_same

CASES = [
    ("run_radar_registry_clean", G.RADAR_REGISTRY_CLEAN_SQL),
    ("run_device_alias_map", G.DEVICE_ALIAS_MAP_SQL),
    ("run_cameras_clean", G.CAMERAS_CLEAN_SQL),
    ("run_radar_nearest_cameras", G.RADAR_NEAREST_CAMERAS_SQL),
    ("run_registry_reference_check", G.REGISTRY_REFERENCE_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(G, job)(spark, data_dir), sql, data_dir)


def _inside(x, y, rings):
    hits = 0
    for ring in rings:
        n = len(ring)
        for i in range(n):
            (ax, ay), (bx, by) = ring[i], ring[(i + 1) % n]
            if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
                hits += 1
    return hits % 2 == 1


def _rings(wkt):
    import re
    return [[tuple(float(v) for v in p.split()) for p in g.split(",")]
            for g in re.findall(r"\(([^()]*)\)", wkt)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_districts_match_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {(r.codcet, r.codigo_ponto_coleta, r.local, r.latitude, r.longitude, r.district)
           for r in G.run_devices_with_districts(spark, data_dir).collect()}
    polys = [(r.nome, _rings(r.geometry))
             for r in spark.read.parquet(f"{data_dir}/districts.parquet").collect()]
    for codcet, site, local, lat, lon, district in got:
        want = None
        if lat is not None and lon is not None:
            names = [n for n, rings in polys if _inside(lon, lat, rings)]
            want = names[0] if names else None
        assert district == want, (codcet, lat, lon, district, want)


def test_site_ids_are_stable_and_gapless(spark, sf001):
    full = G.run_site_ids(spark, sf001)
    ids = sorted(int(r.id_ponto_coleta) for r in full.collect())
    assert ids == list(range(1, len(ids) + 1))
    assert G.id_gaps(full).count() == 0
    again = {(r.origem_equipamento, r.codigo_ponto_coleta, r.sentido): r.id_ponto_coleta
             for r in G.run_site_ids(spark, sf001).collect()}
    first = {(r.origem_equipamento, r.codigo_ponto_coleta, r.sentido): r.id_ponto_coleta
             for r in full.collect()}
    assert again == first


def test_stored_site_map_is_extended_in_place(spark, sf001, tmp_path):
    devices, path = G.load_devices(spark, sf001), str(tmp_path / "sites")
    key = lambda r: (r.origem_equipamento, r.codigo_ponto_coleta, r.sentido)
    first = {key(r): r.id_ponto_coleta for r in G.extend_site_ids(
        spark, devices.filter("codigo_ponto_coleta < 'RJ00004'"), path).collect()}
    second = {key(r): r.id_ponto_coleta for r in G.extend_site_ids(spark, devices, path).collect()}
    third = G.extend_site_ids(spark, devices, path)
    assert 0 < len(first) < len(second) == third.count()
    assert first.items() <= second.items()
    assert sorted(map(int, second.values())) == list(range(1, len(second) + 1))


def test_site_ids_extend_existing_map(spark):
    keys = spark.createDataFrame(
        [("radar", "A", "N"), ("radar", "B", None), ("radar", "C", "S")],
        "origem_equipamento string, codigo_ponto_coleta string, sentido string")
    existing = spark.createDataFrame([("0000007", "radar", "A", "N")],
                                     "id_ponto_coleta string, origem_equipamento string, "
                                     "codigo_ponto_coleta string, sentido string")
    out = G.assign_stable_ids(keys, G.SITE_KEY, existing, "id_ponto_coleta")
    got = {(r.codigo_ponto_coleta, r.id_ponto_coleta) for r in out.collect()}
    assert ("A", "0000007") in got
    assert sorted(i for c, i in got if c != "A") == ["0000008", "0000009"]
    gaps = G.id_gaps(spark.createDataFrame([("1",), ("2",), ("4",)], "id_ponto_coleta string"))
    assert [r.id_ponto_coleta for r in gaps.collect()] == ["4"]
    with pytest.raises(ValueError):
        big = spark.createDataFrame([("9999999", "radar", "A", "N")], existing.schema)
        G.assign_stable_ids(keys, G.SITE_KEY, big, "id_ponto_coleta")


def _hav(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371008.8 * math.asin(min(1, math.sqrt(h)))


def test_grid_nearest_equals_brute_force(spark):
    import random
    rnd = random.Random(7)
    # Made-up points: a dense cluster, a far outlier and exact duplicates.
    qs = [(f"q{i}", -22.9 + rnd.uniform(-0.3, 0.3), -43.4 + rnd.uniform(-0.4, 0.4)) for i in range(60)]
    qs.append(("far", -10.0, -40.0))
    cs = [(f"c{i:03d}", -22.9 + rnd.uniform(-0.3, 0.3), -43.4 + rnd.uniform(-0.4, 0.4)) for i in range(80)]
    cs += [("dup1", -22.9, -43.4), ("dup2", -22.9, -43.4), ("nocoord", None, None)]
    left = spark.createDataFrame(qs, "id string, lat double, lon double")
    right = spark.createDataFrame(cs, "cid string, lat double, lon double")
    from pulsecity.operators.spatial import nearest
    for k, cap in [(5, None), (3, 20000.0), (1, 1000.0)]:
        got = {(r.id, r.cid, r.rank) for r in
               nearest(left, ["id"], "lat", "lon", right, "cid", "lat", "lon", k=k, max_m=cap).collect()}
        want = set()
        for qid, qlat, qlon in qs:
            ds = sorted((_hav(qlat, qlon, clat, clon), cid) for cid, clat, clon in cs if clat is not None)
            ds = [x for x in ds if cap is None or x[0] <= cap][:k]
            want |= {(qid, cid, i + 1) for i, (_, cid) in enumerate(ds)}
        assert got == want, (k, cap, len(got ^ want))


def test_reconcile_prefers_registry(spark, sf001):
    out = {r.codcet: r for r in G.run_device_registry_reconcile(spark, sf001).collect()}
    radars = G.run_radar_registry_clean(spark, sf001).collect()
    for r in radars:
        assert out[r.codcet].in_registry
    clean_codes = {r.codcet for r in R.run_clean_readings(spark, sf001).collect() if r.codcet}
    assert {c for c, r in out.items() if r.observed} == clean_codes


def _none_low(values):
    return tuple((v is not None, v if v is not None else "") for v in values)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sites_and_activity_match_plain_python(spark, request, which):
    import datetime as dt

    data_dir = request.getfixturevalue(which)
    devices = [r for r in G.load_devices(spark, data_dir).collect() if r["codigo_ponto_coleta"] is not None]
    groups = {}
    for d in devices:
        groups.setdefault((d["origem"], d["codigo_ponto_coleta"], d["sentido"]), []).append(d)
    got = {(r["origem"], r["codigo_ponto_coleta"], r["sentido"]): r for r in G.sites(G.load_devices(spark, data_dir)).collect()}
    assert got.keys() == groups.keys()
    for key, rows in groups.items():
        r = got[key]
        top = max(((d["codcet"], d["local"], d["district"]) for d in rows), key=_none_low)
        assert (r["local"], r["district"]) == top[1:]
        for c in ("latitude", "longitude"):
            vals = [d[c] for d in rows if d[c] is not None]
            assert (r[c] is None) == (not vals)
            if vals:
                assert abs(r[c] - sum(vals) / len(vals)) <= 5.0001e-7
        assert r["ativo"] == any(d["status"] == "ATIVO" for d in rows)
        assert r["devices"] == len({d["codcet"] for d in rows if d["codcet"] is not None})

    ids = G.run_site_ids(spark, data_dir)
    bridge = G.device_sites(G.load_devices(spark, data_dir), ids)
    links = {(d["codcet"], d["origem"], d["codigo_ponto_coleta"], d["sentido"]) for d in devices}
    id_of = {(r["origem_equipamento"], r["codigo_ponto_coleta"], r["sentido"]): r["id_ponto_coleta"]
             for r in ids.collect()}
    assert {tuple(r) for r in bridge.collect()} == {(c, id_of[(o, s, d)], o, s, d) for c, o, s, d in links}

    per_device = {}
    for r in R.load_clean_readings(spark, data_dir).collect():
        if r["codcet"] is not None:
            last, n = per_device.get(r["codcet"], (None, 0))
            per_device[r["codcet"]] = (max(last, r["datahora"]) if last else r["datahora"], n + 1)
    activity = {r["id_ponto_coleta"]: r for r in
                G.site_activity(ids, bridge, R.load_clean_readings(spark, data_dir)).collect()}
    assert activity.keys() == set(id_of.values())
    now = dt.datetime.fromisoformat(R.REPORT_NOW_UTC)
    for key, sid in id_of.items():
        seen = [per_device[c] for c, o, s, d in links if (o, s, d) == key and c in per_device]
        last = max((x[0] for x in seen), default=None)
        r = activity[sid]
        assert r["ultima_leitura"] == last and r["total_leituras"] == sum(x[1] for x in seen)
        assert r["ativo_24h"] == (last is not None and last >= now - dt.timedelta(hours=24))
