"""Centroids, overlapping districts, far points, staged text and second runs of stored jobs."""

import time

from pyspark.sql import functions as F

from pulsecity.functions.geo import area_centroid, geodesic_m, parse_wkt
from pulsecity.operators.spatial import assign_region, nearest
from pulsecity.plans import complaints, incidents
from pulsecity.session import scratch_path
from pulsecity.sources.staged import read_date_partitions, read_staged_csv, write_date_partitions


def _centre(spark, wkt):
    return spark.range(1).select(area_centroid(parse_wkt(F.lit(wkt))).alias("c")).first()["c"]


def test_centroid_counts_all_parts_without_holes(spark):
    two = _centre(spark, "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 1, 0 0)), ((10 0, 11 0, 11 1, 10 1, 10 0)))")
    assert abs(two["x"] - 5.5) < 1e-9 and abs(two["y"] - 0.5) < 1e-9
    hole = _centre(spark, "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (0.5 1, 1.5 1, 1.5 3, 0.5 3, 0.5 1))")
    assert abs(hole["x"] - (16 * 2 - 2 * 1) / 14) < 1e-9 and abs(hole["y"] - 2) < 1e-9


def test_centroid_of_a_small_polygon_keeps_its_place(spark):
    x, y, d = -43.2, -22.9, 0.0001  # about ten metres
    c = _centre(spark, f"POLYGON (({x} {y}, {x + d} {y}, {x + d} {y + d}, {x} {y + d}, {x} {y}))")
    assert abs(c["x"] - x - d / 2) < 1e-9 and abs(c["y"] - y - d / 2) < 1e-9


def test_a_point_in_two_districts_gets_the_first_name(spark):
    areas = spark.createDataFrame([("b", "POLYGON ((0 0, 2 0, 2 2, 0 2, 0 0))"),
                                   ("a", "POLYGON ((1 1, 3 1, 3 3, 1 3, 1 1))")], "nome string, g string")
    points = spark.createDataFrame([(1, 1.5, 1.5), (2, 0.5, 0.5), (3, 9.0, 9.0), (4, None, 1.0)],
                                   "id int, lat double, lon double")
    got = assign_region(points, "lat", "lon", areas, "g", "nome", "district").collect()
    assert {r["id"]: r["district"] for r in got} == {1: "a", 2: "b", 3: None, 4: None} and len(got) == 4


def test_far_points_find_their_nearest(spark):
    cameras = spark.range(400).select(F.col("id").cast("string").alias("code"),
                                      (-22.9 + F.col("id") * 0.0005).alias("la"),
                                      (-43.2 - F.col("id") * 0.0005).alias("lo"))
    far = spark.range(200).select("id", F.lit(0.0).alias("y"), F.lit(0.0).alias("x"))
    got = nearest(far, ["id"], "y", "x", cameras, "code", "la", "lo", k=2)
    by_rank = {(r["rank"], r["code"]) for r in got.collect()}
    assert got.count() == 400 and len(by_rank) == 2


def test_staged_text_comes_back_unchanged(spark):
    rows = [(" edge ", 'a "quote", comma', "2024"), ("two\nlines", "back\\slash", "2024")]
    df = spark.createDataFrame(rows, "a string, b string, ano string")
    path = scratch_path(spark, "staged")
    write_date_partitions(df, path, ["ano"])
    assert sorted(map(tuple, read_date_partitions(spark, path, df).collect())) == sorted(rows)
    got = read_staged_csv(spark, f"{path}/ano=2024", ["a", "b"])
    assert sorted((r["a"], r["b"]) for r in got.collect()) == sorted(r[:2] for r in rows)


def test_second_runs_add_nothing(spark, sf001):
    reports, alerts, words = (scratch_path(spark, n) for n in ("reports", "alerts", "words"))
    for run, path in ((incidents.run_incident_reports, reports), (incidents.run_incident_alerts, alerts),
                      (complaints.run_keyword_alerts, words)):
        first = sorted(map(str, run(spark, sf001, path).collect()))
        assert first and sorted(map(str, run(spark, sf001, path).collect())) == first


def test_ellipsoid_distance_of_many_pairs(spark):
    # A survey line of known length, 54,972.271 m, and the same pair shifted by hardly anything many times.
    ends = [F.lit(x) + F.col("id") * 1e-15 for x in
            (-(37 + 57 / 60 + 3.72030 / 3600), 144 + 25 / 60 + 29.52440 / 3600,
             -(37 + 39 / 60 + 10.15610 / 3600), 143 + 55 / 60 + 35.38390 / 3600)]
    began = time.monotonic()
    low, high = (spark.range(400_000).select(geodesic_m(*ends).alias("m"))
                 .agg(F.min("m").alias("low"), F.max("m").alias("high")).first())
    assert abs(low - 54_972.271) < 0.01 and abs(high - 54_972.271) < 0.01
    assert time.monotonic() - began < 20  # a few seconds; far more if terms are computed again and again
