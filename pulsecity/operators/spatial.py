"""Spatial joins: point-in-polygon regions and exact k-nearest neighbours.

Both are equi-joins on grid cells followed by an exact test, so the work per
point is bounded by the shapes or candidates near it, never by the size of the
other table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsecity.functions.geo import EARTH_RADIUS_M, bbox, contains, haversine_m, parse_wkt


def _cell(v, size: float):
    return F.floor(v / F.lit(size)).cast("long")


def polygon_cells(polygons: DataFrame, geometry: str, cell_deg: float = 0.05) -> DataFrame:
    """One row per polygon and grid cell its bounding box touches, with the parsed shape."""
    shaped = polygons.withColumn("_shape", parse_wkt(F.col(geometry))).filter(F.col("_shape").isNotNull())
    box = bbox(F.col("_shape"))
    return (shaped.withColumn("_box", box)
            .withColumn("_cx", F.explode(F.sequence(_cell(F.col("_box.minx"), cell_deg),
                                                    _cell(F.col("_box.maxx"), cell_deg))))
            .withColumn("_cy", F.explode(F.sequence(_cell(F.col("_box.miny"), cell_deg),
                                                    _cell(F.col("_box.maxy"), cell_deg))))
            .drop("_box"))


def assign_region(points: DataFrame, lat: str, lon: str, polygons: DataFrame, geometry: str,
                  name: str, out: str, cell_deg: float = 0.05) -> DataFrame:
    """Left point-in-polygon join: ``out`` is ``name`` of the polygon containing the point.

    Points with a NULL coordinate, or inside no polygon, get NULL; where polygons overlap, the
    first name in order counts.  Each grid cell has one row with the polygons that touch it, so the
    join keeps every point once; the polygons are then tested exactly.
    """
    near = (polygon_cells(polygons, geometry, cell_deg)
            .groupBy(F.col("_cx").alias("_pcx"), F.col("_cy").alias("_pcy"))
            .agg(F.sort_array(F.collect_list(F.struct(F.col(name).alias("name"), "_shape"))).alias("_near")))
    pts = points.withColumn("_pcx", _cell(F.col(lon), cell_deg)).withColumn("_pcy", _cell(F.col(lat), cell_deg))
    inside = F.filter("_near", lambda p: contains(p["_shape"], F.col(lon), F.col(lat)))
    return (pts.join(near, ["_pcx", "_pcy"], "left").withColumn(out, F.get(inside, F.lit(0))["name"])
            .drop("_pcx", "_pcy", "_near"))


def inside_any(points: DataFrame, lat: str, lon: str, polygons: DataFrame, geometry: str,
               out: str, cell_deg: float = 0.05) -> DataFrame:
    """Add boolean ``out``: the point lies inside at least one polygon (NULL coordinates: false)."""
    named = polygons.select(F.lit("").alias("_name"), F.col(geometry))
    found = assign_region(points, lat, lon, named, geometry, "_name", out, cell_deg)
    return found.withColumn(out, F.col(out).isNotNull())


# --------------------------------------------------------------------------- nearest

def _covered_m(lat, r: int, cell_deg: float):
    """Distance below which every neighbour lies within ``r`` cells (Chebyshev) of the query cell."""
    step = math.radians(r * cell_deg)
    phi = F.least(F.abs(F.radians(lat)) + math.radians((r + 1) * cell_deg), F.lit(math.radians(89.9)))
    lon_bound = 2 * EARTH_RADIUS_M * F.asin(F.cos(phi) * math.sin(step / 2))
    return F.least(F.lit(EARTH_RADIUS_M * step), lon_bound)


def nearest(left: DataFrame, left_key: Sequence[str], left_lat: str, left_lon: str,
            right: DataFrame, right_key: str, right_lat: str, right_lon: str,
            k: int = 5, max_m: float | None = None, right_cols: Sequence[str] = (),
            cell_deg: float | None = None) -> DataFrame:
    """Exact k nearest ``right`` rows of each ``left`` row by great-circle distance.

    Returns ``left_key`` columns, ``right_key``, ``right_cols``, ``rank`` (1..k, ties
    broken by ``right_key``) and ``distance_m``.  Rows with NULL coordinates are
    skipped on both sides.

    Candidates come from the query's grid cell and the eight around it.  A query is settled
    once its k-th candidate lies within the distance these are known to cover (or they
    cover the cap, or every right row); the others are retried with cells twice as wide.  The per-round candidate sets are checkpointed to the
    shared folder so each round is computed once.
    """
    left_key = list(left_key)
    right_cols = list(right_cols)
    cams = (right.filter(F.col(right_lat).isNotNull() & F.col(right_lon).isNotNull())
            .select(F.col(right_key).alias("_rk"), F.col(right_lat).alias("_rlat"),
                    F.col(right_lon).alias("_rlon"), *right_cols))
    stats = cams.agg(F.count(F.lit(1)).alias("n"), F.min("_rlat").alias("a"), F.max("_rlat").alias("b"),
                     F.min("_rlon").alias("c"), F.max("_rlon").alias("d")).first()
    # One text key per query row; NULL key parts compare equal in it.
    queries = (left.filter(F.col(left_lat).isNotNull() & F.col(left_lon).isNotNull())
               .select(F.to_json(F.struct(*left_key)).alias("_lk"), *left_key,
                       F.col(left_lat).alias("_qlat"), F.col(left_lon).alias("_qlon")))
    out_cols = left_key + ["_rk"] + right_cols + ["rank", "distance_m"]
    if not stats["n"]:
        return _empty_result(left, left_key, right, right_key, right_cols, queries.sparkSession)

    if cell_deg is None:
        # About k right rows per cell on average, so the first ring usually settles a query.
        area = max((stats["b"] - stats["a"]) * (stats["d"] - stats["c"]), 1e-6)
        cell_deg = min(max(math.sqrt(area * k / stats["n"]), 0.002), 1.0)
    pending, results, size = queries, [], cell_deg
    while True:
        span = [math.floor(stats[c] / size) for c in "abcd"]
        placed = (pending.withColumn("_qcx", _cell(F.col("_qlon"), size))
                  .withColumn("_qcy", _cell(F.col("_qlat"), size)))
        ring = (placed
                .withColumn("_cx", F.explode(F.sequence(F.col("_qcx") - 1, F.col("_qcx") + 1)))
                .withColumn("_cy", F.explode(F.sequence(F.col("_qcy") - 1, F.col("_qcy") + 1))))
        celled = (cams.withColumn("_cx", _cell(F.col("_rlon"), size))
                  .withColumn("_cy", _cell(F.col("_rlat"), size)))
        cand = ring.join(celled, ["_cx", "_cy"]).withColumn(
            "distance_m", haversine_m(F.col("_qlat"), F.col("_qlon"), F.col("_rlat"), F.col("_rlon")))
        if max_m is not None:
            cand = cand.filter(F.col("distance_m") <= max_m)
        w = Window.partitionBy("_lk").orderBy("distance_m", "_rk")
        top = (cand.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
               .select("_lk", *out_cols).checkpoint())
        covers_all = ((F.col("_qcx") - 1 <= span[2]) & (F.col("_qcx") + 1 >= span[3])
                      & (F.col("_qcy") - 1 <= span[0]) & (F.col("_qcy") + 1 >= span[1]))
        covered = _covered_m(F.col("_qlat"), 1, size)
        summary = top.groupBy("_lk").agg(F.count(F.lit(1)).alias("_n"), F.max("distance_m").alias("_kth"))
        status = (placed.join(summary, "_lk", "left")
                  .withColumn("_done", F.coalesce(
                      covers_all
                      | ((F.col("_n") == k) & (F.col("_kth") <= covered))
                      | (F.lit(max_m is not None) & (covered >= F.lit(max_m or 0.0))), F.lit(False)))
                  .checkpoint())
        done = status.filter(F.col("_done")).select("_lk")
        results.append(top.join(done, "_lk", "left_semi").select(*out_cols))
        pending = status.filter(~F.col("_done")).select(*pending.columns)
        if pending.limit(1).count() == 0:
            break
        size *= 2
    out = results[0]
    for extra in results[1:]:
        out = out.unionByName(extra)
    return out.withColumnRenamed("_rk", right_key).withColumn("rank", F.col("rank").cast("int"))


def _empty_result(left, left_key, right, right_key, right_cols, spark):
    from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType
    fields = [left.schema[c] for c in left_key] + [right.schema[right_key]] + \
        [right.schema[c] for c in right_cols] + \
        [StructField("rank", IntegerType()), StructField("distance_m", DoubleType())]
    return spark.createDataFrame([], StructType(fields))


# --------------------------------------------------------------------------- within a distance

# Lower bounds of the length of one degree (metres), so a margin in degrees never falls short.
_M_PER_DEG_LAT = 110_000.0
_M_PER_DEG_LON_EQUATOR = 111_000.0


def cover_cells(minx, maxx, miny, maxy, margin_m, cell_deg: float):
    """Grid cells (``array<struct<_cx, _cy>>``) of a lon/lat box grown by ``margin_m`` metres."""
    dlat = margin_m / _M_PER_DEG_LAT
    worst = F.least(F.greatest(F.abs(miny), F.abs(maxy)) + dlat, F.lit(89.0))
    dlon = margin_m / (_M_PER_DEG_LON_EQUATOR * F.cos(F.radians(worst)))
    xs = F.sequence(_cell(minx - dlon, cell_deg), _cell(maxx + dlon, cell_deg))
    ys = F.sequence(_cell(miny - dlat, cell_deg), _cell(maxy + dlat, cell_deg))
    return F.flatten(F.transform(xs, lambda x: F.transform(ys, lambda y: F.struct(x.alias("_cx"), y.alias("_cy")))))


def point_cell(df: DataFrame, lat: str, lon: str, cell_deg: float) -> DataFrame:
    return df.withColumn("_cx", _cell(F.col(lon), cell_deg)).withColumn("_cy", _cell(F.col(lat), cell_deg))
