"""Geometry as Spark expressions: distances, WKT shapes and point-in-polygon.

Shapes are parsed once into ``array<array<struct<x double, y double>>>`` (rings of
lon/lat vertices; a point is one ring of one vertex) and evaluated with higher-order
functions; only the distance on the ellipsoid runs in Python, on Arrow batches.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius (IUGG), metres; the sphere used for all great-circle distances.
EARTH_RADIUS_M = 6_371_008.8
# WGS84 ellipsoid: semi-major axis (m) and flattening.
WGS84_A = 6_378_137.0
WGS84_F = 1 / 298.257223563


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on the mean-radius sphere."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def parse_wkt(wkt: Column) -> Column:
    """WKT POINT / LINESTRING / POLYGON / MULTI* text -> struct(kind, rings).

    ``rings`` holds every innermost coordinate list.  Text that does not parse (no
    coordinate list, a coordinate that is not a number, a polygon ring with fewer
    than three vertices) gives NULL.
    """
    kind = F.upper(F.regexp_extract(wkt, r"^\s*([A-Za-z]+)", 1))
    groups = F.regexp_extract_all(wkt, F.lit(r"\(([^()]*)\)"), 1)
    rings = F.transform(groups, lambda g: F.transform(
        F.split(F.regexp_replace(g, r"^\s+|\s+$", ""), r"\s*,\s*"),
        lambda p: F.struct(
            F.split(F.regexp_replace(p, r"^\s+|\s+$", ""), r"\s+")[0].try_cast("double").alias("x"),
            F.split(F.regexp_replace(p, r"^\s+|\s+$", ""), r"\s+")[1].try_cast("double").alias("y"))))
    numeric = F.forall(rings, lambda r: F.forall(
        r, lambda p: p["x"].isNotNull() & p["y"].isNotNull() & ~F.isnan(p["x"]) & ~F.isnan(p["y"])))
    min_pts = F.when(kind.isin("POLYGON", "MULTIPOLYGON"), 3) \
        .when(kind.isin("LINESTRING", "MULTILINESTRING"), 2).otherwise(1)
    sized = F.forall(rings, lambda r: F.size(r) >= min_pts)
    known = kind.isin("POINT", "MULTIPOINT", "LINESTRING", "MULTILINESTRING", "POLYGON", "MULTIPOLYGON")
    ok = known & (F.size(rings) > 0) & numeric & sized
    return F.when(ok, F.struct(kind.alias("kind"), rings.alias("rings")))


def is_area(shape: Column) -> Column:
    return shape["kind"].isin("POLYGON", "MULTIPOLYGON")


def _ring_crossings(ring: Column, px: Column, py: Column) -> Column:
    n = F.size(ring)

    def edge(acc, i):
        a = ring[i]
        b = ring[(i + 1) % n]
        crosses = ((a["y"] > py) != (b["y"] > py)) & \
            (px < (b["x"] - a["x"]) * (py - a["y"]) / (b["y"] - a["y"]) + a["x"])
        return acc + F.when(crosses, 1).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), edge)


def contains(shape: Column, px: Column, py: Column) -> Column:
    """Even-odd point-in-polygon over every ring (holes and multi-part shapes included)."""
    total = F.aggregate(shape["rings"], F.lit(0), lambda acc, r: acc + _ring_crossings(r, px, py))
    return is_area(shape) & (total % 2 == 1)


def bbox(shape: Column) -> Column:
    """struct(minx, maxx, miny, maxy) over all vertices."""
    pts = F.flatten(shape["rings"])
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return F.struct(F.array_min(xs).alias("minx"), F.array_max(xs).alias("maxx"),
                    F.array_min(ys).alias("miny"), F.array_max(ys).alias("maxy"))


def _seg_dist_m(lat: Column, lon: Column, a: Column, b: Column) -> Column:
    """Metres from a point to segment a-b in a local equirectangular projection."""
    k = math.pi / 180 * EARTH_RADIUS_M
    c = F.cos(F.radians(lat))
    ax, ay = (a["x"] - lon) * k * c, (a["y"] - lat) * k
    bx, by = (b["x"] - lon) * k * c, (b["y"] - lat) * k
    dx, dy = bx - ax, by - ay
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), -(ax * dx + ay * dy) / len2))) \
        .otherwise(F.lit(0.0))
    qx, qy = ax + t * dx, ay + t * dy
    return F.sqrt(qx * qx + qy * qy)


def distance_to_shape_m(shape: Column, lat: Column, lon: Column) -> Column:
    """Metres from a point to a shape: 0 inside an area, else to the nearest vertex or edge.

    Points use the great-circle distance; edges use a local planar projection around
    the point, which is exact to well under a metre at city scale.
    """
    def ring_min(r):
        n = F.size(r)
        single = haversine_m(lat, lon, r[0]["y"], r[0]["x"])
        edges = F.aggregate(
            F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0))), F.lit(float("inf")),
            lambda acc, i: F.least(acc, _seg_dist_m(lat, lon, r[i], r[i + 1])))
        return F.when(n == 1, single).otherwise(edges)

    closest = F.array_min(F.transform(shape["rings"], ring_min))
    return F.when(contains(shape, lon, lat), F.lit(0.0)).otherwise(closest)


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _ring_moments(ring: Column, origin: Column, sign: Column) -> Column:
    """struct(a, x, y): twice the area and its first moments about ``origin``, times six."""
    n = F.size(ring)

    def add(acc, k):
        a, b = ring[k], ring[(k + 1) % n]
        ax, ay, bx, by = (a["x"] - origin["x"], a["y"] - origin["y"],
                          b["x"] - origin["x"], b["y"] - origin["y"])
        return _let(ax * by - bx * ay, lambda cross: F.struct(
            (acc["a"] + cross).alias("a"), (acc["x"] + (ax + bx) * cross).alias("x"),
            (acc["y"] + (ay + by) * cross).alias("y")))

    zero = F.struct(*[F.lit(0.0).alias(c) for c in "axy"])
    return F.aggregate(F.sequence(F.lit(0), n - 1), zero, add, lambda t: F.struct(
        *[(t[c] * F.signum(t["a"]) * sign).alias(c) for c in "axy"]))


def area_centroid(shape: Column) -> Column:
    """struct(x, y): the point itself, or the area centroid of all parts without their holes.

    Sums run over offsets from the first vertex, so a shape of a few metres loses no precision.
    A ring whose first vertex lies inside an odd number of other rings is a hole.
    """
    def centre(s):
        rings, origin = s["rings"], s["rings"][0][0]

        def part(ring, i):
            around = F.aggregate(
                F.sequence(F.lit(0), F.size(rings) - 1), F.lit(0), lambda acc, j: acc + F.when(
                    j == i, 0).otherwise(_ring_crossings(rings[j], ring[0]["x"], ring[0]["y"]) % 2))
            return _ring_moments(ring, origin, F.when(around % 2 == 1, -1.0).otherwise(1.0))

        total = F.aggregate(F.transform(rings, part), F.struct(*[F.lit(0.0).alias(c) for c in "axy"]),
                            lambda t, m: F.struct(*[(t[c] + m[c]).alias(c) for c in "axy"]))
        return _let(total, lambda t: F.when(is_area(s) & (t["a"] != 0), F.struct(*[
            (origin[c] + t[c] / (3 * t["a"])).alias(c) for c in "xy"])).otherwise(
            F.struct(origin["x"].alias("x"), origin["y"].alias("y"))))

    return F.when(shape.isNotNull(), _let(shape, centre))


def geodesic_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column, iterations: int = 15) -> Column:
    """Distance in metres on the WGS84 ellipsoid (Vincenty's inverse formula).

    The longitude on the auxiliary sphere is refined until it stands still, at most ``iterations``
    times; for points that are not nearly antipodal it converges to well under a millimetre in a
    handful of steps.  Identical points give 0.  It works on whole Arrow batches: as an expression,
    its repeated terms would be computed anew wherever they occur.
    """
    a, f = WGS84_A, WGS84_F
    b = a * (1 - f)

    def arc(su1, cu1, su2, cu2, lmb):
        sin_sigma = np.hypot(cu2 * np.sin(lmb), cu1 * su2 - su1 * cu2 * np.cos(lmb))
        cos_sigma = su1 * su2 + cu1 * cu2 * np.cos(lmb)
        sin_alpha = cu1 * cu2 * np.sin(lmb) / np.where(sin_sigma == 0, 1, sin_sigma)
        sin_alpha = np.where(sin_sigma == 0, 0, sin_alpha)
        cos2_alpha = 1 - sin_alpha * sin_alpha
        cos_2sm = cos_sigma - 2 * su1 * su2 / np.where(cos2_alpha == 0, 1, cos2_alpha)
        return (sin_sigma, cos_sigma, np.arctan2(sin_sigma, cos_sigma), sin_alpha, cos2_alpha,
                np.where(cos2_alpha == 0, 0, cos_2sm))

    def distance(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series,
                 lon2: pd.Series) -> pd.Series:
        u1, u2 = (np.arctan((1 - f) * np.tan(np.radians(x.to_numpy(float)))) for x in (lat1, lat2))
        ends = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
        lmb = big_l = np.radians(lon2.to_numpy(float) - lon1.to_numpy(float))
        for _ in range(iterations):
            sin_sigma, cos_sigma, sigma, sin_alpha, cos2_alpha, cos_2sm = arc(*ends, lmb)
            c = f / 16 * cos2_alpha * (4 + f * (4 - 3 * cos2_alpha))
            before, lmb = lmb, big_l + (1 - c) * f * sin_alpha * (
                sigma + c * sin_sigma * (cos_2sm + c * cos_sigma * (-1 + 2 * cos_2sm * cos_2sm)))
            if not (abs(lmb - before) > 1e-13).any():
                break
        sin_sigma, cos_sigma, sigma, _, cos2_alpha, cos_2sm = arc(*ends, lmb)
        u_sq = cos2_alpha * (a * a - b * b) / (b * b)
        big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
        big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
        d_sigma = big_b * sin_sigma * (cos_2sm + big_b / 4 * (
            cos_sigma * (-1 + 2 * cos_2sm * cos_2sm)
            - big_b / 6 * cos_2sm * (-3 + 4 * sin_sigma * sin_sigma) * (-3 + 4 * cos_2sm * cos_2sm)))
        return pd.Series(b * big_a * (sigma - d_sigma))

    return F.pandas_udf(distance, "double")(lat1, lon1, lat2, lon2)
