"""Planar and ellipsoidal geometry as Column expressions (no per-row Python).

Polygons are ``array<array<array<double>>>`` in GeoJSON order: ring 0 is the shell,
later rings are holes, each ring closed, points ``[lng, lat]``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 ellipsoid: semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_E2 = WGS84_F * (2 - WGS84_F)
WGS84_E = math.sqrt(WGS84_E2)


def _q(sin_phi: float | Column):
    """The authalic ``q`` function of latitude, for a float or a Column."""
    e, e2 = WGS84_E, WGS84_E2
    if isinstance(sin_phi, Column):
        s = sin_phi
        return (1 - e2) * (s / (1 - e2 * s * s) - F.log((1 - e * s) / (1 + e * s)) / (2 * e))
    s = sin_phi
    return (1 - e2) * (s / (1 - e2 * s * s) - math.log((1 - e * s) / (1 + e * s)) / (2 * e))


Q_POLE = _q(1.0)
# Squared radius of the sphere with the ellipsoid's surface area.
AUTHALIC_R2 = WGS84_A**2 * Q_POLE / 2


def edges(ring: Column) -> Column:
    """The ring's edges as an array of ``struct(x1, y1, x2, y2)``."""
    n = F.size(ring)
    a = F.slice(ring, 1, n - 1)
    b = F.slice(ring, 2, n - 1)
    return F.zip_with(
        a, b, lambda p, q: F.struct(p[0].alias("x1"), p[1].alias("y1"), q[0].alias("x2"), q[1].alias("y2"))
    )


def _crosses(e: Column, x: Column, y: Column) -> Column:
    straddles = (e["y1"] > y) != (e["y2"] > y)
    x_at = (e["x2"] - e["x1"]) * (y - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]
    return straddles & (x < x_at)


def _on_edge(e: Column, x: Column, y: Column) -> Column:
    cross = (e["x2"] - e["x1"]) * (y - e["y1"]) - (e["y2"] - e["y1"]) * (x - e["x1"])
    return (
        (cross == 0)
        & (x >= F.least(e["x1"], e["x2"]))
        & (x <= F.greatest(e["x1"], e["x2"]))
        & (y >= F.least(e["y1"], e["y2"]))
        & (y <= F.greatest(e["y1"], e["y2"]))
    )


def inside_ring(ring: Column, x: Column, y: Column) -> Column:
    """Even-odd ray casting: true when ``(x, y)`` is inside the ring (boundary undefined)."""
    return F.aggregate(edges(ring), F.lit(False), lambda acc, e: acc != _crosses(e, x, y))


def on_ring(ring: Column, x: Column, y: Column) -> Column:
    """True when ``(x, y)`` lies exactly on one of the ring's edges."""
    return F.exists(edges(ring), lambda e: _on_edge(e, x, y))


def strictly_inside(polygon: Column, x: Column, y: Column) -> Column:
    """Strictly inside the shell and neither inside nor on any hole; boundaries are outside."""
    shell = polygon[0]
    holes = F.slice(polygon, 2, F.greatest(F.size(polygon) - 1, F.lit(0)))
    in_shell = inside_ring(shell, x, y) & ~on_ring(shell, x, y)
    in_hole = F.exists(holes, lambda h: inside_ring(h, x, y) | on_ring(h, x, y))
    return F.coalesce(in_shell & ~in_hole, F.lit(False))


def _shoelace(ring: Column, fx, fy) -> Column:
    """Signed shoelace sum of a ring after mapping each point with ``fx``/``fy``."""
    return F.aggregate(
        edges(ring),
        F.lit(0.0),
        lambda acc, e: acc + fx(e["x1"], e["y1"]) * fy(e["x2"], e["y2"]) - fx(e["x2"], e["y2"]) * fy(e["x1"], e["y1"]),
    ) / 2


def planar_ring_area(ring: Column) -> Column:
    """Unsigned planar area of a ring in square degrees."""
    return F.abs(_shoelace(ring, lambda x, y: x, lambda x, y: y))


def planar_area(polygon: Column) -> Column:
    """Shell area minus hole areas, in square degrees, whatever the ring orientation."""
    areas = F.transform(polygon, planar_ring_area)
    return F.aggregate(F.slice(areas, 2, F.greatest(F.size(areas) - 1, F.lit(0))), areas[0], lambda acc, a: acc - a)


def _authalic_y(lat: Column) -> Column:
    return _q(F.sin(F.radians(lat))) / Q_POLE


def ellipsoid_ring_area_m2(ring: Column) -> Column:
    """Area of a ring on the WGS84 ellipsoid (m^2), via the cylindrical equal-area projection.

    Longitudes are taken relative to the ring's first vertex, so rings near the
    antimeridian stay compact. Edges are straight in that projection: a city-scale
    approximation of geodesic edges.
    """
    lng0 = ring[0][0]
    def rel(x: Column) -> Column:
        return F.radians(((x - lng0 + 540) % 360) - 180)

    s = _shoelace(ring, lambda x, y: rel(x), lambda x, y: _authalic_y(y))
    return F.abs(s) * AUTHALIC_R2


def ellipsoid_area_km2(polygon: Column) -> Column:
    """Shell minus holes on the WGS84 ellipsoid, in km^2."""
    areas = F.transform(polygon, ellipsoid_ring_area_m2)
    net = F.aggregate(F.slice(areas, 2, F.greatest(F.size(areas) - 1, F.lit(0))), areas[0], lambda acc, a: acc - a)
    return net / 1e6


def ground_distance_m(lng1: Column, lat1: Column, lng2: Column, lat2: Column) -> Column:
    """Distance on the WGS84 ellipsoid for nearby points (metres).

    Uses the meridian and prime-vertical radii of curvature at the mid-latitude, which is
    accurate to well under 0.1% over a few kilometres.
    """
    phi = F.radians((lat1 + lat2) / 2)
    w = F.sqrt(1 - WGS84_E2 * F.sin(phi) * F.sin(phi))
    m = WGS84_A * (1 - WGS84_E2) / (w * w * w)
    n = WGS84_A / w
    dlng = F.radians(((lng2 - lng1 + 540) % 360) - 180)
    dx = n * F.cos(phi) * dlng
    dy = m * F.radians(lat2 - lat1)
    return F.sqrt(dx * dx + dy * dy)


def metres_per_degree_lat(lat: Column) -> Column:
    phi = F.radians(lat)
    w = F.sqrt(1 - WGS84_E2 * F.sin(phi) * F.sin(phi))
    return WGS84_A * (1 - WGS84_E2) / (w * w * w) * math.pi / 180


def metres_per_degree_lng(lat: Column) -> Column:
    phi = F.radians(lat)
    w = F.sqrt(1 - WGS84_E2 * F.sin(phi) * F.sin(phi))
    return WGS84_A / w * F.cos(phi) * math.pi / 180


def cell(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("long")


def shell_bbox(polygon: Column) -> dict[str, Column]:
    shell = polygon[0]
    xs = F.transform(shell, lambda p: p[0])
    ys = F.transform(shell, lambda p: p[1])
    return {"min_lng": F.array_min(xs), "max_lng": F.array_max(xs), "min_lat": F.array_min(ys), "max_lat": F.array_max(ys)}


def polygon_geojson(polygon: Column) -> Column:
    """GeoJSON Polygon text, NULL for a NULL polygon."""
    return F.when(polygon.isNotNull(), F.to_json(F.struct(F.lit("Polygon").alias("type"), polygon.alias("coordinates"))))
