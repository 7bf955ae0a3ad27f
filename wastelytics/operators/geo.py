"""Spatial joins and zone measures.

Spark has no spatial index, and a bare spatial predicate would plan as a nested-loop
join. Zones are cut into grid cells covering their bounding box; each container falls
in one cell; the join is an equi-join on the cell, followed by the exact test on the
few candidate zones of that cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import geo as G

CELL_DEG = 0.005


def zone_cells(zones: DataFrame, cell_deg: float = CELL_DEG) -> DataFrame:
    """One row per (zone, grid cell) covering the zone's shell bounding box."""
    z = zones.where(F.col("polygon").isNotNull() & (F.size(F.col("polygon")) > 0))
    bb = G.shell_bbox(F.col("polygon"))
    return (
        z.select("*", *[c.alias(k) for k, c in bb.items()])
        .withColumn("_cx", F.explode(F.sequence(G.cell(F.col("min_lng"), cell_deg), G.cell(F.col("max_lng"), cell_deg))))
        .withColumn("_cy", F.explode(F.sequence(G.cell(F.col("min_lat"), cell_deg), G.cell(F.col("max_lat"), cell_deg))))
    )


def points_in_zones(points: DataFrame, zones: DataFrame, lng: str = "lng", lat: str = "lat", cell_deg: float = CELL_DEG) -> DataFrame:
    """Pairs of (point row, zone) where the point is strictly inside the zone.

    Zones are a fixed lookup, so their cell table is broadcast; points are never shuffled.
    """
    cells = F.broadcast(zone_cells(zones, cell_deg))
    p = points.withColumn("_cx", G.cell(F.col(lng), cell_deg)).withColumn("_cy", G.cell(F.col(lat), cell_deg))
    j = p.join(cells, ["_cx", "_cy"])
    x, y = F.col(lng), F.col(lat)
    hit = (
        (x > F.col("min_lng")) & (x < F.col("max_lng")) & (y > F.col("min_lat")) & (y < F.col("max_lat"))
        & G.strictly_inside(F.col("polygon"), x, y)
    )
    return j.where(hit).drop("_cx", "_cy", "min_lng", "max_lng", "min_lat", "max_lat")


def containers_in_zones(containers: DataFrame, zones: DataFrame) -> DataFrame:
    """Active containers strictly inside each zone polygon; the stored zone id plays no part."""
    a = containers.where(F.col("is_active")).select("key_container", "lng", "lat", "fill_rate", "status")
    return points_in_zones(a, zones.select("key_zone", "name", "polygon")).select(
        "key_zone", "key_container", "lng", "lat", "fill_rate", "status"
    )


def assign_zones(containers: DataFrame, zones: DataFrame) -> DataFrame:
    """Every container's smallest enclosing zone by planar area (ties to the smaller key), or NULL."""
    zs = zones.select("key_zone", "name", "polygon").withColumn("_area", G.planar_area(F.col("polygon")))
    pts = containers.select("key_container", "lng", "lat")
    hits = points_in_zones(pts, zs).groupBy("key_container").agg(
        F.min_by("key_zone", F.struct("_area", "key_zone")).alias("zone_id")
    )
    return containers.select("key_container", F.col("zone_id").alias("previous_zone_id")).join(
        hits, "key_container", "left"
    ).select(
        "key_container",
        "zone_id",
        "previous_zone_id",
        (~F.col("zone_id").eqNullSafe(F.col("previous_zone_id"))).alias("changed"),
    )


def zone_density(zones: DataFrame, containers: DataFrame) -> DataFrame:
    """Active containers per km^2 of each zone with a polygon (rounded to 4 places)."""
    z = zones.where(F.col("polygon").isNotNull()).select(
        F.col("key_zone").alias("zone_id"), F.col("name").alias("zone_name"), "polygon",
        G.ellipsoid_area_km2(F.col("polygon")).alias("area_km2"),
    )
    counts = containers_in_zones(containers, zones).groupBy(F.col("key_zone").alias("zone_id")).agg(
        F.count(F.lit(1)).alias("container_count"), F.sum("fill_rate").alias("_fill_sum")
    )
    j = z.join(F.broadcast(counts), "zone_id", "left").withColumn(
        "container_count", F.coalesce(F.col("container_count"), F.lit(0))
    )
    dens = F.when((F.col("container_count") == 0) | (F.col("area_km2") == 0), F.lit(0.0)).otherwise(
        F.round(F.col("container_count") / F.col("area_km2"), 4)
    )
    return j.withColumn("density_km2", dens)


def unrounded_density(zones: DataFrame, containers: DataFrame) -> DataFrame:
    """``zone_id, density_km2`` unrounded, 0 for an empty zone or zero area (forecasting input)."""
    d = zone_density(zones, containers)
    return d.select(
        "zone_id",
        F.when((F.col("container_count") == 0) | (F.col("area_km2") == 0), F.lit(0.0))
        .otherwise(F.col("container_count") / F.col("area_km2"))
        .alias("density_km2"),
    )


def choropleth(zones: DataFrame, containers: DataFrame) -> DataFrame:
    """Per zone: density, rounded mean fill of contained active containers, GeoJSON polygon."""
    from ..functions.exprs import mean_half_up

    d = zone_density(zones, containers)
    return d.select(
        "zone_id",
        "zone_name",
        "container_count",
        "density_km2",
        F.coalesce(mean_half_up(F.col("_fill_sum"), F.col("container_count")).cast("double"), F.lit(0.0)).alias("avg_fill_rate"),
        G.polygon_geojson(F.col("polygon")).alias("polygon"),
    )


def nearby_containers(containers: DataFrame, radius_m: float = 50.0) -> DataFrame:
    """Ordered pairs of distinct active containers within ``radius_m`` metres (inclusive).

    Home cells are ``cell_deg`` of latitude high and as wide in longitude; each container
    probes the neighbouring cells that can hold a point within the radius (wider at high
    latitude), then the exact distance filters the candidates.
    """
    cell_deg = radius_m / 100_000.0 * 1.2  # a little more than the radius in degrees of latitude
    a = containers.where(F.col("is_active")).select("key_container", "lng", "lat")
    home = a.select(
        F.col("key_container").alias("neighbour_key"),
        F.col("lng").alias("_lng2"),
        F.col("lat").alias("_lat2"),
        G.cell(F.col("lng"), cell_deg).alias("_cx"),
        G.cell(F.col("lat"), cell_deg).alias("_cy"),
    )
    span_x = F.ceil(F.lit(radius_m) / G.metres_per_degree_lng(F.col("lat")) / F.lit(cell_deg)).cast("long")
    span_y = F.ceil(F.lit(radius_m) / G.metres_per_degree_lat(F.col("lat")) / F.lit(cell_deg)).cast("long")
    cx, cy = G.cell(F.col("lng"), cell_deg), G.cell(F.col("lat"), cell_deg)
    probe = (
        a.withColumn("_cx", F.explode(F.sequence(cx - span_x, cx + span_x)))
        .withColumn("_cy", F.explode(F.sequence(cy - span_y, cy + span_y)))
    )
    j = probe.join(home, ["_cx", "_cy"]).where(F.col("key_container") != F.col("neighbour_key"))
    d = G.ground_distance_m(F.col("lng"), F.col("lat"), F.col("_lng2"), F.col("_lat2"))
    return j.select("key_container", "neighbour_key", d.alias("distance_m")).where(F.col("distance_m") <= radius_m)


def zone_geometry_check(zones: DataFrame) -> DataFrame:
    """Ring counts, closure, shell bounding box and planar area of each zone with a polygon."""
    p = F.col("polygon")
    valid = F.forall(p, lambda r: (F.size(r) >= 4) & (r[0] == F.element_at(r, -1)))
    bb = G.shell_bbox(p)
    return zones.where(p.isNotNull()).select(
        "key_zone",
        F.size(p).cast("int").alias("ring_count"),
        F.size(p[0]).cast("int").alias("shell_points"),
        valid.alias("is_valid"),
        bb["min_lng"].alias("min_lng"),
        bb["max_lng"].alias("max_lng"),
        bb["min_lat"].alias("min_lat"),
        bb["max_lat"].alias("max_lat"),
        G.planar_area(p).alias("planar_area"),
    )


def containers_near(containers: DataFrame, points: DataFrame, radius_m: float = 1000.0) -> DataFrame:
    """Active containers within ``radius_m`` metres (inclusive) of each probe point.

    ``points`` has ``point_id, lng, lat``. Containers sit in grid cells a little larger
    than the radius; each probe explores the neighbouring cells it can reach (wider in
    longitude at high latitude), then the exact ground distance filters the candidates.
    """
    cell_deg = radius_m / 100_000.0 * 1.2
    a = containers.where(F.col("is_active")).select(
        "key_container", F.col("lng").alias("_lng2"), F.col("lat").alias("_lat2"),
        G.cell(F.col("lng"), cell_deg).alias("_cx"), G.cell(F.col("lat"), cell_deg).alias("_cy"),
    )
    span_x = F.ceil(F.lit(radius_m) / G.metres_per_degree_lng(F.col("lat")) / F.lit(cell_deg)).cast("long")
    span_y = F.ceil(F.lit(radius_m) / G.metres_per_degree_lat(F.col("lat")) / F.lit(cell_deg)).cast("long")
    cx, cy = G.cell(F.col("lng"), cell_deg), G.cell(F.col("lat"), cell_deg)
    probe = (
        points.select("point_id", "lng", "lat")
        .withColumn("_cx", F.explode(F.sequence(cx - span_x, cx + span_x)))
        .withColumn("_cy", F.explode(F.sequence(cy - span_y, cy + span_y)))
    )
    d = G.ground_distance_m(F.col("lng"), F.col("lat"), F.col("_lng2"), F.col("_lat2"))
    return probe.join(a, ["_cx", "_cy"]).select("point_id", "key_container", d.alias("distance_m")).where(
        F.col("distance_m") <= radius_m
    )
