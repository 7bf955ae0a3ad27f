"""Spatial jobs and geometry publishing."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import geo as ops
from ..sources import files
from ..sources.schemas import SCHEMAS
from .common import output_dir, tables


def containers_in_zones(spark: SparkSession, root: str) -> DataFrame:
    """Active containers strictly inside each zone polygon."""
    t = tables(spark, root)
    return ops.containers_in_zones(t.containers, t.lookup("zones"))


def assign_zones(spark: SparkSession, root: str) -> DataFrame:
    """Every container's smallest enclosing zone, with the stored zone and a change flag."""
    t = tables(spark, root)
    return ops.assign_zones(t.containers, t.lookup("zones"))


def zone_density(spark: SparkSession, root: str) -> DataFrame:
    """Active containers per km^2 of each zone with a polygon."""
    t = tables(spark, root)
    return ops.zone_density(t.lookup("zones"), t.containers).select(
        "zone_id", "zone_name", "container_count", "area_km2", "density_km2"
    )


def choropleth(spark: SparkSession, root: str) -> DataFrame:
    """Per-zone map layer: density, mean fill and GeoJSON polygon."""
    t = tables(spark, root)
    return ops.choropleth(t.lookup("zones"), t.containers)


def nearby_containers(spark: SparkSession, root: str, radius_m: float = 50.0) -> DataFrame:
    """Ordered pairs of active containers within ``radius_m`` metres."""
    return ops.nearby_containers(tables(spark, root).containers, radius_m)


def zone_geometry_check(spark: SparkSession, root: str) -> DataFrame:
    """Publish zones as GeoJSON, load them back with ring checks, and measure them.

    Rejected shapes (not polygons, open rings) are written with their reason under the
    shared folder.
    """
    t = tables(spark, root)
    text = files.zones_geojson(t.zones).where(F.col("geometry").isNotNull())
    loaded = files.load_geometries(text, "geometry", "geojson")
    rejected = loaded.where(F.col("reject_reason").isNotNull()).select("key_zone", "geometry", "reject_reason")
    rejected.write.mode("overwrite").parquet(os.path.join(output_dir(spark, "zone_geometry_check"), "rejected"))
    checked = t.zones.select("key_zone", "polygon")
    return ops.zone_geometry_check(checked)


def zone_features(spark: SparkSession, root: str) -> DataFrame:
    """Every zone with its polygon as GeoJSON text."""
    return files.zones_geojson(tables(spark, root).zones)


def container_map_features(spark: SparkSession, root: str) -> DataFrame:
    """One GeoJSON point feature per active container, also written as JSON lines."""
    feats = files.container_features(tables(spark, root).containers)
    files.write_feature_collection(feats, output_dir(spark, "container_map_features"))
    return feats


def container_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the active fleet as CSV with a header and return the file read back."""
    t = tables(spark, root)
    path = output_dir(spark, "container_export")
    out = files.export_containers_csv(t.containers, path)
    return files.read_export_csv(spark, path, out.schema).orderBy("key_container")
