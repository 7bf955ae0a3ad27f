"""File sources and sinks: GeoJSON and EWKT geometries, container import files, exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.geo import polygon_geojson
from ..functions.sequence import numbered_in_file_order
from .schemas import POLYGON

_GEOJSON = T.StructType([T.StructField("type", T.StringType()), T.StructField("coordinates", POLYGON)])
_NUM = r"-?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?"


def load_geometries(df: DataFrame, col: str, fmt: str = "geojson", out: str = "polygon") -> DataFrame:
    """Parse polygon text (GeoJSON or EWKT) into rings, with a ``reject_reason``.

    Rejected: unparsable text (``unparsable``), shapes other than polygons (``not_polygon``)
    and rings with fewer than 4 points or whose first and last points differ (``open_ring``).
    """
    text = F.col(col)
    if fmt == "geojson":
        parsed = F.from_json(text, _GEOJSON)
        kind = parsed["type"]
        rings = parsed["coordinates"]
    elif fmt == "ewkt":
        body = F.regexp_replace(F.trim(text), r"^SRID=\d+;", "")
        kind = F.when(F.upper(body).startswith("POLYGON"), F.lit("Polygon")).otherwise(
            F.regexp_extract(body, r"^([A-Za-z]+)", 1)
        )
        inner = F.regexp_extract(body, r"^[A-Za-z]+\s*\(\s*(.*)\s*\)\s*$", 1)
        ring_texts = F.split(F.regexp_replace(inner, r"^\(|\)$", ""), r"\)\s*,\s*\(")
        rings = F.transform(
            ring_texts,
            lambda r: F.transform(
                F.split(F.trim(r), r"\s*,\s*"),
                lambda p: F.transform(F.split(F.trim(p), r"\s+"), lambda v: v.try_cast("double")),
            ),
        )
        rings = F.when(F.length(inner) > 0, rings)
    else:
        raise ValueError(f"unknown geometry format {fmt!r}")
    closed = F.forall(rings, lambda r: (F.size(r) >= 4) & (r[0] == F.element_at(r, -1)))
    parsed_ok = rings.isNotNull() & F.forall(rings, lambda r: F.forall(r, lambda p: (F.size(p) == 2) & F.forall(p, lambda v: v.isNotNull())))
    reason = (
        F.when(text.isNull(), F.lit(None))
        .when(kind.isNull(), F.lit("unparsable"))
        .when(F.lower(kind) != "polygon", F.lit("not_polygon"))
        .when(~parsed_ok, F.lit("unparsable"))
        .when(~closed, F.lit("open_ring"))
    )
    return df.withColumn("reject_reason", reason).withColumn(
        out, F.when(text.isNotNull() & F.col("reject_reason").isNull(), rings)
    )


def load_points(df: DataFrame, col: str) -> DataFrame:
    """Parse EWKT ``POINT(lng lat)`` text into ``lng`` and ``lat`` doubles (NULL if unparsable)."""
    m = rf"^(?:SRID=\d+;)?\s*POINT\s*\(\s*({_NUM})\s+({_NUM})\s*\)\s*$"
    t = F.upper(F.trim(F.col(col)))
    return df.withColumn("lng", F.regexp_extract(t, m, 1).try_cast("double")).withColumn(
        "lat", F.regexp_extract(t, m, 2).try_cast("double")
    )


def zones_geojson(zones: DataFrame) -> DataFrame:
    """``key_zone, name, postal_code`` and the polygon as GeoJSON text (NULL when absent)."""
    return zones.select("key_zone", "name", "postal_code", polygon_geojson(F.col("polygon")).alias("geometry"))


def container_features(containers: DataFrame) -> DataFrame:
    """One GeoJSON Point Feature per active container."""
    a = containers.where(F.col("is_active"))
    feature = F.to_json(
        F.struct(
            F.lit("Feature").alias("type"),
            F.struct(F.lit("Point").alias("type"), F.array("lng", "lat").alias("coordinates")).alias("geometry"),
            F.struct(
                "key_container",
                F.col("fill_rate").cast("double").alias("fill_rate"),
                "status",
                "type_id",
                "zone_id",
            ).alias("properties"),
        ),
        {"ignoreNullFields": "false"},
    )
    return a.select("key_container", feature.alias("feature"))


def write_feature_collection(features: DataFrame, path: str) -> None:
    """Write features as JSON lines (one Feature per line), a splittable FeatureCollection."""
    features.select(F.col("feature").alias("value")).write.mode("overwrite").text(path)


EXPORT_COLUMNS = (
    "key_container", "lat", "lng", "type_id", "zone_id", "capacity_liters", "fill_rate", "status",
    "fill_threshold_pct", "last_updated", "is_active",
)


def export_containers_csv(containers: DataFrame, path: str, zone_id=None) -> DataFrame:
    """Write the active fleet as CSV with a header, ordered by key; returns what was written."""
    a = containers.where(F.col("is_active"))
    if zone_id is not None:
        a = a.where(F.col("zone_id") == zone_id)
    out = a.select(*EXPORT_COLUMNS).orderBy("key_container")
    out.write.mode("overwrite").option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path)
    return out


def read_export_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (
        spark.read.schema(schema).option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path)
    )


ROW = "_row_in_files"
IMPORT_FIELDS = ("lat", "lng", "type_name", "capacity_liters", "fill_threshold_pct")


def read_container_file(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read an import file, or a folder of them, as strings; rows are numbered from 1 on through all files.

    CSV: a header row, optional UTF-8 BOM; ``LAT/Lat`` and ``type`` spellings are accepted.
    JSON: each file is one document whose root is an array of objects.
    """
    if fmt == "csv":
        raw = numbered_in_file_order(spark.read.option("header", True).option("encoding", "UTF-8").csv(path), ROW)
        names = {c: c.lstrip("\ufeff").strip().lower() for c in raw.columns if c != ROW}
        raw = raw.select(ROW, *[F.col(f"`{c}`").alias(n) for c, n in names.items()])
        if "type_name" not in raw.columns and "type" in raw.columns:
            raw = raw.withColumnRenamed("type", "type_name")
        for f in IMPORT_FIELDS:
            if f not in raw.columns:
                raw = raw.withColumn(f, F.lit(None).cast("string"))
        return raw.select(F.col(ROW).alias("row"), *IMPORT_FIELDS)
    if fmt == "json":
        doc = spark.read.option("wholetext", True).text(path).select("value", F.col("_metadata.file_path").alias("_path"))
        elem = T.MapType(T.StringType(), T.StringType())
        arr = F.from_json(F.col("value"), T.ArrayType(elem))
        before = F.sum("_n").over(Window.orderBy("_path").rowsBetween(Window.unboundedPreceding, -1))  # a row per file
        starts = doc.select("_path", F.greatest(F.size(arr), F.lit(0)).alias("_n")).select("_path", F.coalesce(before, F.lit(0)).alias("_start"))
        rows = doc.select("_path", F.posexplode(arr).alias("_pos", "_m")).join(starts, "_path")
        lower = F.transform_keys(F.col("_m"), lambda k, v: F.lower(k))
        def get(*keys: str):
            return F.coalesce(*[F.element_at(lower, k) for k in keys])

        return rows.select(
            (F.col("_start") + F.col("_pos") + 1).alias("row"),
            get("lat").alias("lat"),
            get("lng").alias("lng"),
            get("type_name", "type").alias("type_name"),
            get("capacity_liters").alias("capacity_liters"),
            get("fill_threshold_pct").alias("fill_threshold_pct"),
        )
    raise ValueError(f"unknown import format {fmt!r}")
