"""Typed table scans.

Every domain table is read with its explicit schema from ``<root>/<name>.parquet`` (a
file or a folder of part files, optionally partitioned). Catalyst then prunes columns
and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import FIXED_TABLES, SCHEMAS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one domain table with its declared schema."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(root, name))
    return df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])


# Column defaults of the relational schema, applied when a database row leaves them NULL.
DEFAULTS = {
    "fill_history": {"is_outlier": False},
    "containers": {"capacity_liters": 1000, "fill_rate": 0, "status": "empty", "fill_threshold_pct": 70, "is_active": True},
    "container_types": {"fill_threshold_pct": 70},
    "collections": {"fill_rate_after": 0},
    "routes": {"status": "planifiee"},
    "route_steps": {"collected": False},
    "signalements": {"status": "ouvert"},
    "badges": {"points_value": 0},
}


def load_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 64,
) -> DataFrame:
    """Scan one domain table from a database, typed like the Parquet tables.

    With ``partition_column`` (a numeric key such as ``key_history``) and its bounds, the
    read is split into ``num_partitions`` parallel range queries instead of one connection.
    Column defaults of the relational schema fill NULLs.
    """
    schema = SCHEMAS[name]
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
            .option("upperBound", upper_bound).option("numPartitions", num_partitions)
        )
    df = reader.load()
    defaults = DEFAULTS.get(name, {})
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)
        if f.name in defaults:
            c = F.coalesce(c, F.lit(defaults[f.name]).cast(f.dataType))
        cols.append(c.alias(f.name))
    return df.select(cols)


class Tables:
    """Lazy accessor for the tables under one root: ``Tables(spark, root).containers``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.root, name)
        return self._cache[name]

    def in_zone(self, zone_id: int | None) -> Tables:
        """The tables with one stored zone's containers, their readings and collections, and
        the zone's routes and reports only; None means all zones."""
        if zone_id is None:
            return self
        out = Tables(self.spark, self.root)
        for name in ("containers", "routes", "signalements"):
            out._cache[name] = getattr(self, name).where(F.col("zone_id") == zone_id)
        own = out.containers.select(F.col("key_container").alias("container_id"))
        for name in ("fill_history", "collections"):
            rows = getattr(self, name)
            out._cache[name] = rows.join(own, "container_id", "left_semi").select(*rows.columns)
        return out

    def until(self, time) -> Tables:
        """The tables with the readings measured at or before ``time`` only."""
        out = Tables(self.spark, self.root)
        out._cache["fill_history"] = self.fill_history.where(F.col("measured_at") <= F.lit(time).cast("timestamp_ntz"))
        return out

    def lookup(self, name: str) -> DataFrame:
        """A fixed-size lookup table, marked for broadcast."""
        if name not in FIXED_TABLES:
            raise ValueError(f"{name} grows with the data and is not broadcast by default")
        return F.broadcast(getattr(self, name))
