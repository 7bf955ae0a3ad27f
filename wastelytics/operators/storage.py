"""Stores written by the jobs: the month-partitioned reading history and the rollup tables.

Parquet has no MERGE, so:

* the history is append-only, partitioned by ``month``; an append first removes rows whose
  ``(container_id, clock minute)`` is already stored, which makes a replayed batch a no-op;
* rollups are written per refresh (``refresh=N/day_bucket=D``), touched days only, and a
  small versioned manifest (one row per day) names the refresh holding each day's current
  rows. Publishing the manifest is the commit: readers never see a half-written refresh,
  a rerun changes nothing, and a day whose new result is empty loses its old rows;
* a history that is archived by month has such a manifest too. It names the live and the
  archived folders, so a month leaves the live store the moment its archived copy is published.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.exprs import minute_of
from ..sources.schemas import READING, SCHEMAS
from . import timeseries

MONTH = "month"
ROWS_PER_ARCHIVE_FILE = 2_000_000  # one task sorts them, at about 128 bytes each


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def read_history_store(spark: SparkSession, path: str) -> DataFrame:
    """The appended readings (empty with the reading schema when nothing was stored yet)."""
    schema = T.StructType([*READING.fields, T.StructField(MONTH, T.StringType())])
    if not exists(spark, path):
        return spark.createDataFrame([], schema).drop(MONTH)
    return spark.read.schema(schema).parquet(path).drop(MONTH)


def append_measurements(batch: DataFrame, path: str) -> DataFrame:
    """Append readings to the month-partitioned history at ``path``; returns what was appended.

    Rows whose container already has a stored reading in the same clock minute are not
    appended, so replaying a batch appends nothing. The rows to append are checkpointed
    to the shared checkpoint folder before the write, so the plan never reads the folder
    it writes and a lost executor does not recompute against a half-written store.
    """
    spark = batch.sparkSession
    rows = batch.select(*READING.fieldNames())
    if exists(spark, path):
        stored = read_history_store(spark, path).select("container_id", minute_of(F.col("measured_at")).alias("_minute"))
        rows = rows.withColumn("_minute", minute_of(F.col("measured_at"))).join(
            stored, ["container_id", "_minute"], "left_anti"
        ).drop("_minute")
    new = rows.withColumn(MONTH, F.date_format("measured_at", "yyyy-MM")).checkpoint(eager=True)
    new.write.mode("append").partitionBy(MONTH).parquet(path)
    return new.drop(MONTH)


def history_with_store(history: DataFrame, store: DataFrame) -> DataFrame:
    """The loaded history plus appended readings, in the stored history shape.

    Appended readings have no stored key; they get NULL ``key_history`` and sort after
    stored rows at equal times.
    """
    s = store.select(
        F.lit(None).cast("long").alias("key_history"), "container_id", "device_id", "fill_rate", "temperature",
        "battery_pct", "is_outlier", "measured_at",
    )
    return history.unionByName(s)


def _version_of(name: str) -> int | None:
    m = re.fullmatch(r"version=(\d+)", name)
    return int(m.group(1)) if m else None


def _next_number(spark: SparkSession, path: str) -> int:
    """One more than any refresh or manifest of a rollup table, finished or not."""
    names = _list_dirs(spark, path) + _list_dirs(spark, os.path.join(path, "_manifest"))
    return max((int(m.group(1)) for m in (re.fullmatch(r"(?:refresh|version)=(\d+)", n) for n in names) if m), default=0) + 1


def latest_version(spark: SparkSession, path: str) -> int | None:
    """The newest published manifest version of a rollup table, or None."""
    manifests = os.path.join(path, "_manifest")
    done = [
        v for v in (_version_of(n) for n in _list_dirs(spark, manifests))
        if v is not None and exists(spark, os.path.join(manifests, f"version={v}", "_SUCCESS"))
    ]
    return max(done) if done else None


def _manifest(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.parquet(os.path.join(path, "_manifest", f"version={version}"))


def read_rollup(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The current rollup table: for each day, the rows of the refresh that last wrote it.

    Data lives in ``refresh=N/day_bucket=D`` partitions and the manifest maps each day to its
    refresh. Only the folders of refreshes that the manifest still names are read.
    """
    v = latest_version(spark, path)
    if v is None:
        return None
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(T.StructType([*schema.fields, T.StructField("refresh", T.IntegerType())]))
    current = _manifest(spark, path, v)
    named = [r[0] for r in current.select("refresh").distinct().orderBy("refresh").collect()]
    data = reader.parquet(*[os.path.join(path, f"refresh={n}") for n in named or [v]])
    return data.join(current, ["refresh", "day_bucket"], "left_semi").drop("refresh")


def rows_of_days(rows: DataFrame, days: DataFrame, col: str) -> DataFrame:
    """The rows whose ``col`` falls on one of ``days`` (column ``day_bucket``).

    The first and last day become literal timestamp bounds, which reach the Parquet scan; a
    semi-join then keeps the listed days only.
    """
    import datetime as dt

    from ..functions.exprs import ts

    first, last = days.agg(F.min("day_bucket"), F.max("day_bucket")).first()
    if first is None:
        return rows.limit(0)
    start, end = dt.datetime.combine(first, dt.time()), dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
    inside = rows.where((F.col(col) >= ts(start)) & (F.col(col) < ts(end)))
    return inside.join(days.select("day_bucket"), F.to_date(col) == F.col("day_bucket"), "left_semi")


def refresh_rollups(
    history: DataFrame, containers: DataFrame, collections: DataFrame, path: str, days: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Recompute the hourly and daily rollups for ``days`` (all days when None) and publish them.

    ``days`` is a DataFrame with a ``day_bucket`` date column. Each refreshed day is
    replaced in full with the containers' current zones. Only the refreshed days are
    written (``refresh=N``); the manifest, one row per day, is what a refresh republishes,
    so its cost does not grow with the days it leaves alone. A refreshed day with no new
    rows points at a refresh that holds none, so it loses its old rows.
    """
    spark = history.sparkSession
    rows = history
    touched = None
    if days is not None:
        touched = days.select("day_bucket").distinct().coalesce(1).persist()  # a row per day, read several times
        rows = rows_of_days(history, touched, "measured_at")
    hourly = timeseries.hourly_stats(rows, containers).withColumn("day_bucket", F.to_date("hour_bucket"))
    daily = timeseries.daily_stats(rows, containers, collections, with_hours=True)
    out = {}
    for name, new in (("hourly", hourly), ("daily", daily)):
        target = os.path.join(path, name)
        old = latest_version(spark, target)
        # A refresh that broke off left folders that no manifest names; numbers go on after them.
        n = _next_number(spark, target)
        new.write.mode("errorifexists").partitionBy("day_bucket").parquet(os.path.join(target, f"refresh={n}"))
        if touched is None:
            written = spark.read.schema(new.schema).parquet(os.path.join(target, f"refresh={n}"))
            fresh = written.select("day_bucket").distinct().select("day_bucket", F.lit(n).alias("refresh"))
        else:
            fresh = touched.select("day_bucket", F.lit(n).alias("refresh"))
        if old is not None and touched is not None:
            carried = _manifest(spark, target, old).join(F.broadcast(touched), "day_bucket", "left_anti")
            fresh = carried.unionByName(fresh)
        fresh.coalesce(1).write.mode("errorifexists").parquet(os.path.join(target, "_manifest", f"version={n}"))
        out[name] = read_rollup(spark, target, new.schema)
    return out


def add_readings(history: DataFrame, path: str) -> None:
    """Add readings, in the stored history shape, to the live part of the store at ``path``, by month."""
    month = F.trunc("measured_at", "month").alias(MONTH)
    _publish_months(history.select(*SCHEMAS["fill_history"].fieldNames(), month), path, archived=False)


def _publish_months(rows: DataFrame, path: str, archived: bool, replaced: DataFrame | None = None) -> None:
    """Write ``rows`` below a new number, and list its months instead of the ``replaced`` ones."""
    spark, n, old = rows.sparkSession, _next_number(rows.sparkSession, path), latest_version(rows.sparkSession, path)
    folder = os.path.join(path, f"refresh={n}")
    rows.write.partitionBy(MONTH).option("compression", "zstd" if archived else "snappy").parquet(folder)
    names = [(name.removeprefix(f"{MONTH}="), n, archived) for name in _list_dirs(spark, folder) if name.startswith(f"{MONTH}=")]
    listed = spark.createDataFrame(names, "month string, refresh int, archived boolean").withColumn(MONTH, F.col(MONTH).cast("date"))
    if old is not None:
        before = _manifest(spark, path, old)
        listed = listed.unionByName(before if replaced is None else before.join(replaced, [MONTH, "refresh"], "left_anti"))
    listed.coalesce(1).write.parquet(os.path.join(path, "_manifest", f"version={n}"))


def read_months(spark: SparkSession, path: str, where: str = "true") -> DataFrame:
    """All readings of the store, live and archived, with ``month``, ``refresh`` and ``archived``.

    ``where`` is a condition on these three; only folders that meet it are read.
    """
    version = latest_version(spark, path)
    columns = [T.StructField("refresh", T.IntegerType()), T.StructField(MONTH, T.DateType())]
    schema = T.StructType([*SCHEMAS["fill_history"].fields, *columns])
    if version is None:
        return spark.createDataFrame([], schema).withColumn("archived", F.lit(False))
    listed = _manifest(spark, path, version).where(where)
    folders = [os.path.join(path, f"refresh={r['refresh']}", f"{MONTH}={r[MONTH]}") for r in listed.collect()]  # one a month and load
    rows = spark.read.schema(schema).option("basePath", path).parquet(*folders) if folders else spark.createDataFrame([], schema)
    return rows.join(F.broadcast(listed), [MONTH, "refresh"])


def archive_months(spark: SparkSession, path: str, before) -> None:
    """Move the live months that end at or before the date ``before`` to the archive.

    A month's files are merged into few, sorted by container and time. The new manifest is what moves
    it: a run that breaks off earlier changes nothing, and one without anything to move writes nothing.
    The folders that the manifest no longer names stay on disk, for whoever looks after the store to remove.
    """
    due = f"not archived and add_months(month, 1) <= date '{before}'"
    rows = read_months(spark, path, due)
    sizes = rows.groupBy(MONTH, "refresh").count().persist()
    most = sizes.groupBy(MONTH).agg(F.sum("count").alias("n")).agg(F.max("n")).first()[0]
    if most:
        files = F.pmod(F.xxhash64("container_id", F.to_date("measured_at")), F.lit(-(-most // ROWS_PER_ARCHIVE_FILE)))
        merged = rows.drop("refresh", "archived").repartition(MONTH, files).sortWithinPartitions(MONTH, "container_id", "measured_at")
        _publish_months(merged, path, archived=True, replaced=sizes.select(MONTH, "refresh"))
    sizes.unpersist()


def write_feature_store(features: DataFrame, path: str) -> int:
    """Write the feature table as Parquet and return its row count, counted with
    ``observe`` during the write. An empty table is an error."""
    from pyspark.sql import Observation

    seen = Observation("feature_store")
    features.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    rows = seen.get["rows"]
    if rows == 0:
        raise ValueError("the feature table is empty: no base reading has every feature")
    return rows
