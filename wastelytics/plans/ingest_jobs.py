"""Reading ingest jobs: validation, deduplication, jumps, state, alerts, batteries and rollups."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest as ops
from ..operators import storage
from .common import AS_OF, output_dir, tables


def validate_readings(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Every raw reading tagged with its first validation failure, or NULL."""
    t = tables(spark, root)
    v = ops.validate_readings(t.incoming_readings, t.containers, as_of)
    return v.select("container_id", "measured_at", "received_at", "fill_rate", "battery_pct", "reject_reason")


def dedup_readings(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """One raw reading per container and clock minute; stored history wins."""
    t = tables(spark, root)
    from ..functions.exprs import ts

    raw = t.incoming_readings.withColumn("measured_at", F.coalesce(F.col("measured_at"), ts(as_of)))
    d = ops.dedup_readings(raw, t.fill_history)
    return d.select("container_id", "minute", "measured_at", "received_at", "fill_rate")


def flag_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed jump flag of every stored reading."""
    return ops.flag_outliers(tables(spark, root).fill_history)


def container_state(spark: SparkSession, root: str) -> DataFrame:
    """Each container's fill, status and update time from its latest reading."""
    t = tables(spark, root)
    return ops.container_state(t.containers, t.fill_history)


def threshold_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One threshold-breach notification per stored reading above its container's threshold."""
    t = tables(spark, root)
    return ops.threshold_alerts(t.fill_history, t.containers)


def device_battery(spark: SparkSession, root: str) -> DataFrame:
    """Each device's battery from its latest reading that reports one."""
    return ops.device_battery(tables(spark, root).fill_history)


def _ingest(spark, t, as_of, run, store):
    """Quarantine rejected rows under ``run`` and append the others to the store's history."""
    validated = ops.validate_readings(t.incoming_readings, t.containers, as_of)
    rejected = validated.where(F.col("reject_reason").isNotNull())
    rejected.write.mode("overwrite").parquet(os.path.join(run, "quarantine"))
    history_path = os.path.join(store, "history")
    stored = storage.history_with_store(t.fill_history, storage.read_history_store(spark, history_path))
    kept = ops.accept_readings(validated, stored)
    appended = storage.append_measurements(kept, history_path)
    return appended, history_path, validated.where(F.col("reject_reason").isNull())


def ingest_readings(spark: SparkSession, root: str, as_of=AS_OF, store: str | None = None) -> DataFrame:
    """Validate, deduplicate, flag and append incoming readings to a month-partitioned history.

    ``store`` is the folder of the lasting ``history/`` (partitioned by month); a batch that is
    already in it appends nothing. Without it the job starts a store in its own fresh folder,
    which also gets ``quarantine/`` (rejected rows with ``reject_reason``). Returns the appended
    rows.
    """
    t = tables(spark, root)
    run = output_dir(spark, "ingest_readings")
    return _ingest(spark, t, as_of, run, store or run)[0]


def ingest_and_refresh(spark: SparkSession, root: str, as_of=AS_OF, store: str | None = None) -> DataFrame:
    """The live tick: ingest a batch, then refresh state, batteries, alerts and touched rollups.

    ``store`` is the folder of the lasting ``history/``, ``notifications/`` and ``rollups/``.
    A fresh folder gets this run's ``quarantine/``, ``devices/`` and ``containers/``, and the
    store too if none is named. Running a batch again appends no reading and no alert, and
    computes the rollups of its days anew, which also mends a run that broke off. Returns the
    new container snapshot with the number of touched days per container.
    """
    t = tables(spark, root)
    run = output_dir(spark, "ingest_and_refresh")
    store = store or run
    kept, history_path, accepted = _ingest(spark, t, as_of, run, store)
    ops.threshold_alerts(storage.history_with_store(t.fill_history.limit(0), kept), t.containers).write.mode(
        "append"
    ).parquet(os.path.join(store, "notifications"))
    stored = t.fill_history.withColumn("_tie", F.lit(1))
    new = storage.history_with_store(t.fill_history.limit(0), storage.read_history_store(spark, history_path)).withColumn("_tie", F.lit(0))
    everything = stored.unionByName(new)
    ops.device_battery(everything, tie="_tie").write.mode("overwrite").parquet(os.path.join(run, "devices"))
    touched = accepted.select(F.to_date("measured_at").alias("day_bucket")).distinct()
    storage.refresh_rollups(everything.drop("_tie"), t.containers, t.collections, os.path.join(store, "rollups"), touched)
    state = ops.container_state(t.containers, everything, tie="_tie")
    days = kept.groupBy(F.col("container_id").alias("key_container")).agg(
        F.count_distinct(F.to_date("measured_at")).cast("int").alias("touched_days")
    )
    snapshot = state.join(days, "key_container", "left").select(
        "key_container", "fill_rate", "status", "last_updated",
        F.coalesce(F.col("touched_days"), F.lit(0)).alias("touched_days"),
    )
    snapshot.write.mode("overwrite").parquet(os.path.join(run, "containers"))
    return spark.read.parquet(os.path.join(run, "containers"))


def refresh_rollups(spark: SparkSession, root: str) -> DataFrame:
    """Backfill the hourly and daily rollup tables over all days; returns the daily table
    with the number of hour buckets per day. Writes ``rollups/hourly`` and ``rollups/daily``
    (versioned snapshots, partitioned by day) under a fresh folder of the shared folder."""
    t = tables(spark, root)
    run = output_dir(spark, "refresh_rollups")
    out = storage.refresh_rollups(t.fill_history, t.containers, t.collections, os.path.join(run, "rollups"))
    return out["daily"].select(
        "container_id", "day_bucket", "zone_id", "avg_fill_rate", "min_fill_rate", "max_fill_rate",
        "measurement_count", "overflow_count", "collection_count", "hour_buckets",
    )


def archive_history(spark: SparkSession, root: str, as_of: str = "2027-04-01", store: str | None = None) -> DataFrame:
    """Move readings of months that ended twelve months before ``as_of`` from the live store to the archive.

    Returns each month with where it lies and what it holds. Without a ``store`` that earlier runs
    filled, a fresh one takes the loaded history first.
    """
    t = tables(spark, root)
    if store is None:
        store = os.path.join(output_dir(spark, "archive_history"), "readings")
        storage.add_readings(t.fill_history, store)
    year_ago = spark.range(1).select(F.add_months(F.lit(as_of).cast("date"), -12)).first()[0]
    storage.archive_months(spark, store, year_ago)
    return storage.read_months(spark, store).groupBy("month", "archived").agg(
        F.count("*").alias("readings"), F.countDistinct("container_id").alias("containers"),
        F.min("measured_at").alias("first_measured_at"), F.max("measured_at").alias("last_measured_at"))
