"""Streams of stored readings, reports and badge grants into rollups and points.

Each ``start_*`` returns the running query. It ends with the available input, or looks for more at
each interval ``every``, such as ``10 minutes``, until it is stopped. Arriving readings are taken
up by :mod:`wastelytics.streaming.feed`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import engagement, storage
from ..sources.schemas import SCHEMAS


def _stream(spark: SparkSession, name: str, path: str, max_files: int | None = 1) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _trigger(every: str | None) -> dict:
    return {"processingTime": every} if every else {"availableNow": True}


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_rollups(spark: SparkSession, source: str, containers: DataFrame, collections: DataFrame, out: str, every: str | None = None, max_files: int = 1):
    """Hourly rollups kept current from a stream of stored readings.

    Each micro-batch is appended to a day-partitioned reading store; then every touched
    day is recomputed from the store and published as a new rollup version, so a late
    reading repairs its own bucket and nothing else. A micro-batch takes up to ``max_files`` files.
    """
    readings = os.path.join(out, "readings")

    def batch(df: DataFrame, batch_id: int) -> None:
        # A replayed micro-batch rewrites its own folder instead of appending twice.
        df.withColumn("day", F.to_date("measured_at")).write.mode("overwrite").partitionBy("day").parquet(
            os.path.join(readings, f"batch={batch_id}")
        )
        touched = df.select(F.to_date("measured_at").alias("day")).distinct()
        # The semi-join on the partition column lets Spark prune the store to touched days.
        rows = spark.read.parquet(readings).join(F.broadcast(touched), "day", "left_semi")
        storage.refresh_rollups(
            rows.select(*SCHEMAS["fill_history"].fieldNames()), containers, collections,
            os.path.join(out, "rollups"), touched.withColumnRenamed("day", "day_bucket"),
        )

    return (
        _stream(spark, "fill_history", source, max_files).writeStream.foreachBatch(batch)
        .option("checkpointLocation", os.path.join(out, "_checkpoints", "rollups"))
        .trigger(**_trigger(every))
        .start()
    )


def rollups_result(spark: SparkSession, out: str) -> DataFrame:
    h = storage.read_rollup(spark, os.path.join(out, "rollups", "hourly"))
    return h.select("container_id", "hour_bucket", "zone_id", "avg_fill_rate", "min_fill_rate", "max_fill_rate", "measurement_count")


def start_points(spark: SparkSession, reports_src: str, grants_src: str, badges: DataFrame, out: str, every: str | None = None):
    """Points ledger and badge notifications from two streams and the static badge list."""
    reports = _stream(spark, "signalements", reports_src)
    grants = _stream(spark, "user_badges", grants_src)
    worth = F.broadcast(badges.where(F.col("points_value") > 0).select(F.col("key_badge").alias("badge_id"), "points_value"))
    ledger = reports.where(F.col("user_id").isNotNull()).select(
        "user_id", F.lit("signalement").alias("action_type"), F.lit(engagement.REPORT_POINTS).cast("int").alias("points"),
        F.col("key_signalement").alias("reference_id"), F.col("created_at").alias("earned_at"),
    ).unionByName(
        grants.join(worth, "badge_id").select(
            "user_id", F.lit("badge_earned").alias("action_type"), F.col("points_value").cast("int").alias("points"),
            F.col("badge_id").alias("reference_id"), "earned_at",
        )
    )
    names = F.broadcast(badges.select(F.col("key_badge").alias("badge_id"), "name"))
    notes = grants.join(names, "badge_id").select(
        "user_id", "badge_id", F.lit("badge_earned").alias("type"), F.lit(engagement.BADGE_TITLE).alias("title"),
        F.format_string(engagement.BADGE_TEXT, F.col("name")).alias("content"), F.lit(False).alias("is_read"),
        F.col("earned_at").alias("created_at"),
    )
    q1 = (
        ledger.writeStream.format("parquet").option("path", os.path.join(out, "user_points"))
        .option("checkpointLocation", os.path.join(out, "_checkpoints", "points")).trigger(**_trigger(every)).start()
    )
    q2 = (
        notes.writeStream.format("parquet").option("path", os.path.join(out, "notifications"))
        .option("checkpointLocation", os.path.join(out, "_checkpoints", "badge_notes")).trigger(**_trigger(every)).start()
    )
    return q1, q2


def points_result(spark: SparkSession, out: str) -> DataFrame:
    """The ledger written by the stream, one row per (action, reference, user)."""
    rows = spark.read.parquet(os.path.join(out, "user_points"))
    return rows.groupBy("action_type", "reference_id", "user_id").agg(
        F.min("points").alias("points"), F.min("earned_at").alias("earned_at")
    ).select("user_id", "action_type", "points", "reference_id", "earned_at")
