"""Jobs that follow containers and sensors over time: fill cycles, reports checked, batteries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import batteries, emptyings
from .common import AS_OF, MONTH_START, output_dir, tables


def fill_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Each container's cycles from one emptying to the next.

    Writes, in a fresh folder, ``history/`` (all readings with jump flags that allow for emptyings,
    by month) and ``containers/`` (the state after each one's last reading or emptying).
    """
    t = tables(spark, root)
    run = output_dir(spark, "fill_cycles")
    emptyings.level_series(t.fill_history, t.collections).write.parquet(os.path.join(run, "series"))
    series = spark.read.parquet(os.path.join(run, "series"))
    readings = emptyings.rewritten_readings(series).withColumn("month", F.date_format("measured_at", "yyyy-MM"))
    readings.write.partitionBy("month").parquet(os.path.join(run, "history"))
    emptyings.latest_state(series, t.containers).write.parquet(os.path.join(run, "containers"))
    return emptyings.fill_cycles(series, t.collections, t.containers)


def report_followup(spark: SparkSession, root: str) -> DataFrame:
    """Each citizen report with the container's fill at that moment and its next emptying."""
    t = tables(spark, root)
    return emptyings.report_followup(t.signalements, t.fill_history, t.collections, t.containers)


def battery_forecast(spark: SparkSession, root: str, start: str = MONTH_START, end: str = AS_OF) -> DataFrame:
    """Days until each device's battery reaches ten percent, from its readings of the period."""
    return batteries.battery_forecast(tables(spark, root).fill_history, start, end)
