"""How long sensor batteries will last."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import ts
from .ingest import device_battery

LOW_PCT = 10
LEAST_DRAIN = 0.001  # points a day; a battery that loses less has no end in sight


def battery_forecast(history: DataFrame, start: str, end: str) -> DataFrame:
    """One row per device: its latest battery level and the days until it reaches ten percent.

    The level falls along the least-squares line through the readings in ``[start, end)``, those of
    one time counted once (the lowest key). ``days_left`` is 0 for batteries that are low already,
    else NULL without a level, with fewer than two readings, or if the level hardly falls. All
    lines are fitted in one pass, as aggregates that merge.
    """
    recent = history.where(F.col("device_id").isNotNull() & F.col("battery_pct").isNotNull() & (F.col("measured_at") >= ts(start)) & (F.col("measured_at") < ts(end)))
    once = recent.groupBy("device_id", "measured_at").agg(F.min_by("battery_pct", "key_history").cast("double").alias("battery"))
    days = F.timestamp_diff("MICROSECOND", ts(start), F.col("measured_at")) / F.lit(86_400_000_000.0)
    lines = once.groupBy("device_id").agg(F.count("*").alias("readings"), F.regr_slope("battery", days).alias("slope_per_day"))
    left = (F.col("battery_pct").cast("double") - LOW_PCT) / -F.col("slope_per_day")
    return device_battery(history).join(lines, "device_id", "left").select(
        "device_id", "battery_pct", F.coalesce("readings", F.lit(0)).cast("long").alias("readings"), "slope_per_day",
        F.when(F.col("battery_pct") <= LOW_PCT, F.lit(0.0)).when(F.col("slope_per_day") <= -LEAST_DRAIN, left).alias("days_left"))
