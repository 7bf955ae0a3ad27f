"""Shared views of the reading history.

Several jobs treat rows with equal ``(container_id, measured_at)`` as one reading (a
reading stored twice under a new key). Deduplication is an aggregation on that pair, so
it runs as a partial (map-side) aggregate and is not skewed by a hot container: the key
includes the timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.sequence import BUCKET

READING_COLS = ("key_history", "device_id", "fill_rate", "temperature", "battery_pct", "is_outlier")


def distinct_readings(history: DataFrame, cols: Sequence[str] = READING_COLS, bucket: Column | None = None) -> DataFrame:
    """One row per ``(container_id, measured_at)``: the stored row with the lowest key.

    Appended readings have no key yet; they count if no stored row has that time. ``bucket``, which must
    depend on ``measured_at`` only, is added as a column, and the rows of a container's bucket then lie in
    one partition. So numbering them by bucket doesn't move them again.
    """
    keys = ["container_id", "measured_at"]
    if bucket is not None:
        history = history.withColumn(BUCKET, bucket).repartition("container_id", BUCKET)
        keys.append(BUCKET)
    # One aggregate per column: unlike a struct's, their buffers are of fixed size, so nothing is sorted.
    order = F.coalesce("key_history", F.lit(2**63 - 1))
    return history.groupBy(*keys).agg(
        F.min("key_history").alias("key_history"), *[F.min_by(c, order).alias(c) for c in cols if c != "key_history"])


def known_containers(readings: DataFrame, containers: DataFrame, active_only: bool) -> DataFrame:
    """Readings whose container exists in ``containers`` (and is active, if asked)."""
    keys = containers.select(F.col("key_container").alias("container_id"), "is_active")
    if active_only:
        keys = keys.where(F.col("is_active"))
    return readings.join(keys.select("container_id"), "container_id", "left_semi")


def clean_readings(
    history: DataFrame,
    containers: DataFrame,
    active_only: bool,
    cols: Sequence[str] = ("key_history", "fill_rate"),
    bucket: Column | None = None,
) -> DataFrame:
    """Non-outlier readings of known (or active) containers, one per container and time."""
    clean = history.where(~F.col("is_outlier"))
    return known_containers(distinct_readings(clean, cols, bucket), containers, active_only)


def base_readings(history: DataFrame, containers: DataFrame, bucket: Column | None = None) -> DataFrame:
    """The forecasting base: clean readings of active containers (lowest key kept)."""
    return clean_readings(history, containers, active_only=True, bucket=bucket)
