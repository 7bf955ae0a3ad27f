"""Rollups and time series of clean readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.exprs import PCT, hour_of, mean_half_up, ts, ts_between_dates
from .readings import distinct_readings, known_containers


def _hour_partials(history: DataFrame, containers: DataFrame) -> DataFrame:
    """Per container and hour: exact sum, count, min, max and overflow count of clean readings.

    Sums of decimals are exact, so daily figures are re-aggregated from these partials
    instead of from the readings.
    """
    readings = distinct_readings(history.where(~F.col("is_outlier")), ("key_history", "fill_rate"))
    dims = containers.select(
        F.col("key_container").alias("container_id"), "zone_id", "fill_threshold_pct"
    )
    joined = readings.join(dims, "container_id")
    return joined.groupBy("container_id", hour_of(F.col("measured_at")).alias("hour_bucket")).agg(
        F.first("zone_id").alias("zone_id"),
        F.sum("fill_rate").alias("_sum"),
        F.count("fill_rate").alias("_n"),
        F.min("fill_rate").alias("min_fill_rate"),
        F.max("fill_rate").alias("max_fill_rate"),
        F.count_if(F.col("fill_rate") > F.col("fill_threshold_pct")).alias("_over"),
    )


def hourly_stats(history: DataFrame, containers: DataFrame) -> DataFrame:
    """Per ``container_id, hour_bucket``: rounded mean, min, max and count of clean readings.

    Inactive containers are included; the zone is the container's stored zone.
    """
    p = _hour_partials(history, containers)
    return p.select(
        "container_id",
        "hour_bucket",
        "zone_id",
        mean_half_up(F.col("_sum"), F.col("_n")).alias("avg_fill_rate"),
        "min_fill_rate",
        "max_fill_rate",
        F.col("_n").cast("int").alias("measurement_count"),
    )


def collections_per_day(collections: DataFrame) -> DataFrame:
    return collections.groupBy("container_id", F.to_date("collected_at").alias("day_bucket")).agg(
        F.count(F.lit(1)).cast("int").alias("collection_count")
    )


def daily_stats(history: DataFrame, containers: DataFrame, collections: DataFrame, with_hours: bool = False) -> DataFrame:
    """Per ``container_id, day_bucket``: the hourly figures by day, plus overflow and collection counts.

    Collections are pre-aggregated per container and day before the join, so a day is
    never multiplied by its collections. A day with collections but no reading has no row.
    """
    p = _hour_partials(history, containers)
    day = p.groupBy("container_id", F.to_date("hour_bucket").alias("day_bucket")).agg(
        F.first("zone_id").alias("zone_id"),
        F.sum("_sum").alias("_sum"),
        F.sum("_n").alias("_n"),
        F.min("min_fill_rate").alias("min_fill_rate"),
        F.max("max_fill_rate").alias("max_fill_rate"),
        F.sum("_over").alias("_over"),
        F.count(F.lit(1)).alias("_hours"),
    )
    out = day.join(collections_per_day(collections), ["container_id", "day_bucket"], "left").select(
        "container_id",
        "day_bucket",
        "zone_id",
        mean_half_up(F.col("_sum"), F.col("_n")).alias("avg_fill_rate"),
        "min_fill_rate",
        "max_fill_rate",
        F.col("_n").cast("int").alias("measurement_count"),
        F.col("_over").cast("int").alias("overflow_count"),
        F.coalesce(F.col("collection_count"), F.lit(0)).cast("int").alias("collection_count"),
        F.col("_hours").cast("int").alias("hour_buckets"),
    )
    return out if with_hours else out.drop("hour_buckets")


def measurement_history(
    history: DataFrame,
    containers: DataFrame,
    start: str | dt.datetime,
    end: str | dt.datetime,
    cap: int = 5000,
) -> DataFrame:
    """Raw readings (outliers included) of active containers in ``[start, end]``, first ``cap`` each.

    Positions come from the skew-safe row sequence (per container and hour), so a container
    holding most of the readings is not ranked in a single task.
    """
    from ..functions.sequence import IDX, with_row_index

    rows = history.where(F.col("measured_at").between(ts(start), ts(end)))
    rows = known_containers(distinct_readings(rows), containers, active_only=True)
    ranked = with_row_index(rows, "container_id", ["measured_at", "key_history"], F.date_trunc("hour", "measured_at"))
    return ranked.where(F.col(IDX) < cap).select(
        "key_history", "container_id", "measured_at", "fill_rate", "temperature", "battery_pct", "is_outlier"
    )


def history_series_hourly(history: DataFrame, containers: DataFrame, start: str, end: str) -> DataFrame:
    """Hourly series of active containers for hour buckets in ``[start, end]`` (series shape)."""
    active = containers.where(F.col("is_active"))
    rows = history.where(
        (F.col("measured_at") >= ts(start)) & (F.col("measured_at") < ts(end) + F.expr("INTERVAL 1 HOUR"))
    )
    h = hourly_stats(rows, active)
    return h.select(
        "container_id",
        F.col("hour_bucket").alias("bucket"),
        "avg_fill_rate",
        "min_fill_rate",
        "max_fill_rate",
        "measurement_count",
    )


def history_series(
    history: DataFrame,
    containers: DataFrame,
    start: str,
    end: str,
    granularity: str = "raw",
    collections: DataFrame | None = None,
    cap: int = 10_000,
) -> DataFrame:
    """One series shape (``container_id, bucket, avg/min/max fill, measurement_count``) for
    active containers, from raw readings, hourly or daily rollups.

    ``raw`` keeps outliers and the earliest ``cap`` readings per container with a count of
    1 each; ``hourly`` and ``daily`` use clean readings. Daily compares dates, so ``end``
    includes its whole day.
    """
    active = containers.where(F.col("is_active"))
    if granularity == "raw":
        rows = measurement_history(history, containers, start, end, cap)
        return rows.select(
            "container_id", F.col("measured_at").alias("bucket"), F.col("fill_rate").alias("avg_fill_rate"),
            F.col("fill_rate").alias("min_fill_rate"), F.col("fill_rate").alias("max_fill_rate"),
            F.lit(1).alias("measurement_count"),
        )
    if granularity == "hourly":
        return history_series_hourly(history, containers, start, end)
    if granularity == "daily":
        # Dates are turned into bounds of the time itself, which the scan can use.
        rows = history.where(ts_between_dates(F.col("measured_at"), str(start)[:10], str(end)[:10]))
        coll = collections if collections is not None else history.sparkSession.createDataFrame(
            [], "container_id long, collected_at timestamp_ntz"
        )
        d = daily_stats(rows, active, coll)
        return d.select(
            "container_id", F.col("day_bucket").cast("timestamp_ntz").alias("bucket"), "avg_fill_rate", "min_fill_rate",
            "max_fill_rate", "measurement_count",
        )
    raise ValueError(f"unknown granularity {granularity!r}")


def usage_heatmap(history: DataFrame, start: str, end: str) -> DataFrame:
    """Clean readings by weekday (Monday = 1) and hour, in ``[start, end]`` inclusive."""
    rows = history.where(~F.col("is_outlier") & F.col("measured_at").between(ts(start), ts(end)))
    rows = rows.select("container_id", "measured_at").distinct()
    return rows.groupBy(
        (F.weekday("measured_at") + 1).cast("int").alias("day_of_week"),
        F.hour("measured_at").cast("int").alias("hour_of_day"),
    ).agg(F.count(F.lit(1)).alias("count"))


def container_day_means(daily: DataFrame, start: str, end: str) -> DataFrame:
    from ..functions.exprs import date

    return daily.where(F.col("day_bucket").between(date(start), date(end)))


def fill_distribution(daily: DataFrame, start: str, end: str) -> DataFrame:
    """Histogram of container-day means in bins of 10; 100 falls in the 90 bin."""
    d = container_day_means(daily, start, end)
    b = F.least(F.floor(F.col("avg_fill_rate") / 10) * 10, F.lit(90)).cast("int")
    return d.groupBy(b.alias("bucket_min")).agg(F.count(F.lit(1)).alias("count")).select(
        "bucket_min", (F.col("bucket_min") + 10).cast("int").alias("bucket_max"), "count"
    )


def fill_evolution(daily: DataFrame, start: str, end: str, window_rows: int = 7) -> DataFrame:
    """Daily fleet mean of container-day means, with a trailing mean over the last 7 rows.

    The trailing window runs over one row per date (already aggregated), so its single
    partition holds only as many rows as there are days.
    """
    d = container_day_means(daily, start, end)
    per_day = d.groupBy(F.col("day_bucket").alias("date")).agg(
        mean_half_up(F.sum("avg_fill_rate"), F.count("avg_fill_rate")).alias("avg")
    )
    w = Window.orderBy("date").rowsBetween(-(window_rows - 1), 0)
    return per_day.select(
        "date",
        F.col("avg").cast("double").alias("avg_fill_rate"),
        mean_half_up(F.sum("avg").over(w), F.count("avg").over(w)).cast("double").alias("moving_avg_7d"),
    )
