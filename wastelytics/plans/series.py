"""Jobs over the reading history: rollups, series and histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import timeseries as ts_ops
from .common import MONTH_END, MONTH_START, tables


def hourly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rollup of clean readings per container, carrying the stored zone."""
    t = tables(spark, root)
    return ts_ops.hourly_stats(t.fill_history, t.containers)


def daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily rollup per container with overflow and collection counts."""
    t = tables(spark, root)
    return ts_ops.daily_stats(t.fill_history, t.containers, t.collections)


def measurement_history(spark: SparkSession, root: str, start="2026-04-24 00:00:00", end="2026-05-01 00:00:00", cap=5000) -> DataFrame:
    """Raw readings of active containers over the last seven days, the earliest ``cap`` each."""
    t = tables(spark, root)
    return ts_ops.measurement_history(t.fill_history, t.containers, start, end, cap)


def history_series_hourly(spark: SparkSession, root: str, start="2026-04-24 00:00:00", end="2026-04-30 23:00:00") -> DataFrame:
    """Hourly series of active containers over the last seven days."""
    t = tables(spark, root)
    return ts_ops.history_series_hourly(t.fill_history, t.containers, start, end)


def usage_heatmap(spark: SparkSession, root: str, start="2026-01-31 00:00:00", end="2026-05-01 00:00:00") -> DataFrame:
    """Clean readings per weekday and hour over the last 90 days."""
    t = tables(spark, root)
    return ts_ops.usage_heatmap(t.fill_history, start, end)


def _april_daily(t, start, end):
    from ..functions.exprs import ts_between_dates
    from pyspark.sql import functions as F

    rows = t.fill_history.where(ts_between_dates(F.col("measured_at"), start, end))
    return ts_ops.daily_stats(rows, t.containers, t.collections)


def fill_distribution(spark: SparkSession, root: str, start=MONTH_START, end=MONTH_END, zone_id=None) -> DataFrame:
    """Histogram of container-day mean fill in bins of ten."""
    t = tables(spark, root, zone_id)
    return ts_ops.fill_distribution(_april_daily(t, start, end), start, end)


def fill_evolution(spark: SparkSession, root: str, start=MONTH_START, end=MONTH_END, zone_id=None) -> DataFrame:
    """Daily fleet mean fill with its seven-row moving average."""
    t = tables(spark, root, zone_id)
    return ts_ops.fill_evolution(_april_daily(t, start, end), start, end)
