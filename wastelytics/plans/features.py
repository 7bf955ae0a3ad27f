"""Forecasting feature jobs and exploratory statistics."""

from __future__ import annotations

import os

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.exprs import ts_between_dates
from ..operators import explore
from ..operators import forecast as fc
from ..operators import geo, storage
from ..operators.readings import base_readings, known_containers
from .common import AS_OF, output_dir, tables


def _clean(t):
    """Base readings, persisted: the cadence and the features both read them."""
    if "_clean" not in t._cache:
        t._cache["_clean"] = base_readings(t.fill_history, t.containers).persist(StorageLevel.MEMORY_AND_DISK)
    return t._cache["_clean"]


def _base(t):
    if "_base" not in t._cache:
        t._cache["_base"] = fc.training_base(t.fill_history, t.containers)
    return t._cache["_base"]


def _seq(t):
    """The base numbered per container: cadence and features share the rows that numbering persists."""
    if "_seq" not in t._cache:
        t._cache["_seq"] = fc.sequenced_base(t.fill_history, t.containers)
    return t._cache["_seq"]


def _shifts(t) -> fc.Shifts:
    if "_shifts" not in t._cache:
        t._cache["_shifts"] = fc.shifts_of(fc.cadence_of_sequence(_seq(t)))
    return t._cache["_shifts"]


def _density(t):
    return geo.unrounded_density(t.lookup("zones"), t.containers)


def training_base(spark: SparkSession, root: str) -> DataFrame:
    """Clean readings of active containers with capacity, type and zone."""
    return _base(tables(spark, root))


def infer_cadence(spark: SparkSession, root: str) -> DataFrame:
    """Median reading gap and the row shifts for one hour, one day and one week."""
    t = tables(spark, root)
    return fc.cadence_of_sequence(_seq(t))


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar features of each base reading."""
    t = tables(spark, root)
    return fc.calendar_features(_clean(t)).select(
        "key_history", "hour", "day_of_week", "day_of_month", "is_weekend", "is_peak_hour"
    )


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Row-offset lags and change rate per base reading."""
    t = tables(spark, root)
    f = fc.row_features(_seq(t), _shifts(t), with_target=False)
    return f.select("key_history", "container_id", "fill_rate_1h_ago", "fill_rate_24h_ago", "fill_rate_7d_ago", "fill_rate_change_rate")


def rolling_features(spark: SparkSession, root: str) -> DataFrame:
    """Trailing mean fill over the previous day and week of rows, current row excluded."""
    t = tables(spark, root)
    f = fc.row_features(_seq(t), _shifts(t), with_target=False)
    return f.select("key_history", "container_id", "fill_rate_24h_avg", "fill_rate_7d_avg")


def build_training_set(spark: SparkSession, t) -> DataFrame:
    return fc.training_set(_base(t), _density(t), _shifts(t), seq=_seq(t))


def training_set(spark: SparkSession, root: str) -> DataFrame:
    """Build the feature table, store it as Parquet and return the stored rows.

    Fails when no row survives. The number of rows dropped for NULL fields is written
    next to the store (``dropped/``).
    """
    t = tables(spark, root)
    feats = build_training_set(spark, t)
    path = output_dir(spark, "training_set")
    store = os.path.join(path, "features")
    kept = storage.write_feature_store(feats, store)
    stored = spark.read.parquet(store)
    total = _seq(t).count()
    spark.createDataFrame([(total, kept, total - kept)], "base_rows long, feature_rows long, dropped_rows long").write.mode(
        "overwrite"
    ).json(os.path.join(path, "dropped"))
    return stored


def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    """Time split of the feature table: earliest 85 percent train."""
    t = tables(spark, root)
    return fc.temporal_split(build_training_set(spark, t).select("container_id", "measured_at")).select("container_id", "measured_at", "row_index", "split")


def serving_features(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """One feature vector per eligible active container; refused containers are written with
    their reason under the shared folder (``refused/``)."""
    t = tables(spark, root)
    vec, refused = fc.serving_features(t.fill_history, t.containers, _density(t), _shifts(t), as_of, _seq(t))
    refused.write.mode("overwrite").parquet(os.path.join(output_dir(spark, "serving_features"), "refused"))
    return vec


def feature_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation matrix of the 14 features and the target."""
    t = tables(spark, root)
    return fc.feature_correlation(build_training_set(spark, t))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the numeric reading columns over every stored row."""
    return explore.column_profile(tables(spark, root).fill_history)


def fill_quartiles_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot figures of clean fill per waste type."""
    t = tables(spark, root)
    base = _clean(t)
    dims = t.containers.select(F.col("key_container").alias("container_id"), "type_id")
    return explore.fill_quartiles_by_type(base.join(dims, "container_id"))


def busiest_series(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Full clean series of the busiest containers."""
    t = tables(spark, root)
    return explore.busiest_series(_clean(t), k)


def hourly_gaps(spark: SparkSession, root: str, start="2026-04-24 00:00:00", hours: int = 168) -> DataFrame:
    """Hourly mean fill on a dense grid over the last week, with gap flags."""
    t = tables(spark, root)
    return explore.hourly_gaps(_clean(t), start, hours)


def autocorrelation(spark: SparkSession, root: str, max_lag: int = 200) -> DataFrame:
    """Per-container autocorrelation of clean fill with a Bartlett band."""
    t = tables(spark, root)
    return explore.autocorrelation(_clean(t), max_lag)


def approx_fill_percentiles(spark: SparkSession, root: str, start="2026-04-01", end="2026-04-30") -> DataFrame:
    """Approximate April fill percentiles per stored zone."""
    t = tables(spark, root)
    rows = t.fill_history.where(~F.col("is_outlier") & ts_between_dates(F.col("measured_at"), start, end))
    dims = t.containers.select(F.col("key_container").alias("container_id"), "zone_id")
    return explore.approx_fill_percentiles(rows.join(dims, "container_id"))


def approx_daily_devices(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct devices reporting per day."""
    return explore.approx_daily_devices(tables(spark, root).fill_history)
