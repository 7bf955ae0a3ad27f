"""Data-quality audit jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import forecast as fc
from ..operators import quality as q
from ..operators import timeseries as ts_ops
from .common import AS_OF, tables
from .features import build_training_set


def history_quality(spark: SparkSession, root: str) -> DataFrame:
    """Audit the reading history."""
    t = tables(spark, root)
    return q.history_quality(t.fill_history, t.containers)


def integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit cross-table integrity."""
    t = tables(spark, root)
    return q.integrity_audit(t.fill_history, t.containers, t.zones)


def rollup_quality(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Audit the hourly and daily rollups."""
    t = tables(spark, root)
    return q.rollup_quality(
        ts_ops.hourly_stats(t.fill_history, t.containers),
        ts_ops.daily_stats(t.fill_history, t.containers, t.collections),
        as_of,
    )


def feature_quality(spark: SparkSession, root: str) -> DataFrame:
    """Audit the feature table."""
    t = tables(spark, root)
    return q.feature_quality(build_training_set(spark, t), fc.FEATURES)
