"""Jobs over the fleet snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import fleet as ops
from .common import tables


def container_detail(spark: SparkSession, root: str) -> DataFrame:
    """Every active container with its latest reading."""
    t = tables(spark, root)
    return ops.container_detail(t.containers, t.fill_history)


def critical_containers(spark: SparkSession, root: str) -> DataFrame:
    """Active containers above their own threshold, fullest first."""
    return ops.critical_containers(tables(spark, root).containers)


def container_stats(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of the active fleet."""
    return ops.container_stats(tables(spark, root).containers)


def container_page(spark: SparkSession, root: str, fill_rate_min=50, fill_rate_max=100, page=2, per_page=20, **filters) -> DataFrame:
    """One page of the filtered container list with the unpaged total."""
    return ops.container_page(
        tables(spark, root).containers, fill_rate_min=fill_rate_min, fill_rate_max=fill_rate_max, page=page,
        per_page=per_page, **filters,
    )


def zone_stats(spark: SparkSession, root: str, since="2026-04-01 00:00:00") -> DataFrame:
    """Per zone: active containers, mean stored fill and overflows since ``since``."""
    t = tables(spark, root)
    return ops.zone_stats(t.zones, t.containers, t.fill_history, since)
