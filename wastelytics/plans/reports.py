"""Dashboard and report jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.exprs import ts_between_dates
from ..operators import analytics as ops
from ..operators import ingest
from ..operators import routes as route_ops
from ..operators import timeseries as ts_ops
from .common import MONTH_END, MONTH_START, output_dir, tables


def _daily_in(t, start, end):
    rows = t.fill_history.where(ts_between_dates(F.col("measured_at"), start, end))
    return ts_ops.daily_stats(rows, t.containers, t.collections)


def dashboard_kpis(spark: SparkSession, root: str, start="2026-04-16", end="2026-04-30", zone_id=None) -> DataFrame:
    """Six indicators for a period against the equally long previous period."""
    t = tables(spark, root, zone_id)
    ps, _ = ops.previous_period(start, end)
    return ops.dashboard_kpis(
        t.collections, t.containers, t.fill_history, _daily_in(t, ps, end), t.routes, start, end, tables(spark, root).containers
    )


def volume_evolution(spark: SparkSession, root: str, start=MONTH_START, end="2026-05-01", zone_id=None) -> DataFrame:
    """Litres collected per day, one column per waste type."""
    t = tables(spark, root, zone_id)
    # The type lookup is a fixed table; its names become the pivot columns.
    names = [r["name"] for r in t.container_types.orderBy("key_type").select("name").collect()]
    return ops.volume_evolution(t.collections, t.containers, t.container_types, names, start, end)


def type_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Share of active containers per waste type."""
    t = tables(spark, root)
    return ops.type_distribution(t.containers, t.container_types)


def zone_collections(spark: SparkSession, root: str, start=MONTH_START, end="2026-05-01", zone_id=None) -> DataFrame:
    """Collections and litres per zone, ranked by volume."""
    t = tables(spark, root, zone_id)
    return ops.zone_collections(t.zones, t.containers, t.collections, start, end)


def incident_timeline(spark: SparkSession, root: str, day="2026-04-30", zone_id=None, kind: str | None = None) -> DataFrame:
    """Citizen reports and threshold alerts of one day, newest first.

    ``kind`` keeps one of them: ``signalement`` or ``threshold_breach``.
    """
    t = tables(spark, root, zone_id)
    hist = t.fill_history.where(ts_between_dates(F.col("measured_at"), day, day))
    alerts = ingest.threshold_alerts(hist, t.containers)
    found = ops.incident_timeline(t.signalements, alerts, day, day)
    return found if kind is None else found.where(F.col("type") == kind)


def report_summary(spark: SparkSession, root: str, start=MONTH_START, end=MONTH_END, fmt="csv", zone_id=None) -> DataFrame:
    """Monthly report figures, of one zone if given, also written as a CSV (or Parquet) file under the shared folder."""
    t = tables(spark, root, zone_id)
    hist = t.fill_history.where(ts_between_dates(F.col("measured_at"), start, end))
    out = ops.report_summary(t.containers, t.collections, hist, _daily_in(t, start, end), start, end, tables(spark, root).containers)
    path = output_dir(spark, "report_summary")
    writer = out.coalesce(1).write.mode("overwrite")
    (writer.option("header", True).csv(path) if fmt == "csv" else writer.parquet(path))
    return spark.read.schema(out.schema).option("header", True).csv(path) if fmt == "csv" else spark.read.parquet(path)


def report_top_zones(spark: SparkSession, root: str, start=MONTH_START, end=MONTH_END) -> DataFrame:
    """The ten zone names with the most litres collected."""
    t = tables(spark, root)
    return ops.report_top_zones(t.zones, t.containers, t.collections, start, end)


def route_page(spark: SparkSession, root: str, status="terminee", date_from=MONTH_START, date_to="2026-05-01", page=1, per_page=20) -> DataFrame:
    """One page of the route list, newest scheduled first."""
    return route_ops.route_page(tables(spark, root).routes, status=status, date_from=date_from, date_to=date_to, page=page, per_page=per_page)


def route_detail(spark: SparkSession, root: str) -> DataFrame:
    """Every route with its GeoJSON path and ordered steps."""
    t = tables(spark, root)
    return route_ops.route_detail(t.routes, t.route_steps)


def route_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Field-sheet rows for every route step, also written as CSV files, one folder per route."""
    t = tables(spark, root)
    out = route_ops.route_sheets(t.routes, t.route_steps)
    path = output_dir(spark, "route_sheets")
    out.repartition("key_route").write.mode("overwrite").partitionBy("key_route").option("header", True).csv(path)
    return out


def route_stats(spark: SparkSession, root: str, start=MONTH_START, end="2026-05-01") -> DataFrame:
    """Global route figures over a period."""
    t = tables(spark, root)
    return route_ops.route_stats(t.routes, t.collections, t.containers, start, end)


def route_performance(spark: SparkSession, root: str, start=MONTH_START, end="2026-05-01", zone_id=None) -> DataFrame:
    """Per route: distance, litres and steps. A zone's routes count whole, also outside of it."""
    t = tables(spark, root)
    return route_ops.route_performance(t.in_zone(zone_id).routes, t.collections, t.route_steps, start, end)


def costs_roi(spark: SparkSession, root: str, start="2026-03-01", end="2026-05-01", zone_id=None) -> DataFrame:
    """Monthly cost, savings and CO2 of finished routes."""
    return route_ops.costs_roi(tables(spark, root, zone_id).routes, start, end)
