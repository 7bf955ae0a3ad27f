"""Jobs for districts: fill trends, peak hours, dashboards of all districts, and queued reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.exprs import mean_half_up, ts_between_dates
from ..operators import analytics, districts, routes, storage
from .common import output_dir, tables


def zone_fill_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean fill of each district by day, with the change against the week before."""
    t = tables(spark, root)
    return districts.zone_fill_trend(t.fill_history, t.containers, t.zones)


def peak_patterns(spark: SparkSession, root: str) -> DataFrame:
    """The weekdays and hours at which each district's containers fill fastest."""
    t = tables(spark, root)
    return districts.peak_patterns(t.fill_history, t.containers, t.collections, t.zones)


def collection_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Litres per kilometre and collected stops of each route."""
    t = tables(spark, root)
    return routes.collection_efficiency(t.routes, t.route_steps, t.collections)


def zone_dashboards(spark: SparkSession, root: str, start: str = "2026-04-16", end: str = "2026-04-30") -> DataFrame:
    """Six indicators of every district for a period, against the equally long one before.

    Writes the dashboard's charts in a fresh folder, each split by ``zone_id``: ``litres_by_type/``,
    ``collections/``, ``fill_distribution/``, ``fill_by_day/``, ``routes/``, ``costs/`` and ``reports/``.
    """
    t, path = tables(spark, root), output_dir(spark, "zone_dashboards")
    before = analytics.previous_period(start, end)
    within = lambda rows, at, first: rows.where(ts_between_dates(F.col(at), first, end))
    districts.container_days(within(t.fill_history, "measured_at", before[0]), t.containers).write.parquet(os.path.join(path, "container_days"))
    fills = spark.read.parquet(os.path.join(path, "container_days"))
    days = districts.zone_days(fills, t.containers, within(t.collections, "collected_at", before[0]))

    now = F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    boxes = t.containers.select(F.col("key_container").alias("container_id"), "zone_id", "type_id")
    types = t.lookup("container_types").select(F.col("key_type").alias("type_id"), F.col("name").alias("type"))
    emptied = within(t.collections, "collected_at", start).join(boxes, "container_id").join(types, "type_id", "left")
    litres = F.coalesce(F.sum("volume_collected_l"), F.lit(0)).alias("volume_l")
    week = Window.partitionBy("zone_id").orderBy("day").rowsBetween(-6, 0)
    by_day = days.where(now & (F.col("fill_days") > 0)).select("zone_id", "day", mean_half_up(F.col("fill_sum"), F.col("fill_days")).alias("avg_fill_rate"))
    owned = t.routes.select(F.col("key_route").alias("route_id"), "zone_id")
    charts = {
        "litres_by_type": emptied.groupBy("zone_id", F.to_date("collected_at").alias("day"), F.coalesce("type", F.lit("Unknown")).alias("type")).agg(litres),
        "collections": emptied.groupBy("zone_id").agg(F.count("*").alias("collection_count"), litres),
        "fill_distribution": fills.where(now).groupBy("zone_id", F.least(F.floor(F.col("avg_fill_rate") / 10) * 10, F.lit(90)).alias("bucket_min")).count(),
        "fill_by_day": by_day.withColumn("moving_avg_7d", mean_half_up(F.sum("avg_fill_rate").over(week), F.count("avg_fill_rate").over(week))),
        "routes": routes.route_performance(t.routes, t.collections, t.route_steps, start, end).join(owned, "route_id"),
        "costs": routes.costs_roi(t.routes, start, end, by=["zone_id"]),
        "reports": within(t.signalements, "created_at", start),
    }
    for name, rows in charts.items():
        rows.where("zone_id is not null").repartition("zone_id").write.partitionBy("zone_id").parquet(os.path.join(path, name))
    return districts.zone_dashboards(t.zones, t.containers, t.routes, days, (start, end), before)


def generate_reports(spark: SparkSession, root: str, requests: DataFrame, store: str) -> DataFrame:
    """Work off requested reports that ``store`` doesn't have yet; returns the figures of all that are ready.

    ``requests`` has a unique ``report_id``, ``zone_id`` (NULL: the whole fleet), ``period_start`` and
    ``period_end``. Each report is a JSON file of its own. ``store/requests`` then lists the request as
    ``ready`` with the file's folder, or as ``error`` if a date is missing. Files of a run
    that broke off before it listed them are never referred to, and the next run does those requests again.
    """
    t, listed = tables(spark, root), os.path.join(store, "requests")
    if storage.exists(spark, listed):
        requests = requests.join(spark.read.parquet(listed).select("report_id"), "report_id", "left_anti")
    run = os.path.join(store, os.path.basename(output_dir(spark, "reports")))
    requests.write.parquet(os.path.join(run, "taken"))
    requests = spark.read.parquet(os.path.join(run, "taken"))
    usable = requests.where("period_start is not null and period_end is not null")
    first, last = usable.where("period_start <= period_end").agg(F.min("period_start"), F.max("period_end")).first()
    first, last = (first, last) if first else ("1970-01-02", "1970-01-01")
    fills = districts.container_days(t.fill_history.where(ts_between_dates(F.col("measured_at"), first, last)), t.containers)
    emptied = t.collections.where(ts_between_dates(F.col("collected_at"), first, last))
    districts.zone_days(fills, t.containers, emptied).write.parquet(os.path.join(run, "days"))
    days = spark.read.parquet(os.path.join(run, "days"))

    active = t.containers.where("is_active").agg(F.count("*").alias("active_containers"))
    top = districts.top_zone_names(usable, days, t.zones).select(*[F.col(c).alias(f"_{c}") for c in districts.PERIOD], "top_zones")
    same = F.expr(" and ".join(f"{c} <=> _{c}" for c in districts.PERIOD))
    reports = districts.period_figures(usable, days).crossJoin(F.broadcast(active)).join(top, same, "left").select(
        "report_id", "zone_id", "period_start", "period_end", "active_containers", "collection_count", F.col("volume_l").cast("double").alias("volume_l"),
        F.col("avg_fill_rate").cast("double").alias("avg_fill_rate"), "overflow_count", "top_zones")
    reports.write.parquet(os.path.join(run, "figures"))
    reports = spark.read.parquet(os.path.join(run, "figures"))
    files = os.path.join(run, "files")
    reports.withColumn("report", F.col("report_id")).repartition("report").write.partitionBy("report").json(files)
    ready = F.col("period_start").isNotNull() & F.col("period_end").isNotNull()
    requests.select(
        "report_id", F.when(ready, "ready").otherwise("error").alias("status"),
        F.when(ready, F.concat(F.lit(f"{files}/report="), "report_id")).alias("path"), F.lit(os.path.join(run, "figures")).alias("figures"),
    ).write.mode("append").parquet(listed)
    done = [r["figures"] for r in spark.read.parquet(listed).select("figures").distinct().collect()]  # one folder a run
    return spark.read.schema(reports.schema).parquet(*(done or [os.path.join(run, "figures")])).drop("top_zones")
