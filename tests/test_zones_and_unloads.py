"""Emptied containers in the level history, one zone's dashboard, and merges with repeated keys."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from wastelytics.operators import ingest, maintenance
from wastelytics.plans import reports, series
from wastelytics.plans.common import tables

from .test_edge_cases import T0, containers, hist


def unloads(spark, rows):
    """rows: (container, seconds after T0, level left)"""
    data = [(c, T0 + dt.timedelta(seconds=s), D(str(f))) for c, s, f in rows]
    return spark.createDataFrame(data, "container_id long, collected_at timestamp_ntz, fill_rate_after decimal(5,2)")


def test_low_reading_after_an_emptying_is_no_jump(spark):
    h = hist(spark, [(1, 1, 35, False, 0), (2, 1, 75, False, 60), (3, 1, 5, False, 180), (4, 2, 85, False, 0), (5, 2, 5, False, 180)])
    emptied = unloads(spark, [(1, 120, 3.5)])
    rows = ingest.flag_outliers(h, unloads=emptied).orderBy("container_id", "measured_at").collect()
    assert [(r.container_id, r.previous_fill, r.is_jump) for r in rows] == [
        (1, D("0.00"), False), (1, D("35.00"), False), (1, D("3.50"), False), (2, D("0.00"), True), (2, D("85.00"), True)]


def test_state_follows_the_later_of_reading_and_emptying(spark):
    c = containers(spark, [(k, 50, 70, True, 0.0, 0.0, None) for k in (1, 2, 3)])
    h = hist(spark, [(1, 1, 85, False, 60), (2, 2, 85, False, 60), (3, 3, 85, False, 60)])
    emptied = unloads(spark, [(1, 120, 3.5), (2, 0, 3.5), (3, 60, 3.5)])
    got = {r.key_container: (r.fill_rate, r.status) for r in ingest.container_state(c, h, unloads=emptied).collect()}
    assert got == {1: (D("3.50"), "empty"), 2: (D("85.00"), "full"), 3: (D("3.50"), "empty")}


def test_dashboard_of_one_zone(spark, sf0001):
    t = tables(spark, sf0001)
    zone = t.containers.where("zone_id is not null and is_active").groupBy("zone_id").count().orderBy(F.desc("count"), "zone_id").first().zone_id
    own = t.containers.where(F.col("zone_id") == zone)
    keys = [r.key_container for r in own.collect()]
    april = t.collections.where(F.col("container_id").isin(keys) & F.col("collected_at").between("2026-04-16", "2026-04-30 23:59:59.999999"))
    kpis = {r.kpi: r.value for r in reports.dashboard_kpis(spark, sf0001, zone_id=zone).collect()}
    assert kpis["active_containers"] == t.containers.where("is_active").count()
    summary = reports.report_summary(spark, sf0001, zone_id=zone).first()
    assert summary.active_containers == kpis["active_containers"]
    assert summary.collection_count == t.collections.where(F.col("container_id").isin(keys) & F.col("collected_at").between("2026-04-01", "2026-04-30 23:59:59.999999")).count()
    assert kpis["collection_count"] == april.count()
    assert {r.zone_id for r in reports.zone_collections(spark, sf0001, zone_id=zone).collect()} <= {zone}
    days = t.fill_history.where(F.col("container_id").isin(keys) & ~F.col("is_outlier") & F.col("measured_at").between("2026-04-01", "2026-04-30 23:59:59.999999"))
    expected = days.select("container_id", F.to_date("measured_at")).distinct().count()
    assert sum(r["count"] for r in series.fill_distribution(spark, sf0001, zone_id=zone).collect()) == expected
    routes = {r.key_route for r in t.routes.where(F.col("zone_id") == zone).collect()}
    assert {r.route_id for r in reports.route_performance(spark, sf0001, zone_id=zone).collect()} <= routes


@pytest.mark.parametrize("kind", ["signalement", "threshold_breach"])
def test_timeline_of_one_kind(spark, sf0001, kind):
    both = reports.incident_timeline(spark, sf0001).where(F.col("type") == kind).count()
    rows = reports.incident_timeline(spark, sf0001, kind=kind).collect()
    assert len(rows) == both and {r.type for r in rows} <= {kind}


def test_merge_takes_the_same_row_of_a_repeated_key(spark):
    current = spark.createDataFrame([(1, "Glass", 10)], "id long, name string, points int")
    incoming = spark.createDataFrame([(2, "Paper", 7), (3, "Paper", 5), (9, "Glass", None)], "id long, name string, points int")
    got = {tuple(r) for r in maintenance.merge_dimension(current, incoming, ["name"], ["points"]).collect()}
    assert got == {(1, "Glass", 10), (2, "Paper", 7)}
    kept = {tuple(r) for r in maintenance.merge_dimension(current, incoming, ["name"]).collect()}
    assert kept == got


def test_user_versions_close_each_other(spark):
    rows = [(1, "a@x", "A", None, T0), (1, "b@x", "A", None, T0 + dt.timedelta(days=1)), (1, "c@x", "A", None, T0 + dt.timedelta(days=1))]
    changes = spark.createDataFrame(rows, "key_user long, email string, name string, first_name string, changed_at timestamp_ntz")
    got = {r.email: (r.valid_from, r.valid_to, r.is_current) for r in maintenance.user_history(changes).collect()}
    later = T0 + dt.timedelta(days=1)
    assert got == {"a@x": (T0, later, False), "b@x": (later, later, False), "c@x": (later, None, True)}
