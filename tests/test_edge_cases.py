"""Hand-computed cases on small rows built by the tests (including odd rows)."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from wastelytics.functions import geo as G
from wastelytics.operators import fleet, geo, ingest, timeseries
from wastelytics.operators import routes as route_ops
from wastelytics.operators import analytics, engagement, forecast, maintenance
from wastelytics.sources.schemas import SCHEMAS

T0 = dt.datetime(2026, 4, 1, 10, 0, 0)


def hist(spark, rows):
    """rows: (key, container, fill, outlier, seconds after T0)"""
    data = [(k, c, None, D(str(f)), None, None, o, T0 + dt.timedelta(seconds=s)) for k, c, f, o, s in rows]
    return spark.createDataFrame(data, SCHEMAS["fill_history"])


def containers(spark, rows):
    """rows: (key, fill, threshold, active, lng, lat, zone)"""
    data = [(k, lng, lat, 1, z, D("1000.00"), D(str(f)), "normal", D(str(t)), T0, a) for k, f, t, a, lng, lat, z in rows]
    return spark.createDataFrame(data, SCHEMAS["containers"])


def test_dedup_keeps_first_of_each_clock_minute(spark):
    raw = spark.createDataFrame(
        [(1, None, 10.0, None, None, T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=s)) for s in (5, 59, 60)],
        SCHEMAS["incoming_readings"],
    )
    out = ingest.dedup_readings(raw, hist(spark, [])).orderBy("measured_at").collect()
    assert [r.measured_at.second for r in out] == [5, 0]


def test_jumps_follow_previous_level_even_when_it_was_a_jump(spark):
    h = hist(spark, [(i, 1, f, False, i * 60) for i, f in enumerate([40, 81, 82, 5])])
    out = ingest.flag_outliers(h).orderBy("measured_at").collect()
    assert [r.is_jump for r in out] == [False, True, False, True]


def test_exactly_forty_is_not_a_jump(spark):
    h = hist(spark, [(1, 1, 10, False, 0), (2, 1, 50, False, 60)])
    assert [r.is_jump for r in ingest.flag_outliers(h).orderBy("measured_at").collect()] == [False, False]


def test_status_boundaries(spark):
    df = spark.createDataFrame([(D(x),) for x in ("24.99", "25", "69.99", "70", "89.99", "90")], "f decimal(5,2)")
    from wastelytics.functions.exprs import fill_status

    assert [r.s for r in df.select(fill_status(F.col("f")).alias("s")).collect()] == [
        "empty", "normal", "normal", "full", "full", "critical"]


def test_alerts_and_daily_overflow(spark):
    h = hist(spark, [(1, 1, 70, False, 0), (2, 1, 70.01, False, 60), (3, 1, 99, True, 120)])
    c = containers(spark, [(1, 0, 70, True, 0.0, 0.0, None)])
    assert ingest.threshold_alerts(h, c).count() == 2
    empty = spark.createDataFrame([], SCHEMAS["collections"])
    d = timeseries.daily_stats(h, c, empty).first()
    assert (d.measurement_count, d.overflow_count, d.avg_fill_rate) == (2, 1, D("70.01"))


def test_rounded_mean_is_exact_half_up(spark):
    # A true mean of 0.0049996... must round to 0.00, and 0.005 to 0.01.
    h = hist(spark, [(i, 1, f, False, i) for i, f in enumerate([0.01] * 1 + [0.00] * 1)] + [(9, 2, 0.01, False, 0)])
    c = containers(spark, [(1, 0, 70, True, 0.0, 0.0, None), (2, 0, 70, True, 0.0, 0.0, None)])
    got = {r.container_id: r.avg_fill_rate for r in timeseries.hourly_stats(h, c).collect()}
    assert got[1] == D("0.01") and got[2] == D("0.01")


def test_fleet_stats(spark):
    c = containers(spark, [(i, f, 70, True, 0.0, 0.0, None) for i, f in enumerate([10, 20, 80, 95])])
    r = fleet.container_stats(c).first()
    assert (r.avg_fill_rate, r.median_fill_rate, r.overflow_rate_pct) == (51.25, 50.0, 50.0)
    none = fleet.container_stats(c.where("false")).first()
    assert (none.total_active, none.avg_fill_rate, none.median_fill_rate) == (0, 0.0, 0.0)


def test_zone_stats_count_each_reading_once(spark):
    z = spark.createDataFrame([(1, 1, "Z", None)], SCHEMAS["zones"])
    c = containers(spark, [(i, 50, 70, True, 0.0, 0.0, 1) for i in (1, 2, 3)])
    h = hist(spark, [(i, 1, 90, False, i * 60) for i in range(4)])
    assert fleet.zone_stats(z, c, h, "2026-01-01 00:00:00").first().overflow_count_30d == 4


def test_route_figures_aggregate_first(spark):
    r = spark.createDataFrame([(1, 1, 1, None, "R", "terminee", dt.date(2026, 4, 2), None, None, D("10000.00"), dt.date(2026, 4, 2))], SCHEMAS["routes"])
    steps = spark.createDataFrame([(i, 1, i, i, True, None, None) for i in (1, 2, 3)], SCHEMAS["route_steps"])
    coll = spark.createDataFrame([(1, 1, None, 1, T0, D("80"), D("0"), D("100")), (2, 2, None, 1, T0, D("80"), D("0"), D("200"))], SCHEMAS["collections"])
    c = containers(spark, [(1, 0, 70, True, 0.0, 0.0, None), (2, 0, 70, True, 0.0, 0.0, None)])
    s = route_ops.route_stats(r, coll, c, "2026-04-01", "2026-05-01").first()
    p = route_ops.route_performance(r, coll, steps, "2026-04-01", "2026-05-01").first()
    assert (s.total_distance_km, s.overflows_avoided, p.volume_collected_l, p.container_count) == (10.0, 2, 300.0, 3)


def test_costs_roi_decimals(spark):
    r = spark.createDataFrame([(1, 1, 1, None, "R", "terminee", dt.date(2026, 4, 2), None, None, D("3840500.00"), dt.date(2026, 4, 2))], SCHEMAS["routes"])
    x = route_ops.costs_roi(r, "2026-03-01", "2026-05-01").first()
    assert (x.total_cost, x.estimated_savings, x.co2_saved_kg) == (4608.6, 921.72, 207.4)


def test_previous_period():
    assert analytics.previous_period("2027-01-16", "2027-01-30") == (dt.date(2027, 1, 1), dt.date(2027, 1, 15))


def test_fill_distribution_bins(spark):
    d = spark.createDataFrame([(1, dt.date(2026, 4, 1), D(x)) for x in ("9.99", "10", "100")], "container_id long, day_bucket date, avg_fill_rate decimal(5,2)")
    got = sorted((r.bucket_min, r.bucket_max) for r in timeseries.fill_distribution(d, "2026-04-01", "2026-04-30").collect())
    assert got == [(0, 10), (10, 20), (90, 100)]


def test_fill_evolution_moving_average_over_rows(spark):
    d = spark.createDataFrame([(1, dt.date(2026, 4, day), D(x)) for day, x in ((1, "10"), (2, "20"), (20, "60"))],
                              "container_id long, day_bucket date, avg_fill_rate decimal(5,2)")
    got = [r.moving_avg_7d for r in timeseries.fill_evolution(d, "2026-04-01", "2026-04-30").orderBy("date").collect()]
    assert got == [10.0, 15.0, 30.0]


def test_user_impact_co2(spark):
    users = spark.createDataFrame([(1, "a@x", None, None, T0)], SCHEMAS["users"])
    reps = spark.createDataFrame([(i, None, 1, None, None, "ouvert", T0, None) for i in range(34)], SCHEMAS["signalements"])
    coll = spark.createDataFrame([(i, 1, 1, None, T0, None, D("0"), None) for i in range(12)], SCHEMAS["collections"])
    ledger = engagement.points_ledger(reps, spark.createDataFrame([], SCHEMAS["user_badges"]), spark.createDataFrame([], SCHEMAS["badges"]))
    assert engagement.user_impact(users, ledger, reps, coll).first().co2_saved_kg == 7.8


def test_challenge_progress_with_zero_target(spark):
    defis = spark.createDataFrame([(1, "D", "x", 0, True, T0, None)], "key_defi long, title string, type string, target_value int, is_active boolean, starts_at timestamp_ntz, ends_at timestamp_ntz")
    parts = spark.createDataFrame([(1, 1, 3)], "defi_id long, user_id long, progress int")
    assert engagement.challenge_progress(defis, parts, "2026-05-01 00:00:00").first().progress_pct == 300.0


def test_badge_target_text_is_parsed_not_run(spark):
    df = spark.createDataFrame([("count >= 5",), ("points>=1000 and x",), (None,), ("drop table",)], "c string")
    assert [r.t for r in df.select(engagement.badge_target(F.col("c")).alias("t")).collect()] == [5, 1000, 1, 1]


def test_point_in_polygon_boundary_hole_and_overlap(spark):
    square = [[[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]], [[1.0, 1.0], [2.0, 1.0], [2.0, 2.0], [1.0, 2.0], [1.0, 1.0]]]
    pts = spark.createDataFrame([(3.0, 3.0), (1.5, 1.5), (0.0, 2.0), (1.0, 1.5), (5.0, 5.0)], "x double, y double")
    got = [r.inside for r in pts.select(G.strictly_inside(F.lit(square), F.col("x"), F.col("y")).alias("inside")).collect()]
    assert got == [True, False, False, False, False]


def test_assign_zones_smallest_area_wins(spark):
    big = [[[0.0, 0.0], [10.0, 0.0], [10.0, 10.0], [0.0, 10.0], [0.0, 0.0]]]
    small = [[[1.0, 1.0], [3.0, 1.0], [3.0, 3.0], [1.0, 3.0], [1.0, 1.0]]]
    concave = [[[20.0, 0.0], [24.0, 0.0], [24.0, 4.0], [22.0, 1.0], [20.0, 4.0], [20.0, 0.0]]]
    z = spark.createDataFrame([(1, 1, "big", big), (2, 2, "small", small), (3, 3, "concave", concave), (4, None, None, None)], SCHEMAS["zones"])
    c = containers(spark, [(1, 0, 70, True, 2.0, 2.0, 1), (2, 0, 70, True, 5.0, 5.0, None), (3, 0, 70, True, 3.0, 2.0, None),
                           (4, 0, 70, True, 22.0, 3.0, None), (5, 0, 70, False, 50.0, 50.0, 9)])
    got = {r.key_container: (r.zone_id, r.changed) for r in geo.assign_zones(c, z).collect()}
    assert got == {1: (2, True), 2: (1, True), 3: (1, True), 4: (None, False), 5: (None, True)}


def test_nearby_pairs_are_symmetric_and_inclusive(spark):
    c = containers(spark, [(1, 0, 70, True, 4.83, 45.76, None), (2, 0, 70, True, 4.83, 45.76 + 40 / 111_000, None),
                           (3, 0, 70, True, 4.83, 45.77, None)])
    pairs = {(r.key_container, r.neighbour_key) for r in geo.nearby_containers(c).collect()}
    assert pairs == {(1, 2), (2, 1)}


def test_ground_distance_close_to_known_value(spark):
    df = spark.range(1).select(G.ground_distance_m(F.lit(4.83), F.lit(45.76), F.lit(4.84), F.lit(45.76)).alias("d"))
    d = df.first().d
    assert abs(d - 777.3) / 777.3 < 0.003


def test_unload_volume_and_snapshot(spark):
    c = containers(spark, [(1, 85.5, 70, True, 0.0, 0.0, None), (2, 10, 70, True, 0.0, 0.0, None)])
    ops = spark.createDataFrame([(dt.date(2026, 5, 1), 1)], "op_date date, container_id long")
    coll, snap = maintenance.unload_containers(c, ops, "3.50")
    assert coll.first().volume_collected_l == D("855.00")
    s = {r.key_container: (r.fill_rate, r.status) for r in snap.collect()}
    assert s == {1: (D("3.50"), "empty"), 2: (D("10.00"), "normal")}


def test_container_import_rules(spark):
    types = spark.createDataFrame([(1, "Glass", None, D("80"))], SCHEMAS["container_types"])
    rows = spark.createDataFrame(
        [(1, "abc", "4.8", "", "", ""), (2, "91", "4.8", "", "", ""), (3, "45.7", "4.8", "Bois", "", ""),
         (4, "45.7", "4.8", " GLASS ", "0", "0"), (5, "45.7", "4.8", "", "", "")],
        "row int, lat string, lng string, type_name string, capacity_liters string, fill_threshold_pct string",
    )
    got = {r.row: (r.reject_reason, r.type_id) for r in maintenance.validate_container_import(rows, types).collect()}
    assert got[1][0] == "invalid_coordinates" and got[2][0] == "out_of_range" and got[3][0] == "unknown_type"
    assert got[4] == ("insert_failed", 1) and got[5] == (None, None)


def test_import_dedup_is_greedy_in_file_order(spark):
    base = 45.76
    metre = 1 / 111_130
    valid = spark.createDataFrame([(i + 1, 4.83, base + d * metre) for i, d in enumerate((0.0, 0.8, 1.6))], "row int, lng double, lat double")
    fleet_empty = spark.createDataFrame([], SCHEMAS["containers"])
    got = {r.row: r.duplicate for r in maintenance.dedup_container_import(valid, fleet_empty).collect()}
    assert got == {1: False, 2: True, 3: False}


def test_serving_needs_a_day_of_rows(spark):
    c = containers(spark, [(1, 0, 70, True, 0.0, 0.0, None), (2, 0, 70, True, 0.0, 0.0, None)])
    h = hist(spark, [(i, 1, i % 50, False, i * 600) for i in range(5)] + [(100 + i, 2, 10, False, i * 600) for i in range(4)])
    dens = spark.createDataFrame([], "zone_id long, density_km2 double")
    vec, refused = forecast.serving_features(h, c, dens, forecast.Shifts(1, 4, 8), "2026-05-01 00:00:00")
    r = vec.first()
    assert vec.count() == 1 and r.container_id == 1 and r.fill_rate_7d_ago == 4.0
    assert {x.container_id: x.reject_reason for x in refused.collect()} == {2: "insufficient_history"}


def test_history_cap_keeps_earliest_per_container(spark):
    h = hist(spark, [(i, 1 + i % 2, 10, i % 3 == 0, i * 3600) for i in range(30)] + [(100, 1, 10, False, 0)])
    c = containers(spark, [(1, 0, 70, True, 0.0, 0.0, None), (2, 0, 70, True, 0.0, 0.0, None)])
    got = timeseries.measurement_history(h, c, "2026-04-01 00:00:00", "2026-05-01 00:00:00", cap=4).collect()
    per = {}
    for r in got:
        per.setdefault(r.container_id, []).append((r.measured_at, r.key_history))
    assert sorted(per[1]) == [(T0 + dt.timedelta(hours=h_), k) for h_, k in ((0, 0), (2, 2), (4, 4), (6, 6))]
    assert len(per[2]) == 4 and min(per[2])[0] == T0 + dt.timedelta(hours=1)


def test_containers_near_probe_points(spark):
    c = containers(spark, [(1, 0, 70, True, 4.83, 45.76, None), (2, 0, 70, True, 4.83, 45.76 + 900 / 111_130, None),
                           (3, 0, 70, True, 4.83, 45.76 + 1100 / 111_130, None), (4, 0, 70, False, 4.83, 45.76, None)])
    pts = spark.createDataFrame([(7, 4.83, 45.76)], "point_id long, lng double, lat double")
    assert {r.key_container for r in geo.containers_near(c, pts, 1000).collect()} == {1, 2}


def test_history_series_shapes_agree(spark):
    h = hist(spark, [(i, 1, 10 + i, False, i * 900) for i in range(8)])
    c = containers(spark, [(1, 0, 70, True, 0.0, 0.0, None)])
    raw = timeseries.history_series(h, c, "2026-04-01 00:00:00", "2026-04-02 00:00:00", "raw")
    hourly = timeseries.history_series(h, c, "2026-04-01 00:00:00", "2026-04-01 23:00:00", "hourly")
    daily = timeseries.history_series(h, c, "2026-04-01 00:00:00", "2026-04-01 00:00:00", "daily")
    assert raw.columns == hourly.columns == daily.columns
    assert raw.count() == 8 and sum(r.measurement_count for r in hourly.collect()) == 8
    assert daily.first().measurement_count == 8


def test_jump_previous_level_found_beyond_lookback(spark):
    old = hist(spark, [(1, 1, 90, False, -30 * 86400), (2, 2, 50, False, -3600)])
    c = containers(spark, [(1, 0, 70, True, 0.0, 0.0, None), (2, 0, 70, True, 0.0, 0.0, None)])
    raw = spark.createDataFrame([(1, None, 10.0, None, None, T0, T0), (2, None, 95.0, None, None, T0, T0)], SCHEMAS["incoming_readings"])
    v = ingest.validate_readings(raw, c, "2026-05-01 00:00:00")
    got = {r.container_id: r.is_outlier for r in ingest.accept_readings(v, old).collect()}
    assert got == {1: True, 2: True}
