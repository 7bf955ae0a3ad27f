"""Queries without reference SQL, checked against plain Python over the same sample rows."""

import math
import os

import pyarrow.parquet as pq
import pytest

from wastelytics.plans import features, geo


def table(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def inside_ring(ring, x, y):
    hit = False
    for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
        if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
            hit = not hit
    return hit


def on_ring(ring, x, y):
    for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
        cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        if cross == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            return True
    return False


def strictly_inside(poly, x, y):
    if not inside_ring(poly[0], x, y) or on_ring(poly[0], x, y):
        return False
    return not any(inside_ring(h, x, y) or on_ring(h, x, y) for h in poly[1:])


@pytest.fixture(scope="module")
def expected_pairs(sf001):
    zones = [z for z in table(sf001, "zones") if z["polygon"]]
    cont = [c for c in table(sf001, "containers") if c["is_active"]]
    return {(z["key_zone"], c["key_container"]) for z in zones for c in cont if strictly_inside(z["polygon"], c["lng"], c["lat"])}


def test_containers_in_zones_equal_brute_force(spark, sf001, expected_pairs):
    got = {(r.key_zone, r.key_container) for r in geo.containers_in_zones(spark, sf001).collect()}
    assert got == expected_pairs


def test_zone_density_counts_equal_brute_force(spark, sf001, expected_pairs):
    counts = {}
    for z, _ in expected_pairs:
        counts[z] = counts.get(z, 0) + 1
    for r in geo.zone_density(spark, sf001).collect():
        assert r.container_count == counts.get(r.zone_id, 0)
        assert r.area_km2 > 0 or r.density_km2 == 0


def test_assign_zones_equal_brute_force(spark, sf001):
    zones = [z for z in table(sf001, "zones") if z["polygon"]]

    def area(poly):
        def ring(r):
            return abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(r[:-1], r[1:]))) / 2
        return ring(poly[0]) - sum(ring(h) for h in poly[1:])

    want = {}
    for c in table(sf001, "containers"):
        hits = [(area(z["polygon"]), z["key_zone"]) for z in zones if strictly_inside(z["polygon"], c["lng"], c["lat"])]
        want[c["key_container"]] = min(hits)[1] if hits else None
    got = {r.key_container: r.zone_id for r in geo.assign_zones(spark, sf001).collect()}
    assert got == want


def test_approx_percentiles_rank_within_one_percent(spark, sf001):
    cont = {c["key_container"]: c["zone_id"] for c in table(sf001, "containers")}
    groups = {}
    for h in table(sf001, "fill_history"):
        t = h["measured_at"]
        if not h["is_outlier"] and t.year == 2026 and t.month == 4 and h["container_id"] in cont:
            groups.setdefault(cont[h["container_id"]], []).append(float(h["fill_rate"]))
    for r in features.approx_fill_percentiles(spark, sf001).collect():
        vals = sorted(groups[r.zone_id])
        n = len(vals)
        assert r.n == n
        for p, q in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for v in vals if v < q)
            hi = sum(1 for v in vals if v <= q)
            target = p * n
            assert q in vals and (lo - 0.01 * n) <= target <= (hi + 0.01 * n)


def test_approx_daily_devices_within_five_percent(spark, sf001):
    exact, rows = {}, {}
    for h in table(sf001, "fill_history"):
        d = h["measured_at"].date()
        rows[d] = rows.get(d, 0) + 1
        if h["device_id"] is not None:
            exact.setdefault(d, set()).add(h["device_id"])
    for r in features.approx_daily_devices(spark, sf001).collect():
        assert r.readings == rows[r.day]
        assert math.isclose(r.devices, len(exact.get(r.day, ())), rel_tol=0.05)
