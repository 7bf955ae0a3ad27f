"""The live feed: one result however the stream is cut, stopped or broken off."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from wastelytics.operators import storage
from wastelytics.plans import ingest_jobs
from wastelytics.plans.common import AS_OF
from wastelytics.sources.tables import Tables
from wastelytics.streaming import feed

from .oracle import duck

ACCOUNT = """
WITH valid AS (
  SELECT r.*, coalesce(measured_at, TIMESTAMP '2026-05-01') AS t, r.fill_rate IS NULL OR isnan(r.fill_rate) OR r.fill_rate NOT BETWEEN 0 AND 100
    OR (battery_pct IS NOT NULL AND (isnan(battery_pct) OR battery_pct NOT BETWEEN 0 AND 100)) OR NOT coalesce(is_active, false) AS bad
  FROM incoming_readings r LEFT JOIN containers ON key_container = container_id
), fresh AS (
  SELECT * FROM valid v WHERE NOT bad AND NOT EXISTS (
    SELECT 1 FROM fill_history h WHERE h.container_id = v.container_id AND date_trunc('minute', h.measured_at) = date_trunc('minute', t))
), kept AS (
  SELECT f.*, row_number() OVER (PARTITION BY container_id, date_trunc('minute', t) ORDER BY received_at, t, fill_rate, device_id IS NULL, temperature IS NULL,
    battery_pct IS NULL, device_id, temperature, battery_pct) AS n FROM fresh f
), days AS (
  SELECT received_at::DATE AS d, count(*) AS received, count(*) FILTER (bad) AS rejected FROM valid GROUP BY 1
), won AS (
  SELECT received_at::DATE AS d, count(*) AS appended, count(*) FILTER (floor(k.fill_rate::VARCHAR::DECIMAL(18, 9) * 100 + 0.5) / 100 > fill_threshold_pct) AS alerts
  FROM kept k JOIN containers ON key_container = container_id WHERE n = 1 GROUP BY 1
)
SELECT d, received, rejected, coalesce(appended, 0) AS appended, received - rejected - coalesce(appended, 0) AS repeated, coalesce(alerts, 0) AS alerts,
  (SELECT count(*) FROM fill_history) + sum(coalesce(appended, 0)) OVER (ORDER BY d) AS stored_readings
FROM days LEFT JOIN won USING (d) ORDER BY d
"""


def land(rows, folder, slices):
    """Write rows as files in ``folder``, cut by arrival time at the given shares of the period."""
    lo, hi = rows.agg(F.min("received_at"), F.max("received_at")).first()
    cuts = [lo + (hi - lo) * share for share in slices] + [hi + dt.timedelta(days=1)]
    start = lo
    for n, end in enumerate(cuts):
        rows.where((F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(end))).coalesce(1).write.parquet(os.path.join(folder, f"slice={n}"))
        start = end


def run(spark, source, root, store):
    query = feed.start_live_feed(spark, os.path.join(source, "*"), root, store, AS_OF)
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def contents(spark, root, store):
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    return (
        [tuple(r) for r in feed.account(spark, root, store).orderBy("arrival_date").collect()], rows(feed.kept_readings(spark, store)),
        rows(feed.container_state(spark, root, store)), rows(feed.device_batteries(spark, root, store)),
        rows(storage.read_rollup(spark, os.path.join(store, "rollups", "hourly"))), rows(spark.read.parquet(os.path.join(store, "notifications")).drop("tick")))


def test_stopped_and_broken_runs_equal_one_run(spark, sf0001, scratch, monkeypatch):
    rows = Tables(spark, sf0001).incoming_readings
    land(rows, f"{scratch}/whole", [])
    run(spark, f"{scratch}/whole", sf0001, f"{scratch}/one")
    one = contents(spark, sf0001, f"{scratch}/one")
    expected = [tuple(r) for r in duck(sf0001, ACCOUNT).itertuples(index=False)]
    assert [(str(r[0]), *r[1:]) for r in one[0]] == [(str(r[0])[:10], *map(int, r[1:])) for r in expected]

    # The same arrivals in three files; the first run breaks off after it has stored its readings.
    land(rows, f"{scratch}/cut", [0.3, 0.6])
    whole = storage.refresh_rollups
    monkeypatch.setattr(storage, "refresh_rollups", lambda *a: 1 / 0)
    with pytest.raises(Exception, match="division by zero"):
        run(spark, f"{scratch}/cut", sf0001, f"{scratch}/two")
    monkeypatch.setattr(storage, "refresh_rollups", whole)
    run(spark, f"{scratch}/cut", sf0001, f"{scratch}/two")
    run(spark, f"{scratch}/cut", sf0001, f"{scratch}/two")  # nothing new has arrived
    assert contents(spark, sf0001, f"{scratch}/two") == one


def test_keeps_what_batch_ingest_keeps(spark, sf0001, scratch):
    land(Tables(spark, sf0001).incoming_readings, f"{scratch}/in", [0.5])
    run(spark, f"{scratch}/in", sf0001, f"{scratch}/store")
    values = ["container_id", "measured_at", "device_id", "fill_rate", "temperature", "battery_pct"]
    kept = {tuple(r) for r in feed.kept_readings(spark, f"{scratch}/store").select(*values).collect()}
    assert kept == {tuple(r) for r in ingest_jobs.ingest_readings(spark, sf0001).select(*values).collect()}


def test_late_readings_and_emptyings_change_jump_flags(spark, scratch):
    """A small fleet made up for the test: container 1 is emptied at 10:30, and a reading of 9:30 arrives late."""
    at = lambda h, m=0: dt.datetime(2026, 4, 1, h, m)
    root = f"{scratch}/tables"
    put = lambda name, rows: spark.createDataFrame(rows, schema=feed.SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    from decimal import Decimal as D

    put("containers", [(1, 0.0, 0.0, None, None, D(1000), D(0), "empty", D(70), at(0), True)])
    put("fill_history", [(1, 1, 1, D(80), None, D(50), False, at(8))])
    put("collections", [(1, 1, None, None, at(10, 30), D(85), D(2), None)])
    arrive = lambda n, rows: spark.createDataFrame(rows, schema=feed.SCHEMAS["incoming_readings"]).write.parquet(f"{scratch}/in/slice={n}")
    arrive(1, [(1, 1, 85.0, None, 49.0, at(10), at(10)), (1, 1, 5.0, None, 48.0, at(11), at(11)), (1, 1, 60.0, None, None, at(12), at(12))])
    flags = lambda: {r["measured_at"].hour: r["is_outlier"] for r in feed.kept_readings(spark, f"{scratch}/store").collect()}
    run(spark, f"{scratch}/in", root, f"{scratch}/store")
    assert flags() == {10: False, 11: False, 12: True}
    arrive(2, [(1, 1, 20.0, None, None, at(9, 30), at(13)), (1, 1, 50.0, None, None, at(11, 30), at(13, 5)), (1, 1, 9.0, None, None, at(11), at(14))])
    run(spark, f"{scratch}/in", root, f"{scratch}/store")
    assert flags() == {9: True, 10: True, 11: True, 12: False}
    assert tuple(feed.container_state(spark, root, f"{scratch}/store").first()) == (1, D(60), "normal", at(12))
    assert tuple(feed.device_batteries(spark, root, f"{scratch}/store").first())[:2] == (1, D(48))
    days = [tuple(r)[1:] for r in feed.account(spark, root, f"{scratch}/store").collect()]
    assert days == [(6, 0, 5, 1, 1, 6)]


def test_a_small_batch_takes_few_partitions(spark, sf0001, scratch, monkeypatch):
    parts, flagged = [], feed._flagged
    monkeypatch.setattr(feed, "_flagged", lambda new, *a: parts.append(new.rdd.getNumPartitions()) or flagged(new, *a))
    shuffled = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        land(Tables(spark, sf0001).incoming_readings, f"{scratch}/in", [])
        run(spark, f"{scratch}/in", sf0001, f"{scratch}/store")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffled)
    assert parts == [spark.sparkContext.defaultParallelism]


def test_orders_only_the_last_event_before_a_batch(spark, scratch, monkeypatch):
    """A small fleet made up for the test: five earlier readings of container 1, all of container 2 over a week old."""
    from decimal import Decimal as D

    at = lambda day, h, m=0, s=0: dt.datetime(2026, 4, day, h, m, s)
    root = f"{scratch}/tables"
    put = lambda name, rows: spark.createDataFrame(rows, schema=feed.SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    put("containers", [(n, 0.0, 0.0, None, None, D(1000), D(0), "empty", D(70), at(1, 0), True) for n in (1, 2)])
    put("fill_history", [(n, 1, 1, D(10 * n), None, None, False, at(19, n)) for n in range(1, 6)] + [(n, 2, 2, D(n), None, None, False, at(2, n)) for n in (7, 8)])
    put("collections", [])
    ordered, neighbours = [], feed.with_neighbours
    monkeypatch.setattr(feed, "with_neighbours", lambda events, *a, **how: ordered.append(events.count()) or neighbours(events, *a, **how))
    arrive = lambda n, rows: spark.createDataFrame(rows, schema=feed.SCHEMAS["incoming_readings"]).coalesce(1).write.parquet(f"{scratch}/in/slice={n}")
    flags = lambda: {(r["container_id"], r["measured_at"]): r["is_outlier"] for r in feed.kept_readings(spark, f"{scratch}/store").collect()}
    # The last levels are 50 and 8.
    arrive(1, [(1, 1, 5.0, None, None, at(20, 10, 0, 10), at(20, 12)), (2, 2, 48.0, None, None, at(20, 10, 0, 20), at(20, 12))])
    run(spark, f"{scratch}/in", root, f"{scratch}/store")
    assert ordered == [4] and flags() == {(1, at(20, 10, 0, 10)): True, (2, at(20, 10, 0, 20)): False}
    # It arrived earlier than the kept reading of its minute, so it is compared with the 50 before that.
    arrive(2, [(1, 1, 60.0, None, None, at(20, 10, 0, 30), at(20, 11))])
    run(spark, f"{scratch}/in", root, f"{scratch}/store")
    assert ordered == [4, 2] and flags() == {(1, at(20, 10, 0, 30)): False, (2, at(20, 10, 0, 20)): False}
