"""Lasting stores: ingest ticks that go on, interrupted refreshes, imports and zone changes."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from wastelytics.operators import maintenance, storage
from wastelytics.plans import ingest_jobs
from wastelytics.sources.tables import Tables


def test_ticks_on_one_store(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    ingest_jobs.ingest_and_refresh(spark, sf0001, store=scratch).count()
    kept = storage.read_history_store(spark, os.path.join(scratch, "history")).toPandas()
    assert len(kept) > 50
    limits = {r["key_container"]: r["fill_threshold_pct"] for r in t.containers.where("is_active").collect()}
    over = sum(1 for c, f in zip(kept["container_id"], kept["fill_rate"]) if c in limits and f > limits[c])
    alerts = spark.read.parquet(os.path.join(scratch, "notifications"))
    assert over > 0 and alerts.count() == over
    # New readings that aren't jumps count in the rollups of their hours, once per time.
    hourly = storage.read_rollup(spark, os.path.join(scratch, "rollups", "hourly"))
    everything = storage.history_with_store(t.fill_history, storage.read_history_store(spark, os.path.join(scratch, "history")))
    days = kept["measured_at"].dt.date.unique().tolist()
    clean = everything.where(~F.col("is_outlier") & F.to_date("measured_at").isin(days)).join(t.containers, F.col("container_id") == F.col("key_container"), "left_semi")
    assert hourly.where(F.col("day_bucket").isin(days)).agg(F.sum("measurement_count")).first()[0] == clean.select("container_id", "measured_at").distinct().count()
    before = sorted(map(str, hourly.drop("refresh").collect()))
    ingest_jobs.ingest_and_refresh(spark, sf0001, store=scratch).count()
    assert storage.read_history_store(spark, os.path.join(scratch, "history")).count() == len(kept)
    assert spark.read.parquet(os.path.join(scratch, "notifications")).count() == over
    assert sorted(map(str, storage.read_rollup(spark, os.path.join(scratch, "rollups", "hourly")).collect())) == before


def test_refresh_after_an_interrupted_one_reads_current_folders(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    storage.refresh_rollups(t.fill_history, t.containers, t.collections, scratch)
    spark.range(1).write.parquet(f"{scratch}/hourly/refresh=2/day_bucket=2026-04-02")  # what a lost run leaves
    days = spark.createDataFrame([(dt.date(2026, 4, 2),)], "day_bucket date")
    again = storage.refresh_rollups(t.fill_history, t.containers, t.collections, scratch, days)["hourly"]
    assert not any("refresh=2/" in f for f in again.inputFiles())
    whole = storage.refresh_rollups(t.fill_history, t.containers, t.collections, scratch)["hourly"]
    assert sorted(map(str, again.collect())) == sorted(map(str, whole.collect()))
    assert all("refresh=4/" in f for f in whole.inputFiles() if "_manifest" not in f)


def test_import_keeps_every_second_point_of_a_chain(spark):
    rows = spark.createDataFrame([(n, 37.0, -6.0 + n * 0.7 / 88_800) for n in range(9)], "row long, lat double, lng double")
    fleet_ = spark.createDataFrame([], "key_container long, lng double, lat double, is_active boolean")
    found = {r["row"]: r["duplicate"] for r in maintenance.dedup_container_import(rows, fleet_).collect()}
    assert found == {n: n % 2 == 1 for n in range(9)}


def test_postal_codes_stay_unique(spark):
    zones = spark.createDataFrame([(1, 41001, "A"), (2, 41002, "B"), (3, 41003, "C")], "key_zone long, postal_code int, name string")
    zones = zones.withColumn("polygon", F.lit(None).cast("array<array<array<double>>>"))
    def apply(*rows):
        changes = spark.createDataFrame(rows, "change_id long, op string, key_zone long, name string, postal_code int")
        after, _, outcomes = maintenance.apply_zone_changes(zones, changes.withColumn("polygon", F.lit(None).cast("array<array<array<double>>>")), {})
        rejected = {r["change_id"] for r in outcomes.collect() if r["reject_reason"] == "duplicate_postal_code"}
        return sorted(r["postal_code"] for r in after.collect()), rejected

    # An update that leaves the code alone doesn't free it; one that replaces it does.
    assert apply((1, "update", 1, "renamed", None), (2, "insert", None, "new", 41001)) == ([41001, 41002, 41003], {2})
    assert apply((1, "update", 3, None, 41009), (2, "update", 2, None, 41003)) == ([41001, 41003, 41009], set())
    # A rejected update frees nothing, which rejects what relied on it.
    assert apply((1, "update", 2, None, 41003), (2, "insert", None, "new", 41002)) == ([41001, 41002, 41003], {1, 2})


def test_page_size_out_of_range_is_an_error(spark, sf0001):
    from wastelytics.plans.fleet import container_page

    with pytest.raises(ValueError):
        container_page(spark, sf0001, per_page=500)


def test_archived_months_leave_the_live_store(spark, sf0001, scratch):
    history, store = Tables(spark, sf0001).fill_history, os.path.join(scratch, "readings")
    late = history.where("measured_at < '2026-03-02'")
    storage.add_readings(history.exceptAll(late).repartition(6), store)
    storage.archive_months(spark, store, dt.date(2026, 4, 30))  # April isn't over
    where = lambda: {(r["month"].month, r["archived"]) for r in storage.read_months(spark, store).select("month", "archived").distinct().collect()}
    assert where() == {(3, True), (4, False)}
    archive = storage.read_months(spark, store, "archived").first()
    assert len(glob.glob(os.path.join(store, f"refresh={archive['refresh']}", "month=*", "*.parquet"))) == 1
    # A run that breaks off leaves files that no manifest names.
    version = storage.latest_version(spark, store)
    storage.read_months(spark, store, "archived").limit(9).write.parquet(os.path.join(store, f"refresh={version + 1}", "month=2026-03-01"))
    storage.archive_months(spark, store, dt.date(2026, 4, 1))
    assert storage.latest_version(spark, store) == version
    # Late readings of an archived month are live until the next run.
    storage.add_readings(late, store)
    assert where() == {(3, True), (3, False), (4, False)}
    storage.archive_months(spark, store, dt.date(2026, 4, 1))
    assert where() == {(3, True), (4, False)}
    kept = storage.read_months(spark, store).select(*history.columns)
    assert kept.exceptAll(history).count() == history.exceptAll(kept).count() == 0


def test_a_task_can_sort_an_archived_file_in_memory():
    assert storage.ROWS_PER_ARCHIVE_FILE * 128 <= 512 * 2**20
