"""Laws that hold on the sample tables: rollup consistency, replays, partition independence."""

import os

from pyspark.sql import functions as F

from wastelytics.operators import storage, timeseries
from wastelytics.plans import features, ingest_jobs
from wastelytics.sources.tables import Tables


def test_hourly_counts_sum_to_daily(spark, sf0001):
    t = Tables(spark, sf0001)
    h = timeseries.hourly_stats(t.fill_history, t.containers).groupBy("container_id", F.to_date("hour_bucket").alias("d")).agg(
        F.sum("measurement_count").alias("n"))
    d = timeseries.daily_stats(t.fill_history, t.containers, t.collections).select("container_id", F.col("day_bucket").alias("d"),
                                                                                  F.col("measurement_count").alias("n"))
    assert h.exceptAll(d).count() == 0 and d.exceptAll(h).count() == 0


def test_replayed_append_adds_nothing(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    batch = spark.read.parquet(os.path.join(sf0001, "fill_history.parquet")).limit(50).select(
        "container_id", "measured_at", "device_id", "fill_rate", "temperature", "battery_pct", "is_outlier")
    path = os.path.join(scratch, "history")
    first = storage.append_measurements(batch, path).count()
    again = storage.append_measurements(batch, path).count()
    assert first > 0 and again == 0
    assert storage.read_history_store(spark, path).count() == first


def test_rollup_refresh_rerun_changes_nothing_and_empty_days_clear(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    path = os.path.join(scratch, "rollups")
    a = storage.refresh_rollups(t.fill_history, t.containers, t.collections, path)["daily"]
    first_rows = a.count()
    day = a.select("day_bucket").orderBy("day_bucket").first().day_bucket
    days = spark.createDataFrame([(day,)], "day_bucket date")
    b = storage.refresh_rollups(t.fill_history, t.containers, t.collections, path, days)["daily"]
    assert b.count() == first_rows and a.exceptAll(b.select(*a.columns)).count() == 0
    gone = t.fill_history.where(F.to_date("measured_at") != F.lit(day))
    c = storage.refresh_rollups(gone, t.containers, t.collections, path, days)["daily"]
    assert c.where(F.col("day_bucket") == F.lit(day)).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    before = ingest_jobs.flag_outliers(spark, sf0001).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = ingest_jobs.flag_outliers(spark, sf0001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))


def test_later_reading_never_changes_earlier_features(spark, sf0001):
    t = Tables(spark, sf0001)
    shifts = features._shifts(t)
    from wastelytics.operators import forecast as fc

    base = fc.training_base(t.fill_history, t.containers)
    cut = base.agg(F.max("measured_at")).first()[0]
    full = fc.row_features(fc.sequenced(base), shifts, with_target=False)
    head = fc.row_features(fc.sequenced(base.where(F.col("measured_at") < cut)), shifts, with_target=False)
    cols = ["key_history", "fill_rate_1h_ago", "fill_rate_24h_ago", "fill_rate_7d_ago", "fill_rate_24h_avg", "fill_rate_7d_avg"]
    assert head.select(cols).exceptAll(full.select(cols)).count() == 0
