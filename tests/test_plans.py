"""Physical plans: pushed filters, pruned columns, no Python row UDFs, no one-key windows on facts."""

import re

import pytest

from wastelytics.plans import features, ingest_jobs, reports, series


def plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_rollup_scan_prunes_columns_and_pushes_the_outlier_filter(spark, sf001):
    p = plan(series.hourly_stats(spark, sf001))
    assert "Not(EqualTo(is_outlier,true))" in p
    scan = [line for line in p.splitlines() if "fill_history.parquet" in line]
    assert scan and all("temperature" not in line and "battery_pct" not in line for line in scan)


def test_period_filters_reach_the_scan(spark, sf001):
    p = plan(series.fill_distribution(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(measured_at", p)
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(measured_at", p)


@pytest.mark.parametrize("job", [
    series.daily_stats, reports.dashboard_kpis, ingest_jobs.flag_outliers, features.lag_features, ingest_jobs.validate_readings,
])
def test_no_python_udf(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_per_container_windows_are_split(spark, sf001):
    for job in (ingest_jobs.flag_outliers, features.lag_features, features.rolling_features):
        p = plan(job(spark, sf001))
        specs = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[([^\]]*)\]", p)
        assert specs, "expected window operators"
        for keys, order in specs:
            # A container-only window may only run over the per-(container, hour) count
            # table, ordered by bucket, to turn counts into offsets.
            assert "_bucket" in keys or "_chunk" in keys or "container_id" not in keys or order.startswith("_bucket"), (keys, order)


def test_touched_day_refresh_pushes_time_bounds(spark, sf001):
    import datetime as dt

    from pyspark.sql import functions as F

    from wastelytics.operators import storage
    from wastelytics.sources.tables import Tables

    t = Tables(spark, sf001)
    days = spark.createDataFrame([(dt.date(2026, 4, 2),), (dt.date(2026, 4, 3),), (dt.date(2026, 4, 9),)], "day_bucket date")
    p = plan(storage.rows_of_days(t.fill_history, days, "measured_at").select("container_id", F.col("fill_rate")))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(measured_at,2026-04-02", p)
    assert re.search(r"LessThan\(measured_at,2026-04-10", p)
