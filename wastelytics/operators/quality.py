"""Data-quality audits returning ``check, observed, threshold, passed`` rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import ts

PERSONAL = ("email", "name", "first_name", "password")
STATUSES = ("empty", "normal", "full", "critical")


def _checks(one_row: DataFrame, specs: list[tuple[str, Column, float, str]]) -> DataFrame:
    """Unpivot one aggregate row into check rows. ``op`` is '>=' or '<='."""
    rows = []
    for name, observed, threshold, op in specs:
        obs = observed.cast("double")
        ok = obs >= F.lit(threshold) if op == ">=" else obs <= F.lit(threshold)
        rows.append(
            F.struct(F.lit(name).alias("check"), obs.alias("observed"), F.lit(float(threshold)).alias("threshold"),
                     F.coalesce(ok, F.lit(False)).alias("passed"))
        )
    return one_row.select(F.inline(F.array(*rows)))


def personal_columns(df: DataFrame) -> int:
    return sum(1 for c in df.columns if c.lower() in PERSONAL)


def history_quality(history: DataFrame, containers: DataFrame, min_rows=1_000_000, min_days=30, min_active=2000, max_outlier_pct=5) -> DataFrame:
    """Volume, coverage, bounds, NULLs, outlier share and absence of personal data."""
    active = containers.where(F.col("is_active")).select(F.col("key_container").alias("container_id"))
    reporting = history.select("container_id").distinct().join(active, "container_id").agg(F.count(F.lit(1)).alias("_act"))
    agg = history.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct(F.to_date("measured_at")).alias("_days"),
        F.count_if((F.col("fill_rate") < 0) | (F.col("fill_rate") > 100)).alias("_range"),
        F.count_if(F.col("fill_rate").isNull() | F.col("container_id").isNull()).alias("_nulls"),
        F.count_if(F.col("is_outlier")).alias("_out"),
    ).crossJoin(reporting)
    return _checks(agg, [
        ("row_count", F.col("_n"), min_rows, ">="),
        ("days_covered", F.col("_days"), min_days, ">="),
        ("active_containers_reporting", F.col("_act"), min_active, ">="),
        ("fill_out_of_range", F.col("_range"), 0, "<="),
        ("null_fill_or_container", F.col("_nulls"), 0, "<="),
        ("outlier_pct", F.when(F.col("_n") > 0, F.col("_out") * 100.0 / F.col("_n")).otherwise(F.lit(0.0)), max_outlier_pct, "<="),
        ("personal_data_columns", F.lit(personal_columns(history)), 0, "<="),
    ])


def integrity_audit(history: DataFrame, containers: DataFrame, zones: DataFrame) -> DataFrame:
    """Orphan readings, unzoned active containers, repeated readings, invalid container values."""
    keys = containers.select(F.col("key_container").alias("container_id"))
    orphans = history.select("container_id").join(keys, "container_id", "left_anti").agg(F.count(F.lit(1)).alias("_orph"))
    z = F.broadcast(zones.select(F.col("key_zone").alias("zone_id")))
    active = containers.where(F.col("is_active"))
    unzoned = active.join(z, "zone_id", "left_anti").agg(F.count(F.lit(1)).alias("_unz"))
    rows = history.agg(F.count(F.lit(1)).alias("_rows"))
    pairs = history.select("container_id", "measured_at").distinct().agg(F.count(F.lit(1)).alias("_pairs"))
    bad = containers.agg(
        F.count_if(~F.col("status").isin(*STATUSES) | F.col("status").isNull()).alias("_status"),
        F.count_if((F.col("fill_rate") < 0) | (F.col("fill_rate") > 100)).alias("_fill"),
    )
    one = orphans.crossJoin(unzoned).crossJoin(rows).crossJoin(pairs).crossJoin(bad)
    return _checks(one, [
        ("orphan_readings", F.col("_orph"), 0, "<="),
        ("active_without_zone", F.col("_unz"), 0, "<="),
        ("repeated_readings", F.col("_rows") - F.col("_pairs"), 0, "<="),
        ("invalid_status", F.col("_status"), 0, "<="),
        ("invalid_fill", F.col("_fill"), 0, "<="),
    ])


def rollup_quality(hourly: DataFrame, daily: DataFrame, as_of, min_containers=2000, max_age_hours=2) -> DataFrame:
    """Both rollups populated, hourly means in range, a recent bucket, daily container coverage."""
    h = hourly.agg(
        F.count(F.lit(1)).alias("_h"),
        F.count_if((F.col("avg_fill_rate") < 0) | (F.col("avg_fill_rate") > 100)).alias("_bad"),
        F.max("hour_bucket").alias("_last"),
    )
    d = daily.agg(F.count(F.lit(1)).alias("_d"), F.count_distinct("container_id").alias("_c"))
    age = (F.unix_micros(ts(as_of).cast("timestamp")) - F.unix_micros(F.col("_last").cast("timestamp"))) / 3.6e9
    return _checks(h.crossJoin(d), [
        ("hourly_rows", F.col("_h"), 1, ">="),
        ("daily_rows", F.col("_d"), 1, ">="),
        ("hourly_avg_out_of_range", F.col("_bad"), 0, "<="),
        ("latest_hour_age_hours", age, max_age_hours, "<="),
        ("daily_containers", F.col("_c"), min_containers, ">="),
    ])


def feature_quality(features: DataFrame, feature_names, min_rows=2_000_000, min_corr=0.3) -> DataFrame:
    """Volume, schema, target bounds, no personal data, and a predictive one-hour lag."""
    present = sum(1 for c in feature_names if c in features.columns)
    agg = features.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if((F.col("target") < 0) | (F.col("target") > 100)).alias("_bad"),
        F.corr("fill_rate_1h_ago", "target").alias("_corr"),
    )
    return _checks(agg, [
        ("feature_rows", F.col("_n"), min_rows, ">="),
        ("feature_columns", F.lit(present), len(feature_names), ">="),
        ("target_out_of_range", F.col("_bad"), 0, "<="),
        ("personal_data_columns", F.lit(personal_columns(features)), 0, "<="),
        ("lag1h_target_corr", F.col("_corr"), min_corr, ">="),
    ])
