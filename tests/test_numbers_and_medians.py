"""Row numbers over several files, medians of hot keys, constant series, and backtests."""

import datetime as dt
import json
import os
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wastelytics.functions import sequence
from wastelytics.operators import forecast
from wastelytics.plans.common import tables
from wastelytics.sources import files


def assert_windows_see_counts_only(df):
    """Every window of the plan works on aggregated rows, never on the source's."""
    plan = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    windows = [n for n, line in enumerate(plan) if "Window [" in line]
    for n in windows:
        end = next((m for m in range(n + 1, len(plan)) if depth(plan[m]) <= depth(plan[n])), len(plan))
        assert any("Aggregate" in line for line in plan[n + 1 : end])
    assert windows


def test_rows_are_numbered_through_all_files(spark, scratch):
    folder = f"{scratch}/csv"
    os.mkdir(folder)
    for name, rows in (("b", 3), ("a", 2), ("c", 4000), ("d", 0), ("e", 1)):
        with open(f"{folder}/{name}.csv", "w", encoding="utf-8") as f:
            f.write("﻿LAT,lng,type\n" + "".join(f"{name}{n},{n},Bois\n" for n in range(rows)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        found = files.read_container_file(spark, folder)
        assert_windows_see_counts_only(found)
        rows = {r["row"]: r["lat"] for r in found.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [rows[n] for n in sorted(rows)] == ["a0", "a1", "b0", "b1", "b2", *[f"c{n}" for n in range(4000)], "e0"]
    assert sorted(rows) == list(range(1, 4007))


def test_rows_of_several_json_arrays(spark, scratch):
    folder = f"{scratch}/json"
    os.mkdir(folder)
    for name, rows in (("b", 2), ("a", 3), ("c", 0), ("d", 1)):
        with open(f"{folder}/{name}.json", "w", encoding="utf-8") as f:
            json.dump([{"Lat": f"{name}{n}", "lng": n} for n in range(rows)], f)
    rows = {r["row"]: r["lat"] for r in files.read_container_file(spark, folder, "json").collect()}
    assert rows == {1: "a0", 2: "a1", 3: "a2", 4: "b0", 5: "b1", 6: "d0"}


def test_medians_equal_pandas_and_count_equal_values_first(spark):
    rng = np.random.default_rng(5)
    rows = [(1, 10.0)] * 3000 + [(2, float(v)) for v in rng.exponential(20, 501)] + [(3, float(v)) for v in rng.integers(1, 6, 500)] + [(4, 7.5), (5, 1.0), (5, 2.0)]
    df = spark.createDataFrame(rows, "k int, v double")
    bucket = F.floor(F.log(F.col("v") + F.lit(1e-6)) * 100).cast("long")
    found = forecast.exact_median_by(df, "k", "v", bucket)
    expected = pd.DataFrame(rows, columns=["k", "v"]).groupby("k")["v"].median()
    assert {r["k"]: r["median"] for r in found.collect()} == expected.to_dict()
    assert_windows_see_counts_only(found)


def _counted(spark, df, column):
    """``df`` and a count of how often a row of it was computed."""
    seen = spark.sparkContext.accumulator(0)

    def touch(value):
        seen.add(1)
        return value

    return df.withColumn(column, F.udf(touch, df.schema[column].dataType)(column)), seen


def test_median_computes_its_input_once(spark):
    df, seen = _counted(spark, spark.range(500).select((F.col("id") % 3).alias("k"), (F.col("id") * 7 % 101).cast("double").alias("v")), "k")
    assert forecast.exact_median_by(df, "k", "v", F.floor(F.col("v") / 10).cast("long")).count() == 3
    assert seen.value == 500


def _features(spark, rows):
    minutes = F.floor(F.col("id") / 7)
    return spark.range(rows).select((F.col("id") % 7).alias("container_id"), F.expr("timestamp_ntz'2026-03-01 00:00:00'").alias("t"), minutes.alias("m")).select(
        "container_id", (F.col("t") + F.make_dt_interval(mins=F.col("m").cast("int"))).alias("measured_at"))


def test_temporal_split_computes_its_input_once(spark):
    df, seen = _counted(spark, _features(spark, 300), "container_id")
    assert forecast.temporal_split(df).where("split = 'train'").count() == 255
    assert seen.value == 300


def test_parts_in_time_equal_the_numbered_split(spark):
    for rows in (0, 1, 2, 13, 300, 301):
        df = _features(spark, rows)
        numbered = forecast.temporal_split(df).collect()
        train, test = forecast.parts_in_time(df)
        for part, name in ((train, "train"), (test, "test")):
            assert sorted(map(tuple, part.collect())) == sorted((r.container_id, r.measured_at) for r in numbered if r.split == name)


def test_row_index_carries_the_previous_value_over_buckets(spark):
    rows = sequence.with_row_index(spark.range(40).select((F.col("id") % 2).alias("k"), "id"), "k", ["id"], F.floor(F.col("id") / 9), previous={"before": "id"})
    assert all(r.before == (r.id - 2 if r.id > 1 else None) and r._idx == r.id // 2 for r in rows.collect())
