"""Fill cycles, report follow-up and battery forecasts against plain search and on the sample's odd shapes."""

import datetime as dt
import os

import numpy as np
import pytest

from wastelytics.functions.sequence import with_neighbours
from wastelytics.operators import batteries, emptyings
from wastelytics.plans import sensors
from wastelytics.plans.common import tables

from .oracle import assert_same, oracle_sql


def at(hours):
    return dt.datetime(2026, 4, 1) + dt.timedelta(hours=hours)


READING = "container_id long, key_history long, device_id long, fill_rate decimal(5,2), temperature decimal(6,2), battery_pct decimal(5,2), is_outlier boolean, measured_at timestamp_ntz"
COLLECTION = "key_collection long, container_id long, collected_at timestamp_ntz, fill_rate_after decimal(5,2)"
CONTAINER = "key_container long, fill_threshold_pct decimal(5,2), fill_rate decimal(5,2), status string, last_updated timestamp_ntz"


def readings(spark, *rows):
    from decimal import Decimal

    return spark.createDataFrame([(c, k, 1, Decimal(str(fill)), None, None, False, at(h)) for c, k, h, fill in rows], READING)


def test_cycles_of_a_small_series(spark):
    from decimal import Decimal

    history = readings(
        spark, (1, 1, 0, 80), (1, 2, 1, 85), (1, 3, 2, 4), (1, 4, 3, 60), (1, 5, 4, 69), (1, 6, 5, 71), (1, 7, 6, 75), (1, 8, 5, 71), (1, 9, 8, 90), (2, 10, 1, 10))
    emptied = spark.createDataFrame([(5, 1, at(2), Decimal(3)), (4, 1, at(7), Decimal(0)), (6, 1, at(7), Decimal(50)), (7, 3, at(1), Decimal(1))], COLLECTION)
    boxes = spark.createDataFrame([(1, Decimal(70), Decimal(1), "empty", at(-9)), (2, Decimal(70), Decimal(1), "empty", at(-9)), (9, Decimal(70), Decimal(30), "normal", at(-9))], CONTAINER)
    series = emptyings.level_series(history, emptied)
    found = {r["key_collection"]: tuple(r)[3:] for r in emptyings.fill_cycles(series, emptied, boxes).collect()}
    # The reading at the time of the emptying comes after it: 4 is near 3. 60 is a jump.
    assert found == {5: (at(7), 5, 1, 3.0), 4: (at(7), 0, 0, None), 6: (None, 1, 0, None), 7: (None, 0, 0, None)}
    flags = {r["key_history"]: r["is_outlier"] for r in emptyings.rewritten_readings(series).collect()}
    assert flags == {1: True, 2: False, 3: False, 4: True, 5: False, 6: False, 7: False, 9: False, 10: False}
    state = {r["key_container"]: (float(r["fill_rate"]), r["status"], r["last_updated"]) for r in emptyings.latest_state(series, boxes).collect()}
    assert state == {1: (90, "critical", at(8)), 2: (10, "empty", at(1)), 9: (30, "normal", at(-9))}


@pytest.mark.parametrize("bucket", ["at div 7", "0", "at"])
def test_neighbours_equal_a_plain_search(spark, bucket):
    from pyspark.sql import functions as F

    rng = np.random.default_rng(3)
    rows = [(int(rng.integers(3)), int(rng.integers(60)), n, int(rng.integers(100)) if rng.random() < 0.3 else None) for n in range(300)]
    events = spark.createDataFrame(rows, "k int, at int, tie int, v int")
    found = with_neighbours(events, "k", ["at", "tie"], F.expr(bucket), before={"b": F.col("v")}, after={"a": F.col("v")}).collect()
    assert len(found) == len(rows)
    for r in found:
        own = sorted((t, n, v) for k, t, n, v in rows if k == r["k"] and v is not None)
        earlier = [v for t, n, v in own if (t, n) < (r["at"], r["tie"])]
        later = [v for t, n, v in own if (t, n) > (r["at"], r["tie"])]
        assert (r["b"], r["a"]) == (earlier[-1] if earlier else None, later[0] if later else None)


def test_slopes_equal_a_numpy_fit(spark, sf0001):
    rows = tables(spark, sf0001).fill_history.where("device_id is not null and battery_pct is not null and measured_at >= '2026-04-01'").toPandas()
    found = batteries.battery_forecast(tables(spark, sf0001).fill_history, "2026-04-01", "2026-05-01").toPandas().set_index("device_id")
    for device, own in rows.groupby("device_id"):
        own = own.sort_values("key_history").drop_duplicates("measured_at")
        assert found["readings"][device] == len(own)
        if len(own) > 1:
            days = (own["measured_at"] - own["measured_at"].min()).dt.total_seconds() / 86400
            assert np.isclose(found["slope_per_day"][device], np.polyfit(days, own["battery_pct"].astype(float), 1)[0], atol=1e-9)


@pytest.mark.parametrize("name", ["fill_cycles", "report_followup", "battery_forecast"])
def test_tables_with_repeats_and_nulls(spark, name):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no folder of odd tables")
    assert_same(getattr(sensors, name)(spark, odd), odd, oracle_sql(name))


def test_no_window_holds_all_events_of_a_container(spark, sf0001):
    plan = sensors.report_followup(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line and "_back_" not in line.split("windowspec")[0]]
    assert windows and all("_bucket" in line.split("windowspecdefinition")[-1].split("ASC")[0] for line in windows)
