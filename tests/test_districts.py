"""District figures on small made-up input, queued reports with reruns, and the odd tables."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wastelytics.operators import districts as ops
from wastelytics.plans import districts, reports
from wastelytics.plans.common import tables

from .oracle import assert_same, oracle_sql

HOUR = ops.HOUR


def test_hours_of_an_interval(spark):
    """Whole weeks are folded; the hours of the week still get the same time as hour by hour."""
    cases = [(0, 1), (HOUR // 2, HOUR), (HOUR // 2, 3 * HOUR + 5), (7, 168 * HOUR + 7), (HOUR - 1, 168 * HOUR * 3 + 9 * HOUR), (5 * HOUR, 6 * HOUR)]
    rows = spark.createDataFrame(cases, "a long, b long").select("a", "b", ops.hours_touched(F.col("a"), F.col("b")).alias("cells")).collect()
    for r in rows:
        plain, found = {}, {}
        for h in range(r["a"] // HOUR, (r["b"] - 1) // HOUR + 1):
            plain[h % 168] = plain.get(h % 168, 0) + (min(r["b"], (h + 1) * HOUR) - max(r["a"], h * HOUR)) / HOUR
        for cell in r["cells"]:
            found[cell["hour"] % 168] = found.get(cell["hour"] % 168, 0) + cell["hours"]
        assert found == pytest.approx(plain) and len(r["cells"]) <= 2 * 168 + 1


def test_emptyings_break_intervals(spark):
    at = lambda h: dt.datetime(2026, 4, 1) + dt.timedelta(hours=h)
    levels = [(0, 10), (1, 20), (2, 30), (3, 35), (4, 90), (5, 49), (6, 50), (7, 10)]  # the last falls by 40, the one at 5 by 41
    history = spark.createDataFrame([(n, 1, Decimal(fill), False, at(h)) for n, (h, fill) in enumerate(levels)], "key_history long, container_id long, fill_rate decimal(5,2), is_outlier boolean, measured_at timestamp_ntz")
    emptied = spark.createDataFrame([(1, at(1)), (1, at(2.5)), (2, at(4))], "container_id long, collected_at timestamp_ntz")
    start = (at(0) - dt.datetime(1970, 1, 1)) // dt.timedelta(hours=1)
    found = sorted((r["start"] // HOUR - start, r["rise"]) for r in ops.filling_intervals(history, emptied).collect())
    assert found == [(1, 10.0), (3, 55.0), (5, 1.0), (6, -40.0)]


@pytest.mark.parametrize("name", ["collection_efficiency", "zone_fill_trend", "peak_patterns", "zone_dashboards"])
def test_tables_with_repeats_and_nulls(spark, name):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no folder of odd tables")
    assert_same(getattr(districts, name)(spark, odd), odd, oracle_sql(name))


def test_reports_are_generated_once(spark, sf0001, scratch):
    d, store = dt.date, os.path.join(scratch, "reports")
    zone = tables(spark, sf0001).containers.where("zone_id is not null").first()["zone_id"]
    schema = "report_id long, zone_id long, period_start date, period_end date"
    month = (d(2026, 4, 1), d(2026, 4, 30))
    first = [(1, None, *month), (2, zone, *month), (3, None, d(2026, 4, 9), d(2026, 4, 8)), (4, zone, None, d(2026, 4, 8)), (5, -1, *month)]
    districts.generate_reports(spark, sf0001, spark.createDataFrame(first, schema), store)
    later = spark.createDataFrame([*first, (6, zone, *month)], schema)
    found = {r["report_id"]: r for r in districts.generate_reports(spark, sf0001, later, store).collect()}
    assert sorted(found) == [1, 2, 3, 5, 6]
    figures = lambda r: (r["active_containers"], r["collection_count"], r["volume_l"], r["avg_fill_rate"], r["overflow_count"])
    assert figures(found[1]) == figures(reports.report_summary(spark, sf0001).first())
    assert figures(found[2]) == figures(found[6]) == figures(reports.report_summary(spark, sf0001, zone_id=zone).first())
    assert figures(found[3])[1:] == figures(found[5])[1:] == (0, 0, 0, 0)
    listed = {r["report_id"]: r for r in spark.read.parquet(os.path.join(store, "requests")).collect()}
    assert len(listed) == 6 and {n for n, r in listed.items() if r["status"] == "error"} == {4}
    written = [name for name in os.listdir(listed[1]["path"]) if name.endswith(".json")]
    assert len(written) == 1
    with open(os.path.join(listed[1]["path"], written[0])) as f:
        top = json.load(f)["top_zones"]
    expected = [(r["rank"], r["zone_name"], r["collection_count"], r["volume_l"]) for r in reports.report_top_zones(spark, sf0001).collect()]
    assert [tuple(zone.values()) for zone in top] == expected
    again = districts.generate_reports(spark, sf0001, later, store)
    assert again.count() == 5 and spark.read.parquet(os.path.join(store, "requests")).count() == 6
