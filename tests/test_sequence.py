"""The skew-safe row sequence must equal a plain per-key window, whatever the chunking."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from wastelytics.functions.sequence import BUCKET, IDX, global_row_number, over_row_chunks, running, with_row_index
from wastelytics.operators import forecast as fc


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    data = []
    # One hot key with most rows, a few small keys, one key with a single row.
    for k, n in ((1, 400), (2, 25), (3, 3), (4, 1)):
        for i in range(n):
            data.append((k, rnd.randint(0, 5000), i, float(rnd.randint(0, 10000)) / 100))
    return spark.createDataFrame(data, "k long, t long, tie long, v double")


@pytest.mark.parametrize("chunk", [1, 5, 17, 1000])
def test_lags_and_trailing_sums_match_plain_window(spark, rows, chunk):
    seq = with_row_index(rows, "k", ["t", "tie"], F.floor(F.col("t") / 300))

    def compute(w):
        run = F.sum("v").over(running(w))
        return {"l3": F.lag("v", 3).over(w), "d5": F.lead("v", 5).over(w),
                "s4": F.lag(run, 1).over(w) - F.coalesce(F.lag(run, 5).over(w), F.lit(0.0))}

    got = over_row_chunks(seq, "k", compute, before=5, after=5, chunk_rows=chunk)
    w = Window.partitionBy("k").orderBy("t", "tie")
    want = rows.select(
        "k", "t", "tie", (F.row_number().over(w) - 1).alias(IDX), F.lag("v", 3).over(w).alias("l3"),
        F.lead("v", 5).over(w).alias("d5"), F.sum("v").over(w.rowsBetween(-4, -1)).alias("s4"),
    )
    g = {(r.k, r.t, r.tie): (r[IDX], r.l3, r.d5, r.s4) for r in got.collect()}
    for r in want.collect():
        gi, gl, gd, gs = g[(r.k, r.t, r.tie)]
        assert gi == r[IDX] and gl == r.l3 and gd == r.d5
        assert (gs is None and (r.s4 is None or r[IDX] == 0)) or abs((gs or 0) - (r.s4 or 0)) < 1e-6
    assert got.count() == rows.count()


def test_global_row_number_is_a_total_order(spark, rows):
    ranked = global_row_number(rows, F.floor(F.col("t") / 100), ["t", "k", "tie"]).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, rows.count() + 1))
    keys = [(r.t, r.k, r.tie) for r in ranked]
    assert keys == sorted(keys)


def test_dropping_repeats_and_numbering_move_the_readings_once(spark):
    at = "timestamp_ntz'2026-04-{} {}'"
    rows = [(1, 1, at.format("01", "10:00:00"), 10), (2, 1, at.format("01", "10:00:00"), 99), (3, 1, at.format("01", "09:00:00"), 20),
            (4, 1, at.format("02", "08:00:00"), 30), (5, 2, at.format("02", "08:00:00"), 40)]
    history = spark.sql(" union all ".join(
        f"select {k}L key_history, {c}L container_id, {t} measured_at, {fill}.0BD fill_rate, false is_outlier" for k, c, t, fill in rows))
    containers = spark.sql("select id key_container, true is_active, 100 capacity_liters, 1 type_id, 1L zone_id from range(1, 3)")
    got = fc.sequenced_base(history, containers)
    assert sorted((r.key_history, r[IDX]) for r in got.collect()) == [(1, 1), (3, 0), (4, 2), (5, 0)]
    assert sorted(got.collect()) == sorted(fc.sequenced(fc.training_base(history, containers)).collect())
    kept = fc.training_base(history, containers, F.date_trunc("day", "measured_at"))
    numbered = kept.withColumn("n", F.row_number().over(Window.partitionBy("container_id", BUCKET).orderBy("measured_at")))
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1, plan
