"""The badge-award batch: conditions, streaks, and batches that are repeated or broke off."""

import datetime as dt
import os

import pytest

from wastelytics.operators import awards, engagement
from wastelytics.plans import citizens
from wastelytics.sources.tables import Tables

from .oracle import assert_same, oracle_sql


def test_conditions_are_read_and_not_run(spark):
    texts = {
        1: ("signalement", "count >= 5"), 2: ("defi", " POINTS>=1000  And\tzones >= 3 "), 3: ("zone", "count >= 5"), 4: ("defi", None), 5: ("defi", "points > 5"),
        6: ("defi", "points >= 5 or 1 = 1"), 7: ("streak", "count >= 7 and count >= 9"), 8: ("defi", "points >= 5; drop table badges"), 9: ("defi", ""), 10: ("defi", "points >= -1"),
    }
    badges = spark.createDataFrame([(k, c, t) for k, (c, t) in texts.items()], "key_badge long, category string, condition_sql string")
    found = {r["key_badge"]: (r["points"], r["zones"], r["count"], r["problem"]) for r in awards.conditions(badges).collect()}
    assert found[1] == (None, None, 5, None) and found[2] == (1000, 3, None, None) and found[7] == (None, None, 9, None)
    assert found[3][3] == "count_without_meaning" and found[4][3] == "no_condition"
    assert {found[k][3] for k in (5, 6, 8, 9, 10)} == {"not_understood"}


def test_longest_run_of_days(spark):
    days = [(1, d) for d in (1, 2, 3, 7, 8)] + [(2, 30), (2, 31), (2, 32), (2, 33)] + [(3, 5)]
    rows = spark.createDataFrame([(u, dt.date(2026, 3, 1) + dt.timedelta(days=d)) for u, d in days], "user_id int, day date")
    assert {tuple(r) for r in awards.longest_streaks(rows).collect()} == {(1, 3), (2, 4), (3, 1)}


def test_a_repeated_or_broken_batch_grants_nothing_twice(spark, sf0001, scratch, monkeypatch):
    store = f"{scratch}/store"
    tell = engagement.badge_notifications
    monkeypatch.setattr(engagement, "badge_notifications", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        citizens.award_badges(spark, sf0001, store=store)
    monkeypatch.setattr(engagement, "badge_notifications", tell)
    assert citizens.award_badges(spark, sf0001, store=store).count() == 0
    assert citizens.award_badges(spark, sf0001, store=store).count() == 0
    read = lambda name: [tuple(r) for r in spark.read.parquet(f"{store}/{name}").select("user_id", "badge_id" if name != "user_points" else "reference_id").collect()]
    grants, badges = read("user_badges"), {r["key_badge"]: r["points_value"] for r in Tables(spark, sf0001).badges.collect()}
    assert grants and len(set(grants)) == len(grants) and sorted(read("notifications")) == sorted(grants)
    assert sorted(read("user_points")) == sorted(g for g in grants if badges[g[1]] > 0)
    # Points of those grants count from the next batch on.
    later = citizens.award_badges(spark, sf0001, as_of="2026-05-02 00:00:00", store=store)
    assert not {(r["user_id"], r["badge_id"]) for r in later.collect()} & set(grants)


def test_tables_with_repeats_and_nulls(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no folder of odd tables")
    assert_same(citizens.award_badges(spark, odd), odd, oracle_sql("award_badges"))
