"""Citizen engagement jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import awards
from ..operators import engagement as ops
from .common import AS_OF, output_dir, tables


def _ledger(t):
    return ops.points_ledger(t.signalements, t.user_badges, t.lookup("badges"))


def points_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The citizen points ledger from reports and badge grants."""
    return _ledger(tables(spark, root))


def badge_notifications(spark: SparkSession, root: str) -> DataFrame:
    """One notification per badge grant."""
    t = tables(spark, root)
    return ops.badge_notifications(t.user_badges, t.lookup("badges"))


def leaderboard(spark: SparkSession, root: str, limit=100) -> DataFrame:
    """All-time top users by points."""
    t = tables(spark, root)
    return ops.leaderboard(t.users, _ledger(t), None, limit)


def weekly_leaderboard(spark: SparkSession, root: str, week_start="2026-04-27 00:00:00", limit=100) -> DataFrame:
    """Top users by points since Monday of the reporting week."""
    t = tables(spark, root)
    return ops.leaderboard(t.users, _ledger(t), week_start, limit)


def earned_badges(spark: SparkSession, root: str) -> DataFrame:
    """Every user's earned badges, newest first."""
    t = tables(spark, root)
    return ops.earned_badges(t.user_badges, t.lookup("badges"))


def next_badges(spark: SparkSession, root: str) -> DataFrame:
    """Per user and category, the cheapest unearned badge with target and progress."""
    t = tables(spark, root)
    return ops.next_badges(t.users, t.lookup("badges"), t.user_badges, t.signalements, t.collections, _ledger(t))


def user_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per-user points, reports, collections, first activity and CO2 saved."""
    t = tables(spark, root)
    return ops.user_impact(t.users, _ledger(t), t.signalements, t.collections)


def award_badges(spark: SparkSession, root: str, as_of=AS_OF, store: str | None = None) -> DataFrame:
    """Grant citizens the badges whose stored condition their activity now meets; returns the new grants.

    ``store`` is the folder of earlier batches' grants, points and notifications; without it the
    job starts one in its own fresh folder.
    """
    t = tables(spark, root)
    run = output_dir(spark, "award_badges")
    return awards.award_badges(t.users, t.badges, t.user_badges, t.signalements, t.collections, store or run, run, as_of)
