"""Citizen engagement: points ledger, badges, leaderboards and impact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import dec, ts
from ..functions.sequence import global_row_number

REPORT_POINTS = 10
BADGE_TITLE = "Nouveau badge débloqué !"
BADGE_TEXT = "Vous avez obtenu le badge « %s »"


def distinct_grants(user_badges: DataFrame) -> DataFrame:
    """One grant per ``(user_id, badge_id)``: the earliest."""
    return user_badges.groupBy("user_id", "badge_id").agg(F.min("earned_at").alias("earned_at"))


def points_ledger(signalements: DataFrame, user_badges: DataFrame, badges: DataFrame) -> DataFrame:
    """10 points per report with a user, and the badge's points per grant of a badge worth > 0."""
    reports = signalements.where(F.col("user_id").isNotNull()).select(
        "user_id",
        F.lit("signalement").alias("action_type"),
        F.lit(REPORT_POINTS).cast("int").alias("points"),
        F.col("key_signalement").alias("reference_id"),
        F.col("created_at").alias("earned_at"),
    )
    worth = F.broadcast(badges.where(F.col("points_value") > 0).select(F.col("key_badge").alias("badge_id"), "points_value"))
    grants = distinct_grants(user_badges).join(worth, "badge_id").select(
        "user_id",
        F.lit("badge_earned").alias("action_type"),
        F.col("points_value").cast("int").alias("points"),
        F.col("badge_id").alias("reference_id"),
        "earned_at",
    )
    return reports.unionByName(grants)


def badge_notifications(user_badges: DataFrame, badges: DataFrame) -> DataFrame:
    """One ``badge_earned`` notification per grant, 0-point badges included."""
    names = F.broadcast(badges.select(F.col("key_badge").alias("badge_id"), "name"))
    return distinct_grants(user_badges).join(names, "badge_id").select(
        "user_id",
        "badge_id",
        F.lit("badge_earned").alias("type"),
        F.lit(BADGE_TITLE).alias("title"),
        F.format_string(BADGE_TEXT, F.col("name")).alias("content"),
        F.lit(False).alias("is_read"),
        F.col("earned_at").alias("created_at"),
    )


def leaderboard(users: DataFrame, ledger: DataFrame, since: str | None = None, limit: int = 100) -> DataFrame:
    """Top users by points, distinct ranks (ties by ``user_id``); no end bound on ``since``."""
    rows = ledger if since is None else ledger.where(F.col("earned_at") >= ts(since))
    totals = rows.groupBy("user_id").agg(F.sum("points").cast("long").alias("total_points"))
    people = users.select(F.col("key_user").alias("user_id"), "name", "first_name")
    known = totals.join(people, "user_id")
    order = [F.desc("total_points"), F.asc("user_id")]
    top = known.orderBy(*order).limit(limit)
    ranked = global_row_number(top, F.lit(0), order)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "user_id", "name", "first_name", "total_points")


def earned_badges(user_badges: DataFrame, badges: DataFrame) -> DataFrame:
    """Each user's grants with badge name and category; newest first, positions from 1."""
    from pyspark.sql import Window

    b = F.broadcast(badges.select(F.col("key_badge").alias("badge_id"), "name", "category"))
    rows = distinct_grants(user_badges).join(b, "badge_id")
    # A user's badges are bounded by the fixed badge list, so this window is small per user.
    w = Window.partitionBy("user_id").orderBy(F.desc("earned_at"), "badge_id")
    return rows.select(
        "user_id", F.row_number().over(w).cast("int").alias("position"), "badge_id", "name", "category", "earned_at"
    )


def badge_target(condition: F.Column) -> F.Column:
    """The N of the first ``>= N`` in a badge's condition text, else 1. The text is never run."""
    n = F.regexp_extract(condition, r">=\s*(\d+)", 1)
    return F.coalesce(F.nullif(n, F.lit("")).try_cast("int"), F.lit(1))


def next_badges(
    users: DataFrame,
    badges: DataFrame,
    user_badges: DataFrame,
    signalements: DataFrame,
    collections: DataFrame,
    ledger: DataFrame,
) -> DataFrame:
    """Per user and category, the cheapest unearned badge (ties by key), with target and progress."""
    u = users.select(F.col("key_user").alias("user_id"))
    b = F.broadcast(
        badges.select(
            F.col("key_badge").alias("badge_id"),
            F.col("name").alias("badge_name"),
            "category",
            "points_value",
            badge_target(F.col("condition_sql")).alias("target"),
        )
    )
    # Users x the fixed badge list (30 rows): grows with users only.
    candidates = u.crossJoin(b).join(distinct_grants(user_badges).select("user_id", "badge_id"), ["user_id", "badge_id"], "left_anti")
    best = candidates.groupBy("user_id", "category").agg(
        F.min_by(F.struct("badge_id", "badge_name", "points_value", "target"), F.struct("points_value", "badge_id")).alias("_b")
    )
    reports = signalements.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("_reports"))
    collected = collections.where(F.col("agent_id").isNotNull()).groupBy(F.col("agent_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("_collections")
    )
    points = ledger.groupBy("user_id").agg(F.sum("points").cast("long").alias("_points"))
    progress = (
        F.when(F.col("category") == "signalement", F.coalesce("_reports", F.lit(0)))
        .when(F.col("category") == "collecte", F.coalesce("_collections", F.lit(0)))
        .otherwise(F.coalesce("_points", F.lit(0)))
        .cast("long")
    )
    return (
        best.join(reports, "user_id", "left")
        .join(collected, "user_id", "left")
        .join(points, "user_id", "left")
        .select(
            "user_id",
            "category",
            F.col("_b.badge_id").alias("badge_id"),
            F.col("_b.badge_name").alias("badge_name"),
            F.col("_b.points_value").alias("points_value"),
            F.col("_b.target").alias("target"),
            progress.alias("current_progress"),
        )
    )


def user_impact(users: DataFrame, ledger: DataFrame, signalements: DataFrame, collections: DataFrame) -> DataFrame:
    """Per user: points, reports, collections as agent, first ledger entry and CO2 saved (r1)."""
    pts = ledger.groupBy("user_id").agg(F.sum("points").cast("long").alias("_p"), F.min("earned_at").alias("since"))
    reps = signalements.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("_r"))
    cols = collections.where(F.col("agent_id").isNotNull()).groupBy(F.col("agent_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    u = users.select(F.col("key_user").alias("user_id"))
    j = u.join(pts, "user_id", "left").join(reps, "user_id", "left").join(cols, "user_id", "left")
    r = F.coalesce("_r", F.lit(0))
    c = F.coalesce("_c", F.lit(0))
    return j.select(
        "user_id",
        F.coalesce("_p", F.lit(0)).cast("long").alias("total_points"),
        r.cast("long").alias("signalement_count"),
        c.cast("long").alias("collection_count"),
        "since",
        F.round(dec("0.27") * c + dec("0.135") * r, 1).cast("double").alias("co2_saved_kg"),
    )


def challenge_progress(defis: DataFrame, participations: DataFrame, as_of) -> DataFrame:
    """Active challenges not yet ended at ``as_of`` (``starts_at`` is ignored), with distinct
    participants, collective progress and ``progress_pct = r1(progress / max(target, 1) x 100)``."""
    live = defis.where(F.col("is_active") & (F.col("ends_at").isNull() | (F.col("ends_at") > ts(as_of))))
    per = participations.groupBy(F.col("defi_id").alias("key_defi")).agg(
        F.count_distinct("user_id").alias("participant_count"), F.sum("progress").cast("long").alias("collective_progress")
    )
    j = live.join(per, "key_defi", "left").fillna({"participant_count": 0, "collective_progress": 0})
    pct = F.round(F.col("collective_progress").cast("decimal(38,6)") * 100 / F.greatest(F.col("target_value"), F.lit(1)), 1)
    return j.select(
        "key_defi", "title", "type", "target_value", "starts_at", "ends_at", "participant_count", "collective_progress",
        pct.cast("double").alias("progress_pct"),
    )


def enrol_challenges(requests: DataFrame, defis: DataFrame, participations: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Bulk enrolment at progress 0; rejects unknown, inactive or ended challenges and repeats.

    ``requests``: ``request_id, defi_id, user_id``. A pair already enrolled, or requested
    twice in the batch, is a repeat. Returns ``(new participations, outcomes)``.
    """
    from pyspark.sql import Window

    d = defis.select(F.col("key_defi").alias("defi_id"), "is_active", "ends_at")
    have = participations.select("defi_id", "user_id", F.lit(True).alias("_enrolled")).dropDuplicates(["defi_id", "user_id"])
    w = Window.partitionBy("defi_id", "user_id").orderBy("request_id")
    r = requests.withColumn("_nth", F.row_number().over(w)).join(d, "defi_id", "left").join(have, ["defi_id", "user_id"], "left")
    reason = (
        F.when(F.col("is_active").isNull(), F.lit("unknown_challenge"))
        .when(~F.col("is_active"), F.lit("inactive_challenge"))
        .when(F.col("ends_at").isNotNull() & (F.col("ends_at") <= ts(as_of)), F.lit("ended_challenge"))
        .when(F.col("_enrolled") | (F.col("_nth") > 1), F.lit("already_enrolled"))
    )
    out = r.withColumn("reject_reason", reason)
    new = out.where(F.col("reject_reason").isNull()).select(
        "defi_id", "user_id", ts(as_of).alias("registered_at"), F.lit(0).alias("progress"), F.lit(False).alias("completed"),
        F.lit(None).cast("timestamp_ntz").alias("completed_at"),
    )
    return new, out.select("request_id", "defi_id", "user_id", "reject_reason")
