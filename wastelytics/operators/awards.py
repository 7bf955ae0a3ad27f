"""The badge-award batch: stored conditions, what citizens have done, and grants that can be repeated."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.exprs import ts
from . import engagement
from .storage import exists

TERM = r"(points|zones|count)\s*>=\s*(\d+)"
CONDITION = rf"^\s*{TERM}(\s*and\s*{TERM})*\s*$"
COUNTED = ("signalement", "collecte", "streak")  # categories in which 'count' means something
MEASURES = ("points", "zones", "count")
WHOLE = T.DecimalType(38, 0)


def conditions(badges: DataFrame) -> DataFrame:
    """One row per badge: ``key_badge, category``, what each measure needs at least (NULL: nothing),
    and ``problem``, why its condition can't be judged.

    A condition is one or more terms such as ``points >= 1000``, joined by ``and``; case and white
    space don't matter. It is read as text and never executed. Problems: ``no_condition``,
    ``not_understood``, ``count_without_meaning`` (a count in a category that counts nothing).
    """
    text = F.lower("condition_sql")
    names, numbers = (F.regexp_extract_all(text, F.lit(TERM), F.lit(n)) for n in (1, 2))
    terms = F.arrays_zip(names.alias("name"), numbers.alias("number"))
    need = lambda name: F.array_max(F.transform(F.filter(terms, lambda t: t["name"] == name), lambda t: t["number"].cast(WHOLE)))
    known = badges.select("key_badge", "category", text.alias("_text"), *[need(m).alias(m) for m in MEASURES])
    return known.select(
        "key_badge", "category", *MEASURES,
        F.when(F.col("_text").isNull(), "no_condition").when(~F.regexp_like("_text", F.lit(CONDITION)), "not_understood")
        .when(F.col("count").isNotNull() & ~F.col("category").isin(*COUNTED), "count_without_meaning").alias("problem"))


def longest_streaks(days: DataFrame) -> DataFrame:
    """(user_id, streak): the longest run of consecutive dates among distinct ``user_id, day`` rows."""
    order = F.row_number().over(Window.partitionBy("user_id").orderBy("day"))  # a user has one row a day at most
    runs = days.select("user_id", F.date_sub("day", order).alias("run")).groupBy("user_id", "run").agg(F.count("*").alias("n"))
    return runs.groupBy("user_id").agg(F.max("n").alias("streak"))


def activity(signalements: DataFrame, collections: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per user with any: points, distinct zones reported from, reports, collections as agent, longest streak."""
    reports = signalements.where(F.col("user_id").isNotNull())
    rounds = collections.where(F.col("agent_id").isNotNull()).select(F.col("agent_id").alias("user_id"), "collected_at")
    days = reports.select("user_id", F.to_date("created_at").alias("day")).union(rounds.select("user_id", F.to_date("collected_at"))).distinct()
    found = ledger.groupBy("user_id").agg(F.sum("points").alias("points"))
    for part in (
        reports.groupBy("user_id").agg(F.count("*").alias("signalement"), F.count_distinct("zone_id").alias("zones")),
        rounds.groupBy("user_id").agg(F.count("*").alias("collecte")), longest_streaks(days),
    ):
        found = found.join(part, "user_id", "full")
    return found


def eligible(users: DataFrame, badges: DataFrame, held: DataFrame, done: DataFrame) -> DataFrame:
    """(user_id, badge_id) of badges whose condition a user's activity meets and that the user doesn't hold.

    ``badges`` is a fixed lookup table, so every user can be tried against all of its rows.
    """
    judged = F.broadcast(conditions(badges).where("problem is null").select(F.col("key_badge").alias("badge_id"), "category", *[F.col(m).alias(f"least_{m}") for m in MEASURES]))
    people = users.select(F.col("key_user").alias("user_id")).join(done, "user_id", "left").na.fill(0)
    counted: Column = F.when(F.col("category") == COUNTED[0], F.col(COUNTED[0])).when(F.col("category") == COUNTED[1], F.col(COUNTED[1])).when(F.col("category") == COUNTED[2], F.col(COUNTED[2]))
    reached = {"points": F.col("points"), "zones": F.col("zones"), "count": counted}
    met = people.crossJoin(judged)
    for name, value in reached.items():
        met = met.where(F.col(f"least_{name}").isNull() | (value.cast(WHOLE) >= F.col(f"least_{name}")))
    return met.select("user_id", "badge_id").join(held.select("user_id", "badge_id").distinct(), ["user_id", "badge_id"], "left_anti")


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def award_badges(users: DataFrame, badges: DataFrame, user_badges: DataFrame, signalements: DataFrame, collections: DataFrame, store: str, run: str, as_of) -> DataFrame:
    """Grant what is due at ``as_of`` and return the new grants: ``user_id, badge_id, earned_at``.

    ``store`` keeps ``user_badges/``, ``user_points/`` and ``notifications/`` from batch to batch. Points count
    badges held before ``as_of``, not those of this very batch, so a batch that is repeated
    grants nothing. Entries and notifications are added for all stored grants that have none yet,
    which also mends a batch that broke off. ``run`` is a fresh folder for the new grants and ``problems/``,
    the badges that can't be judged.
    """
    spark = users.sparkSession
    grants_path, points_path, notes_path = (os.path.join(store, name) for name in ("user_badges", "user_points", "notifications"))
    grant = T.StructType([f for f in user_badges.schema.fields if f.name in ("user_id", "badge_id", "earned_at")])
    stored = _stored(spark, grants_path, grant)
    before = user_badges.select("user_id", "badge_id", "earned_at").unionByName(stored.where(F.col("earned_at") < ts(as_of)))
    done = activity(signalements, collections, engagement.points_ledger(signalements, before, badges))
    due = eligible(users, badges, user_badges.select("user_id", "badge_id").unionByName(stored.select("user_id", "badge_id")), done)
    due.withColumn("earned_at", ts(as_of)).write.parquet(os.path.join(run, "granted"))
    new = spark.read.schema(grant).parquet(os.path.join(run, "granted"))
    new.write.mode("append").parquet(grants_path)
    conditions(badges).where("problem is not null").write.parquet(os.path.join(run, "problems"))

    stored = _stored(spark, grants_path, grant)
    entries = engagement.points_ledger(signalements.limit(0), stored, badges)
    told = engagement.badge_notifications(stored, badges)
    for rows, path, keys in ((entries, points_path, ["user_id", "reference_id"]), (told, notes_path, ["user_id", "badge_id"])):
        rows.join(_stored(spark, path, rows.schema).select(*keys), keys, "left_anti").write.mode("append").parquet(path)
    return new
