"""What sensors show between emptyings: fill cycles, jumps, state, and reports checked against readings.

Readings and emptyings of a container form one series by time. At equal times emptyings come
first, so a reading taken then already belongs to the new cycle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import PCT, fill_status
from ..functions.sequence import with_neighbours
from .ingest import MAX_JUMP, is_jump
from .readings import READING_COLS, distinct_readings

SERIES = ["at", "is_reading", "tie"]


def hours_between(start: Column, end: Column) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(3_600_000_000.0)


def level_series(history: DataFrame, collections: DataFrame, max_jump: int = MAX_JUMP) -> DataFrame:
    """Readings and emptyings as one series, each with what came just before it.

    One row per event: ``container_id, at, is_reading, tie`` (the key of the reading or emptying),
    ``level`` (the fill that it shows or leaves), the reading's own columns, ``previous`` (level and
    is_reading of the event before it), ``cycle`` (key_collection and emptied_at of the latest
    emptying before it) and ``is_jump``. A reading is a jump if it differs by more than
    ``max_jump`` from the level before it, or from 0 at the start; a jump sets the level too.
    Readings stored twice count once.
    """
    own = [c for c in READING_COLS if c not in ("key_history", "fill_rate", "is_outlier")]
    readings = distinct_readings(history).select(
        "container_id", F.col("measured_at").alias("at"), F.lit(True).alias("is_reading"), F.col("key_history").alias("tie"), F.col("fill_rate").alias("level"), *own)
    emptied = collections.select(
        "container_id", F.col("collected_at").alias("at"), F.lit(False).alias("is_reading"), F.col("key_collection").alias("tie"), F.col("fill_rate_after").cast(PCT).alias("level"))
    cycle = F.when(~F.col("is_reading"), F.struct(F.col("tie").alias("key_collection"), F.col("at").alias("emptied_at")))
    series = with_neighbours(
        readings.unionByName(emptied, allowMissingColumns=True), "container_id", SERIES, F.date_trunc("hour", "at"),
        before={"previous": F.struct("level", "is_reading"), "cycle": cycle})
    jump = is_jump(F.col("level"), F.coalesce("previous.level", F.lit(0).cast(PCT)), max_jump)
    return series.withColumn("is_jump", F.col("is_reading") & jump)


def rewritten_readings(series: DataFrame) -> DataFrame:
    """The readings of a level series in the stored shape, flagged by the level before each."""
    return series.where("is_reading").select(
        F.col("tie").alias("key_history"), "container_id", "device_id", F.col("level").alias("fill_rate"), "temperature", "battery_pct",
        F.col("is_jump").alias("is_outlier"), F.col("at").alias("measured_at"))


def latest_state(series: DataFrame, containers: DataFrame) -> DataFrame:
    """Each container's fill, status and time after its last reading or emptying; its stored ones if it has none."""
    last = series.groupBy(F.col("container_id").alias("key_container")).agg(F.max_by(F.struct("level", "at"), F.struct(*SERIES)).alias("_last"))
    fill = F.coalesce("_last.level", "fill_rate").cast(PCT)
    return containers.join(last, "key_container", "left").select(
        "key_container", fill.alias("fill_rate"), fill_status(fill).alias("status"), F.coalesce("_last.at", "last_updated").alias("last_updated"))


def fill_cycles(series: DataFrame, collections: DataFrame, containers: DataFrame) -> DataFrame:
    """One row per emptying: the cycle that it opens, up to the container's next emptying.

    ``readings`` and ``jumps`` count the cycle's. ``hours_to_threshold`` runs from the emptying to
    the first reading above the container's threshold that isn't a jump and directly follows a
    reading that isn't above; it is NULL without one, or if the container is unknown.
    """
    limits = containers.select(F.col("key_container").alias("container_id"), F.col("fill_threshold_pct").alias("_limit"))
    passed = F.col("is_reading") & ~F.col("is_jump") & (F.col("level") > F.col("_limit")) & F.col("previous.is_reading") & (F.col("previous.level") <= F.col("_limit"))
    cycles = series.where("cycle is not null").join(limits, "container_id", "left").groupBy(F.col("cycle.key_collection").alias("key_collection")).agg(
        F.count_if("is_reading").alias("readings"), F.count_if("is_jump").alias("jumps"),
        F.min(F.when(passed, F.col("at"))).alias("_passed"), F.min(F.when(~F.col("is_reading"), F.col("at"))).alias("ended_at"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return collections.join(cycles, "key_collection", "left").select(
        "key_collection", "container_id", F.col("collected_at").alias("emptied_at"), "ended_at", count("readings"), count("jumps"),
        hours_between(F.col("collected_at"), F.col("_passed")).alias("hours_to_threshold"))


def report_followup(reports: DataFrame, history: DataFrame, collections: DataFrame, containers: DataFrame) -> DataFrame:
    """Each report on a container with the fill that its sensor showed, and the next emptying.

    The reading is the latest one at or before the report that isn't flagged as an outlier. The
    report is ``confirmed`` if that fill is above the container's threshold; NULL without a reading
    or a known container. The emptying is the first one strictly after the report.
    """
    about = reports.where("container_id is not null")
    event = lambda rows, at, order, tie, **columns: rows.select(
        "container_id", F.col(at).alias("at"), F.lit(order).alias("kind"), F.col(tie).alias("tie"), *[F.col(c).alias(n) for n, c in columns.items()])
    named = about.select("container_id").distinct()
    events = event(history.where("not is_outlier").join(named, "container_id", "left_semi"), "measured_at", 0, "key_history", fill="fill_rate")
    events = events.unionByName(event(collections.join(named, "container_id", "left_semi"), "collected_at", 1, "key_collection", emptied="collected_at"), allowMissingColumns=True)
    events = events.unionByName(event(about, "created_at", 2, "key_signalement"), allowMissingColumns=True)
    found = with_neighbours(
        events, "container_id", ["at", "kind", "tie"], F.date_trunc("hour", "at"), before={"fill_rate_at_report": F.col("fill")}, after={"emptied_at": F.col("emptied")})
    limits = containers.select(F.col("key_container").alias("container_id"), "fill_threshold_pct")
    return found.where("kind = 2").join(limits, "container_id", "left").select(
        F.col("tie").alias("key_signalement"), "container_id", F.col("fill_rate_at_report").cast(PCT).alias("fill_rate_at_report"),
        (F.col("fill_rate_at_report") > F.col("fill_threshold_pct")).alias("confirmed"), "emptied_at", hours_between(F.col("at"), F.col("emptied_at")).alias("hours_to_emptying"))
