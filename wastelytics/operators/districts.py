"""Figures of whole districts: days, periods, reports and the hours in which containers fill fastest.

Period figures come from one small table with a row per district and day, so any number of
periods and districts costs a single pass over the readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import PCT, mean_half_up, ts
from ..functions.sequence import with_neighbours
from .analytics import NO_NAME, variation
from .readings import distinct_readings

PERIOD = ["zone_id", "period_start", "period_end"]
HOUR = 3_600_000_000  # microseconds
WEEK = 168  # hours
MAX_FALL = 40  # percentage points; a larger fall between two readings is an emptying nobody recorded


def container_days(history: DataFrame, containers: DataFrame) -> DataFrame:
    """Per known container and date: its mean clean fill (two places) and its readings above the threshold."""
    readings = distinct_readings(history.where(~F.col("is_outlier")), ("key_history", "fill_rate"))
    boxes = containers.select(F.col("key_container").alias("container_id"), "zone_id", "fill_threshold_pct")
    return readings.join(boxes, "container_id").groupBy("container_id", F.to_date("measured_at").alias("day")).agg(
        F.first("zone_id").alias("zone_id"),
        mean_half_up(F.sum("fill_rate"), F.count("fill_rate")).alias("avg_fill_rate"),
        F.count_if(F.col("fill_rate") > F.col("fill_threshold_pct")).alias("overflow_count"),
    )


def zone_fill_trend(history: DataFrame, containers: DataFrame, zones: DataFrame) -> DataFrame:
    """Each district's mean fill by day, and its change against the same weekday of the week before.

    A district's mean counts each container-day once. Containers without a known district are left out.
    """
    days = container_days(history, containers).groupBy("zone_id", "day").agg(
        mean_half_up(F.sum("avg_fill_rate"), F.count("avg_fill_rate")).alias("avg_fill_rate"))
    before = days.select("zone_id", F.date_add("day", 7).alias("day"), F.col("avg_fill_rate").alias("previous_week"))
    names = F.broadcast(zones.select(F.col("key_zone").alias("zone_id"), F.col("name").alias("zone_name")))
    return days.join(names, "zone_id").join(before, ["zone_id", "day"], "left").select(
        "zone_id", "day", "zone_name", "avg_fill_rate", "previous_week", (F.col("avg_fill_rate") - F.col("previous_week")).cast(PCT).alias("change"))


def filling_intervals(history: DataFrame, collections: DataFrame) -> DataFrame:
    """Pairs of consecutive clean readings of a container without an emptying between them.

    ``container_id``, ``start`` and ``end`` (microseconds since 1970) and ``rise``, the change in
    fill. An emptying at the time of the first reading comes before it, one at that of the second between them.
    """
    readings = distinct_readings(history.where(~F.col("is_outlier")), ("key_history", "fill_rate")).select(
        "container_id", F.col("measured_at").alias("at"), F.lit(True).alias("is_reading"), F.col("fill_rate").alias("level"))
    emptied = collections.select("container_id", F.col("collected_at").alias("at"), F.lit(False).alias("is_reading"), F.lit(None).cast(PCT).alias("level"))
    series = with_neighbours(
        readings.unionByName(emptied), "container_id", ["at", "is_reading"], F.date_trunc("hour", "at"),
        before={"previous": F.when(F.col("is_reading"), F.struct("at", "level")), "emptied_at": F.when(~F.col("is_reading"), F.col("at"))})
    kept = series.where("is_reading and previous is not null and (emptied_at is null or emptied_at <= previous.at)")
    micros = lambda at: F.timestamp_diff("MICROSECOND", ts("1970-01-01"), F.col(at))
    rise = F.col("level") - F.col("previous.level")
    return kept.where(rise >= -MAX_FALL).select("container_id", micros("previous.at").alias("start"), micros("at").alias("end"), rise.cast("double").alias("rise"))


def hours_touched(start: Column, end: Column) -> Column:
    """The hours since 1970 in which an interval has time, with that time in hours.

    Whole weeks touch every hour of the week alike. They are folded into the first one, so even an
    interval of years gives at most two weeks of entries.
    """
    weeks = F.floor((end - start) / F.lit(WEEK * HOUR))
    rest = end - weeks * F.lit(WEEK * HOUR)
    first = F.floor(start / F.lit(HOUR))
    inside = lambda h: (F.least(rest, (h + 1) * F.lit(HOUR)) - F.greatest(start, h * F.lit(HOUR))) / F.lit(float(HOUR))
    entry = lambda h, hours: F.struct(h.alias("hour"), hours.cast("double").alias("hours"))
    parts = F.when(rest > start, F.transform(F.sequence(first, F.floor((rest - 1) / F.lit(HOUR))), lambda h: entry(h, inside(h))))
    whole = F.when(weeks > 0, F.transform(F.sequence(first, first + WEEK - 1), lambda h: entry(h, weeks)))
    return F.concat(F.coalesce(parts, F.array()), F.coalesce(whole, F.array()))


def peak_patterns(history: DataFrame, containers: DataFrame, collections: DataFrame, zones: DataFrame) -> DataFrame:
    """Litres that arrive per container and hour, by district, weekday (Monday = 1) and hour of the day.

    The litres between two readings are spread evenly over the time between them. ``peak_rank`` 1 is
    the hour of the week in which the district's containers fill fastest.
    """
    known = F.broadcast(zones.select(F.col("key_zone").alias("zone_id")))
    boxes = containers.join(known, "zone_id").select(F.col("key_container").alias("container_id"), "zone_id", F.col("capacity_liters").cast("double").alias("_capacity"))
    gaps = filling_intervals(history, collections).join(boxes, "container_id")
    rate = F.col("_capacity") * F.col("rise") / 100 / ((F.col("end") - F.col("start")) / F.lit(float(HOUR)))
    cells = gaps.select("zone_id", rate.alias("_rate"), F.inline(hours_touched(F.col("start"), F.col("end"))))
    weekday = F.pmod(F.floor(F.col("hour") / 24) + 3, F.lit(7)) + 1  # 1970 began on a Thursday
    found = cells.groupBy("zone_id", weekday.cast("int").alias("day_of_week"), F.pmod("hour", F.lit(24)).cast("int").alias("hour_of_day")).agg(
        F.sum("hours").alias("container_hours"), F.sum(F.col("_rate") * F.col("hours")).alias("litres"))
    found = found.withColumn("litres_per_hour", F.col("litres") / F.col("container_hours"))
    fastest = Window.partitionBy("zone_id").orderBy(F.desc("litres_per_hour"), "day_of_week", "hour_of_day")
    return found.withColumn("peak_rank", F.row_number().over(fastest))


def zone_days(days: DataFrame, containers: DataFrame, collections: DataFrame) -> DataFrame:
    """One row per district and date with what period figures need; ``days`` are container days.

    Rows without a district hold the rest: containers without one, and collections of unknown containers.
    """
    boxes = containers.select(F.col("key_container").alias("container_id"), "zone_id")
    emptied = collections.groupBy("container_id", F.to_date("collected_at").alias("day")).agg(
        F.count("*").alias("collection_count"), F.sum("volume_collected_l").alias("volume_l"))
    rows = days.unionByName(emptied.join(boxes, "container_id", "left"), allowMissingColumns=True)
    return rows.groupBy("zone_id", "day").agg(
        F.sum("avg_fill_rate").alias("fill_sum"), F.count("avg_fill_rate").alias("fill_days"),
        *[F.sum(c).alias(c) for c in ("overflow_count", "collection_count", "volume_l")])


def period_figures(periods: DataFrame, days: DataFrame) -> DataFrame:
    """``periods`` with the figures of each: ``collection_count, volume_l, avg_fill_rate, overflow_count``.

    A period has ``zone_id`` (NULL: everything, also what has no district), ``period_start`` and
    ``period_end``, both inclusive. Equal periods are worked out once. Missing values, periods that
    end before they start and NULL dates give 0.
    """
    sums = ["fill_sum", "fill_days", "overflow_count", "collection_count", "volume_l"]
    everything = days.groupBy("day").agg(*[F.sum(c).alias(c) for c in sums])
    scopes = days.where("zone_id is not null").unionByName(everything, allowMissingColumns=True).withColumnRenamed("zone_id", "_zone")
    wanted = periods.select(*PERIOD).where("period_start <= period_end").distinct()
    dated = wanted.withColumn("day", F.explode(F.sequence("period_start", "period_end")))
    found = dated.join(scopes, (dated["day"] == scopes["day"]) & dated["zone_id"].eqNullSafe(scopes["_zone"])).groupBy(*PERIOD).agg(*[F.sum(c).alias(c) for c in sums])
    found = found.select(
        *[F.col(c).alias(f"_{c}") for c in PERIOD], "collection_count", "volume_l", mean_half_up(F.col("fill_sum"), F.col("fill_days")).alias("avg_fill_rate"), "overflow_count")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PERIOD]
    figures = ["collection_count", "volume_l", "avg_fill_rate", "overflow_count"]
    return periods.join(found, same[0] & same[1] & same[2], "left").select(*periods.columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in figures])


def top_zone_names(periods: DataFrame, days: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """For each distinct period, ``top_zones``: the ``k`` district names with the most litres, largest first.

    Districts that share a name count together, and what has none counts as '—'.
    """
    names = F.broadcast(zones.select(F.col("key_zone").alias("_zone"), F.col("name").alias("_name")))
    litres = days.where("collection_count > 0").withColumnRenamed("zone_id", "_zone").join(names, "_zone", "left")
    litres = litres.select("day", "_zone", F.coalesce("_name", F.lit(NO_NAME)).alias("zone_name"), "collection_count", F.coalesce("volume_l", F.lit(0)).alias("volume_l"))
    dated = periods.select(*PERIOD).where("period_start <= period_end").distinct().withColumn("day", F.explode(F.sequence("period_start", "period_end")))
    per = dated.join(litres, "day").where("zone_id is null or zone_id = _zone").groupBy(*PERIOD, "zone_name").agg(
        F.sum("collection_count").alias("collection_count"), F.sum("volume_l").cast("double").alias("volume_l"))
    best = F.row_number().over(Window.partitionBy(*PERIOD).orderBy(F.desc("volume_l"), "zone_name"))
    entry = F.struct(F.col("rank"), "zone_name", "collection_count", "volume_l")
    return per.withColumn("rank", best).where(F.col("rank") <= k).groupBy(*PERIOD).agg(F.sort_array(F.collect_list(entry)).alias("top_zones"))


def zone_dashboards(zones: DataFrame, containers: DataFrame, routes: DataFrame, days: DataFrame, now: tuple, before: tuple) -> DataFrame:
    """Six indicators per district for the period ``now``, with the period ``before`` and the change.

    Periods are ``(first, last)`` dates. Distances are those of the district's own routes; the
    active containers are the whole fleet's.
    """
    span = lambda period, name: F.struct(*[F.lit(d).cast("date").alias(n) for d, n in zip(period, PERIOD[1:])], F.lit(name).alias("_when"))
    periods = zones.select(F.col("key_zone").alias("zone_id"), F.inline(F.array(span(now, "value"), span(before, "previous"))))
    driven = routes.groupBy("zone_id", F.col("scheduled_at").alias("_day")).agg(F.sum("distance_m").alias("_m"))
    metres = periods.join(driven, "zone_id").where("_day between period_start and period_end").groupBy("zone_id", "_when").agg(F.sum("_m").alias("_m"))
    active = containers.where("is_active").agg(F.count("*").alias("_active"))
    figures = period_figures(periods, days).join(metres, ["zone_id", "_when"], "left").crossJoin(F.broadcast(active))
    kpis = {
        "volume_collected_l": "volume_l", "collection_count": "collection_count", "avg_fill_rate_pct": "avg_fill_rate", "overflow_count": "overflow_count",
        "total_distance_km": "coalesce(_m, 0) / 1000", "active_containers": "_active"}
    long = figures.select("zone_id", "_when", F.inline(F.array(*[F.struct(F.lit(k).alias("kpi"), F.expr(v).cast("decimal(30,6)").alias("_v")) for k, v in kpis.items()])))
    pick = lambda name: F.max(F.when(F.col("_when") == name, F.col("_v")))
    return long.groupBy("zone_id", "kpi").agg(pick("value").alias("_now"), pick("previous").alias("_before")).select(
        "zone_id", "kpi", F.col("_now").cast("double").alias("value"), F.col("_before").cast("double").alias("previous_value"),
        variation(F.col("_now"), F.col("_before")).alias("variation_pct"))
