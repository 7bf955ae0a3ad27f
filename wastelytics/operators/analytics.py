"""Dashboard and report analytics over facts, rollups and the fleet snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import date, mean_half_up, ts_between_dates
from ..functions.sequence import global_row_number
from .readings import distinct_readings

NO_NAME = "—"


def _d(x: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(x) if isinstance(x, str) else x


def previous_period(start: str | dt.date, end: str | dt.date) -> tuple[dt.date, dt.date]:
    """The equally long period ending the day before ``start``."""
    s, e = _d(start), _d(end)
    length = (e - s).days + 1
    return s - dt.timedelta(days=length), s - dt.timedelta(days=1)


def overflow_readings(history: DataFrame, containers: DataFrame) -> DataFrame:
    """Clean readings (one per container and time) strictly above their container's threshold."""
    readings = distinct_readings(history.where(~F.col("is_outlier")), ("key_history", "fill_rate"))
    dims = containers.select(F.col("key_container").alias("container_id"), "fill_threshold_pct")
    return readings.join(dims, "container_id").where(F.col("fill_rate") > F.col("fill_threshold_pct"))


def variation(cur: F.Column, prev: F.Column) -> F.Column:
    """The change from ``prev`` to ``cur`` in percent with one decimal; 0 if there was nothing before."""
    ratio = F.try_divide((cur - prev).cast("decimal(38,6)") * 100, prev.cast("decimal(38,6)"))
    return F.when(prev == 0, F.lit(0.0)).otherwise(F.round(ratio, 1).cast("double"))


def dashboard_kpis(
    collections: DataFrame,
    containers: DataFrame,
    history: DataFrame,
    daily: DataFrame,
    routes: DataFrame,
    start: str,
    end: str,
    fleet: DataFrame | None = None,
) -> DataFrame:
    """Six indicators with their value for the period, the previous period and the change.

    The active containers are those of the whole ``fleet``, if the other tables hold one zone. Each fact is scanned once for both periods with conditional aggregates.
    """
    ps, pe = previous_period(start, end)
    s, e = _d(start), _d(end)
    cur_c, prev_c = ts_between_dates(F.col("collected_at"), s, e), ts_between_dates(F.col("collected_at"), ps, pe)
    coll = collections.where(cur_c | prev_c).agg(
        F.coalesce(F.sum(F.when(cur_c, F.col("volume_collected_l"))), F.lit(0)).alias("v_cur"),
        F.coalesce(F.sum(F.when(prev_c, F.col("volume_collected_l"))), F.lit(0)).alias("v_prev"),
        F.count_if(cur_c).alias("n_cur"),
        F.count_if(prev_c).alias("n_prev"),
    )
    cur_d, prev_d = F.col("day_bucket").between(date(s), date(e)), F.col("day_bucket").between(date(ps), date(pe))
    fill = daily.where(cur_d | prev_d).agg(
        mean_half_up(F.sum(F.when(cur_d, F.col("avg_fill_rate"))), F.count(F.when(cur_d, F.col("avg_fill_rate")))).alias("f_cur"),
        mean_half_up(F.sum(F.when(prev_d, F.col("avg_fill_rate"))), F.count(F.when(prev_d, F.col("avg_fill_rate")))).alias("f_prev"),
    )
    cur_h, prev_h = ts_between_dates(F.col("measured_at"), s, e), ts_between_dates(F.col("measured_at"), ps, pe)
    over = overflow_readings(history.where(cur_h | prev_h), containers).agg(
        F.count_if(cur_h).alias("o_cur"), F.count_if(prev_h).alias("o_prev")
    )
    cur_r, prev_r = F.col("scheduled_at").between(date(s), date(e)), F.col("scheduled_at").between(date(ps), date(pe))
    dist = routes.where(cur_r | prev_r).agg(
        F.coalesce(F.sum(F.when(cur_r, F.col("distance_m"))), F.lit(0)).alias("d_cur"),
        F.coalesce(F.sum(F.when(prev_r, F.col("distance_m"))), F.lit(0)).alias("d_prev"),
    )
    active = (containers if fleet is None else fleet).where(F.col("is_active")).agg(F.count(F.lit(1)).alias("a"))
    one = coll.crossJoin(fill).crossJoin(over).crossJoin(dist).crossJoin(active)
    rows = [
        ("volume_collected_l", F.col("v_cur"), F.col("v_prev")),
        ("collection_count", F.col("n_cur"), F.col("n_prev")),
        ("avg_fill_rate_pct", F.coalesce(F.col("f_cur"), F.lit(0)), F.coalesce(F.col("f_prev"), F.lit(0))),
        ("overflow_count", F.col("o_cur"), F.col("o_prev")),
        ("total_distance_km", F.col("d_cur") / 1000, F.col("d_prev") / 1000),
        ("active_containers", F.col("a"), F.col("a")),
    ]
    structs = [
        F.struct(
            F.lit(k).alias("kpi"),
            c.cast("double").alias("value"),
            p.cast("double").alias("previous_value"),
            (F.lit(0.0) if k == "active_containers" else variation(c, p)).alias("variation_pct"),
        )
        for k, c, p in rows
    ]
    return one.select(F.inline(F.array(*structs)))


def _typed_collections(collections: DataFrame, containers: DataFrame, types: DataFrame) -> DataFrame:
    dims = containers.select(F.col("key_container").alias("container_id"), "type_id")
    names = F.broadcast(types.select(F.col("key_type").alias("type_id"), F.col("name").alias("_type")))
    return collections.join(dims, "container_id").join(names, "type_id", "left").withColumn(
        "type", F.coalesce(F.col("_type"), F.lit("Unknown"))
    )


def volume_evolution(
    collections: DataFrame, containers: DataFrame, types: DataFrame, type_names: list[str], start: str, end: str
) -> DataFrame:
    """Litres per date, one column per waste type (``type_names`` then ``Unknown``).

    A date/type pair without collections stays NULL. ``type_names`` come from the fixed
    type lookup, so the pivot needs no extra pass to discover its values.
    """
    rows = _typed_collections(collections.where(ts_between_dates(F.col("collected_at"), start, end)), containers, types)
    values = [*type_names, "Unknown"]
    pivoted = rows.groupBy(F.to_date("collected_at").alias("date")).pivot("type", values).agg(
        F.sum("volume_collected_l")
    )
    return pivoted.select("date", *[F.col(f"`{v}`").cast("double").alias(v) for v in values])


def type_distribution(containers: DataFrame, types: DataFrame, zone_id=None) -> DataFrame:
    """Count and share (r1) of active containers per type name; NULL type is ``Unknown``."""
    a = containers.where(F.col("is_active"))
    if zone_id is not None:
        a = a.where(F.col("zone_id") == zone_id)
    names = F.broadcast(types.select(F.col("key_type").alias("type_id"), F.col("name").alias("_type")))
    per = a.join(names, "type_id", "left").groupBy(F.coalesce(F.col("_type"), F.lit("Unknown")).alias("type")).agg(
        F.count(F.lit(1)).alias("count")
    )
    total = a.agg(F.count(F.lit(1)).alias("_total"))
    return per.crossJoin(total).select(
        "type",
        "count",
        F.round(F.col("count").cast("decimal(38,6)") * 100 / F.col("_total"), 1).cast("double").alias("pct"),
    ).orderBy(F.desc("count"), "type")


def zone_collections(zones: DataFrame, containers: DataFrame, collections: DataFrame, start: str, end: str) -> DataFrame:
    """Collections and litres per stored zone of the collected container, by volume."""
    rows = collections.where(ts_between_dates(F.col("collected_at"), start, end))
    dims = containers.where(F.col("zone_id").isNotNull()).select(F.col("key_container").alias("container_id"), "zone_id")
    per = rows.join(dims, "container_id").groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("collection_count"),
        F.coalesce(F.sum("volume_collected_l"), F.lit(0)).cast("double").alias("volume_l"),
    )
    z = F.broadcast(zones.select(F.col("key_zone").alias("zone_id"), F.col("name").alias("zone_name")))
    return per.join(z, "zone_id", "left").select("zone_id", "zone_name", "collection_count", "volume_l").orderBy(
        F.desc("volume_l"), "zone_id"
    )


def incident_timeline(signalements: DataFrame, alerts: DataFrame, start: str, end: str) -> DataFrame:
    """Citizen reports and threshold-breach alerts in ``[start, end]`` (dates), newest first."""
    reports = signalements.where(ts_between_dates(F.col("created_at"), start, end)).select(
        F.col("created_at").alias("timestamp"),
        F.lit("signalement").alias("type"),
        "zone_id",
        "container_id",
        "description",
        F.lit(None).cast("string").alias("content"),
    )
    notes = alerts.where(ts_between_dates(F.col("created_at"), start, end)).select(
        F.col("created_at").alias("timestamp"),
        F.col("type"),
        F.lit(None).cast("long").alias("zone_id"),
        "container_id",
        F.col("title").alias("description"),
        "content",
    )
    return reports.unionByName(notes).orderBy(F.desc("timestamp"))


def report_summary(
    containers: DataFrame, collections: DataFrame, history: DataFrame, daily: DataFrame, start: str, end: str, fleet: DataFrame | None = None
) -> DataFrame:
    """One row of report figures for ``[start, end]``; the active count ignores the period and is that
    of the whole ``fleet``, if the other tables hold one zone."""
    coll = collections.where(ts_between_dates(F.col("collected_at"), start, end)).agg(
        F.count(F.lit(1)).alias("collection_count"),
        F.coalesce(F.sum("volume_collected_l"), F.lit(0)).cast("double").alias("volume_l"),
    )
    days = daily.where(F.col("day_bucket").between(date(start), date(end))).agg(
        F.coalesce(mean_half_up(F.sum("avg_fill_rate"), F.count("avg_fill_rate")), F.lit(0)).cast("double").alias("avg_fill_rate")
    )
    over = overflow_readings(history.where(ts_between_dates(F.col("measured_at"), start, end)), containers).agg(
        F.count(F.lit(1)).alias("overflow_count")
    )
    active = (containers if fleet is None else fleet).where(F.col("is_active")).agg(F.count(F.lit(1)).alias("active_containers"))
    return active.crossJoin(coll).crossJoin(days).crossJoin(over).select(
        "active_containers", "collection_count", "volume_l", "avg_fill_rate", "overflow_count"
    )


def report_top_zones(zones: DataFrame, containers: DataFrame, collections: DataFrame, start: str, end: str, k: int = 10) -> DataFrame:
    """The ``k`` zone names with the most litres collected; namesakes merge, no name is '—'."""
    rows = collections.where(ts_between_dates(F.col("collected_at"), start, end))
    dims = containers.select(F.col("key_container").alias("container_id"), "zone_id")
    z = F.broadcast(zones.select(F.col("key_zone").alias("zone_id"), F.col("name").alias("_name")))
    per = (
        rows.join(dims, "container_id", "left")
        .join(z, "zone_id", "left")
        .groupBy(F.coalesce(F.col("_name"), F.lit(NO_NAME)).alias("zone_name"))
        .agg(
            F.count(F.lit(1)).alias("collection_count"),
            F.coalesce(F.sum("volume_collected_l"), F.lit(0)).cast("double").alias("volume_l"),
        )
    )
    # A top-k report: the limit is the feature. Names are few (zones are a fixed table).
    top = per.orderBy(F.desc("volume_l"), "zone_name").limit(k)
    ranked = global_row_number(top, F.lit(0), [F.desc("volume_l"), "zone_name"])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "zone_name", "collection_count", "volume_l")
