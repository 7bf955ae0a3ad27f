"""Collection rounds: listing, detail, field sheets and route analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import date, format_fixed, ts_between_dates
from ..functions.sequence import global_row_number

DASH = "—"


def route_page(
    routes: DataFrame,
    zone_id=None,
    team_id=None,
    status=None,
    date_from=None,
    date_to=None,
    page: int = 1,
    per_page: int = 20,
) -> DataFrame:
    """One page of routes, newest scheduled first (NULL dates first), then by key."""
    if not 1 <= int(per_page) <= 100:
        raise ValueError("per_page must lie between 1 and 100")
    per_page = int(per_page)
    page = max(1, int(page))
    rows = routes
    if zone_id is not None:
        rows = rows.where(F.col("zone_id") == zone_id)
    if team_id is not None:
        rows = rows.where(F.col("team_id") == team_id)
    if status is not None:
        rows = rows.where(F.col("status") == status)
    if date_from is not None:
        rows = rows.where(F.col("scheduled_at") >= date(date_from))
    if date_to is not None:
        rows = rows.where(F.col("scheduled_at") <= date(date_to))
    rows = rows.select("key_route", "name", "scheduled_at", "distance_m")
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    order = [F.desc_nulls_first("scheduled_at"), F.asc("key_route")]
    first = (page - 1) * per_page
    top = rows.orderBy(*order).limit(first + per_page)
    ranked = global_row_number(top, F.lit(0), order, name="_pos").where(F.col("_pos") > first)
    return ranked.crossJoin(total).select(
        (F.col("_pos") - first).cast("int").alias("position"), "key_route", "name", "scheduled_at", "distance_m", "total"
    )


STEP_FIELDS = ("key_step", "container_id", "step_order", "collected", "collected_at", "volume_collected_l")


def route_detail(routes: DataFrame, steps: DataFrame) -> DataFrame:
    """Every route with its GeoJSON path and its steps in ``step_order`` (``[]`` without steps).

    A route's stop list is small, so it is gathered per route with ``collect_list``.
    """
    per_route = steps.groupBy(F.col("route_id").alias("key_route")).agg(
        F.array_sort(F.collect_list(F.struct(*STEP_FIELDS)), lambda a, b: F.when(
            a["step_order"] < b["step_order"], -1).when(a["step_order"] > b["step_order"], 1).otherwise(
            F.when(a["key_step"] < b["key_step"], -1).when(a["key_step"] > b["key_step"], 1).otherwise(0))
        ).alias("steps")
    )
    path = F.when(
        F.col("path").isNotNull(),
        F.to_json(F.struct(F.lit("LineString").alias("type"), F.col("path").alias("coordinates"))),
    )
    empty = F.array().cast(per_route.schema["steps"].dataType)
    return routes.join(per_route, "key_route", "left").select(
        "key_route", "zone_id", "team_id", "name", "status", "scheduled_at", "distance_m",
        path.alias("path"),
        F.coalesce(F.col("steps"), empty).alias("steps"),
    )


def route_sheets(routes: DataFrame, steps: DataFrame) -> DataFrame:
    """Printable field-sheet rows, one per route step, with display strings."""
    r = routes.select(
        "key_route",
        F.coalesce(F.col("name"), F.col("key_route").cast("string")).alias("route_label"),
        F.coalesce(F.date_format("scheduled_at", "yyyy-MM-dd"), F.lit(DASH)).alias("route_date"),
        F.coalesce(format_fixed(F.col("distance_m") / 1000, 2), F.lit(DASH)).alias("distance_km"),
    )
    s = steps.select(
        F.col("route_id").alias("key_route"),
        "key_step",
        F.col("step_order").cast("string").alias("step"),
        F.col("container_id").cast("string").alias("container"),
        F.when(F.col("collected"), F.lit("Yes")).otherwise(F.lit("No")).alias("collected"),
        F.coalesce(format_fixed(F.col("volume_collected_l"), 1), F.lit(DASH)).alias("volume"),
        F.coalesce(F.date_format("collected_at", "HH:mm"), F.lit(DASH)).alias("collected_time"),
    )
    return s.join(r, "key_route").select(
        "key_route", "key_step", "route_label", "route_date", "distance_km", "step", "container", "collected", "volume",
        "collected_time",
    )


def _routes_in(routes: DataFrame, start: str, end: str) -> DataFrame:
    return routes.where(F.col("scheduled_at").between(date(start), date(end)))


def route_stats(routes: DataFrame, collections: DataFrame, containers: DataFrame, start: str, end: str) -> DataFrame:
    """Global figures over routes scheduled in the period; each route's distance counts once."""
    r = _routes_in(routes, start, end).select("key_route", "distance_m")
    dims = containers.select(F.col("key_container").alias("container_id"), "fill_threshold_pct")
    per_route = (
        collections.where(F.col("route_id").isNotNull())
        .join(dims, "container_id", "left")
        .groupBy(F.col("route_id").alias("key_route"))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count_if(F.col("fill_rate_before") > F.col("fill_threshold_pct")).alias("_over"),
        )
    )
    agg = r.join(per_route, "key_route", "left").agg(
        F.count(F.lit(1)).alias("total_routes"),
        (F.coalesce(F.sum("distance_m"), F.lit(0)) / 1000).cast("double").alias("total_distance_km"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("total_collections"),
        F.coalesce(F.sum("_over"), F.lit(0)).alias("overflows_avoided"),
    )
    avg = F.when(F.col("total_routes") == 0, F.lit(0.0)).otherwise(
        F.round(F.col("total_collections").cast("decimal(38,6)") / F.col("total_routes"), 1).cast("double")
    )
    return agg.select("total_routes", "total_distance_km", "total_collections", avg.alias("avg_containers_per_route"), "overflows_avoided")


def route_performance(routes: DataFrame, collections: DataFrame, steps: DataFrame, start: str, end: str) -> DataFrame:
    """Per route in the period: km, litres collected and step count, each pre-aggregated."""
    r = _routes_in(routes, start, end).select(F.col("key_route").alias("route_id"), "distance_m")
    vol = collections.groupBy("route_id").agg(F.sum("volume_collected_l").alias("_vol"))
    cnt = steps.groupBy("route_id").agg(F.count(F.lit(1)).alias("_steps"))
    return r.join(vol, "route_id", "left").join(cnt, "route_id", "left").select(
        "route_id",
        F.coalesce(F.col("distance_m") / 1000, F.lit(0)).cast("double").alias("distance_km"),
        F.coalesce(F.col("_vol"), F.lit(0)).cast("double").alias("volume_collected_l"),
        F.coalesce(F.col("_steps"), F.lit(0)).alias("container_count"),
    )


def costs_roi(
    routes: DataFrame, start: str, end: str, cost_per_km=1.20, savings_rate=0.20, co2_per_km=0.27, by=()
) -> DataFrame:
    """Monthly cost, savings and CO2 of finished routes, in exact decimals; for each value of ``by``, if given."""
    from ..functions.exprs import dec

    r = _routes_in(routes, start, end).where(F.col("status") == "terminee")
    per = r.groupBy(*by, F.date_format("scheduled_at", "yyyy-MM").alias("month")).agg(
        (F.coalesce(F.sum("distance_m"), F.lit(0)) / 1000).alias("_km")
    )
    km = F.col("_km")
    return per.select(
        *by,
        "month",
        km.cast("double").alias("distance_km"),
        F.round(km * dec(cost_per_km), 2).cast("double").alias("total_cost"),
        F.round(km * dec(savings_rate) * dec(cost_per_km), 2).cast("double").alias("estimated_savings"),
        F.round(km * dec(savings_rate) * dec(co2_per_km), 1).cast("double").alias("co2_saved_kg"),
    )


def collection_efficiency(routes: DataFrame, steps: DataFrame, collections: DataFrame) -> DataFrame:
    """Per route: litres collected per kilometre, and the share of its stops that were collected.

    Litres are those of the route's collections. A ratio is NULL without a distance above 0, or without stops.
    """
    litres = collections.groupBy("route_id").agg(F.sum("volume_collected_l").alias("_litres"))
    stops = steps.groupBy("route_id").agg(F.count("*").alias("_stops"), F.count_if("collected").alias("_done"))
    found = routes.select(F.col("key_route").alias("route_id"), (F.col("distance_m").cast("double") / 1000).alias("distance_km")).join(
        litres, "route_id", "left").join(stops, "route_id", "left").select(
        "route_id", "distance_km", F.coalesce("_litres", F.lit(0)).cast("double").alias("volume_collected_l"),
        F.coalesce("_stops", F.lit(0)).alias("stops"), F.coalesce("_done", F.lit(0)).alias("stops_collected"))
    per_km = F.when(F.col("distance_km") > 0, F.col("volume_collected_l") / F.col("distance_km"))
    return found.select(
        "route_id", "distance_km", "volume_collected_l", per_km.alias("litres_per_km"), "stops", "stops_collected",
        F.when(F.col("stops") > 0, 100 * F.col("stops_collected") / F.col("stops")).alias("collected_pct"))
