"""Fleet queries over the container snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import floor_div, mean_half_up
from ..functions.sequence import global_row_number
from .readings import distinct_readings


def latest_reading(history: DataFrame, cols=("key_history", "fill_rate", "battery_pct", "is_outlier")) -> DataFrame:
    """Each container's latest stored reading (greatest ``measured_at``, then key), outliers included.

    ``max_by`` is a partial aggregate: every task keeps one candidate per container, so a
    hot container costs no more than any other.
    """
    packed = F.max_by(F.struct("measured_at", *cols), F.struct("measured_at", "key_history"))
    return history.groupBy("container_id").agg(packed.alias("_r")).select(
        "container_id", *[F.col("_r." + c).alias(c) for c in ["measured_at", *cols]]
    )


def container_detail(containers: DataFrame, history: DataFrame) -> DataFrame:
    """Every active container with its latest reading, or NULLs when it has none."""
    last = latest_reading(history).select(
        F.col("container_id").alias("key_container"),
        F.col("key_history").alias("last_key_history"),
        F.col("measured_at").alias("last_measured_at"),
        F.col("fill_rate").alias("last_fill_rate"),
        F.col("battery_pct").alias("last_battery_pct"),
        F.col("is_outlier").alias("last_is_outlier"),
    )
    active = containers.where(F.col("is_active")).select("key_container", "fill_rate", "status", "zone_id")
    return active.join(last, "key_container", "left")


def critical_containers(containers: DataFrame) -> DataFrame:
    """Active containers whose stored fill exceeds their own threshold, fullest first."""
    hits = containers.where(F.col("is_active") & (F.col("fill_rate") > F.col("fill_threshold_pct")))
    # Buckets of equal fill (at most 10,001 values) spread the ranking over many tasks.
    ranked = global_row_number(hits, -F.col("fill_rate"), [F.desc("fill_rate"), "key_container"])
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "key_container",
        "fill_rate",
        "fill_threshold_pct",
        "status",
        "zone_id",
    )


def container_stats(containers: DataFrame) -> DataFrame:
    """One-row summary of the active fleet; zeros when there is no active container."""
    a = containers.where(F.col("is_active"))
    n = F.count(F.lit(1))
    agg = a.agg(
        n.alias("total_active"),
        F.sum("fill_rate").alias("_sum"),
        # Twice the median in cents is an integer, so the half-up rounding stays exact.
        (F.percentile((F.col("fill_rate") * 100).cast("long"), 0.5) * 2).cast("long").alias("_median2"),
        F.count_if(F.col("fill_rate") > F.col("fill_threshold_pct")).alias("_over"),
        *[F.count_if(F.col("status") == s).alias(f"count_{s}") for s in ("empty", "normal", "full", "critical")],
    )
    return agg.select(
        "total_active",
        F.coalesce(mean_half_up(F.col("_sum"), F.col("total_active")).cast("double"), F.lit(0.0)).alias("avg_fill_rate"),
        F.coalesce(
            (floor_div(F.col("_median2") + 1, F.lit(2)).cast("decimal(20,0)") / 100).cast("double"), F.lit(0.0)
        ).alias("median_fill_rate"),
        F.coalesce(
            F.round(F.try_divide(F.col("_over").cast("decimal(38,10)") * 100, F.col("total_active")), 2).cast("double"),
            F.lit(0.0),
        ).alias("overflow_rate_pct"),
        *[F.col(f"count_{s}") for s in ("empty", "normal", "full", "critical")],
    )


def container_page(
    containers: DataFrame,
    zone_id=None,
    type_id=None,
    status=None,
    fill_rate_min=None,
    fill_rate_max=None,
    is_active: bool | None = True,
    page: int = 1,
    per_page: int = 20,
) -> DataFrame:
    """One page of the filtered container list, ordered by key, with the unpaged total."""
    if not 1 <= int(per_page) <= 100:
        raise ValueError("per_page must lie between 1 and 100")
    per_page = int(per_page)
    page = max(1, int(page))
    conds = []
    if is_active is not None:
        conds.append(F.col("is_active") == F.lit(is_active))
    if zone_id is not None:
        conds.append(F.col("zone_id") == zone_id)
    if type_id is not None:
        conds.append(F.col("type_id") == type_id)
    if status is not None:
        conds.append(F.col("status") == status)
    if fill_rate_min is not None:
        conds.append(F.col("fill_rate") >= fill_rate_min)
    if fill_rate_max is not None:
        conds.append(F.col("fill_rate") <= fill_rate_max)
    rows = containers
    for c in conds:
        rows = rows.where(c)
    rows = rows.select("key_container", "fill_rate", "status", "zone_id")
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    page_rows = rows.orderBy("key_container").offset((page - 1) * per_page).limit(per_page)
    return page_rows.crossJoin(total)


def zone_stats(zones: DataFrame, containers: DataFrame, history: DataFrame, since: str) -> DataFrame:
    """Per zone: active containers by stored zone, their rounded mean fill and recent overflows.

    Each side is aggregated on its own before the joins, so a reading is counted once
    however many containers its zone has.
    """
    from ..functions.exprs import ts

    active = containers.where(F.col("is_active"))
    fleet = active.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("container_count"),
        mean_half_up(F.sum("fill_rate"), F.count("fill_rate")).alias("_avg"),
    )
    recent = history.where(~F.col("is_outlier") & (F.col("measured_at") >= ts(since)))
    readings = distinct_readings(recent, ("key_history", "fill_rate"))
    dims = active.select(F.col("key_container").alias("container_id"), "zone_id", "fill_threshold_pct")
    over = (
        readings.join(dims, "container_id")
        .where(F.col("fill_rate") > F.col("fill_threshold_pct"))
        .groupBy("zone_id")
        .agg(F.count(F.lit(1)).alias("overflow_count_30d"))
    )
    z = zones.select(F.col("key_zone").alias("zone_id"), F.col("name").alias("zone_name"))
    return z.join(fleet, "zone_id", "left").join(over, "zone_id", "left").select(
        "zone_id",
        "zone_name",
        F.coalesce("container_count", F.lit(0)).alias("container_count"),
        F.coalesce(F.col("_avg").cast("double"), F.lit(0.0)).alias("avg_fill_rate"),
        F.coalesce("overflow_count_30d", F.lit(0)).alias("overflow_count_30d"),
    )
