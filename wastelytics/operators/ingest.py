"""Reading ingest: validation, per-minute deduplication, jump flags, derived state and alerts.

The same functions run on a batch and inside a streaming ``foreachBatch``.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.exprs import PCT, fill_status, format_2dp, minute_of, ts
from ..functions.sequence import IDX, over_row_chunks, with_row_index
from .readings import distinct_readings

MAX_JUMP = 40
ALERT_TITLE = "Conteneur — seuil dépassé"
ALERT_TEXT = "Conteneur %s : taux de remplissage %s %% (seuil configuré : %s %%)"
TEMP = T.DecimalType(6, 2)


def text_round(c: Column, dtype: T.DecimalType) -> Column:
    """Round a double half-up on its shortest decimal text (``1.005`` gives ``1.01``)."""
    return c.cast("string").try_cast(dtype)


def validate_readings(raw: DataFrame, containers: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Tag each raw reading with its first validation failure, or NULL.

    Order: ``missing_fill``, ``fill_range`` (NaN or outside [0, 100]), ``battery_range``,
    ``unknown_container``, ``inactive_container``. A NULL ``measured_at`` becomes ``as_of``.
    """
    keys = containers.select(F.col("key_container").alias("container_id"), F.col("is_active").alias("_active"))
    fill, batt = F.col("fill_rate"), F.col("battery_pct")
    reason = (
        F.when(fill.isNull(), F.lit("missing_fill"))
        .when(F.isnan(fill) | (fill < 0) | (fill > 100), F.lit("fill_range"))
        .when(batt.isNotNull() & (F.isnan(batt) | (batt < 0) | (batt > 100)), F.lit("battery_range"))
        .when(F.col("_active").isNull(), F.lit("unknown_container"))
        .when(~F.col("_active"), F.lit("inactive_container"))
    )
    return (
        raw.join(keys, "container_id", "left")
        .withColumn("measured_at", F.coalesce(F.col("measured_at"), ts(as_of)))
        .withColumn("reject_reason", reason)
        .drop("_active")
    )


def stored_minutes(history: DataFrame) -> DataFrame:
    return history.select("container_id", minute_of(F.col("measured_at")).alias("minute"))


def time_bounds(df: DataFrame, col: str = "measured_at"):
    """The ``(min, max)`` of a time column: one aggregate row read as two scalars."""
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return (row["lo"], row["hi"]) if row is not None else (None, None)


def history_between(history: DataFrame, lo, hi) -> DataFrame:
    """Stored rows whose clock minute can meet ``[lo, hi]``, as literal bounds so the scan
    skips row groups and month partitions outside the batch."""
    if lo is None:
        return history.limit(0)
    start = lo.replace(second=0, microsecond=0)
    end = hi.replace(second=0, microsecond=0) + dt.timedelta(minutes=1)
    return history.where((F.col("measured_at") >= ts(start)) & (F.col("measured_at") < ts(end)))


def arrival_order(fields: list[str]) -> Column:
    """What decides between readings of one container and clock minute; the least wins."""
    tail = [c for c in ("device_id", "temperature", "battery_pct") if c in fields]
    parts = ["received_at", "measured_at", F.col("fill_rate").isNull(), "fill_rate", *[F.col(c).isNull() for c in tail], *tail]
    return F.struct(*[(F.col(c) if isinstance(c, str) else c).alias(f"o{n}") for n, c in enumerate(parts)])


def dedup_readings(batch: DataFrame, history: DataFrame) -> DataFrame:
    """One reading per container and clock minute; minutes already stored are dropped.

    Within a minute the earliest ``received_at`` wins, then the earliest ``measured_at``,
    then the lowest ``fill_rate`` (NULL last). Copies still tied keep the most complete
    one (device, temperature, battery present), then the lowest values. The device is not
    part of the key. The choice is a ``min_by`` aggregate, computed partially before the
    shuffle.
    """
    b = batch.withColumn("minute", minute_of(F.col("measured_at")))
    lo, hi = time_bounds(batch)
    fresh = b.join(stored_minutes(history_between(history, lo, hi)), ["container_id", "minute"], "left_anti")
    fields = [c for c in fresh.columns if c not in ("container_id", "minute")]
    return fresh.groupBy("container_id", "minute").agg(F.min_by(F.struct(*fields), arrival_order(fields)).alias("_r")).select(
        "container_id", "minute", *[F.col("_r." + c).alias(c) for c in fields]
    )


def previous_level(events: DataFrame, value: str = "fill_rate", initial: float = 0.0, chunk_rows: int = 100_000) -> DataFrame:
    """Add ``previous_fill``: the value of the container's preceding row by ``measured_at``.

    ``events`` needs ``container_id, measured_at, _tie`` (tie-breaker) and ``value``.
    The first row of a container gets ``initial``. Uses the skew-safe row sequence, so a
    container holding a large share of rows is spread over many tasks.
    """
    indexed = with_row_index(events, "container_id", ["measured_at", "_tie"], F.date_trunc("hour", "measured_at"))
    out = over_row_chunks(
        indexed,
        "container_id",
        lambda w: {"previous_fill": F.lag(value, 1).over(w)},
        before=1,
        chunk_rows=chunk_rows,
    )
    first = F.lit(initial).cast(events.schema[value].dataType)
    return out.withColumn("previous_fill", F.coalesce(F.col("previous_fill"), first)).drop(IDX)


def is_jump(fill: Column, prev: Column, max_jump: int = MAX_JUMP) -> Column:
    """A jump is strictly more than ``max_jump`` points; exact decimals, so 40.00 is not one."""
    return F.abs(fill - prev) > F.lit(max_jump)


def emptied_levels(unloads: DataFrame) -> DataFrame:
    """The level that each emptying (``container_id, collected_at, fill_rate_after``) leaves behind."""
    return unloads.select("container_id", F.col("collected_at").alias("measured_at"), F.col("fill_rate_after").cast(PCT).alias("fill_rate"))


def flag_outliers(history: DataFrame, max_jump: int = MAX_JUMP, unloads: DataFrame | None = None) -> DataFrame:
    """Recompute the jump flag of every stored reading from the container's preceding level.

    That is the preceding reading's fill or, with ``unloads``, the level left by an emptying
    since then. A reading at the very time of an emptying comes before it.
    """
    levels = distinct_readings(history, ("key_history", "fill_rate")).select(
        "container_id", "measured_at", "fill_rate", F.lit(0).alias("_tie"))
    if unloads is not None:
        levels = levels.unionByName(emptied_levels(unloads).withColumn("_tie", F.lit(1)))
    out = previous_level(levels).where(F.col("_tie") == 0)
    return out.select(
        "container_id",
        "measured_at",
        "fill_rate",
        F.col("previous_fill").cast(PCT).alias("previous_fill"),
        is_jump(F.col("fill_rate"), F.col("previous_fill"), max_jump).alias("is_jump"),
    )


def accept_readings(
    validated: DataFrame, history: DataFrame, max_jump: int = MAX_JUMP, lookback: dt.timedelta = dt.timedelta(days=7)
) -> DataFrame:
    """Deduplicate valid readings against storage, round them, and flag jumps.

    The previous level of a kept reading is the latest earlier reading of its container
    among stored rows (outliers included) and kept rows, else 0. Only stored rows from the
    batch's earliest reading onwards are sequenced. For older history, a ``max_by``
    aggregate keeps each container's latest level, looked up first within ``lookback`` of
    the batch and, only for containers silent that long, in the rest of their history.
    """
    valid = validated.where(F.col("reject_reason").isNull())
    kept = dedup_readings(valid, history).select(
        "container_id",
        "measured_at",
        "device_id",
        text_round(F.col("fill_rate"), PCT).alias("fill_rate"),
        text_round(F.col("temperature"), TEMP).alias("temperature"),
        text_round(F.col("battery_pct"), PCT).alias("battery_pct"),
        "received_at",
    ).persist(StorageLevel.MEMORY_AND_DISK)
    # One scalar: the earliest kept reading of the whole batch, used as a literal bound.
    lo, _ = time_bounds(kept)
    if lo is None:
        return kept.select("container_id", "measured_at", "device_id", "fill_rate", "temperature", "battery_pct",
                           F.lit(False).alias("is_outlier"))
    stored = history.select("container_id", "measured_at", "fill_rate")
    recent = stored.where(F.col("measured_at") >= ts(lo))
    touched = kept.select("container_id").distinct().persist(StorageLevel.MEMORY_AND_DISK)

    def latest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("container_id").agg(
            F.max_by(F.struct("measured_at", "fill_rate"), "measured_at").alias("_a")
        ).select("container_id", "_a.measured_at", "_a.fill_rate")

    # Each container's level just before the batch: searched in a bounded lookback first
    # (literal bounds, so the scan is pruned); only containers silent for the whole
    # lookback need the older history, and only theirs is read.
    since = lo - lookback
    near = latest(stored.where((F.col("measured_at") >= ts(since)) & (F.col("measured_at") < ts(lo)))).join(
        touched, "container_id", "left_semi"
    ).persist(StorageLevel.MEMORY_AND_DISK)
    silent = touched.join(near.select("container_id"), "container_id", "left_anti")
    older = near
    if not silent.isEmpty():
        far = latest(stored.where(F.col("measured_at") < ts(since)).join(silent, "container_id", "left_semi"))
        older = near.unionByName(far)
    context = older.unionByName(recent).join(touched, "container_id", "left_semi").select(
        "container_id", "measured_at", "fill_rate", F.lit(0).alias("_tie"), F.lit(False).alias("_new")
    )
    new = kept.select("container_id", "measured_at", "fill_rate", F.lit(1).alias("_tie"), F.lit(True).alias("_new"))
    levels = previous_level(context.unionByName(new)).where(F.col("_new"))
    flags = levels.select(
        "container_id", "measured_at", is_jump(F.col("fill_rate"), F.col("previous_fill"), max_jump).alias("is_outlier")
    )
    return kept.join(flags, ["container_id", "measured_at"]).select(
        "container_id", "measured_at", "device_id", "fill_rate", "temperature", "battery_pct", "is_outlier"
    )


def latest_per_container(history: DataFrame, value_cols=("fill_rate",), tie: str = "key_history") -> DataFrame:
    """Latest row per container by ``(measured_at, tie)``, as a partial ``max_by`` aggregate."""
    packed = F.max_by(F.struct("measured_at", *value_cols), F.struct("measured_at", tie))
    return history.groupBy("container_id").agg(packed.alias("_r")).select(
        "container_id", *[F.col("_r." + c).alias(c) for c in ("measured_at", *value_cols)]
    )


def container_state(containers: DataFrame, history: DataFrame, tie: str = "key_history", unloads: DataFrame | None = None) -> DataFrame:
    """Each container's fill, status and update time from its latest reading (outliers included).

    With ``unloads``, an emptying at or after the latest reading decides instead.
    """
    levels = history.select("container_id", "measured_at", "fill_rate", tie)
    if unloads is not None:
        levels = levels.unionByName(emptied_levels(unloads).withColumn(tie, F.lit(2**63 - 1)))
    last = latest_per_container(levels, ("fill_rate",), tie).select(
        F.col("container_id").alias("key_container"), F.col("measured_at").alias("_t"), F.col("fill_rate").alias("_f")
    )
    fill = F.coalesce(F.col("_f"), F.col("fill_rate")).cast(PCT)
    return containers.join(last, "key_container", "left").select(
        "key_container",
        fill.alias("fill_rate"),
        fill_status(fill).alias("status"),
        F.coalesce(F.col("_t"), F.col("last_updated")).alias("last_updated"),
    )


def alert_content(container_id: Column, fill: Column, threshold: Column) -> Column:
    return F.format_string(ALERT_TEXT, container_id.cast("string"), format_2dp(fill), format_2dp(threshold))


def threshold_alerts(history: DataFrame, containers: DataFrame) -> DataFrame:
    """One ``threshold_breach`` notification per reading strictly above its container's threshold."""
    readings = distinct_readings(history, ("key_history", "fill_rate"))
    dims = containers.select(F.col("key_container").alias("container_id"), "fill_threshold_pct")
    hits = readings.join(dims, "container_id").where(F.col("fill_rate") > F.col("fill_threshold_pct"))
    return hits.select(
        "container_id",
        F.col("measured_at").alias("created_at"),
        F.lit("threshold_breach").alias("type"),
        F.lit(None).cast("long").alias("user_id"),
        F.lit(ALERT_TITLE).alias("title"),
        alert_content(F.col("container_id"), F.col("fill_rate"), F.col("fill_threshold_pct")).alias("content"),
    )


def device_battery(history: DataFrame, tie: str = "key_history") -> DataFrame:
    """Each device's battery from its latest reading that reports one (NULL if none does)."""
    rows = history.where(F.col("device_id").isNotNull())
    order = F.when(F.col("battery_pct").isNotNull(), F.struct("measured_at", tie))
    return rows.groupBy("device_id").agg(
        F.max_by(F.struct("battery_pct", "measured_at"), order).alias("_r")
    ).select("device_id", F.col("_r.battery_pct").alias("battery_pct"), F.col("_r.measured_at").alias("reading_at"))
