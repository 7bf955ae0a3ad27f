"""Forecasting features: base readings, cadence, calendar, row lags, trailing means, target.

All per-container ordered work goes through the skew-safe row sequence
(:mod:`wastelytics.functions.sequence`): one container may hold a third of the readings,
and a ``partitionBy('container_id')`` window would give it to a single task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.exprs import ts
from ..functions.sequence import BUCKET, IDX, global_row_number, over_row_chunks, running, with_row_index
from .readings import base_readings

FEATURES = (
    "hour", "day_of_week", "day_of_month", "is_weekend", "is_peak_hour",
    "fill_rate_1h_ago", "fill_rate_24h_ago", "fill_rate_7d_ago", "fill_rate_24h_avg", "fill_rate_7d_avg",
    "fill_rate_change_rate", "capacity_liters", "type_id", "density_km2",
)
NUMERIC_FEATURES = tuple(f for f in FEATURES if f != "type_id")
TARGET = "target"
PEAK_HOURS = (7, 8, 9, 17, 18, 19)


@dataclass(frozen=True)
class Shifts:
    """Row offsets standing for one hour, one day and one week of readings."""

    s1: int
    s24: int
    s7d: int


def training_base(history: DataFrame, containers: DataFrame, bucket: Column | None = None) -> DataFrame:
    """Clean readings of active containers with capacity, type and stored zone (and ``bucket``, if given)."""
    base = base_readings(history, containers, bucket)
    dims = containers.select(F.col("key_container").alias("container_id"), "capacity_liters", "type_id", "zone_id")
    return base.join(dims, "container_id").select(
        "key_history", "container_id", "measured_at", "fill_rate", "capacity_liters", "type_id", "zone_id",
        *([BUCKET] if bucket is not None else []),
    )


def sequenced(base: DataFrame) -> DataFrame:
    """Base readings with their 0-based position per container by (measured_at, key) and the time of the one before."""
    day = F.col(BUCKET) if BUCKET in base.columns else _day()
    return with_row_index(base, "container_id", ["measured_at", "key_history"], day, previous={"previous_at": "measured_at"})


def sequenced_base(history: DataFrame, containers: DataFrame) -> DataFrame:
    """``sequenced(training_base(...))``, which moves the readings once for both."""
    return sequenced(training_base(history, containers, _day()))


def _day() -> Column:
    return F.date_trunc("day", "measured_at")


def _micros(c: Column) -> Column:
    return F.unix_micros(c.cast(T.TimestampType()))


def exact_median_by(df: DataFrame, key: str, value: str, bucket: Column) -> DataFrame:
    """Exact interpolated median of ``value`` per ``key``, without gathering a group in one task.

    Counts by ``bucket`` (non-decreasing in value) tell which bucket (two at most for each key) holds the middle
    ranks, and only its distinct values are counted and put in order. So only they are moved.
    """
    rows = df.where(F.col(value).isNotNull()).select(key, value, bucket.alias("_bucket")).persist(StorageLevel.MEMORY_AND_DISK)  # read twice
    buckets = rows.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    whole, so_far = Window.partitionBy(key), Window.partitionBy(key).orderBy("_bucket")
    total, end = F.sum("_size").over(whole), F.sum("_size").over(running(so_far))
    placed = buckets.select(key, "_bucket", (end - F.col("_size")).alias("_start"), end.alias("_end"), F.floor((total - 1) / 2).alias("_lo"), F.floor(total / 2).alias("_hi"))
    middle = placed.where((F.col("_start") <= F.col("_hi")) & (F.col("_end") > F.col("_lo"))).drop("_end")
    upto = F.col("_start") + F.sum("_n").over(running(Window.partitionBy(key, "_bucket").orderBy(value)))
    counts = rows.join(F.broadcast(middle), [key, "_bucket"]).groupBy(key, "_bucket", value, "_start", "_lo", "_hi").agg(F.count(F.lit(1)).alias("_n"))
    ranked = counts.select(key, value, "_lo", "_hi", (upto - F.col("_n")).alias("_from"), upto.alias("_upto"))
    at = lambda rank: F.max(F.when((F.col("_from") <= F.col(rank)) & (F.col("_upto") > F.col(rank)), F.col(value)))
    return ranked.groupBy(key).agg(((at("_lo") + at("_hi")) / 2).alias("median"))


def infer_cadence(base: DataFrame) -> DataFrame:
    """Median reading gap (minutes) and the row shifts for one hour, one day and one week.

    Per container the median gap between consecutive readings; then the median of those.
    Shifts are ``max(1, round_half_even(x / median))`` for x = 60, 1440, 10080.
    """
    return cadence_of_sequence(sequenced(base.select("key_history", "container_id", "measured_at")))


def cadence_of_sequence(seq: DataFrame) -> DataFrame:
    """:func:`infer_cadence` on readings already numbered by :func:`sequenced`."""
    gaps = seq.where(F.col("previous_at").isNotNull()).select(
        "container_id", ((_micros(F.col("measured_at")) - _micros(F.col("previous_at"))) / 6e7).alias("gap")
    )
    log_bucket = F.floor(F.log(F.col("gap") + F.lit(1e-6)) * 100).cast("long")
    per = exact_median_by(gaps, "container_id", "gap", log_bucket)
    overall = exact_median_by(per.select(F.lit(0).alias("_all"), F.col("median").alias("m")), "_all", "m",
                              F.floor(F.log(F.col("m") + F.lit(1e-6)) * 1000).cast("long"))
    m = overall.select(F.col("median").alias("median_gap_min"))
    def shift(x: int) -> Column:
        return F.greatest(F.lit(1), F.bround(F.lit(float(x)) / F.col("median_gap_min"), 0)).cast("int")

    return m.select(
        "median_gap_min", shift(60).alias("shift_1h"), shift(1440).alias("shift_24h"), shift(10080).alias("shift_7d")
    )


def shifts_of(cadence: DataFrame) -> Shifts:
    """Read the one-row cadence result (a single aggregate row) into Python ints."""
    row = cadence.first()
    if row is None or row["shift_1h"] is None:
        return Shifts(1, 1, 1)
    return Shifts(int(row["shift_1h"]), int(row["shift_24h"]), int(row["shift_7d"]))


def calendar_features(df: DataFrame, ts_col: str = "measured_at") -> DataFrame:
    """hour, day_of_week (Monday = 0), day_of_month, is_weekend and is_peak_hour flags (0/1)."""
    t = F.col(ts_col)
    dow = F.weekday(t)
    return (
        df.withColumn("hour", F.hour(t).cast("int"))
        .withColumn("day_of_week", dow.cast("int"))
        .withColumn("day_of_month", F.dayofmonth(t).cast("int"))
        .withColumn("is_weekend", (dow >= 5).cast("int"))
        .withColumn("is_peak_hour", F.hour(t).isin(*PEAK_HOURS).cast("int"))
    )


def row_features(seq: DataFrame, shifts: Shifts, with_target: bool = True, chunk_rows: int = 100_000) -> DataFrame:
    """Row lags, change rate, trailing means (current row excluded) and the target.

    Trailing means are differences of a running decimal sum, so a 1,008-row frame costs
    O(1) per row instead of re-aggregating the frame.
    """
    s1, s24, s7d = shifts.s1, shifts.s24, shifts.s7d

    def compute(w):
        run = F.sum("fill_rate").over(running(w))
        cols = {
            "_l1": F.lag("fill_rate", s1).over(w),
            "_l24": F.lag("fill_rate", s24).over(w),
            "_l7": F.lag("fill_rate", s7d).over(w),
            "_s_prev": F.lag(run, 1).over(w),
            "_s_24": F.lag(run, s24 + 1).over(w),
            "_s_7": F.lag(run, s7d + 1).over(w),
        }
        if with_target:
            cols["_lead"] = F.lead("fill_rate", s24).over(w)
        return cols

    out = over_row_chunks(seq, "container_id", compute, before=s7d + 1, after=s24 if with_target else 0, chunk_rows=chunk_rows)
    idx = F.col(IDX)

    def trailing(n: int, s_n: str) -> Column:
        cnt = F.least(idx, F.lit(n))
        total = F.col("_s_prev") - F.coalesce(F.col(s_n), F.lit(0))
        return F.when(cnt >= max(2, n // 10), (total / cnt).cast("double"))

    out = out.select(
        *[c for c in seq.columns],
        F.col("_l1").cast("double").alias("fill_rate_1h_ago"),
        F.col("_l24").cast("double").alias("fill_rate_24h_ago"),
        F.col("_l7").cast("double").alias("fill_rate_7d_ago"),
        ((F.col("fill_rate") - F.col("_l1")) / F.lit(s1)).cast("double").alias("fill_rate_change_rate"),
        trailing(s24, "_s_24").alias("fill_rate_24h_avg"),
        trailing(s7d, "_s_7").alias("fill_rate_7d_avg"),
        *([F.col("_lead").cast("double").alias(TARGET)] if with_target else []),
    )
    return out


def training_set(base: DataFrame, density: DataFrame, shifts: Shifts, seq: DataFrame | None = None) -> DataFrame:
    """The 14 features and the target for every base reading with no NULL field.

    ``base`` is :func:`training_base`; ``density`` has ``zone_id, density_km2`` (unrounded).
    ``seq`` may pass ``sequenced(base)`` when the caller has already computed it.
    """
    feats = row_features(seq if seq is not None else sequenced(base), shifts)
    dens = F.broadcast(density.select("zone_id", "density_km2"))
    feats = calendar_features(feats).join(dens, "zone_id", "left").withColumn(
        "density_km2", F.coalesce(F.col("density_km2"), F.lit(0.0))
    )
    out = feats.select(
        "container_id", "measured_at",
        *[F.col(c) for c in FEATURES[:5]],
        *[F.col(c) for c in FEATURES[5:11]],
        F.col("capacity_liters").cast("double").alias("capacity_liters"),
        F.col("type_id").cast("int").alias("type_id"),
        "density_km2",
        TARGET,
    )
    return out.dropna()


def temporal_split(features: DataFrame, ratio: float = 0.85) -> DataFrame:
    """``row_index`` by (measured_at, container_id) over all rows; the first int(n x ratio) train.

    Numbered with per-minute buckets and cumulative bucket offsets, not a one-task window. The
    features are counted and then numbered, so they are persisted; pass only the columns needed.
    """
    features = features.persist(StorageLevel.MEMORY_AND_DISK)
    ranked = global_row_number(
        features, F.date_trunc("minute", "measured_at"), ["measured_at", "container_id"], name="_rank"
    )
    n = features.agg(F.count(F.lit(1)).alias("_n"))
    return ranked.crossJoin(F.broadcast(n)).select(
        "*",
        (F.col("_rank") - 1).alias("row_index"),
        F.when(F.col("_rank") - 1 < F.floor(F.col("_n") * F.lit(ratio)), F.lit("train")).otherwise(F.lit("test")).alias("split"),
    ).drop("_rank", "_n")


def parts_in_time(features: DataFrame, ratio: float = 0.85) -> tuple[DataFrame, DataFrame]:
    """The train and test rows of :func:`temporal_split`, without a number for each row.

    Only the first test row is looked up, so no row is moved. ``measured_at`` and ``container_id``
    must tell the rows apart, as they do in :func:`training_set`.
    """
    features = features.persist(StorageLevel.MEMORY_AND_DISK)
    minute = F.date_trunc("minute", "measured_at")
    sizes = features.groupBy(minute.alias("_minute")).agg(F.count(F.lit(1)).alias("_n"))
    upto, total = F.sum("_n").over(running(Window.orderBy("_minute"))), F.sum("_n").over(Window.partitionBy())  # a row per minute
    placed = sizes.select("_minute", (F.floor(total * F.lit(ratio)) - upto + F.col("_n")).alias("_skip"), "_n")
    at = placed.where((F.col("_skip") >= 0) & (F.col("_skip") < F.col("_n"))).first()
    if at is None:
        return features, features.limit(0)
    order = ["measured_at", "container_id"]
    time, container = features.where(minute == F.lit(at["_minute"])).select(*order).orderBy(*order).offset(at["_skip"]).first()
    test = (F.col("measured_at") > ts(time)) | ((F.col("measured_at") == ts(time)) & (F.col("container_id") >= container))
    return features.where(~test), features.where(test)


def serving_features_at(
    history: DataFrame, containers: DataFrame, density: DataFrame, shifts: Shifts, dates: list[dt.datetime], seq: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Feature vectors per active container and ``as_of`` in ``dates``, and what is refused with a reason.

    Each vector comes from readings up to its date only; all dates share one pass over the
    history. Eligible: non-NULL type and at least ``s24 + 1`` base readings by then. Lags fall back to the
    latest value when the history is shorter; means leave out the latest reading. ``seq`` may pass
    the numbered base of this history when the caller has it; later readings don't change its numbers.
    """
    s1, s24, s7d = shifts.s1, shifts.s24, shifts.s7d
    times = F.array(*[ts(d) for d in dates])
    until_last = F.col("measured_at") <= ts(max(dates))
    seq = sequenced_base(history.where(until_last), containers).persist(StorageLevel.MEMORY_AND_DISK) if seq is None else seq.where(until_last)
    until = seq.select("container_id", F.explode(F.filter(times, lambda d: F.col("measured_at") <= d)).alias("as_of"))
    n = until.groupBy("container_id", "as_of").agg(F.count(F.lit(1)).alias("_n"))
    back = F.col("_n") - 1 - F.col(IDX)
    rev = seq.join(n, "container_id").withColumn("_rev", back).where((F.col("_rev") >= 0) & (F.col("_rev") <= s7d))
    f = F.col("fill_rate")
    r = F.col("_rev")
    agg = rev.groupBy("container_id", "as_of").agg(
        F.first("_n").alias("_n"),
        F.max(F.when(r == 0, f)).alias("_r0"),
        F.max(F.when(r == s1, f)).alias("_r1"),
        F.max(F.when(r == s24, f)).alias("_r24"),
        F.max(F.when(r == s7d, f)).alias("_r7"),
        (F.sum(F.when((r >= 1) & (r <= s24), f)).cast("double") / F.count_if((r >= 1) & (r <= s24))).alias("_m24"),
        (F.sum(F.when((r >= 1) & (r <= s7d), f)).cast("double") / F.count_if((r >= 1) & (r <= s7d))).alias("_m7"),
    )
    dims = containers.where(F.col("is_active")).select(
        F.col("key_container").alias("container_id"), "capacity_liters", "type_id", "zone_id", F.explode(times).alias("as_of")
    )
    j = dims.join(agg, ["container_id", "as_of"], "left")
    reason = F.when(F.col("type_id").isNull(), F.lit("missing_type")).when(
        F.coalesce(F.col("_n"), F.lit(0)) < s24 + 1, F.lit("insufficient_history")
    )
    j = j.withColumn("reject_reason", reason)
    refused = j.where(F.col("reject_reason").isNotNull()).select(
        "container_id", "as_of", F.coalesce(F.col("_n"), F.lit(0)).alias("readings"), "reject_reason"
    )
    ok = j.where(F.col("reject_reason").isNull())
    dens = F.broadcast(density.select("zone_id", "density_km2"))
    lag1 = F.coalesce(F.col("_r1"), F.col("_r0"))
    vec = calendar_features(ok, "as_of").join(dens, "zone_id", "left").select(
        "container_id", "as_of",
        "hour", "day_of_week", "day_of_month", "is_weekend", "is_peak_hour",
        lag1.cast("double").alias("fill_rate_1h_ago"),
        F.coalesce(F.col("_r24"), F.col("_r0")).cast("double").alias("fill_rate_24h_ago"),
        F.coalesce(F.col("_r7"), F.col("_r0")).cast("double").alias("fill_rate_7d_ago"),
        F.col("_m24").cast("double").alias("fill_rate_24h_avg"),
        F.col("_m7").cast("double").alias("fill_rate_7d_avg"),
        ((F.col("_r0") - lag1) / F.lit(s1)).cast("double").alias("fill_rate_change_rate"),
        F.col("capacity_liters").cast("double").alias("capacity_liters"),
        F.col("type_id").cast("int").alias("type_id"),
        F.coalesce(F.col("density_km2"), F.lit(0.0)).alias("density_km2"),
    )
    return vec, refused


def serving_features(
    history: DataFrame, containers: DataFrame, density: DataFrame, shifts: Shifts, as_of: str | dt.datetime, seq: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """:func:`serving_features_at` for a single date: vectors and refused containers."""
    at = dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    vec, refused = serving_features_at(history, containers, density, shifts, [at], seq)
    return vec.drop("as_of"), refused.drop("as_of")


def feature_correlation(features: DataFrame, cols=(*FEATURES, TARGET)) -> DataFrame:
    """Pearson matrix of the features and target in long form; NULL for a constant column."""
    cols = list(cols)
    x = features.select([F.col(c).cast("double").alias(c) for c in cols])
    aggs = [F.stddev_samp(c).alias(f"sd_{i}") for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j in range(i + 1, len(cols)):
            aggs.append(F.covar_samp(a, cols[j]).alias(f"cv_{i}_{j}"))
    stats = x.agg(*aggs)
    structs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            sd_i, sd_j = F.col(f"sd_{i}"), F.col(f"sd_{j}")
            if i == j:
                v = F.when(sd_i > 0, F.lit(1.0))
            else:
                cv = F.col(f"cv_{min(i, j)}_{max(i, j)}")
                v = F.when((sd_i > 0) & (sd_j > 0), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cv / (sd_i * sd_j))))
            structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), v.alias("corr")))
    return stats.select(F.inline(F.array(*structs)))
