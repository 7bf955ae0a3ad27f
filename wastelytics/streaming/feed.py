"""A feed of arriving readings that keeps one lasting store current, run after run.

The store begins as the loaded history and adds, below one folder, what each micro-batch (tick)
brings: ``readings/`` by month, ``quarantine/``, ``notifications/``, ``containers/``, ``devices/``,
``arrivals/`` (counts by day) and ``rollups/``. Every tick writes partitions of its own number and
overwrites them when it is repeated, so a run that breaks off anywhere is mended by the next one,
which repeats the tick. Readers merge the ticks by rules that don't depend on their order: of two
readings of one clock minute the earlier arrival counts, of two states the later one. The contents
are therefore the same however the stream is cut and however often it stops.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.exprs import PCT, fill_status, minute_of, ts
from ..functions.sequence import with_neighbours
from ..operators import ingest, storage
from ..operators.emptyings import SERIES
from ..sources.schemas import READING, SCHEMAS
from ..sources.tables import Tables

LOOKBACK = dt.timedelta(days=7)

# A kept reading, what it was decided by, and whether it only mends an earlier tick's jump flag.
_KEPT = T.StructType([
    *READING.fields, T.StructField("received_at", T.TimestampNTZType()), T.StructField("arrival", T.StructType([
        T.StructField(f"o{n}", kind) for n, kind in enumerate([
            T.TimestampNTZType(), T.TimestampNTZType(), T.BooleanType(), T.DoubleType(), *[T.BooleanType()] * 3, T.LongType(), T.DoubleType(), T.DoubleType()])])),
    T.StructField("mends", T.BooleanType()), T.StructField("month", T.StringType()), T.StructField("tick", T.LongType()),
])
_COUNTS = "arrival_date date, received long, rejected long, tick long"
_STATE = "key_container long, fill_rate decimal(5,2), last_updated timestamp_ntz, tick long"
_BATTERY = "device_id long, battery_pct decimal(5,2), reading_at timestamp_ntz, tick long"


def _part(spark: SparkSession, store: str, name: str, schema) -> DataFrame:
    path = os.path.join(store, name)
    return spark.read.schema(schema).parquet(path) if storage.exists(spark, path) else spark.createDataFrame([], schema)


def _put(rows: DataFrame, store: str, name: str, tick: int) -> None:
    rows.write.mode("overwrite").parquet(os.path.join(store, name, f"tick={tick}"))


def _current(kept: DataFrame) -> DataFrame:
    """One row per container and clock minute: the earliest arrival, with its latest jump flag."""
    fields = [c for c in kept.columns if c != "container_id"]
    best = F.min_by(F.struct(*fields), F.struct("arrival", -F.col("tick")))
    return kept.groupBy("container_id", minute_of(F.col("measured_at")).alias("_minute")).agg(best.alias("_r")).select("container_id", "_r.*")


def kept_readings(spark: SparkSession, store: str) -> DataFrame:
    """The readings that the feed has added so far, with received_at."""
    return _current(_part(spark, store, "readings", _KEPT)).select(*READING.fieldNames(), "received_at")


def _new_readings(valid: DataFrame, history: DataFrame, kept: DataFrame) -> DataFrame:
    """The valid arrivals that win their clock minute against the history, the store and each other."""
    raw = [c for c in valid.columns if c != "reject_reason"]
    first = ingest.dedup_readings(valid.select(*raw), history).withColumn("arrival", ingest.arrival_order(raw))
    lo, hi = ingest.time_bounds(first)
    rivals = ingest.history_between(kept, lo, hi).groupBy("container_id", minute_of(F.col("measured_at")).alias("minute")).agg(F.min("arrival").alias("_rival"))
    ahead = first.join(rivals, ["container_id", "minute"], "left").where(F.col("_rival").isNull() | (F.col("arrival") < F.col("_rival")))
    number = lambda name, kind: ingest.text_round(F.col(name), kind).alias(name)
    return ahead.select(
        "container_id", "measured_at", "device_id", number("fill_rate", PCT), number("temperature", ingest.TEMP), number("battery_pct", PCT),
        F.lit(False).alias("is_outlier"), "received_at", "arrival", F.lit(False).alias("mends"))


def _flagged(new: DataFrame, history: DataFrame, kept: DataFrame, collections: DataFrame, hold: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``new`` with jump flags, and earlier kept readings whose flag changes since a new one precedes them.

    A reading is compared with the level before it, be it a reading or what an emptying left. Of what
    precedes the first new reading, only each container's last event is put in order with the rest. It
    is looked up in the week before, and further back just for containers silent all that week.
    ``hold`` persists what is read more than once.
    """
    lo, _ = ingest.time_bounds(new)
    if lo is None:
        return new
    touched = new.select("container_id").distinct()
    row = F.struct(*[c for c in new.columns if c != "container_id"])
    event = lambda rows, at, reading, level, of, own: rows.select(
        "container_id", F.col(at).alias("at"), F.lit(reading).alias("is_reading"), F.lit(0).alias("tie"), F.col(level).cast(PCT).alias("level"), F.lit(of).alias("of"), own.alias("row"))
    none = F.lit(None).cast(T.StructType([f for f in new.schema.fields if f.name != "container_id"]))
    stored = event(history, "measured_at", True, "fill_rate", "history", none).unionByName(
        event(_current(kept).select(*new.columns), "measured_at", True, "fill_rate", "kept", row)).unionByName(
        event(collections, "collected_at", False, "fill_rate_after", "emptying", none)).join(touched, "container_id", "left_semi")
    start = lo.replace(second=0, microsecond=0)  # a new reading can beat a kept one that is earlier in its minute

    def last(events: DataFrame) -> DataFrame:
        found = events.groupBy("container_id").agg(F.max_by(F.struct(*SERIES, "level"), F.struct(*SERIES)).alias("_e"))
        return found.select("container_id", "_e.*", F.lit("history").alias("of"), none.alias("row"))

    week = stored.where((F.col("at") >= ts(start - LOOKBACK)) & (F.col("at") < ts(start)))
    before = hold(last(week).coalesce(new.sparkSession.sparkContext.defaultParallelism))
    near = stored.where(F.col("at") >= ts(start)).unionByName(before)
    silent = touched.join(before, "container_id", "left_anti")
    if not silent.isEmpty():
        near = near.unionByName(last(stored.where(F.col("at") < ts(start - LOOKBACK)).join(silent, "container_id", "left_semi")))
    # A new reading takes the place of a kept one of its minute that it beats.
    minute = minute_of(F.col("at")).alias("minute")
    beaten = new.select("container_id", minute_of(F.col("measured_at")).alias("minute"))
    near = near.select("*", F.when(F.col("of") == "kept", minute).alias("minute")).join(beaten, ["container_id", "minute"], "left_anti").drop("minute")
    series = with_neighbours(
        near.unionByName(event(new, "measured_at", True, "fill_rate", "new", row)), "container_id", SERIES, F.date_trunc("hour", "at"),
        before={"previous": F.struct("level", "of")})
    jump = ingest.is_jump(F.col("level"), F.coalesce("previous.level", F.lit(0).cast(PCT)))
    changed = (F.col("of") == "kept") & (F.col("previous.of") == "new") & (jump != F.col("row.is_outlier"))
    found = series.where((F.col("of") == "new") | changed).select("container_id", "row.*", jump.alias("_jump"), (F.col("of") == "kept").alias("_mends"))
    return found.withColumns({"is_outlier": F.col("_jump"), "mends": F.col("_mends")}).select(*new.columns)


def _everything(spark: SparkSession, t: Tables, store: str, days: DataFrame) -> DataFrame:
    """History and kept readings of ``days`` in the stored history shape."""
    kept = storage.rows_of_days(_part(spark, store, "readings", _KEPT), days, "measured_at")
    return storage.history_with_store(storage.rows_of_days(t.fill_history, days, "measured_at"), _current(kept))


def _tick(spark: SparkSession, root: str, store: str, as_of, emptyings: bool, arrivals: DataFrame, tick: int) -> None:
    """All that one micro-batch changes. The tables are read anew, so new emptyings and containers count."""
    t = Tables(spark, root)
    held = []

    def hold(rows: DataFrame) -> DataFrame:
        held.append(rows.persist())
        return rows

    checked = hold(ingest.validate_readings(arrivals, t.containers, as_of))
    try:
        rejected = F.col("reject_reason").isNotNull()
        _put(checked.groupBy(F.to_date("received_at").alias("arrival_date")).agg(F.count("*").alias("received"), F.count_if(rejected).alias("rejected")), store, "arrivals", tick)
        _put(checked.where(rejected), store, "quarantine", tick)
        kept = _part(spark, store, "readings", _KEPT).where(F.col("tick") < tick)
        # Read several times: a partition per core, as a micro-batch is small for all those of a shuffle.
        new = hold(_new_readings(checked.where(~rejected), t.fill_history, kept).repartition(spark.sparkContext.defaultParallelism))
        _flagged(new, t.fill_history, kept, t.collections if emptyings else t.collections.limit(0), hold).withColumns({"month": F.date_format("measured_at", "yyyy-MM"), "tick": F.lit(tick)}).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("month", "tick").parquet(os.path.join(store, "readings"))
    finally:
        for rows in held:
            rows.unpersist()
    own = _part(spark, store, "readings", _KEPT).where((F.col("tick") == tick) & ~F.col("mends"))
    none = t.fill_history.limit(0)
    _put(ingest.threshold_alerts(storage.history_with_store(none, own), t.containers), store, "notifications", tick)
    _put(own.groupBy(F.col("container_id").alias("key_container")).agg(
        F.max_by("fill_rate", "measured_at").alias("fill_rate"), F.max("measured_at").alias("last_updated")), store, "containers", tick)
    _put(own.where("device_id is not null and battery_pct is not null").groupBy("device_id").agg(
        F.max_by("battery_pct", "measured_at").alias("battery_pct"), F.max("measured_at").alias("reading_at")), store, "devices", tick)
    days = own.select(F.to_date("measured_at").alias("day_bucket")).distinct()
    if not days.isEmpty():
        storage.refresh_rollups(_everything(spark, t, store, days), t.containers, t.collections, os.path.join(store, "rollups"), days)


def start_live_feed(spark: SparkSession, source: str, root: str, store: str, as_of, every: str | None = None, max_files: int = 1, emptyings: bool = True):
    """Start the feed of reading files in ``source`` into ``store``, on top of the tables in ``root``.

    A later run with the same ``store`` goes on where the one before stopped. The query ends with the
    available input, or looks for more at each interval ``every``, such as ``10 minutes``, until
    it is stopped. A reading without a time counts as measured at ``as_of``. Without ``emptyings``, jumps are
    judged against the reading before only.
    """
    stream = spark.readStream.schema(SCHEMAS["incoming_readings"]).option("maxFilesPerTrigger", max_files).parquet(source)
    return (
        stream.writeStream.foreachBatch(lambda arrivals, tick: _tick(spark, root, store, as_of, emptyings, arrivals, tick))
        .option("checkpointLocation", os.path.join(store, "_checkpoint"))
        .trigger(**({"processingTime": every} if every else {"availableNow": True})).start()
    )


def notifications(spark: SparkSession, store: str) -> DataFrame:
    """The threshold alerts written for kept readings."""
    told = spark.read.parquet(os.path.join(store, "notifications")).drop("tick")
    return told.join(kept_readings(spark, store).select("container_id", F.col("measured_at").alias("created_at")), ["container_id", "created_at"], "left_semi").select(*told.columns)


def fed_containers(spark: SparkSession, store: str) -> DataFrame:
    """The containers that the feed has readings of: latest fill, status, time and number of jumps."""
    last = kept_readings(spark, store).groupBy("container_id").agg(
        F.max_by("fill_rate", "measured_at").alias("fill_rate"), F.max("measured_at").alias("last_updated"), F.count_if("is_outlier").alias("jump_count"))
    return last.select("container_id", "fill_rate", fill_status(F.col("fill_rate")).alias("status"), "last_updated", "jump_count")


def container_state(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Each container's fill, status and time after the last reading or emptying known to history and feed."""
    t = Tables(spark, root)
    loaded = ingest.container_state(t.containers, t.fill_history, unloads=t.collections).select("key_container", "fill_rate", "last_updated", F.lit(-1).alias("tick"))
    states = loaded.unionByName(_part(spark, store, "containers", _STATE))
    last = states.groupBy("key_container").agg(F.max_by(F.struct("fill_rate", "last_updated"), F.struct("last_updated", "tick")).alias("_s"))
    return last.select("key_container", "_s.fill_rate", fill_status(F.col("_s.fill_rate")).alias("status"), "_s.last_updated")


def device_batteries(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Each device's battery in its latest reading that reports one, in history or feed."""
    loaded = ingest.device_battery(Tables(spark, root).fill_history).withColumn("tick", F.lit(-1))
    levels = loaded.unionByName(_part(spark, store, "devices", _BATTERY))
    order = F.when(F.col("battery_pct").isNotNull(), F.struct("reading_at", "tick"))
    return levels.groupBy("device_id").agg(F.max_by(F.struct("battery_pct", "reading_at"), order).alias("_b")).select("device_id", "_b.*")


def account(spark: SparkSession, root: str, store: str) -> DataFrame:
    """What became of all arrivals, by day: received = rejected + appended + repeated.

    ``alerts`` counts the appended readings above their container's threshold, ``stored_readings``
    all rows of history and feed at the end of the day.
    """
    t = Tables(spark, root)
    counts = _part(spark, store, "arrivals", _COUNTS).groupBy("arrival_date").agg(F.sum("received").alias("received"), F.sum("rejected").alias("rejected"))
    limits = t.containers.select(F.col("key_container").alias("container_id"), "fill_threshold_pct")
    kept = kept_readings(spark, store).join(limits, "container_id", "left").groupBy(F.to_date("received_at").alias("arrival_date")).agg(
        F.count("*").alias("appended"), F.count_if(F.col("fill_rate") > F.col("fill_threshold_pct")).alias("alerts"))
    days = counts.join(kept, "arrival_date", "left").na.fill(0, ["appended", "alerts"]).crossJoin(t.fill_history.agg(F.count("*").alias("_loaded")))
    so_far = F.sum("appended").over(Window.orderBy("arrival_date").rowsBetween(Window.unboundedPreceding, 0))  # one row per day
    return days.select(
        "arrival_date", "received", "rejected", "appended", (F.col("received") - F.col("rejected") - F.col("appended")).alias("repeated"), "alerts",
        (F.col("_loaded") + so_far).alias("stored_readings"))
