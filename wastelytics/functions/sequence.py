"""Skew-safe per-key row sequences.

Row-offset features (a reading 6 rows earlier, the mean of the previous 1,008 rows) are
naturally written as ``Window.partitionBy(key).orderBy(time)``. That window sends every
row of a key to one task, and one container may hold a third of all readings. The helpers
here keep every stage split into bounded groups instead:

1. ``with_row_index`` numbers the rows of each key in order. Rows are counted per
   (key, time bucket) -- a small aggregate -- and cumulative bucket offsets plus a
   row number inside each (key, bucket) give the global position.
2. ``over_row_chunks`` cuts each key's sequence into chunks of ``chunk_rows`` positions and
   copies the few rows a chunk needs from its neighbours (its halo). A window partitioned
   by (key, chunk) then sees every row an offset or frame can reach, so lags, leads and
   running-sum differences are exact, and no task holds more than one chunk plus halo.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

IDX = "_idx"
CHUNK = "_chunk"
HALO = "_halo"
BUCKET = "_bucket"


def with_row_index(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    bucket: Column,
    idx: str = IDX,
    previous: dict[str, str] | None = None,
) -> DataFrame:
    """Add ``idx``: the 0-based position of each row within its ``key`` by ``order``.

    For each name in ``previous``, also adds its column's value in the key's row before, NULL in the first.

    ``bucket`` must be non-decreasing in ``order`` (for example the hour of the reading
    time), so that positions in earlier buckets all come first. The rows numbered by bucket are
    read twice (bucket sizes, then positions), so they are persisted (memory, spilling to disk)
    rather than recomputed.
    """
    inner = Window.partitionBy(key, BUCKET).orderBy(*order)
    previous = previous or {}
    b = df.withColumn(BUCKET, bucket).withColumns({"_n": F.row_number().over(inner), **{n: F.lag(c, 1).over(inner) for n, c in previous.items()}})
    b = b.persist(StorageLevel.MEMORY_AND_DISK)
    counts = b.groupBy(key, BUCKET).agg(F.max("_n").alias("_n"), *[F.max_by(c, "_n").alias(f"_last_{n}") for n, c in previous.items()])
    by_bucket = Window.partitionBy(key).orderBy(BUCKET)
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"), *[F.lag(f"_last_{n}", 1).over(by_bucket).alias(f"_last_{n}") for n in previous])
    carried = {n: F.when(F.col("_n") > 1, F.col(n)).otherwise(F.col(f"_last_{n}")) for n in previous}
    return b.join(offsets, [key, BUCKET]).withColumns({idx: F.col("_offset") + F.col("_n") - 1, **carried}).drop(BUCKET, "_offset", "_n", *[f"_last_{n}" for n in previous])


def over_row_chunks(
    df: DataFrame,
    key: str,
    compute: Callable[[Window], dict[str, Column]],
    before: int,
    after: int = 0,
    chunk_rows: int = 100_000,
    idx: str = IDX,
) -> DataFrame:
    """Evaluate window expressions that reach ``before`` rows back and ``after`` rows ahead.

    ``compute(w)`` receives a window ordered by position and returns new columns. Offsets
    within ``[-before, after]`` and running sums differenced within that range are exact.
    The output has the input's rows and columns plus the computed ones.
    """
    chunk_rows = max(int(chunk_rows), before, after, 1)
    pos = F.col(idx)
    own = F.floor(pos / F.lit(chunk_rows)).cast("long")
    rel = pos - own * F.lit(chunk_rows)
    first = own - ((rel < after) & (own > 0)).cast("long")
    last = own + (rel >= chunk_rows - before).cast("long")
    exploded = df.select("*", F.explode(F.sequence(first, last)).alias(CHUNK)).withColumn(HALO, F.col(CHUNK) != own)
    w = Window.partitionBy(key, CHUNK).orderBy(idx)
    cols = compute(w)
    out = exploded.select("*", *[c.alias(n) for n, c in cols.items()])
    return out.where(~F.col(HALO)).drop(CHUNK, HALO)


def with_neighbours(
    events: DataFrame,
    key: str,
    order: Sequence[str],
    bucket: Column,
    before: dict[str, Column] | None = None,
    after: dict[str, Column] | None = None,
) -> DataFrame:
    """An as-of join within one table of mixed events.

    For each name in ``before``, adds the last non-NULL value of its column among the key's
    earlier rows by ``order``, however far back; for ``after``, the first among its later rows. A
    row's own value doesn't count. ``order`` must settle all ties that matter.

    ``bucket`` must be non-decreasing in ``order``, for example the hour of the event. Rows are
    ordered within (key, bucket) only; what earlier or later buckets hold is looked up in a
    table with one row per key and bucket. So no task needs all events of a key.
    """
    events = events.withColumn(BUCKET, bucket)
    rank = F.struct(*order)
    sides = [("back", True, before or {}), ("ahead", False, after or {})]
    held = {f"_{side}_{name}": F.max_by(value, F.when(value.isNotNull(), rank)) if back else F.min_by(value, F.when(value.isNotNull(), rank))
            for side, back, columns in sides for name, value in columns.items()}
    found, rows, beyond = events.groupBy(key, BUCKET).agg(*[c.alias(n) for n, c in held.items()]), {}, {}
    for side, back, columns in sides:
        turn = F.asc if back else F.desc
        over = lambda keys, by: Window.partitionBy(*keys).orderBy(*[turn(c) for c in by]).rowsBetween(Window.unboundedPreceding, -1)
        for name, value in columns.items():
            beyond[f"_{side}_{name}"] = F.last(f"_{side}_{name}", ignorenulls=True).over(over([key], [BUCKET]))
            rows[name] = F.coalesce(F.last(value, ignorenulls=True).over(over([key, BUCKET], order)), F.col(f"_{side}_{name}"))
    found = found.select(key, BUCKET, *[c.alias(n) for n, c in beyond.items()])
    return events.join(found, [key, BUCKET]).withColumns(rows).drop(BUCKET, *held)


def running(w: Window) -> Window:
    """The frame from the first row of the window partition to the current row."""
    return w.rowsBetween(Window.unboundedPreceding, 0)


def global_row_number(df: DataFrame, bucket: Column, order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """A 1-based row number over the whole DataFrame in ``order``, without a one-task window.

    ``bucket`` must be non-decreasing in ``order`` and coarse enough that the table of
    bucket counts is small (for example the minute of a timestamp or a fill value). Rows
    are numbered inside each bucket, and each bucket's offset is the cumulative count of
    the buckets before it, computed over that small count table.
    """
    b = df.withColumn(BUCKET, bucket)
    counts = b.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(BUCKET).orderBy(*order)
    return (
        b.join(F.broadcast(offsets), BUCKET)
        .withColumn(name, F.col("_offset") + F.row_number().over(inner))
        .drop(BUCKET, "_offset")
    )


def numbered_in_file_order(rows: DataFrame, name: str = "row") -> DataFrame:
    """Rows read from files, numbered from 1 in the order of the files' paths and of their lines.

    ``rows`` must come straight from a file scan. The rows of each input split are counted first;
    the splits before it then tell where a split's numbers start, so no task sees more than its own.
    """
    at = {"_path": F.col("_metadata.file_path"), "_offset": F.col("_metadata.file_block_start"), "_id": F.monotonically_increasing_id()}
    split = rows.select(*[c.alias(n) for n, c in at.items()]).groupBy("_path", "_offset").agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_path", "_offset").rowsBetween(Window.unboundedPreceding, -1))  # a row per split
    starts = split.select("_path", "_offset", (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_start"))
    placed = rows.select("*", *[c.alias(n) for n, c in at.items()])
    return placed.join(starts, ["_path", "_offset"]).withColumn(name, F.col("_id") + F.col("_start")).drop(*at, "_start")
