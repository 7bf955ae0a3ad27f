"""Exact arithmetic, status and time helpers, all as JVM-side Column expressions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PCT = T.DecimalType(5, 2)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dec(value: str | float | int) -> Column:
    """A decimal literal with exactly the digits written (no binary float error)."""
    return F.lit(Decimal(str(value)))


def ts(value: str | dt.datetime) -> Column:
    """A timestamp_ntz literal."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast(T.TimestampNTZType())


def date(value: str | dt.date) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def floor_div(a: Column, b: Column) -> Column:
    """Exact integer floor division of longs (b > 0): ``(a - pmod(a, b)) / b`` in decimals."""
    a = a.cast("long")
    b = b.cast("long")
    exact = (a - F.pmod(a, b)).cast(T.DecimalType(38, 0)) / b.cast(T.DecimalType(38, 0))
    return exact.cast("long")


def half_up_ratio(num_units: Column, den: Column) -> Column:
    """Integer ``round_half_up(num_units / den)`` (ties away from zero), exact for den > 0."""
    n = num_units.cast("long")
    d = den.cast("long")
    return F.when(n >= 0, floor_div(F.lit(2) * n + d, F.lit(2) * d)).otherwise(
        -floor_div(F.lit(-2) * n + d, F.lit(2) * d)
    )


def mean_half_up(total: Column, count: Column, scale: int = 2, out: T.DecimalType | None = None) -> Column:
    """Exact mean of decimals rounded half-up to ``scale`` places.

    ``total`` is the exact decimal sum of values that have at most ``scale`` decimals and
    ``count`` the number of values. ``avg`` on decimals would round at 6 places first and
    so round twice; this form stays in integers. NULL when ``count`` is 0.
    """
    out = out or T.DecimalType(5 if scale == 2 else 38 - 20, scale)
    units = (total * F.lit(10**scale)).cast("long")
    q = half_up_ratio(units, count)
    return F.when(count > 0, (q.cast(T.DecimalType(38, 0)) / F.lit(10**scale)).cast(out))


def round_half_up(c: Column, scale: int) -> Column:
    """Half-up rounding of an exact decimal (``round`` on decimals is HALF_UP)."""
    return F.round(c, scale)


def as_double_r(c: Column, scale: int) -> Column:
    """Round a decimal expression half-up, then expose it as a double."""
    return F.round(c, scale).cast("double")


def fill_status(fill: Column) -> Column:
    """Container status from its fill level: critical >= 90, full >= 70, normal >= 25, else empty."""
    return (
        F.when(fill >= 90, F.lit("critical"))
        .when(fill >= 70, F.lit("full"))
        .when(fill >= 25, F.lit("normal"))
        .otherwise(F.lit("empty"))
    )


def minute_of(c: Column) -> Column:
    """``c`` truncated to its clock minute, kept as timestamp_ntz."""
    return F.date_trunc("minute", c).cast(T.TimestampNTZType())


def hour_of(c: Column) -> Column:
    return F.date_trunc("hour", c).cast(T.TimestampNTZType())


def ts_between_dates(c: Column, start: str | dt.date, end: str | dt.date) -> Column:
    """``date(c)`` in ``[start, end]``, as a half-open timestamp range so Parquet min/max
    statistics can skip row groups."""
    start = dt.date.fromisoformat(start) if isinstance(start, str) else start
    end = dt.date.fromisoformat(end) if isinstance(end, str) else end
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    return (c >= ts(lo)) & (c < ts(hi))


def format_fixed(c: Column, scale: int) -> Column:
    """Decimal text rounded half-up to exactly ``scale`` decimals, with a dot and no grouping."""
    return F.round(c.cast(T.DecimalType(38, 10)), scale).cast(T.DecimalType(38, scale)).cast("string")


def format_2dp(c: Column) -> Column:
    return format_fixed(c, 2)


def nullsafe_changed(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)
