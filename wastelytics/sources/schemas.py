"""Explicit schemas of the domain tables. Nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
DBL = T.DoubleType()
STR = T.StringType()
BOOL = T.BooleanType()
TS = T.TimestampNTZType()
DATE = T.DateType()
PCT = T.DecimalType(5, 2)
TEMP = T.DecimalType(6, 2)
LITRES = T.DecimalType(10, 2)
METRES = T.DecimalType(12, 2)
POINT = T.ArrayType(DBL)
LINE = T.ArrayType(POINT)
POLYGON = T.ArrayType(LINE)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "fill_history": _struct(
        ("key_history", LONG), ("container_id", LONG), ("device_id", LONG), ("fill_rate", PCT),
        ("temperature", TEMP), ("battery_pct", PCT), ("is_outlier", BOOL), ("measured_at", TS),
    ),
    "incoming_readings": _struct(
        ("container_id", LONG), ("device_id", LONG), ("fill_rate", DBL), ("temperature", DBL),
        ("battery_pct", DBL), ("measured_at", TS), ("received_at", TS),
    ),
    "containers": _struct(
        ("key_container", LONG), ("lng", DBL), ("lat", DBL), ("type_id", LONG), ("zone_id", LONG),
        ("capacity_liters", LITRES), ("fill_rate", PCT), ("status", STR), ("fill_threshold_pct", PCT),
        ("last_updated", TS), ("is_active", BOOL),
    ),
    "zones": _struct(("key_zone", LONG), ("postal_code", INT), ("name", STR), ("polygon", POLYGON)),
    "container_types": _struct(("key_type", LONG), ("name", STR), ("description", STR), ("fill_threshold_pct", PCT)),
    "collections": _struct(
        ("key_collection", LONG), ("container_id", LONG), ("agent_id", LONG), ("route_id", LONG),
        ("collected_at", TS), ("fill_rate_before", PCT), ("fill_rate_after", PCT), ("volume_collected_l", LITRES),
    ),
    "routes": _struct(
        ("key_route", LONG), ("zone_id", LONG), ("team_id", LONG), ("path", LINE), ("name", STR),
        ("status", STR), ("scheduled_at", DATE), ("started_at", TS), ("completed_at", TS),
        ("distance_m", METRES), ("last_updated", DATE),
    ),
    "route_steps": _struct(
        ("key_step", LONG), ("route_id", LONG), ("container_id", LONG), ("step_order", INT),
        ("collected", BOOL), ("collected_at", TS), ("volume_collected_l", LITRES),
    ),
    "signalements": _struct(
        ("key_signalement", LONG), ("container_id", LONG), ("user_id", LONG), ("zone_id", LONG),
        ("description", STR), ("status", STR), ("created_at", TS), ("resolved_at", TS),
    ),
    "users": _struct(("key_user", LONG), ("email", STR), ("name", STR), ("first_name", STR), ("created_at", TS)),
    "user_badges": _struct(("user_id", LONG), ("badge_id", LONG), ("earned_at", TS)),
    "badges": _struct(
        ("key_badge", LONG), ("name", STR), ("description", STR), ("category", STR), ("icon", STR),
        ("points_value", INT), ("condition_sql", STR),
    ),
}

# Output schema of an accepted reading, as appended to the history store.
READING = _struct(
    ("container_id", LONG), ("measured_at", TS), ("device_id", LONG), ("fill_rate", PCT),
    ("temperature", TEMP), ("battery_pct", PCT), ("is_outlier", BOOL),
)

# Tables whose size does not grow with the fleet: safe to broadcast.
FIXED_TABLES = frozenset({"zones", "container_types", "badges"})
