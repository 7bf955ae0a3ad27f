"""Bulk table maintenance: change batches, unloads, battery resets, histories and merges.

Single-row writes of an interactive system become change tables applied set-at-a-time;
refusals become a ``reject_reason`` column instead of an error.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import geo as G
from ..functions.exprs import PCT, fill_status, ts
from ..functions.sequence import global_row_number

# New keys are handed out in runs of about so many changes, each run in one task.
KEYS_AT_ONCE = 100_000

LITRES = T.DecimalType(10, 2)


def advance_reports(signalements: DataFrame, transitions: DataFrame, at) -> DataFrame:
    """Apply one status step per report: ``ouvert -> en_traitement -> resolu``.

    ``transitions`` has ``key_signalement, from_status, to_status``; a step applies only
    when the report's current status is ``from_status``. Moving to ``resolu`` stamps
    ``resolved_at = at``. Other reports keep their status and time.
    """
    allowed = F.struct(F.col("from_status"), F.col("to_status")).isin(
        F.struct(F.lit("ouvert"), F.lit("en_traitement")), F.struct(F.lit("en_traitement"), F.lit("resolu"))
    )
    steps = transitions.where(allowed).groupBy("key_signalement").agg(
        F.first("from_status").alias("from_status"), F.first("to_status").alias("to_status"), F.count(F.lit(1)).alias("_n")
    ).where(F.col("_n") == 1)
    j = signalements.join(steps, "key_signalement", "left")
    move = F.col("to_status").isNotNull() & (F.col("status") == F.col("from_status"))
    return j.select(
        "key_signalement",
        F.when(move, F.col("to_status")).otherwise(F.col("status")).alias("status"),
        F.when(move & (F.col("to_status") == "resolu"), ts(at)).otherwise(F.col("resolved_at")).alias("resolved_at"),
    )


def unload_containers(containers: DataFrame, ops: DataFrame, residual: str | float = "3.50") -> tuple[DataFrame, DataFrame]:
    """Emit one collection per listed container and reset its snapshot to ``residual``.

    ``ops`` has ``op_date date, container_id``. Volume is ``capacity x fill_before / 100``
    rounded half-up to 2 places, in exact decimals. Returns ``(collections, snapshot)``.
    """
    res = F.lit(Decimal(str(residual))).cast(PCT)
    one = ops.groupBy("container_id").agg(F.max("op_date").alias("op_date"))
    listed = containers.join(one.withColumnRenamed("container_id", "key_container"), "key_container")
    at = F.col("op_date").cast(T.TimestampNTZType())
    collections = listed.select(
        F.col("key_container").alias("container_id"),
        at.alias("collected_at"),
        F.col("fill_rate").alias("fill_rate_before"),
        res.alias("fill_rate_after"),
        F.round(F.col("capacity_liters") * F.col("fill_rate") / 100, 2).cast(LITRES).alias("volume_collected_l"),
        F.lit(None).cast("long").alias("agent_id"),
        F.lit(None).cast("long").alias("route_id"),
    )
    j = containers.join(one.withColumnRenamed("container_id", "key_container"), "key_container", "left")
    hit = F.col("op_date").isNotNull()
    snapshot = j.select(
        *[
            (F.when(hit, res).otherwise(F.col(c)).alias(c) if c == "fill_rate"
             else F.when(hit, F.lit("empty")).otherwise(F.col(c)).alias(c) if c == "status"
             else F.when(hit, at).otherwise(F.col(c)).alias(c) if c == "last_updated"
             else F.col(c))
            for c in containers.columns
        ]
    )
    return collections, snapshot


def reset_batteries(devices: DataFrame, ops: DataFrame) -> DataFrame:
    """Devices on listed containers get ``battery_pct = 100`` and ``last_seen`` = the operation date."""
    one = ops.groupBy("container_id").agg(F.max("op_date").alias("_d"))
    j = devices.join(one, "container_id", "left")
    hit = F.col("_d").isNotNull()
    return j.select(
        *[
            (F.when(hit, F.lit(Decimal("100.00")).cast(PCT)).otherwise(F.col(c)).alias(c) if c == "battery_pct"
             else F.when(hit, F.col("_d").cast(T.TimestampNTZType())).otherwise(F.col(c)).alias(c) if c == "last_seen"
             else F.col(c))
            for c in devices.columns
        ]
    )


def user_history(changes: DataFrame, key: str = "key_user", at: str = "changed_at", cols=("email", "name", "first_name")) -> DataFrame:
    """Type-2 history: one version per insert or update, with closed validity intervals.

    ``valid_to`` is the next version's ``valid_from`` (NULL for the current one). Each user
    has few versions, so the per-user window is small. Versions of the same time follow each
    other by their values.
    """
    w = Window.partitionBy(key).orderBy(at, *cols)
    return changes.select(
        F.col(key).alias("user_key"), *cols, F.col(at).alias("valid_from"),
        F.lead(at).over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def merge_dimension(current: DataFrame, incoming: DataFrame, keys: Sequence[str], update_cols: Sequence[str] = ()) -> DataFrame:
    """Insert rows whose natural key is absent; with ``update_cols``, also overwrite those
    columns of matching rows (NULL keeps the stored value). Of several incoming rows with one
    key, the one with the lowest values counts, compared column by column."""
    keys = list(keys)
    row = F.struct(*[c for c in incoming.columns if c not in keys])
    inc = incoming.groupBy(*keys).agg(F.min(row).alias("_row")).select(*keys, "_row.*") if set(incoming.columns) - set(keys) else incoming.distinct()
    if not update_cols:
        new = inc.join(current.select(*keys), keys, "left_anti")
        return current.unionByName(new.select(*current.columns), allowMissingColumns=False)
    c, i = current.alias("c"), inc.alias("i")
    j = c.join(i, keys, "full_outer")
    out = []
    for col in current.columns:
        if col in keys:
            out.append(F.col(col))
        elif col in update_cols:
            out.append(F.coalesce(F.col(f"i.{col}"), F.col(f"c.{col}")).alias(col))
        else:
            src = F.col(f"c.{col}")
            out.append((F.coalesce(src, F.col(f"i.{col}")) if col in inc.columns else src).alias(col))
    return j.select(*out)


def users_with_role(users: DataFrame, user_role: DataFrame, role_key: int) -> DataFrame:
    """Users holding ``role_key``, each with their lowest role key."""
    holders = user_role.where(F.col("role_key") == role_key).select(F.col("user_key").alias("key_user")).distinct()
    lowest = user_role.groupBy(F.col("user_key").alias("key_user")).agg(F.min("role_key").alias("lowest_role_key"))
    return users.join(holders, "key_user", "left_semi").join(lowest, "key_user").select(
        "key_user", "email", "name", "first_name", "lowest_role_key"
    )


def _zones_for(points: DataFrame, zones: DataFrame) -> DataFrame:
    from .geo import assign_zones

    a = assign_zones(points.select("key_container", "lng", "lat", F.lit(None).cast("long").alias("zone_id")), zones)
    return a.select("key_container", F.col("zone_id").alias("_zone"))


def apply_container_changes(containers: DataFrame, changes: DataFrame, zones: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Apply inserts, partial updates and soft deletes; moved or new containers get GE2 zones.

    ``changes``: ``change_id, op ('insert'|'update'|'delete'), key_container, lng, lat,
    type_id, capacity_liters, fill_threshold_pct``. Returns ``(snapshot, outcomes)``; each
    outcome row has ``change_id, key_container, reject_reason``.
    """
    cap, thr = F.col("capacity_liters"), F.col("fill_threshold_pct")
    per_key = Window.partitionBy("key_container", F.when(F.col("key_container").isNull(), F.col("change_id"))).orderBy("change_id")
    ch = changes.withColumn("_nth", F.when(F.col("key_container").isNotNull(), F.row_number().over(per_key)))
    cur = containers.select(F.col("key_container"), F.col("is_active").alias("_active"))
    ch = ch.join(cur, "key_container", "left")
    values_bad = (cap.isNotNull() & (cap <= 0)) | (thr.isNotNull() & ((thr < 0) | (thr > 100)))
    reason = (
        F.when(~F.col("op").isin("insert", "update", "delete"), F.lit("unknown_op"))
        .when(F.col("_nth") > 1, F.lit("repeated_key"))
        .when((F.col("op") != "insert") & F.col("_active").isNull(), F.lit("unknown_container"))
        .when((F.col("op") != "insert") & ~F.col("_active"), F.lit("inactive_container"))
        .when((F.col("op") == "insert") & (F.col("lng").isNull() | F.col("lat").isNull()), F.lit("missing_location"))
        .when((F.col("op") == "update") & (F.col("lng").isNull() != F.col("lat").isNull()), F.lit("partial_location"))
        .when(
            (F.col("op") == "update") & F.col("lng").isNull() & F.col("type_id").isNull() & cap.isNull() & thr.isNull(),
            F.lit("empty_update"),
        )
        .when(values_bad, F.lit("invalid_value"))
    )
    ch = ch.withColumn("reject_reason", reason)
    ok = ch.where(F.col("reject_reason").isNull())
    # New keys continue after the largest stored key, in change order.
    top = containers.agg(F.coalesce(F.max("key_container"), F.lit(0)).alias("_max"))
    inserts = global_row_number(ok.where(F.col("op") == "insert"), F.floor(F.col("change_id") / KEYS_AT_ONCE), ["change_id"], name="_k").crossJoin(top)
    inserts = inserts.withColumn("key_container", F.col("_max") + F.col("_k")).drop("_k", "_max")
    now = ts(as_of)
    new_rows = inserts.select(
        "key_container", "lng", "lat", "type_id", F.lit(None).cast("long").alias("zone_id"),
        F.coalesce(cap.cast(LITRES), F.lit(Decimal("1000.00")).cast(LITRES)).alias("capacity_liters"),
        F.lit(Decimal("0.00")).cast(PCT).alias("fill_rate"), F.lit("empty").alias("status"),
        F.coalesce(thr.cast(PCT), F.lit(Decimal("70.00")).cast(PCT)).alias("fill_threshold_pct"),
        now.alias("last_updated"), F.lit(True).alias("is_active"),
    )
    upd = ok.where(F.col("op").isin("update", "delete")).select(
        "key_container", "op", F.col("lng").alias("_lng"), F.col("lat").alias("_lat"), F.col("type_id").alias("_type"),
        F.col("capacity_liters").alias("_cap"), F.col("fill_threshold_pct").alias("_thr"),
    )
    j = containers.join(upd, "key_container", "left")
    is_upd, is_del = F.col("op") == "update", F.col("op") == "delete"
    changed = j.select(
        "key_container",
        F.when(is_upd, F.coalesce("_lng", "lng")).otherwise(F.col("lng")).alias("lng"),
        F.when(is_upd, F.coalesce("_lat", "lat")).otherwise(F.col("lat")).alias("lat"),
        F.when(is_upd, F.coalesce("_type", "type_id")).otherwise(F.col("type_id")).alias("type_id"),
        "zone_id",
        F.when(is_upd, F.coalesce(F.col("_cap").cast(LITRES), F.col("capacity_liters"))).otherwise(F.col("capacity_liters")).alias("capacity_liters"),
        "fill_rate", "status",
        F.when(is_upd, F.coalesce(F.col("_thr").cast(PCT), F.col("fill_threshold_pct"))).otherwise(F.col("fill_threshold_pct")).alias("fill_threshold_pct"),
        F.when(F.col("op").isNotNull(), now).otherwise(F.col("last_updated")).alias("last_updated"),
        F.when(is_del, F.lit(False)).otherwise(F.col("is_active")).alias("is_active"),
        (is_upd & F.col("_lng").isNotNull()).alias("_moved"),
    )
    snap = changed.unionByName(new_rows.withColumn("_moved", F.lit(True)))
    zoned = snap.join(_zones_for(snap.where(F.col("_moved")), zones), "key_container", "left")
    snapshot = zoned.select(
        *[F.when(F.col("_moved"), F.col("_zone")).otherwise(F.col("zone_id")).alias("zone_id") if c == "zone_id" else F.col(c)
          for c in containers.columns]
    )
    outcomes = ch.select("change_id", "op", "key_container", "reject_reason").unionByName(
        inserts.select("change_id", "op", "key_container", F.lit(None).cast("string").alias("reject_reason")), allowMissingColumns=True
    ).where(~((F.col("op") == "insert") & F.col("key_container").isNull() & F.col("reject_reason").isNull()))
    return snapshot, outcomes


def apply_zone_changes(zones: DataFrame, changes: DataFrame, dependants: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame], DataFrame]:
    """Insert, partially update and hard-delete zones with unique postal codes.

    ``changes``: ``change_id, op, key_zone, name, postal_code, polygon``. A delete sets
    ``zone_id`` to NULL in every dependant table. Returns ``(zones, dependants, outcomes)``.
    """
    per_key = Window.partitionBy("key_zone", F.when(F.col("key_zone").isNull(), F.col("change_id"))).orderBy("change_id")
    ch = changes.withColumn("_nth", F.when(F.col("key_zone").isNotNull(), F.row_number().over(per_key)))
    ch = ch.join(zones.select("key_zone", F.lit(True).alias("_exists")), "key_zone", "left")
    # Postal codes held after the batch: stored codes of untouched zones plus proposed ones.
    proposed = ch.where(F.col("op").isin("insert", "update") & F.col("postal_code").isNotNull())
    dup_code = Window.partitionBy("postal_code")
    counted = proposed.select("change_id", "postal_code", F.count(F.lit(1)).over(dup_code).alias("_same"))
    # A change frees its zone's code only by deleting the zone or by giving it another code, and
    # only if it is accepted itself: a rejected one may make others clash, so look again.
    freeing = ch.where((F.col("_nth") == 1) & ((F.col("op") == "delete") | ((F.col("op") == "update") & F.col("postal_code").isNotNull())))
    clash, known = None, -1
    while clash is None or clash.count() > known:
        known = -1 if clash is None else clash.count()
        accepted = freeing if clash is None else freeing.join(clash, "change_id", "left_anti")
        taken = zones.join(accepted.select("key_zone"), "key_zone", "left_anti").where(F.col("postal_code").isNotNull())
        clash = counted.join(taken.select("postal_code", F.lit(1).alias("_stored")).distinct(), "postal_code", "left").where(
            (F.col("_same") > 1) | F.col("_stored").isNotNull()
        ).select("change_id", F.lit(True).alias("_clash")).checkpoint()
    ch = ch.join(clash, "change_id", "left")
    reason = (
        F.when(~F.col("op").isin("insert", "update", "delete"), F.lit("unknown_op"))
        .when(F.col("_nth") > 1, F.lit("repeated_key"))
        .when((F.col("op") != "insert") & F.col("_exists").isNull(), F.lit("unknown_zone"))
        .when(F.col("_clash"), F.lit("duplicate_postal_code"))
        .when((F.col("op") == "update") & F.col("name").isNull() & F.col("postal_code").isNull() & F.col("polygon").isNull(), F.lit("empty_update"))
    )
    ch = ch.withColumn("reject_reason", reason)
    ok = ch.where(F.col("reject_reason").isNull())
    top = zones.agg(F.coalesce(F.max("key_zone"), F.lit(0)).alias("_max"))
    ins = global_row_number(ok.where(F.col("op") == "insert"), F.floor(F.col("change_id") / KEYS_AT_ONCE), ["change_id"], name="_k").crossJoin(top)
    ins = ins.select((F.col("_max") + F.col("_k")).alias("key_zone"), "postal_code", "name", "polygon", "change_id", "op")
    upd = ok.where(F.col("op") == "update").select("key_zone", F.col("name").alias("_n"), F.col("postal_code").alias("_p"), F.col("polygon").alias("_g"))
    deleted = ok.where(F.col("op") == "delete").select("key_zone")
    kept = zones.join(deleted, "key_zone", "left_anti").join(upd, "key_zone", "left").select(
        "key_zone", F.coalesce("_p", "postal_code").alias("postal_code"), F.coalesce("_n", "name").alias("name"),
        F.coalesce("_g", "polygon").alias("polygon"),
    )
    new_zones = kept.unionByName(ins.select(*kept.columns))
    gone = F.broadcast(deleted.select(F.col("key_zone").alias("_gone")))
    cleared = {}
    for name, df in dependants.items():
        j = df.join(gone, df["zone_id"] == F.col("_gone"), "left")
        cleared[name] = j.select(*[F.when(F.col("_gone").isNotNull(), F.lit(None).cast("long")).otherwise(F.col(c)).alias(c)
                                   if c == "zone_id" else F.col(c) for c in df.columns])
    outcomes = ch.select("change_id", "op", "key_zone", "reject_reason").where(
        ~((F.col("op") == "insert") & F.col("reject_reason").isNull())
    ).unionByName(ins.select("change_id", "op", "key_zone", F.lit(None).cast("string").alias("reject_reason")))
    return new_zones, cleared, outcomes


def _num(c: Column, dtype: str = "double") -> Column:
    return F.nullif(F.trim(c), F.lit("")).try_cast(dtype)


def validate_container_import(rows: DataFrame, types: DataFrame) -> DataFrame:
    """Classify import rows; the first failure wins.

    ``missing_coordinates`` / ``invalid_coordinates`` (unparsable), ``out_of_range``
    (outside +-90 / +-180), ``unknown_type`` (trimmed, case-insensitive; blank allowed),
    ``invalid_capacity`` / ``invalid_threshold`` (unparsable; blanks default to 1000 and 70),
    ``insert_failed`` (values the table rejects: capacity <= 0, threshold outside [0, 100],
    decimal overflow). A literal 0 is a value, not a blank.
    """
    names = F.broadcast(types.select(F.lower(F.trim("name")).alias("_t"), F.col("key_type").alias("type_id")))
    r = rows.withColumn("_t", F.lower(F.trim("type_name"))).withColumn("_t", F.nullif(F.col("_t"), F.lit("")))
    r = r.join(names, "_t", "left")
    lat, lng = _num(F.col("lat")), _num(F.col("lng"))
    cap_txt, thr_txt = F.nullif(F.trim("capacity_liters"), F.lit("")), F.nullif(F.trim("fill_threshold_pct"), F.lit(""))
    cap = F.coalesce(_num(F.col("capacity_liters")), F.when(cap_txt.isNull(), F.lit(1000.0)))
    thr = F.coalesce(_num(F.col("fill_threshold_pct")), F.when(thr_txt.isNull(), F.lit(70.0)))
    cap_dec = cap.cast("string").try_cast(LITRES)
    thr_dec = thr.cast("string").try_cast(PCT)
    reason = (
        F.when(F.trim("lat").isNull() | (F.trim("lat") == "") | F.trim("lng").isNull() | (F.trim("lng") == ""), F.lit("missing_coordinates"))
        .when(lat.isNull() | lng.isNull() | F.isnan(lat) | F.isnan(lng), F.lit("invalid_coordinates"))
        .when((F.abs(lat) > 90) | (F.abs(lng) > 180), F.lit("out_of_range"))
        .when(F.col("_t").isNotNull() & F.col("type_id").isNull(), F.lit("unknown_type"))
        .when(cap.isNull(), F.lit("invalid_capacity"))
        .when(thr.isNull(), F.lit("invalid_threshold"))
        .when(cap_dec.isNull() | thr_dec.isNull() | (cap <= 0) | (thr < 0) | (thr > 100), F.lit("insert_failed"))
    )
    return r.select(
        "row", lat.alias("lat_d"), lng.alias("lng_d"), "type_id", cap_dec.alias("capacity_liters_d"),
        thr_dec.alias("fill_threshold_pct_d"), reason.alias("reject_reason"),
    ).withColumnRenamed("lat_d", "lat").withColumnRenamed("lng_d", "lng").withColumnRenamed(
        "capacity_liters_d", "capacity_liters"
    ).withColumnRenamed("fill_threshold_pct_d", "fill_threshold_pct")


def _close_pairs(left: DataFrame, right: DataFrame, radius_m: float, lk: str, rk: str) -> DataFrame:
    """(lk, rk) pairs of points within ``radius_m`` via a grid-cell equi-join."""
    cell = max(radius_m / 100_000.0 * 1.2, 1e-7)
    r = right.select(F.col(rk), F.col("lng").alias("_lng2"), F.col("lat").alias("_lat2"),
                     G.cell(F.col("lng"), cell).alias("_cx"), G.cell(F.col("lat"), cell).alias("_cy"))
    sx = F.ceil(F.lit(radius_m) / G.metres_per_degree_lng(F.col("lat")) / F.lit(cell)).cast("long")
    cx, cy = G.cell(F.col("lng"), cell), G.cell(F.col("lat"), cell)
    probe = left.select(F.col(lk), "lng", "lat").withColumn("_cx", F.explode(F.sequence(cx - sx, cx + sx))).withColumn(
        "_cy", F.explode(F.sequence(cy - 1, cy + 1))
    )
    d = G.ground_distance_m(F.col("lng"), F.col("lat"), F.col("_lng2"), F.col("_lat2"))
    return probe.join(r, ["_cx", "_cy"]).where(d <= radius_m).select(lk, rk)


def dedup_container_import(valid: DataFrame, containers: DataFrame, radius_m: float = 1.0) -> DataFrame:
    """Mark rows within ``radius_m`` of an active container or of an earlier accepted row.

    Greedy in file order, resolved in rounds: a row with no undecided earlier neighbour is
    accepted, and its later neighbours are dropped; each round is checkpointed. Every round accepts at least the first undecided
    row, so it ends with all rows decided, however long a chain of close points is. Returns
    ``row`` and ``duplicate`` (boolean) for every valid row.
    """
    active = containers.where(F.col("is_active")).select("key_container", "lng", "lat")
    near_fleet = _close_pairs(valid, active, radius_m, "row", "key_container").select("row").distinct()
    cand = valid.join(near_fleet, "row", "left_anti").select("row", "lng", "lat")
    edges = _close_pairs(cand, cand.withColumnRenamed("row", "later"), radius_m, "row", "later").where(F.col("row") < F.col("later"))
    edges = edges.checkpoint()
    undecided = cand.select("row").checkpoint()
    accepted = None
    while not undecided.isEmpty():
        live = edges.join(undecided, "row", "left_semi").join(undecided.withColumnRenamed("row", "later"), "later", "left_semi")
        blocked = live.select(F.col("later").alias("row")).distinct()
        take = undecided.join(blocked, "row", "left_anti").checkpoint()
        dropped = live.join(take, "row", "left_semi").select(F.col("later").alias("row")).distinct()
        accepted = take if accepted is None else accepted.unionByName(take)
        undecided = undecided.join(take, "row", "left_anti").join(dropped, "row", "left_anti").checkpoint()
    acc = accepted.select("row", F.lit(False).alias("duplicate")) if accepted is not None else None
    out = valid.select("row")
    out = out.join(acc, "row", "left") if acc is not None else out.withColumn("duplicate", F.lit(None).cast("boolean"))
    return out.select("row", F.coalesce(F.col("duplicate"), F.lit(True)).alias("duplicate"))


def import_report(classified: DataFrame) -> DataFrame:
    """``total, inserted, errors, duplicates`` and ``error_details`` (row, reason), sorted by row."""
    return classified.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("outcome") == "inserted").alias("inserted"),
        F.count_if(F.col("outcome") == "error").alias("errors"),
        F.count_if(F.col("outcome") == "duplicate").alias("duplicates"),
        F.array_sort(F.collect_list(F.when(F.col("outcome") == "error", F.struct("row", F.col("reject_reason").alias("reason"))))).alias("error_details"),
    )


def insert_imported(valid: DataFrame, containers: DataFrame, zones: DataFrame, as_of) -> DataFrame:
    """New container rows for accepted import rows: keys after the largest, zone by GE2."""
    top = containers.agg(F.coalesce(F.max("key_container"), F.lit(0)).alias("_max"))
    rows = global_row_number(valid, F.floor(F.col("row") / KEYS_AT_ONCE), ["row"], name="_k").crossJoin(top).withColumn(
        "key_container", F.col("_max") + F.col("_k")
    )
    base = rows.select(
        "key_container", "lng", "lat", F.col("type_id").cast("long").alias("type_id"), F.lit(None).cast("long").alias("zone_id"),
        "capacity_liters", F.lit(Decimal("0.00")).cast(PCT).alias("fill_rate"), F.lit("empty").alias("status"),
        "fill_threshold_pct", ts(as_of).alias("last_updated"), F.lit(True).alias("is_active"),
    )
    z = _zones_for(base, zones)
    return base.join(z, "key_container", "left").withColumn("zone_id", F.col("_zone")).drop("_zone")
