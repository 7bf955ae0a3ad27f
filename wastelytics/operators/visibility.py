"""Which users, reports and notifications a viewer may see, by role. A data filter, not a security boundary.

Access is kept as grants, one row per rule, and joined with the rows on demand. So a row is never copied
for each of the viewers who may see everything.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# For each kind of row, the column of its owner and the least role that sees all rows.
KINDS = {"users": ("key_user", 3), "signalements": ("user_id", 2), "notifications": ("user_id", 4)}


def visibility_grants(rows: dict[str, DataFrame], keys: dict[str, str], viewers: DataFrame, user_role: DataFrame) -> DataFrame:
    """Grants ``viewer_id, kind, scope, row_key`` for the tables ``rows``, whose key columns ``keys`` names.

    ``all``: the viewer sees every row of the kind (no row_key). ``own``: the viewer, who doesn't see all, sees that
    row. ``broadcast``: everybody sees that notification (no viewer_id), since it has no user. Viewers
    without a role see what the lowest one does.
    """
    top = user_role.groupBy(F.col("user_key").alias("viewer_id")).agg(F.max("role_key").alias("role"))
    ranked = viewers.select("viewer_id").distinct().join(top, "viewer_id", "left").fillna({"role": 1})
    nobody, no_row = F.lit(None).cast("long").alias("viewer_id"), F.lit(None).cast("long").alias("row_key")
    parts = []
    for kind, table in rows.items():
        owner, least = KINDS[kind]
        grant = lambda scope: (F.lit(kind).alias("kind"), F.lit(scope).alias("scope"))
        owned = table.select(F.col(owner).alias("viewer_id"), F.col(keys[kind]).alias("row_key"))
        parts.append(ranked.where(F.col("role") >= least).select("viewer_id", *grant("all"), no_row))
        parts.append(owned.join(ranked.where(F.col("role") < least), "viewer_id").select("viewer_id", *grant("own"), "row_key"))
        if kind == "notifications":
            parts.append(owned.where("viewer_id is null").select(nobody, *grant("broadcast"), "row_key"))
    return reduce(DataFrame.unionByName, parts)


def visible_to(grants: DataFrame, kind: str, rows: DataFrame, key: str, viewer_id: int) -> DataFrame:
    """The rows of one kind that a viewer may see."""
    own = grants.where((F.col("kind") == kind) & (F.col("viewer_id").eqNullSafe(F.lit(viewer_id)) | (F.col("scope") == "broadcast")))
    if not own.where("scope = 'all'").isEmpty():
        return rows
    return rows.join(own.select(F.col("row_key").alias(key)), key, "left_semi").select(*rows.columns)
