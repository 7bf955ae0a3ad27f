WITH a AS (SELECT * FROM containers WHERE is_active),
fleet AS (
  SELECT zone_id, count(*) AS n,
         ((2 * CAST(sum(fill_rate) * 100 AS BIGINT) + count(*)) // (2 * count(*))) / 100.0 AS avg_fill
  FROM a GROUP BY 1
),
r AS (
  SELECT container_id, measured_at, arg_min(fill_rate, key_history) AS fill_rate
  FROM fill_history WHERE NOT is_outlier AND measured_at >= TIMESTAMP '2026-04-01 00:00:00' GROUP BY 1, 2
),
o AS (
  SELECT a.zone_id, count(*) AS n FROM r JOIN a ON a.key_container = r.container_id
  WHERE r.fill_rate > a.fill_threshold_pct GROUP BY 1
)
SELECT z.key_zone AS zone_id, z.name AS zone_name, coalesce(fleet.n, 0) AS container_count,
       coalesce(fleet.avg_fill, 0) AS avg_fill_rate, coalesce(o.n, 0) AS overflow_count_30d
FROM zones z LEFT JOIN fleet ON fleet.zone_id = z.key_zone LEFT JOIN o ON o.zone_id = z.key_zone
