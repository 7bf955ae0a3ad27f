WITH r AS (
  SELECT container_id, measured_at, arg_min(fill_rate, key_history) AS fill_rate FROM fill_history WHERE NOT is_outlier GROUP BY 1, 2
), rk AS (
  SELECT c.zone_id, r.*, c.fill_threshold_pct, CAST(r.measured_at AS DATE) AS day FROM r JOIN containers c ON c.key_container = r.container_id
), cd AS (
  SELECT zone_id, container_id, day, (2 * CAST(sum(fill_rate) * 100 AS BIGINT) + count(*)) // (2 * count(*)) AS cents FROM rk GROUP BY ALL
), zc AS (
  SELECT k.zone_id, CAST(c.collected_at AS DATE) AS day, c.volume_collected_l FROM collections c JOIN containers k ON k.key_container = c.container_id
), per AS (
  SELECT key_zone AS z, p, s, e FROM zones, (VALUES ('cur', DATE '2026-04-16', DATE '2026-04-30'), ('prev', DATE '2026-04-01', DATE '2026-04-15')) t(p, s, e)
), v AS (
  SELECT z, p,
    (SELECT coalesce(sum(volume_collected_l), 0) FROM zc WHERE zone_id = z AND day BETWEEN s AND e) AS volume_collected_l,
    (SELECT count(*) FROM zc WHERE zone_id = z AND day BETWEEN s AND e) AS collection_count,
    (SELECT coalesce(((2 * sum(cents) + count(*)) // (2 * count(*))) / 100.0, 0) FROM cd WHERE zone_id = z AND day BETWEEN s AND e) AS avg_fill_rate_pct,
    (SELECT count(*) FROM rk WHERE zone_id = z AND day BETWEEN s AND e AND fill_rate > fill_threshold_pct) AS overflow_count,
    (SELECT coalesce(sum(distance_m), 0) / 1000 FROM routes WHERE zone_id = z AND scheduled_at BETWEEN s AND e) AS total_distance_km,
    (SELECT count(*) FROM containers WHERE is_active) AS active_containers
  FROM per
), l AS (
  UNPIVOT v ON volume_collected_l, collection_count, avg_fill_rate_pct, overflow_count, total_distance_km, active_containers
  INTO NAME kpi VALUE val
)
SELECT c.z AS zone_id, c.kpi, CAST(c.val AS DOUBLE) AS value, CAST(p.val AS DOUBLE) AS previous_value,
  CASE WHEN c.kpi = 'active_containers' OR p.val = 0 THEN 0.0
       ELSE round(CAST((c.val - p.val) * 100 AS DECIMAL(38, 6)) / CAST(p.val AS DECIMAL(38, 6)), 1) END AS variation_pct
FROM l c JOIN l p ON c.z = p.z AND c.kpi = p.kpi AND c.p = 'cur' AND p.p = 'prev'
