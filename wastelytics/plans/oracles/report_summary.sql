WITH r AS (
  SELECT container_id, measured_at, arg_min(fill_rate, key_history) AS fill_rate
  FROM fill_history WHERE NOT is_outlier AND CAST(measured_at AS DATE) BETWEEN DATE '2026-04-01' AND DATE '2026-04-30' GROUP BY 1, 2
), rk AS (
  SELECT r.*, c.fill_threshold_pct FROM r JOIN containers c ON c.key_container = r.container_id
), cd AS (
  SELECT container_id, CAST(measured_at AS DATE) AS day,
         (2 * CAST(sum(fill_rate) * 100 AS BIGINT) + count(*)) // (2 * count(*)) AS cents
  FROM rk GROUP BY 1, 2
)
SELECT (SELECT count(*) FROM containers WHERE is_active) AS active_containers,
       (SELECT count(*) FROM collections WHERE CAST(collected_at AS DATE) BETWEEN DATE '2026-04-01' AND DATE '2026-04-30') AS collection_count,
       (SELECT CAST(coalesce(sum(volume_collected_l), 0) AS DOUBLE) FROM collections WHERE CAST(collected_at AS DATE) BETWEEN DATE '2026-04-01' AND DATE '2026-04-30') AS volume_l,
       (SELECT coalesce(((2 * sum(cents) + count(*)) // (2 * count(*))) / 100.0, 0) FROM cd) AS avg_fill_rate,
       (SELECT count(*) FROM rk WHERE fill_rate > fill_threshold_pct) AS overflow_count
