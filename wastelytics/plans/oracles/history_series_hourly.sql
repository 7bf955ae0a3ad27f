WITH r AS (
  SELECT container_id, measured_at, arg_min(fill_rate, key_history) AS fill_rate
  FROM fill_history WHERE NOT is_outlier
    AND measured_at >= TIMESTAMP '2026-04-24 00:00:00' AND measured_at < TIMESTAMP '2026-05-01 00:00:00'
    AND container_id IN (SELECT key_container FROM containers WHERE is_active)
  GROUP BY 1, 2
)
SELECT container_id, date_trunc('hour', measured_at) AS bucket,
       ((2 * CAST(sum(fill_rate) * 100 AS BIGINT) + count(*)) // (2 * count(*))) / 100.0 AS avg_fill_rate,
       min(fill_rate) AS min_fill_rate, max(fill_rate) AS max_fill_rate, count(*) AS measurement_count
FROM r GROUP BY 1, 2
