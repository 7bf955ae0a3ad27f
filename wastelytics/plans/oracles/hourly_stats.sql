WITH r AS (
  SELECT container_id, measured_at, arg_min(fill_rate, key_history) AS fill_rate
  FROM fill_history WHERE NOT is_outlier GROUP BY 1, 2
)
SELECT r.container_id, date_trunc('hour', r.measured_at) AS hour_bucket, c.zone_id,
       ((2 * CAST(sum(r.fill_rate) * 100 AS BIGINT) + count(*)) // (2 * count(*))) / 100.0 AS avg_fill_rate,
       min(r.fill_rate) AS min_fill_rate, max(r.fill_rate) AS max_fill_rate, count(*) AS measurement_count
FROM r JOIN containers c ON c.key_container = r.container_id
GROUP BY 1, 2, 3
