WITH r AS (
  SELECT container_id, measured_at, arg_min(fill_rate, key_history) AS fill_rate
  FROM fill_history WHERE NOT is_outlier GROUP BY 1, 2
), d AS (
  SELECT r.container_id, CAST(r.measured_at AS DATE) AS day_bucket, c.zone_id,
         ((2 * CAST(sum(r.fill_rate) * 100 AS BIGINT) + count(*)) // (2 * count(*))) / 100.0 AS avg_fill_rate,
         min(r.fill_rate) AS min_fill_rate, max(r.fill_rate) AS max_fill_rate, count(*) AS measurement_count,
         count(*) FILTER (WHERE r.fill_rate > c.fill_threshold_pct) AS overflow_count
  FROM r JOIN containers c ON c.key_container = r.container_id
  GROUP BY 1, 2, 3
), k AS (
  SELECT container_id, CAST(collected_at AS DATE) AS day_bucket, count(*) AS n FROM collections GROUP BY 1, 2
)
SELECT d.*, coalesce(k.n, 0) AS collection_count
FROM d LEFT JOIN k USING (container_id, day_bucket)
