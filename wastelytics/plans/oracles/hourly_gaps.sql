WITH b AS (
  SELECT h.key_history, h.container_id, h.measured_at, h.fill_rate FROM fill_history h
  JOIN containers c ON c.key_container = h.container_id AND c.is_active
  WHERE NOT h.is_outlier
  QUALIFY row_number() OVER (PARTITION BY h.container_id, h.measured_at ORDER BY h.key_history) = 1
), hrs AS (SELECT unnest(generate_series(TIMESTAMP '2026-04-24 00:00:00', TIMESTAMP '2026-04-30 23:00:00', INTERVAL 1 HOUR)) AS hour),
grid AS (SELECT DISTINCT b.container_id, hrs.hour FROM b CROSS JOIN hrs),
mean AS (SELECT container_id, date_trunc('hour', measured_at) AS hour, CAST(sum(fill_rate) AS DOUBLE) / count(*) AS a FROM b GROUP BY 1, 2)
SELECT grid.container_id, grid.hour, mean.a AS avg_fill_rate, mean.a IS NULL AS is_gap
FROM grid LEFT JOIN mean USING (container_id, hour)
