WITH l AS (
  SELECT container_id, measured_at, fill_rate FROM fill_history
  QUALIFY row_number() OVER (PARTITION BY container_id ORDER BY measured_at DESC, key_history DESC) = 1
), s AS (
  SELECT c.key_container, coalesce(l.fill_rate, c.fill_rate) AS fill_rate, coalesce(l.measured_at, c.last_updated) AS last_updated
  FROM containers c LEFT JOIN l ON l.container_id = c.key_container
)
SELECT key_container, fill_rate,
  CASE WHEN fill_rate >= 90 THEN 'critical' WHEN fill_rate >= 70 THEN 'full' WHEN fill_rate >= 25 THEN 'normal' ELSE 'empty' END AS status,
  last_updated
FROM s
