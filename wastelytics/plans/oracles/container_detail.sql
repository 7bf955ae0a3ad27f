WITH l AS (
  SELECT container_id, key_history AS last_key_history, measured_at AS last_measured_at, fill_rate AS last_fill_rate,
         battery_pct AS last_battery_pct, is_outlier AS last_is_outlier
  FROM fill_history
  QUALIFY row_number() OVER (PARTITION BY container_id ORDER BY measured_at DESC, key_history DESC) = 1
)
SELECT c.key_container, c.fill_rate, c.status, c.zone_id, l.last_key_history, l.last_measured_at,
       l.last_fill_rate, l.last_battery_pct, l.last_is_outlier
FROM containers c LEFT JOIN l ON l.container_id = c.key_container
WHERE c.is_active
