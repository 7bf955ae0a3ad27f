WITH r AS (
  SELECT * FROM fill_history h
  WHERE measured_at BETWEEN TIMESTAMP '2026-04-24 00:00:00' AND TIMESTAMP '2026-05-01 00:00:00'
    AND container_id IN (SELECT key_container FROM containers WHERE is_active)
  QUALIFY row_number() OVER (PARTITION BY container_id, measured_at ORDER BY key_history) = 1
)
SELECT key_history, container_id, measured_at, fill_rate, temperature, battery_pct, is_outlier FROM r
QUALIFY row_number() OVER (PARTITION BY container_id ORDER BY measured_at, key_history) <= 5000
