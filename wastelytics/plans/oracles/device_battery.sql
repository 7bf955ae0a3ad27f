WITH d AS (SELECT DISTINCT device_id FROM fill_history WHERE device_id IS NOT NULL),
b AS (
  SELECT device_id, battery_pct, measured_at AS reading_at FROM fill_history
  WHERE device_id IS NOT NULL AND battery_pct IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY measured_at DESC, key_history DESC) = 1
)
SELECT d.device_id, b.battery_pct, b.reading_at FROM d LEFT JOIN b USING (device_id)
