WITH b AS (
  SELECT h.key_history, h.container_id, h.measured_at, h.fill_rate FROM fill_history h
  JOIN containers c ON c.key_container = h.container_id AND c.is_active
  WHERE NOT h.is_outlier
  QUALIFY row_number() OVER (PARTITION BY h.container_id, h.measured_at ORDER BY h.key_history) = 1
)
SELECT key_history, CAST(hour(measured_at) AS INTEGER) AS hour, CAST(isodow(measured_at) - 1 AS INTEGER) AS day_of_week,
       CAST(day(measured_at) AS INTEGER) AS day_of_month, CAST(isodow(measured_at) >= 6 AS INTEGER) AS is_weekend,
       CAST(hour(measured_at) IN (7, 8, 9, 17, 18, 19) AS INTEGER) AS is_peak_hour
FROM b
