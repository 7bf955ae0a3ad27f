WITH r AS (
  SELECT DISTINCT container_id, measured_at FROM fill_history
  WHERE NOT is_outlier AND measured_at BETWEEN TIMESTAMP '2026-01-31 00:00:00' AND TIMESTAMP '2026-05-01 00:00:00'
)
SELECT CAST(isodow(measured_at) AS INTEGER) AS day_of_week, CAST(hour(measured_at) AS INTEGER) AS hour_of_day, count(*) AS count
FROM r GROUP BY 1, 2
