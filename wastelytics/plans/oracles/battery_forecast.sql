WITH latest AS (
  SELECT device_id, arg_max(battery_pct, (measured_at, key_history)) FILTER (battery_pct IS NOT NULL) AS battery_pct
  FROM fill_history WHERE device_id IS NOT NULL GROUP BY device_id
), once AS (
  SELECT device_id, measured_at, arg_min(battery_pct, key_history)::DOUBLE AS b
  FROM fill_history
  WHERE battery_pct IS NOT NULL AND measured_at >= '2026-04-01' AND measured_at < '2026-05-01'
  GROUP BY device_id, measured_at
), lines AS (
  SELECT device_id, count(*) AS readings,
    CASE WHEN count(*) > 1 THEN regr_slope(b, date_diff('microsecond', TIMESTAMP '2026-04-15', measured_at) / 86400000000.0::DOUBLE) END AS slope
  FROM once GROUP BY device_id
)
SELECT device_id, battery_pct, coalesce(readings, 0) AS readings, slope AS slope_per_day,
  CASE WHEN battery_pct <= 10 THEN 0.0 WHEN slope <= -0.001 THEN (battery_pct::DOUBLE - 10) / -slope END AS days_left
FROM latest LEFT JOIN lines USING (device_id)
