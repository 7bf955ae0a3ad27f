WITH r AS (
  SELECT h.container_id, c.zone_id, c.capacity_liters, h.measured_at AS b, arg_min(h.fill_rate, h.key_history) AS fill
  FROM fill_history h JOIN containers c ON c.key_container = h.container_id JOIN zones ON key_zone = c.zone_id
  WHERE NOT h.is_outlier GROUP BY ALL
), pairs AS (
  SELECT *, lag(b) OVER w AS a, fill - lag(fill) OVER w AS rise FROM r WINDOW w AS (PARTITION BY container_id ORDER BY b)
), kept AS (
  SELECT * FROM pairs p WHERE a IS NOT NULL AND rise >= -40
    AND NOT EXISTS (SELECT 1 FROM collections c WHERE c.container_id = p.container_id AND c.collected_at > p.a AND c.collected_at <= p.b)
), cells AS (
  SELECT *, unnest(generate_series(date_trunc('hour', a), date_trunc('hour', b - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS h FROM kept
), parts AS (
  SELECT zone_id, CAST(isodow(h) AS INT) AS day_of_week, CAST(hour(h) AS INT) AS hour_of_day,
    date_diff('microsecond', greatest(a, h), least(b, h + INTERVAL 1 HOUR)) / 3600000000.0::DOUBLE AS hours,
    capacity_liters::DOUBLE * rise / 100 / (date_diff('microsecond', a, b) / 3600000000.0::DOUBLE) AS rate
  FROM cells
), found AS (
  SELECT zone_id, day_of_week, hour_of_day, sum(hours) AS container_hours, sum(rate * hours) AS litres FROM parts GROUP BY ALL
)
SELECT *, litres / container_hours AS litres_per_hour,
  row_number() OVER (PARTITION BY zone_id ORDER BY litres / container_hours DESC, day_of_week, hour_of_day) AS peak_rank
FROM found
